"""Near-duplicate embeddings by counting collisions of random projections.

A pair of close vectors stays close on every random line. Vectors are dealt into
cells of a few coarse projections, several times over, so that close ones meet at
least once. Where they meet they are sorted along a line; a query-centred window and
the number of further lines on which two vectors collide pick the pairs that are
verified by their exact cosine. Cell counts and the required collisions follow from
the recall asked for.

Vectors that are equal are one node from the start, and a cell with very many vectors
is compared block by block in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from telemark.llm.components import connected_components

LEAST_COSINE = 0.98
#: Of the pairs just as close as asked, at least this part meets in a cell, and passes the count.
RECALL = 0.9999
CELL_WIDTH = 8.0
LINES = 24
WINDOW = 2.5
CELL_ROWS = 512
BLOCK_ROWS = 2048
SEED = 7


def _same_cell(distance: float, width: float) -> float:
    """Chance that two points whose difference on a line is normal with this deviation share a cell."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def plan_cells(rows: int, cosine: float) -> tuple[int, int, float]:
    """Lines per cell, number of tables and cell width for a label of so many vectors."""
    distance = math.sqrt(2 - 2 * cosine) or 1e-6
    width = CELL_WIDTH * distance
    far = _same_cell(math.sqrt(2), width)
    lines = max(1, math.ceil(math.log(max(rows / CELL_ROWS, 1)) / -math.log(far)))
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - _same_cell(distance, width) ** lines))
    return lines, tables, width


def least_collisions(lines: int, window: float) -> int:
    """The largest count that pairs at the limit reach with the recall asked for."""
    p, tail = math.erf(window / math.sqrt(2)), 0.0
    for count in range(lines + 1):
        tail += math.comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if tail > 1 - RECALL:
            return count
    return lines


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([SEED, seed, size]).standard_normal((size, count))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _cells(lines: int, tables: int, width: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column("size"))
            cells: list = [None] * len(batch)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                places = _unit(_matrix(batch.column("embedding").take(pa.array(own)))) @ _directions(size, lines * tables, 0)
                shift = np.random.default_rng(SEED).random(lines * tables)
                corners = np.floor(places / width + shift).astype(np.int64).reshape(len(own), tables, lines)
                names = (corners * np.random.default_rng(SEED).integers(1, 2**62, lines)).sum(axis=2)
                for i, name in zip(own.tolist(), names, strict=True):
                    cells[i] = name
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    return rows


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of each key, of two or more, from batches sorted by key."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        values = [table[k].to_numpy() for k in keys]
        new = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        bounds = [0, *new.tolist()]
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                yield table.slice(a, b - a)
        rest = table.slice(bounds[-1])
    if rest is not None and len(rest) > 1:
        yield rest


def _compare(cosine: float):
    radius = WINDOW * math.sqrt(2 - 2 * cosine)
    enough = least_collisions(LINES, WINDOW)

    def linked(run: pa.Table) -> np.ndarray:
        """Which pairs of a run are close, belong to this task and met in no earlier table."""
        units = _unit(_matrix(run["embedding"].combine_chunks()))
        places = units @ _directions(units.shape[1], LINES, 1)
        order = np.argsort(places[:, 0], kind="stable")
        line = places[order, 0]
        blocks, cells = run["block"].to_numpy(), np.array(run["cells"].to_pylist())
        table, apart = run["table"][0].as_py(), run["left"][0].as_py() != run["right"][0].as_py()
        found = np.zeros((len(units), len(units)), bool)
        for start in range(0, len(order), 128):
            queries = order[start : start + 128]
            low, high = np.searchsorted(line, (line[start] - radius, places[queries[-1], 0] + radius))
            near = order[low:high]
            count = np.zeros((len(queries), len(near)), np.int8)
            for i in range(LINES):
                count += np.abs(places[queries, i, None] - places[near, i]) <= radius
            q, n = np.nonzero(count >= enough)
            q, n = queries[q], near[n]
            keep = (q != n) & ((blocks[q] != blocks[n]) if apart else True) & ~(cells[q, :table] == cells[n, :table]).any(axis=1)
            q, n = q[keep], n[keep]
            close = np.einsum("ij,ij->i", units[q], units[n]) >= cosine
            found[q[close], n[close]] = True
        return found

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["label", "size", "table", "cell", "left", "right"]):
            found = linked(run)
            own = np.flatnonzero(found.any(axis=1))
            if not len(own):
                continue
            found, copies = found[np.ix_(own, own)], run["copies"].to_numpy()[own]
            root = np.arange(len(own))
            while True:
                lowest = np.minimum(root, np.where(found, root, len(own)).min(axis=1))
                if (lowest == root).all():
                    break
                root = lowest
            nodes = run["node"].to_numpy()[own]
            yield pa.record_batch([pa.array(nodes), pa.array(found @ copies), pa.array(nodes[root])], ["a", "links", "b"])

    return rows


def near_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Groups of nearly equal vectors among ``vectors(vec_id, embedding, label)``.

    Two vectors link when their labels are equal and their cosine is ``cosine`` or more.
    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable by links, its own included) and kept,
    whether it is that one. A vector that is null, empty or zero, or that holds a null or
    non-finite number, and one without a label link with nothing. Vectors of different
    lengths don't link. Equal vectors always link, repeated rows too.
    """
    sound = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    node = F.when(sound & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding", node.alias("node"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")
    )
    nodes = nodes.withColumn("size", F.size("embedding")).checkpoint()
    most = nodes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 1
    lines, tables, width = plan_cells(most, cosine)
    placed = nodes.mapInArrow(_cells(lines, tables, width), StructType([*nodes.schema, StructField("cells", ArrayType(LongType()))]))
    placed = placed.select("*", F.posexplode("cells").alias("table", "cell")).checkpoint()

    key = ["label", "size", "table", "cell"]
    large = placed.groupBy(key).count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_ROWS).cast("int"), F.lit(1))
    met = placed.join(large, key, "left").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = met.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)")))
    met = met.select(
        *key, "node", "copies", "embedding", "cells", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )
    key += ["left", "right"]
    found = met.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare(cosine), "a long, links long, b long").checkpoint()

    components = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    info = nodes.select("node", "copies").join(links, "node", "left").join(components, "node", "left")
    info = info.select("node", "copies", "links", F.coalesce("component", "node").alias("component"))
    joined = rows.select("vec_id", "node").join(info, "node", "left")
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return joined.join(smallest, "component", "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
