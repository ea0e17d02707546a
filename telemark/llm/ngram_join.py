"""Near-duplicate documents by the Jaccard similarity of their word 5-grams.

The join is exact. A document's distinct shingles are put in one global order,
rare ones first, and only a prefix of them is indexed. Two documents as similar
as asked share at least L tokens of their L-prefixes, for any L; a document whose
prefix would meet many candidates gets a longer prefix and has to share more.

Documents with the same set of shingles are one node from the start. Candidates
that pass a bound on what they can share are then verified in three steps, so that a large
group of near copies never turns into all of its pairs: every node against one that it shares
tokens with (several in a crowd), then against the closest member of each other group, then
what is still in different groups. Nodes of a large crowd aren't paired by the tokens that all of them
have, but by what they changed against one of them. Texts travel only for pairs whose parity bits, a tenth of
a text in size, allow the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.bitmaps import bitmap_of, in_bitmap
from telemark.llm.components import connected_components
from telemark.llm.words import WORD_PATTERN, hashed_texts, mix, window_hashes
from telemark.sources.storage import new_run_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MAX_MATCHES = 4
#: A token of so many nodes gets its own hub, and its nodes are compared with several hubs at first.
CROWD = 64
CROWD_HUBS = 16
#: Nodes with a token of so many are no longer paired by it, but by their changes: a token makes fewer pairs a node than this.
LARGE_CROWD = 1024
#: A batch of index entries ends with the text that takes it beyond so many.
INDEX_ROWS = 1 << 17
_COUNTERS = 1 << 16
_REMEMBERED = 1 << 18
_CHANGE_COLUMNS = ["hub", "node", "component", "change", "changes", "size", "far", "short", "long", "linked"]


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, sorted distinct shingles)``; a text of fewer than five words is one shingle."""
    for first, words, bounds in hashed_texts(column, lower=True):
        grams = window_hashes(words, SHINGLE_WORDS)
        for i in range(len(bounds) - 1):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= SHINGLE_WORDS:
                yield first + i, np.unique(grams[a : b - SHINGLE_WORDS + 1])
            else:
                yield first + i, window_hashes(words[a:b], b - a) ^ np.uint64(b - a) if b > a else words[:0]


def _signature(shingles: np.ndarray) -> int:
    """One 64-bit name for a set of shingles."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))]))[0].astype(np.int64))


def _counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        for _, shingles in shingle_sets(batch.column("text")):
            np.add.at(counts, (shingles >> np.uint64(48)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"counter": pa.array(used, pa.int32()), "n": pa.array(counts[used])})


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Documents per counter over the whole corpus; a shingle belongs to one of 65,536 counters."""
    rows = docs.select("text").mapInArrow(_counters, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros(_COUNTERS, np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    return counts


def prefix(shingles: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The indexed tokens of a set in global order, and how many of them a partner has to share.

    The estimated candidates of the shortest prefix are what its counters hold above
    the usual load. Each fourfold step of that cost adds a token and a required match.
    """
    load = counts[(shingles >> np.uint64(48)).astype(np.int64)]
    step = np.maximum(load - usual, 0) // max(usual**0.5 * 4, 1)
    order = np.lexsort((shingles, step))
    n = len(shingles)
    short = n - -(-n * percent // 100) + 1
    cost = float(step[order[:short]].mean())
    matches = min(1 + int(np.log2(1 + cost) / 2), MAX_MATCHES, n - short + 1)
    return shingles[order[: short + matches - 1]], matches


def _index(counts: np.ndarray, percent: int):
    usual = float(np.median(counts))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tokens, nodes, info, size = [], [], [], 0
            for _, shingles in shingle_sets(batch.column("text")):
                node = _signature(shingles)
                if not len(shingles) or node in seen:
                    continue
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                seen.add(node)
                chosen, matches = prefix(shingles, counts, usual, percent)
                place = np.arange(len(chosen)) + 1
                level = np.maximum(place - (len(chosen) - matches), 1)
                tokens.append(chosen.view(np.int64))
                nodes.append(np.full(len(chosen), node))
                info.append((len(shingles) << 32) + (place << 8) + (matches << 4) + level)
                size += len(chosen)
                if size > INDEX_ROWS:
                    yield _index_batch(tokens, nodes, info)
                    tokens, nodes, info, size = [], [], [], 0
            if tokens:
                yield _index_batch(tokens, nodes, info)

    return rows


def _index_batch(tokens: list, nodes: list, info: list) -> pa.RecordBatch:
    return pa.record_batch({k: pa.array(np.concatenate(v)) for k, v in (("token", tokens), ("node", nodes), ("info", info))})


def _named(bitmap: np.ndarray | None = None) -> Column:
    """``size``, the number of shingles of ``text``, and ``node``, their name: null without words or outside ``bitmap``."""

    def names(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            sizes, nodes, none = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64), np.ones(len(column), bool)
            for row, shingles in shingle_sets(column):
                if len(shingles):
                    sizes[row], nodes[row], none[row] = len(shingles), _signature(shingles), False
            if bitmap is not None:
                none |= ~in_bitmap(bitmap, nodes)
            yield pa.StructArray.from_arrays([pa.array(sizes), pa.array(nodes, mask=none)], ["size", "node"])

    return _once(names, "size long, node long")


def _once(function, kind: str) -> Column:
    """``function`` of ``text``. Only the text goes to Python, and filters on the result don't compute it again."""
    return F.arrow_udf(function, kind).asNondeterministic()("text")


def parity_bits(shingles: np.ndarray) -> bytes:
    """One bit for each of 4 to 8 places a shingle: whether an odd number of the set's shingles falls there."""
    places = 1 << max(4 * len(shingles) - 1, 63).bit_length()
    counts = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """How many shingles at least are in only one of two sets with these parity bits."""
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]
    return int(np.bitwise_count(short ^ long).sum())


def _parities(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        found = [(len(s), parity_bits(s)) for _, s in shingle_sets(column)]
        sizes, bits = pa.array([n for n, _ in found], pa.int64()), pa.array([b for _, b in found], pa.binary())
        yield pa.StructArray.from_arrays([sizes, bits], ["size", "bits"])


def _possible(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            bits = zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist(), strict=True)
            least = np.array([least_difference(x, y) for x, y in bits], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * least <= (100 - percent) * sizes))

    return rows


def _similar(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = (s for _, s in shingle_sets(batch.column("text_a")))
            right = (s for _, s in shingle_sets(batch.column("text_b")))
            found = []
            for x, y in zip(left, right, strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return rows


def with_nodes(docs: DataFrame, columns: list[str]) -> DataFrame:
    """These columns of ``docs`` with ``_shingles``, the size of each text's set, and ``_node``, its name (null without words)."""
    named = docs.select(*columns, _named().alias("_set"))
    return named.select(*columns, F.col("_set.size").alias("_shingles"), F.col("_set.node").alias("_node"))


def _texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """One text for each node of ``pairs``, with the size and the parity bits of its set."""
    wanted = _stored(pairs.select(F.explode(F.array("a", "b")).alias("_node")).distinct(), "ngram-wanted")
    texts = docs.select("text", _named(bitmap_of(wanted, "_node")).alias("_set")).where("_set.node is not null")
    texts = texts.select(F.col("_set.node").alias("_node"), "text").join(wanted, "_node", "left_semi")
    texts = texts.groupBy("_node").agg(F.first("text").alias("text"))
    texts = texts.select("_node", "text", _once(_parities, "size long, bits binary").alias("_set"))
    return _stored(texts.select("_node", "text", "_set.size", "_set.bits"), "ngram-texts")


def _with_both(pairs: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with these columns of both nodes."""
    for x in "ab":
        pairs = pairs.join(texts.select(F.col("_node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns)), x)
    return pairs


def _verified(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes whose texts are as similar as asked."""
    possible = _with_both(pairs, texts, "size", "bits").mapInArrow(_possible(percent), "a long, b long")
    possible = _stored(possible, "ngram-possible")
    return _stored(_with_both(possible, texts, "text").mapInArrow(_similar(percent), "a long, b long"), "ngram-links")


def _across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose nodes are in different components so far, with these as ``ca`` and ``cb``."""
    for x in "ab":
        own = components.select(F.col("node").alias(x), F.col("component").alias(f"c{x}"))
        pairs = pairs.drop(f"c{x}").join(own, x, "left").withColumn(f"c{x}", F.coalesce(f"c{x}", x))
    return pairs.where("ca != cb")


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _place(info: str) -> Column:
    """The token's place in the order of its set."""
    return F.shiftright(info, 8).bitwiseAND((1 << 24) - 1)


def _candidates(shared: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar, with their groups, from one row per shared token with both its entries.

    ``crowded`` has the number of each node's tokens that are missing from ``shared``; two nodes may have them in common.

    ``info`` has a set's size, the token's place in its order, how many matches it asks
    for and from how many on the token counts. What two sets share is at most the tokens
    shared so far and what is left after the last of them in the shorter rest.
    """
    size = {x: F.shiftright(f"info_{x}", 32) for x in "ab"}
    place = {x: _place(f"info_{x}") for x in "ab"}
    level = F.greatest(*(F.col(f"info_{x}").bitwiseAND(15) for x in "ab"))
    matches = F.least(*(F.shiftright(f"info_{x}", 4).bitwiseAND(15) for x in "ab"))
    near = 100 * F.least(*size.values()) >= percent * F.greatest(*size.values())
    pairs = shared.where(near).groupBy("a", "b", "ca", "cb").agg(
        F.count("*").alias("common"),
        F.count_if(level <= matches).alias("counted"),
        F.max(matches).alias("matches"),
        F.max(size["a"] + size["b"]).alias("sizes"),
        F.min(F.least(*(size[x] - place[x] for x in "ab"))).alias("rest"),
    )
    for x in "ab":
        pairs = pairs.join(crowded.select(F.col("node").alias(x), F.col("crowded").alias(f"crowded_{x}")), x, "left")
    missing = F.least(*(F.coalesce(f"crowded_{x}", F.lit(0)) for x in "ab"))
    enough = (100 + percent) * (F.col("common") + missing + F.col("rest")) >= percent * F.col("sizes")
    return pairs.where((F.col("counted") + missing >= F.col("matches")) & enough).select("a", "b", "ca", "cb", "common")


def _changes(percent: int):
    """What each text of a crowd has changed against its hub: one row for each shingle that only one of them has.

    With changes x and y of two texts, these differ in ``len(x) + len(y) - 2 * len(x & y)`` shingles. So texts that are
    both similar to the hub are in one group anyway, and others have to share some changes. ``short`` is how many of a
    text's changes, in any common order, hold a shared one if the other text isn't similar to the hub, ``long`` if it is.
    ``linked`` marks one row of each text that is similar to the hub.
    """
    both, apart = 100 + percent, 100 - percent

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs, texts = ((s for _, s in shingle_sets(batch.column(c))) for c in ("text_a", "text_b"))
            places, parts, size = [], [], 0
            for row, (hub, text) in enumerate(zip(hubs, texts, strict=True)):
                changed = np.setxor1d(hub, text, assume_unique=True)
                n, excess = len(changed), both * len(changed) - apart * len(text)
                far = excess > apart * len(hub)
                short = n - (excess + apart * len(hub)) // (2 * both)
                long = n + 1 + (apart * len(hub) - excess) // (both + apart) if far else 0
                places.append(row)
                parts.append((changed.view(np.int64), n, len(text), far, short, long))
                size += n
                if size > INDEX_ROWS or row == len(batch) - 1:
                    yield _change_batch(batch, places, parts)
                    places, parts, size = [], [], 0

    return rows


def _change_batch(batch: pa.RecordBatch, places: list[int], parts: list[tuple]) -> pa.RecordBatch:
    changed, *numbers = zip(*parts, strict=True)
    lengths = numbers[0]
    known = batch.select(["a", "b", "component"]).take(pa.array(np.repeat(places, lengths), pa.int64()))
    columns = [np.repeat(np.array(v), lengths) for v in numbers]
    linked = np.zeros(sum(lengths), bool)
    linked[np.cumsum((0, *lengths[:-1]))] = ~np.array(numbers[2])
    return pa.record_batch([*known.columns, *map(pa.array, (np.concatenate(changed), *columns, linked))], _CHANGE_COLUMNS)


def _crowd_candidates(hubs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar among the nodes of each hub, from what they changed against it; rows as in :func:`_candidates`."""
    pairs = hubs.where("hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b"), "component")
    schema = "hub long, node long, component long, change long, changes long, size long, far boolean, short long, long long, linked boolean"
    changes = _with_both(pairs, texts, "text").mapInArrow(_changes(percent), schema)
    # Rare changes come first; most are in one text only, and can't be shared.
    changes = changes.withColumn("n", F.count("*").over(Window.partitionBy("hub", "change"))).where("n > 1 or linked")
    node = Window.partitionBy("hub", "node")
    place = F.col("changes") - F.count("*").over(node) + F.row_number().over(node.orderBy("n", "change"))
    changes = changes.withColumn("place", place).where("linked or place <= greatest(short, long)")
    changes = changes.withColumn("early", F.expr("place <= short")).withColumn("rest", F.expr("changes - place"))
    changes = _stored(changes.drop("n", "place", "short", "long"), "ngram-changes")

    x, y = changes.where("far").alias("x"), changes.where("early").alias("y")
    near = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    same = (F.col("x.hub") == F.col("y.hub")) & (F.col("x.change") == F.col("y.change"))
    found = x.join(y, same & near & F.expr("x.node != y.node and x.component != y.component and (x.early or not y.far)"))
    found = found.groupBy("x.hub", "x.node", "y.node", "x.component", "y.component").agg(
        F.count("*").alias("common"),
        F.min(F.least("x.rest", "y.rest")).alias("rest"),
        F.max(F.expr("x.changes + y.changes")).alias("changes"),
        F.max(F.expr("x.size + y.size")).alias("sizes"),
    ).toDF("hub", "p", "q", "cp", "cq", "common", "rest", "changes", "sizes")
    least = F.col("changes") - 2 * (F.col("common") + F.col("rest"))
    found = found.where((100 + percent) * least <= (100 - percent) * F.col("sizes")).select("p", "q", "cp", "cq", "common")

    own = hubs.where("hub = node").select("hub", F.col("component").alias("other"))
    direct = changes.where("linked").join(own, "hub").where("component != other")
    found = found.unionByName(direct.select(F.col("hub").alias("p"), F.col("node").alias("q"), F.col("other").alias("cp"),
        F.col("component").alias("cq"), F.col("size").alias("common")))
    a, b = F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")
    ca, cb = F.when(F.col("p") < F.col("q"), F.col("cp")).otherwise(F.col("cq")), F.when(F.col("p") < F.col("q"), F.col("cq")).otherwise(F.col("cp"))
    return found.select(a, b, ca.alias("ca"), cb.alias("cb"), "common").groupBy("a", "b", "ca", "cb").agg(F.max("common").alias("common"))


def similar_nodes(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``(node, component)`` of every node linked with a smaller one, directly or through others."""
    index = docs.select("text").mapInArrow(_index(shingle_frequencies(docs), percent), "token long, node long, info long")
    token = Window.partitionBy("token")
    entry = F.struct("node", "info")
    shared = index.select("*", F.min(entry).over(token).alias("hub"), F.max("node").over(token).alias("last"), F.count("*").over(token).alias("n"),
        F.min(F.struct(_place("info").alias("order"), "node", "info")).over(token).alias("central"),
        F.min(F.struct(F.xxhash64("token", "node").alias("order"), "node", "info")).over(token).alias("other"))
    # The less a copy was changed, the fewer tokens of its own stand before those of the crowd, and the more others are similar to it.
    other = F.when(F.col("token") % 2 == 0, F.struct("central.node", "central.info")).otherwise(F.struct("other.node", "other.info"))
    hub = F.when(F.col("n") < CROWD, F.col("hub")).otherwise(other)
    center = F.when(F.col("n") >= LARGE_CROWD, F.col("central.node"))
    shared = _stored(shared.where("hub.node != last").select("token", "node", "info", "n", hub.alias("hub"), center.alias("center")), "ngram-index")

    size, hub_size = F.shiftright("info", 32), F.shiftright("hub.info", 32)
    near = 100 * F.least(size, hub_size) >= percent * F.greatest(size, hub_size)
    first = shared.where("node != hub.node").where(near).groupBy(F.col("hub.node").alias("a"), F.col("node").alias("b")).agg(
        F.count("*").alias("count"), F.max(F.col("n") >= CROWD).alias("crowd")
    )
    ranked = F.reverse(F.array_sort(F.collect_list(F.struct("count", "crowd", "a"))))
    first = first.groupBy("b").agg(ranked.alias("hubs"), F.max("crowd").alias("crowd"))
    first = first.select(F.explode(F.slice("hubs", 1, F.when(F.col("crowd"), CROWD_HUBS).otherwise(1))).alias("hub"), "b")
    first = first.select(F.least("hub.a", "b").alias("a"), F.greatest("hub.a", "b").alias("b")).distinct()
    first = _stored(first, "ngram-pairs")
    links = _verified(_texts(docs, first), first, percent)

    found = connected_components(links)
    grouped = shared.drop("hub", "n").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = grouped.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    grouped = grouped.join(split.select("token"), "token").distinct()
    crowded = grouped.where("center is not null")
    hubs = _stored(crowded.select(F.col("center").alias("hub"), "node", "component").distinct(), "ngram-hubs")
    a, b = (
        grouped.where("center is null").select("token", F.col("node").alias(x), F.col("info").alias(f"info_{x}"), F.col("component").alias(f"c{x}"))
        for x in "ab"
    )
    pairs = a.join(b, "token").where("a < b and ca != cb")
    rest = _candidates(pairs, crowded.groupBy("node").agg(F.count("*").alias("crowded")), percent)
    rest = _stored(rest.join(first, ["a", "b"], "left_anti"), "ngram-pairs")
    texts = _texts(docs, rest.select("a", "b").unionByName(hubs.select(F.col("hub").alias("a"), F.col("node").alias("b"))))
    within = _crowd_candidates(hubs, texts, percent).join(first, ["a", "b"], "left_anti")
    rest = rest.unionByName(_stored(within, "ngram-crowds"))

    # Two groups are most likely linked by the members that share most.
    groups = F.least("ca", "cb").alias("x"), F.greatest("ca", "cb").alias("y")
    best = rest.groupBy(*groups).agg(F.max(F.struct("common", "a", "b")).alias("pair")).select("pair.a", "pair.b")
    best = _stored(best, "ngram-best")
    links = links.unionByName(_verified(texts, best, percent))
    left = _across(rest, connected_components(links)).select("a", "b").join(best, ["a", "b"], "left_anti")
    return connected_components(links.unionByName(_verified(texts, _stored(left, "ngram-left"), percent)))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with the group of near duplicates it belongs to.

    Returns doc_id, n_shingles (distinct 5-word shingles) and component_id, the
    smallest doc_id that can be reached by links of at least ``percent`` Jaccard
    similarity. Letters A-Z are folded. A text without words, or a null one, has no
    shingles and is its own group. Rows that repeat a doc_id are judged by their
    own texts; a null doc_id stays null unless its group has another one.
    """
    nodes = _stored(with_nodes(docs.select("doc_id", "text"), ["doc_id"]), "ngram-nodes")
    grouped = nodes.join(similar_nodes(docs, percent).withColumnRenamed("node", "_node"), "_node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "_node"))
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", F.col("_shingles").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with all its columns; texts without words all stay.

    The document with the smallest doc_id stays (a null id counts as the largest).
    """
    groups = similar_nodes(docs, percent).withColumnRenamed("node", "_node")
    nodes = with_nodes(docs.select("doc_id", "text"), ["doc_id"]).where("_node is not null")
    nodes = nodes.join(groups, "_node", "left")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_node")
    keeper = nodes.groupBy(F.coalesce("component", "_node").alias("component")).agg(F.min(order).alias("k"))
    keeper = keeper.select(F.col("k._node").alias("_node"), F.col("k.doc_id").alias("_keeper"))
    worded = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    kept = with_nodes(docs.where(worded), docs.columns).join(keeper, "_node").where("doc_id <=> _keeper").dropDuplicates(["_node"])
    return kept.select(docs.columns).unionByName(docs.where(~worded))
