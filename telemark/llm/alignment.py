"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes. The byte offsets where tokens of both end part a text
into groups, and two tokens are linked where their bytes overlap. The common offsets are
found by a galloping intersection: the tokenizer with fewer tokens drives an exponential and
then a binary search into the ends of the other one. The place that each search finds also
tells which tokens of the longer list a token of the shorter one overlaps.

Links are counted over the whole corpus, to tell each token's usual partner. Counts of
frequent pairs go to every task, in a table of bounded size; the others are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemark.llm.tokens import byte_level_bytes, default_tokenizer_path, piece_bytes, plain_text_encoder
from telemark.sources.storage import new_run_folder

#: Texts are aligned together up to so many bytes.
CHUNK_BYTES = 1 << 18
#: How many pairs' counts every task gets at most.
FREQUENT_PAIRS = 1 << 20
#: Ids have at most so many bits. A pair of them is one number, the first id in its upper half.
ID_BITS = 24
#: The columns that hold a text's linked pairs of ids and how often each occurs there.
LINKS = ["links_a", "links_b", "links_n"]

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links_a array<int>, links_b array<int>, links_n array<int>"
SUMS_SCHEMA = "count_sum long, n_best long, rest array<long>, rest_n array<int>"


def default_piece_model_path() -> str:
    """The 32k piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Where each of ``short`` has its first equal or greater value in ``long``.

    Both are ascending, cover the same range and have the same last value. Each search starts
    at the value's share of the way, doubles its step until the value is enclosed, and halves
    what is enclosed.
    """
    guess = np.arange(len(short)) * len(long) // max(len(short), 1)
    low, high = guess - 1, guess
    for place, step, beyond in ((low, -1, np.greater_equal), (high, 1, np.less)):
        open_, width = np.arange(len(short)), 1
        while len(open_):
            at = place[open_]
            open_ = open_[(at >= 0) & beyond(long[at], short[open_])]
            place[open_] = np.clip(place[open_] + step * width, -1, len(long) - 1)
            width *= 2
    while True:
        open_ = np.flatnonzero(high - low > 1)
        if not len(open_):
            return high
        middle = (low[open_] + high[open_]) // 2
        less = long[middle] < short[open_]
        low[open_[less]] = middle[less]
        high[open_[~less]] = middle[~less]


@dataclass
class Alignment:
    """Groups end at tokens ``group_a`` and ``group_b``; token ``i`` of the shorter list overlaps those from ``first[i]`` to ``last[i]``."""

    group_a: np.ndarray
    group_b: np.ndarray
    first: np.ndarray
    last: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Align two ascending lists of token ends over the same bytes."""
    swapped = len(ends_a) > len(ends_b)
    short, long = (ends_b, ends_a) if swapped else (ends_a, ends_b)
    last = gallop(short, long)
    common = long[last] == short if len(short) else np.zeros(0, bool)
    first = np.zeros_like(last)
    first[1:] = last[:-1] + common[:-1]
    groups = np.flatnonzero(common), last[common]
    return Alignment(*(groups[::-1] if swapped else groups), first, last)


def linked(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Both ids of every link, in the order of the text."""
    count = found.last - found.first + 1
    short = np.repeat(np.arange(len(count)), count)
    long = np.arange(len(short)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(found.first, count)
    a, b = (long, short) if len(ids_a) > len(ids_b) else (short, long)
    return ids_a[a], ids_b[b]


class Tokenizers:
    """A byte-level and a piece tokenizer with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.encode = plain_text_encoder(byte_level), lambda text: np.array(model.encode(text), np.uint32)
        self.bytes = [np.array(x, object) for x in (byte_level_bytes(byte_level), piece_bytes(model))]
        self.sizes = [np.array([len(t) for t in x], np.int64) for x in self.bytes]
        # A token's id as text with what can follow it: a token of its group, the other side, the next group.
        size = max(map(len, self.bytes))
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)
        self.size = size

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids, or none if their bytes aren't a space and the text."""
        if text:
            want = b" " + text.encode()
            a, b = self.encode[0](" " + text), self.encode[1](text)
            if b"".join(self.bytes[1][b]) == want and b"".join(self.bytes[0][a]) == want:
                return a, b
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def written(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> np.ndarray:
        """Both sides' ids in the order of the groups, each with the mark that follows it."""
        before_b = np.searchsorted(found.group_a, np.arange(len(a)))
        before_a = np.searchsorted(found.group_b, np.arange(len(b)))
        starts_b = np.append(0, found.group_b + 1)
        marked = np.empty(len(a) + len(b), np.int64)
        place_a = np.arange(len(a)) + starts_b[before_b]
        place_b = np.arange(len(b)) + found.group_a[before_a] + 1
        marked[place_a], marked[place_b] = a, b
        marked[place_a[found.group_a]] += self.size
        marked[place_b[found.group_b]] += 2 * self.size
        return self.names[marked]


def _counted(a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> list[pa.ListArray]:
    """The distinct pairs among each text's links, and how often each occurs there; a text has ``lengths`` links."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    found, n = np.unique((text << 2 * ID_BITS) + (a.astype(np.int64) << ID_BITS) + b, return_counts=True)
    bounds = np.searchsorted(found, np.arange(len(lengths) + 1) << 2 * ID_BITS).astype(np.int32)
    ids = (1 << ID_BITS) - 1
    return [pa.ListArray.from_arrays(bounds, x.astype(np.int32)) for x in (found >> ID_BITS & ids, found & ids, n)]


def _align(byte_level: str, pieces: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(byte_level, pieces)

        def aligned(doc_ids: list, ids: list) -> pa.RecordBatch:
            # Texts are aligned as one; each of them ends a group.
            a, b = (np.concatenate([x[side] for x in ids]) for side in (0, 1))
            n_a, n_b = (np.array([len(x[side]) for x in ids]) for side in (0, 1))
            found = align(np.cumsum(both.sizes[0][a]), np.cumsum(both.sizes[1][b]))
            n_groups = np.diff(np.searchsorted(found.group_a, np.cumsum(n_a)), prepend=0)
            names, stops = both.written(a, b, found).tolist(), np.cumsum(n_a + n_b).tolist()
            texts = ["".join(names[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]
            links = _counted(*linked(a, b, found), n_a + n_b - n_groups)
            columns = [pa.array(doc_ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(texts), *links]
            return pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", *LINKS])

        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                doc_ids.append(doc_id)
                ids.append(both.ids(text))
                size += len(text or "")
                if size > CHUNK_BYTES or len(ids) >= 10_000:
                    yield aligned(doc_ids, ids)
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield aligned(doc_ids, ids)

    return rows


def aligned_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align the tokens of every text of ``docs(doc_id, text)``.

    Returns doc_id; n_a and n_b, how many tokens the byte-level and the piece tokenizer make;
    n_groups; groups, both sides' ids by group, as ``a1,a2|b1;a3|b2,b3``; and the distinct
    pairs of linked ids, in links_a and links_b, with how often each occurs, in links_n. The byte-level tokenizer gets a space and the text, as the piece
    tokenizer puts one there itself. A text that is null, empty, or that a tokenizer doesn't
    give back byte by byte has no tokens.
    """
    paths = byte_level or default_tokenizer_path(), pieces or default_piece_model_path()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_align(*paths), ALIGNED_SCHEMA)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a bounded number of links, or one text's, with their pairs and how often each occurs."""
    for batch in batches:
        ends = np.cumsum(batch.column("links_a").value_lengths().to_numpy())
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + CHUNK_BYTES, "right")), start + 1)
            part = batch.slice(start, stop - start)
            a, b, n = (part.column(c).flatten().to_numpy() for c in LINKS)
            yield part, (a.astype(np.int64) << ID_BITS) + b, n
            start = stop


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in ``links(links_a, links_b, links_n)``, and whether that is the most of its second id.

    Returns pair, n and best. Each task counts before the counts travel.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pairs, n in _slices(batches):
            found, at = np.unique(pairs, return_inverse=True)
            yield pa.record_batch([found, np.bincount(at, n, len(found)).astype(np.int64)], ["pair", "n"])

    counts = links.select(LINKS).mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = _stored(counts.withColumn("second", F.col("pair").bitwiseAND((1 << ID_BITS) - 1)), "token-pairs")
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    return counts.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _summed(pairs: np.ndarray, n: np.ndarray, best: np.ndarray, kept: list[str]):
    """Add up the counts of each row's frequent pairs and hand on its other pairs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, wanted, times in _slices(batches):
            bounds = np.append(0, np.cumsum(part.column("links_a").value_lengths().to_numpy()))
            at = np.searchsorted(pairs, wanted)
            known = pairs[at] == wanted
            sums = [np.append(0, np.cumsum(np.where(known, values[at] * times, 0)))[bounds] for values in (n, best)]
            others = np.append(0, np.cumsum(~known))[bounds].astype(np.int32)
            rest = [pa.ListArray.from_arrays(others, x[~known]) for x in (wanted, times)]
            columns = [*(part.column(c) for c in kept), *map(np.diff, sums), *rest]
            yield pa.record_batch(columns, [*kept, "count_sum", "n_best", "rest", "rest_n"])

    return rows


def frequent_pairs(counts: DataFrame, most: int) -> int:
    """The least power of two such that at most ``most`` pairs of ``counts(pair, n)`` occur so often."""
    total, least = 0, 1 << 62
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().collect()
    for power, pairs in sorted(sizes, reverse=True):
        total += pairs
        if total > most:
            break
        least = 1 << power
    return least


def with_link_counts(links: DataFrame, counts: DataFrame, most: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace the links by what :func:`pair_counts` says of them.

    Adds count_sum, the counts of all links of the row, and n_best, how many of them are the
    commonest of their second id. The pairs with the highest counts, ``most`` at most, go to
    every task; the others are joined.
    """
    least = frequent_pairs(counts, most)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    # A last entry that no pair equals ends every search inside the table.
    pairs, n, best = (np.append(table[c].to_numpy().astype(np.int64), end) for c, end in (("pair", 2**63 - 1), ("n", 0), ("best", 0)))
    rows = links.withColumn("row", F.monotonically_increasing_id())
    kept = [c for c in rows.columns if c not in LINKS]
    schema = StructType([*rows.select(kept).schema, *StructType.fromDDL(SUMS_SCHEMA)])
    summed = _stored(rows.mapInArrow(_summed(pairs, n, best, kept), schema), "token-sums")
    rest = summed.select("row", F.explode(F.arrays_zip("rest", "rest_n")).alias("r")).select("row", F.col("r.rest").alias("pair"), "r.rest_n")
    rest = rest.join(counts.where(F.col("n") < least), "pair").groupBy("row").agg(
        F.sum(F.col("n") * F.col("rest_n")).alias("more"), F.sum(F.when(F.col("best"), F.col("rest_n"))).alias("more_best")
    )
    found = summed.join(rest, "row", "left").withColumns(
        {
            "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)),
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
        }
    )
    return found.drop("row", "rest", "rest_n", "more", "more_best")


def tokenizer_alignment(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Compare two tokenizers on every text of ``docs(doc_id, text)``.

    Returns doc_id; n_a, n_b and n_groups as :func:`aligned_tokens`; n_links; n_best, the
    links whose pair is the commonest of its second id in the whole corpus, ties included;
    count_sum, the corpus-wide counts of all links; and groups_sha256, a digest of the
    groups' text, empty without tokens. One row per input row: repeated rows and null ids
    stay, and texts without tokens have zeros. An empty table gives no rows.
    """
    aligned = aligned_tokens(docs, byte_level, pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    n_links = (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links")
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", n_links, digest, *LINKS)
    aligned = _stored(aligned, "token-links")
    found = with_link_counts(aligned, pair_counts(aligned))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
