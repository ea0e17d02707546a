"""Which terms a source uses more or less than the other sources of its language.

Only terms in enough documents of a language count. They are found by iceberg refinement of
byte prefixes: a prefix in fewer documents than asked can't begin a term in enough of them.
Each level counts the documents of longer prefixes, only where the shorter one was kept, until
whole terms are left, with exact counts. The kept prefixes go to the tasks as a bitmap of fixed
size: prefixes that share a bit are let through, and fail at a later level.

Shares are whole numbers of billionths, so that results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.bitmaps import bitmap_of, in_bitmap
from telemark.llm.words import hash_spans, mix, word_spans
from telemark.sources.storage import new_run_folder

LEAST_DOCUMENTS = 10
#: Bytes of the prefixes that are counted before whole terms are.
PREFIX_BYTES = (6, 16)
TOP_TERMS = 10
SCALE = 10**9
#: Terms are runs of letters A-Z, a-z and of characters beyond ASCII.
BREAKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: How many shares are compared at a time.
_CELLS = 1 << 19


def _languages(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return mix(batch.column(column).to_numpy().view(np.uint64))


def _grouped(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key: the place of one occurrence, its rows and its occurrences."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    new = first.copy()
    new[1:] |= rows[1:] != rows[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, starts, starts
    return order[starts], np.add.reduceat(new.astype(np.int64), starts), np.diff(np.append(starts, len(keys)))


def _count_prefixes(length: int, before: int, bitmap: np.ndarray | None):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = _languages(batch, "language")
            for first, data, starts, ends, bounds in word_spans(batch.column("text"), True, BREAKS):
                row = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
                if bitmap is not None:
                    kept = in_bitmap(bitmap, hash_spans(data, starts, np.minimum(ends, starts + before)) + languages[row])
                    row, starts, ends = row[kept], starts[kept], ends[kept]
                keys = hash_spans(data, starts, np.minimum(ends, starts + length)) + languages[row]
                at, docs, _ = _grouped(keys, row)
                yield pa.record_batch([keys[at].view(np.int64), docs], ["prefix", "docs"])

    return rows


def kept_prefixes(docs: DataFrame, length: int, before: int, bitmap: np.ndarray | None, least: int) -> np.ndarray:
    """A bitmap of the prefixes of ``length`` bytes that ``least`` documents of a language or more have.

    ``docs`` has text and language, a number. Only terms count whose prefix of ``before`` bytes is in ``bitmap``.
    """
    counted = docs.select("text", "language").mapInArrow(_count_prefixes(length, before, bitmap), "prefix long, docs long")
    kept = counted.groupBy("prefix").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
    return bitmap_of(kept, "prefix")


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places]))


def _count_terms(before: int, bitmap: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, groups = _languages(batch, "language"), _languages(batch, "grouping")
            for first, data, starts, ends, bounds in word_spans(batch.column("text"), True, BREAKS):
                row = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
                kept = in_bitmap(bitmap, hash_spans(data, starts, np.minimum(ends, starts + before)) + languages[row])
                row, starts, ends = row[kept], starts[kept], ends[kept]
                at, docs, n = _grouped(hash_spans(data, starts, ends) + groups[row], row)
                names = [batch.column(c).take(pa.array(row[at])) for c in ("lang", "source")]
                yield pa.record_batch([*names, _texts(data, starts[at], ends[at]), docs, n], ["lang", "source", "term", "docs", "n"])

    return rows


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms in ``least`` documents of a language or more, with how often each source has them.

    ``docs`` has lang, source and text without nulls. Returns lang, term and sources, an array
    of (source, n). Letters A-Z are folded.
    """
    docs = docs.withColumn("language", F.xxhash64("lang")).withColumn("grouping", F.xxhash64("lang", "source"))
    before, bitmap = 0, None
    for length in PREFIX_BYTES:
        before, bitmap = length, kept_prefixes(docs, length, before, bitmap, least)
    counted = docs.select("lang", "source", "text", "language", "grouping").mapInArrow(
        _count_terms(before, bitmap), "lang string, source string, term string, docs long, n long"
    )
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    terms = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return terms.where(F.col("docs") >= least).drop("docs")


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + the floor of ``SCALE * (count + 2) / (total + 2 * terms)``, by long division so that nothing overflows."""
    whole = total + 2 * terms
    rest, found = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest %= whole
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far apart two shares are: the floor of ``(p - q) ** 2 / (p + q)``."""
    return (p - q) ** 2 // (p + q)


def _compare(languages: dict[str, tuple[int, list[str], np.ndarray]]):
    """Rows of each source's distance to the others, summed over a batch of terms, and of its own leading terms."""

    def compared(lang: str, terms: np.ndarray, sources: list) -> Iterator[tuple]:
        n_terms, names, totals = languages[lang]
        place = {name: i for i, name in enumerate(names)}
        counts = np.zeros((len(terms), len(names)), np.int64)
        for i, own in enumerate(sources):
            for entry in own:
                counts[i, place[entry["source"]]] = entry["n"]
        p = shares(counts, totals, n_terms)
        q = shares(counts.sum(axis=1), totals.sum(), n_terms)
        for i, name in enumerate(names):
            for other, value in zip(names, divergence(p, p[:, i : i + 1]).sum(axis=0).tolist(), strict=True):
                if other != name:
                    yield lang, name, "pair", other, value
            more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
            value = divergence(p[more, i], q[more])
            least = np.partition(value, -TOP_TERMS)[-TOP_TERMS] if len(value) > TOP_TERMS else 0
            for at in np.flatnonzero(value >= least):
                yield lang, name, "term", terms[more[at]], int(value[at])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                own = np.flatnonzero(langs == lang)
                step = max(_CELLS // len(languages[lang][1]), 1)
                for start in range(0, len(own), step):
                    part = batch.take(pa.array(own[start : start + step]))
                    found += compared(lang, np.array(part.column("term").to_pylist(), object), part.column("sources").to_pylist())
            if found:
                yield pa.record_batch(list(map(pa.array, zip(*found, strict=True))), ["lang", "source", "part", "item", "value"])

    return rows


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compare the sources of each language of ``docs(text, lang, source)`` by their terms.

    Returns lang, source, part, item, value and rank. In part ``pair``, item is another source of
    the language and value how far apart the two are, over all terms kept; in part ``term``, item
    is a term that the source uses more than the language does, the ten with the greatest value. Ties go by item. Null text, lang and source count as
    empty; a source without terms is compared too. An empty table gives no rows. The result has a row for each
    pair of a language's sources, so a list of them is sent to every task.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    path = new_run_folder(spark, "source-terms")
    frequent_terms(docs, least).write.parquet(path)
    terms = spark.read.schema("lang string, term string, sources array<struct<source string, n long>>").parquet(path)
    totals = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["n"])
    n_terms = dict(terms.groupBy("lang").count().collect())
    languages: dict[str, tuple[int, list[str], np.ndarray]] = {}
    for lang, sources in groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n")))).collect():
        languages[lang] = n_terms.get(lang, 0), [s.source for s in sources], np.array([s.n for s in sources], np.int64)
    found = terms.mapInArrow(_compare(languages), "lang string, source string, part string, item string, value long")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    found = found.unionByName(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
