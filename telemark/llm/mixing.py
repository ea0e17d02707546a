"""Mixing sources to target weights with hash thresholds.

Every document has a 64-bit hash. A source takes its documents in hash order until
its word budget is met, but nothing is sorted: a histogram of words by source and
leading hash bits finds the bucket in which the budget ends, only that bucket is
split on further bits, and a filter on the hash takes the documents. Budgets are
nested, so a larger target keeps every document that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.words import WORD_PATTERN

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
#: Hash bits by which each histogram splits the bucket that the one before it found.
LEVEL_BITS = (16, 16, 31)
#: Tables of one row a source go to every task up to this many rows, so that documents don't meet by source.
MOST_SENT_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_hash(doc_id: Column, text: Column) -> Column:
    """63 hash bits of a document, by which every mix takes it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 1)


def _sent(sources: DataFrame) -> DataFrame:
    """``sources`` marked for broadcast if it has few rows; a join by source is left to Spark otherwise."""
    return F.broadcast(sources) if sources.limit(MOST_SENT_SOURCES + 1).count() <= MOST_SENT_SOURCES else sources


def source_targets(
    sources: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn. Together they
    get ``total_share`` of all words. No target exceeds ``most_repeats`` times the
    source's size; what a source can't take goes to the others by weight. One row a
    source is all that meets here.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = sources.withColumns(
        {"weight": F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")), "most": most_repeats * F.col("source_size").cast("double")}
    )
    # Those with the least room for their weight fill up first; the rest share what is left.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sources = sources.withColumns(
        {
            "left": total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)),
            "weights_left": F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    )
    rate = F.when(F.col("most") / F.col("weight") > F.col("left") / F.col("weights_left"), F.col("left") / F.col("weights_left"))
    sources = sources.withColumn("rate", F.max(rate).over(everything))
    target = F.least("most", F.coalesce(F.col("rate") * F.col("weight"), F.col("most")))
    return sources.select("source", "source_size", target.alias("target"))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's budget ends, from ``sizes(source, hash, size)`` and ``budgets(source, budget)``.

    Returns source, ``threshold`` (documents with a smaller hash are taken whole) and
    ``share``, the part to take of the documents whose hash equals it: one document,
    or several rows that are the same.
    """
    bits = 63
    at = budgets.select("source", "budget", F.lit(0).cast("long").alias("start"))
    for level in LEVEL_BITS:
        inside = sizes.join(_sent(at.withColumnRenamed("source", "_s")), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        if bits < 63:
            inside = inside.where(F.shiftright("hash", bits) == F.shiftright("start", bits))
        bits -= level
        bucket = F.shiftleft(F.shiftright("hash", bits), bits)
        histogram = inside.groupBy("source", bucket.alias("start")).agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
        order = Window.partitionBy("source").orderBy("start")
        histogram = histogram.withColumn("before", F.sum("words").over(order) - F.col("words"))
        ends = histogram.where("before <= budget").groupBy("source").agg(F.max_by(F.struct("start", "words", "before", "budget"), "start").alias("e"))
        at = ends.select("source", "e.start", (F.col("e.budget") - F.col("e.before")).alias("budget"), "e.words").checkpoint()
        last = at
        at = at.drop("words")
    share = F.when(F.col("words") > 0, F.least(F.lit(1.0), F.col("budget") / F.col("words"))).otherwise(0.0)
    return last.select("source", F.col("start").alias("threshold"), share.alias("share"))


def mix_plan(sizes: DataFrame, **options) -> DataFrame:
    """Per source: source_size, target, whole repeats of every document, threshold and share of one more."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, **options)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("long")).checkpoint()
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    ends = hash_thresholds(sizes, budgets).withColumnRenamed("source", "_s")
    return targets.join(ends, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")


def _planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    plan = _sent(plan.withColumnRenamed("source", "_s").checkpoint())
    part = F.when(F.col("_hash") < F.col("threshold"), 1.0).when(F.col("_hash") == F.col("threshold"), F.col("share")).otherwise(0.0)
    return docs.join(plan, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn("_part", part)


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` has doc_id, text and source. Returns doc_id, size (words), source_size,
    target (the source's) and taken, the words that the mix takes of the document with
    repeats counted. The document at a source's threshold is taken in part, so a
    source's sum misses its target by rounding only. Null and empty texts have size 0;
    a null source is a source. The result is the same on every run.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_hash(F.col("doc_id"), F.col("text")).alias("hash")).checkpoint()
    planned = _planned(sizes.withColumnRenamed("hash", "_hash"), mix_plan(sizes, **options))
    taken = F.col("whole") * F.col("size") + F.round(F.col("_part") * F.col("size")).cast("long")
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: whole documents with the columns of ``docs``, one row for each time one is taken.

    The document at a source's threshold is taken if at least half of it fits.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size"), document_hash(F.col("doc_id"), F.col("text")).alias("hash")).checkpoint()
    rows = docs.withColumn("_hash", document_hash(F.col("doc_id"), F.col("text")))
    times = F.col("whole") + F.when(F.col("_part") >= 0.5, 1).otherwise(0)
    planned = _planned(rows, mix_plan(sizes, **options)).withColumn("_times", times.cast("int")).where("_times > 0")
    return planned.withColumn("_time", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(docs.columns)
