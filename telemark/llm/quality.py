"""Quality rules: repetition and symbol counts, then a likelihood-ratio test.

Word and word-pair counts over hashed buckets, more of them for a larger corpus, give
two multinomials, one of trusted documents and one of the whole corpus. A document's verdict is its mean
log-likelihood ratio between them against a fixed threshold. All of it is built-in
column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.llm.words import WORD_PATTERN

#: Buckets for n distinct words and word pairs: this many times the root of n. With a number that
#: doesn't grow, frequent ones collide more in a larger corpus and all texts score alike; with one
#: in proportion to n, rare ones get buckets of their own and only texts of the target pass.
BUCKETS_PER_ROOT = 32
#: Distinct hashes are counted among those divisible by this.
HASHES_PER_COUNTED = 16
LEAST_SCORE = -0.1
#: How many trusted documents are learned from at most.
TRUSTED_DOCUMENTS = 100_000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def word_hashes(words: Column) -> Column:
    """A 64-bit hash of each word, from which those of pairs and windows are made."""
    return F.transform(words, lambda w: F.xxhash64(w))


def repeated_words(words: Column) -> Column:
    """Words in 3-word windows that a text holds twice or more, the first included; ``words`` are their hashes.

    Windows are sorted with their positions, so that equal ones are neighbours: first by 33 bits of
    their hash, which share a number with the position, then those that agree in these by all 64.
    """

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def beside_equal(s: Column, key) -> Column:
        same = lambda x, i: (key(F.get(s, i - 1)) == key(x)) | (key(F.get(s, i + 1)) == key(x))
        return F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False)))

    def alike(h: Column) -> Column:
        short = F.sort_array(F.transform(h, lambda x, i: F.shiftleft(F.shiftright(x, 31), 31).bitwiseOR(i)))
        places = _let(short, lambda s: beside_equal(s, lambda x: F.shiftright(x, 31)))
        at = lambda x: x.bitwiseAND((1 << 31) - 1).cast("int")
        return F.sort_array(F.transform(places, lambda x: F.struct(F.get(h, at(x)).alias("h"), at(x).alias("i"))))

    def twice(s: Column) -> Column:
        return F.array_sort(F.transform(beside_equal(s, lambda x: x["h"]), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        width = lambda x, i: F.coalesce(F.least(F.get(starts, i + 1) - x, F.lit(3)), F.lit(3))
        return F.aggregate(F.transform(starts, width), F.lit(0), lambda a, x: a + x)

    # Most texts repeat nothing, which is cheaper to see than to sort.
    differ = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    count = _let(
        words, lambda w: _let(hashes(w), lambda h: F.when(differ(h), 0).otherwise(_let(alike(h), lambda s: _let(twice(s), covered))))
    )
    return F.when(F.size(words) >= 4, count).otherwise(0).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.regexp_like(x, F.lit(WORD_PATTERN)))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def gram_hashes(words: Column) -> Column:
    """Hashes of a text's words and of its pairs of neighbouring words, from those of its words."""
    pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    return F.concat(words, F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def bucket_count(docs: DataFrame) -> int:
    """How many buckets the words and word pairs of ``docs`` are counted in.

    Every text is read; of the hashes, one in ``HASHES_PER_COUNTED`` stands for the others.
    """
    counted = lambda words: F.filter(gram_hashes(words), lambda gram: F.pmod(gram, F.lit(HASHES_PER_COUNTED)) == 0)
    grams = docs.select(F.explode(_let(word_hashes(words_of(F.col("text"))), counted)).alias("gram"))
    distinct = HASHES_PER_COUNTED * grams.agg(F.approx_count_distinct("gram")).first()[0]
    return 1 + int(BUCKETS_PER_ROOT * math.sqrt(distinct))


def trusted_sample(trusted: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """The distinct ids of ``trusted(doc_id)`` with the lowest hashes, ``most`` at most."""
    ids = trusted.where("doc_id is not null").select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def bucket_weights(docs: DataFrame, sample: DataFrame, buckets: int) -> list[float]:
    """Log ratio of each bucket's share of the trusted text to its share of the whole corpus, both smoothed.

    ``sample`` goes to every task, so that no text travels. The result has one number a bucket.
    """
    marked = docs.select("doc_id", "text").join(F.broadcast(sample.withColumn("trusted", F.lit(1))), "doc_id", "left")
    grams = marked.select("trusted", F.explode(_let(word_hashes(words_of(F.col("text"))), gram_hashes)).alias("gram"))
    counts = grams.groupBy(F.pmod("gram", F.lit(buckets)).alias("id")).agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    rows = docs.sparkSession.range(buckets).join(counts, "id", "left").fillna(0).agg(
        F.sum("raw"), F.sum("target"), F.sort_array(F.collect_list(F.struct("id", F.log((F.col("target") + 1) / (F.col("raw") + 1)).alias("log"))))["log"]
    )
    raw, target, logs = rows.first()
    shift = math.log((raw + buckets) / (target + buckets))
    return [x + shift for x in logs]


def likelihood_ratio(words: Column, weights: list[float]) -> Column:
    """The mean weight of a text's words and pairs of neighbouring words, from the words' hashes; null without words."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    add = lambda total, gram: total + F.get(table, F.pmod(gram, F.lit(len(weights))).cast("int"))
    return _let(words, lambda w: F.try_divide(F.aggregate(gram_hashes(w), F.lit(0.0), add), F.greatest(2 * F.size(w) - 1, F.lit(0))))


def quality_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Judge every document of ``docs(doc_id, text)`` by what the documents of ``trusted(doc_id)`` are like.

    Returns doc_id; n_words; word_chars, the characters in words; n_symbols, those of
    ``#*$%&|<>``; n_dup_lines; n_repeat_words; base_failed, for fewer than 50 words or more
    than half of them in repeated windows; score, the mean log-likelihood ratio of the
    document's words and word pairs (null without words); and kept, whether it passed the
    base and scores ``least_score`` or more. A null text counts as an empty one and fails.
    """
    weights = bucket_weights(docs, trusted_sample(trusted), bucket_count(docs))
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", text.alias("text"), word_hashes(words_of(text)).alias("words")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        likelihood_ratio(F.col("words"), weights).alias("score"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= least_score, F.lit(False))
    )
