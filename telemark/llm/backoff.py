"""Language-model scores of texts by Katz backoff over pairs of words.

A word that followed its predecessor in training has the Good-Turing discounted share of
that; any other one falls back to its own share of all words, times what the predecessor's discounts
left over. That weight is normalised exactly: the probabilities of all words after a
predecessor, with one for all unknown words, add up to 1. A text ends with a token of its own, which also
stands before the next text's first word.

Counts lie in tables over hashed words: words, pairs, and backoff weights. Pairs are
counted in parts of bounded size, dealt by hash, and each part answers the texts that ask for its pairs
at once, so that a token travels a single time. Pairs too frequent for a part, and the most
frequent words, go to every task in tables of bounded size; other words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.alignment import frequent_pairs
from telemark.llm.words import hashed_texts, mix
from telemark.sources.storage import new_run_folder

#: Counts up to this one are discounted by the Good-Turing estimate.
SMALL_COUNTS = 5
#: Larger counts are nearly right. They keep this share, so that every word leaves something for new successors.
LARGE_SHARE = 0.99
#: Tokens of a part of the pairs, and how many are dealt to parts at a time.
PART_TOKENS = 1 << 20
DEALT_TOKENS = 1 << 19
ANSWER_ROWS = 1 << 16
FREQUENT_WORDS = 1 << 18
_END = int(mix(np.array([1], np.uint64)).view(np.int64)[0])

#: How many of a text's pairs have each small count, one column a count.
_SMALL = [f"small_{n}" for n in range(1, SMALL_COUNTS + 1)]
ANSWERS = ", ".join(["kind string, key long, context long, word long, n long, value double", *(f"{c} int" for c in _SMALL)])


class WordIds:
    """Numbers for hashed words: their rank for the frequent ones, which are short to write, and the hash itself for others."""

    def __init__(self, table: pa.Table):
        """``table`` has word, its id and n, by id."""
        self.counts = table["n"].to_numpy()
        hashes = table["word"].to_numpy().view(np.uint64)
        self.ids = np.argsort(hashes)
        self.words = hashes[self.ids].view(np.int64)
        # Words are found by their first bits, which few of them share.
        bits = max(len(hashes), 1).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(hashes[self.ids] >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if not len(self.ids):
            return words
        first = (words.view(np.uint64) >> self.shift).view(np.int64)
        at = np.minimum(self.starts[first], len(self.ids) - 1)
        known = self.words[at] == words
        found = np.where(known, self.ids[at], words)
        left = np.flatnonzero(~known)
        at, end = at[left] + 1, self.starts[first[left] + 1]
        while len(left := left[more := at < end]):
            at, end = at[more], end[more]
            known = self.words[at] == words[left]
            found[left[known]] = self.ids[at[known]]
            left, at, end = left[~known], at[~known] + 1, end[~known]
        return found

    def known(self, ids: np.ndarray) -> np.ndarray:
        return (ids >= 0) & (ids < len(self.ids))


def tokens(column: pa.Array, ids: WordIds | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield for runs of rows: each token's row, the token before it, and the token; every text ends with one."""
    before = ids(np.array([_END]))[0] if ids else _END
    for first, words, bounds in hashed_texts(column, lower=True):
        lengths = np.diff(bounds) + 1
        found = np.full(lengths.sum(), _END, np.int64)
        inside = np.ones(len(found), bool)
        inside[np.cumsum(lengths) - 1] = False
        found[inside] = words.view(np.int64)
        found = ids(found) if ids else found
        yield np.repeat(np.arange(first, first + len(lengths)), lengths), np.append(before, found[:-1]), found


def _pair_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(contexts.view(np.uint64)) + words.view(np.uint64))


def _at(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a sorted table has each value, and whether it has it at all."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for _, _, words in tokens(batch.column("text")):
            held.append(words)
            size += len(words)
            if size > DEALT_TOKENS:
                yield pa.record_batch(list(np.unique(np.concatenate(held), return_counts=True)), ["word", "n"])
                held, size = [], 0
    if held:
        yield pa.record_batch(list(np.unique(np.concatenate(held), return_counts=True)), ["word", "n"])


def _count_pairs(big: np.ndarray, ids: WordIds):
    """Count the pairs of two words of ``big``, which has hashes in order; the result has ids."""
    numbers = ids(big)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, contexts, words in tokens(batch.column("text")):
                at, known = _at(big, np.append(contexts[:1], words))
                found, n = np.unique((at[:-1] * len(big) + at[1:])[known[:-1] & known[1:]], return_counts=True)
                yield pa.record_batch([numbers[found // len(big)], numbers[found % len(big)], n], ["context", "word", "n"])

    return rows


def _deal(parts: int, answered: np.ndarray, ids: WordIds):
    """Send each token with its context and its text's key to the part that has the pair."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(held: list) -> pa.RecordBatch:
            test, *columns = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            pairs = _pair_hashes(columns[1], columns[2])
            place = (pairs % np.uint64(parts)).astype(np.int64) * 2 + test
            place[_at(answered, pairs)[1]] = 2 * parts
            order = np.argsort(place, kind="stable")
            bounds = np.searchsorted(place[order], np.arange(2 * parts + 1))
            used = np.flatnonzero(np.diff(bounds))
            columns = [x[order] for x in columns]
            data = [pa.compress(np.concatenate([x[bounds[i] : bounds[i + 1]] for x in columns]), "zstd", asbytes=True) for i in used]
            values = [used >> 1, used % 2 == 1, np.diff(bounds)[used], data]
            return pa.record_batch(list(map(pa.array, values)), ["part", "held_out", "n", "data"])

        held, size = [], 0
        for batch in batches:
            keys, test = batch.column("key").to_numpy(), batch.column("held_out").to_numpy(zero_copy_only=False)
            for row, contexts, words in tokens(batch.column("text"), ids):
                held.append((test[row], keys[row], contexts, words))
                size += len(row)
                if size > DEALT_TOKENS:
                    yield dealt(held)
                    size = 0
        if held:
            yield dealt(held)

    return rows


def _blocks(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Keys, contexts and words of one part's tokens, and which of them are training."""
    dealt = pa.Table.from_batches(batches)
    sizes = dealt["n"].to_numpy()
    found = np.empty((3, sizes.sum()), np.int64)
    for end, n, data in zip(np.cumsum(sizes), sizes, dealt["data"], strict=True):
        found[:, end - n : end] = np.frombuffer(pa.decompress(data.as_buffer(), n * 24, "zstd"), np.int64).reshape(3, n)
    return found, np.repeat(~dealt["held_out"].to_numpy(), sizes)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one part's pairs, and tell each text what its tokens found.

    Kind ``pair`` has the counts in training; ``text`` has a text's sum of log counts, how many pairs were
    known and how many had each small count; ``new`` has every token whose pair is unknown.
    """
    (keys, contexts, words), trained = _blocks(batches)
    pairs = _pair_hashes(contexts, words)
    order = np.argsort(pairs)
    pairs = pairs[order]
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    del pairs
    counts = np.add.reduceat(trained[order], starts, dtype=np.int64)
    n = np.empty(len(keys), np.int32)
    n[order] = np.repeat(counts, np.diff(np.append(starts, len(keys))))
    first = order[starts][counts > 0]
    del order, starts
    yield from _answers("pair", context=contexts[first], word=words[first], n=counts[counts > 0])
    del first, counts
    new = n == 0
    yield from _answers("new", key=keys[new], context=contexts[new], word=words[new])
    del contexts, words
    texts, at = np.unique(keys[~new], return_inverse=True)
    known = n[~new]
    low = known <= SMALL_COUNTS
    small = np.bincount(at[low] * SMALL_COUNTS + known[low] - 1, minlength=len(texts) * SMALL_COUNTS)
    small = dict(zip(_SMALL, small.astype(np.int32).reshape(-1, SMALL_COUNTS).T, strict=True))
    yield from _answers("text", key=texts, n=np.bincount(at, minlength=len(texts)), value=np.bincount(at, np.log(known), len(texts)), **small)


def _answers(kind: str, **columns: np.ndarray | pa.Array) -> Iterator[pa.RecordBatch]:
    """Rows of one kind, in batches of bounded size."""
    fields = {"key": pa.int64(), "context": pa.int64(), "word": pa.int64(), "n": pa.int64(), "value": pa.float64()}
    fields |= dict.fromkeys(_SMALL, pa.int32())
    size = len(next(iter(columns.values())))
    for at in range(0, size, ANSWER_ROWS):
        rows = min(ANSWER_ROWS, size - at)
        values = [pa.array(columns[c][at : at + rows], t) if c in columns else pa.nulls(rows, t) for c, t in fields.items()]
        yield pa.record_batch([pa.repeat(kind, rows), *values], ["kind", *fields])


def _read_words(ids: WordIds, pairs: np.ndarray, pair_logs: np.ndarray, total: int, distinct: int):
    """What the tables at hand say of each text; words that they lack are handed on."""
    base, logs = np.log10((ids.counts + 0.5) / (total + 0.5 * (distinct + 1))), np.log(ids.counts)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, contexts, found in tokens(batch.column("text"), ids):
                first, row = row[0], row - row[0]
                size = row[-1] + 1
                known = ids.known(found)
                in_pairs, paired = _at(pairs, _pair_hashes(contexts, found))
                total_of = lambda where, values: np.bincount(row[where], values, size).astype(float)
                value = total_of(paired, pair_logs[in_pairs[paired]]) - total_of(known, logs[found[known]])
                rest = np.append(0, np.cumsum(np.bincount(row[~known], minlength=size))).astype(np.int32)
                part = batch.slice(first, size)
                columns = [*(part.column(c) for c in ("doc_id", "held_out", "key")), np.bincount(row), np.bincount(row[known], minlength=size)]
                columns += [total_of(known, base[found[known]]), value, pa.ListArray.from_arrays(rest, found[~known])]
                yield pa.record_batch(columns, ["doc_id", "held_out", "key", "n_tokens", "n_known", "base_score", "value", "rest"])

    return rows


@dataclass
class Discounts:
    """The share that each small count keeps."""

    small: list[float]

    def share(self, n: Column) -> Column:
        kept = F.lit(LARGE_SHARE)
        for count, share in enumerate(self.small, 1):
            kept = F.when(n == count, share).otherwise(kept)
        return kept


def good_turing(counts: DataFrame) -> Discounts:
    """Good-Turing discounts of ``counts(n)``, or half an occurrence each where the estimate isn't between 0 and 1."""
    found = dict(counts.where(F.col("n") <= SMALL_COUNTS + 1).groupBy("n").count().collect())
    r = np.arange(1, SMALL_COUNTS + 2)
    of = np.array([found.get(int(i), 0) for i in r], float)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = r[-1] * of[-1] / of[0]
        kept = (r[1:] * of[1:] / (r[:-1] * of[:-1]) - common) / (1 - common)
    usable = np.isfinite(kept).all() and (kept > 0).all() and (kept < 1).all()
    return Discounts((kept if usable else (r[:-1] - 0.5) / r[:-1]).tolist())


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_words(rows: DataFrame, words: DataFrame, ids: WordIds) -> DataFrame:
    """Join ``words(word, ...)``, with nulls for unknown words; the frequent ones go to every task."""
    frequent = F.col("word").between(0, len(ids.ids) - 1)
    others = rows.where(~frequent).join(words.where(~frequent), "word", "left")
    return rows.where(frequent).join(F.broadcast(words.where(frequent)), "word").unionByName(others)


def backoff_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs(doc_id, text)`` by a model of the texts that aren't ``held_out``.

    Returns doc_id; held_out (null counts as false); n_tokens, the words and an end; n_known, those
    that training has; train_tokens, all of training; base_score, a sum of log10 shares of single
    tokens with half an occurrence added; and score, the model's log10 probability of the text.
    Letters A-Z are folded. A null or empty text is an end alone; rows that repeat are trained on and scored
    each time. Without training texts every token is unknown and all scores are 0.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.xxhash64("doc_id", "text").alias("key"),
        "text",
    )
    training = docs.where(~F.col("held_out")).select("text")
    words = training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = _stored(words, "backoff-words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = frequent_pairs(words, FREQUENT_WORDS)
    # The frequent words are few enough to be ranked in one task.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "word")).cast("long") - 1
    ranked = words.where(F.col("n") >= least).select("word", rank.alias("id"), "n")
    ids = WordIds(ranked.toArrow().sort_by("id"))

    # Both words of a pair are at least as frequent as the pair.
    big = np.sort(words.where(F.col("n") >= PART_TOKENS).toArrow()["word"].to_numpy())
    words = words.join(F.broadcast(ranked.select("word", "id")), "word", "left").select(F.coalesce("id", "word").alias("word"), "n")
    hot = training.mapInArrow(_count_pairs(big, ids), "context long, word long, n long") if len(big) else None
    schema = "context long, word long, n long"
    hot = hot.groupBy("context", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= PART_TOKENS).toArrow() if hot else None
    hot_pairs = spark.createDataFrame(hot) if hot else spark.createDataFrame([], schema)
    hot_hashes = _pair_hashes(*(hot[c].to_numpy() for c in ("context", "word"))) if hot else np.zeros(0, np.uint64)
    order = np.argsort(hot_hashes)
    hot_logs = np.log(hot["n"].to_numpy()[order] * LARGE_SHARE) if hot else np.zeros(0)

    parts = 1 + total // PART_TOKENS
    dealt = docs.select("key", "held_out", "text").mapInArrow(_deal(parts, hot_hashes[order], ids), "part long, held_out boolean, n long, data binary")
    answers = _stored(dealt.groupBy("part").applyInArrow(_answer, ANSWERS), "backoff-pairs")
    pairs = answers.where("kind = 'pair'").select("context", "word", "n").unionByName(hot_pairs)

    # The share of a word on its own, and of all unknown ones together.
    alone = good_turing(words)
    words = words.withColumn("share", alone.share(F.col("n")) * F.col("n") / max(total, 1))
    unknown = 1 - (words.agg(F.sum("share")).first()[0] or 0.0)
    # What a word's discounts leave over goes to the words that never followed it, by their own shares.
    after = good_turing(pairs)
    followers = _with_words(pairs.withColumnRenamed("n", "times"), words, ids)
    left = followers.groupBy("context").agg(
        F.sum(F.col("times") * (1 - after.share(F.col("times")))).alias("left"), F.sum("share").alias("taken")
    )
    weight = F.log(F.col("left") / (1 - F.col("taken"))).alias("weight")
    words = words.join(left.select(F.col("context").alias("word"), weight), "word", "left")
    words = _stored(words.select("word", "n", F.log("share").alias("share"), "weight"), "backoff-weights")

    reader = _read_words(ids, hot_hashes[order], hot_logs, total, distinct)
    read = docs.mapInArrow(
        reader,
        "doc_id long, held_out boolean, key long, n_tokens long, n_known long, base_score double, value double, rest array<long>",
    )
    read = _stored(read, "backoff-texts")

    zero, none = F.lit(0.0), F.lit(0).cast("long")
    logs = sum((F.col(c) * math.log(share) for c, share in zip(_SMALL, after.small, strict=True)), F.col("value"))
    large = F.col("n") - sum(map(F.col, _SMALL))
    known = answers.where("kind = 'text'").select("key", (logs + large * math.log(LARGE_SHARE)).alias("value"))
    new = answers.where("kind = 'new'").select("key", F.explode(F.array(F.struct("word", F.lit(False).alias("before")), F.struct(F.col("context").alias("word"), F.lit(True).alias("before")))).alias("t"))
    new = _with_words(new.select("key", "t.*"), words, ids)
    new = new.select("key", F.when(F.col("before"), F.coalesce("weight", zero)).otherwise(F.coalesce("share", F.lit(math.log(unknown)))).alias("value"))
    rest = read.select("key", F.explode("rest").alias("word")).join(words.where(F.col("n") < least).select("word", "n"), "word", "left")
    count = F.coalesce("n", none)
    rest = rest.select(
        "key",
        (-F.log(F.greatest(count, F.lit(1)))).alias("value"),
        F.log10((count + 0.5) / (total + 0.5 * (distinct + 1))).alias("base"),
        F.when(count > 0, 1).otherwise(0).cast("long").alias("more"),
    )
    # Rows that repeat share a key: each gets its part of what was summed for all of them.
    sums = known.unionByName(new).select("key", "value", zero.alias("base"), none.alias("more"), none.alias("copies"))
    sums = sums.unionByName(rest.withColumn("copies", none))
    sums = sums.unionByName(read.select("key", zero.alias("value"), zero.alias("base"), none.alias("more"), F.lit(1).cast("long").alias("copies")))
    sums = sums.groupBy("key").agg(*(F.sum(c).alias(f"sum_{c}") for c in ("value", "base", "more", "copies")))
    found = read.join(sums, "key")
    return found.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.expr("sum_more div sum_copies")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("sum_base") / F.col("sum_copies")).alias("base_score"),
        ((F.col("value") + F.col("sum_value") / F.col("sum_copies")) / math.log(10)).alias("score"),
    )
