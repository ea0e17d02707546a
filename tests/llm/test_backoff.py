"""Backoff scores against a dictionary model that is summed over its whole vocabulary."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from telemark.llm import backoff, words


def shares(counts: Counter) -> dict[int, float]:
    """What each small count keeps."""
    of = Counter(counts.values())
    try:
        common = 6 * of[6] / of[1]
        kept = {r: ((r + 1) * of[r + 1] / (r * of[r]) - common) / (1 - common) for r in range(1, 6)}
        if all(0 < x < 1 for x in kept.values()):
            return kept
    except ZeroDivisionError:
        pass
    return {r: (r - 0.5) / r for r in range(1, 6)}


class Plain:
    """The same model over dictionaries; None is any unknown word."""

    def __init__(self, texts: list[list[str]]):
        self.words = Counter(w for t in texts for w in t)
        self.pairs = Counter(p for t in texts for p in zip(["end", *t], t))
        self.before = Counter(v for t in texts for v in ["end", *t[:-1]])
        self.kept = shares(self.words), shares(self.pairs)

    def alone(self, word: str | None) -> float:
        if word in self.words:
            n = self.words[word]
            return self.kept[0].get(n, 0.99) * n / self.words.total()
        return 1 - sum(self.alone(w) for w in self.words)

    def after(self, before: str, word: str | None) -> float:
        if before not in self.before:
            return self.alone(word)
        if (before, word) in self.pairs:
            n = self.pairs[before, word]
            return self.kept[1].get(n, 0.99) * n / self.before[before]
        followers = [w for v, w in self.pairs if v == before]
        left = 1 - sum(self.after(before, w) for w in followers)
        return left / (1 - sum(self.alone(w) for w in followers)) * self.alone(word)


def documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(30)]
    rows = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(30)], k=rng.randint(0, 25)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "  \n"), (203, "new words w1 W1"), (204, "ever after"), (None, "w1 w2"), (None, "w1 w2")]
    return rows + [(7, rows[7][1]), (205, "a b " * 300), (206, "other a b w9"), (206, "other a b w9")]


@pytest.mark.parametrize("part,frequent", [(1 << 20, 1 << 18), (50, 8), (300, 0)])
def test_scores_match_a_dictionary_model(spark, monkeypatch, part, frequent):
    monkeypatch.setattr(backoff, "PART_TOKENS", part)
    monkeypatch.setattr(backoff, "FREQUENT_WORDS", frequent)
    rows = documents(3)
    test = lambda i: i is not None and i % 3 == 1 or i == 206
    cut = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), "end"]
    model = Plain([cut(text) for i, text in rows if not test(i)])
    for before in [*model.before, "never seen"]:
        assert sum(model.after(before, w) for w in [*model.words, None]) == pytest.approx(1)

    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, word string").repartition(4)
    got = backoff.backoff_scores(docs, (F.col("doc_id") % 3 == 1) | (F.col("doc_id") == 206)).collect()
    total, distinct = model.words.total(), len(model.words)
    want = []
    for i, text in rows:
        own = cut(text)
        base = sum(math.log10((model.words[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        known = [w if w in model.words else None for w in own]
        score = sum(math.log10(model.after(v, w)) for v, w in zip(["end", *own], known))
        want.append((i, test(i), len(own), sum(w in model.words for w in own), total, base, score))
    order = lambda r: (str(r[0]), r[2], r[5])
    for g, w in zip(sorted(got, key=order), sorted(want, key=order), strict=True):
        assert tuple(g) == pytest.approx(w)


def test_without_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert backoff.backoff_scores(empty, F.lit(False)).count() == 0
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = backoff.backoff_scores(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)


def test_a_part_is_answered_in_small_batches(monkeypatch):
    monkeypatch.setattr(backoff, "ANSWER_ROWS", 10)
    ids = backoff.WordIds(pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}))
    texts = [" ".join(f"w{i * j}" for j in range(20)) for i in range(30)]
    docs = pa.record_batch({"text": texts, "key": range(30), "held_out": [i % 3 == 0 for i in range(30)]})
    dealt = backoff._deal(1, np.zeros(0, np.uint64), ids)(iter([docs]))
    answers = list(backoff._answer(dealt))
    assert max(map(len, answers)) == 10
    counts = pa.Table.from_batches(answers).filter(pc.field("kind") == "pair")["n"]
    assert pc.sum(counts).as_py() == 20 * 21


def test_words_are_counted_over_many_texts_at_once(monkeypatch):
    monkeypatch.setattr(words, "_CHUNK_BYTES", 64)
    texts = [" ".join(f"w{j}" for j in range(i % 20)) for i in range(200)]
    counted = pa.Table.from_batches(backoff._count_words(iter([pa.record_batch({"text": texts[:100]}), pa.record_batch({"text": texts[100:]})])))
    assert len(counted) == len(set(counted["word"].to_pylist())) == 20
    assert pc.sum(counted["n"]).as_py() == sum(len(t.split()) + 1 for t in texts)


def test_ids_of_words_whose_hashes_begin_alike():
    known = [5, 6, 7, -3, -2, 1 << 62, (1 << 62) + 1, -(1 << 63)]
    ids = backoff.WordIds(pa.table({"word": pa.array(known, pa.int64()), "n": range(8, 0, -1)}))
    asked = np.array([*known[::-1], -1, 4, 1 << 61, (1 << 62) + 2, (1 << 63) - 1])
    assert ids(asked).tolist() == [*range(7, -1, -1), *asked[8:].tolist()]
