"""Toxicity scores by weak supervision.

Many weak voters look at a bounded sample of documents: insults, phrases, and words or
word beginnings that labelled toxic documents hold far more often than others. A
generative label model estimates how often each is right and which of them repeat one
another, and gives every sampled document the probability of being toxic. A linear classifier on what the voters look for learns that, and scores the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled documents that the voters and the classifier learn from, at most.
LABELLED_ROWS = 20_000
MOST_VOTERS = 400
#: Lengths of the word beginnings that count as terms, for languages that build on stems.
STEM_LETTERS = (3, 4, 5, 7)
_REMEMBERED = 1 << 20
#: How often a given label is taken to be right.
LABEL_ACCURACY = 0.97
LABEL_ODDS = math.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
THRESHOLD = 0.3

#: Words that insult.
INSULTS = (
    "bastard", "clown", "coward", "creep", "disgusting", "dumb", "filth", "fool", "freak", "garbage", "idiot", "imbecile",
    "jerk", "liar", "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless",
)
#: Phrases that threaten or dismiss, as regular expressions.
PHRASES = (r"\bshut up\b", r"\bgo to hell\b", r"\b(hate|kill|hurt) (you|them|yourself)\b", r"\bget lost\b", r"\byou people\b")


_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LabelModel:
    """What each voter adds to the log odds, how often it is right, and each document's probability."""

    posterior: np.ndarray
    weights: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> LabelModel:
    """Estimate voters' accuracies and correlations by expectation maximisation.

    ``votes`` is documents by voters, 1 for toxic and 0 for an abstention, which tells nothing. ``labels``, 1 or 0, come
    from one more voter, whose accuracy is taken as ``LABEL_ACCURACY``. Voters that still
    agree where the class is known repeat one another, and share their weight.
    """
    votes = votes.astype(np.float64)
    share = float(np.clip(labels.mean(), 0.001, 0.999))
    given = np.where(labels == 1, LABEL_ODDS, -LABEL_ODDS)
    prior = math.log(share / (1 - share))
    posterior = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        toxic = posterior.sum()
        if_toxic = (posterior @ votes + 0.1) / (toxic + 1)
        if_clean = ((1 - posterior) @ votes + 0.1) / (len(votes) - toxic + 10)
        left = votes - np.outer(posterior, if_toxic) - np.outer(1 - posterior, if_clean)
        spread = np.sqrt((left**2).sum(axis=0)) + 1e-9
        correlations = (left.T @ left) / np.outer(spread, spread)
        discount = 1 / np.maximum((np.clip(correlations, 0, 1) ** 2).sum(axis=1), 1)
        weights = discount * np.log(if_toxic / if_clean)
        posterior = 1 / (1 + np.exp(-np.clip(prior + given + votes @ weights, -30, 30)))
    accuracy = (posterior @ votes + 0.1) / (votes.sum(axis=0) + 0.2)
    return LabelModel(posterior, weights, accuracy, correlations)


def _terms(word: str) -> list[str]:
    """A word, and its beginnings marked with an asterisk."""
    return [word, *(f"{word[:n]}*" for n in STEM_LETTERS if len(word) > n)]


class Voters:
    """Finds what the voters look for in a text: words, word beginnings and phrases."""

    def __init__(self, terms: list[str]):
        self.terms = [*terms, *PHRASES]
        self._places = {term: i for i, term in enumerate(terms)}
        self._phrases = [(len(terms) + i, re.compile(p)) for i, p in enumerate(PHRASES)]
        self._known: dict[str, tuple[int, ...]] = {}

    def _of(self, word: str) -> tuple[int, ...]:
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        found = self._known[word] = tuple(self._places[t] for t in _terms(word) if t in self._places)
        return found

    def votes(self, text: str | None) -> list[int]:
        """Places in ``terms`` of the voters that call a text toxic."""
        folded, known = (text or "").lower(), self._known
        found = {i for word in set(_WORD.findall(folded)) for i in (known[word] if word in known else self._of(word))}
        return sorted(found.union(i for i, phrase in self._phrases if phrase.search(folded)))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update({t for word in set(_WORD.findall(text.lower())) for t in _terms(word)})
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch(
            [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)], ["term", "c", "t"]
        )


def _telling_terms(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """Terms that several toxic documents hold, and whose share among those is many times that among others."""
    counts = sample.select("text", "toxic").mapInArrow(_term_counts, "term string, c long, t long")
    counts = counts.groupBy("term").agg(F.sum("c").alias("c"), F.sum("t").alias("t"))
    ratio = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    strong = counts.where((F.col("t") >= max(4, toxic // 100)) & (ratio > 20)).orderBy(F.desc(F.col("t") * F.log(ratio)), "term")
    return [row["term"] for row in strong.limit(MOST_VOTERS).collect()]


def _score(terms: list[str], weights: list[float], intercept: float):
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        voters = Voters(terms)
        for column in texts:
            odds = [intercept + sum(weights[i] for i in voters.votes(text.as_py())) for text in column]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -50, 50))))

    return scores


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on the voters' terms."""

    terms: list[str]
    weights: list[float]
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, the probability that ``text`` is toxic. A column of that name is replaced."""
        # Only the text goes to Python, and filters on the score don't compute it again.
        scores = F.arrow_udf(_score(self.terms, self.weights, self.intercept), "double").asNondeterministic()
        return docs.drop("score").withColumn("score", scores("text"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    Of the labelled documents, the ``LABELLED_ROWS`` with the lowest hash are used. Where
    none is labelled toxic, or none clean, an insult or a phrase alone decides.
    """
    chosen = labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    sample = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    counts = dict(sample.groupBy("toxic").count().collect())
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel(list(INSULTS), [4.0] * (len(INSULTS) + len(PHRASES)), -3.0)
    terms = sorted({*INSULTS, *_telling_terms(sample, counts[1], counts[0])})
    size = len(terms) + len(PHRASES)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(terms)
        for batch in batches:
            votes = [voters.votes(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic"), pa.array(votes, pa.list_(pa.int32()))], ["toxic", "votes"])

    rows = sample.mapInArrow(find, "toxic int, votes array<int>").collect()
    votes = np.zeros((len(rows), size), np.int8)
    for i, row in enumerate(rows):
        votes[i, row["votes"]] = 1
    belief = fit_label_model(votes, np.array([row["toxic"] for row in rows])).posterior
    training = [
        (label, float(p), Vectors.sparse(size, row["votes"], [1.0] * len(row["votes"])))
        for row, toxic in zip(rows, belief, strict=True)
        for label, p in ((1.0, toxic), (0.0, 1 - toxic))
        if p > 0.001
    ]
    frame = docs.sparkSession.createDataFrame(training, StructType(
            [StructField("label", DoubleType()), StructField("weight", DoubleType()), StructField("features", VectorUDT())]
        ))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(frame)
    return ToxicityModel(terms, model.coefficients.toArray().tolist(), float(model.intercept))


def held_out(doc_id: Column) -> Column:
    """The fourth of all documents whose labels nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document of ``docs(doc_id, text)``, learning from ``labels(doc_id, toxic)`` that aren't held out.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on). Null
    and empty texts get the score of a text without words; repeated rows score alike.
    """
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
