"""Removing passages that already stand earlier in the corpus.

A passage is a run of ``PASSAGE_WORDS`` words or more; the first place that has it keeps
it. The corpus is its own reference, which no broadcast could hold, so it is split into
shards by content: every window of words belongs to its smallest 10-word hash, its
anchor. Only anchors that occur twice are looked at again. The stretches of text around
one anchor meet in one task in corpus order, where each is streamed through a suffix
automaton of the ones before it; its matching statistics tell which windows are repeats.

Documents with the same words are one node from the start. An anchor that is very
frequent is split further, by whole windows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemark.llm.words import WORD_PATTERN, hashed_texts, mix, window_hashes
from telemark.sources.storage import new_run_folder

PASSAGE_WORDS = 20
ANCHOR_WORDS = 10
#: Places of an anchor from which on its windows are dealt out one by one.
FREQUENT = 2000
_REMEMBERED = 1 << 18
_WORD = re.compile(WORD_PATTERN)
_LAST = (1 << 63) - 1


class SuffixAutomaton:
    """All runs of words of the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, following: dict[str, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: str, target: int) -> int:
        """The state for the text that reaches ``target`` from ``state`` and is no longer than that."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[str]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[str]) -> Iterator[int]:
        """For each word, how many words up to and with it stand somewhere in the texts."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def anchors(words: np.ndarray, size: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``size`` words, where its anchor starts; and the hashes of all possible anchors."""
    grams = window_hashes(words, ANCHOR_WORDS)
    span = size - ANCHOR_WORDS + 1
    if len(grams) < span:
        return np.empty(0, np.int64), grams
    return np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1) + np.arange(len(grams) - span + 1), grams


def _node(words: np.ndarray) -> int:
    """A 64-bit name for a sequence of words."""
    weights = mix(np.arange(1, len(words) + 1, dtype=np.uint64)) | np.uint64(1)
    return int(mix(np.array([(words * weights).sum(dtype=np.uint64) + np.uint64(len(words))]))[0].astype(np.int64))


def _documents(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for first, words, bounds in hashed_texts(column):
        for i in range(len(bounds) - 1):
            own = words[bounds[i] : bounds[i + 1]]
            yield first + i, _node(own), own


def _digest(words: list[str]) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        rows = [(node, len(words), _digest(_WORD.findall(texts[row].as_py() or ""))) for row, node, words in _documents(texts)]
        if rows:
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], ["doc_id", "node", "n_words", "digest"])


def _first_seen(column: pa.Array, seen: set[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Documents of a column without copies of ones this task met lately."""
    for row, node, words in _documents(column):
        if node not in seen and len(words):
            if len(seen) >= _REMEMBERED:
                seen.clear()
            seen.add(node)
            yield row, node, words


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        found = []
        for _, node, words in _first_seen(batch.column("text"), seen):
            chosen, grams = anchors(words)
            places = np.unique(chosen)
            found.append((grams[places].view(np.int64), np.full(len(places), node), places))
        if found:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["anchor", "node", "place"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        rows, nodes = [], []
        for row, node, words in _first_seen(batch.column("text"), seen):
            if len(words) >= PASSAGE_WORDS:
                rows.append(row)
                nodes.append(node)
        yield pa.record_batch([pa.array(nodes, pa.int64()), batch.column("text").take(pa.array(rows, pa.int64()))], ["node", "text"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of all windows of each repeated anchor; single windows for frequent anchors."""
    names = ["shard", "first_id", "node", "start", "words"]
    for batch in batches:
        out = []
        for row, node, hashes in _documents(batch.column("text")):
            chosen, grams = anchors(hashes)
            words = _WORD.findall(batch.column("text")[row].as_py())
            whole = window_hashes(hashes, PASSAGE_WORDS).view(np.int64)
            first_id = batch.column("first_id")[row].as_py()
            for place in batch.column("places")[row].as_py():
                low, high = np.searchsorted(chosen, (place["place"], place["place"] + 1)).tolist()
                if place["frequent"]:
                    out += [(int(whole[s]), first_id, node, s, " ".join(words[s : s + PASSAGE_WORDS])) for s in range(low, high)]
                else:
                    text = " ".join(words[low : high + PASSAGE_WORDS - 1])
                    out.append((int(grams[place["place"]].astype(np.int64)), first_id, node, low, text))
            if len(out) > 20_000:
                yield pa.record_batch([*map(pa.array, zip(*out, strict=True))], names)
                out = []
        if out:
            yield pa.record_batch([*map(pa.array, zip(*out, strict=True))], names)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches come by shard in corpus order; yields the runs of repeated words of each."""
    shard, earlier, pending, automaton = None, set(), [], SuffixAutomaton()
    for batch in batches:
        out = []
        for own, node, start, text in zip(*(batch.column(c).to_pylist() for c in ("shard", "node", "start", "words")), strict=True):
            if own != shard:
                shard, earlier, pending, automaton = own, set(), [], SuffixAutomaton()
            if text in earlier:
                out.append((node, start, start + text.count(" ") + 1))
                continue
            words = text.split(" ")
            if earlier:
                for before in pending:
                    automaton.add(before)
                pending.clear()
                ends = [i + 1 for i, n in enumerate(automaton.matches(words)) if n >= PASSAGE_WORDS]
                out += [(node, start + end - PASSAGE_WORDS, start + end) for end in ends]
            earlier.add(text)
            pending.append(words)
        if out:
            yield pa.record_batch([*map(pa.array, zip(*out, strict=True))], ["node", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for node, text, runs in zip(*(batch.column(c).to_pylist() for c in ("node", "text", "runs")), strict=True):
            words = _WORD.findall(text)
            removed = np.zeros(len(words), bool)
            for run in runs:
                removed[run["start"] : run["end"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate(([False], removed, [False]))))
            kept = [w for w, gone in zip(words, removed.tolist(), strict=True) if not gone]
            out.append((node, int(removed.sum()), _digest(kept), edges.reshape(-1, 2).tolist()))
        if out:
            columns = [*zip(*out, strict=True)]
            arrays = [*map(pa.array, columns[:3]), pa.array(columns[3], pa.list_(pa.list_(pa.int64())))]
            yield pa.record_batch(arrays, ["node", "n_cut", "cut_digest", "cut"])


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What to remove from every document of ``docs(doc_id, text)``.

    A word goes if a window of 20 words that covers it has the same words as one that
    starts earlier: in a document with a smaller doc_id, or before it in its own. Returns
    doc_id, n_words, n_removed, removed (ranges of word positions, end exclusive) and
    kept_sha256, the SHA-256 of the words that stay, joined by spaces. Null texts have no
    words; a null doc_id counts as the largest. Rows with the same doc_id and the same
    words are judged alike.
    """
    members = _stored(docs.select("doc_id", "text").mapInArrow(_members, "doc_id long, node long, n_words long, digest string"), "passage-members")
    order = F.coalesce("doc_id", F.lit(_LAST))
    firsts = members.groupBy("node").agg(F.min(order).alias("first_id"))

    by_anchor = Window.partitionBy("anchor")
    place = F.struct("node", "place")
    index = docs.select("text").mapInArrow(_index, "anchor long, node long, place long").select(
        "node", "place", F.min(place).over(by_anchor).alias("x"), F.max(place).over(by_anchor).alias("y"), F.count("*").over(by_anchor).alias("n")
    )
    places = index.where("x != y").groupBy("node").agg(F.collect_set(F.struct("place", (F.col("n") > FREQUENT).alias("frequent"))).alias("places"))
    texts = docs.select("text").mapInArrow(_texts, "node long, text string")
    repeated = _stored(texts.join(places, "node").dropDuplicates(["node"]).join(firsts, "node"), "passage-texts")

    stretches = repeated.mapInArrow(_stretches, "shard long, first_id long, node long, start long, words string")
    sorted_shards = stretches.repartition("shard").sortWithinPartitions("shard", "first_id", "node", "start")
    runs = sorted_shards.mapInArrow(_repeats, "node long, start long, end long")
    runs = runs.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    cut = repeated.select("node", "text").join(runs, "node").mapInArrow(_cut, "node long, n_cut long, cut_digest string, cut array<array<long>>")

    copy = (F.col("n_words") >= PASSAGE_WORDS) & (order > F.col("first_id"))
    whole = F.array(F.array(F.lit(0).cast("long"), F.col("n_words")))
    return members.join(firsts, "node").join(cut, "node", "left").select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_cut", F.lit(0))).alias("n_removed"),
        F.when(copy, whole).otherwise(F.coalesce("cut", F.array().cast("array<array<bigint>>"))).alias("removed"),
        F.when(copy, F.lit(_digest([]))).otherwise(F.coalesce("cut_digest", "digest")).alias("kept_sha256"),
    )
