"""Packing tokenized examples into sequences under several limits at once.

Vector bin packing: an example and the room left in a sequence are vectors of
tokens, segments and loss-bearing tokens, each as a share of its limit. An example
goes to the open sequence with room for it whose dot product with it is largest.
Where none has room, the example is cut, so gaps are filled and little is padded.

Each partition packs its own rows. Nothing is shuffled, a source with very many
rows needs no care, and the work of a lost executor is repeated the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.tokens import default_tokenizer_path, text_encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "loss_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how many sequences are open at a time."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024
    open_sequences: int = 32


class Packer:
    """Places examples one at a time and hands out sequences as they fill up.

    An example is any object with its running count of loss-bearing tokens, which
    starts at 0 and is one longer than the example. A sequence is a list of
    (example, running count, start, length).
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.room = np.zeros((0, 3), np.int64)
        self.open: list[list] = []

    def _choose(self, need: np.ndarray) -> int:
        """The open sequence for an example: the best with room, a new one, or the one with least room."""
        fits = (self.room >= need).all(axis=1)
        if fits.any():
            return int(np.where(fits, self.room @ (need / self.full.astype(float) ** 2), -1.0).argmax())
        if len(self.open) < self.limits.open_sequences:
            self.open.append([])
            self.room = np.vstack([self.room, self.full])
            return len(self.open) - 1
        return int(self.room[:, 0].argmin())

    def _take(self, at: int, example: object, running: np.ndarray, start: int, end: int) -> int:
        """Put as much of an example into a sequence as it has room for; returns the new start."""
        tokens, segments, loss = self.room[at]
        by_loss = int(np.searchsorted(running, running[start] + loss, "right")) - 1
        stop = min(end, start + int(tokens), by_loss) if segments else start
        if stop > start:
            self.open[at].append((example, running, start, stop - start))
            self.room[at] -= (stop - start, 1, running[stop] - running[start])
        return stop

    def _close(self, at: int) -> list:
        self.room = np.delete(self.room, at, axis=0)
        return self.open.pop(at)

    def add(self, example: object, running: np.ndarray) -> Iterator[list]:
        """Place an example; yields the sequences that it completes."""
        start, end = 0, len(running) - 1
        while start < end:
            need = np.minimum((end - start, 1, running[end] - running[start]), self.full)
            at = self._choose(need)
            stop = self._take(at, example, running, start, end)
            if stop == start or not self.room[at, :2].all():
                yield self._close(at)
            start = stop

    def finish(self) -> Iterator[list]:
        """Pack what the open sequences hold again, tightly: full sequences, then ones of a power of two."""
        rest = [piece for sequence in self.open for piece in sequence]
        left = sum(piece[3] for piece in rest)
        self.open, self.room = [], np.zeros((0, 3), np.int64)
        for example, running, start, length in rest:
            end = start + length
            while start < end:
                if not self.open:
                    size = min(self.limits.tokens, 1 << (left.bit_length() - 1))
                    self.open, self.room = [[]], np.minimum(self.full, (size, *self.full[1:]))[None].copy()
                stop = self._take(0, example, running, start, end)
                left -= stop - start
                if stop == start or not self.room[0, :2].all():
                    yield self._close(0)
                start = stop
        if self.open:
            yield self._close(0)


def _pack(path: str, limits: Limits, masked: bool, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = text_encoder(path), Packer(limits)
        number, out = TaskContext.get().partitionId() << 33, []
        end = np.array([end_id], "<u4")

        def write(sequence: list) -> None:
            nonlocal number
            offset = 0
            for (doc_id, ids), running, start, length in sequence:
                crc = zlib.crc32(ids[start : start + length])
                loss = int(running[start + length] - running[start])
                out.append((doc_id, start, length, crc, len(running) - 1, loss, number, offset))
                offset += length
            number += bool(sequence)

        for batch in batches:
            prompts = batch.column("prompt").to_pylist() if masked else [None] * len(batch)
            for doc_id, text, prompt in zip(batch.column("doc_id").to_pylist(), batch.column("text"), prompts, strict=True):
                before = encode(prompt or "")
                ids = np.concatenate((before, encode(text.as_py() or ""), end))
                running = np.maximum(np.arange(len(ids) + 1) - len(before), 0)
                for sequence in packer.add((doc_id, ids), running):
                    write(sequence)
            if len(out) > 10_000:
                yield _batch(out)
                out.clear()
        for sequence in packer.finish():
            write(sequence)
        if out:
            yield _batch(out)

    return rows


_FIELDS = pa.schema([(part.split()[0], pa.int64()) for part in PIECE_SCHEMA.split(", ")])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=_FIELDS)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(), prompt: str | None = None, end_id: int = 0
) -> DataFrame:
    """Pack every text of ``docs(doc_id, text)`` into training sequences.

    A document's ids are those of its text and then ``end_id``. For instruction data,
    ``prompt`` names a column whose text comes first and bears no loss. Returns one
    row per piece: doc_id, start (ids of the document before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit integers), doc_tokens, loss_tokens,
    sequence_id and offset in the sequence. Every id lies in exactly one piece. A null
    or empty text is ``end_id`` alone; rows that repeat are packed again; an empty
    table gives no rows. ``tokenizer`` is a vocabulary file, by default the 50k
    byte-level one in the folder ``TOKENIZER_DIR`` names.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text"] + ([F.col(prompt).alias("prompt")] if prompt else [])
    path = tokenizer or default_tokenizer_path()
    return docs.select(*columns).mapInArrow(_pack(path, limits, prompt is not None, end_id), PIECE_SCHEMA)
