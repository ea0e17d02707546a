"""Bitmaps of fixed size over hashed keys, to drop rows in the map tasks before a join does so exactly.

Keys that share a bit are let through. With very many keys all are, and the join does the work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bitmap_of(rows: DataFrame, key: str) -> np.ndarray:
    """The bits of all values of ``key``, a column of 64-bit hashes; 1 MB at most reach the driver."""
    place = F.col(key).bitwiseAND(BITS - 1)
    bits = F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits")
    parts = rows.groupBy(F.shiftright(place, 15).alias("part")).agg(bits).toArrow()
    found = np.zeros((BITS >> 15, 4096), np.uint8)
    for part, own in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        found[part] = np.frombuffer(own, np.uint8)
    return found.reshape(-1)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    at = keys.astype(np.int64) & (BITS - 1)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
