"""Event-time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: str | Column, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``); null stays null."""
    return F.call_function("div", _col(c), F.lit(divisor))


def nanos_to_timestamp(c: str | Column) -> Column:
    """Epoch nanoseconds to a timestamp through integer microseconds.

    ``ns div 1000`` keeps every microsecond exact, where a double seconds value
    would round some of them. A null input gives null.
    """
    return F.timestamp_micros(int_div(c, 1000))
