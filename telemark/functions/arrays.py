"""Per-row array transforms, written with Spark's higher-order functions.

Each helper maps an array column to a column and runs inside whole-stage code
generation: no Python runs per element. A null array gives null and an empty
array gives an empty one, unless a helper says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def random_ints(n: str | Column, seed: int, *key: str | Column) -> Column:
    """An array of ``n`` integers in ``[0, n)``, a fixed function of key, position and seed.

    Values come from ``xxhash64(key..., position, seed)``, so a rerun with the
    same seed gives the same arrays on any cluster. ``n`` null gives null and
    ``n <= 0`` an empty array; ``sequence(0, n - 1)`` is avoided because it
    counts down when ``n`` is 0.
    """
    size = _col(n)
    keys = [_col(k) for k in key]
    seeded = F.lit(seed).cast("long")
    return F.when(size.isNull(), F.lit(None)).otherwise(
        F.transform(
            F.array_repeat(F.lit(0), F.greatest(size, F.lit(0))),
            lambda _x, i: F.pmod(F.xxhash64(*keys, i, seeded), size.cast("long")).cast("int"),
        )
    )


def swap_adjacent(a: str | Column) -> Column:
    """Swap elements at positions 0 and 1, 2 and 3, ...; an odd last element stays."""
    arr = _col(a)
    return F.transform(
        arr,
        lambda x, i: F.when(i % 2 == 1, F.get(arr, i - 1))
        .when(i + 1 < F.size(arr), F.get(arr, i + 1))
        .otherwise(x),
    )


def positives_first(a: str | Column) -> Column:
    """Stable partition: elements above zero, then zeros, negatives and nulls."""
    arr = _col(a)
    return F.concat(
        F.filter(arr, lambda x: x > 0),
        F.filter(arr, lambda x: x.isNull() | (x <= 0)),
    )


def mean_of(a: str | Column) -> Column:
    """Sum of the elements, added left to right, divided by their number.

    Null when the array is null, empty or holds a null element.
    """
    arr = _col(a)
    total = F.aggregate(arr, F.lit(0.0).cast("double"), lambda s, x: s + x)
    usable = arr.isNotNull() & (F.size(arr) > 0) & ~F.exists(arr, lambda x: x.isNull())
    return F.when(usable, F.try_divide(total, F.size(arr).cast("double")))


def dedup_keep_first(a: str | Column) -> Column:
    """Drop repeats, keeping each value (null included) at its first position."""
    return F.array_distinct(_col(a))


def first_negative_position(a: str | Column) -> Column:
    """1-based position of the first negative element; 0 when there is none."""
    arr = _col(a)
    return F.array_position(F.transform(arr, lambda x: F.coalesce(x < 0, F.lit(False))), True)


def keep_first_negative(a: str | Column, first_negative: str | Column) -> Column:
    """Remove every negative element but the first; nulls and the rest stay.

    ``first_negative`` is :func:`first_negative_position` of the same array,
    computed once per row in its own column rather than once per element.
    """
    arr = _col(a)
    pos = _col(first_negative)
    return F.filter(arr, lambda x, i: x.isNull() | (x >= 0) | (i + 1 == pos))
