"""User functions over telemetry and activity columns.

Vectorized (pandas) functions receive Arrow batches of values and are the
form used by the named queries. Row-at-a-time functions are kept for callers
that pass plain Python callables; both forms accept nulls. A predicate built
from a user function hides its meaning from the optimizer, so Spark can no
longer push it to the file scan: prefer column expressions for filters.
"""


from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.DoubleType())
def celsius_to_fahrenheit(temp: pd.Series) -> pd.Series:
    """``temp * 9 / 5 + 32`` on a batch of Celsius values; null stays null."""
    t = temp.astype("Float64")
    return (t * 9) / 5 + 32


@F.pandas_udf(T.StringType())
def clean_label(label: pd.Series) -> pd.Series:
    """Trim surrounding white space and lower-case; null stays null.

    The cleaning is idempotent: applying it to its own output changes nothing.
    """
    return label.str.strip().str.lower()


def _clean_one(label):
    if label is None:
        return None
    return label.strip().lower()


clean_label_row = F.udf(_clean_one, T.StringType())
clean_label_row.__doc__ = "Row-at-a-time form of :func:`clean_label`, guarding nulls itself."


def column_udf(fn: Callable, return_type, *, deterministic: bool = True):
    """Wrap a Python callable as a row-at-a-time column function.

    ``fn`` must accept ``None`` for null inputs: wrapping the call in ``when``
    does not guarantee that Spark skips it for nulls. A random ``fn`` must be
    declared non-deterministic so that Spark does not reorder or repeat it.
    """
    f = F.udf(fn, return_type)
    return f if deterministic else f.asNondeterministic()


def equals_udf(value: str) -> Callable[[Column], Column]:
    """A user-function predicate ``col == value``, opaque to filter pushdown."""
    return F.udf(lambda s: s is not None and s == value, T.BooleanType())


def equals_pandas_udf(value: str) -> Callable[[Column], Column]:
    """Vectorized form of :func:`equals_udf`."""

    @F.pandas_udf(T.BooleanType())
    def _eq(s: pd.Series) -> pd.Series:
        return (s == value).fillna(False).astype(bool)

    return _eq
