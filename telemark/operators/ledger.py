"""Account ledgers: sequential within an account, parallel across accounts.

A withdrawal is accepted only if the balance covers it, so each refusal
changes every later outcome and the balance is not a running sum. Rows are
hash-partitioned by account and sorted within partitions; a pandas fold then
walks each partition in order, carrying the balance across Arrow batches, so
memory stays bounded by one batch however large an account is.

Amounts are folded as whole cents of any size, so arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("booked_us", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("change", T.DecimalType(38, 2)),
        T.StructField("balance", T.DecimalType(38, 2)),
    ]
)
_DIGITS = Context(prec=38)


def clean_kind(kind: str | Column) -> Column:
    """Transaction kind with surrounding white space removed, lower-cased."""
    c = F.col(kind) if isinstance(kind, str) else kind
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _from_cents(amounts: list[int]) -> list[Decimal]:
    return [_DIGITS.scaleb(Decimal(cents), -2) for cents in amounts]


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    account = None
    balance = 0
    for pdf in batches:
        accounts = pdf["account_id"].tolist()
        kinds = pdf["kind"].tolist()
        cents = pdf["cents"].tolist()
        present = pdf["has_amount"].tolist()
        n = len(accounts)
        accepted = np.zeros(n, dtype=bool)
        changes = [0] * n
        balances = [0] * n
        for i in range(n):
            if accounts[i] != account:
                account = accounts[i]
                balance = 0
            amount = cents[i]
            ok = False
            if present[i]:
                if amount >= 0:
                    if kinds[i] == "deposit":
                        balance += amount
                        changes[i] = amount
                        ok = True
                    elif kinds[i] == "withdraw" and balance >= amount:
                        balance -= amount
                        changes[i] = -amount
                        ok = True
            accepted[i] = ok
            balances[i] = balance
        yield pd.DataFrame(
            {
                "txn_id": pdf["txn_id"],
                "account_id": pdf["account_id"],
                "booked_us": pdf["booked_us"],
                "accepted": accepted,
                "change": _from_cents(changes),
                "balance": _from_cents(balances),
            }
        )


def run_ledger(txns: DataFrame, partitions: int | None = None) -> DataFrame:
    """Run every account from balance 0 through its transactions.

    Transactions apply in order of ``booked_at`` then ``txn_id``. A deposit
    of a non-null amount >= 0 adds it; a withdrawal of a non-null amount >= 0
    subtracts it only when the balance covers it; every other row is refused
    and leaves the balance unchanged. Returns ``txn_id, account_id,
    booked_at, accepted, change, balance``, with what the transaction changed
    and the balance after it as ``DECIMAL(38,2)``.
    """
    prepared = txns.select(
        "txn_id",
        "account_id",
        F.unix_micros("booked_at").alias("booked_us"),
        clean_kind("kind").alias("kind"),
        F.col("amount").isNotNull().alias("has_amount"),
        F.coalesce((F.col("amount") * F.lit(100)).cast("long"), F.lit(0)).alias("cents"),
    )
    by_account = (
        prepared.repartition(partitions, "account_id")
        if partitions
        else prepared.repartition("account_id")
    )
    folded = by_account.sortWithinPartitions("account_id", "booked_us", "txn_id").mapInPandas(
        _fold, _FOLD_SCHEMA
    )
    return folded.select(
        "txn_id",
        "account_id",
        F.timestamp_micros("booked_us").alias("booked_at"),
        "accepted",
        "change",
        "balance",
    )


def final_balances(ledger: DataFrame) -> DataFrame:
    """Per account: balance after the last transaction, accepted and refused counts."""
    last = F.struct(F.col("booked_at"), F.col("txn_id"))
    return ledger.groupBy("account_id").agg(
        F.max_by("balance", last).alias("balance"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("refused"),
    )


def daily_statements(ledger: DataFrame) -> DataFrame:
    """Per account and UTC day with a transaction: the balances around it, what came in and out, and refusals."""
    order = F.struct("booked_at", "txn_id")
    amount = T.DecimalType(38, 2)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("booked_at") / 86400).cast("int"))
    return ledger.groupBy("account_id", day.alias("day")).agg(
        F.min_by(F.col("balance") - F.col("change"), order).cast(amount).alias("opening"),
        F.sum(F.greatest("change", F.lit(0).cast(amount))).cast(amount).alias("deposited"),
        F.sum(F.greatest(-F.col("change"), F.lit(0).cast(amount))).cast(amount).alias("withdrawn"),
        F.count_if(~F.col("accepted")).alias("refused"),
        F.max_by("balance", order).alias("closing"),
    )
