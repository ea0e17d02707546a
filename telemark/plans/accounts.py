"""Per-account counters and the deposit/withdrawal ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.operators.ledger import daily_statements, final_balances, run_ledger
from telemark.operators.sequence import positions
from telemark.sources.tables import read_table

# Largest value of a 32-bit signed counter.
INT_CAP = 2147483647


def account_txns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_txns")


def txn_counter(txns: DataFrame) -> DataFrame:
    """Each transaction's 1-based position in its account, by booked time then id.

    Positions come from :func:`telemark.operators.sequence.positions`, which
    splits each account into time buckets, so an account holding a large share
    of the rows is not counted in a single task.
    """
    return positions(
        txns.select("txn_id", "account_id", "booked_at"),
        keys=["account_id"],
        order=["booked_at", "txn_id"],
        time_col="booked_at",
        out_col="n",
    ).select("txn_id", "account_id", "n")


def account_txn_counter(spark: SparkSession, root: str) -> DataFrame:
    """A 64-bit counter per account: how many transactions so far, this one included."""
    return txn_counter(account_txns(spark, root))


ACCOUNT_TXN_COUNTER_SQL = (
    "SELECT txn_id, account_id, row_number() OVER (PARTITION BY account_id "
    "ORDER BY booked_at, txn_id)::BIGINT AS n FROM account_txns"
)


def capped_counter(counted: DataFrame, cap: int = INT_CAP) -> DataFrame:
    """Saturate the counter ``n`` at ``cap`` and flag the increments it refuses."""
    return counted.select(
        "txn_id",
        "account_id",
        F.least(F.col("n"), F.lit(cap).cast("long")).cast("int").alias("value"),
        (F.col("n") > F.lit(cap)).alias("refused"),
    )


def account_txn_counter_capped(spark: SparkSession, root: str) -> DataFrame:
    """A per-account counter that stops at 2,147,483,647 and flags refusals."""
    return capped_counter(txn_counter(account_txns(spark, root)), INT_CAP)


ACCOUNT_TXN_COUNTER_CAPPED_SQL = (
    "SELECT txn_id, account_id, least(n, 2147483647)::INTEGER AS value, n > 2147483647 AS refused "
    "FROM (" + ACCOUNT_TXN_COUNTER_SQL + ")"
)


def account_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's outcome and the balance after it."""
    return run_ledger(account_txns(spark, root)).select(
        "txn_id", "account_id", "accepted", "balance"
    )


# The ledger as a recursive walk over each account's transactions in order.
_LEDGER_CTE = """
WITH RECURSIVE t AS (
  SELECT txn_id, account_id, lower(trim(kind)) AS kind, amount,
         row_number() OVER (PARTITION BY account_id ORDER BY booked_at, txn_id) AS rn
  FROM account_txns
), l AS (
  SELECT account_id, rn, txn_id,
         (amount IS NOT NULL AND amount >= 0 AND (kind = 'deposit' OR (kind = 'withdraw' AND amount <= 0)))
           IS TRUE AS accepted,
         CAST(CASE WHEN amount IS NOT NULL AND amount >= 0 AND kind = 'deposit' THEN amount
                   ELSE 0 END AS DECIMAL(38,2)) AS balance
  FROM t WHERE rn = 1
  UNION ALL
  SELECT t.account_id, t.rn, t.txn_id,
         (t.amount IS NOT NULL AND t.amount >= 0 AND (t.kind = 'deposit' OR (t.kind = 'withdraw' AND l.balance >= t.amount)))
           IS TRUE AS accepted,
         CAST(CASE WHEN t.amount IS NOT NULL AND t.amount >= 0 AND t.kind = 'deposit' THEN l.balance + t.amount
                   WHEN t.amount IS NOT NULL AND t.amount >= 0 AND t.kind = 'withdraw' AND l.balance >= t.amount
                     THEN l.balance - t.amount
                   ELSE l.balance END AS DECIMAL(38,2)) AS balance
  FROM l JOIN t ON t.account_id = l.account_id AND t.rn = l.rn + 1
)
"""

ACCOUNT_LEDGER_SQL = _LEDGER_CTE + "SELECT txn_id, account_id, accepted, balance FROM l"


def account_final_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each account's final balance with its accepted and refused counts."""
    return final_balances(run_ledger(account_txns(spark, root)))


ACCOUNT_FINAL_BALANCES_SQL = (
    _LEDGER_CTE
    + "SELECT account_id, arg_max(balance, rn) AS balance, "
    "count(*) FILTER (WHERE accepted)::BIGINT AS accepted, "
    "count(*) FILTER (WHERE NOT accepted)::BIGINT AS refused FROM l GROUP BY account_id"
)


def account_daily_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each account's days: opening balance, money in and out, refused transactions, closing balance."""
    return daily_statements(run_ledger(account_txns(spark, root)))


ACCOUNT_DAILY_STATEMENT_SQL = (
    _LEDGER_CTE
    + """, steps AS (
  SELECT l.account_id, l.rn, l.accepted, l.balance, CAST(a.booked_at AS DATE) AS day,
         lag(l.balance, 1, 0) OVER (PARTITION BY l.account_id ORDER BY l.rn) AS before
  FROM l JOIN account_txns a ON a.txn_id = l.txn_id
)
SELECT account_id, day, arg_min(before, rn)::DECIMAL(38,2) AS opening,
       sum(greatest(balance - before, 0))::DECIMAL(38,2) AS deposited,
       sum(greatest(before - balance, 0))::DECIMAL(38,2) AS withdrawn,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS refused, arg_max(balance, rn) AS closing
FROM steps GROUP BY account_id, day"""
)
