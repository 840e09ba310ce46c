"""Merging uploaded corrections into the typed ledger, and keeping daily totals current.

The latest correction of an account-day wins: latest upload time, then greatest file
name, then greatest line number.  Winners are picked with an aggregation (``max_by``),
which combines partially on every task, rather than a window that would sort each
account-day's corrections in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.flows import daily_flow
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.sources import store
from ledgerflow.sources.tables import AMOUNT_COLUMNS, TYPED_LEDGER_SCHEMA
from ledgerflow.streaming.sinks import BATCH, read_batches, read_latest, write_batch

KEY = ["user_id", "report_date"]
DAILY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("total_purchase_amt", T.LongType()),
        T.StructField("total_redeem_amt", T.LongType()),
    ]
)


def winning_corrections(parsed: DataFrame) -> DataFrame:
    """One row per corrected account-day with the winner's values; load_ts = uploaded_at."""
    order = F.struct("uploaded_at", "file_name", "line_no")
    values = F.struct(*AMOUNT_COLUMNS, F.col("uploaded_at").alias("load_ts"))
    winners = parsed.groupBy(*KEY).agg(F.max_by(values, order).alias("w"))
    return winners.select(*KEY, *[F.col("w")[c].alias(c) for c in AMOUNT_COLUMNS + ["load_ts"]])


def apply_corrections(ledger: DataFrame, parsed: DataFrame) -> DataFrame:
    """The ledger with every corrected account-day replaced by its winning correction.

    Account-days without a correction keep all their rows unchanged; corrections of
    account-days the ledger lacks are inserted.  Applying the same uploads twice gives the
    same result, since the winner replaces all rows of its account-day.  The corrected
    keys are broadcast when their count is within the size check, so the ledger is
    filtered where it is read instead of being shuffled; more corrections than that
    fall back to a shuffle join.
    """
    winners = winning_corrections(parsed)
    kept = ledger.join(broadcast_if_small(winners.select(*KEY)), KEY, "left_anti")
    return kept.unionByName(winners.select(*TYPED_LEDGER_SCHEMA.fieldNames()))


def merge_into_store(spark: SparkSession, store_path: str, parsed: DataFrame) -> DataFrame:
    """Upsert corrections into the date-partitioned ledger store; rewrite touched days only.

    The store is read through a semi-join with the touched dates, which dynamic partition
    pruning turns into a scan of those days only.  The new content of the touched days is
    checkpointed first, cutting its lineage from the store it replaces.  Returns the
    touched report dates (at most one row per calendar day).
    """
    winners = winning_corrections(parsed).checkpoint()
    touched = winners.select("report_date").distinct().checkpoint()
    if touched.isEmpty():
        return touched
    current = store.read_partitioned(spark, store_path).join(
        broadcast_if_small(touched), "report_date", "left_semi"
    )
    replaced = apply_corrections(current, winners_as_parsed(winners)).checkpoint()
    store.overwrite_days(replaced, store_path)
    return touched


def winners_as_parsed(winners: DataFrame) -> DataFrame:
    """Winning corrections in the shape :func:`apply_corrections` expects."""
    return winners.select(
        *KEY,
        *AMOUNT_COLUMNS,
        F.col("load_ts").alias("uploaded_at"),
        F.lit("").alias("file_name"),
        F.lit(0).alias("line_no"),
    )


def write_daily_totals(ledger: DataFrame, path: str) -> None:
    """Store the ledger's daily totals as the first version of a table at ``path``."""
    write_batch(daily_flow(ledger), path, 0)


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily totals: each day's latest version."""
    return read_latest(spark, path, DAILY_TOTALS_SCHEMA, ["report_date"])


def refresh_daily_totals(spark: SparkSession, path: str, store_path: str, touched: DataFrame) -> None:
    """Recompute the stored totals of the ``touched`` days from the ledger store.

    Only these days are read from the store.  Their totals are added as one more version, a
    few rows in one small file, which hides the older ones.
    """
    days = broadcast_if_small(touched.select("report_date").distinct())
    fresh = daily_flow(store.read_partitioned(spark, store_path).join(days, "report_date", "left_semi"))
    newest = read_batches(spark, path, DAILY_TOTALS_SCHEMA).agg(F.max(BATCH)).head()[0]
    write_batch(fresh.coalesce(1), path, newest + 1)
