"""Ledger ingest: split raw rows into the typed ledger and a quarantine of bad dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_day
from ledgerflow.operators.oracle import VALID_LEDGER
from ledgerflow.sources.tables import AMOUNT_COLUMNS, LEDGER_COLUMNS, TYPED_LEDGER_SCHEMA


def ingest(raw: DataFrame) -> DataFrame:
    """Typed ledger: rows with a valid ``yyyyMMdd`` report date, the date parsed.

    Every other value, null and repeat is kept as delivered.
    """
    typed = raw.select(
        "user_id",
        parse_day("report_date").alias("report_date"),
        *AMOUNT_COLUMNS,
        "load_ts",
    )
    return typed.where(F.col("report_date").isNotNull())


def aggregate_by_day(raw: DataFrame, aggs: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """``aggs`` over raw ledger rows per ``keys`` and valid report date, the date parsed.

    The same groups as aggregating the :func:`ingest` ledger: the strict parse maps each
    valid date text to one date and no two texts to the same date, and rejects every
    other text.  Grouping on the text first means the parse (a pattern test, a parse and
    a format) runs once per distinct text after the aggregation instead of on every row.
    """
    grouped = raw.groupBy(*keys, "report_date").agg(*aggs)
    return grouped.withColumn("report_date", parse_day("report_date")).where(
        F.col("report_date").isNotNull()
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose report date is missing (``missing_date``) or invalid (``bad_date``)."""
    reason = F.when(F.col("report_date").isNull(), F.lit("missing_date")).otherwise(
        F.lit("bad_date")
    )
    return raw.where(parse_day("report_date").isNull()).select(
        *LEDGER_COLUMNS, reason.alias("reason")
    )


def write_ingest(raw: DataFrame, ledger_path: str, quarantine_path: str) -> None:
    """Write the typed ledger and the quarantine as Parquet tables, replacing old ones.

    Each table is one scan of the raw ledger with a filter and a projection, written by
    as many tasks as the scan has splits; nothing is shuffled or cached.
    """
    ingest(raw).write.mode("overwrite").parquet(ledger_path)
    quarantine(raw).write.mode("overwrite").parquet(quarantine_path)


def read_typed(spark, ledger_path: str) -> DataFrame:
    """The typed ledger table written by :func:`write_ingest`."""
    return spark.read.schema(TYPED_LEDGER_SCHEMA).parquet(ledger_path)


# DuckDB statement of the typed ledger: valid-date rows with the date parsed.
LEDGER_INGEST_SQL = (
    VALID_LEDGER
    + "SELECT user_id, report_date, "
    + ", ".join(AMOUNT_COLUMNS)
    + ", load_ts FROM valid"
)

# DuckDB statement of the quarantine: every other row, with why it was rejected.
LEDGER_QUARANTINE_SQL = """
SELECT *, CASE WHEN report_date IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM user_balance
WHERE report_date IS NULL
   OR NOT regexp_full_match(report_date, '[0-9]{8}')
   OR try_strptime(report_date, '%Y%m%d') IS NULL
"""
