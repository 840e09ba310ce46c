"""The typed ledger stored as Parquet partitioned by report date.

One folder per report day: date filters on the stored table read only their days, and a
correction rewrites only the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import TYPED_LEDGER_SCHEMA


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows grouped by report date into tasks of a reasonable size, ready to write.

    The ``rebalance`` hint shuffles by report date and lets adaptive execution split a day
    larger than the advisory partition size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``)
    into several tasks and merge small days into one, so a big day never lands in one
    task and a small one never becomes many tiny files.  Each task then writes one file
    per day it holds.
    """
    return (
        rows.select(*TYPED_LEDGER_SCHEMA.fieldNames())
        .hint("rebalance", "report_date")
        .sortWithinPartitions("report_date")
    )


def write_partitioned(ledger: DataFrame, path: str) -> None:
    """Replace the store at ``path`` with ``ledger``, one partition per report date."""
    _by_day(ledger).write.mode("overwrite").partitionBy("report_date").parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back with the typed ledger's schema and column order."""
    return (
        spark.read.schema(TYPED_LEDGER_SCHEMA)
        .option("basePath", path)
        .parquet(path)
        .select(*TYPED_LEDGER_SCHEMA.fieldNames())
    )


def overwrite_days(rows: DataFrame, path: str) -> None:
    """Replace only the report-date partitions present in ``rows``.

    Other days are left as they are (dynamic partition overwrite).  ``rows`` must not be
    computed lazily from the same store; materialise it first.
    """
    (
        _by_day(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(path)
    )


def partition_stats(store: DataFrame) -> DataFrame:
    """Per stored partition: rows (repeats included) and distinct accounts."""
    return store.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
