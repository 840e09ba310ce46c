"""The ledger and uploaded corrections read as streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.sources.tables import RAW_LEDGER_SCHEMA, UPLOAD_SCHEMA


def ledger_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
) -> DataFrame:
    """Raw ledger rows from the Parquet files arriving in ``landing``, oldest file first.

    The schema is fixed, so no file is opened to infer it.  The per-trigger limits bound
    the size of one micro-batch; the file source logs each batch's file list in the
    checkpoint before running it, so a replayed batch reads exactly the same files.
    """
    return _arriving(spark, landing, RAW_LEDGER_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def upload_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
) -> DataFrame:
    """Lines of uploaded correction files from the Parquet files arriving in ``landing``.

    All lines of an upload must arrive in one Parquet file, so that each micro-batch has the
    headers of its lines.
    """
    return _arriving(spark, landing, UPLOAD_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def _arriving(spark: SparkSession, landing: str, schema: StructType, files: int | None, size: str | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files:
        reader = reader.option("maxFilesPerTrigger", str(files))
    if size:
        reader = reader.option("maxBytesPerTrigger", size)
    return reader.parquet(landing)
