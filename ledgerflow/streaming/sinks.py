"""Tables written one micro-batch at a time, safe to replay.

Every micro-batch writes its rows to its own ``batch_id=N`` folder with overwrite, so a
batch that is run again after a failure replaces its earlier, possibly partial, output
instead of adding to it.  Readers take every batch's rows (append tables), the latest
batch's (tables written whole each time) or, for tables upserted by key, the row of each
key from the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id``'s folder of the table at ``path`` with ``rows``."""
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every committed batch's rows with their ``batch_id``; empty before the first batch."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(with_batch).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], with_batch)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An append table: the rows of all batches, each as often as written."""
    return read_batches(spark, path, schema).select(*schema.fieldNames())


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that every batch writes whole: the rows of the latest batch."""
    log = read_batches(spark, path, schema)
    newest = log.agg(F.max(BATCH).alias("newest")).select("newest").scalar()
    return log.where(F.col(BATCH) == newest).select(*schema.fieldNames())


def read_previous(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """A table that every batch writes whole, as it was before ``batch_id``.

    It opens no other batch's folder, so a batch costs the same however many came before.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{BATCH}={batch_id - 1}")


def read_latest(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """An upserted table: per key, the row from the latest batch.

    ``order`` names further columns that break ties within one batch (a version the
    writer increments).  The pick is an aggregation, so it combines on each task before
    the shuffle on the key.
    """
    values = [c for c in schema.fieldNames() if c not in keys]
    log = read_batches(spark, path, schema)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(BATCH, *order)).alias("_row")
    )
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values]).select(
        *schema.fieldNames()
    )
