"""CSV sinks and sources.

Reports and ledger exports are written as a folder of CSV parts with a header.  Dates
print as ``yyyyMMdd`` text, money as plain digits (never exponent form), and timestamps
as ISO-8601 UTC text with microseconds, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import DAY_PATTERN
from ledgerflow.sources.tables import TYPED_LEDGER_SCHEMA

TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": DAY_PATTERN,
    "timestampFormat": TIMESTAMP_PATTERN,
    "timeZone": "UTC",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def plain_digits(df: DataFrame, scale: int = 2) -> DataFrame:
    """Cast double columns to decimals so they print without an exponent."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.col(f.name).cast(T.DecimalType(38, scale)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder; ``mode='overwrite'`` replaces earlier output."""
    options = {**CSV_OPTIONS, "header": str(header).lower()}
    plain_digits(df).write.mode(mode).options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True
) -> DataFrame:
    """Read a CSV folder with a fixed schema, matching the header by column name."""
    options = {**CSV_OPTIONS, "header": str(header).lower(), "enforceSchema": "false"}
    return spark.read.options(**options).schema(schema).csv(path)


def export_ledger(ledger: DataFrame, path: str) -> None:
    """Write the typed ledger to a CSV folder, replacing earlier output."""
    write_csv(ledger.select(*TYPED_LEDGER_SCHEMA.fieldNames()), path)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported ledger CSV folder back with the typed ledger's schema."""
    return read_csv(spark, path, TYPED_LEDGER_SCHEMA)
