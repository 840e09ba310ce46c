"""Raw input tables, read by column name with fixed types.

Tables are addressed by a root folder holding ``<name>.parquet``, or ``<name>.csv`` when
the session sets ``ledgerflow.tableFormat`` to ``csv``.  An explicit schema means no inference pass over the
data, and selecting by name keeps any extra columns of the files out of the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import parse_int_day

AMOUNT_COLUMNS = [
    "tbalance",
    "ybalance",
    "total_purchase_amt",
    "direct_purchase_amt",
    "share_amt",
    "total_redeem_amt",
    "consume_amt",
    "transfer_amt",
]

RAW_LEDGER_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("report_date", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in AMOUNT_COLUMNS]
    + [T.StructField("load_ts", T.TimestampType())]
)

TYPED_LEDGER_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("report_date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in AMOUNT_COLUMNS]
    + [T.StructField("load_ts", T.TimestampType())]
)

LEDGER_COLUMNS = [f.name for f in RAW_LEDGER_SCHEMA.fields]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("city", T.IntegerType()),
        T.StructField("constellation", T.StringType()),
    ]
)

YIELD_SCHEMA = T.StructType(
    [
        T.StructField("mfd_date", T.IntegerType()),
        T.StructField("mfd_daily_yield", T.DoubleType()),
        T.StructField("mfd_7daily_yield", T.DoubleType()),
    ]
)

RATE_COLUMNS = [
    "interest_o_n",
    "interest_1_w",
    "interest_2_w",
    "interest_1_m",
    "interest_3_m",
    "interest_6_m",
    "interest_9_m",
    "interest_1_y",
]

RATE_SCHEMA = T.StructType(
    [T.StructField("mfd_date", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in RATE_COLUMNS]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "user_balance": RAW_LEDGER_SCHEMA,
    "user_profile": PROFILE_SCHEMA,
    "fund_yield": YIELD_SCHEMA,
    "bank_rate": RATE_SCHEMA,
    "balance_upload": UPLOAD_SCHEMA,
}


# Session setting naming the format of the input tables: ``parquet`` (the default) or
# ``csv`` (files with a header line, as the tables are often delivered).
TABLE_FORMAT_CONF = "ledgerflow.tableFormat"


def table_format(spark: SparkSession) -> str:
    """The input-table format set for the session, ``parquet`` unless set otherwise."""
    fmt = (spark.conf.get(TABLE_FORMAT_CONF, None) or "parquet").lower()
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"{TABLE_FORMAT_CONF} must be parquet or csv, not {fmt!r}")
    return fmt


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by column name with its fixed schema.

    Parquet is read with the schema, so only the named columns are scanned; for CSV see
    :func:`read_csv_table`.
    """
    fmt = table_format(spark)
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return read_csv_table(spark, path, name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files with a header as the raw table ``name``.

    They are read as text by header name, with no inference pass, and each column is
    converted with ``try_cast``: a value that does not fit its type becomes null instead
    of failing the job, column order does not matter, extra columns are ignored, and a
    column that the files lack is null throughout, as it is with Parquet.
    """
    text = spark.read.options(
        header="true",
        inferSchema="false",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(path)
    there = {name.lower() for name in text.columns}
    return text.select(
        *[
            (F.col(f.name) if f.name.lower() in there else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in SCHEMAS[name].fields
        ]
    )


def read_raw_ledger(
    spark: SparkSession,
    root: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
) -> DataFrame:
    """Raw ledger rows, optionally narrowed to a report-date period at the scan.

    Valid report dates are eight-digit text, whose text order is date order, so a text
    range is a safe pre-filter that Parquet can use to skip row groups.  It keeps every
    valid row of the period; the exact date test happens in :func:`ingest`.
    """
    raw = read_table(spark, root, "user_balance")
    if start is not None:
        raw = raw.where(F.col("report_date") >= start.strftime("%Y%m%d"))
    if end is not None:
        raw = raw.where(F.col("report_date") <= end.strftime("%Y%m%d"))
    return raw


def profiles_by_city(profiles: DataFrame) -> DataFrame:
    """``(user_id, city_id)`` for every profile row, repeats kept."""
    return profiles.select("user_id", F.col("city").alias("city_id"))


def typed_yields(fund_yield: DataFrame) -> DataFrame:
    """Fund yields keyed by date: ``report_date, yield_1d, yield_7d``."""
    return fund_yield.select(
        parse_int_day("mfd_date").alias("report_date"),
        F.col("mfd_daily_yield").alias("yield_1d"),
        F.col("mfd_7daily_yield").alias("yield_7d"),
    )


def typed_rates(bank_rate: DataFrame) -> DataFrame:
    """Interbank rates keyed by date: ``report_date, rate_on, rate_1w, rate_1m``."""
    return bank_rate.select(
        parse_int_day("mfd_date").alias("report_date"),
        F.col("interest_o_n").alias("rate_on"),
        F.col("interest_1_w").alias("rate_1w"),
        F.col("interest_1_m").alias("rate_1m"),
    )
