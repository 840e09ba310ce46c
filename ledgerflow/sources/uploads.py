"""Uploaded correction files, stored one text line per row, parsed into ledger rows.

Each file's first line is its header; columns are matched by name, ignoring case, a
leading byte-order mark and surrounding spaces, so files may order their columns freely
and carry extra ones.  A data line is valid when it has as many fields as the header, a
real ``yyyyMMdd`` report date and integer amounts; other non-blank lines go to the
quarantine with a reason.  Headers (one row per file) are joined to their lines by file
name through a size-checked broadcast, so the lines are never shuffled and a file holding
most of the lines is still split across the scan's tasks; more files than the bound fall
back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_day
from ledgerflow.operators.joins import broadcast_if_small

# The ten ledger columns in the files' own spelling, with the typed ledger's names.
SOURCE_COLUMNS = {
    "user_id": "user_id",
    "report_date": "report_date",
    "tbalance": "tbalance",
    "ybalance": "ybalance",
    "total_purchase_amt": "total_purchase_amt",
    "direct_purchase_amt": "direct_purchase_amt",
    "share_amt": "share_amt",
    "total_redeem_amt": "total_redeem_amt",
    "consume_amt": "consume_amt",
    "transfer_amt": "transfer_amt",
}
INTEGER_COLUMNS = [c for c in SOURCE_COLUMNS if c != "report_date"]
# \z is the very end; $ would also match before a last line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(value: Column) -> Column:
    return F.regexp_replace(value, r'^"(.*)"\z', "$1")


def split_lines(uploads: DataFrame) -> DataFrame:
    """Data lines with their header's normalised names and their own fields.

    Blank lines (empty once one trailing carriage return is dropped) are skipped.
    """
    headers = uploads.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            F.split(F.regexp_replace(_strip_cr(F.col("line")), "^\ufeff", ""), ",", -1),
            lambda name: F.lower(F.trim(_unquote(F.trim(name)))),
        ).alias("header"),
    )
    lines = uploads.where(F.col("line_no") > 1).withColumn("text", _strip_cr(F.col("line")))
    lines = lines.where(F.col("text") != "")
    joined = lines.join(broadcast_if_small(headers), "file_name")
    return joined.withColumn(
        "fields", F.transform(F.split("text", ",", -1), lambda v: _unquote(v))
    )


def _field(name: str) -> Column:
    position = F.array_position("header", name)
    return F.when(position > 0, F.get("fields", (position - 1).cast("int")))


def _classified(uploads: DataFrame) -> DataFrame:
    split = split_lines(uploads)
    values = {name: _field(name) for name in SOURCE_COLUMNS}
    day = parse_day(values["report_date"])
    numbers_ok = F.lit(True)
    for name in INTEGER_COLUMNS:
        v = values[name]
        is_integer = v.rlike(INTEGER_PATTERN) & v.try_cast("long").isNotNull()
        numbers_ok = numbers_ok & F.coalesce(is_integer, F.lit(False))
    reason = (
        F.when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return split.select(
        "file_name",
        "uploaded_at",
        "line_no",
        "line",
        reason.alias("reason"),
        *[
            (day if name == "report_date" else values[name].try_cast("long")).alias(
                SOURCE_COLUMNS[name]
            )
            for name in SOURCE_COLUMNS
        ],
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Valid correction lines as typed ledger values with their file, upload time and line."""
    return _classified(uploads).where(F.col("reason").isNull()).select(
        "file_name",
        "uploaded_at",
        "line_no",
        *SOURCE_COLUMNS.values(),
    )


def upload_quarantine(uploads: DataFrame) -> DataFrame:
    """Non-blank data lines that cannot be parsed, with ``field_count``, ``bad_date`` or
    ``bad_number`` as the reason, in that order of precedence."""
    return _classified(uploads).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
