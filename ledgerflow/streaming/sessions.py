"""Activity sessions of accounts, kept right as late ledger rows arrive.

A late row can lengthen a session or join two, at any distance in the past, so closed sessions
cannot be written once and forgotten.  The stream therefore keeps what sessions are made of:
the set of each account's active days, as a bitmap for every ``MASK_DAYS`` days.  A row sets a
bit, whenever it arrives and however often.  The sessions are read off the bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.sessions import SESSION_GAP, sessions_of_days
from ledgerflow.sources.ledger import ingest
from ledgerflow.streaming.ingest import start_query
from ledgerflow.streaming.reports import MASK_DAYS, read_day_masks
from ledgerflow.streaming.sinks import write_batch


def start_activity_calendar(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the set of days on which each account has rows.

    Parts and bits are counted from 1970-01-01, so the period is open at both ends.  Each
    micro-batch appends the bitmaps of its own rows, so no state grows with the accounts.
    """
    part = F.expr(f"CAST(floor(number / {MASK_DAYS}) AS INT)").alias("part")
    bit = F.expr(f"shiftleft(1L, pmod(number, {MASK_DAYS}))")

    def write(batch: DataFrame, batch_id: int) -> None:
        days = ingest(batch).select("user_id", F.unix_date("report_date").alias("number"))
        write_batch(days.groupBy("user_id", part).agg(F.bit_or(bit).alias("day_mask")), table, batch_id)

    return start_query(raw_stream.writeStream.foreachBatch(write), checkpoint, available_now, interval)


def read_active_account_days(spark: SparkSession, table: str) -> DataFrame:
    """The (user_id, report_date) pairs whose bits are set."""
    masks = read_day_masks(spark, table)
    bits = F.filter(F.sequence(F.lit(0), F.lit(MASK_DAYS - 1)), lambda bit: F.getbit("day_mask", bit) == 1)
    number = F.col("part") * MASK_DAYS + F.col("bit")
    return masks.withColumn("bit", F.explode(bits)).select("user_id", F.date_from_unix_date(number).alias("report_date"))


def read_sessions(spark: SparkSession, table: str, gap: int = SESSION_GAP) -> DataFrame:
    """Each account's sessions so far: first and last active day, and active days in between."""
    return sessions_of_days(read_active_account_days(spark, table), gap)
