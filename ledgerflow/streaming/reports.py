"""Streaming daily reports over the arriving ledger.

* Daily totals have one row per report day, however many ledger rows arrive.  Each
  micro-batch adds the totals of its own rows to the report that the batch before it left
  and writes the report whole.  Spark's aggregation state would hold the same few rows, but
  load and store every shuffle partition of it on every batch.
* On-time totals are kept in the same way, with the days whose deadline has passed marked
  as closed.
* Sets of active days and city totals are kept per account, which would make aggregation
  state grow with the accounts; instead each batch appends its account-grained part and
  the parts are combined when read.

Every table is written per micro-batch with overwrite (see
:mod:`ledgerflow.streaming.sinks`), so a stop and restart from the checkpoint at any
point gives the same final table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.dates import MICROS_PER_DAY, day_text, utc_midnight_micros
from ledgerflow.operators.joins import BROADCAST_MAX_ROWS
from ledgerflow.sources.ledger import aggregate_by_day, ingest
from ledgerflow.sources.tables import profiles_by_city
from ledgerflow.streaming.ingest import start_query
from ledgerflow.streaming.sinks import read_batches, read_previous, read_snapshot, write_batch

DAILY_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("total_purchase_amt", T.LongType()),
        T.StructField("total_redeem_amt", T.LongType()),
    ]
)

ON_TIME_SCHEMA = T.StructType(
    list(DAILY_FLOW_SCHEMA.fields)
    + [
        T.StructField("late_rows", T.LongType()),
        T.StructField("newest", T.LongType()),
        T.StructField("closed", T.BooleanType()),
    ]
)

DAY_MASK_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("day_mask", T.LongType()),
    ]
)

CITY_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("p", T.LongType()),
        T.StructField("r", T.LongType()),
    ]
)

MASK_DAYS = 64  # days in one bitmap, a bit each


# Daily totals ------------------------------------------------------------------------------


def start_daily_flow(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the daily purchase and redemption totals current as ledger rows arrive.

    Rows count whenever they arrive, weeks late included.
    """
    totals = [F.sum(name).alias(name) for name in ("total_purchase_amt", "total_redeem_amt")]

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = read_previous(batch.sparkSession, table, DAILY_FLOW_SCHEMA, batch_id)
        days = before.unionByName(aggregate_by_day(batch, totals)).groupBy("report_date").agg(*totals)
        write_batch(days.coalesce(1), table, batch_id)

    return start_query(raw_stream.writeStream.foreachBatch(publish), checkpoint, available_now, interval)


def read_daily_flow(spark: SparkSession, table: str) -> DataFrame:
    """The current daily totals, in date order."""
    return read_snapshot(spark, table, DAILY_FLOW_SCHEMA).orderBy("report_date")


# On-time totals ----------------------------------------------------------------------------


def start_on_time_daily_flow(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    deadline_days: int = 3,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Daily totals of the rows that arrive before 00:00 UTC ``deadline_days`` after the day.

    Lateness is decided per row from its arrival time, whatever order rows come in.  Late
    rows add nothing to the totals and are only counted.  A day is marked ``closed``, and so
    published, once a row has arrived after its deadline.  Late rows of a closed day only
    raise its count.
    """
    due = utc_midnight_micros("report_date") + F.lit(deadline_days * MICROS_PER_DAY)
    on_time = F.unix_micros("load_ts") < due
    arrived = [
        F.sum(F.when(on_time, F.col("total_purchase_amt"))).alias("total_purchase_amt"),
        F.sum(F.when(on_time, F.col("total_redeem_amt"))).alias("total_redeem_amt"),
        F.count(F.when(~on_time, 1)).alias("late_rows"),
        F.max(F.unix_micros("load_ts")).alias("newest"),
    ]
    sums = [F.sum(name).alias(name) for name in ("total_purchase_amt", "total_redeem_amt", "late_rows")]

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = read_previous(batch.sparkSession, table, ON_TIME_SCHEMA, batch_id).drop("closed")
        both = before.unionByName(ingest(batch).groupBy("report_date").agg(*arrived))
        report = both.groupBy("report_date").agg(*sums, F.max("newest").alias("newest"))
        clock = F.max("newest").over(Window.partitionBy())
        write_batch(report.withColumn("closed", clock >= due), table, batch_id)

    return start_query(raw_stream.writeStream.foreachBatch(publish), checkpoint, available_now, interval)


def read_on_time_daily_flow(spark: SparkSession, table: str, ended: bool = False) -> DataFrame:
    """The published days: on-time totals and the count of late rows, in date order.

    Once the stream has ended no further row can arrive; ``ended`` then adds the last
    days, whose deadline no row has passed.
    """
    days = read_snapshot(spark, table, ON_TIME_SCHEMA)
    published = days if ended else days.where("closed")
    return published.drop("newest", "closed").orderBy("report_date")


# Active accounts ---------------------------------------------------------------------------


def start_active_days(
    raw_stream: DataFrame,
    table: str,
    checkpoint: str,
    start: _dt.date,
    end: _dt.date,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep, per account, the set of days of ``start``..``end`` on which it has rows.

    The set is a bitmap for every ``MASK_DAYS`` days of the period.  Each micro-batch appends
    the bitmaps of its own rows; see :func:`read_day_masks`.  The text of a row's date is
    looked up among the days of the period, which costs less than parsing it.
    """
    near = F.col("report_date").between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d"))

    def write(batch: DataFrame, batch_id: int) -> None:
        days = F.broadcast(_period_days(batch.sparkSession, start, end))
        masks = batch.where(near).join(days, "report_date").groupBy("user_id", "part").agg(F.bit_or("bit").alias("day_mask"))
        write_batch(masks, table, batch_id)

    return start_query(raw_stream.writeStream.foreachBatch(write), checkpoint, available_now, interval)


def _period_days(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every day of ``start``..``end`` as the ledger writes it, with its bitmap and its bit there."""
    return spark.range((end - start).days + 1).select(
        day_text(F.date_add(F.lit(start), F.col("id").cast("int"))).alias("report_date"),
        F.expr(f"CAST(id DIV {MASK_DAYS} AS INT)").alias("part"),
        F.expr(f"shiftleft(1L, CAST(id % {MASK_DAYS} AS INT))").alias("bit"),
    )


def read_day_masks(spark: SparkSession, table: str) -> DataFrame:
    """Per account and part of the calendar, the bitmap of its active days in all batches.

    Bitmaps combine with ``bit_or``, so repeated and late rows set a bit once.
    """
    parts = read_batches(spark, table, DAY_MASK_SCHEMA)
    return parts.groupBy("user_id", "part").agg(F.bit_or("day_mask").alias("day_mask"))


def read_active_days(spark: SparkSession, table: str) -> DataFrame:
    """Per account of the period, its number of distinct active days."""
    masks = read_day_masks(spark, table)
    return masks.groupBy("user_id").agg(F.sum(F.bit_count("day_mask")).alias("active_days"))


def read_active_user_count(spark: SparkSession, table: str, min_days: int = 5) -> DataFrame:
    """One row: accounts active on at least ``min_days`` days of the period (0 if none)."""
    return (
        read_active_days(spark, table)
        .where(F.col("active_days") >= min_days)
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


# City totals -------------------------------------------------------------------------------


def start_city_daily_flow(
    raw_stream: DataFrame,
    profiles: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append, per micro-batch, the arriving rows joined to profiles as account partials.

    Each batch first sums its rows per account-day, then joins the profile table (read
    afresh every batch, so profile changes apply to later arrivals) and writes one row per
    (report_date, city_id, user_id).  Accounts without a profile drop out; an account with
    k profile rows counts k times.

    A micro-batch's rows are usually far fewer than the profiles, so its sums are broadcast
    once its rows are counted: the profile table is then only scanned, never shuffled, on
    every batch.  A batch too large to broadcast (a first batch catching up on a backlog)
    joins by shuffling both sides.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        per_user = (
            ingest(batch)
            .groupBy("report_date", "user_id")
            .agg(F.sum("total_purchase_amt").alias("p"), F.sum("total_redeem_amt").alias("r"))
        )
        if batch.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
            per_user = F.broadcast(per_user)
        partials = (
            profiles_by_city(profiles)
            .join(per_user, "user_id")
            .groupBy("report_date", "city_id", "user_id")
            .agg(F.sum("p").alias("p"), F.sum("r").alias("r"))
        )
        write_batch(partials.select(*CITY_PARTIAL_SCHEMA.fieldNames()), table, batch_id)

    writer = raw_stream.writeStream.foreachBatch(write)
    return start_query(writer, checkpoint, available_now, interval)


def read_city_daily_flow(spark: SparkSession, table: str) -> DataFrame:
    """Daily totals per city with the number of distinct accounts present."""
    partials = read_batches(spark, table, CITY_PARTIAL_SCHEMA)
    per_user = partials.groupBy("report_date", "city_id", "user_id").agg(
        F.sum("p").alias("p"), F.sum("r").alias("r")
    )
    return per_user.groupBy("report_date", "city_id").agg(
        F.sum("p").alias("total_purchase_amt"),
        F.sum("r").alias("total_redeem_amt"),
        F.count(F.lit(1)).alias("user_count"),
    )
