"""Daily and monthly cash-flow reports over the typed ledger (or raw rows, for the daily flow).

All of them are one aggregation keyed by day or month.  Spark combines each task's rows
before the shuffle, so a hot account (the settlement account holds a tenth of the rows)
costs nothing extra: what crosses the network is one partial row per day and task.
Everything after the daily aggregate has one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_text
from ledgerflow.operators.oracle import VALID_LEDGER
from ledgerflow.sources.ledger import aggregate_by_day


def daily_flow(ledger: DataFrame) -> DataFrame:
    """Total purchases and redemptions per report day, in date order.

    Sums are exact 64-bit integers skipping nulls; a day whose amounts are all null gets
    a null total.
    """
    return ledger.groupBy("report_date").agg(*_day_totals()).orderBy("report_date")


def daily_flow_from_raw(raw: DataFrame) -> DataFrame:
    """:func:`daily_flow` of raw ledger rows, each distinct date text parsed once."""
    return aggregate_by_day(raw, _day_totals()).orderBy("report_date")


def _day_totals() -> list:
    return [
        F.sum("total_purchase_amt").alias("total_purchase_amt"),
        F.sum("total_redeem_amt").alias("total_redeem_amt"),
    ]


DAILY_FLOW_SQL = (
    VALID_LEDGER
    + """
SELECT report_date,
       CAST(SUM(total_purchase_amt) AS BIGINT) AS total_purchase_amt,
       CAST(SUM(total_redeem_amt) AS BIGINT) AS total_redeem_amt
FROM valid GROUP BY report_date ORDER BY report_date
"""
)


def daily_net_flow(daily: DataFrame) -> DataFrame:
    """Net flow per day (null totals read as 0) and its running total over all history.

    ``daily`` is :func:`daily_flow`'s output, one row per day, so the running window runs
    over a table whose size is bounded by the calendar.
    """
    net = F.coalesce(F.col("total_purchase_amt"), F.lit(0)) - F.coalesce(
        F.col("total_redeem_amt"), F.lit(0)
    )
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.select("report_date", net.alias("net_flow"))
        .withColumn("cumulative_net", F.sum("net_flow").over(running))
        .orderBy("report_date")
    )


DAILY_NET_FLOW_SQL = (
    VALID_LEDGER
    + """
, d AS (
    SELECT report_date,
           CAST(COALESCE(SUM(total_purchase_amt), 0) - COALESCE(SUM(total_redeem_amt), 0)
                AS BIGINT) AS net_flow
    FROM valid GROUP BY report_date)
SELECT report_date, net_flow,
       CAST(SUM(net_flow) OVER (ORDER BY report_date) AS BIGINT) AS cumulative_net
FROM d ORDER BY report_date
"""
)


def _every_day(daily: DataFrame) -> DataFrame:
    """``daily`` with a row for every calendar day of its span, null where it has none."""
    span = daily.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("report_date"))
    return calendar.join(daily, "report_date", "left")


def worst_net_outflows(daily: DataFrame, longest: int = 30) -> DataFrame:
    """The largest net outflow over any run of 1 to ``longest`` calendar days, and when.

    A null total and a day without data count as 0.  Runs lie wholly between the first and
    the last report day; the earliest wins a tie.  The windows run over one row per
    calendar day.
    """
    out = F.coalesce("total_redeem_amt", F.lit(0)) - F.coalesce("total_purchase_amt", F.lit(0))
    order = Window.orderBy("report_date")
    runs = [
        F.struct(
            F.lit(n).alias("window_days"),
            F.lag("report_date", n - 1).over(order).alias("start_date"),
            F.col("report_date").alias("end_date"),
            F.sum(out).over(order.rowsBetween(1 - n, 0)).alias("net_outflow"),
        )
        for n in range(1, longest + 1)
    ]
    every = _every_day(daily).select(F.array(*runs).alias("runs")).select(F.inline("runs"))
    rank = F.struct("net_outflow", -F.unix_date("start_date"))
    best = F.max_by(F.struct("start_date", "end_date", "net_outflow"), rank).alias("best")
    whole = every.where(F.col("start_date").isNotNull())
    return whole.groupBy("window_days").agg(best).select("window_days", "best.*")


WORST_NET_OUTFLOWS_SQL = (
    VALID_LEDGER
    + """
, d AS (
    SELECT report_date, COALESCE(SUM(total_redeem_amt), 0) - COALESCE(SUM(total_purchase_amt), 0) AS net
    FROM valid GROUP BY report_date),
span AS (SELECT MIN(report_date) AS lo, MAX(report_date) AS hi FROM d),
runs AS (
    SELECT n, lo + CAST(k AS INTEGER) AS first, lo + CAST(k + n - 1 AS INTEGER) AS last
    FROM span, range(1, 31) lengths(n), range(0, 5000) starts(k) WHERE k + n - 1 <= hi - lo),
sums AS (
    SELECT n, first, last, COALESCE(SUM(net), 0) AS net
    FROM runs LEFT JOIN d ON report_date BETWEEN first AND last GROUP BY n, first, last)
SELECT CAST(n AS INTEGER) AS window_days, first AS start_date, last AS end_date, CAST(net AS BIGINT) AS net_outflow
FROM sums QUALIFY ROW_NUMBER() OVER (PARTITION BY n ORDER BY net DESC, first) = 1
"""
)


def rolling_weekly_flow(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day sums for every day from the first to the last report day.

    Days without data are generated so that the window counts calendar days, not rows.
    """
    filled = _every_day(daily.withColumn("present", F.lit(1))).withColumn(
        "day_no", F.unix_date("report_date")
    )
    trailing = Window.orderBy("day_no").rangeBetween(-(days - 1), 0)
    return filled.select(
        "report_date",
        F.sum(F.coalesce("total_purchase_amt", F.lit(0))).over(trailing).alias("purchase_7d"),
        F.sum(F.coalesce("total_redeem_amt", F.lit(0))).over(trailing).alias("redeem_7d"),
        F.sum(F.coalesce("present", F.lit(0))).over(trailing).cast("int").alias("days_with_data"),
    )


ROLLING_WEEKLY_FLOW_SQL = (
    VALID_LEDGER
    + """
, d AS (
    SELECT report_date, SUM(total_purchase_amt) AS p, SUM(total_redeem_amt) AS r
    FROM valid GROUP BY report_date),
cal AS (
    SELECT CAST(unnest(generate_series(MIN(report_date), MAX(report_date), INTERVAL 1 DAY))
                AS DATE) AS report_date FROM d)
SELECT c.report_date,
       CAST(SUM(COALESCE(d.p, 0)) OVER w AS BIGINT) AS purchase_7d,
       CAST(SUM(COALESCE(d.r, 0)) OVER w AS BIGINT) AS redeem_7d,
       CAST(COUNT(d.report_date) OVER w AS INTEGER) AS days_with_data
FROM cal c LEFT JOIN d USING (report_date)
WINDOW w AS (ORDER BY c.report_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""
)


def daily_flow_breakdown(ledger: DataFrame) -> DataFrame:
    """Inflow split into money paid in and yield, outflow into spending and transfers.

    ``mismatch_rows`` counts rows whose six amounts are all present but whose totals do not
    equal the sum of their parts.
    """
    return ledger.groupBy("report_date").agg(*_breakdown_aggs())


def daily_flow_breakdown_from_raw(raw: DataFrame) -> DataFrame:
    """:func:`daily_flow_breakdown` of raw ledger rows, each date text parsed once."""
    return aggregate_by_day(raw, _breakdown_aggs())


def _breakdown_aggs() -> list:
    parts = [
        "total_purchase_amt",
        "direct_purchase_amt",
        "share_amt",
        "total_redeem_amt",
        "consume_amt",
        "transfer_amt",
    ]
    complete = F.lit(True)
    for c in parts:
        complete = complete & F.col(c).isNotNull()
    mismatch = complete & (
        (F.col("total_purchase_amt") != F.col("direct_purchase_amt") + F.col("share_amt"))
        | (F.col("total_redeem_amt") != F.col("consume_amt") + F.col("transfer_amt"))
    )
    return [
        F.sum("direct_purchase_amt").alias("direct_purchase"),
        F.sum("share_amt").alias("share"),
        F.sum("consume_amt").alias("consume"),
        F.sum("transfer_amt").alias("transfer"),
        F.count(F.when(mismatch, 1)).alias("mismatch_rows"),
    ]


DAILY_FLOW_BREAKDOWN_SQL = (
    VALID_LEDGER
    + """
SELECT report_date,
       CAST(SUM(direct_purchase_amt) AS BIGINT) AS direct_purchase,
       CAST(SUM(share_amt) AS BIGINT) AS share,
       CAST(SUM(consume_amt) AS BIGINT) AS consume,
       CAST(SUM(transfer_amt) AS BIGINT) AS transfer,
       CAST(COUNT(*) FILTER (WHERE total_purchase_amt <> direct_purchase_amt + share_amt
                               OR total_redeem_amt <> consume_amt + transfer_amt)
            AS BIGINT) AS mismatch_rows
FROM valid GROUP BY report_date
"""
)


def monthly_flow(ledger: DataFrame) -> DataFrame:
    """Monthly totals with the number of rows and of distinct accounts, by month."""
    return (
        ledger.groupBy(month_text("report_date").alias("month"))
        .agg(
            F.sum("total_purchase_amt").alias("total_purchase_amt"),
            F.sum("total_redeem_amt").alias("total_redeem_amt"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .orderBy("month")
    )


MONTHLY_FLOW_SQL = (
    VALID_LEDGER
    + """
SELECT strftime(report_date, '%Y-%m') AS month,
       CAST(SUM(total_purchase_amt) AS BIGINT) AS total_purchase_amt,
       CAST(SUM(total_redeem_amt) AS BIGINT) AS total_redeem_amt,
       CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count
FROM valid GROUP BY 1 ORDER BY 1
"""
)


def weekday_flow_profile(daily: DataFrame) -> DataFrame:
    """Mean daily totals by weekday (1 Sunday to 7 Saturday) over :func:`daily_flow` rows."""
    return daily.groupBy(F.dayofweek("report_date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("day_count"),
        F.avg("total_purchase_amt").alias("avg_purchase"),
        F.avg("total_redeem_amt").alias("avg_redeem"),
    )


WEEKDAY_FLOW_PROFILE_SQL = (
    VALID_LEDGER
    + """
, d AS (
    SELECT report_date, SUM(total_purchase_amt) AS p, SUM(total_redeem_amt) AS r
    FROM valid GROUP BY report_date)
SELECT CAST(dayofweek(report_date) + 1 AS INTEGER) AS day_of_week,
       CAST(COUNT(*) AS BIGINT) AS day_count,
       AVG(p)::DOUBLE AS avg_purchase, AVG(r)::DOUBLE AS avg_redeem
FROM d GROUP BY 1
"""
)
