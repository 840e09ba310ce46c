"""Balances through time: what was known when, who holds the money, and how long it stays.

The ledger gives a balance only for days with a row, and rows arrive late or are restated.
Each account's rows are first reduced to the days on which the answer changes; between these
a balance is valid for an interval of report days.  So no account is repeated for every day
before its rows are reduced, and an account with many rows a day is summed up on each task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import MICROS_PER_DAY, month_text
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.oracle import VALID_LEDGER
from ledgerflow.session import checkpoint_root

EPOCH = _dt.date(1970, 1, 1)


def _version() -> Column:
    """Orders an account's rows: the latest day, then the latest arrival, then the largest balance."""
    return F.struct("report_date", "load_ts", "tbalance")


def _number_of_first(days: Sequence[_dt.date], holds: Callable[[_dt.date], Column]) -> Column:
    """Position of the first of ``days`` for which ``holds``; null if there is none."""
    number = F.when(holds(days[0]), 0)
    for k, day in enumerate(days[1:], 1):
        number = number.when(holds(day), k)
    return number


def balance_known_at(ledger: DataFrame, days: Sequence[_dt.date], close_days: int = 3) -> DataFrame:
    """Each account's balance on ``days`` as known when the day was closed, and as known now.

    A day is closed at 00:00 UTC ``close_days`` after it.  Rows that arrive later change
    ``latest_balance`` but never ``known_balance``, which is null for an account none of
    whose rows had arrived.  One row per day and account with a balance on or before it.
    """
    days = sorted(set(days))
    closes = {day: ((day - EPOCH).days + close_days) * MICROS_PER_DAY for day in days}
    dated = lambda day: F.col("report_date") <= F.lit(day)
    arrived = lambda day: dated(day) & (F.unix_micros("load_ts") < closes[day])
    # Both tests stay true on later days, so a row counts from the first day that passes.
    rows = ledger.where(F.col("tbalance").isNotNull() & dated(days[-1])).select(
        "user_id",
        _number_of_first(days, dated).alias("dated"),
        _number_of_first(days, arrived).alias("arrived"),
        _version().alias("version"),
    )
    best = rows.groupBy("user_id", "dated", "arrived").agg(F.max("version").alias("version"))
    none = F.lit(None).cast(best.schema["version"].dataType)
    changes = F.array(
        F.struct(F.col("dated").alias("number"), F.col("version").alias("latest"), none.alias("known")),
        F.struct(F.col("arrived").alias("number"), none.alias("latest"), F.col("version").alias("known")),
    )
    changes = (
        best.select("user_id", F.inline(changes))
        .where(F.col("number").isNotNull())
        .groupBy("user_id", "number")
        .agg(F.max("latest").alias("latest"), F.max("known").alias("known"))
    )
    in_order = Window.partitionBy("user_id").orderBy("number")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("number").over(in_order), F.lit(len(days))) - 1
    valid = changes.select(
        "user_id",
        F.max("latest").over(so_far)["tbalance"].alias("latest_balance"),
        F.max("known").over(so_far)["tbalance"].alias("known_balance"),
        F.sequence("number", until).alias("numbers"),
    )
    day = F.get(F.array(*map(F.lit, days)), F.col("number"))
    return valid.withColumn("number", F.explode("numbers")).select(
        day.alias("day"), "user_id", "known_balance", "latest_balance"
    )


BALANCE_KNOWN_AT_SQL = (
    VALID_LEDGER
    + """
, days AS (
    SELECT (m + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS day
    FROM generate_series(DATE '2013-07-01', DATE '2014-08-01', INTERVAL 1 MONTH) AS s(m)),
rows AS (
    SELECT day, user_id, tbalance, (report_date, load_ts, tbalance) AS version,
           epoch_us(load_ts) < epoch_us((day + 3)::TIMESTAMP) AS in_time
    FROM days JOIN valid ON report_date <= day WHERE tbalance IS NOT NULL)
SELECT day, user_id, arg_max(tbalance, version) FILTER (WHERE in_time) AS known_balance,
       arg_max(tbalance, version) AS latest_balance
FROM rows GROUP BY day, user_id
"""
)


def month_end_balances(ledger: DataFrame) -> DataFrame:
    """Each account's last known balance at the end of every month with ledger rows."""
    per_month = ledger.groupBy(F.trunc("report_date", "month").alias("start"), "user_id").agg(
        F.max(F.when(F.col("tbalance").isNotNull(), _version()))["tbalance"].alias("balance")
    )
    months = per_month.select("start").distinct()
    # A balance holds until the account's next one; the last month is a one-row scalar.
    last = per_month.agg(F.max("start").alias("last")).scalar()
    following = F.lead("start").over(Window.partitionBy("user_id").orderBy("start"))
    known = per_month.where(F.col("balance").isNotNull()).withColumn("until", F.coalesce(F.add_months(following, -1), last))
    held = known.select("user_id", "balance", F.explode(F.expr("sequence(start, until, interval 1 month)")).alias("start"))
    return months.join(held, "start", "left").select(month_text("start").alias("month"), "user_id", "balance")


def holder_concentration(ledger: DataFrame, largest: int = 10) -> DataFrame:
    """Per month: accounts with money at its end, their total, and how few hold how much.

    ``top10_share`` is the share of the ``largest`` holders and ``half_holders`` the smallest
    number of accounts that together own half.  To find that number no month is sorted whole:
    balances are summed in narrow ranges, and only the range in which the half is passed is
    put in order.
    """
    checkpoint_root(ledger.sparkSession)
    balances = month_end_balances(ledger).checkpoint()
    holders = balances.where(F.col("balance") > 0)
    # The leading ten binary digits of a balance name its range.
    width = F.greatest(F.length(F.bin("balance")) - 10, F.lit(0))
    ranged = holders.withColumn("range", F.struct(width.alias("width"), F.call_function("shiftright", "balance", width.cast("int")).alias("digits")))
    ranges = ranged.groupBy("month", "range").agg(F.sum("balance").alias("held"), F.count(F.lit(1)).alias("accounts"))
    falling = Window.partitionBy("month").orderBy(F.desc("range"))
    above = falling.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("held").over(Window.partitionBy("month"))
    passed = (
        ranges.select(
            "month", "range", "held", total.alias("total"),
            F.coalesce(F.sum("held").over(above), F.lit(0)).alias("before"),
            F.coalesce(F.sum("accounts").over(above), F.lit(0)).alias("holders_before"),
        )
        .where((2 * F.col("before") < F.col("total")) & (2 * (F.col("before") + F.col("held")) >= F.col("total")))
        .drop("held")
    )
    order = Window.partitionBy("month").orderBy(F.desc("balance")).rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.join(broadcast_if_small(passed), ["month", "range"]).select(
        "month", "holders_before", "total", (F.col("before") + F.sum("balance").over(order)).alias("so_far"),
        F.row_number().over(Window.partitionBy("month").orderBy(F.desc("balance"))).alias("place"),
    )
    half = running.where(2 * F.col("so_far") >= F.col("total")).groupBy("month").agg(
        F.min(F.col("holders_before") + F.col("place")).alias("half_holders")
    )
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("balance")))
    top = holders.withColumn("place", place).where(F.col("place") <= largest).groupBy("month").agg(F.sum("balance").alias("top"))
    counts = balances.groupBy("month").agg(
        F.count(F.when(F.col("balance") > 0, 1)).alias("holder_count"),
        F.coalesce(F.sum(F.when(F.col("balance") > 0, F.col("balance"))), F.lit(0)).alias("total_balance"),
    )
    return counts.join(top, "month", "left").join(half, "month", "left").select(
        "month", "holder_count", "total_balance", (F.col("top") / F.col("total_balance")).alias("top10_share"),
        F.coalesce("half_holders", F.lit(0)).cast("long").alias("half_holders"),
    )


HOLDER_CONCENTRATION_SQL = (
    VALID_LEDGER
    + """
, months AS (SELECT DISTINCT date_trunc('month', report_date) AS start FROM valid),
held AS (
    SELECT start, user_id, arg_max(tbalance, (report_date, load_ts, tbalance)) AS balance
    FROM months JOIN valid ON report_date < start + INTERVAL 1 MONTH
    WHERE tbalance IS NOT NULL GROUP BY start, user_id),
ranked AS (
    SELECT start, balance, ROW_NUMBER() OVER (PARTITION BY start ORDER BY balance DESC) AS place,
           SUM(balance) OVER (PARTITION BY start ORDER BY balance DESC ROWS UNBOUNDED PRECEDING) AS so_far,
           SUM(balance) OVER (PARTITION BY start) AS total
    FROM held WHERE balance > 0)
SELECT strftime(start, '%Y-%m') AS month, COUNT(place) AS holder_count,
       CAST(COALESCE(SUM(balance), 0) AS BIGINT) AS total_balance,
       SUM(balance) FILTER (WHERE place <= 10) / SUM(balance) AS top10_share,
       COALESCE(MIN(place) FILTER (WHERE 2 * so_far >= total), 0) AS half_holders
FROM months LEFT JOIN ranked USING (start) GROUP BY start
"""
)


def account_survival(ledger: DataFrame) -> DataFrame:
    """Share of accounts that still hold money after so many days (Kaplan-Meier estimate).

    An account's time runs from its first positive balance to its first later balance of 0 or
    less.  An account that never empties counts among those at risk up to its latest day and
    then leaves without having emptied.  One row per time at which an account emptied.
    """
    arrival = F.struct("load_ts", "tbalance")
    closing = (
        ledger.where(F.col("tbalance").isNotNull())
        .groupBy("user_id", "report_date")
        .agg(F.max(arrival)["tbalance"].alias("balance"))
    )
    opened = F.min(F.when(F.col("balance") > 0, F.col("report_date"))).over(Window.partitionBy("user_id"))
    empty = (F.col("balance") <= 0) & (F.col("report_date") > F.col("opened"))
    times = (
        closing.withColumn("opened", opened)
        .where(F.col("opened").isNotNull())
        .groupBy("user_id", "opened")
        .agg(F.min(F.when(empty, F.col("report_date"))).alias("emptied"), F.max("report_date").alias("latest"))
    )
    counts = times.groupBy(F.date_diff(F.coalesce("emptied", "latest"), "opened").alias("days")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("emptied").alias("emptied")
    )
    # From here on there is one row per number of days.
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("leaving").over(longer)).where(F.col("emptied") > 0)
    stay = 1 - F.col("emptied") / F.col("at_risk")
    return at_risk.select("days", "at_risk", "emptied", F.product(stay).over(shorter).alias("survival"))


ACCOUNT_SURVIVAL_SQL = (
    VALID_LEDGER
    + """
, closing AS (
    SELECT user_id, report_date, arg_max(tbalance, (load_ts, tbalance)) AS balance
    FROM valid WHERE tbalance IS NOT NULL GROUP BY user_id, report_date),
opened AS (SELECT user_id, MIN(report_date) AS first FROM closing WHERE balance > 0 GROUP BY user_id),
times AS (
    SELECT user_id, first, MIN(report_date) FILTER (WHERE balance <= 0 AND report_date > first) AS gone,
           MAX(report_date) AS latest
    FROM closing JOIN opened USING (user_id) GROUP BY user_id, first),
ends AS (SELECT COALESCE(gone, latest) - first AS days, gone IS NOT NULL AS emptied FROM times),
steps AS (
    SELECT e.days, (SELECT COUNT(*) FROM ends o WHERE o.days >= e.days) AS at_risk, COUNT(*) AS emptied
    FROM ends e WHERE e.emptied GROUP BY e.days)
SELECT CAST(days AS INTEGER) AS days, at_risk, emptied,
       product(1 - emptied / at_risk) OVER (ORDER BY days) AS survival
FROM steps
"""
)
