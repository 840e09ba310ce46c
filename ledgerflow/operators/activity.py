"""Account activity: active days, active-account counts, cohorts and lifetime summaries.

An account is active on a day when it has any valid ledger row that day, whatever the
amounts.  Distinct counts are planned by Spark as a first aggregation on
``(account, day)`` and a second on the account, so even the settlement account, with many
rows a day, is spread over its days before any task sees all of it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_text
from ledgerflow.operators.oracle import VALID_LEDGER
from ledgerflow.sources.ledger import aggregate_by_day
from ledgerflow.sources.tables import profiles_by_city


def in_period(ledger: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included."""
    return ledger.where(F.col("report_date").between(F.lit(start), F.lit(end)))


def month_activity(ledger: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Distinct ``(user_id, report_date)`` pairs of the period."""
    return in_period(ledger, start, end).select("user_id", "report_date").distinct()


MONTH_ACTIVITY_SQL = (
    VALID_LEDGER
    + """
SELECT DISTINCT user_id, report_date FROM valid
WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
"""
)


def active_days(ledger: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Number of distinct active days per account within the period."""
    return (
        in_period(ledger, start, end)
        .groupBy("user_id")
        .agg(F.count_distinct("report_date").alias("active_days"))
    )


ACTIVE_DAYS_SQL = (
    VALID_LEDGER
    + """
SELECT user_id, CAST(COUNT(DISTINCT report_date) AS BIGINT) AS active_days FROM valid
WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
GROUP BY user_id
"""
)


def active_users(
    ledger: DataFrame, start: _dt.date, end: _dt.date, min_days: int = 5
) -> DataFrame:
    """Accounts with rows on at least ``min_days`` distinct days of the period."""
    return (
        active_days(ledger, start, end)
        .where(F.col("active_days") >= min_days)
        .select("user_id")
    )


def active_user_count(
    ledger: DataFrame, start: _dt.date, end: _dt.date, min_days: int = 5
) -> DataFrame:
    """One row: the number of accounts active on at least ``min_days`` days (0 if none)."""
    return active_users(ledger, start, end, min_days).agg(
        F.count(F.lit(1)).alias("active_users")
    )


ACTIVE_USER_COUNT_SQL = (
    VALID_LEDGER
    + """
SELECT CAST(COUNT(*) AS BIGINT) AS active_users FROM (
    SELECT user_id FROM valid
    WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
    GROUP BY user_id HAVING COUNT(DISTINCT report_date) >= 5)
"""
)


def city_active_users(
    ledger: DataFrame,
    profiles: DataFrame,
    start: _dt.date,
    end: _dt.date,
    min_days: int = 5,
) -> DataFrame:
    """Active accounts per city; an account naming two cities counts once in each."""
    cities = profiles_by_city(profiles).distinct()
    return (
        active_users(ledger, start, end, min_days)
        .join(cities, "user_id")
        .groupBy("city_id")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


CITY_ACTIVE_USERS_SQL = (
    VALID_LEDGER
    + """
, act AS (
    SELECT user_id FROM valid
    WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
    GROUP BY user_id HAVING COUNT(DISTINCT report_date) >= 5)
SELECT p.city AS city_id, CAST(COUNT(DISTINCT a.user_id) AS BIGINT) AS active_users
FROM act a JOIN user_profile p USING (user_id) GROUP BY p.city
"""
)


def monthly_active_users(ledger: DataFrame, min_days: int = 5) -> DataFrame:
    """Per month: accounts active on at least ``min_days`` days, and all accounts seen."""
    per_user = ledger.groupBy(month_text("report_date").alias("month"), "user_id").agg(
        F.count_distinct("report_date").alias("days")
    )
    return per_user.groupBy("month").agg(
        F.count(F.when(F.col("days") >= min_days, 1)).alias("active_users"),
        F.count(F.lit(1)).alias("user_count"),
    )


MONTHLY_ACTIVE_USERS_SQL = (
    VALID_LEDGER
    + """
, u AS (
    SELECT strftime(report_date, '%Y-%m') AS month, user_id,
           COUNT(DISTINCT report_date) AS days
    FROM valid GROUP BY 1, 2)
SELECT month, CAST(COUNT(*) FILTER (WHERE days >= 5) AS BIGINT) AS active_users,
       CAST(COUNT(*) AS BIGINT) AS user_count
FROM u GROUP BY month
"""
)


def daily_active_users(ledger: DataFrame) -> DataFrame:
    """Distinct accounts and rows per report day."""
    return ledger.groupBy("report_date").agg(*_daily_activity_aggs())


def daily_active_users_from_raw(raw: DataFrame) -> DataFrame:
    """:func:`daily_active_users` of raw ledger rows, each date text parsed once."""
    return aggregate_by_day(raw, _daily_activity_aggs())


def _daily_activity_aggs() -> list:
    return [F.count_distinct("user_id").alias("user_count"), F.count(F.lit(1)).alias("row_count")]


DAILY_ACTIVE_USERS_SQL = (
    VALID_LEDGER
    + """
SELECT report_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM valid GROUP BY report_date
"""
)


def first_days(ledger: DataFrame) -> DataFrame:
    """Each account's earliest report day, as ``user_id, first_date``."""
    return ledger.groupBy("user_id").agg(F.min("report_date").alias("first_date"))


def new_users_by_month(ledger: DataFrame) -> DataFrame:
    """Accounts by the month of their first day, with the running total, by month."""
    by_month = (
        first_days(ledger)
        .groupBy(month_text("first_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return by_month.withColumn("cumulative_users", F.sum("new_users").over(running)).orderBy(
        "month"
    )


NEW_USERS_BY_MONTH_SQL = (
    VALID_LEDGER
    + """
, f AS (SELECT user_id, MIN(report_date) AS d FROM valid GROUP BY user_id),
m AS (SELECT strftime(d, '%Y-%m') AS month, COUNT(*) AS new_users FROM f GROUP BY 1)
SELECT month, CAST(new_users AS BIGINT) AS new_users,
       CAST(SUM(new_users) OVER (ORDER BY month) AS BIGINT) AS cumulative_users
FROM m ORDER BY month
"""
)


def monthly_cohorts(ledger: DataFrame) -> DataFrame:
    """Retention by first-month cohort: active accounts of each cohort in each later month."""
    months = ledger.select("user_id", F.trunc("report_date", "month").alias("month_start"))
    # Rows without an account belong to no cohort.  The cohort month is a window minimum
    # over each account's active months (at most one row per calendar month), which
    # reuses the shuffle by account instead of aggregating and joining back.
    active = months.where(F.col("user_id").isNotNull()).distinct()
    joined = active.withColumn(
        "cohort_start", F.min("month_start").over(Window.partitionBy("user_id"))
    )
    since = (
        (F.year("month_start") - F.year("cohort_start")) * 12
        + F.month("month_start")
        - F.month("cohort_start")
    )
    return joined.groupBy(
        month_text("cohort_start").alias("cohort"),
        month_text("month_start").alias("month"),
        since.cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_users"))


MONTHLY_COHORTS_SQL = (
    VALID_LEDGER
    + """
, a AS (SELECT DISTINCT user_id, date_trunc('month', report_date) AS m FROM valid),
c AS (SELECT user_id, MIN(m) AS cm FROM a GROUP BY user_id)
SELECT strftime(c.cm, '%Y-%m') AS cohort, strftime(a.m, '%Y-%m') AS month,
       CAST(date_diff('month', c.cm, a.m) AS INTEGER) AS months_since,
       CAST(COUNT(*) AS BIGINT) AS active_users
FROM a JOIN c USING (user_id) GROUP BY 1, 2, 3
"""
)


def _latest_balance() -> F.Column:
    """tbalance of the latest row: latest day, then latest arrival, then largest balance."""
    return F.max_by("tbalance", F.struct("report_date", "load_ts", "tbalance"))


def user_activity_summary(ledger: DataFrame) -> DataFrame:
    """Per account: first and last day, active days, total flows and latest balance."""
    return ledger.groupBy("user_id").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count_distinct("report_date").alias("active_days"),
        F.sum("total_purchase_amt").alias("total_purchase"),
        F.sum("total_redeem_amt").alias("total_redeem"),
        _latest_balance().alias("last_balance"),
    )


USER_ACTIVITY_SUMMARY_SQL = (
    VALID_LEDGER
    + """
SELECT user_id, MIN(report_date) AS first_date, MAX(report_date) AS last_date,
       CAST(COUNT(DISTINCT report_date) AS BIGINT) AS active_days,
       CAST(SUM(total_purchase_amt) AS BIGINT) AS total_purchase,
       CAST(SUM(total_redeem_amt) AS BIGINT) AS total_redeem,
       arg_max_null(tbalance, (report_date, load_ts, COALESCE(tbalance, -9223372036854775808)))
           AS last_balance
FROM valid GROUP BY user_id
"""
)


def balance_as_of(ledger: DataFrame, day: _dt.date) -> DataFrame:
    """Each account's latest known balance on or before ``day``, as known now."""
    return (
        ledger.where(F.col("report_date") <= F.lit(day))
        .groupBy("user_id")
        .agg(
            F.max("report_date").alias("as_of_date"),
            _latest_balance().alias("balance"),
        )
    )


BALANCE_AS_OF_SQL = (
    VALID_LEDGER
    + """
SELECT user_id, MAX(report_date) AS as_of_date,
       arg_max_null(tbalance, (report_date, load_ts, COALESCE(tbalance, -9223372036854775808)))
           AS balance
FROM valid WHERE report_date <= DATE '2014-06-30' GROUP BY user_id
"""
)


def daily_fund_balance(ledger: DataFrame) -> DataFrame:
    """Money held on every report day, and the accounts that hold it.

    An account without a row on a day keeps its last known balance.  Each account-day
    gives the change from the balance before it, so accounts need not be repeated for
    every day; the changes are summed per day and then run up over the days.
    """
    known = F.when(F.col("tbalance").isNotNull(), F.struct("load_ts", "tbalance"))
    days = ledger.groupBy("user_id", "report_date").agg(F.max(known)["tbalance"].alias("balance"))
    earlier = Window.partitionBy("user_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    changes = days.withColumn("before", F.last("balance", ignorenulls=True).over(earlier))
    per_day = changes.groupBy("report_date").agg(
        F.sum(F.col("balance") - F.coalesce("before", F.lit(0))).alias("change"),
        F.count_if(F.col("balance").isNotNull() & F.col("before").isNull()).alias("opened"),
    )
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "report_date",
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("total_balance"),
        F.sum("opened").over(so_far).alias("account_count"),
    )


DAILY_FUND_BALANCE_SQL = (
    VALID_LEDGER
    + """
, b AS (
    SELECT user_id, report_date, tbalance FROM valid WHERE tbalance IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, report_date
                               ORDER BY load_ts DESC NULLS LAST, tbalance DESC) = 1),
days AS (SELECT DISTINCT report_date AS day FROM valid),
held AS (
    SELECT day, user_id, arg_max(tbalance, report_date) AS balance
    FROM days JOIN b ON report_date <= day GROUP BY day, user_id)
SELECT day AS report_date, CAST(COALESCE(SUM(balance), 0) AS BIGINT) AS total_balance,
       COUNT(balance) AS account_count
FROM days LEFT JOIN held USING (day) GROUP BY day
"""
)
