"""Courses of account behaviour: sessions of activity, and common sequences of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.oracle import VALID_LEDGER
from ledgerflow.session import checkpoint_root

SESSION_GAP = 7  # days between two active days of one session, at most


def active_account_days(ledger: DataFrame) -> DataFrame:
    """Distinct (user_id, report_date) with any row."""
    return ledger.select("user_id", "report_date").distinct()


def sessions_of_days(days: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Runs of active days at most ``gap`` days apart: first and last day, and days in between.

    ``days`` has distinct (user_id, report_date).  An account's days are bounded by the
    calendar, however many rows it has.
    """
    in_order = Window.partitionBy("user_id").orderBy("report_date")
    pause = F.date_diff("report_date", F.lag("report_date").over(in_order)) > gap
    number = F.count_if(F.col("pause")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.withColumn("pause", pause)
        .withColumn("number", number)
        .groupBy("user_id", "number")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count(F.lit(1)).alias("active_days"),
        )
        .drop("number")
    )


def activity_sessions(ledger: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each account's runs of active days, separated by more than ``gap`` days."""
    return sessions_of_days(active_account_days(ledger), gap)


ACTIVITY_SESSIONS_SQL = (
    VALID_LEDGER
    + """
, days AS (SELECT DISTINCT user_id, report_date AS d FROM valid),
marked AS (SELECT *, d - LAG(d) OVER (PARTITION BY user_id ORDER BY d) > 7 AS pause FROM days),
numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE pause) OVER (PARTITION BY user_id ORDER BY d) AS number FROM marked)
SELECT user_id, MIN(d) AS start_date, MAX(d) AS end_date, COUNT(*) AS active_days
FROM numbered GROUP BY user_id, number
"""
)

BEHAVIOURS = {"s": "saving", "d": "drawing", "e": "even"}


def _month_courses(ledger: DataFrame) -> DataFrame:
    """Per account, a letter for each month's behaviour in order, with a space for a gap."""
    paid, drawn = (F.coalesce(F.sum(c), F.lit(0)) for c in ("direct_purchase_amt", "total_redeem_amt"))
    months = ledger.groupBy("user_id", F.trunc("report_date", "month").alias("month")).agg(
        F.when(paid > drawn, "s").when(paid < drawn, "d").otherwise("e").alias("letter")
    )
    before = F.lag("month").over(Window.partitionBy("user_id").orderBy("month"))
    gap = F.when(F.add_months(before, 1) < F.col("month"), " ").otherwise("")
    marked = months.select("user_id", F.struct("month", F.concat(gap, "letter").alias("letter")).alias("step"))
    course = F.array_join(F.transform(F.array_sort(F.collect_list("step")), lambda s: s["letter"]), "")
    return marked.groupBy("user_id").agg(course.alias("course"))


def activity_patterns(ledger: DataFrame, percent: int = 5) -> DataFrame:
    """Sequences of monthly behaviour that at least ``percent`` of all accounts go through.

    A month is saving, drawing or even, by what the account paid in and took out.  Patterns
    are found length by length: one can only be common if it is without its first month and
    without its last, so a longer one is counted only where both parts are common.  An account
    shows few patterns of a length, so the common ones are few and pass through the driver.
    """
    spark = ledger.sparkSession
    checkpoint_root(spark)
    courses = _month_courses(ledger).checkpoint()
    accounts = courses.count()
    found: list[tuple[str, int]] = []
    common, months = list(BEHAVIOURS), 2
    while common:
        starts = F.sequence(F.lit(1), F.length("course") - (months - 1))
        runs = F.transform(starts, lambda start: F.substring("course", start, F.lit(months)))
        known = F.array(*map(F.lit, common))
        part = lambda start: F.array_contains(known, F.substring("run", start, months - 1))
        shown = courses.where(F.length("course") >= months).select("user_id", F.explode(F.array_distinct(runs)).alias("run"))
        counts = shown.where(part(1) & part(2)).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
        level = [(r["run"], r["n"]) for r in counts.where(F.col("n") * 100 >= percent * accounts).collect()]
        found += level
        common, months = [run for run, _ in level], months + 1
    rows = [(">".join(BEHAVIOURS[c] for c in run), len(run), n, n / accounts) for run, n in found]
    return spark.createDataFrame(rows, "pattern string, months int, accounts bigint, share double")


ACTIVITY_PATTERNS_SQL = (
    VALID_LEDGER
    + """
, months AS (
    SELECT user_id, date_diff('month', DATE '2000-01-01', report_date) AS m,
           COALESCE(SUM(direct_purchase_amt), 0) - COALESCE(SUM(total_redeem_amt), 0) AS net
    FROM (SELECT DISTINCT * FROM valid) GROUP BY ALL),
named AS (
    SELECT user_id, m, CASE WHEN net > 0 THEN 'saving' WHEN net < 0 THEN 'drawing' ELSE 'even' END AS b,
           m - ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY m) AS run
    FROM months),
shown AS (
    SELECT DISTINCT a.user_id, z.m - a.m + 1 AS months,
           (SELECT string_agg(x.b, '>' ORDER BY x.m) FROM named x
            WHERE x.user_id = a.user_id AND x.m BETWEEN a.m AND z.m) AS pattern
    FROM named a JOIN named z ON a.user_id = z.user_id AND a.run = z.run AND z.m > a.m),
total AS (SELECT COUNT(DISTINCT user_id) AS n FROM valid)
SELECT pattern, CAST(months AS INTEGER) AS months, COUNT(*) AS accounts, COUNT(*) / MAX(n) AS share
FROM shown, total GROUP BY pattern, months HAVING COUNT(*) * 100 >= 5 * MAX(n)
"""
)
