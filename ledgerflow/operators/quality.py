"""Data-quality checks on the ledger and the profiles.

Repeats, restatements, late deliveries, broken balance identities and chains, accounts
without a profile and profiles that disagree.  Each is one or two aggregations; nothing
collects a group's rows into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_day, utc_date
from ledgerflow.operators.oracle import VALID_LEDGER
from ledgerflow.sources.tables import LEDGER_COLUMNS


def ledger_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows delivered more than once, identical in all eleven columns, with ``copies``."""
    return (
        raw.groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


LEDGER_DUPLICATE_ROWS_SQL = """
SELECT user_id, report_date, tbalance, ybalance, total_purchase_amt, direct_purchase_amt,
       share_amt, total_redeem_amt, consume_amt, transfer_amt, load_ts,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM user_balance GROUP BY ALL HAVING COUNT(*) >= 2
"""


def ledger_deduplicated(ledger: DataFrame) -> DataFrame:
    """Typed ledger with exact repeats kept once; restatements and batches all stay."""
    return ledger.dropDuplicates()


LEDGER_DEDUPLICATED_SQL = VALID_LEDGER + "SELECT DISTINCT * FROM valid"


def ledger_restatements(ledger: DataFrame) -> DataFrame:
    """Account-days delivered in two or more distinct versions, with their arrival span."""
    distinct_rows = ledger.dropDuplicates()
    return (
        distinct_rows.groupBy("user_id", "report_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
            F.count_distinct("total_purchase_amt").alias("purchase_values"),
        )
        .where(F.col("versions") >= 2)
    )


LEDGER_RESTATEMENTS_SQL = (
    VALID_LEDGER
    + """
, d AS (SELECT DISTINCT * FROM valid)
SELECT user_id, report_date, CAST(COUNT(*) AS BIGINT) AS versions,
       MIN(load_ts) AS first_load_ts, MAX(load_ts) AS last_load_ts,
       CAST(COUNT(DISTINCT total_purchase_amt) AS BIGINT) AS purchase_values
FROM d GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
)


def late_arrivals(ledger: DataFrame, usual_lag_days: int = 1) -> DataFrame:
    """Per report day: rows, rows delivered after the usual next-day delivery, largest lag."""
    lag = F.datediff(utc_date("load_ts"), F.col("report_date"))
    return (
        ledger.select("report_date", lag.alias("lag_days"))
        .groupBy("report_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("lag_days") > usual_lag_days, 1)).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


LATE_ARRIVALS_SQL = (
    VALID_LEDGER
    + """
, l AS (SELECT report_date,
               date_diff('day', report_date, CAST(timezone('UTC', load_ts) AS DATE)) AS lag
        FROM valid)
SELECT report_date, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE lag > 1) AS BIGINT) AS late_rows,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY report_date
"""
)


def ledger_identity_check(raw: DataFrame) -> DataFrame:
    """Rows whose closing balance is not opening balance plus inflow minus outflow."""
    expected = F.col("ybalance") + F.col("total_purchase_amt") - F.col("total_redeem_amt")
    checked = raw.where(
        F.col("tbalance").isNotNull()
        & F.col("ybalance").isNotNull()
        & F.col("total_purchase_amt").isNotNull()
        & F.col("total_redeem_amt").isNotNull()
    ).select("user_id", "report_date", "load_ts", "tbalance", expected.alias("expected"))
    return checked.where(F.col("tbalance") != F.col("expected")).withColumn(
        "difference", F.col("tbalance") - F.col("expected")
    )


LEDGER_IDENTITY_CHECK_SQL = """
SELECT user_id, report_date, load_ts, tbalance,
       ybalance + total_purchase_amt - total_redeem_amt AS expected,
       tbalance - (ybalance + total_purchase_amt - total_redeem_amt) AS difference
FROM user_balance
WHERE tbalance <> ybalance + total_purchase_amt - total_redeem_amt
"""


def balance_chain_breaks(ledger: DataFrame) -> DataFrame:
    """Account-days whose opening balance differs from the previous day's closing balance.

    A day's opening is ``ybalance`` of its earliest-arriving row and its closing is
    ``tbalance`` of its latest-arriving row (ties by the larger balance), so batches and
    restated versions collapse to one account-day first; that step is a partial
    aggregation, safe for the settlement account.  The previous day is the account's
    previous report day with data, and ``gap_days`` says how far back it lies.  The
    per-account window then runs over account-days, whose number per account is bounded
    by the calendar, not by the row count.
    """
    days = ledger.groupBy("user_id", "report_date").agg(
        F.min_by("ybalance", F.struct("load_ts", F.negative("ybalance"))).alias("opening"),
        F.max_by("tbalance", F.struct("load_ts", "tbalance")).alias("closing"),
    )
    history = Window.partitionBy("user_id").orderBy("report_date")
    chained = days.select(
        "user_id",
        "report_date",
        "opening",
        F.lag("report_date").over(history).alias("previous_date"),
        F.lag("closing").over(history).alias("previous_closing"),
    )
    return chained.where(
        F.col("previous_date").isNotNull() & ~F.col("opening").eqNullSafe(F.col("previous_closing"))
    ).select(
        "user_id",
        "report_date",
        "previous_date",
        F.datediff("report_date", "previous_date").alias("gap_days"),
        "previous_closing",
        "opening",
        (F.col("opening") - F.col("previous_closing")).alias("difference"),
    )


def unprofiled_users(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ledger accounts with no profile row, with their row count and valid-date span."""
    day = parse_day("report_date")
    per_user = raw.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
    return per_user.join(profiles.select("user_id"), "user_id", "left_anti")


UNPROFILED_USERS_SQL = """
WITH l AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
                THEN try_strptime(report_date, '%Y%m%d')::DATE END AS d
    FROM user_balance)
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS row_count, MIN(d) AS first_date,
       MAX(d) AS last_date
FROM l WHERE user_id NOT IN (SELECT user_id FROM user_profile) GROUP BY user_id
"""


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Accounts with two or more distinct profile rows, and the cities they name."""
    row = F.struct("user_id", "sex", "city", "constellation")
    return (
        profiles.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("profile_rows"),
            F.count_distinct(row).alias("distinct_profiles"),
            F.array_sort(F.collect_set("city")).alias("cities"),
        )
        .where(F.col("distinct_profiles") >= 2)
    )


PROFILE_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_profile),
n AS (SELECT user_id, COUNT(*) AS profile_rows FROM user_profile GROUP BY user_id)
SELECT d.user_id, CAST(MAX(n.profile_rows) AS BIGINT) AS profile_rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_profiles,
       list_sort(list_distinct(list(d.city) FILTER (WHERE d.city IS NOT NULL))) AS cities
FROM d JOIN n USING (user_id) GROUP BY d.user_id HAVING COUNT(*) >= 2
"""


def profile_summary(profiles: DataFrame) -> DataFrame:
    """Distinct accounts and distinct rows per ``(city_id, sex)`` pair, nulls grouped."""
    return (
        profiles.dropDuplicates()
        .groupBy(F.col("city").alias("city_id"), "sex")
        .agg(
            F.count_distinct("user_id").alias("user_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


PROFILE_SUMMARY_SQL = """
SELECT city AS city_id, sex, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT * FROM user_profile) GROUP BY 1, 2
"""
