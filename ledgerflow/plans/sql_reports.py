"""Reports written in Spark SQL over named views, for teams that keep their reports as SQL.

:func:`register_views` names the typed ledger and the profiles as temporary views of the
session; the report text then refers to them by name, uses a common table expression per
step and takes its dates and ``k`` as named parameters, so Spark's analyzer sees literals
and pushes the date range into the Parquet scan exactly as for the DataFrame version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.ledger import ingest
from ledgerflow.sources.tables import read_raw_ledger, read_table

LEDGER_VIEW = "ledger"
PROFILE_VIEW = "user_profile"

# Top accounts per city by purchase-plus-redemption flow over a period, ties kept.  The
# ledger is reduced to one row per account before the join, so the shuffle into the join
# carries accounts, not ledger rows.  Ranks are counted, not sorted: accounts are counted
# per (city, total), each city keeps its k largest distinct totals (a DENSE_RANK filter
# that Spark applies on every task before the shuffle), a total's rank is one plus the
# number of accounts above it, and the few ranked totals are joined back null-safely.
CITY_TOP_USERS_SPARK_SQL = f"""
WITH per_user AS (
    SELECT user_id, SUM(total_purchase_amt + total_redeem_amt) AS total_flow
    FROM {LEDGER_VIEW}
    WHERE report_date BETWEEN :start AND :end
    GROUP BY user_id
), per_city_user AS (
    SELECT p.city AS city_id, u.user_id, SUM(u.total_flow) AS total_flow
    FROM per_user u JOIN {PROFILE_VIEW} p ON u.user_id = p.user_id
    GROUP BY p.city, u.user_id
), per_total AS (
    SELECT city_id, total_flow, COUNT(*) AS accounts
    FROM per_city_user
    GROUP BY city_id, total_flow
), top_totals AS (
    SELECT city_id, total_flow, accounts,
           DENSE_RANK() OVER (PARTITION BY city_id ORDER BY total_flow DESC NULLS LAST) AS dense
    FROM per_total
), ranks AS (
    SELECT city_id, total_flow,
           1 + COALESCE(SUM(accounts) OVER (
               PARTITION BY city_id ORDER BY total_flow DESC NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rank
    FROM top_totals
    WHERE dense <= :k
)
SELECT u.city_id, u.user_id, u.total_flow
FROM per_city_user u
JOIN ranks r ON u.city_id <=> r.city_id AND u.total_flow <=> r.total_flow
WHERE r.rank <= :k
ORDER BY u.city_id, r.rank, u.user_id
"""


def register_views(
    spark: SparkSession,
    root: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
) -> None:
    """Name the typed ledger (valid dates only) and the profiles as temporary views.

    ``start`` and ``end`` narrow the ledger scan to a report-date period.
    """
    ingest(read_raw_ledger(spark, root, start, end)).createOrReplaceTempView(LEDGER_VIEW)
    read_table(spark, root, "user_profile").createOrReplaceTempView(PROFILE_VIEW)


def city_top_users_sql(
    spark: SparkSession, start: _dt.date, end: _dt.date, k: int = 3
) -> DataFrame:
    """The top-``k`` accounts per city over ``start``..``end``, from the registered views."""
    return spark.sql(CITY_TOP_USERS_SPARK_SQL, args={"start": start, "end": end, "k": k})
