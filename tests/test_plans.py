"""Physical plans: no cross joins or row-at-a-time Python, and pushdown where it matters."""

from __future__ import annotations

import inspect
import re

import pytest

from ledgerflow.plans import queries as q

QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and not name.startswith("_")
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_join_or_row_udf(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert not [k for k in FORBIDDEN if k in plan], name


@pytest.mark.parametrize(
    "name, columns",
    [
        ("active_days", {"user_id", "report_date"}),
        ("active_user_count", {"user_id", "report_date"}),
        ("month_activity", {"user_id", "report_date"}),
        ("city_top_users_sql", {"user_id", "report_date", "total_purchase_amt", "total_redeem_amt"}),
    ],
)
def test_period_reports_push_dates_and_prune_columns(spark, sf001, name, columns):
    # Print the scan's filter and schema lists whole rather than cut at 100 characters.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(getattr(q, name)(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [s for s in plan.split("FileScan") if "user_balance.parquet" in s]
    assert scans, name
    for scan in scans:
        pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scan).group(1)
        assert "GreaterThanOrEqual(report_date," in pushed, (name, pushed)
        assert "LessThanOrEqual(report_date," in pushed, (name, pushed)
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read == columns, (name, read)
