"""Exact round trips of the CSV export and the partitioned store, and the error bounds of
the approximate aggregates against exact answers.

Ledger rows built here are made up for the test; they include nulls, repeated rows, very
large amounts and one account holding a third of all rows.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import approx
from ledgerflow.plans import queries as q
from ledgerflow.sources import csv_io, store
from ledgerflow.sources.tables import TYPED_LEDGER_SCHEMA


def _odd_ledger_rows():
    ts = dt.datetime(2014, 8, 5, 13, 14, 15, 123456)
    big = 2**62 + 7
    return [
        (1, dt.date(2014, 8, 1), 5, 4, 1, 1, 0, 0, 0, 0, ts),
        (1, dt.date(2014, 8, 1), 5, 4, 1, 1, 0, 0, 0, 0, ts),  # a repeated row
        (2, dt.date(2014, 8, 1), big, -big, None, None, None, 3, 3, 0, ts),
        (None, dt.date(2014, 8, 2), 1, 1, 1, 1, 0, 0, 0, 0, None),
        (3, dt.date(2014, 12, 31), 0, 0, 0, 0, 0, 0, 0, 0, dt.datetime(2014, 12, 31, 23, 59, 59)),
    ]


def test_csv_export_round_trip(spark, tmp_path):
    rows = _odd_ledger_rows()
    ledger = spark.createDataFrame(rows, TYPED_LEDGER_SCHEMA)
    path = str(tmp_path / "csv")
    csv_io.export_ledger(ledger, path)
    back = csv_io.read_ledger_csv(spark, path)
    assert back.schema == TYPED_LEDGER_SCHEMA
    assert Counter(map(tuple, back.collect())) == Counter(rows)
    first = [p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")]
    text = "".join(p.read_text() for p in first)
    assert "20141231" in text and "E" not in text.replace("T", "")


def test_partitioned_store_round_trip(spark, tmp_path):
    rows = _odd_ledger_rows()
    ledger = spark.createDataFrame(rows, TYPED_LEDGER_SCHEMA)
    path = str(tmp_path / "store")
    store.write_partitioned(ledger, path)
    back = store.read_partitioned(spark, path)
    assert Counter(map(tuple, back.collect())) == Counter(rows)
    days = sorted(p.name for p in (tmp_path / "store").iterdir() if p.is_dir())
    assert days == [
        "report_date=2014-08-01",
        "report_date=2014-08-02",
        "report_date=2014-12-31",
    ]
    stats = {r.report_date: (r.row_count, r.user_count) for r in store.partition_stats(back).collect()}
    assert stats == {
        dt.date(2014, 8, 1): (3, 2),
        dt.date(2014, 8, 2): (1, 0),
        dt.date(2014, 12, 31): (1, 1),
    }


def test_store_scan_prunes_partitions(spark, tmp_path):
    ledger = spark.createDataFrame(_odd_ledger_rows(), TYPED_LEDGER_SCHEMA)
    path = str(tmp_path / "store")
    store.write_partitioned(ledger, path)
    narrowed = store.read_partitioned(spark, path).where(F.col("report_date") == dt.date(2014, 8, 2))
    plan = narrowed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_date" in plan
    assert narrowed.count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_active_users_within_error(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    est = {r.report_date: r.approx_users for r in q.approx_daily_active_users(spark, root).collect()}
    ledger = q._ledger(spark, root)
    exact = {
        r.report_date: r.n
        for r in ledger.groupBy("report_date").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        # Relative standard error 1 %; five of them is far outside normal variation.
        assert abs(est[day] - n) <= max(2.0, 0.05 * n), (day, est[day], n)


def _flow_rows(hot_rows: int = 600, accounts: int = 400):
    """One hot account with a third of the rows, many small ones, and null amounts."""
    rows = []
    day = dt.date(2014, 8, 1)
    for i in range(hot_rows):
        rows.append((7, day, 0, 0, 10, 10, 0, 5, 5, 0, None))
    for i in range(2 * hot_rows):
        user = 1000 + i % accounts
        purchase = None if i % 97 == 0 else (i % 13) * 3
        rows.append((user, day, 0, 0, purchase, 0, 0, i % 5, 0, 0, None))
    rows.append((8, day, 0, 0, 2500, 0, 0, 0, 0, 0, None))
    rows.append((None, day, 0, 0, 4000, 0, 0, 0, 0, 0, None))
    return rows


def _exact_flows(rows) -> pd.Series:
    frame = pd.DataFrame(
        [(r[0], None if r[4] is None or r[7] is None else r[4] + r[7]) for r in rows],
        columns=["user_id", "flow"],
    ).dropna(subset=["flow"])
    return frame.groupby("user_id", dropna=False)["flow"].sum()


def test_misra_gries_exact_when_capacity_covers_all(spark):
    rows = _flow_rows()
    ledger = spark.createDataFrame(rows, TYPED_LEDGER_SCHEMA).repartition(4)
    got = approx.approx_top_flow_users(ledger, k=10, capacity=1000).collect()
    exact = _exact_flows(rows)
    want = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0] if kv[0] == kv[0] else -1))[:10]
    assert [(r.user_id, r.estimated_flow) for r in got] == [(int(u) if u == u else None, float(v)) for u, v in want]
    assert [r.rank for r in got] == list(range(1, 11))


def test_misra_gries_bounds_with_small_capacity(spark):
    rows = _flow_rows()
    ledger = spark.createDataFrame(rows, TYPED_LEDGER_SCHEMA).repartition(4)
    got = approx.approx_top_flow_users(ledger, k=5, capacity=20).collect()
    exact = _exact_flows(rows)
    bound = got[0].max_error
    assert bound == pytest.approx(exact.sum() / 21)
    for r in got:
        true = exact[r.user_id] if r.user_id is not None else exact[exact.index.isna()].iloc[0]
        assert r.estimated_flow <= true + 1e-6
        assert true - r.estimated_flow <= bound + 1e-6
    heavy = {u for u, v in exact.items() if v > 2 * bound and u == u}
    assert heavy <= {r.user_id for r in got}
    assert got[0].user_id == 7


def test_accounts_marked_certain_are_among_the_largest(spark):
    """Many more accounts than counters: certain ones are right, and none above the bound is missing."""
    flows = {u: (40_000 // (u + 1)) + u % 7 for u in range(3000)}
    rows = [(u, v // 2, v - v // 2) for u, v in flows.items()]
    ledger = spark.createDataFrame(rows, "user_id bigint, total_purchase_amt bigint, total_redeem_amt bigint")
    got = approx.approx_top_flow_users(ledger.repartition(6), k=10, capacity=200).collect()
    top = set(sorted(flows, key=flows.get, reverse=True)[:10])
    certain = {r.user_id for r in got if r.certain}
    assert certain and certain <= top
    assert {u for u in top if flows[u] > flows[11] + got[0].max_error} <= {r.user_id for r in got}


def test_small_batches_do_not_add_to_the_error(spark):
    """One heavy account among many light ones, read a few rows at a time, loses one light flow at most."""
    rows = [(0, 1000, 0)] + [(u, 1, 0) for u in range(1, 61)]
    ledger = spark.createDataFrame(rows, "user_id bigint, total_purchase_amt bigint, total_redeem_amt bigint").coalesce(1)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "12")
    try:
        got = approx.approx_top_flow_users(ledger, k=1, capacity=10).collect()
    finally:
        spark.conf.set(setting, before)
    assert [(r.user_id, r.estimated_flow) for r in got] == [(0, 999.0)]
