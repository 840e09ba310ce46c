"""Statements, segments, redemption risk and model selection against independent calculations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, multiset_diff, rows_of_spark
from ledgerflow.operators import accounts, model_selection
from ledgerflow.operators.forecast import least_squares_solver
from ledgerflow.plans import queries as q


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statements_match_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got, want = rows_of_spark(q.account_statements(spark, root)), duckdb_rows(root, accounts.ACCOUNT_STATEMENTS_SQL)
    assert multiset_diff(got, want) == ([], [])


def test_writing_statements_again_leaves_one_copy(spark, tmp_path):
    rows = [(1, "2014-08", 5), (1, "2014-09", 6), (2, "2014-09", 7)]
    statements = spark.createDataFrame(rows, "user_id bigint, month string, closing_balance bigint")
    for _ in range(2):
        accounts.write_statements(statements, str(tmp_path / "statements"))
    assert spark.read.parquet(str(tmp_path / "statements")).count() == 3


def test_segments_are_a_local_minimum(spark, sf001):
    rows = q.account_segments(spark, sf001).toPandas()
    values = np.column_stack(
        [rows.active_days, *(np.log1p(rows[c].fillna(0).clip(lower=0)) for c in ("total_purchase", "total_redeem"))]
    ).astype(float)
    values = (values - values.mean(axis=0)) / values.std(axis=0)
    assert sorted(set(rows.segment)) == [0, 1, 2, 3, 4]
    centres = np.array([values[rows.segment == k].mean(axis=0) for k in range(5)])
    away = np.linalg.norm(values[:, None] - centres, axis=2)
    own = away[np.arange(len(rows)), rows.segment]
    assert (own <= 1.01 * away.min(axis=1)).mean() >= 0.99


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_segments_of_few_different_accounts(spark, distinct):
    rows = [(k, k % distinct, 10 ** (k % distinct), None) for k in range(40 if distinct else 0)]
    summary = spark.createDataFrame(rows, "user_id bigint, active_days bigint, total_purchase bigint, total_redeem bigint")
    got = accounts.account_segments(summary).collect()
    assert len(got) == len(rows) and len({r.segment for r in got}) == min(distinct, 5)
    assert len({(r.active_days, r.segment) for r in got}) == distinct


def test_risk_model_is_the_maximum_likelihood_fit(spark, sf001):
    ledger = q._ledger(spark, sf001)
    learn = dt.date(2014, 8, 24)
    # Scored on the day it learned from, residuals of the best fit are orthogonal to all features.
    rows = accounts.redemption_risk(ledger, learn, learn).toPandas()
    residuals = rows.probability - rows.redeemed
    assert abs(residuals.sum()) < 1e-4 * len(rows)
    for name in accounts.RISK_FEATURES:
        assert abs((residuals * rows[name]).sum()) < 1e-4 * rows[name].sum()
    repeated = accounts.redemption_risk(ledger.union(ledger), learn, learn).toPandas()
    assert repeated.sort_values("user_id").round(6).values.tolist() == rows.sort_values("user_id").round(6).values.tolist()


def test_risk_history_counts_days(spark):
    day = dt.date(2014, 8, 31)
    rows = [(1, 0, 5), (1, 0, 5), (1, 3, None), (1, 29, 0), (1, 30, 9), (1, -7, 1), (2, 2, None), (2, -8, 4), (3, -1, 4)]
    ledger = spark.createDataFrame(
        [(u, day - dt.timedelta(days=ago), r) for u, ago, r in rows], "user_id bigint, report_date date, total_redeem_amt bigint"
    )
    got = sorted(map(tuple, accounts.redemption_history(ledger, day).collect()))
    assert got == [(1, 3, 1, 0, True), (2, 1, 0, 2, False)]


def test_risk_without_accounts_to_learn_from(spark):
    ledger = spark.createDataFrame([(1, dt.date(2014, 8, 31), 4)], "user_id bigint, report_date date, total_redeem_amt bigint")
    got = accounts.redemption_risk(ledger, dt.date(2014, 8, 31), dt.date(2014, 7, 1)).collect()
    assert [(r.user_id, r.probability, r.redeemed) for r in got] == [(1, None, False)]


def test_ridge_weights_solve_the_normal_equations():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(50, 4)) * [1, 10, 0, 100], rng.normal(size=50)
    fit = least_squares_solver()(x, y, 0.1)
    kept = [0, 1, 3]
    gradient = -2 * (y - fit[0] - x @ fit[1:]) @ x[:, kept] / 50 + 2 * 0.1 * x[:, kept].var(axis=0) * fit[1:][kept]
    assert np.allclose(gradient, 0, atol=1e-9) and fit[3] == 0


def test_model_selection(spark, sf001):
    rows = q.forecast_model_selection(spark, sf001).collect()
    assert {(r.target, r.model) for r in rows} == {
        (t, m) for t in ("purchase", "redeem") for m in [*model_selection.PENALTIES, model_selection.LAST_WEEK]
    }
    rolling = q.rolling_backtest(spark, sf001).toPandas()
    rolling = rolling[rolling.cutoff < dt.date(2014, 8, 31)].groupby("target").mape.mean()
    daily = {r.report_date: r for r in q.daily_flow(spark, sf001).collect()}
    for target, column in (("purchase", "total_purchase_amt"), ("redeem", "total_redeem_amt")):
        mapes = {r.model: r.mape for r in rows if r.target == target}
        assert [r.model for r in rows if r.target == target and r.chosen] == [min(mapes, key=lambda m: (mapes[m], m))]
        assert mapes["linear"] == pytest.approx(rolling[target])
        means = []
        for cutoff in q.BACKTEST_CUTOFFS[:-1]:
            total = lambda day: (getattr(daily[day], column) or 0) if day in daily else 0
            errors = []
            for ahead in range(30):
                day = cutoff + dt.timedelta(days=1 + ahead)
                if total(day):
                    guess = total(cutoff + dt.timedelta(days=ahead % 7 - 6))
                    errors.append(abs(guess - total(day)) / abs(total(day)))
            means.append(np.mean(errors))
        assert mapes["last_week"] == pytest.approx(np.mean(means))


def test_history_longer_than_a_bitmap(spark, sf001):
    cutoff, days = dt.date(2014, 8, 31), 150
    ledger = q._ledger(spark, sf001)
    got = accounts.redemption_history(ledger, cutoff, days).select("user_id", "active_days", "redeem_days")
    period = ledger.where(ledger.report_date.between(cutoff - dt.timedelta(days=days - 1), cutoff))
    want = period.groupBy("user_id").agg(
        F.count_distinct("report_date"), F.count_distinct(F.when(F.col("total_redeem_amt") > 0, F.col("report_date")))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
