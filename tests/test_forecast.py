"""Forecast features and models against brute-force pandas and NumPy versions.

Features come from the test tables; the grouped least-squares check uses rows made up for
the test with known coefficients, a constant column and a series of a single day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import features as feat
from ledgerflow.operators import forecast as fc
from ledgerflow.plans import queries as q

CUTOFF = dt.date(2014, 8, 31)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def daily(spark, data_dir, request):
    root = f"{data_dir}/{request.param}"
    yields, rates = q._market(spark, root)
    ledger = q._ledger(spark, root, end=CUTOFF)
    features = feat.daily_features(ledger, yields, rates, CUTOFF).cache()
    summary = feat.daily_summary(ledger).toPandas().sort_values("report_date").reset_index(drop=True)
    yield features, summary, yields, rates
    features.unpersist()


def test_lags_match_pandas_shift(daily):
    features, summary, _, _ = daily
    got = features.toPandas().sort_values("report_date").reset_index(drop=True)
    assert list(got["report_date"]) == list(summary["report_date"])
    for i in range(1, feat.LAGS + 1):
        want_p = summary["total_purchase"].shift(i).fillna(0)
        want_r = summary["total_redeem"].shift(i).fillna(0)
        assert np.allclose(got[f"purchase_lag_{i}"].astype(float), want_p.astype(float))
        assert np.allclose(got[f"redeem_lag_{i}"].astype(float), want_r.astype(float))


def test_latest_lags_are_last_seven_days(daily):
    features, summary, _, _ = daily
    row = feat.latest_lags(features).collect()[0]
    tail = summary.fillna({"total_purchase": 0, "total_redeem": 0}).iloc[::-1]
    for i in range(1, feat.LAGS + 1):
        want_p = float(tail["total_purchase"].iloc[i - 1]) if len(tail) >= i else 0.0
        want_r = float(tail["total_redeem"].iloc[i - 1]) if len(tail) >= i else 0.0
        assert row[f"purchase_lag_{i}"] == pytest.approx(want_p)
        assert row[f"redeem_lag_{i}"] == pytest.approx(want_r)


def test_feature_correlations_match_numpy(daily):
    features, _, _, _ = daily
    training = feat.training_set(features)
    local = training.toPandas()
    x = np.array(local["features"].tolist(), dtype=float)
    got = {(r.feature, r.target): r.correlation for r in feat.feature_correlations(training).collect()}
    for j, name in enumerate(feat.FEATURES):
        for target in feat.TARGETS:
            y = local[f"{target}_label"].to_numpy(dtype=float)
            if len(y) < 2 or x[:, j].std() == 0 or y.std() == 0:
                assert got[(name, target)] is None
            else:
                assert got[(name, target)] == pytest.approx(np.corrcoef(x[:, j], y)[0, 1], abs=1e-9)


def test_mllib_fit_matches_numpy_least_squares(daily):
    features, _, _, _ = daily
    training = feat.training_set(features)
    local = training.toPandas()
    if len(local) < 2:
        pytest.skip("too few days to fit")
    x = np.array(local["features"].tolist(), dtype=float)
    models = fc.fit_models(training)
    fitted = fc.training_predictions(training, models).toPandas().set_index("report_date")
    design = np.column_stack([np.ones(len(x)), x])
    for target in feat.TARGETS:
        y = local[f"{target}_label"].to_numpy(dtype=float)
        beta = np.linalg.lstsq(design, y, rcond=None)[0]
        want = pd.Series(design @ beta, index=local["report_date"])
        got = fitted.loc[want.index, f"{target}_fitted"].to_numpy()
        scale = max(1.0, float(np.abs(y).max()))
        # Both are least-squares fits; on a rank-deficient design they may pick different
        # coefficients, but the fitted values agree.
        assert np.allclose(got, want.to_numpy(), atol=1e-4 * scale)


def test_fit_by_group_recovers_known_coefficients(spark):
    rng = np.random.default_rng(7)
    width = len(feat.FEATURES)
    truth = {"a": rng.normal(size=width + 1), "b": rng.normal(size=width + 1)}
    rows = []
    for group, beta in truth.items():
        for day in range(60):
            x = rng.normal(size=width)
            x[2] = 1.5  # a constant feature gets weight 0
            value = float(beta[0] + x @ beta[1:] - beta[3] * 1.5)
            rows.append((group, dt.date(2014, 1, 1) + dt.timedelta(days=day), x.tolist(), value, 2 * value))
    rows.append(("single", dt.date(2014, 1, 1), [1.0] * width, 5.0, 6.0))
    training = spark.createDataFrame(
        rows, "series string, report_date date, features array<double>, purchase_label double, redeem_label double"
    )
    fits = {(r.series, r.target): r for r in fc.fit_by_group(training, ["series"]).collect()}
    for group, beta in truth.items():
        coef = np.array(fits[(group, "purchase")].coefficients)
        expected = beta.copy()
        expected[3] = 0.0
        assert np.allclose(coef, expected, atol=1e-8)
        assert np.allclose(fits[(group, "redeem")].coefficients, 2 * expected, atol=1e-8)
        assert fits[(group, "purchase")].row_count == 60
    single = fits[("single", "purchase")].coefficients
    assert single[0] == pytest.approx(5.0) and not any(single[1:])


def test_recursive_forecast_feeds_predictions_back(daily):
    features, _, yields, rates = daily
    training = feat.training_set(features)
    if training.count() < 2:
        pytest.skip("too few days to fit")
    models = fc.fit_models(training)
    steps = fc.recursive_forecast(features, yields, rates, CUTOFF, models, 5, 7).toPandas()
    consts = feat.horizon_constants(features, yields, rates, CUTOFF, 7).toPandas().iloc[0]
    coefs = fc.coefficient_arrays(models)
    p_lags = [float(consts[c]) for c in feat.PURCHASE_LAGS]
    r_lags = [float(consts[c]) for c in feat.REDEEM_LAGS]
    static = [float(consts[c]) for c in ["avg_balance"] + feat.YIELD_FEATURES + feat.RATE_FEATURES]
    for i, row in steps.reset_index(drop=True).iterrows():
        day = CUTOFF + dt.timedelta(days=i + 1)
        sunday_first = (day.weekday() + 1) % 7 + 1  # 1 = Sunday, as Spark's dayofweek
        x = np.array([float(sunday_first)] + static + p_lags + r_lags)
        p = coefs["purchase"][0] + float(np.dot(coefs["purchase"][1:], x))
        r = coefs["redeem"][0] + float(np.dot(coefs["redeem"][1:], x))
        assert row["report_date"] == day
        assert row["total_purchase_amt"] == pytest.approx(p, rel=1e-9, abs=1e-6)
        assert row["total_redeem_amt"] == pytest.approx(r, rel=1e-9, abs=1e-6)
        p_lags = [p] + p_lags[:-1]
        r_lags = [r] + r_lags[:-1]


def test_horizon_features_match_pandas(daily):
    features, summary, yields, rates = daily
    got = feat.horizon_features(features, yields, rates, CUTOFF, 30, 7).toPandas()
    days = [CUTOFF + dt.timedelta(days=i) for i in range(1, 31)]
    assert list(got["report_date"]) == days
    assert list(got["day_of_week"]) == [(d.weekday() + 1) % 7 + 1 for d in days]
    local = features.toPandas().sort_values("report_date", ascending=False)
    lo = CUTOFF - dt.timedelta(days=6)
    want = {"avg_balance": local["avg_balance"].astype(float).mean() if len(local) else 0.0}
    for table, cols in [(yields, feat.YIELD_FEATURES), (rates, feat.RATE_FEATURES)]:
        window = table.toPandas()
        window = window[(window["report_date"] >= lo) & (window["report_date"] <= CUTOFF)]
        for c in cols:
            mean = window[c].astype(float).mean()
            want[c] = 0.0 if pd.isna(mean) else mean
    for i in range(1, feat.LAGS + 1):
        have = len(local) >= i
        want[f"purchase_lag_{i}"] = float(local["total_purchase"].iloc[i - 1]) if have else 0.0
        want[f"redeem_lag_{i}"] = float(local["total_redeem"].iloc[i - 1]) if have else 0.0
    for column, value in want.items():
        assert np.allclose(got[column].astype(float), value), column


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_city_backtest_equals_single_series_backtest_per_city(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    yields, rates = q._market(spark, root)
    ledger, profiles = q._ledger(spark, root), q._profiles(spark, root)
    cutoffs = q.BACKTEST_CUTOFFS[-3:]
    got = {}
    for r in fc.city_backtest(ledger, profiles, yields, rates, cutoffs, 30, 7).collect():
        got[(r.city_id, r.cutoff, r.target)] = (r.day_count, r.mape)
    summary = fc.city_daily_summary(ledger, profiles).cache()
    cities = [r.city_id for r in summary.select("city_id").distinct().collect()]
    want = {}
    for city in cities:
        one = summary.where(
            F.col("city_id").isNull() if city is None else F.col("city_id") == city
        ).drop("city_id")
        features = feat.features_from_summary(one, yields, rates)
        for r in fc.rolling_backtest(features, yields, rates, cutoffs, 30, 7).collect():
            want[(city, r.cutoff, r.target)] = (r.day_count, r.mape)
    summary.unpersist()
    assert got.keys() == want.keys()
    for key, (count, mape) in want.items():
        assert got[key][0] == count, key
        assert (got[key][1] is None) == (mape is None), key
        if mape is not None:
            assert got[key][1] == pytest.approx(mape, rel=1e-9, abs=1e-12), key


def test_forecast_score_by_hand(spark):
    day = dt.date(2014, 9, 1)
    rows = [
        (day, 150.0, 100, 100.0, 100),  # half a point and a full one
        (day, 50.0, 100, 900.0, 100),  # half a point, and none for an error above the total
        (day, 5.0, 0, 5.0, None),  # nothing to score
        (dt.date(2014, 10, 1), 5.0, None, 5.0, 0),
    ]
    schema = (
        "cutoff date, predicted_purchase double, actual_purchase bigint,"
        " predicted_redeem double, actual_redeem bigint"
    )
    got = fc.forecast_score(spark.createDataFrame(rows, schema)).orderBy("cutoff").collect()
    assert list(map(tuple, got)) == [(day, 1.0, 1.0, 2.0, 4), (dt.date(2014, 10, 1), 0.0, 0.0, 0.0, 0)]


def test_forecast_backtest_has_the_forecast_and_the_actual_totals(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    totals = {r.report_date: r for r in q.daily_flow(spark, root).collect()}
    forecast = {r.report_date: r for r in q.forecast_job(spark, root).collect()}
    rows = q.forecast_backtest(spark, root).collect()
    assert len(rows) == 30
    for r in rows:
        actual = totals.get(r.report_date)
        assert r.actual_purchase == (actual and actual.total_purchase_amt)
        assert r.actual_redeem == (actual and actual.total_redeem_amt)
        if r.actual_redeem:
            assert r.ape_redeem == pytest.approx(abs(r.predicted_redeem / r.actual_redeem - 1))
    assert len(forecast) == 30
