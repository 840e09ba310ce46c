"""The whole forecast against a separate calculation with pandas and NumPy, from the raw tables.

It fails if a market table is joined wrongly, features change places between training and
horizon, or labels, lags, rounding or the written files are wrong.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from ledgerflow.operators import forecast as fc
from ledgerflow.plans import jobs
from ledgerflow.plans import queries as q

CUTOFF = pd.Timestamp("2014-08-31")
MARKET = {"fund_yield": ["mfd_daily_yield", "mfd_7daily_yield"], "bank_rate": ["interest_o_n", "interest_1_w", "interest_1_m"]}


def history(root: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Day totals of every valid report date, and the market rows by day."""
    ledger = pd.read_parquet(f"{root}/user_balance.parquet")
    text = ledger.report_date.where(ledger.report_date.str.fullmatch("[0-9]{8}", na=False))
    ledger["day"] = pd.to_datetime(text, format="%Y%m%d", errors="coerce")
    days = ledger.groupby("day").agg(
        purchase=("total_purchase_amt", "sum"), redeem=("total_redeem_amt", "sum"), balance=("tbalance", "mean")
    )
    tables = []
    for name, columns in MARKET.items():
        table = pd.read_parquet(f"{root}/{name}.parquet")
        tables.append(table.set_index(pd.to_datetime(table.mfd_date.astype(str)))[columns])
    return days, pd.concat(tables, axis=1)


def predictions(days: pd.DataFrame, market: pd.DataFrame, cutoff: pd.Timestamp) -> pd.DataFrame:
    """Least squares on weekday, balance, market and lags; the horizon repeats the latest values."""
    days = days[days.index <= cutoff]
    weekday = lambda index: (index.dayofweek + 1) % 7 + 1
    lags = [days[t].shift(k).fillna(0) for t in ("purchase", "redeem") for k in range(1, 8)]
    x = np.column_stack([weekday(days.index), days.balance.fillna(0), market.reindex(days.index).fillna(0), *lags]).astype(float)
    week = market[(market.index > cutoff - pd.Timedelta(days=7)) & (market.index <= cutoff)].mean().fillna(0)
    latest = [days[t].iloc[-k] for t in ("purchase", "redeem") for k in range(1, 8)]
    horizon = pd.date_range(cutoff + pd.Timedelta(days=1), periods=30)
    ahead = np.array([[d, days.balance.fillna(0).mean(), *week, *latest] for d in weekday(horizon)], float)
    mean, scale = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    with_one = lambda rows: np.column_stack([np.ones(len(rows)), (rows - mean) / scale])
    fit = lambda y: with_one(ahead) @ np.linalg.lstsq(with_one(x), y.to_numpy(float), rcond=None)[0]
    return pd.DataFrame({t: fit(days[t]) for t in ("purchase", "redeem")}, index=horizon)


@pytest.fixture(scope="module")
def tables(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    return history(f"{data_dir}/sf0.01")


def test_forecast_job_writes_the_predictions(spark, sf001, tables, tmp_path):
    want = predictions(*tables, CUTOFF)
    got = jobs.forecast_job(spark, sf001, str(tmp_path)).toPandas()
    assert got.report_date.tolist() == want.index.strftime("%Y%m%d").tolist()
    for target in want:
        assert got[f"total_{target}_amt"].to_numpy() == pytest.approx(want[target].to_numpy(), rel=1e-6, abs=0.02)
    lines = [line for path in tmp_path.glob("forecast/*.csv") for line in path.read_text().splitlines()]
    written = [f"{r.report_date},{r.total_purchase_amt:.2f},{r.total_redeem_amt:.2f}" for r in got.itertuples()]
    assert lines == ["report_date,total_purchase_amt,total_redeem_amt", *written]


def test_limits_and_reserve_follow_from_past_errors(spark, sf001, tables):
    days, market = tables
    ends = [pd.Timestamp(c) for c in q.BACKTEST_CUTOFFS]
    ahead = {end: predictions(days, market, end) for end in ends}
    got = q.forecast_intervals(spark, sf001).toPandas()
    assert len(got) == 60
    for target, rows in got.groupby("target"):
        errors = pd.concat([(ahead[e][target] - days[target]).dropna().abs() for e in ends[:-1]]).sort_values().to_numpy()
        n = len(errors)
        margin = errors[n - (n + 1) // 10]
        want = ahead[CUTOFF][target].to_numpy()
        for column, value in (("prediction", want), ("lower", want - margin), ("upper", want + margin)):
            assert rows[column].to_numpy() == pytest.approx(value, rel=1e-6, abs=1)
        assert rows.actual.tolist() == days[target].reindex(ahead[CUTOFF].index).tolist()

    net = lambda rows: (rows.redeem - rows.purchase).cumsum().to_numpy()
    misses = [net(days.reindex(ahead[e].index).fillna(0)) - net(ahead[e]) for e in ends[:-1]]
    plan = q.cash_reserve_plan(spark, sf001).toPandas()
    assert plan.days_ahead.tolist() == list(range(1, 31))
    assert plan.expected_outflow.to_numpy() == pytest.approx(net(ahead[CUTOFF]), rel=1e-6, abs=1)
    assert plan.reserve.to_numpy() == pytest.approx(np.maximum(net(ahead[CUTOFF]) + np.max(misses, axis=0), 0), rel=1e-6, abs=1)


def test_too_few_errors_give_no_limits(spark):
    day = dt.date(2014, 8, 31)
    rows = [(day, dt.date(2014, 9, 1), 5.0, 5.0, 4, 4)] + [(dt.date(2014, 7, 31), dt.date(2014, 8, k), 5.0, 5.0, k, None) for k in range(1, 10)]
    scored = spark.createDataFrame(rows, "cutoff date, report_date date, predicted_purchase double, predicted_redeem double, actual_purchase long, actual_redeem long")
    got = {r.target: (r.lower, r.upper) for r in fc.forecast_intervals(scored, day).collect()}
    # Purchases have nine past errors of 0 to 4, of which the largest sets the limits; redemptions have none.
    assert got == {"purchase": (1.0, 9.0), "redeem": (None, None)}
