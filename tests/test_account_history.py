"""Balances through time, sessions and behaviour patterns, on small ledgers made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from ledgerflow.operators import approx, balances, series, sessions
from ledgerflow.plans import queries as q
LEDGER = "user_id bigint, report_date date, tbalance bigint, load_ts timestamp"


def at(day: dt.date, hour: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def test_known_balances_of_late_and_restated_rows(spark):
    rng, first = random.Random(5), dt.date(2014, 1, 1)
    rows = []
    for _ in range(400):
        day = first + dt.timedelta(days=rng.randrange(100))
        balance = None if rng.random() < 0.1 else rng.randrange(-5, 50)
        rows.append((rng.randrange(12), day, balance, at(day + dt.timedelta(days=rng.choice([1, 1, 2, 3, 20])), rng.choice([0, 6]))))
    days = [dt.date(2014, 1, 31), dt.date(2014, 2, 3), dt.date(2014, 2, 28), dt.date(2014, 5, 1)]
    got = balances.balance_known_at(spark.createDataFrame(rows, LEDGER), days).collect()

    def balance(user: int, day: dt.date, before: dt.datetime | None) -> int | None:
        known = [(d, ts, b) for u, d, b, ts in rows if u == user and b is not None and d <= day and (not before or ts < before)]
        return max(known)[2] if known else None

    want = {(d, u): (balance(u, d, at(d + dt.timedelta(days=3))), balance(u, d, None)) for d in days for u in range(12)}
    assert {(r.day, r.user_id): (r.known_balance, r.latest_balance) for r in got} == {k: v for k, v in want.items() if v[1] is not None}


def test_survival_by_hand(spark):
    # Account 1 empties after 2 days, 2 after 4, 3 still holds money after 3, 4 never starts.
    days = {1: [5, 3, 0], 2: [0, 7, 7, 7, 7, -1, 9], 3: [1, 1, 1, 1], 4: [0, 0]}
    start = dt.date(2014, 1, 1)
    rows = [(u, start + dt.timedelta(days=k), b, at(start)) for u, held in days.items() for k, b in enumerate(held)]
    got = balances.account_survival(spark.createDataFrame([*rows, rows[0]], LEDGER)).orderBy("days").collect()
    assert [tuple(r) for r in got] == [(2, 3, 1, pytest.approx(2 / 3)), (4, 1, 1, 0.0)]


def test_patterns_of_whole_histories(spark):
    """Long runs count as patterns too, and a month without rows interrupts."""
    month = lambda k: dt.date(2013 + k // 12, k % 12 + 1, 5)
    rows = [(1, month(k), 5, 0) for k in range(20)] + [(2, month(k), 5, 0) for k in (0, 1, 3, 4)]
    ledger = spark.createDataFrame(rows, "user_id bigint, report_date date, direct_purchase_amt bigint, total_redeem_amt bigint")
    got = {r.months: (r.accounts, r.share) for r in sessions.activity_patterns(ledger).collect()}
    assert got == {2: (2, 1.0), **{k: (1, 0.5) for k in range(3, 21)}}


def test_any_period_from_stored_summaries(spark, data_dir, tmp_path):
    ledger = q._ledger(spark, f"{data_dir}/sf0.01")
    approx.daily_account_summaries(ledger).unionAll(approx.daily_account_summaries(ledger)).write.parquet(f"{tmp_path}/days")
    stored = spark.read.parquet(f"{tmp_path}/days")
    for start, end in [((2013, 9, 1), (2013, 9, 1)), ((2014, 1, 5), (2014, 3, 20)), ((2013, 1, 1), (2015, 1, 1)), ((2010, 1, 1), (2010, 2, 1))]:
        start, end = dt.date(*start), dt.date(*end)
        exact = ledger.where(ledger.report_date.between(start, end)).select("user_id").distinct().count()
        assert approx.active_users_between(stored, start, end).head()[0] == pytest.approx(exact, rel=0.05)
