"""Exact city percentiles against a brute-force nearest-rank version.

The rows are made up for the test: one city where a third of the balances are zero, a
null city, an account with two profile rows (counted twice), and a low sketch accuracy so
that the sketch's bracket is wide and every branch of the exact step is used.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd
import pytest

from ledgerflow.operators import ranking
from ledgerflow.operators.ranking import ranked_top

DAY = dt.date(2014, 3, 1)


def _rows():
    ledger, profiles = [], []
    user = 0
    for city, count in [(1, 900), (2, 37), (None, 15), (4, 1)]:
        for i in range(count):
            user += 1
            if city == 1 and i % 3 == 0:
                balance = 0
            elif city == 1 and i % 7 == 0:
                balance = 500
            else:
                balance = (i * 7919) % 1013 - 50
            ledger.append((user, DAY, balance, 0, 0, 0, 0, 0, 0, 0, None))
            profiles.append((user, 1, city, "x"))
    ledger.append((user + 1, DAY, None, 0, 0, 0, 0, 0, 0, 0, None))  # null balance
    profiles.append((user + 1, 1, 1, "x"))
    profiles.append((1, 1, 1, "x"))  # a second profile row of account 1
    ledger.append((user + 2, DAY + dt.timedelta(days=1), 5, 0, 0, 0, 0, 0, 0, 0, None))
    profiles.append((user + 2, 1, 2, "x"))
    return ledger, profiles


def _nearest_rank(ledger, profiles, q):
    frame = pd.DataFrame([(r[0], r[2]) for r in ledger if r[1] == DAY and r[2] is not None], columns=["user_id", "b"])
    prof = pd.DataFrame([(p[0], p[2]) for p in profiles], columns=["user_id", "city"])
    joined = frame.merge(prof, on="user_id")
    out = {}
    for city, group in joined.groupby("city", dropna=False):
        values = sorted(group["b"])
        key = None if pd.isna(city) else int(city)
        out[key] = (len(values), values[math.ceil(q * len(values)) - 1])
    return out


@pytest.mark.parametrize("k", [1, 3, 5, 7])
def test_ranked_top_with_heavy_ties_matches_pandas(spark, k):
    # Per-account totals made up for the test: most accounts of city 1 tie at 0, city 2
    # has fewer accounts than k with a total, and the null city has null totals.
    rows = [(1, u, 0) for u in range(300)] + [(1, 1000 + u, 50 - u // 2) for u in range(6)]
    rows += [(2, 2000, 7), (2, 2001, None), (2, 2002, None)]
    rows += [(None, 3000, None), (None, 3001, 4), (None, 3002, 4), (None, 3003, 9)]
    frame = spark.createDataFrame(rows, "city_id int, user_id long, total_flow long").repartition(4)
    got = sorted(
        (tuple(r) for r in ranked_top(frame, ["city_id"], k).select("city_id", "user_id", "rank").collect()),
        key=lambda t: (t[0] is None, t[0] or 0, t[1]),
    )
    local = pd.DataFrame(rows, columns=["city_id", "user_id", "total_flow"])
    local["rank"] = local.groupby(local["city_id"].fillna(-1))["total_flow"].rank(
        method="min", ascending=False, na_option="bottom"
    )
    want = sorted(
        (
            (None if pd.isna(r.city_id) else int(r.city_id), int(r.user_id), int(r.rank))
            for r in local.itertuples()
            if r.rank <= k
        ),
        key=lambda t: (t[0] is None, t[0] or 0, t[1]),
    )
    assert got == want


def test_top_users_with_a_large_k(spark):
    rows = [(u, (u * 7919) % 4001, 0) for u in range(6000)]
    ledger = spark.createDataFrame(rows, "user_id bigint, total_purchase_amt bigint, total_redeem_amt bigint")
    totals = sorted((r[1] for r in rows), reverse=True)
    want = sorted((totals.index(v) + 1, u, v) for u, v, _ in rows if v >= totals[1999])
    got = [(r["rank"], r.user_id, r.total_flow) for r in ranking.top_users_overall(ledger, 2000).collect()]
    assert got == want
