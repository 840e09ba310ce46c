"""Level changes against exhaustive search, and the decomposition of a known pattern."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from ledgerflow.operators import series


def exhaustive(totals: list[int], least: int) -> list[int]:
    n = len(totals)
    if n < 2 * least:
        return []
    x = np.array(totals, float)
    penalty = 3 * np.mean(np.diff(x) ** 2) / 2 * math.log(n)
    found = []
    for count in range(n // least):
        for cuts in itertools.combinations(range(least, n), count):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                spread = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                found.append((round(spread + penalty * (count + 1), 6), count, list(cuts)))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(12))
def test_level_changes_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.integers(0, 60, 4), rng.integers(2, 7, 4))
    totals = (levels + rng.integers(-3, 4, len(levels))).tolist()
    assert series.level_changes(np.array(totals), 3) == exhaustive(totals, 3)


@pytest.mark.parametrize("totals", [[], [4], [4] * 7, [1, 2] * 2])
def test_even_and_short_series_have_no_changes(totals):
    assert series.level_changes(np.array(totals), 3) == []


def test_changes_per_city_and_for_a_null_city(spark):
    first = dt.date(2014, 1, 1)
    rows = [(c, first + dt.timedelta(days=k), 100 * (k >= 30) + k % 3, None) for c in (7, None) for k in range(60)]
    rows += [(8, first + dt.timedelta(days=k), k, 1) for k in range(20)]
    days = spark.createDataFrame(rows, "city_id int, report_date date, total_purchase_amt bigint, total_redeem_amt bigint")
    got = series.flow_change_points(days).collect()
    assert {(r.city_id, r.change_date, r.level_before, r.level_after) for r in got} == {
        (c, dt.date(2014, 1, 31), 1.0, 101.0) for c in (7, None)
    }


def test_decomposition_recovers_a_known_pattern(spark):
    first, weekly = dt.date(2014, 1, 6), [1.0, 1.5, 0.5, 1.0, 1.0, 0.25, 2.0]
    rows = [(first + dt.timedelta(days=k), int(1000 * weekly[k % 7]) * (9 if k in (40, 77) else 1), None) for k in range(140)]
    days = spark.createDataFrame(rows, "report_date date, total_purchase_amt bigint, total_redeem_amt bigint")
    got = {r.report_date: r for r in series.flow_decomposition(days).collect()}
    assert len(got) == 140 and {r.target for r in got.values()} == {"purchase"}
    for k in range(140):
        row = got[first + dt.timedelta(days=k)]
        assert (row.trend, row.weekly) == (1000, weekly[k % 7])
        assert row.remainder == pytest.approx(9 if k in (40, 77) else 1)
