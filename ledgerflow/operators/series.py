"""Structure of daily series: lasting changes of level, and trend, weekly pattern and rest.

The series come from day totals, so each has at most one row per calendar day, whatever the
size of the ledger.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.oracle import VALID_LEDGER

LEAST_DAYS = 28


def level_changes(totals: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where to cut a series into stretches of even level, of ``least`` entries or more.

    The cuts minimise the squared distances from each stretch's mean plus a penalty of
    ``3 v ln(n)`` per stretch, where ``v`` is half the mean squared step from one entry to
    the next.  Of equally good cuts the fewest, then the earliest are taken.  The best cut
    after each position is found from the end, so the search is exact.
    """
    n = len(totals)
    if n < 2 * least:
        return []
    x = totals.astype(float) - float(totals[0])
    penalty = 1.5 * np.mean(np.diff(x) ** 2) * np.log(n)
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    cost, stretches, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for start in range(n - least, -1, -1):
        ends = np.append(np.arange(start + least, n - least + 1), n)
        size = ends - start
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / size
        whole = np.maximum(spread, 0) + penalty + cost[ends]
        best = np.lexsort((ends, stretches[ends], whole))[0]
        cost[start], stretches[start], following[start] = whole[best], stretches[ends[best]] + 1, ends[best]
    cuts, at = [], int(following[0])
    while at < n:
        cuts.append(at)
        at = int(following[at])
    return cuts


def flow_change_points(daily_by_city: DataFrame, least: int = LEAST_DAYS) -> DataFrame:
    """Days on which a city's purchases plus redemptions moved to a lasting new level.

    ``daily_by_city`` has city_id, report_date and both totals.  One row per change, with the
    mean total of the stretches before and after it.
    """
    total = F.coalesce("total_purchase_amt", F.lit(0)) + F.coalesce("total_redeem_amt", F.lit(0))
    # The city travels as text, since pandas would turn a nullable number into a float.
    series = daily_by_city.select(F.col("city_id").cast("string").alias("city"), "report_date", total.alias("total"))

    names = ["city", "change_date", "level_before", "level_after"]

    def changes(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("report_date")
        totals = days["total"].to_numpy()
        cuts = level_changes(totals, least)
        edges = [0, *cuts, len(totals)]
        means = [float(totals[a:b].mean()) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        rows = zip(days["report_date"].iloc[cuts], means[:-1], means[1:], strict=True)
        found = pd.DataFrame([(days["city"].iloc[0], *row) for row in rows], columns=names)
        return found.astype({"change_date": object})

    found = series.groupBy("city").applyInPandas(changes, "city string, change_date date, level_before double, level_after double")
    return found.select(F.col("city").cast("int").alias("city_id"), "change_date", "level_before", "level_after")


def _median(values: Column) -> Column:
    """Median of an array; of an even number of values the mean of the middle two."""
    in_order, count = F.array_sort(values), F.size(values)
    middle = lambda up: F.get(in_order, F.floor((count - 1 + up) / 2).cast("int"))
    return (middle(0) + middle(1)) / 2


def flow_decomposition(daily: DataFrame, reach: int = 10) -> DataFrame:
    """Daily purchases and redemptions as trend times weekly pattern times remainder.

    The trend is the median total of the days up to ``reach`` calendar days away; the weekly
    pattern is the median ratio to the trend on the same weekday.  Medians keep single unusual
    days out of both, so these stand out in the remainder.  Days without a total are left out.
    """
    targets = F.array(*[
        F.struct(F.lit(name).alias("target"), F.col(f"total_{name}_amt").alias("total")) for name in ("purchase", "redeem")
    ])
    days = daily.select("report_date", F.inline(targets)).where(F.col("total").isNotNull())
    near = Window.partitionBy("target").orderBy(F.unix_date("report_date")).rangeBetween(-reach, reach)
    same_day = Window.partitionBy("target", F.dayofweek("report_date"))
    ratio = F.when(F.col("trend") > 0, F.col("total") / F.col("trend"))
    usable = (F.col("trend") > 0) & (F.col("weekly") > 0)
    return (
        days.withColumn("trend", _median(F.collect_list("total").over(near)))
        .withColumn("weekly", F.median(ratio).over(same_day))
        .select(
            "target", "report_date", "total", "trend", "weekly",
            F.when(usable, F.col("total") / (F.col("trend") * F.col("weekly"))).alias("remainder"),
        )
    )


FLOW_DECOMPOSITION_SQL = (
    VALID_LEDGER
    + """
, days AS (
    SELECT report_date, CAST(SUM(total_purchase_amt) AS BIGINT) AS purchase, CAST(SUM(total_redeem_amt) AS BIGINT) AS redeem
    FROM valid GROUP BY report_date),
long AS (UNPIVOT days ON purchase, redeem INTO NAME target VALUE total),
trended AS (
    SELECT a.target, a.report_date, a.total, median(b.total) AS trend
    FROM long a JOIN long b ON a.target = b.target AND b.report_date BETWEEN a.report_date - 10 AND a.report_date + 10
    GROUP BY ALL),
weekly AS (
    SELECT *, median(CASE WHEN trend > 0 THEN total / trend END)
                  OVER (PARTITION BY target, dayofweek(report_date)) AS weekly FROM trended)
SELECT target, report_date, total, trend, weekly,
       CASE WHEN trend > 0 AND weekly > 0 THEN total / (trend * weekly) END AS remainder
FROM weekly
"""
)
