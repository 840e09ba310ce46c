"""Daily forecast features: totals, mean balance, weekday, lags and market data.

The ledger is reduced to one row per report day (per series, when ``groups`` is given,
e.g. per city) before any window runs.  The lag window has no partition key for the whole
ledger, so it runs in one task, but over a table whose size is bounded by the calendar
(one row per day), never by the ledger.  All 14 lags share one window specification, so
Spark evaluates them in a single window operator.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.market import (
    RATE_FEATURES,
    YIELD_FEATURES,
    trailing_market_rows,
    trailing_means,
)
from ledgerflow.sources.ledger import aggregate_by_day

LAGS = 7
PURCHASE_LAGS = [f"purchase_lag_{i}" for i in range(1, LAGS + 1)]
REDEEM_LAGS = [f"redeem_lag_{i}" for i in range(1, LAGS + 1)]
# The model's fixed feature order.
FEATURES = (
    ["day_of_week", "avg_balance"]
    + YIELD_FEATURES
    + RATE_FEATURES
    + PURCHASE_LAGS
    + REDEEM_LAGS
)
TARGETS = {"purchase": "total_purchase", "redeem": "total_redeem"}


def daily_summary(ledger: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Per report day: exact totals, mean end-of-day balance and weekday (1 = Sunday)."""
    keys = (groups or []) + ["report_date"]
    return ledger.groupBy(*keys).agg(*_summary_aggs()).withColumn(
        "day_of_week", F.dayofweek("report_date")
    )


def daily_summary_from_raw(raw: DataFrame, cutoff: _dt.date | None = None) -> DataFrame:
    """:func:`daily_summary` of raw ledger rows up to ``cutoff``, each date text parsed once."""
    summary = aggregate_by_day(raw, _summary_aggs())
    if cutoff is not None:
        summary = summary.where(F.col("report_date") <= F.lit(cutoff))
    return summary.withColumn("day_of_week", F.dayofweek("report_date"))


def _summary_aggs() -> list[Column]:
    return [
        F.sum("total_purchase_amt").alias("total_purchase"),
        F.sum("total_redeem_amt").alias("total_redeem"),
        F.avg("tbalance").alias("avg_balance"),
    ]


def _lag_columns(keys: list[str], lags: int = LAGS) -> list[Column]:
    order = Window.partitionBy(*keys).orderBy("report_date")
    cols = [F.lag("total_purchase", i).over(order).alias(f"purchase_lag_{i}") for i in range(1, lags + 1)]
    cols += [F.lag("total_redeem", i).over(order).alias(f"redeem_lag_{i}") for i in range(1, lags + 1)]
    return cols


def lag_features(
    summary: DataFrame, groups: list[str] | None = None, lags: int = LAGS
) -> DataFrame:
    """Totals of the 1 to ``lags`` preceding report days present in the data, unfilled.

    Lags count rows, not calendar days: a missing day shifts them.
    """
    keys = groups or []
    return summary.select(*keys, "report_date", *_lag_columns(keys, lags))


def daily_features(
    ledger: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoff: _dt.date | None = None,
) -> DataFrame:
    """The daily feature table, zero-filled, from valid ledger rows up to ``cutoff``.

    Rows after the cutoff are removed before anything is aggregated, so they never
    influence a value.
    """
    if cutoff is not None:
        ledger = ledger.where(F.col("report_date") <= F.lit(cutoff))
    return features_from_summary(daily_summary(ledger), yields, rates)


def daily_features_from_raw(
    raw: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoff: _dt.date | None = None,
) -> DataFrame:
    """:func:`daily_features` of raw ledger rows, each date text parsed once."""
    return features_from_summary(daily_summary_from_raw(raw, cutoff), yields, rates)


def features_from_summary(
    summary: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    groups: list[str] | None = None,
) -> DataFrame:
    """Lags and market data added to a day-grained summary, every null set to 0.

    A day without a market row gets 0, not the previous day's value.  Market tables hold
    one row per date; they are broadcast after a check of their size.
    """
    keys = groups or []
    lagged = summary.select(
        *keys,
        "report_date",
        "total_purchase",
        "total_redeem",
        "avg_balance",
        "day_of_week",
        *_lag_columns(keys),
    )
    joined = lagged.join(broadcast_if_small(yields), "report_date", "left").join(
        broadcast_if_small(rates), "report_date", "left"
    )
    numeric = ["total_purchase", "total_redeem", "avg_balance"] + FEATURES[2:]
    return joined.select(
        *keys,
        "report_date",
        "total_purchase",
        "total_redeem",
        "avg_balance",
        "day_of_week",
        *PURCHASE_LAGS,
        *REDEEM_LAGS,
        *YIELD_FEATURES,
        *RATE_FEATURES,
    ).na.fill(0, subset=numeric)


def feature_array(prefix: str = "") -> Column:
    """The 21 features, in model order, as ``array<double>``."""
    return F.array(*[F.col(prefix + c).cast("double") for c in FEATURES])


def training_set(features: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Labelled rows: the feature array and both targets as doubles; no test split."""
    keys = groups or []
    return features.select(
        *keys,
        "report_date",
        feature_array().alias("features"),
        F.col("total_purchase").cast("double").alias("purchase_label"),
        F.col("total_redeem").cast("double").alias("redeem_label"),
    )


def latest_lags(features: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """The last seven report days' totals as horizon lags (0 where history is shorter).

    ``purchase_lag_1`` is the latest day with data.  Per series, one row.
    """
    keys = groups or []
    recent = Window.partitionBy(*keys).orderBy(F.desc("report_date"))
    ranked = features.withColumn("recency", F.row_number().over(recent)).where(
        F.col("recency") <= LAGS
    )

    def pick(total: str, i: int) -> Column:
        value = F.max(F.when(F.col("recency") == i, F.col(total).cast("double")))
        return F.coalesce(value, F.lit(0.0))

    cols = [pick("total_purchase", i).alias(f"purchase_lag_{i}") for i in range(1, LAGS + 1)]
    cols += [pick("total_redeem", i).alias(f"redeem_lag_{i}") for i in range(1, LAGS + 1)]
    if keys:
        return ranked.groupBy(*keys).agg(*cols)
    return ranked.agg(*cols)


def horizon_features(
    features: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoff: _dt.date,
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """Feature rows for the ``days`` forecast days.

    Only the weekday varies.  ``avg_balance`` is the mean of the daily means up to the
    cutoff, yields and rates are the trailing means, and the lags are the latest seven
    days' totals on every row: the forecast is not recursive.  The horizon days are
    exploded from the single row of constants, so the whole table is one lazy plan.
    """
    if days < 1:
        raise ValueError("the horizon needs at least one day")
    history = features.where(F.col("report_date") <= F.lit(cutoff))
    consts = horizon_constants(history, yields, rates, cutoff, rate_days)
    first, last = cutoff + _dt.timedelta(days=1), cutoff + _dt.timedelta(days=days)
    names = ["avg_balance"] + YIELD_FEATURES + RATE_FEATURES + PURCHASE_LAGS + REDEEM_LAGS
    calendar = consts.select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"), *names
    )
    return calendar.select(
        "report_date", F.dayofweek("report_date").alias("day_of_week"), *names
    )


def horizon_constants(
    history: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoff: _dt.date,
    rate_days: int = 7,
) -> DataFrame:
    """One row of the horizon's constant features, from history up to the cutoff.

    The day rows (ranked newest first) and the trailing market rows are stacked in one
    table and reduced by a single global aggregation: no join and no job of its own.
    The rank is a window without a partition key over day-grained rows, whose number is
    bounded by the calendar.
    """
    newest_first = Window.orderBy(F.desc("report_date"))
    day_rows = history.select(
        F.col("avg_balance").cast("double").alias("day_balance"),
        F.row_number().over(newest_first).alias("recency"),
        F.col("total_purchase").cast("double").alias("purchase"),
        F.col("total_redeem").cast("double").alias("redeem"),
    )
    rows = day_rows.unionByName(
        trailing_market_rows(yields, rates, cutoff, rate_days), allowMissingColumns=True
    )

    def lag(total: str, i: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("recency") == i, F.col(total))), F.lit(0.0))

    return rows.agg(
        F.coalesce(F.avg("day_balance"), F.lit(0.0)).alias("avg_balance"),
        *trailing_means(),
        *[lag("purchase", i).alias(f"purchase_lag_{i}") for i in range(1, LAGS + 1)],
        *[lag("redeem", i).alias(f"redeem_lag_{i}") for i in range(1, LAGS + 1)],
    )


def feature_correlations(training: DataFrame) -> DataFrame:
    """Pearson correlation of every feature with every target; null at zero variance."""
    cols = []
    for i, name in enumerate(FEATURES):
        x = F.col("features")[i]
        for target in TARGETS:
            y = F.col(f"{target}_label")
            degenerate = (F.var_pop(x) == 0) | (F.var_pop(y) == 0) | (F.count(x) < 2)
            cols.append(
                F.struct(
                    F.lit(name).alias("feature"),
                    F.lit(target).alias("target"),
                    F.when(~degenerate, F.corr(x, y)).alias("correlation"),
                )
            )
    return training.agg(F.array(*cols).alias("rows")).select(F.inline("rows"))
