"""Purchase and redemption forecasting with linear models on the daily features.

The models are Spark MLlib least-squares fits, one per target, with an intercept and no
regularisation.  Training data has one row per report day, so a fit reads a table bounded
by the calendar; the daily features are checkpointed once so that both fits, the horizon
and the scoring reuse them instead of rescanning the ledger.

Several fits at once (one per cutoff of a backtest, one per city) are grouped
least-squares solves in ``applyInPandas``: each group is one series' daily rows, at most
one per calendar day, solved with NumPy; Spark distributes the groups.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.numeric import round_half_even
from ledgerflow.operators.features import (
    FEATURES,
    PURCHASE_LAGS,
    REDEEM_LAGS,
    TARGETS,
    feature_array,
    features_from_summary,
    horizon_constants,
    horizon_features,
    training_set,
)
from ledgerflow.operators.joins import broadcast_if_small, join_null_safe
from ledgerflow.operators.market import RATE_FEATURES, YIELD_FEATURES
from ledgerflow.sources.tables import profiles_by_city

TERMS = ["intercept"] + FEATURES


def fit_models(training: DataFrame, max_iter: int = 100) -> dict[str, LinearRegressionModel]:
    """Fit one ordinary least-squares model per target on the stored training rows.

    The two fits are independent Spark jobs over the same table; they are submitted
    from two threads so they run at the same time.
    """
    vectors = training.withColumn("feature_vector", array_to_vector("features"))

    def fit(target: str) -> LinearRegressionModel:
        estimator = LinearRegression(
            featuresCol="feature_vector",
            labelCol=f"{target}_label",
            predictionCol=f"{target}_fitted",
            maxIter=max_iter,
            regParam=0.0,
            elasticNetParam=0.0,
            fitIntercept=True,
        )
        return estimator.fit(vectors)

    with ThreadPoolExecutor(max_workers=len(TARGETS)) as pool:
        fitted = {target: pool.submit(fit, target) for target in TARGETS}
        return {target: job.result() for target, job in fitted.items()}


def model_coefficients(spark, models: dict[str, LinearRegressionModel]) -> DataFrame:
    """One row per target and term: the intercept and the 21 coefficients."""
    rows = []
    for target, model in models.items():
        rows.append((target, "intercept", float(model.intercept)))
        for term, value in zip(FEATURES, model.coefficients.toArray()):
            rows.append((target, term, float(value)))
    schema = "target string, term string, coefficient double"
    return spark.createDataFrame(rows, schema)


def coefficient_arrays(models: dict[str, LinearRegressionModel]) -> dict[str, list[float]]:
    """Per target, ``[intercept, c_1, ..., c_21]`` as plain floats."""
    return {
        t: [float(m.intercept)] + [float(v) for v in m.coefficients.toArray()]
        for t, m in models.items()
    }


def linear_prediction(coefficients: Column, features: Column) -> Column:
    """``coefficients[0] + sum(coefficients[i + 1] * features[i])`` on array columns."""
    products = F.zip_with(F.slice(coefficients, 2, len(FEATURES)), features, lambda c, x: c * x)
    return coefficients[0] + F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def training_predictions(
    training: DataFrame, models: dict[str, LinearRegressionModel]
) -> DataFrame:
    """Fitted values and residuals of both models on every training day."""
    coefs = coefficient_arrays(models)
    cols = ["report_date"]
    for target in TARGETS:
        c = F.array(*[F.lit(v) for v in coefs[target]])
        fitted = linear_prediction(c, F.col("features"))
        cols += [fitted.alias(f"{target}_fitted")]
    scored = training.select(*cols, "purchase_label", "redeem_label")
    return scored.select(
        "report_date",
        "purchase_fitted",
        "redeem_fitted",
        (F.col("purchase_label") - F.col("purchase_fitted")).alias("purchase_residual"),
        (F.col("redeem_label") - F.col("redeem_fitted")).alias("redeem_residual"),
    )


def model_fit_summary(training: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per target: rows, R², RMSE and MAE of the fit on its training rows."""
    joined = training.select("report_date", "purchase_label", "redeem_label").join(
        predictions, "report_date"
    )
    parts = []
    for target in TARGETS:
        label, resid = F.col(f"{target}_label"), F.col(f"{target}_residual")
        n = F.count(F.lit(1))
        sse = F.sum(resid * resid)
        sst = F.var_pop(label) * n
        parts.append(
            joined.agg(
                F.lit(target).alias("target"),
                n.alias("row_count"),
                F.when(sst > 0, F.lit(1.0) - sse / sst).alias("r2"),
                F.sqrt(sse / n).alias("rmse"),
                F.avg(F.abs(resid)).alias("mae"),
            )
        )
    return parts[0].unionByName(parts[1])


def score_horizon(horizon: DataFrame, models: dict[str, LinearRegressionModel]) -> DataFrame:
    """Unrounded predictions of both models for every horizon row."""
    vectors = horizon.withColumn("feature_vector", array_to_vector(feature_array()))
    scored = models["redeem"].transform(models["purchase"].transform(vectors))
    return scored.select(
        "report_date",
        F.col("purchase_fitted").alias("predicted_purchase"),
        F.col("redeem_fitted").alias("predicted_redeem"),
    )


def forecast(
    features: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoff: _dt.date,
    days: int = 30,
    rate_days: int = 7,
    max_iter: int = 100,
) -> DataFrame:
    """Unrounded 30-day forecast from daily features up to ``cutoff``.

    ``features`` should already be materialised (checkpointed): it is read by both fits
    and by the horizon.  The forecast is not recursive; it repeats weekly.
    """
    history = features.where(F.col("report_date") <= F.lit(cutoff))
    models = fit_models(training_set(history), max_iter)
    horizon = horizon_features(history, yields, rates, cutoff, days, rate_days)
    return score_horizon(horizon, models).orderBy("report_date")


def rounded_forecast(predictions: DataFrame) -> DataFrame:
    """Forecast rows as written: ``yyyyMMdd`` text and amounts rounded half to even."""
    return predictions.select(
        F.date_format("report_date", "yyyyMMdd").alias("report_date"),
        round_half_even("predicted_purchase").alias("total_purchase_amt"),
        round_half_even("predicted_redeem").alias("total_redeem_amt"),
    ).orderBy("report_date")


def recursive_forecast(
    features: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoff: _dt.date,
    models: dict[str, LinearRegressionModel],
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """Multi-step forecast where each predicted day becomes lag 1 of the next.

    Runs as one ``aggregate`` over the horizon's day numbers on the single row of
    horizon constants, carrying both lag arrays forward; no driver loop, no join.
    """
    history = features.where(F.col("report_date") <= F.lit(cutoff))
    consts = horizon_constants(history, yields, rates, cutoff, rate_days)
    coefs = coefficient_arrays(models)
    cp = F.array(*[F.lit(v) for v in coefs["purchase"]])
    cr = F.array(*[F.lit(v) for v in coefs["redeem"]])
    static = [F.col(c).cast("double") for c in ["avg_balance"] + YIELD_FEATURES + RATE_FEATURES]
    out_type = "array<struct<report_date:date,total_purchase_amt:double,total_redeem_amt:double>>"
    init = F.struct(
        F.array(*[F.col(c) for c in PURCHASE_LAGS]).alias("p_lags"),
        F.array(*[F.col(c) for c in REDEEM_LAGS]).alias("r_lags"),
        F.array().cast(out_type).alias("out"),
    )

    def step(acc: Column, d: Column) -> Column:
        day = F.date_add(F.lit(cutoff), d)
        feats = F.concat(
            F.array(F.dayofweek(day).cast("double"), *static), acc["p_lags"], acc["r_lags"]
        )
        p = linear_prediction(cp, feats)
        r = linear_prediction(cr, feats)
        return F.struct(
            F.concat(F.array(p), F.slice(acc["p_lags"], 1, len(PURCHASE_LAGS) - 1)).alias("p_lags"),
            F.concat(F.array(r), F.slice(acc["r_lags"], 1, len(REDEEM_LAGS) - 1)).alias("r_lags"),
            F.concat(
                acc["out"],
                F.array(
                    F.struct(
                        day.alias("report_date"),
                        p.alias("total_purchase_amt"),
                        r.alias("total_redeem_amt"),
                    )
                ),
            ).alias("out"),
        )

    steps = F.aggregate(F.sequence(F.lit(1), F.lit(days)), init, step)
    return consts.select(F.inline(steps["out"]))


# Grouped least squares ---------------------------------------------------------------

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("row_count", T.LongType()),
    ]
)


def least_squares_solver():
    """A self-contained least-squares solve, shipped by value to Python workers.

    ``solve(x, y)`` returns the intercept and coefficients of the fit of ``y`` on ``x``.
    With a ``penalty`` it is added, times the squared weights of the scaled columns, to the
    mean squared error that the fit minimises (ridge regression).
    Columns are centred and scaled before the solve, as MLlib does, so very different
    feature scales do not hurt the conditioning; a constant column gets weight 0, and a
    rank-deficient system gets the minimum-norm solution.
    """

    def solve(x: np.ndarray, y: np.ndarray, penalty: float = 0.0) -> np.ndarray:
        mean = x.mean(axis=0)
        scale = x.std(axis=0)
        usable = scale > 0
        z = (x[:, usable] - mean[usable]) / scale[usable]
        y_mean = y.mean()
        centred = y - y_mean
        if penalty:
            z = np.vstack([z, np.sqrt(len(y) * penalty) * np.eye(z.shape[1])])
            centred = np.concatenate([centred, np.zeros(z.shape[1])])
        beta_z = np.linalg.lstsq(z, centred, rcond=None)[0]
        beta = np.zeros(x.shape[1])
        beta[usable] = beta_z / scale[usable]
        intercept = y_mean - float(mean @ beta)
        return np.concatenate([[intercept], beta])

    return solve


def fit_by_group(training: DataFrame, groups: list[str], penalty: str | None = None) -> DataFrame:
    """Least-squares fits of both targets for every group of training rows.

    Each group is one series' daily rows (at most one per calendar day), so a group is
    small whatever the ledger size.  ``penalty`` names a column holding the group's ridge
    penalty.  Returns ``groups, target, coefficients (intercept first), row_count``.
    """
    schema = T.StructType(
        [training.schema[g] for g in groups] + list(COEFFICIENT_SCHEMA.fields)
    )
    names = [f.name for f in schema.fields]
    width = len(FEATURES)
    targets = list(TARGETS)
    solve = least_squares_solver()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array(pdf["features"].tolist(), dtype=float).reshape(len(pdf), width)
        rows = []
        for target in targets:
            y = pdf[f"{target}_label"].to_numpy(dtype=float)
            coef = solve(x, y, float(pdf[penalty].iloc[0]) if penalty else 0.0)
            row = {g: pdf[g].iloc[0] for g in groups}
            row.update(target=target, coefficients=coef.tolist(), row_count=len(pdf))
            rows.append(row)
        return pd.DataFrame(rows, columns=names)

    cols = groups + ["features", "purchase_label", "redeem_label"] + ([penalty] if penalty else [])
    return training.select(*cols).groupBy(*groups).applyInPandas(fit, schema)


def score_by_group(horizon: DataFrame, fits: DataFrame, groups: list[str]) -> DataFrame:
    """Predictions of each group's models for that group's horizon rows."""
    wide = fits.groupBy(*groups).agg(
        *[
            F.max(F.when(F.col("target") == t, F.col("coefficients"))).alias(f"{t}_coefficients")
            for t in TARGETS
        ]
    )
    joined = join_null_safe(horizon, wide, groups)
    feats = feature_array()
    return joined.select(
        *groups,
        "report_date",
        linear_prediction(F.col("purchase_coefficients"), feats).alias("predicted_purchase"),
        linear_prediction(F.col("redeem_coefficients"), feats).alias("predicted_redeem"),
    )


def grouped_horizon(
    features: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    groups: list[str],
    cutoffs: list[_dt.date],
    cutoff: _dt.date | None = None,
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """Horizon feature rows for many series at once.

    ``features`` holds each series' history rows.  The series' cutoff is ``cutoff`` when
    given (rows after it are dropped), else its ``cutoff`` group column; ``cutoffs`` lists
    every cutoff in use.  The constant features are computed per series with aggregations
    and one window over day-grained rows, and the horizon days are generated from each
    series' cutoff.  A given cutoff is attached to the rows through the same array filter
    a backtest uses, so the market join stays an equi-join on a column of the data rather
    than on a constant, which the optimizer would turn into a nested-loop join.
    """
    if cutoff is not None:
        tags = F.array(F.lit(cutoff))
        features = features.select(
            F.explode(F.filter(tags, lambda c: F.col("report_date") <= c)).alias("cutoff"),
            *[c for c in features.columns if c != "cutoff"],
        )
        groups = [g for g in groups if g != "cutoff"] + ["cutoff"]
    recent = Window.partitionBy(*groups).orderBy(F.desc("report_date"))
    ranked = features.withColumn("recency", F.row_number().over(recent))

    def pick(total: str, i: int) -> Column:
        value = F.max(F.when(F.col("recency") == i, F.col(total).cast("double")))
        return F.coalesce(value, F.lit(0.0))

    consts = ranked.groupBy(*groups).agg(
        F.coalesce(F.avg("avg_balance"), F.lit(0.0)).alias("avg_balance"),
        *[pick("total_purchase", i).alias(f"purchase_lag_{i}") for i in range(1, len(PURCHASE_LAGS) + 1)],
        *[pick("total_redeem", i).alias(f"redeem_lag_{i}") for i in range(1, len(REDEEM_LAGS) + 1)],
    )
    market = trailing_by_cutoff(yields, rates, cutoffs, rate_days)
    with_market = consts.join(broadcast_if_small(market), "cutoff")
    keys = [g for g in groups if g != "cutoff"] + ["cutoff"]
    return with_market.select(
        *keys,
        F.explode(
            F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", days))
        ).alias("report_date"),
        "avg_balance",
        *YIELD_FEATURES,
        *RATE_FEATURES,
        *PURCHASE_LAGS,
        *REDEEM_LAGS,
    ).withColumn("day_of_week", F.dayofweek("report_date"))


def trailing_by_cutoff(
    yields: DataFrame, rates: DataFrame, cutoffs: list[_dt.date], rate_days: int = 7
) -> DataFrame:
    """Trailing means of yields and rates for each cutoff (0 where the window is empty).

    Each market row is tagged with the cutoffs whose window holds it (an array filter,
    no join), then averaged per cutoff.  One row per cutoff.
    """
    tags = F.array(*[F.lit(c) for c in sorted(set(cutoffs))])

    def tagged(table: DataFrame, cols: list[str]) -> DataFrame:
        holders = F.filter(
            tags,
            lambda c: (F.col("report_date") <= c)
            & (F.col("report_date") > F.date_sub(c, rate_days)),
        )
        return (
            table.select(F.explode(holders).alias("cutoff"), *cols)
            .groupBy("cutoff")
            .agg(*[F.avg(c).alias(c) for c in cols])
        )

    spark = yields.sparkSession
    every = spark.range(1).select(F.explode(tags).alias("cutoff"))
    joined = every.join(tagged(yields, YIELD_FEATURES), "cutoff", "left").join(
        tagged(rates, RATE_FEATURES), "cutoff", "left"
    )
    return joined.select(
        "cutoff",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in YIELD_FEATURES + RATE_FEATURES],
    )


def rolling_backtest(
    features: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoffs: list[_dt.date],
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """The whole forecast repeated at each cutoff, scored by MAPE against actual totals.

    Returns ``cutoff, target, day_count, mape``; see :func:`backtest_days` for the inputs.
    """
    return mean_percentage_errors(backtest_days(features, yields, rates, cutoffs, days, rate_days), ["cutoff"])


def backtest_days(
    features: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoffs: list[_dt.date],
    days: int = 30,
    rate_days: int = 7,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Predicted and actual totals of every horizon day of every cutoff.

    Lags only look back, so a day's features are the same whatever the cutoff; each
    cutoff's history is the full feature table up to it.  Rows are tagged with their
    cutoffs by an array filter, all fits run as one grouped job, and all horizons are
    scored together.  ``features`` holds all days, also those after the cutoffs, whose
    totals are the actual ones (0 for a day without a known total), unless ``daily`` gives
    the actual ``total_purchase`` and ``total_redeem``, nulls included.
    """
    actual = (features if daily is None else daily).select(
        "report_date",
        F.col("total_purchase").alias("actual_purchase"),
        F.col("total_redeem").alias("actual_redeem"),
    )
    return _backtest(features, actual, yields, rates, cutoffs, [], days, rate_days)


def forecast_intervals(scored: DataFrame, cutoff: _dt.date, miss_one_in: int = 10) -> DataFrame:
    """The forecast from ``cutoff`` with limits that past forecasts would mostly have kept.

    ``scored`` comes from :func:`backtest_days` with ``cutoff`` and earlier cutoffs.  Per
    target, the earlier forecasts' errors are put in order, and the limits lie as far from the
    prediction as the error that one in ``miss_one_in`` exceeds.  With too few past errors for
    that, both limits are null.
    """
    targets = F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"predicted_{t}").alias("prediction"), F.col(f"actual_{t}").alias("actual"))
        for t in TARGETS
    ])
    days = scored.select("cutoff", "report_date", F.inline(targets))
    error = F.when(F.col("cutoff") < F.lit(cutoff), F.abs(F.col("prediction") - F.col("actual")))
    # At most one error per past horizon day; nulls are not collected.
    errors = days.groupBy("target").agg(F.sort_array(F.collect_list(error)).alias("errors"))
    allowed = F.size("errors") - F.expr(f"(size(errors) + 1) div {miss_one_in}").cast("int")
    margins = errors.select("target", F.get("errors", allowed).alias("margin"))
    return days.where(F.col("cutoff") == F.lit(cutoff)).join(broadcast_if_small(margins), "target").select(
        "target", "report_date", "prediction",
        (F.col("prediction") - F.col("margin")).alias("lower"),
        (F.col("prediction") + F.col("margin")).alias("upper"),
        "actual",
    )


def cash_reserve_plan(scored: DataFrame, cutoff: _dt.date) -> DataFrame:
    """Cash to hold at ``cutoff`` to meet the net outflows of each of the days after it.

    ``scored`` comes from :func:`backtest_days` with ``cutoff`` and earlier cutoffs.  For every
    number of days ahead the reserve is the forecast net outflow up to then plus the most by
    which an earlier forecast fell short over as many days, and never less than nothing.
    """
    predicted = F.col("predicted_redeem") - F.col("predicted_purchase")
    actual = F.coalesce("actual_redeem", F.lit(0)) - F.coalesce("actual_purchase", F.lit(0))
    so_far = Window.partitionBy("cutoff").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    days = scored.select(
        "cutoff", F.date_diff("report_date", "cutoff").alias("days_ahead"),
        F.sum(predicted).over(so_far).alias("outflow"), F.sum(actual - predicted).over(so_far).alias("miss"),
    )
    now = F.col("cutoff") == F.lit(cutoff)
    plan = days.groupBy("days_ahead").agg(
        F.max(F.when(now, F.col("outflow"))).alias("expected_outflow"), F.max(F.when(~now, F.col("miss"))).alias("worst_miss")
    )
    reserve = F.col("expected_outflow") + F.coalesce("worst_miss", F.lit(0.0))
    return plan.select(
        "days_ahead", F.date_add(F.lit(cutoff), F.col("days_ahead")).alias("report_date"), "expected_outflow",
        F.greatest(reserve, F.lit(0.0)).alias("reserve"),
    ).orderBy("days_ahead")


def forecast_score(scored: DataFrame) -> DataFrame:
    """Points per cutoff of the forecasts from :func:`backtest_days`.

    A day earns ``1 - |prediction - actual| / |actual|`` points for each target, at least
    0.  A day whose actual total is null or 0 is not scored.  ``max_score`` is what a
    perfect forecast would have earned.
    """
    points, counted = {}, []
    for target in TARGETS:
        error = _percentage_error(target)
        earned = F.when(error.isNotNull(), F.greatest(F.lit(0.0), 1 - error))
        points[target] = F.coalesce(F.sum(earned), F.lit(0.0)).alias(f"{target}_points")
        counted.append(F.count(error))
    total = scored.groupBy("cutoff").agg(*points.values(), (counted[0] + counted[1]).alias("max_score"))
    score = F.col("purchase_points") + F.col("redeem_points")
    return total.select("cutoff", "purchase_points", "redeem_points", score.alias("score"), "max_score")


def city_backtest(
    ledger: DataFrame,
    profiles: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoffs: list[_dt.date],
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """The per-city forecast repeated at each cutoff, scored against each city's totals.

    Each city is modelled on its own daily series, as in :func:`city_forecast`; all
    (city, cutoff) fits are one grouped job.  The city-day summary, read by the fits, the
    horizons and the actual totals, is checkpointed once into the session's checkpoint
    folder, so the ledger is scanned once.  Returns ``city_id, cutoff, target,
    day_count, mape``, so the per-city errors can be set against the company-wide
    backtest's.
    """
    summary = city_daily_summary(ledger, profiles).checkpoint()
    features = features_from_summary(summary, yields, rates, groups=["city_id"])
    actual = summary.select(
        "city_id",
        "report_date",
        F.col("total_purchase").alias("actual_purchase"),
        F.col("total_redeem").alias("actual_redeem"),
    )
    scored = _backtest(features, actual, yields, rates, cutoffs, ["city_id"], days, rate_days)
    return mean_percentage_errors(scored, ["city_id", "cutoff"])


def _backtest(
    features: DataFrame,
    actual: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoffs: list[_dt.date],
    series: list[str],
    days: int,
    rate_days: int,
) -> DataFrame:
    """Horizon days per series and cutoff, forecast from the history up to that cutoff.

    ``actual`` holds ``series, report_date, actual_purchase, actual_redeem``.
    """
    groups = series + ["cutoff"]
    cutoff_array = F.array(*[F.lit(c) for c in sorted(set(cutoffs))])
    history = features.select(
        F.explode(F.filter(cutoff_array, lambda c: F.col("report_date") <= c)).alias("cutoff"),
        "*",
    )
    fits = fit_by_group(training_set(history, groups), groups)
    horizon = grouped_horizon(history, yields, rates, groups, cutoffs, days=days, rate_days=rate_days)
    predicted = score_by_group(horizon, fits, groups)
    return join_null_safe(predicted, actual, series + ["report_date"], "left")


def _percentage_error(target: str) -> Column:
    """Absolute error as a share of the actual total; null where that is null or 0."""
    actual = F.col(f"actual_{target}")
    return F.when(actual != 0, F.abs(F.col(f"predicted_{target}") - actual) / F.abs(actual))


def mean_percentage_errors(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Mean percentage error per group and target, and the days that have one.

    Both targets are aggregated together, so the forecasts are computed once.
    """
    errors = [
        F.struct(
            F.lit(target).alias("target"),
            F.count(_percentage_error(target)).alias("day_count"),
            F.avg(_percentage_error(target)).alias("mape"),
        )
        for target in TARGETS
    ]
    return scored.groupBy(*groups).agg(F.array(*errors).alias("errors")).select(*groups, F.inline("errors"))


def forecast_backtest(predictions: DataFrame, daily: DataFrame) -> DataFrame:
    """Forecast against actual totals of the horizon days, with absolute percentage errors."""
    actual = daily.select(
        "report_date",
        F.col("total_purchase_amt").alias("actual_purchase"),
        F.col("total_redeem_amt").alias("actual_redeem"),
    )
    joined = predictions.join(actual, "report_date", "left")
    return joined.select(
        "report_date",
        "predicted_purchase",
        "actual_purchase",
        "predicted_redeem",
        "actual_redeem",
        _percentage_error("purchase").alias("ape_purchase"),
        _percentage_error("redeem").alias("ape_redeem"),
    ).orderBy("report_date")


def city_daily_summary(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per city and report day: totals, mean balance and weekday, under the join rules.

    The ledger is reduced per account and day before the profile join, so the join sees
    account-days, not raw rows.
    """
    per_user = ledger.groupBy("report_date", "user_id").agg(
        F.sum("total_purchase_amt").alias("p"),
        F.sum("total_redeem_amt").alias("r"),
        F.sum("tbalance").alias("bs"),
        F.count("tbalance").alias("bc"),
    )
    per_city = (
        per_user.join(profiles_by_city(profiles), "user_id")
        .groupBy("city_id", "report_date")
        .agg(
            F.sum("p").alias("total_purchase"),
            F.sum("r").alias("total_redeem"),
            (F.sum("bs") / F.sum("bc")).alias("avg_balance"),
        )
    )
    return per_city.withColumn("day_of_week", F.dayofweek("report_date"))


def city_forecast(
    ledger: DataFrame,
    profiles: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoff: _dt.date,
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """30-day forecast per city, each city modelled on its own daily totals.

    Every city gets the same feature set as the company-wide model, built from the city's
    own series; all cities are fitted in one grouped job.  A city with fewer days than
    features gets the minimum-norm least-squares fit.  The city-day summary is
    checkpointed once into the session's checkpoint folder, since the fits and the
    horizon both read it.
    """
    history = ledger.where(F.col("report_date") <= F.lit(cutoff))
    summary = city_daily_summary(history, profiles).checkpoint()
    features = features_from_summary(summary, yields, rates, groups=["city_id"])
    fits = fit_by_group(training_set(features, ["city_id"]), ["city_id"])
    horizon = grouped_horizon(
        features, yields, rates, ["city_id"], [cutoff], cutoff=cutoff, days=days,
        rate_days=rate_days,
    )
    predicted = score_by_group(horizon, fits, ["city_id"])
    return predicted.select(
        "city_id",
        "report_date",
        round_half_even("predicted_purchase").alias("total_purchase_amt"),
        round_half_even("predicted_redeem").alias("total_redeem_amt"),
    )
