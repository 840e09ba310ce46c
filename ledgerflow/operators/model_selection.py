"""Choose a forecast model per target by its errors at earlier cutoffs.

The candidates are the plain linear model, the same model with a penalty on large
coefficients (ridge regression), and a repeat of the last week.  All fits of all cutoffs are
one grouped job over day-grained rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.features import TARGETS, training_set
from ledgerflow.operators.forecast import (
    fit_by_group,
    grouped_horizon,
    mean_percentage_errors,
    score_by_group,
)

PENALTIES = {"linear": 0.0, "ridge_0.01": 0.01, "ridge_0.1": 0.1, "ridge_1": 1.0}
LAST_WEEK = "last_week"


def candidate_forecasts(
    features: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    cutoffs: list[_dt.date],
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """Every model's forecast from every cutoff, next to the actual totals where known.

    Returns ``cutoff, model, report_date``, the predicted and the actual totals.
    """
    tags = F.array(*[F.lit(c) for c in sorted(set(cutoffs))])
    history = features.select(
        F.explode(F.filter(tags, lambda c: F.col("report_date") <= c)).alias("cutoff"), "*"
    )
    models = F.array(
        *[F.struct(F.lit(m).alias("model"), F.lit(p).alias("penalty")) for m, p in PENALTIES.items()]
    )
    training = training_set(history, ["cutoff"]).select("*", F.inline(models))
    horizon = grouped_horizon(history, yields, rates, ["cutoff"], cutoffs, days=days, rate_days=rate_days)
    fitted = score_by_group(
        horizon.select("*", F.explode(models["model"]).alias("model")),
        fit_by_group(training, ["cutoff", "model"], penalty="penalty"),
        ["cutoff", "model"],
    )

    totals = features.select(
        "report_date",
        *[F.col(total).cast("double").alias(f"actual_{t}") for t, total in TARGETS.items()],
    )
    weeks_on = F.ceil(F.datediff("report_date", "cutoff") / 7).cast("int")
    future = F.explode(F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", days)))
    repeated = (
        features.sparkSession.range(1)
        .select(F.explode(tags).alias("cutoff"))
        .select("cutoff", future.alias("report_date"))
        .withColumn("same_weekday", F.date_sub("report_date", 7 * weeks_on))
        .join(totals.withColumnRenamed("report_date", "same_weekday"), "same_weekday", "left")
        .select(
            "cutoff",
            F.lit(LAST_WEEK).alias("model"),
            "report_date",
            *[F.coalesce(f"actual_{t}", F.lit(0.0)).alias(f"predicted_{t}") for t in TARGETS],
        )
    )
    return fitted.select(*repeated.columns).unionByName(repeated).join(totals, "report_date", "left")


def compare_models(forecasts: DataFrame) -> DataFrame:
    """Mean error per target and model over the cutoffs, with the best model marked.

    Of equally good models the alphabetically first is chosen.
    """
    errors = mean_percentage_errors(forecasts, ["cutoff", "model"])
    means = errors.groupBy("target", "model").agg(F.avg("mape").alias("mape"))
    best = Window.partitionBy("target").orderBy(F.col("mape").asc_nulls_last(), "model")
    chosen = (F.row_number().over(best) == 1) & F.col("mape").isNotNull()
    return means.select("target", "model", "mape", chosen.alias("chosen"))


def chosen_forecast(forecasts: DataFrame, comparison: DataFrame, cutoff: _dt.date) -> DataFrame:
    """The forecast from ``cutoff``, each target by its chosen model."""
    chosen = comparison.where("chosen").select("model", "target")
    joined = forecasts.where(F.col("cutoff") == F.lit(cutoff)).join(chosen, "model")
    return joined.groupBy("report_date").agg(
        *[
            F.max(F.when(F.col("target") == t, F.col(f"predicted_{t}"))).alias(f"predicted_{t}")
            for t in TARGETS
        ]
    )
