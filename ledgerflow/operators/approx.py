"""Approximate, bounded-memory aggregates.

Distinct counts use HyperLogLog++ sketches, which merge across tasks and ignore repeats;
quantiles use Spark's mergeable quantile sketch.  Heavy hitters use a weighted
Misra-Gries summary per partition, merged with Spark aggregations.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import month_text
from ledgerflow.functions.numeric import flow
from ledgerflow.operators.cities import day_balances_by_city
from ledgerflow.session import checkpoint_root


def approx_monthly_active_users(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per month (relative standard error ``rsd``)."""
    return ledger.groupBy(month_text("report_date").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


def approx_daily_active_users(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per report day (relative standard error ``rsd``)."""
    return ledger.groupBy("report_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


def approx_city_balance_quantiles(
    ledger: DataFrame,
    profiles: DataFrame,
    day: _dt.date,
    quantiles: tuple[float, float] = (0.5, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of balances per city on ``day``; rank error ``1 / accuracy``."""
    rows = day_balances_by_city(ledger, profiles, day)
    agg = rows.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("tbalance", list(quantiles), accuracy).alias("q"),
    )
    return agg.select(
        "city_id",
        "row_count",
        *[F.col("q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(quantiles)],
    )


# A null account is a group of its own.  Each partition also sends its total weight as one row marked ``is_total``, so the error
# bound needs no second pass over the ledger.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("is_total", T.BooleanType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Rows gathered before they are merged into a summary, as a multiple of its counters.
GATHERED = 8


def _misra_gries(capacity: int):
    """Per-partition weighted Misra-Gries summary with at most ``capacity`` counters.

    Rows are gathered until there are several times ``capacity`` of them, then added up per
    account together with the counters so far, and the result is shrunk by subtracting its
    ``capacity + 1``-th largest counter.  So a summary costs a few operations per row, however
    many counters it has, and memory is bounded by a few times ``capacity`` plus one batch.
    """

    def shrink(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        sums = pa.Table.from_batches(held).group_by("user_id", use_threads=False).aggregate([("weight", "sum")])
        users, weights = sums["user_id"].combine_chunks(), sums["weight_sum"].to_numpy()
        if len(weights) > capacity:
            cut = np.partition(weights, -capacity - 1)[-capacity - 1]
            users, weights = users.filter(pa.array(weights > cut)), weights[weights > cut] - cut
        return pa.record_batch({"user_id": users, "weight": pa.array(weights, pa.float64())})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [pa.record_batch({"user_id": pa.array([], pa.int64()), "weight": pa.array([], pa.float64())})], 0.0
        for batch in batches:
            total += pc.sum(batch["weight"]).as_py() or 0.0
            held.append(pa.record_batch({"user_id": batch["user_id"], "weight": batch["weight"]}))
            if sum(map(len, held)) > GATHERED * capacity:
                held = [shrink(held)]
        summary = shrink(held)
        users = pa.concat_arrays([summary["user_id"], pa.array([None], pa.int64())])
        weights = pa.concat_arrays([summary["weight"], pa.array([total])])
        is_total = pa.array([False] * len(summary) + [True])
        yield pa.record_batch({"is_total": is_total, "user_id": users, "weight": weights})

    return summarise


def approx_top_flow_users(
    ledger: DataFrame, k: int = 100, capacity: int | None = None, error: float = 1e-5
) -> DataFrame:
    """Accounts whose total purchase-plus-redemption flow is likely among the ``k`` largest.

    One pass with bounded memory: every partition keeps a weighted Misra-Gries summary
    of ``capacity`` counters; the summaries are merged by summing counters per account
    and subtracting the merged ``capacity + 1``-th largest (mergeable summaries).  A
    counter underestimates an account's flow by at most ``total / (capacity + 1)`` per
    summary merged, and every account above that bound is present.  Unless given, the
    capacity follows from ``error``, the largest share of the total flow by which an
    estimate may fall short, and is never below ten counters per wanted account.  The merged summary
    (with the total weight) is checkpointed once, so the cut, the bound and the top ``k``
    read it instead of rescanning the ledger.  Returns ``user_id, estimated_flow,
    max_error, rank, certain``, the top ``k`` estimates.  An account is ``certain`` to be
    among the ``k`` largest when no account beyond them can reach its estimate, even with
    the full error added.
    """
    capacity = capacity or max(math.ceil(1 / error), 10 * k)
    weights = ledger.select("user_id", flow().cast("double").alias("weight")).where(F.col("weight").isNotNull())
    partials = weights.mapInArrow(_misra_gries(capacity), SUMMARY_SCHEMA)
    checkpoint_root(ledger.sparkSession)
    summary = partials.groupBy("is_total", "user_id").agg(F.sum("weight").alias("weight"))
    summary = summary.checkpoint()
    merged = summary.where(~F.col("is_total"))
    cut_row = (
        merged.orderBy(F.desc("weight"))
        .limit(capacity + 1)
        .agg(
            F.when(F.count(F.lit(1)) > capacity, F.min("weight")).otherwise(F.lit(0.0)).alias("cut")
        )
    )
    cut = cut_row.select("cut").scalar()
    total = (
        summary.where(F.col("is_total"))
        .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("t"))
        .select("t")
        .scalar()
    )
    kept = merged.select(
        "user_id",
        (F.col("weight") - cut).alias("estimated_flow"),
    ).where(F.col("estimated_flow") > 0)
    ranked = kept.orderBy(F.desc("estimated_flow"), "user_id").limit(k + 1)
    order = Window.orderBy(F.desc("estimated_flow"), "user_id")
    next_flow = F.max(F.when(F.col("rank") == k + 1, F.col("estimated_flow"))).over(Window.partitionBy())
    max_error = total / F.lit(float(capacity + 1))
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .withColumn("max_error", max_error)
        .withColumn("certain", F.col("estimated_flow") >= F.coalesce(next_flow, F.lit(0.0)) + F.col("max_error"))
        .where(F.col("rank") <= k)
        .select("user_id", "estimated_flow", "max_error", "rank", "certain")
    )


# Nodes of a stored summary, as a power of two.  Merged summaries err by about
# 1.04 / sqrt(2^SUMMARY_LOG_SIZE): 0.6 % relative standard error.
SUMMARY_LOG_SIZE = 15


def daily_account_summaries(ledger: DataFrame, log_size: int = SUMMARY_LOG_SIZE) -> DataFrame:
    """One mergeable summary (HLL sketch) of the active accounts per report day, for storing."""
    return ledger.groupBy("report_date").agg(F.hll_sketch_agg("user_id", F.lit(log_size)).alias("accounts"))


def active_users_between(summaries: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row: estimated distinct accounts active from ``start`` to ``end``, from stored summaries."""
    days = summaries.where(F.col("report_date").between(F.lit(start), F.lit(end)))
    merged = F.hll_sketch_estimate(F.hll_union_agg("accounts"))
    return days.agg(F.coalesce(merged.cast("double"), F.lit(0.0)).alias("approx_users"))


def active_users_trailing(summaries: DataFrame, windows: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Estimated distinct accounts of the last days, for every report day with a summary.

    ``windows`` are lengths in calendar days.  The summaries, one per day, are merged inside
    a sliding window, so none is copied for each period it belongs to.
    """
    estimates = []
    for days in windows:
        period = Window.orderBy(F.unix_date("report_date")).rangeBetween(1 - days, 0)
        merged = F.hll_sketch_estimate(F.hll_union_agg("accounts").over(period)).cast("double")
        estimates.append(F.struct(F.lit(days).alias("window_days"), merged.alias("approx_users")))
    return summaries.select("report_date", F.array(*estimates).alias("estimates")).select("report_date", F.inline("estimates"))
