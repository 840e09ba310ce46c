"""Reports on single accounts: monthly statements, segments and redemption risk.

Each one reduces the ledger to one row per account (or account and month) first, with sums
that combine on every task, so an account with very many rows costs no more than others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_text
from ledgerflow.operators.oracle import VALID_LEDGER

STATEMENT_PARTS = {
    "direct_purchase": "direct_purchase_amt",
    "share": "share_amt",
    "consume": "consume_amt",
    "transfer": "transfer_amt",
}


def account_statements(ledger: DataFrame) -> DataFrame:
    """Monthly statements of the deduplicated typed ledger, one per account and month with rows.

    The closing balance is the latest known one up to the month's end, the opening balance
    that of the account's previous statement.  ``unexplained`` is what the month's flows do
    not account for; it is null when either balance is.
    """
    known = F.when(F.col("tbalance").isNotNull(), F.struct("report_date", "load_ts", "tbalance"))
    months = ledger.groupBy("user_id", month_text("report_date").alias("month")).agg(
        *[F.coalesce(F.sum(amount), F.lit(0)).alias(part) for part, amount in STATEMENT_PARTS.items()],
        F.max_by("tbalance", known).alias("last_balance"),
    )
    by_month = Window.partitionBy("user_id").orderBy("month")
    closed = months.withColumn(
        "closing_balance",
        F.last("last_balance", ignorenulls=True).over(
            by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).withColumn("opening_balance", F.lag("closing_balance").over(by_month))
    change = F.col("closing_balance") - F.col("opening_balance")
    explained = F.col("direct_purchase") + F.col("share") - F.col("consume") - F.col("transfer")
    return closed.select(
        "user_id",
        "month",
        "opening_balance",
        *STATEMENT_PARTS,
        "closing_balance",
        (change - explained).alias("unexplained"),
    )


ACCOUNT_STATEMENTS_SQL = (
    VALID_LEDGER
    + """
, d AS (SELECT DISTINCT * FROM valid),
m AS (SELECT user_id, date_trunc('month', report_date) AS m,
             SUM(COALESCE(direct_purchase_amt, 0)) AS direct_purchase, SUM(COALESCE(share_amt, 0)) AS share,
             SUM(COALESCE(consume_amt, 0)) AS consume, SUM(COALESCE(transfer_amt, 0)) AS transfer
      FROM d GROUP BY ALL),
b AS (SELECT m.user_id, m.m, d.tbalance,
             ROW_NUMBER() OVER (PARTITION BY m.user_id, m.m
                                ORDER BY d.report_date DESC, d.load_ts DESC, d.tbalance DESC) AS r
      FROM m JOIN d ON d.user_id = m.user_id AND d.report_date < m.m + INTERVAL 1 MONTH
                   AND d.tbalance IS NOT NULL),
c AS (SELECT m.*, b.tbalance AS closing_balance FROM m LEFT JOIN b ON b.user_id = m.user_id AND b.m = m.m AND r = 1),
o AS (SELECT *, LAG(closing_balance) OVER (PARTITION BY user_id ORDER BY m) AS opening_balance FROM c)
SELECT user_id, strftime(m, '%Y-%m') AS month, opening_balance, direct_purchase::BIGINT AS direct_purchase,
       share::BIGINT AS share, consume::BIGINT AS consume, transfer::BIGINT AS transfer, closing_balance,
       (closing_balance - opening_balance - direct_purchase - share + consume + transfer)::BIGINT AS unexplained
FROM o
"""
)


def write_statements(statements: DataFrame, path: str) -> None:
    """Write the statements partitioned by month, in place of those already at ``path``."""
    by_month = statements.hint("rebalance", "month").sortWithinPartitions("month", "user_id")
    by_month.write.mode("overwrite").partitionBy("month").parquet(path)


def account_segments(summary: DataFrame, segments: int = 5, attempts: int = 10) -> DataFrame:
    """Accounts grouped by active days and the logarithms of their money in and out.

    ``summary`` holds one row per account, read several times: store it first.  The three
    values are scaled to mean 0 and deviation 1 and clustered by k-means.  Accounts with the
    same values are clustered as one weighted point, so they always share a segment.  A
    start that leaves a segment empty is replaced by another one.
    """

    def log_total(name: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)).cast("double"))

    raw = {
        "days": F.col("active_days").cast("double"),
        "money_in": log_total("total_purchase"),
        "money_out": log_total("total_redeem"),
    }
    stats = summary.agg(
        *[F.avg(value).alias(f"{name}_mean") for name, value in raw.items()],
        *[F.stddev_pop(value).alias(f"{name}_deviation") for name, value in raw.items()],
    ).first()
    scaled = []
    for name, value in raw.items():
        mean, deviation = stats[f"{name}_mean"], stats[f"{name}_deviation"]
        # A constant value may show a deviation of rounding errors only.
        varies = deviation is not None and deviation > 1e-9 * max(1.0, abs(mean))
        scaled.append((value - mean) / deviation if varies else F.lit(0.0))
    described = summary.select(
        "user_id", "active_days", "total_purchase", "total_redeem", F.array(*scaled).alias("description")
    )
    points = described.groupBy("description").agg(F.count(F.lit(1)).cast("double").alias("accounts"))
    points = points.withColumn("point", array_to_vector("description")).checkpoint()
    wanted = min(segments, points.limit(segments).count())
    columns = ["user_id", "active_days", "total_purchase", "total_redeem"]
    if wanted < 2:
        return described.select(*columns, F.lit(0).alias("segment"))
    for seed in range(attempts):
        model = KMeans(
            k=wanted, seed=seed, maxIter=500, tol=1e-6, weightCol="accounts",
            featuresCol="point", predictionCol="segment",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == wanted:
            break
    found = model.transform(described.withColumn("point", array_to_vector("description")))
    return found.select(*columns, "segment")


RISK_FEATURES = ["active_days", "redeem_days", "idle_days"]


def redemption_history(
    ledger: DataFrame, cutoff: _dt.date, days: int = 30, outcome_days: int = 7
) -> DataFrame:
    """Accounts with rows in the ``days`` ending on ``cutoff``, and whether they redeemed after it.

    The days with rows and the days with redemptions are bitmaps, so repeated rows change
    nothing and the shuffle carries one small row per account and task.  A bitmap holds 64 days.
    """
    age = F.datediff(F.lit(cutoff), F.col("report_date"))
    redeems = F.col("total_redeem_amt") > 0
    seen = age.between(0, days - 1)

    def distinct_days(holds: Column) -> Column:
        masks = [
            F.bit_or(F.when(holds & age.between(k, k + 63), F.call_function("shiftleft", F.lit(1).cast("long"), age - k)))
            for k in range(0, days, 64)
        ]
        return sum((F.coalesce(F.bit_count(mask), F.lit(0)) for mask in masks), F.lit(0)).cast("int")

    return (
        ledger.where(age.between(-outcome_days, days - 1))
        .groupBy("user_id")
        .agg(
            distinct_days(seen).alias("active_days"),
            distinct_days(seen & redeems).alias("redeem_days"),
            F.min(F.when(seen, age)).alias("idle_days"),
            F.coalesce(F.max((age < 0) & redeems), F.lit(False)).alias("redeemed"),
        )
        .where(F.col("idle_days").isNotNull())
    )


def redemption_risk(
    ledger: DataFrame, cutoff: _dt.date, learn_cutoff: _dt.date, days: int = 30, outcome_days: int = 7
) -> DataFrame:
    """Each recently active account's probability of redeeming in the week after ``cutoff``.

    A logistic regression without regularisation, fitted to what the accounts of
    ``learn_cutoff`` did in the week after that day.  The features are small whole numbers, so
    the fit reads counts of equal accounts, however many accounts there are.  Without any
    account to learn from, probabilities are null.
    """
    history = redemption_history(ledger, learn_cutoff, days, outcome_days)
    counts = history.groupBy(*RISK_FEATURES, "redeemed").agg(F.count(F.lit(1)).cast("double").alias("accounts"))
    cases = counts.select(
        array_to_vector(F.array(*[F.col(c).cast("double") for c in RISK_FEATURES])).alias("features"),
        F.col("redeemed").cast("double").alias("label"),
        "accounts",
    ).checkpoint()
    accounts = redemption_history(ledger, cutoff, days, outcome_days)
    if cases.isEmpty():
        probability = F.lit(None).cast("double")
    else:
        model = LogisticRegression(weightCol="accounts", regParam=0.0, tol=1e-12, maxIter=1000).fit(cases)
        z = F.lit(float(model.intercept))
        for name, weight in zip(RISK_FEATURES, model.coefficients.toArray()):
            z = z + F.lit(float(weight)) * F.col(name)
        probability = 1 / (1 + F.exp(-z))
    return accounts.select("user_id", *RISK_FEATURES, probability.alias("probability"), "redeemed")
