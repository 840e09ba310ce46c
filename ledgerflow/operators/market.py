"""Daily market data: fund yields and interbank rates.

Both tables hold at most one row per calendar day, so their size is bounded by the date
span, not by the ledger; joining them to day-grained ledger aggregates is cheap, and the
broadcast hints here rest on that bound.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.operators.oracle import VALID_LEDGER

YIELD_FEATURES = ["yield_1d", "yield_7d"]
RATE_FEATURES = ["rate_on", "rate_1w", "rate_1m"]


def market_calendar(yields: DataFrame, rates: DataFrame) -> DataFrame:
    """Yields and three rates for every day between the first and last market date.

    A day without a row, and any null value, gives 0, never the previous day's value.
    """
    span = (
        yields.select("report_date")
        .unionByName(rates.select("report_date"))
        .agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    )
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("report_date"))
    joined = calendar.join(
        broadcast_if_small(yields.withColumn("has_yield", F.lit(True))), "report_date", "left"
    ).join(broadcast_if_small(rates.withColumn("has_rate", F.lit(True))), "report_date", "left")
    return joined.select(
        "report_date",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in YIELD_FEATURES + RATE_FEATURES],
        F.coalesce("has_yield", F.lit(False)).alias("has_yield"),
        F.coalesce("has_rate", F.lit(False)).alias("has_rate"),
    )


_MARKET_DATES = """
WITH y AS (SELECT strptime(CAST(mfd_date AS VARCHAR), '%Y%m%d')::DATE AS report_date,
                  mfd_daily_yield AS yield_1d, mfd_7daily_yield AS yield_7d FROM fund_yield),
r AS (SELECT strptime(CAST(mfd_date AS VARCHAR), '%Y%m%d')::DATE AS report_date,
             interest_o_n AS rate_on, interest_1_w AS rate_1w, interest_1_m AS rate_1m
      FROM bank_rate)
"""

MARKET_CALENDAR_SQL = (
    _MARKET_DATES
    + """
, b AS (SELECT MIN(report_date) AS lo, MAX(report_date) AS hi
        FROM (SELECT report_date FROM y UNION ALL SELECT report_date FROM r)),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_date
        FROM b)
SELECT c.report_date,
       COALESCE(y.yield_1d, 0) AS yield_1d, COALESCE(y.yield_7d, 0) AS yield_7d,
       COALESCE(r.rate_on, 0) AS rate_on, COALESCE(r.rate_1w, 0) AS rate_1w,
       COALESCE(r.rate_1m, 0) AS rate_1m,
       y.report_date IS NOT NULL AS has_yield, r.report_date IS NOT NULL AS has_rate
FROM cal c LEFT JOIN y USING (report_date) LEFT JOIN r USING (report_date)
"""
)


def market_gaps(ledger: DataFrame, yields: DataFrame, rates: DataFrame) -> DataFrame:
    """Ledger report days with no fund-yield row or no interbank-rate row."""
    days = ledger.select("report_date").distinct()
    yield_days = yields.select("report_date", F.lit(True).alias("y"))
    rate_days = rates.select("report_date", F.lit(True).alias("r"))
    joined = days.join(broadcast_if_small(yield_days), "report_date", "left").join(
        broadcast_if_small(rate_days), "report_date", "left"
    )
    return joined.where(F.col("y").isNull() | F.col("r").isNull()).select(
        "report_date",
        F.col("y").isNull().alias("missing_yield"),
        F.col("r").isNull().alias("missing_rate"),
        F.dayofweek("report_date").alias("day_of_week"),
    )


MARKET_GAPS_SQL = (
    VALID_LEDGER
    + """
, y AS (SELECT strptime(CAST(mfd_date AS VARCHAR), '%Y%m%d')::DATE AS d FROM fund_yield),
r AS (SELECT strptime(CAST(mfd_date AS VARCHAR), '%Y%m%d')::DATE AS d FROM bank_rate),
days AS (SELECT DISTINCT report_date FROM valid)
SELECT report_date,
       report_date NOT IN (SELECT d FROM y) AS missing_yield,
       report_date NOT IN (SELECT d FROM r) AS missing_rate,
       CAST(dayofweek(report_date) + 1 AS INTEGER) AS day_of_week
FROM days
WHERE report_date NOT IN (SELECT d FROM y) OR report_date NOT IN (SELECT d FROM r)
"""
)


def trailing_rates(
    yields: DataFrame, rates: DataFrame, cutoff: _dt.date, rate_days: int = 7
) -> DataFrame:
    """One row: mean yields and rates over the ``rate_days`` days ending on ``cutoff``.

    Days without a row are ignored rather than counted as 0; a mean over nothing is 0.
    """
    return trailing_market_rows(yields, rates, cutoff, rate_days).agg(*trailing_means())


def trailing_market_rows(
    yields: DataFrame, rates: DataFrame, cutoff: _dt.date, rate_days: int = 7
) -> DataFrame:
    """Yield and rate rows of the ``rate_days`` days ending on ``cutoff``, in one table.

    Yield rows have null rate columns and rate rows null yield columns, so one global
    aggregation of :func:`trailing_means` averages each over its own rows, without a join.
    """
    lo = cutoff - _dt.timedelta(days=rate_days - 1)
    window = F.col("report_date").between(F.lit(lo), F.lit(cutoff))
    y = yields.where(window).select(*YIELD_FEATURES)
    r = rates.where(window).select(*RATE_FEATURES)
    return y.unionByName(r, allowMissingColumns=True)


def trailing_means() -> list[F.Column]:
    """Aggregates of the trailing market features: each mean, 0 over nothing."""
    return [F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in YIELD_FEATURES + RATE_FEATURES]


TRAILING_RATES_SQL = (
    _MARKET_DATES
    + """
SELECT COALESCE((SELECT AVG(yield_1d) FROM y WHERE report_date BETWEEN DATE '2014-08-25'
                 AND DATE '2014-08-31'), 0) AS yield_1d,
       COALESCE((SELECT AVG(yield_7d) FROM y WHERE report_date BETWEEN DATE '2014-08-25'
                 AND DATE '2014-08-31'), 0) AS yield_7d,
       COALESCE((SELECT AVG(rate_on) FROM r WHERE report_date BETWEEN DATE '2014-08-25'
                 AND DATE '2014-08-31'), 0) AS rate_on,
       COALESCE((SELECT AVG(rate_1w) FROM r WHERE report_date BETWEEN DATE '2014-08-25'
                 AND DATE '2014-08-31'), 0) AS rate_1w,
       COALESCE((SELECT AVG(rate_1m) FROM r WHERE report_date BETWEEN DATE '2014-08-25'
                 AND DATE '2014-08-31'), 0) AS rate_1m
"""
)


def _pearson(x: str, y: str) -> F.Column:
    """Pearson correlation; null with fewer than two pairs or zero variance."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    n = F.count(xs)
    degenerate = (n < 2) | (F.var_pop(xs) == 0) | (F.var_pop(ys) == 0)
    return F.when(~degenerate, F.corr(xs, ys))


def flow_yield_correlation(daily: DataFrame, yields: DataFrame, rates: DataFrame) -> DataFrame:
    """Correlation of daily totals with each yield and rate over days having that row."""
    measures = {"purchase": "total_purchase_amt", "redeem": "total_redeem_amt"}
    parts = []
    for table, series in ((yields, YIELD_FEATURES), (rates, RATE_FEATURES)):
        joined = daily.join(broadcast_if_small(table), "report_date")
        cols = []
        for s in series:
            for m, c in measures.items():
                both = F.col(s).isNotNull() & F.col(c).isNotNull()
                cols.append(
                    F.struct(
                        F.lit(s).alias("series"),
                        F.lit(m).alias("measure"),
                        F.count(F.when(both, 1)).alias("day_count"),
                        _pearson(s, c).alias("correlation"),
                    )
                )
        parts.append(joined.agg(F.array(*cols).alias("rows")))
    stacked = parts[0].unionByName(parts[1])
    return stacked.select(F.inline("rows"))


FLOW_YIELD_CORRELATION_SQL = (
    VALID_LEDGER
    + """
, d AS (SELECT report_date, SUM(total_purchase_amt)::DOUBLE AS purchase,
               SUM(total_redeem_amt)::DOUBLE AS redeem FROM valid GROUP BY 1),
y AS (SELECT strptime(CAST(mfd_date AS VARCHAR), '%Y%m%d')::DATE AS report_date,
             mfd_daily_yield AS yield_1d, mfd_7daily_yield AS yield_7d FROM fund_yield),
r AS (SELECT strptime(CAST(mfd_date AS VARCHAR), '%Y%m%d')::DATE AS report_date,
             interest_o_n AS rate_on, interest_1_w AS rate_1w, interest_1_m AS rate_1m
      FROM bank_rate),
dy AS (SELECT * FROM d JOIN y USING (report_date)),
dr AS (SELECT * FROM d JOIN r USING (report_date)),
pairs AS (
    SELECT 'yield_1d' AS series, 'purchase' AS measure, yield_1d AS x, purchase AS v FROM dy
    UNION ALL SELECT 'yield_1d', 'redeem', yield_1d, redeem FROM dy
    UNION ALL SELECT 'yield_7d', 'purchase', yield_7d, purchase FROM dy
    UNION ALL SELECT 'yield_7d', 'redeem', yield_7d, redeem FROM dy
    UNION ALL SELECT 'rate_on', 'purchase', rate_on, purchase FROM dr
    UNION ALL SELECT 'rate_on', 'redeem', rate_on, redeem FROM dr
    UNION ALL SELECT 'rate_1w', 'purchase', rate_1w, purchase FROM dr
    UNION ALL SELECT 'rate_1w', 'redeem', rate_1w, redeem FROM dr
    UNION ALL SELECT 'rate_1m', 'purchase', rate_1m, purchase FROM dr
    UNION ALL SELECT 'rate_1m', 'redeem', rate_1m, redeem FROM dr)
SELECT series, measure,
       CAST(COUNT(*) FILTER (WHERE x IS NOT NULL AND v IS NOT NULL) AS BIGINT) AS day_count,
       CASE WHEN COUNT(*) FILTER (WHERE x IS NOT NULL AND v IS NOT NULL) >= 2
             AND var_pop(x) FILTER (WHERE v IS NOT NULL) > 0
             AND var_pop(v) FILTER (WHERE x IS NOT NULL) > 0
            THEN corr(v, x) END AS correlation
FROM pairs GROUP BY 1, 2
"""
)
