"""The two batch jobs: the balance reports and the 30-day forecast.

Each job reads its inputs by column name with fixed types, writes its CSV folders
(replacing earlier output) and returns a small lazy DataFrame describing what it wrote.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import activity, cities, flows, forecast as fc, model_selection
from ledgerflow.operators.features import daily_features_from_raw, daily_summary_from_raw, features_from_summary
from ledgerflow.sources.csv_io import read_csv, write_csv
from ledgerflow.sources.ledger import ingest
from ledgerflow.sources.tables import read_raw_ledger, read_table, typed_rates, typed_yields

DAILY_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("total_purchase_amt", T.LongType()),
        T.StructField("total_redeem_amt", T.LongType()),
    ]
)
CITY_BALANCE_SCHEMA = T.StructType(
    [T.StructField("city_id", T.IntegerType()), T.StructField("avg_balance", T.DoubleType())]
)
CITY_TOP_USERS_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("total_flow", T.LongType()),
    ]
)
FORECAST_CSV_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.StringType()),
        T.StructField("total_purchase_amt", T.DoubleType()),
        T.StructField("total_redeem_amt", T.DoubleType()),
    ]
)


def balance_report_job(
    spark: SparkSession,
    tables: str,
    out_dir: str,
    period: tuple[_dt.date, _dt.date] = (_dt.date(2014, 8, 1), _dt.date(2014, 8, 31)),
    balance_day: _dt.date = _dt.date(2014, 3, 1),
    min_days: int = 5,
    k: int = 3,
) -> DataFrame:
    """Write the daily flow, city balance and city top-user reports; count active accounts.

    Each report reads only the ledger columns and dates it needs.  Returns one row per
    report with the number of data rows read back from its folder, and the active-account
    count on the ``active_users`` row.
    """
    start, end = period
    profiles = read_table(spark, tables, "user_profile")
    on_day = ingest(read_raw_ledger(spark, tables, balance_day, balance_day))
    in_period = ingest(read_raw_ledger(spark, tables, start, end))

    paths = {
        "daily_flow": f"{out_dir}/daily_flow",
        "city_balance": f"{out_dir}/city_balance",
        "city_top_users": f"{out_dir}/city_top_users",
    }
    reports = {
        "daily_flow": flows.daily_flow_from_raw(read_raw_ledger(spark, tables)),
        "city_balance": cities.city_balance(on_day, profiles, balance_day),
        "city_top_users": cities.city_top_users(in_period, profiles, start, end, k),
    }
    # The three reports are independent jobs; submitted from threads they run at the
    # same time, so a report that cannot fill the cluster on its own does not leave the
    # rest of it idle.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        written = [pool.submit(write_csv, df, paths[name]) for name, df in reports.items()]
        for job in written:
            job.result()

    schemas = {
        "daily_flow": DAILY_FLOW_SCHEMA,
        "city_balance": CITY_BALANCE_SCHEMA,
        "city_top_users": CITY_TOP_USERS_SCHEMA,
    }
    counts = [
        read_csv(spark, paths[name], schemas[name]).agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(None).cast("long").alias("value"),
        )
        for name in ("daily_flow", "city_balance", "city_top_users")
    ]
    active = activity.active_user_count(in_period, start, end, min_days).select(
        F.lit("active_users").alias("report"),
        F.lit(1).cast("long").alias("row_count"),
        F.col("active_users").alias("value"),
    )
    result = counts[0]
    for part in counts[1:] + [active]:
        result = result.unionByName(part)
    return result


def forecast_job(
    spark: SparkSession,
    tables: str,
    out_dir: str,
    cutoff: _dt.date = _dt.date(2014, 8, 31),
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """Fit purchase and redemption models up to ``cutoff``, forecast ``days`` days, write CSV.

    The daily feature table is checkpointed once; both fits and the horizon read it.
    Returns the forecast as written: ``yyyyMMdd`` text and amounts rounded half to even.
    """
    raw = read_raw_ledger(spark, tables, end=cutoff)
    yields = typed_yields(read_table(spark, tables, "fund_yield"))
    rates = typed_rates(read_table(spark, tables, "bank_rate"))
    features = daily_features_from_raw(raw, yields, rates, cutoff).checkpoint()
    predictions = fc.forecast(features, yields, rates, cutoff, days, rate_days)
    result = fc.rounded_forecast(predictions).checkpoint()
    write_csv(result.coalesce(1), f"{out_dir}/forecast")
    return result


def model_selection_job(
    features: DataFrame,
    yields: DataFrame,
    rates: DataFrame,
    out_dir: str,
    backtest_cutoffs: list[_dt.date],
    cutoff: _dt.date,
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """Backtest every candidate model and write the chosen ones' forecast from ``cutoff`` as CSV.

    ``features`` holds all days with known totals.  Returns the comparison: the mean error
    per target and model, and which was chosen.
    """
    cutoffs = [*backtest_cutoffs, cutoff]
    forecasts = model_selection.candidate_forecasts(
        features, yields, rates, cutoffs, days, rate_days
    ).checkpoint()
    earlier = forecasts.where(F.col("cutoff").isin(backtest_cutoffs))
    comparison = model_selection.compare_models(earlier).checkpoint()
    chosen = model_selection.chosen_forecast(forecasts, comparison, cutoff)
    write_csv(fc.rounded_forecast(chosen).coalesce(1), f"{out_dir}/forecast")
    return comparison


def _backtested(
    spark: SparkSession, tables: str, cutoffs: list[_dt.date], days: int, rate_days: int
) -> DataFrame:
    """Forecast and actual totals after every cutoff, with one pass over the ledger."""
    yields = typed_yields(read_table(spark, tables, "fund_yield"))
    rates = typed_rates(read_table(spark, tables, "bank_rate"))
    daily = daily_summary_from_raw(read_raw_ledger(spark, tables)).checkpoint()
    features = features_from_summary(daily, yields, rates).checkpoint()
    return fc.backtest_days(features, yields, rates, cutoffs, days, rate_days, daily).checkpoint()


def forecast_interval_job(
    spark: SparkSession,
    tables: str,
    out_dir: str,
    past_cutoffs: list[_dt.date],
    cutoff: _dt.date = _dt.date(2014, 8, 31),
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """Forecast with 90% limits taken from the errors at ``past_cutoffs``; writes it as CSV."""
    scored = _backtested(spark, tables, [*past_cutoffs, cutoff], days, rate_days)
    limits = fc.forecast_intervals(scored, cutoff).orderBy("target", "report_date").checkpoint()
    write_csv(limits.drop("actual").coalesce(1), f"{out_dir}/forecast_intervals")
    return limits


def cash_reserve_job(
    spark: SparkSession,
    tables: str,
    out_dir: str,
    past_cutoffs: list[_dt.date],
    cutoff: _dt.date = _dt.date(2014, 8, 31),
    days: int = 30,
    rate_days: int = 7,
) -> DataFrame:
    """Plan the cash to hold for the days after ``cutoff`` and write it as CSV, sorted by date."""
    scored = _backtested(spark, tables, [*past_cutoffs, cutoff], days, rate_days)
    plan = fc.cash_reserve_plan(scored, cutoff).checkpoint()
    write_csv(plan.coalesce(1), f"{out_dir}/cash_reserve")
    return plan
