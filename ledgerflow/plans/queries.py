"""Ready-to-run queries: each takes a session and the folder holding the input tables.

The report parameters are those of the production reports: August 2014 for activity and
top users, 2014-03-01 for city balances, 2014-06-30 for balances as of a day, and a
forecast cutoff of 2014-08-31 with a 30-day horizon and a 7-day rate window.  Jobs that
write output put it in a new folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import (
    accounts,
    activity,
    approx,
    balances,
    corrections,
    features as feat,
    flows,
    forecast as fc,
    market,
    quality,
    ranking,
    series,
    sessions,
)
from ledgerflow.plans import jobs, sql_reports
from ledgerflow.session import checkpoint_root, run_folder
from ledgerflow.sources import csv_io, ledger as ledger_io, store, uploads
from ledgerflow.sources.tables import read_raw_ledger, read_table, typed_rates, typed_yields

AUGUST = (_dt.date(2014, 8, 1), _dt.date(2014, 8, 31))
BALANCE_DAY = _dt.date(2014, 3, 1)
AS_OF_DAY = _dt.date(2014, 6, 30)
CUTOFF = _dt.date(2014, 8, 31)
HORIZON_DAYS = 30
RATE_DAYS = 7
MIN_DAYS = 5
BACKTEST_CUTOFFS = [
    _dt.date(2014, 2, 28),
    _dt.date(2014, 3, 31),
    _dt.date(2014, 4, 30),
    _dt.date(2014, 5, 31),
    _dt.date(2014, 6, 30),
    _dt.date(2014, 7, 31),
    _dt.date(2014, 8, 31),
]

MONTH_ENDS = [_dt.date(2013 + m // 12, m % 12 + 1, 1) - _dt.timedelta(days=1) for m in range(7, 21)]


def _ledger(spark, root, start=None, end=None) -> DataFrame:
    return ledger_io.ingest(read_raw_ledger(spark, root, start, end))


def _market(spark, root):
    return (
        typed_yields(read_table(spark, root, "fund_yield")),
        typed_rates(read_table(spark, root, "bank_rate")),
    )


def _features(spark, root, cutoff=CUTOFF) -> DataFrame:
    yields, rates = _market(spark, root)
    checkpoint_root(spark)
    raw = read_raw_ledger(spark, root, end=cutoff)
    return feat.daily_features_from_raw(raw, yields, rates, cutoff).checkpoint()


def _models(spark, root, cutoff=CUTOFF):
    features = _features(spark, root, cutoff)
    training = feat.training_set(features)
    return features, training, fc.fit_models(training)


# Ingest, storage and CSV -----------------------------------------------------------------


def _write_ingest(spark, root) -> str:
    folder = run_folder(spark, "ledger_ingest")
    ledger_io.write_ingest(read_raw_ledger(spark, root), f"{folder}/ledger", f"{folder}/quarantine")
    return folder


def ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed ledger (valid report dates only), written as a table and read back."""
    return ledger_io.read_typed(spark, f"{_write_ingest(spark, root)}/ledger")


def ledger_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw ledger rows with a missing or invalid report date, with the reason."""
    path = run_folder(spark, "ledger_quarantine")
    ledger_io.quarantine(read_raw_ledger(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def ledger_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The typed ledger exported as CSV with yyyyMMdd dates and read back."""
    path = run_folder(spark, "ledger_csv")
    csv_io.export_ledger(_ledger(spark, root), path)
    return csv_io.read_ledger_csv(spark, path)


def ledger_partitioned_store(spark: SparkSession, root: str) -> DataFrame:
    """Rows and accounts per day of the ledger stored as Parquet partitioned by day."""
    path = run_folder(spark, "ledger_store")
    store.write_partitioned(_ledger(spark, root), path)
    return store.partition_stats(store.read_partitioned(spark, path))


def store_correction_days(spark: SparkSession, root: str) -> DataFrame:
    """Rows and accounts per stored day after merging uploaded corrections into the store."""
    return store.partition_stats(apply_balance_corrections(spark, root))


def parse_balance_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of the uploaded correction files as typed ledger values."""
    return uploads.parse_uploads(read_table(spark, root, "balance_upload"))


def upload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Upload lines that cannot be parsed, with the reason, written as a table and read back."""
    path = run_folder(spark, "upload_quarantine")
    uploads.upload_quarantine(read_table(spark, root, "balance_upload")).write.parquet(path)
    return spark.read.parquet(path)


def apply_balance_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger after each corrected account-day got its latest correction."""
    path = run_folder(spark, "corrected_store")
    store.write_partitioned(_ledger(spark, root), path)
    parsed = uploads.parse_uploads(read_table(spark, root, "balance_upload"))
    corrections.merge_into_store(spark, path, parsed)
    return store.read_partitioned(spark, path)


def corrected_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily totals, brought up to date on the days that uploaded corrections touch."""
    folder = run_folder(spark, "corrected_totals")
    ledger, totals = f"{folder}/ledger", f"{folder}/totals"
    store.write_partitioned(_ledger(spark, root), ledger)
    corrections.write_daily_totals(store.read_partitioned(spark, ledger), totals)
    parsed = uploads.parse_uploads(read_table(spark, root, "balance_upload"))
    touched = corrections.merge_into_store(spark, ledger, parsed)
    corrections.refresh_daily_totals(spark, totals, ledger, touched)
    return corrections.read_daily_totals(spark, totals)


def market_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Yields and rates on every calendar day of their span, 0 where a day is missing."""
    return market.market_calendar(*_market(spark, root))


# Flow reports ------------------------------------------------------------------------------


def daily_flow(spark: SparkSession, root: str) -> DataFrame:
    """Total purchases and redemptions per report day."""
    return flows.daily_flow_from_raw(read_raw_ledger(spark, root))


def daily_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Daily net flow (purchases minus redemptions) with its running total."""
    return flows.daily_net_flow(daily_flow(spark, root))


def rolling_weekly_flow(spark: SparkSession, root: str) -> DataFrame:
    """Totals over the seven calendar days ending on each report day."""
    checkpoint_root(spark)
    return flows.rolling_weekly_flow(daily_flow(spark, root).checkpoint())


def worst_net_outflows(spark: SparkSession, root: str) -> DataFrame:
    """The largest net outflow over any 1 to 30 consecutive days, and when it was."""
    checkpoint_root(spark)
    return flows.worst_net_outflows(daily_flow(spark, root).checkpoint())


def daily_flow_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Daily inflow and outflow by channel, with rows whose parts do not add up."""
    return flows.daily_flow_breakdown_from_raw(read_raw_ledger(spark, root))


def monthly_flow(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals with row and distinct-account counts."""
    return flows.monthly_flow(_ledger(spark, root))


def weekday_flow_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily totals by weekday."""
    return flows.weekday_flow_profile(daily_flow(spark, root))


# Activity ----------------------------------------------------------------------------------


def month_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (account, day) pairs of August 2014."""
    return activity.month_activity(_ledger(spark, root, *AUGUST), *AUGUST)


def active_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active days per account in August 2014."""
    return activity.active_days(_ledger(spark, root, *AUGUST), *AUGUST)


def active_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Accounts active on at least five days of August 2014."""
    return activity.active_user_count(_ledger(spark, root, *AUGUST), *AUGUST, MIN_DAYS)


def city_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Accounts active on at least five days of August 2014, per city."""
    profiles = read_table(spark, root, "user_profile")
    return activity.city_active_users(_ledger(spark, root, *AUGUST), profiles, *AUGUST, MIN_DAYS)


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per month, accounts active on at least five days and all accounts seen."""
    return activity.monthly_active_users(_ledger(spark, root), MIN_DAYS)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts and rows per report day."""
    return activity.daily_active_users_from_raw(read_raw_ledger(spark, root))


def new_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by the month of their first day, with the running total."""
    return activity.new_users_by_month(_ledger(spark, root))


def monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts of each first-month cohort in each later month."""
    return activity.monthly_cohorts(_ledger(spark, root))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account: first and last day, active days, total flows and latest balance."""
    return activity.user_activity_summary(_ledger(spark, root))


def account_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five segments of accounts with similar activity and money flow."""
    checkpoint_root(spark)
    return accounts.account_segments(user_activity_summary(spark, root).checkpoint())


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every account's monthly statements, written by month and read back."""
    path = run_folder(spark, "account_statements")
    statements = accounts.account_statements(quality.ledger_deduplicated(_ledger(spark, root)))
    accounts.write_statements(statements, path)
    return spark.read.schema(statements.schema).parquet(path).select(*statements.columns)


def redemption_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each recently active account's probability of redeeming in the week after 2014-08-31."""
    checkpoint_root(spark)
    learn = CUTOFF - _dt.timedelta(days=7)
    rows = _ledger(spark, root, learn - _dt.timedelta(days=29), CUTOFF + _dt.timedelta(days=7))
    return accounts.redemption_risk(rows, CUTOFF, learn)


def balance_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each account's latest balance on or before 2014-06-30."""
    return activity.balance_as_of(_ledger(spark, root, end=AS_OF_DAY), AS_OF_DAY)


def daily_fund_balance(spark: SparkSession, root: str) -> DataFrame:
    """Money held in the fund on every report day, and by how many accounts."""
    return activity.daily_fund_balance(_ledger(spark, root))


def balance_known_at(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balances as known when the month was closed, next to those known today."""
    return balances.balance_known_at(_ledger(spark, root, end=MONTH_ENDS[-1]), MONTH_ENDS)


def holder_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per month: the largest holders' share of the fund, and how few accounts own half."""
    return balances.holder_concentration(_ledger(spark, root))


def account_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long accounts hold money before they empty."""
    return balances.account_survival(_ledger(spark, root))


def activity_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of saving and drawing months that at least 5% of the accounts go through."""
    return sessions.activity_patterns(quality.ledger_deduplicated(_ledger(spark, root)))


def active_users_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated accounts active in the 7, 30 and 90 days up to every report day, from stored
    daily summaries."""
    path = run_folder(spark, "account_summaries")
    approx.daily_account_summaries(_ledger(spark, root)).write.parquet(path)
    return approx.active_users_trailing(spark.read.parquet(path))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per month (HyperLogLog++)."""
    return approx.approx_monthly_active_users(_ledger(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per report day (HyperLogLog++)."""
    return approx.approx_daily_active_users(_ledger(spark, root))


def approx_top_flow_users(spark: SparkSession, root: str) -> DataFrame:
    """Accounts likely among the 100 largest by total flow, from mergeable summaries."""
    return approx.approx_top_flow_users(_ledger(spark, root))


def top_users_overall(spark: SparkSession, root: str) -> DataFrame:
    """The 100 accounts with the largest total flow over all history, ties kept."""
    return ranking.top_users_overall(_ledger(spark, root))


# City reports ------------------------------------------------------------------------------


def _profiles(spark, root):
    return read_table(spark, root, "user_profile")


def city_top_users_sql(spark: SparkSession, root: str) -> DataFrame:
    """The top three accounts per city by August 2014 flow, as Spark SQL over named views."""
    sql_reports.register_views(spark, root, *AUGUST)
    return sql_reports.city_top_users_sql(spark, *AUGUST)


def flow_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Trend, weekly pattern and remainder of daily purchases and redemptions."""
    return series.flow_decomposition(daily_flow(spark, root))


def approx_city_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of balances per city on 2014-03-01."""
    day = _ledger(spark, root, BALANCE_DAY, BALANCE_DAY)
    return approx.approx_city_balance_quantiles(day, _profiles(spark, root), BALANCE_DAY)


# Data quality ------------------------------------------------------------------------------


def ledger_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw ledger rows delivered more than once, with their number of copies."""
    return quality.ledger_duplicate_rows(read_raw_ledger(spark, root))


def ledger_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The typed ledger with exact repeats removed, written as a table and read back."""
    path = run_folder(spark, "ledger_deduplicated")
    quality.ledger_deduplicated(_ledger(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def ledger_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Account-days delivered in two or more distinct versions."""
    return quality.ledger_restatements(_ledger(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per report day: rows, rows delivered after the next day, and the largest delay."""
    return quality.late_arrivals(_ledger(spark, root))


def ledger_identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose closing balance differs from opening plus purchases minus redemptions."""
    return quality.ledger_identity_check(read_raw_ledger(spark, root))


def balance_chain_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Account-days whose opening balance differs from the previous closing balance."""
    return quality.balance_chain_breaks(_ledger(spark, root))


def unprofiled_users(spark: SparkSession, root: str) -> DataFrame:
    """Ledger accounts without a profile, with their rows and date span."""
    return quality.unprofiled_users(read_raw_ledger(spark, root), _profiles(spark, root))


def profile_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with two or more distinct profile rows, and the cities they name."""
    return quality.profile_conflicts(_profiles(spark, root))


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts and rows per city and sex of the profiles."""
    return quality.profile_summary(_profiles(spark, root))


def market_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Report days without a yield row or a rate row."""
    return market.market_gaps(_ledger(spark, root), *_market(spark, root))


def flow_yield_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily purchases and redemptions with the yields and rates."""
    return market.flow_yield_correlation(daily_flow(spark, root), *_market(spark, root))


# Forecast ----------------------------------------------------------------------------------


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per report day: totals, mean balance and weekday."""
    return feat.daily_summary_from_raw(read_raw_ledger(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """The totals of the seven preceding report days, before filling."""
    return feat.lag_features(feat.daily_summary_from_raw(read_raw_ledger(spark, root)))


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    """The 21-feature daily table up to the forecast cutoff, zero-filled."""
    yields, rates = _market(spark, root)
    raw = read_raw_ledger(spark, root, end=CUTOFF)
    return feat.daily_features_from_raw(raw, yields, rates, CUTOFF)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Feature arrays with both labels, one row per training day."""
    return feat.training_set(daily_features(spark, root))


def trailing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mean yields and rates over the week ending on the forecast cutoff."""
    return market.trailing_rates(*_market(spark, root), CUTOFF, RATE_DAYS)


def latest_lags(spark: SparkSession, root: str) -> DataFrame:
    """The last seven days' totals that every horizon day uses as lags."""
    return feat.latest_lags(daily_features(spark, root))


def horizon_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of the 30 days after the cutoff."""
    yields, rates = _market(spark, root)
    return feat.horizon_features(
        daily_features(spark, root), yields, rates, CUTOFF, HORIZON_DAYS, RATE_DAYS
    )


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every feature with both targets over the training days."""
    return feat.feature_correlations(training_set(spark, root))


def model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficients of the purchase and redemption models."""
    _, _, models = _models(spark, root)
    return fc.model_coefficients(spark, models)


def training_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values and residuals of both models on the training days."""
    _, training, models = _models(spark, root)
    return fc.training_predictions(training, models)


def model_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """R squared, RMSE and MAE of both models on their training days."""
    _, training, models = _models(spark, root)
    return fc.model_fit_summary(training, fc.training_predictions(training, models))


def forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Fits both models, forecasts the 30 days after the cutoff and writes them as CSV."""
    return jobs.forecast_job(
        spark, root, run_folder(spark, "forecast_job"), CUTOFF, HORIZON_DAYS, RATE_DAYS
    )


def balance_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the daily flow, city balance and city top-user reports and counts active accounts."""
    return jobs.balance_report_job(
        spark, root, run_folder(spark, "balance_report_job"), AUGUST, BALANCE_DAY, MIN_DAYS, 3
    )


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day forecast next to the actual totals, with percentage errors."""
    yields, rates = _market(spark, root)
    checkpoint_root(spark)
    days = feat.daily_summary_from_raw(read_raw_ledger(spark, root)).checkpoint()
    history = days.where(F.col("report_date") <= F.lit(CUTOFF))
    features = feat.features_from_summary(history, yields, rates).checkpoint()
    predictions = fc.forecast(features, yields, rates, CUTOFF, HORIZON_DAYS, RATE_DAYS)
    return fc.forecast_backtest(
        predictions,
        days.withColumnsRenamed(
            {"total_purchase": "total_purchase_amt", "total_redeem": "total_redeem_amt"}
        ),
    )


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast MAPE at every month-end cutoff from February to August 2014."""
    yields, rates = _market(spark, root)
    return fc.rolling_backtest(
        _features(spark, root, None), yields, rates, BACKTEST_CUTOFFS, HORIZON_DAYS, RATE_DAYS
    )


def forecast_score(spark: SparkSession, root: str) -> DataFrame:
    """Points that the forecast earns at every month-end cutoff from February to August 2014."""
    yields, rates = _market(spark, root)
    return fc.forecast_score(
        fc.backtest_days(
            _features(spark, root, None), yields, rates, BACKTEST_CUTOFFS, HORIZON_DAYS, RATE_DAYS
        )
    )


def forecast_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Backtest errors of the candidate models; the best ones' September forecast is written."""
    yields, rates = _market(spark, root)
    return jobs.model_selection_job(
        _features(spark, root, None), yields, rates, run_folder(spark, "model_selection"),
        BACKTEST_CUTOFFS[:-1], CUTOFF, HORIZON_DAYS, RATE_DAYS,
    )


def forecast_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The September 2014 forecast with 90% limits from the errors at six earlier month ends."""
    return jobs.forecast_interval_job(
        spark, root, run_folder(spark, "forecast_intervals"), BACKTEST_CUTOFFS[:-1], CUTOFF, HORIZON_DAYS, RATE_DAYS
    )


def cash_reserve_plan(spark: SparkSession, root: str) -> DataFrame:
    """Cash to hold at the cutoff for each of the next 30 days, by past forecast errors."""
    return jobs.cash_reserve_job(
        spark, root, run_folder(spark, "cash_reserve"), BACKTEST_CUTOFFS[:-1], CUTOFF, HORIZON_DAYS, RATE_DAYS
    )


def recursive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """30-day forecast in which each predicted day becomes the next day's lag."""
    yields, rates = _market(spark, root)
    features, _, models = _models(spark, root)
    steps = fc.recursive_forecast(features, yields, rates, CUTOFF, models, HORIZON_DAYS, RATE_DAYS)
    return steps.select(
        "report_date",
        fc.round_half_even("total_purchase_amt").alias("total_purchase_amt"),
        fc.round_half_even("total_redeem_amt").alias("total_redeem_amt"),
    )


def city_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per-city forecast MAPE at every month-end cutoff from February to August 2014."""
    yields, rates = _market(spark, root)
    checkpoint_root(spark)
    return fc.city_backtest(
        _ledger(spark, root), _profiles(spark, root), yields, rates, BACKTEST_CUTOFFS,
        HORIZON_DAYS, RATE_DAYS,
    )


def city_forecast(spark: SparkSession, root: str) -> DataFrame:
    """30-day forecast for every city, each modelled on its own daily totals."""
    yields, rates = _market(spark, root)
    checkpoint_root(spark)
    return fc.city_forecast(
        _ledger(spark, root, end=CUTOFF), _profiles(spark, root), yields, rates, CUTOFF,
        HORIZON_DAYS, RATE_DAYS,
    )
