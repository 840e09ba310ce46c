"""Input tables delivered as CSV give the same reports as the Parquet tables."""

from __future__ import annotations

from ledgerflow.sources.tables import read_table

from collections import Counter

import pytest

from ledgerflow.plans import queries as q
from ledgerflow.sources.tables import TABLE_FORMAT_CONF

TABLES = ["user_balance", "user_profile", "fund_yield", "bank_rate"]
QUERIES = [q.daily_flow, q.active_user_count, q.trailing_rates]


@pytest.fixture(scope="module")
def csv_root(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("csv-tables")
    for name in TABLES:
        table = spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        # Columns in reverse order: CSV tables are read by header name, not position.
        table.select(*reversed(table.columns)).write.options(
            header="true",
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        ).csv(str(root / f"{name}.csv"))
    return str(root)


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_csv_tables_match_parquet(spark, data_dir, csv_root, query):
    parquet = Counter(map(tuple, query(spark, f"{data_dir}/sf0.01").collect()))
    spark.conf.set(TABLE_FORMAT_CONF, "csv")
    try:
        csv = Counter(map(tuple, query(spark, csv_root).collect()))
    finally:
        spark.conf.unset(TABLE_FORMAT_CONF)
    assert csv == parquet


def test_unknown_table_format_is_refused(spark, data_dir):
    spark.conf.set(TABLE_FORMAT_CONF, "orc")
    try:
        with pytest.raises(ValueError):
            q.daily_flow(spark, f"{data_dir}/sf0.01")
    finally:
        spark.conf.unset(TABLE_FORMAT_CONF)


def test_missing_csv_columns_are_null(spark, tmp_path):
    """Files that hold only the columns a report needs; the rows are made up for the test."""
    (tmp_path / "user_balance.csv").write_text("report_date,tBalance,user_id\n20140801,5,1\n")
    spark.conf.set("ledgerflow.tableFormat", "csv")
    try:
        row = read_table(spark, str(tmp_path), "user_balance").first()
    finally:
        spark.conf.unset("ledgerflow.tableFormat")
    assert (row.user_id, row.report_date, row.tbalance) == (1, "20140801", 5)
    assert row.ybalance is None and row.load_ts is None
