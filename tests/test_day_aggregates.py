"""Day aggregates of raw ledger rows equal those of the typed ledger.

The raw versions group on the report-date text and parse each text once; the rows below
are made up for the test and mix valid dates with texts the strict parse rejects.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerflow.operators import activity, features, flows
from ledgerflow.sources.ledger import ingest
from ledgerflow.sources.tables import AMOUNT_COLUMNS, RAW_LEDGER_SCHEMA, read_raw_ledger

from compare import multiset_diff, rows_of_spark

DATES = ["20140801", "20140801", "20140802", "20140231", " 20140801", "2014081", None, "", "+100000101"]


def _made_up_raw(spark):
    rows = []
    for i, day in enumerate(DATES):
        amounts = [None if i == 1 else 10 * i + j for j in range(len(AMOUNT_COLUMNS))]
        rows.append((i % 3, day, *amounts, None))
    return spark.createDataFrame(rows, RAW_LEDGER_SCHEMA)


def _raw_frames(spark, data_dir):
    frames = [_made_up_raw(spark)]
    odd = f"{data_dir}/odd"
    if os.path.isdir(odd):
        frames.append(read_raw_ledger(spark, odd))
    frames.append(read_raw_ledger(spark, f"{data_dir}/sf0.001"))
    return frames


def test_daily_flow_from_raw(spark, data_dir):
    for raw in _raw_frames(spark, data_dir):
        expected = rows_of_spark(flows.daily_flow(ingest(raw)))
        got = rows_of_spark(flows.daily_flow_from_raw(raw))
        assert got == expected


@pytest.mark.parametrize("cutoff", [None, "2014-08-01"])
def test_daily_summary_from_raw(spark, data_dir, cutoff):
    day = dt.date.fromisoformat(cutoff) if cutoff else None
    for raw in _raw_frames(spark, data_dir):
        typed = ingest(raw)
        if day is not None:
            typed = typed.where(typed.report_date <= day)
        expected = rows_of_spark(features.daily_summary(typed))
        got = rows_of_spark(features.daily_summary_from_raw(raw, day))
        assert multiset_diff(got, expected) == ([], [])


def test_daily_flow_breakdown_from_raw(spark, data_dir):
    for raw in _raw_frames(spark, data_dir):
        expected = rows_of_spark(flows.daily_flow_breakdown(ingest(raw)))
        got = rows_of_spark(flows.daily_flow_breakdown_from_raw(raw))
        assert multiset_diff(got, expected) == ([], [])


def test_daily_active_users_from_raw(spark, data_dir):
    for raw in _raw_frames(spark, data_dir):
        expected = rows_of_spark(activity.daily_active_users(ingest(raw)))
        got = rows_of_spark(activity.daily_active_users_from_raw(raw))
        assert multiset_diff(got, expected) == ([], [])
