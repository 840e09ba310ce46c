"""Uploaded corrections: parsing, quarantine, winner choice and the daily-total refresh.

Every input here is made up for the test: small upload files and ledger rows, with the
odd cases a real feed brings (byte-order mark, carriage returns, quotes, extra and
reordered columns, blank lines, bad dates and numbers, ties between corrections).
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from ledgerflow.operators import corrections, flows
from ledgerflow.plans import queries as q
from ledgerflow.sources import store, uploads
from ledgerflow.sources.tables import AMOUNT_COLUMNS, TYPED_LEDGER_SCHEMA, UPLOAD_SCHEMA

T1 = dt.datetime(2014, 9, 1, 8, 0, 0)
T2 = dt.datetime(2014, 9, 2, 8, 0, 0)
HEADER = "user_id,report_date," + ",".join(AMOUNT_COLUMNS)


def _line(user, day, *amounts):
    return ",".join([str(user), day] + [str(a) for a in amounts])


UPLOAD_ROWS = [
    # File a: byte-order mark, spaced and upper-case names, an extra column, CR endings.
    ("a.csv", T1, 1, "﻿ USER_ID ,Report_Date," + ",".join(AMOUNT_COLUMNS) + ",note\r"),
    ("a.csv", T1, 2, _line(1, "20140801", 10, 9, 1, 1, 0, 0, 0, 0) + ",x\r"),
    ("a.csv", T1, 3, ""),
    ("a.csv", T1, 4, "\r"),
    ("a.csv", T1, 5, _line(2, "20140231", 1, 1, 1, 1, 0, 0, 0, 0) + ",x"),
    ("a.csv", T1, 6, _line(2, "20140801", "1x", 1, 1, 1, 0, 0, 0, 0) + ",x"),
    ("a.csv", T1, 7, _line(2, "20140801", 1, 1)),
    ("a.csv", T1, 8, '"3","20140802",' + ",".join(f'"{v}"' for v in range(8)) + ',""'),
    ("a.csv", T1, 9, _line(4, "20140801", -5, 0, 0, 0, 0, 5, 5, 0) + ",x"),
    # File b: columns in another order, later upload, corrects account 1 twice.
    ("b.csv", T2, 1, "report_date,user_id," + ",".join(reversed(AMOUNT_COLUMNS))),
    ("b.csv", T2, 2, "20140801,1," + ",".join(str(v) for v in [8, 7, 6, 5, 4, 3, 2, 100])),
    ("b.csv", T2, 3, "20140801,1," + ",".join(str(v) for v in [1, 1, 1, 1, 1, 1, 1, 200])),
    ("b.csv", T2, 4, "2014-08-01,5," + ",".join(["0"] * 8)),
    # File a2: same upload time as b but a smaller name, so b wins the tie on time.
    ("a2.csv", T2, 1, HEADER),
    ("a.csv", T1, 10, ""),
    ("a2.csv", T2, 2, _line(1, "20140801", 7, 7, 7, 7, 7, 7, 7, 7)),
    ("0.csv", T2, 1, HEADER),
    ("0.csv", T2, 2, _line(1, "20140801", 9, 9, 9, 9, 9, 9, 9, 9)),
]


@pytest.fixture(scope="module")
def upload_df(spark):
    return spark.createDataFrame(UPLOAD_ROWS, UPLOAD_SCHEMA)


def test_parse_uploads_exact(upload_df):
    got = Counter(tuple(r) for r in uploads.parse_uploads(upload_df).collect())
    d1, d2 = dt.date(2014, 8, 1), dt.date(2014, 8, 2)
    want = Counter(
        [
            ("a.csv", T1, 2, 1, d1, 10, 9, 1, 1, 0, 0, 0, 0),
            ("a.csv", T1, 8, 3, d2, 0, 1, 2, 3, 4, 5, 6, 7),
            ("a.csv", T1, 9, 4, d1, -5, 0, 0, 0, 0, 5, 5, 0),
            ("b.csv", T2, 2, 1, d1, 100, 2, 3, 4, 5, 6, 7, 8),
            ("b.csv", T2, 3, 1, d1, 200, 1, 1, 1, 1, 1, 1, 1),
            ("a2.csv", T2, 2, 1, d1, 7, 7, 7, 7, 7, 7, 7, 7),
            ("0.csv", T2, 2, 1, d1, 9, 9, 9, 9, 9, 9, 9, 9),
        ]
    )
    assert got == want


def test_upload_quarantine_reasons(upload_df):
    got = {(r.file_name, r.line_no): r.reason for r in uploads.upload_quarantine(upload_df).collect()}
    assert got == {
        ("a.csv", 5): "bad_date",
        ("a.csv", 6): "bad_number",
        ("a.csv", 7): "field_count",
        ("b.csv", 4): "bad_date",
    }


def _ledger_rows():
    d1, d2, d3 = dt.date(2014, 8, 1), dt.date(2014, 8, 2), dt.date(2014, 8, 3)
    ts = dt.datetime(2014, 8, 5, 0, 0, 0)
    rows = [
        (1, d1, 50, 40, 10, 10, 0, 0, 0, 0, ts),
        (1, d1, 50, 40, 10, 10, 0, 0, 0, 0, ts),  # a repeated row
        (1, d2, 60, 50, 10, 10, 0, 0, 0, 0, ts),
        (2, d1, 5, 5, None, None, None, 3, 3, 0, ts),  # null amounts
        (3, d2, 70, 70, 0, 0, 0, 0, 0, 0, ts),
        (None, d1, 1, 1, 1, 1, 0, 0, 0, 0, ts),  # null account
        (6, d3, 9, 9, 0, 0, 0, 0, 0, 0, ts),
    ]
    return rows


def _brute_force_apply(ledger: list[tuple], parsed: pd.DataFrame) -> Counter:
    winners = {}
    for r in parsed.itertuples(index=False):
        key = (r.user_id, r.report_date)
        order = (r.uploaded_at, r.file_name, r.line_no)
        if key not in winners or order > winners[key][0]:
            winners[key] = (order, r)
    out = [row for row in ledger if (row[0], row[1]) not in winners]
    for (user, day), (order, r) in winners.items():
        out.append((user, day, *[int(getattr(r, c)) for c in AMOUNT_COLUMNS], order[0]))
    return Counter(out)


def test_apply_corrections_matches_brute_force(spark, upload_df):
    ledger_rows = _ledger_rows()
    ledger = spark.createDataFrame(ledger_rows, TYPED_LEDGER_SCHEMA)
    parsed = uploads.parse_uploads(upload_df)
    got = Counter(tuple(r) for r in corrections.apply_corrections(ledger, parsed).collect())
    want = _brute_force_apply(ledger_rows, parsed.toPandas())
    assert got == want
    winner = [r for r in got if r[0] == 1 and r[1] == dt.date(2014, 8, 1)]
    # b.csv beats a2.csv and 0.csv on name at the same time, and line 3 beats line 2.
    assert [w[2] for w in winner] == [200]


def test_apply_corrections_is_idempotent(spark, upload_df):
    ledger = spark.createDataFrame(_ledger_rows(), TYPED_LEDGER_SCHEMA)
    parsed = uploads.parse_uploads(upload_df)
    once = corrections.apply_corrections(ledger, parsed)
    twice = corrections.apply_corrections(once, parsed)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


@pytest.mark.parametrize("one_by_one", [False, True])
def test_stored_totals_follow_the_uploads(spark, upload_df, tmp_path, one_by_one):
    """Uploads merged file by file, or all at once, end with the totals of the corrected ledger."""
    ledger = spark.createDataFrame(_ledger_rows(), TYPED_LEDGER_SCHEMA)
    stored, totals = str(tmp_path / "store"), str(tmp_path / "totals")
    store.write_partitioned(ledger, stored)
    corrections.write_daily_totals(ledger, totals)
    untouched = tmp_path / "totals" / "batch_id=0"
    before = sorted((p.name, p.stat().st_mtime_ns) for p in untouched.iterdir())
    assert before
    parsed = uploads.parse_uploads(upload_df)
    files = [parsed]
    if one_by_one:
        order = sorted({(r.uploaded_at, r.file_name) for r in parsed.collect()})
        files = [parsed.where(parsed.file_name == name) for _, name in order]
        assert len(files) > 2
    for part in files:
        touched = corrections.merge_into_store(spark, stored, part)
        corrections.refresh_daily_totals(spark, totals, stored, touched)
    got = corrections.read_daily_totals(spark, totals)
    want = flows.daily_flow(corrections.apply_corrections(ledger, parsed))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    # Stored totals are not written again, and no version holds a day that no upload touched.
    assert sorted((p.name, p.stat().st_mtime_ns) for p in untouched.iterdir()) == before
    later = spark.read.parquet(totals).where("batch_id > 0")
    assert later.count() and not later.where("report_date = DATE'2014-08-03'").count()


def test_merge_into_store_rewrites_touched_days(spark, upload_df, tmp_path):
    ledger = spark.createDataFrame(_ledger_rows(), TYPED_LEDGER_SCHEMA)
    path = str(tmp_path / "store")
    store.write_partitioned(ledger, path)
    untouched = tmp_path / "store" / "report_date=2014-08-03"
    before = sorted((p.name, p.stat().st_mtime_ns) for p in untouched.iterdir())
    parsed = uploads.parse_uploads(upload_df)
    touched = corrections.merge_into_store(spark, path, parsed)
    assert sorted(r.report_date for r in touched.collect()) == [dt.date(2014, 8, 1), dt.date(2014, 8, 2)]
    got = Counter(map(tuple, store.read_partitioned(spark, path).collect()))
    want = Counter(map(tuple, corrections.apply_corrections(ledger, parsed).collect()))
    assert got == want
    assert sorted((p.name, p.stat().st_mtime_ns) for p in untouched.iterdir()) == before


def test_corrected_store_and_totals_match_the_corrected_ledger(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    parsed = q.parse_balance_uploads(spark, root)
    corrected = corrections.apply_corrections(q.ledger_ingest(spark, root), parsed).checkpoint()
    for got, want in [
        (q.apply_balance_corrections(spark, root), corrected),
        (q.store_correction_days(spark, root), store.partition_stats(corrected)),
        (q.corrected_daily_flow(spark, root), flows.daily_flow(corrected)),
    ]:
        assert got.columns == want.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_carriage_returns_inside_values_are_bad_numbers(spark):
    """One trailing carriage return is dropped, no other; the lines are made up for the test."""
    from ledgerflow.sources.tables import UPLOAD_SCHEMA
    from ledgerflow.sources.uploads import SOURCE_COLUMNS, upload_quarantine

    good = "1,20140801,1,1,0,0,0,0,0,0"
    lines = [",".join(SOURCE_COLUMNS), good + "\r", good + "\r\r", good.replace("1,", "1\r,", 1)]
    uploads = spark.createDataFrame([("f", None, k, line) for k, line in enumerate(lines, 1)], UPLOAD_SCHEMA)
    assert {r.line_no: r.reason for r in upload_quarantine(uploads).collect()} == {3: "bad_number", 4: "bad_number"}
