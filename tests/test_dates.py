"""Strict ``yyyyMMdd`` parsing of report dates.

The texts are made up for the test: real dates next to the malformed ones a feed can
carry (impossible days, wrong lengths, padding, signs, non-ASCII digits).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_day

CASES = [
    ("20140801", dt.date(2014, 8, 1)),
    ("20000229", dt.date(2000, 2, 29)),
    ("00010101", dt.date(1, 1, 1)),
    ("09991231", dt.date(999, 12, 31)),
    ("19000229", None),
    ("20140231", None),
    ("20141301", None),
    ("20140800", None),
    ("2014081", None),
    ("201408011", None),
    (" 20140801", None),
    ("20140801 ", None),
    ("20140801\n", None),
    ("2014-08-01", None),
    ("+20140801", None),
    # Signed and five-digit years parse and format back to the same text, so only the
    # eight-digit rule rejects them.
    ("+100000101", None),
    ("-00010101", None),
    ("２０１４０８０１", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text, expected", CASES)
def test_parse_day(spark, text, expected):
    frame = spark.createDataFrame([(text,)], "report_date string")
    assert frame.select(parse_day(F.col("report_date"))).first()[0] == expected
