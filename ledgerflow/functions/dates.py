"""Date expressions.

Ledger dates arrive as ``yyyyMMdd`` text and market dates as ``yyyyMMdd`` integers.  A text
date is valid only when it is exactly eight digits that form a real calendar date; anything
else (spaces, other layouts, impossible days such as 20140231) parses to null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyyMMdd"
MICROS_PER_DAY = 86_400_000_000


def parse_day(text: Column | str) -> Column:
    """Strictly parse ``yyyyMMdd`` text to a date; null when the text is not a real date.

    Eight digits, cut into year, month and day, are cast as an ISO date, which is null for an
    impossible day.  The cast takes about a third of the time of parsing by a pattern, which
    counts where every ledger row is parsed.
    """
    text = F.col(text) if isinstance(text, str) else text
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def parse_int_day(value: Column | str) -> Column:
    """Parse an integer ``yyyyMMdd`` market date."""
    value = F.col(value) if isinstance(value, str) else value
    return parse_day(value.cast("string"))


def day_text(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd`` text."""
    return F.date_format(day, DAY_PATTERN)


def month_text(day: Column | str) -> Column:
    """Format a date as its ``yyyy-MM`` month."""
    return F.date_format(day, "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(day: Column | str) -> Column:
    """Microseconds since the epoch of 00:00 UTC on a date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)


def as_date(value: str | _dt.date) -> _dt.date:
    """Accept ISO text or a date for operator parameters."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def month_bounds(month: str) -> tuple[_dt.date, _dt.date]:
    """First and last day of a ``yyyy-MM`` month."""
    first = _dt.date.fromisoformat(month + "-01")
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return first, nxt - _dt.timedelta(days=1)
