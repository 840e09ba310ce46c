"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is hinted for a broadcast: a few hundred years of daily
# market rows, a few megabytes on every executor.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side gets no hint, so the
    join is planned by size as usual: a sort-merge join, or a broadcast chosen by adaptive
    execution once the side's real size is measured.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (a null city is a group)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_right_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_right_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_right_{k}" for k in keys])
