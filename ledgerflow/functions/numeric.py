"""Numeric expressions: exact flows and the two rounding rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flow(purchase: str = "total_purchase_amt", redeem: str = "total_redeem_amt") -> Column:
    """Purchase plus redemption of one row; null when either amount is null."""
    return F.col(purchase) + F.col(redeem)


def exact_mean_half_up(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Mean ``total / count`` rounded to ``scale`` decimals, halves away from zero.

    Rounds from the exact integer sum and count (in decimal arithmetic), so no binary
    floating-point error can move a value across a half.  Null when ``count`` is 0.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    factor = 10**scale
    magnitude = F.abs(total.cast("decimal(38,0)")) * F.lit(2 * factor) + count
    denominator = count.cast("decimal(38,0)") * F.lit(2)
    # Integer division done exactly: the remainder is removed before dividing.
    units = ((magnitude - F.pmod(magnitude, denominator)) / denominator).cast("long")
    signed = F.when(total < 0, -units).otherwise(units)
    return F.when(count > 0, signed.cast("double") / F.lit(float(factor)))


def round_half_even(value: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves to even, as the scaled binary value says.

    1.015 is stored slightly below its decimal value, so it becomes 1.01.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(value * 10.0**scale) / 10.0**scale
