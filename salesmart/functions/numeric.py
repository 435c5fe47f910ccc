"""Exact money arithmetic.

Means in the mart are rounded half-to-even.  Spark's decimal division keeps
only six fractional digits for wide operands, rounding half up, so
``bround(sum / n, 2)`` can round twice and land on the wrong cent once a group
holds more than about ten thousand sales.  ``ratio_half_even`` divides in
whole units with integer arithmetic instead, so every result is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _to_col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _exact_quotient(num: Column, den: Column) -> Column:
    """Integer quotient of two non-negative longs, exact at any magnitude."""
    rem = num % den
    return ((num - rem).cast(T.DecimalType(38, 0)) / den.cast(T.DecimalType(38, 0))).cast("long")


def ratio_half_even(numerator: Column | str, denominator: Column | str, scale: int,
                    numerator_scale: int = 0,
                    result_type: T.DecimalType | None = None) -> Column:
    """``round_half_even(numerator / denominator, scale)`` without double rounding.

    ``numerator`` holds at most ``numerator_scale`` decimal places (2 for
    money, 0 for counts); ``denominator`` is a positive whole number.  Null
    when either side is null or the denominator is 0.
    """
    num_in = _to_col(numerator)
    den_in = _to_col(denominator).cast("long")
    # Whole units; rounding first keeps a double input such as -2.32 (stored
    # as -2.3199999...) from truncating to the wrong unit.
    units = F.round(num_in * F.lit(10 ** numerator_scale), 0).cast("long")
    shift = scale - numerator_scale
    if shift >= 0:
        num = units * F.lit(10 ** shift)
        den = den_in
    else:
        num = units
        den = den_in * F.lit(10 ** (-shift))
    mag = F.abs(num)
    quot = _exact_quotient(mag, den)
    rem = mag % den
    round_up = (rem * 2 > den) | ((rem * 2 == den) & (quot % 2 == 1))
    rounded = quot + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(num < 0, -rounded).otherwise(rounded)
    step = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    value = signed.cast(T.DecimalType(20, 0)) * step
    target = result_type or T.DecimalType(18, scale)
    return F.when(den_in > 0, value.cast(target))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
