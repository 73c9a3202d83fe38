"""Numeric helpers: session lengths and exactly rounded ratios.

Reported ratios are rounded half away from zero. Rounding a binary double can
land on the wrong side of a tie (0.125 is exact, 0.665 is not), so rounded
ratios are computed as Spark decimals, whose division keeps at least twelve
fractional digits here, and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Length from ``start`` to ``end`` in minutes, to the microsecond."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def rounded_ratio(num: Column, den: Column, digits: int, num_scale: int = 0,
                  den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, as a double.

    ``num_scale`` and ``den_scale`` are the decimal places the inputs carry
    (2 for money, 0 for counts). Null when either side is null or ``den`` is 0.
    """
    n = num.cast(DecimalType(26, num_scale))
    d = den.cast(DecimalType(24, den_scale))
    return F.round(F.try_divide(n, d), digits).cast("double")


def rounded_percent(num: Column, den: Column, digits: int = 2, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; both sides carry ``scale`` places."""
    hundred = num.cast(DecimalType(24, scale)) * F.lit(100).cast(DecimalType(3, 0))
    return rounded_ratio(hundred, den, digits, num_scale=scale, den_scale=scale)


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
