"""Exact decimal arithmetic for rounded means and percentages.

Spark's decimal division keeps six fractional digits and rounds half up before
a later ``round(x, 2)`` sees the value, so the obvious ``round(avg(x), 2)`` can be
a cent out (a mean of 100.00 over 20,001 lines comes out as 0.01 rather than
0.00). The helpers below round the exact quotient instead, using integer
arithmetic on the unscaled values:

    cents = sign * floor((2 * 100 * factor * |N| + |D|) / (2 * |D|))

where N and D are numerator and denominator in hundredths. The floor is taken
as ``(a - a % b) / b``, a division that is exact, so no intermediate rounding
happens at any magnitude a decimal(38, 0) can hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _hundredths(c: Column) -> Column:
    return (c * 100).cast(_WIDE)


def rounded_quotient(
    numerator: Column,
    denominator: Column,
    factor: int = 1,
    result_type: str = "decimal(38,2)",
) -> Column:
    """round(numerator * factor / denominator, 2), half away from zero, exactly.

    Null when either side is null or the denominator is zero, so one bad group
    cannot abort a large job. ``numerator`` and ``denominator`` may be decimals
    with at most two fractional digits or integers (counts).
    """
    n = _hundredths(numerator)
    d = _hundredths(denominator)
    a = F.abs(n) * F.lit(200 * factor).cast(_WIDE) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(_WIDE)
    floor_div = ((a - a % b) / b).cast(_WIDE)
    negative = (n < 0) != (d < 0)
    cents = F.when(negative & (n != 0), -floor_div).otherwise(floor_div)
    return F.when(d != 0, (cents / 100).cast(result_type))


def rounded_mean(total: Column, count: Column, result_type: str = "decimal(22,2)") -> Column:
    """Mean of a money column from its sum and non-null count, rounded to cents."""
    return rounded_quotient(total, count, 1, result_type)


def rounded_percentage(part: Column, whole: Column, result_type: str = "decimal(38,2)") -> Column:
    """part * 100 / whole rounded to two places; null on a zero or null whole."""
    return rounded_quotient(part, whole, 100, result_type)


def null_safe_sum(total: Column, non_null_count: Column) -> Column:
    """A pre-summed total that is null when no non-null value took part."""
    return F.when(non_null_count > 0, total)
