"""Column expressions for integer date keys written as yyyyMMdd.

The fact table stores its order date as an int such as 20240229. Reports read
year and month straight from the key's digits and must recognise keys that do
not name a real day (20230229, 20221301, 20240000, seven-digit keys). All checks
here are plain arithmetic, so they stay inside whole-stage code generation and
never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first, as the calendar table spells them.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Full English day names, Monday first (ISO day 1 to 7).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# The two day names that make up the weekend.
WEEKEND_DAYS = ("Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_year(key: Column | str) -> Column:
    """Year digits of a yyyyMMdd key (key div 10000)."""
    return F.floor(_col(key) / 10000).cast("int")


def key_month(key: Column | str) -> Column:
    """Month digits of a yyyyMMdd key ((key div 100) mod 100)."""
    return F.pmod(F.floor(_col(key) / 100), F.lit(100)).cast("int")


def key_day(key: Column | str) -> Column:
    """Day digits of a yyyyMMdd key (key mod 100)."""
    return F.pmod(_col(key), F.lit(100)).cast("int")


def days_in_month(year: Column, month: Column) -> Column:
    """Number of days in a Gregorian month; month must be 1 to 12."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def is_real_date_key(key: Column | str) -> Column:
    """True when a non-null key has eight digits naming a real calendar day.

    False for null keys; callers that keep null keys test for them separately.
    """
    k = _col(key)
    y, m, d = key_year(k), key_month(k), key_day(k)
    return (
        k.isNotNull()
        & (k >= 10000101)
        & (k <= 99991231)
        & (m >= 1)
        & (m <= 12)
        & (d >= 1)
        & (d <= days_in_month(y, m))
    )


def decodable_or_null(key: Column | str) -> Column:
    """Row filter used by the key-decoding reports: null keys stay, broken keys go."""
    k = _col(key)
    return k.isNull() | is_real_date_key(k)


def key_to_date(key: Column | str) -> Column:
    """The DateType value of a real key, null for null or broken keys."""
    k = _col(key)
    return F.when(is_real_date_key(k), F.make_date(key_year(k), key_month(k), key_day(k)))


def date_to_key(date: Column | str) -> Column:
    """yyyyMMdd int of a date."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def english_month_name(date: Column | str) -> Column:
    """Full English month name such as January (Spark's monthname gives Jan)."""
    return F.date_format(_col(date), "MMMM")


def english_weekday_name(date: Column | str) -> Column:
    """Full English day name such as Monday (Spark's dayname gives Mon)."""
    return F.date_format(_col(date), "EEEE")


def is_weekend(weekdayname: Column | str) -> Column:
    return _col(weekdayname).isin(*WEEKEND_DAYS)
