"""Generate the calendar dimension from a date range and the order dates of the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import (
    date_to_key,
    english_month_name,
    english_weekday_name,
    is_real_date_key,
    key_to_date,
)

KEY = "salesorderdatekey"


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar_days(days: DataFrame, column: str = "day") -> DataFrame:
    """The calendar columns of a DataFrame holding one date per row in ``column``."""
    d = F.col(column)
    return days.select(
        date_to_key(d).alias("datekey"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        english_month_name(d).alias("monthname"),
        english_weekday_name(d).alias("weekdayname"),
        F.dayofmonth(d).alias("dayofmonth"))


def generate_calendar(fact: DataFrame, first_day: dt.date | str = dt.date(2019, 1, 1),
                      last_day: dt.date | str = dt.date(2025, 12, 31)) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day``, widened to every real order date.

    The bounds come from one aggregate over the fact's date keys (null and
    impossible keys are ignored); the days are then generated by Spark from that
    single row, so nothing passes through the driver. The number of days is at
    most the span of yyyyMMdd keys, a few million at the very most.
    """
    first, last = F.lit(_as_date(first_day)), F.lit(_as_date(last_day))
    bounds = (fact.where(is_real_date_key(KEY))
              .agg(F.min(key_to_date(KEY)).alias("_lo"), F.max(key_to_date(KEY)).alias("_hi"))
              .select(F.least(first, F.coalesce("_lo", first)).alias("_lo"),
                      F.greatest(last, F.coalesce("_hi", last)).alias("_hi")))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return calendar_days(days)


def calendar_between(spark, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """One calendar row per day from ``first_day`` to ``last_day`` inclusive."""
    lo, hi = _as_date(first_day), _as_date(last_day)
    epoch = dt.date(1970, 1, 1)
    days = spark.range((lo - epoch).days, (hi - epoch).days + 1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day"))
    return calendar_days(days)


def _calendar_sql(first_day: str = "2019-01-01", last_day: str = "2025-12-31") -> str:
    from salesmart.plans import sqltext as sq
    k = KEY
    decoded = (f"CASE WHEN {sq.valid_key(k)} THEN make_date({sq.key_year(k)}, {sq.key_month(k)}, "
               f"CAST({k} % 100 AS INTEGER)) END")
    return f"""
WITH b AS (
    SELECT LEAST(DATE '{first_day}', COALESCE(MIN(d), DATE '{first_day}')) AS lo,
           GREATEST(DATE '{last_day}', COALESCE(MAX(d), DATE '{last_day}')) AS hi
    FROM (SELECT {decoded} AS d FROM factsalesorder)),
s AS (SELECT CAST(t.day AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(day))
SELECT CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS datekey,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       strftime(day, '%B') AS monthname, strftime(day, '%A') AS weekdayname,
       CAST(day(day) AS INTEGER) AS dayofmonth
FROM s
"""


# The generated calendar in SQL over the fact table, for checking.
GENERATE_CALENDAR_SQL = _calendar_sql()
