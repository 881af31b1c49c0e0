"""The three star joins, written so that skew in the fact never meets a shuffle.

Reports that group by a dimension attribute first aggregate the fact by the
dimension's key. Spark's partial aggregation folds each key map-side, so a
product that holds a tenth of all lines reaches the shuffle as one row per map
task; the join to the dimension then runs on one row per key instead of on
every line. Joins are plain equi-joins: Spark broadcasts a side only when its
size estimate (or, with adaptive execution, its measured size) is under the
broadcast threshold, and uses a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_calendar(df: DataFrame, date: DataFrame, columns: Sequence[str],
                  key: str = "salesorderdatekey", date_key: str = "datekey") -> DataFrame:
    """Inner-join ``df`` to the calendar on ``df[key] = date.datekey`` and add ``columns``.

    Null and unmatched keys drop out, as in the SQL inner join.
    """
    cal = date.select(F.col(date_key).alias("_cal_key"), *columns)
    return df.join(cal, df[key] == cal["_cal_key"], "inner").drop("_cal_key")


def join_on_key(df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
                how: str = "inner") -> DataFrame:
    """Join ``df`` to ``dim`` on equal ``key`` and add ``columns`` from ``dim``.

    A key repeated in ``dim`` repeats the ``df`` row once per dimension row, as
    SQL does; null keys never match.
    """
    d = dim.select(F.col(key).alias("_dim_key"), *columns)
    joined = df.join(d, df[key] == d["_dim_key"], how)
    return joined.drop("_dim_key")


def eq_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition treating nulls as equal, for grouped keys where null is a group."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond
