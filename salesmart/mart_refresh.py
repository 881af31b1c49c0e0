"""Bring the stored mart tables up to date with newly arrived fact lines.

A late line changes only some groups of a mart table: the months of its product, the means or
running totals of its product's category, or the years of its customer. The refresh finds the groups
that new lines touch, computes these anew from the whole fact, and keeps all other stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.mart import DEFAULT_NAMESPACE, MartTables
from salesmart.operators.lineage import materialised
from salesmart.sinks.tables import StoredTable, read_stored, replace_rows
from salesmart.sources.star import Star, require_arrival


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))


def only(rows: DataFrame, groups: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose values in the columns of ``groups`` occur there (or don't, with left_anti); nulls are equal."""
    return rows.alias("a").join(groups.alias("b"), _same("a", "b", groups.columns), how)


def _touched_by_fact(column: str) -> Callable[[Star, DataFrame], tuple[Star, DataFrame]]:
    def touched(star: Star, new: DataFrame) -> tuple[Star, DataFrame]:
        groups = materialised(new.select(column).distinct())
        return replace(star, fact=only(star.fact, groups)), groups
    return touched


def _touched_categories(star: Star, new: DataFrame) -> tuple[Star, DataFrame]:
    """The categories of the products in new lines, and the star with only their products."""
    groups = materialised(star.product.join(new.select("productkey").distinct(), "productkey", "left_semi").select("category").distinct())
    return replace(star, product=only(star.product, groups)), groups


#: For each table of the mart, in the order of its plan: the key and what finds the groups that new lines touch.
REFRESHED = (
    (("productkey", "sales_year", "sales_month"), _touched_by_fact("productkey")),
    (("category", "weekdayname"), _touched_categories),
    (("productkey", "category"), _touched_categories),
    (("customerkey",), _touched_by_fact("customerkey")),
)


def refresh_table(part: Star, groups: DataFrame, table: StoredTable, rows_of: Callable[[Star], DataFrame],
                  key: Sequence[str]) -> tuple[int, int, int]:
    """Refresh the ``groups`` of one stored table from ``part``, the star with all their lines; returns its rows after that, rows added and rows changed."""
    spark = part.fact.sparkSession
    old = read_stored(spark, table)
    fresh = materialised(rows_of(part).select(old.columns))
    values = [c for c in old.columns if c not in key]
    compared = fresh.alias("new").join(only(old, groups).withColumn("_held", F.lit(True)).alias("old"), _same("new", "old", key), "left")
    differs = F.lit(False) if not values else ~_same("new", "old", values)
    added, changed = compared.agg(
        F.count_if(F.col("old._held").isNull()), F.count_if(F.col("old._held").isNotNull() & differs)).first()
    if added or changed:
        replace_rows(only(old, groups, "left_anti").unionByName(fresh), table)
    return read_stored(spark, table).count(), added, changed


def refresh_sales_mart(spark: SparkSession, star: Star, root: str, since: dt.datetime,
                       namespace: str = DEFAULT_NAMESPACE, tables: MartTables = MartTables()) -> DataFrame:
    """Refresh the four stored mart tables for the fact lines that arrived at or after ``since`` (with a time zone).

    Afterwards each table holds what a new build from ``star`` would store, provided that the
    dimensions have not changed. Each table is replaced in one commit, so readers see its old or its new rows;
    a refresh that stopped can be run again with the same ``since``, and one without new lines writes nothing.
    Columns: table_name, row_count, rows_added, rows_changed.
    """
    # Read once for their keys, which are all that the touched groups depend on.
    new = materialised(require_arrival(star.fact).where(F.col("loadedat") >= F.lit(since)).select("productkey", "customerkey"))
    parts = {touched: touched(star, new) for touched in dict.fromkeys(touched for _, touched in REFRESHED)}
    summary = []
    for (name, rows_of), (key, touched) in zip(tables.plan(), REFRESHED):
        summary.append((name, *refresh_table(*parts[touched], StoredTable(root, namespace, name), rows_of, key)))
    return spark.createDataFrame(summary, "table_name string, row_count bigint, rows_added bigint, rows_changed bigint")
