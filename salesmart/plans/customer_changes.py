"""Apply delivered customer rows to a customer table: an upsert and a dated history.

A delivery (batch) may hold exact copies, which count once, and keys whose
rows still differ, which are conflicts: the delivery does not say which row is
right, so those rows are set aside for review and the table keeps what it had
for that key. All steps are joins and grouping on customerkey.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ATTRIBUTES = ("firstname", "lastname", "city", "countryregion")
COLUMNS = ("customerkey", *ATTRIBUTES)


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, one per key; conflicting rows) of a delivered batch."""
    rows = batch.select(*COLUMNS).distinct()
    conflicts = rows.groupBy("customerkey").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    keys = conflicts.select("customerkey")
    return rows.join(keys, "customerkey", "left_anti"), rows.join(keys, "customerkey", "left_semi")


def merge_customers(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(target after the upsert, quarantined batch rows).

    Every clean batch key replaces its target row or is inserted; target rows of
    conflicting or absent keys stay as they are. Merging the same batch again
    gives the same table.
    """
    clean, quarantine = split_batch(batch)
    kept = target.select(*COLUMNS).join(clean.select("customerkey"), "customerkey", "left_anti")
    return kept.unionByName(clean), quarantine


HISTORY_COLUMNS = (*COLUMNS, "valid_from", "valid_to", "is_current")


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "customerkey bigint, firstname string, lastname string, city string, countryregion string, "
            "valid_from date, valid_to date, is_current boolean")


def apply_history(history: DataFrame, batch: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """(history after the delivery of ``as_of``, quarantined batch rows).

    A clean batch row whose key has no current version opens one from
    ``as_of``; one that differs from the current version (nulls compared as
    equal) closes it at ``as_of`` and opens a new one; an unchanged row does
    nothing. Closed versions are never touched. valid_to is null and
    is_current true on open versions.
    """
    clean, quarantine = split_batch(batch)
    day = F.lit(as_of)
    current = history.where(F.col("is_current"))
    closed = history.where(~F.col("is_current"))
    incoming = clean.select(*[F.col(c).alias(f"_b_{c}") for c in COLUMNS])
    joined = current.join(incoming, current["customerkey"] == incoming["_b_customerkey"], "full_outer")
    same = F.lit(True)
    for c in ATTRIBUTES:
        same = same & current[c].eqNullSafe(incoming[f"_b_{c}"])
    has_current = current["customerkey"].isNotNull()
    delivered = incoming["_b_customerkey"].isNotNull()
    changed = delivered & has_current & ~same
    # Current versions: kept open unless the batch changes them, then closed at as_of.
    old = joined.where(has_current).select(
        *[current[c] for c in COLUMNS], current["valid_from"],
        F.when(changed, day).otherwise(current["valid_to"]).alias("valid_to"),
        (~changed).alias("is_current"))
    # New versions: for changed keys and for keys without a current version.
    new = joined.where(changed | (delivered & ~has_current)).select(
        *[incoming[f"_b_{c}"].alias(c) for c in COLUMNS], day.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed.select(*HISTORY_COLUMNS).unionByName(old).unionByName(new), quarantine


def history_of_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history, conflicting rows) of many dated deliveries at once.

    ``deliveries`` has the customer columns and deliverydate. Gives what applying them
    one by one with :func:`apply_history` would: exact copies count once, rows of
    one customer and day that differ are set aside, a row equal to the customer's
    version before it changes nothing, any other closes that version and opens one.
    """
    rows = deliveries.select(*COLUMNS, "deliverydate").distinct()
    day = Window.partitionBy("customerkey", "deliverydate")
    rows = rows.withColumn("_same_day", F.count(F.lit(1)).over(day))
    conflicts = rows.where("_same_day > 1").drop("_same_day")
    by_day = Window.partitionBy("customerkey").orderBy("deliverydate")
    value = F.struct(*ATTRIBUTES)
    opened = (rows.where("_same_day = 1").withColumn("_before", F.lag(value).over(by_day))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(value)))
    until = F.lead("deliverydate").over(by_day)
    history = opened.select(*COLUMNS, F.col("deliverydate").alias("valid_from"), until.alias("valid_to"))
    return history.withColumn("is_current", F.col("valid_to").isNull()), conflicts


def merge_into_table(spark, path: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the versioned customer table at ``path`` in one commit.

    The merged table becomes the next version of ``path``; the conflicting rows
    become the next version of ``path``/_quarantine. Returns the table's rows.
    """
    from salesmart.sinks import versions

    target = versions.read_current(spark, path)
    if target is None:
        target = empty_history(spark).select(*COLUMNS)
    merged, quarantine = merge_customers(target, batch)
    versions.commit_version(quarantine, f"{path.rstrip('/')}/_quarantine")
    versions.commit_version(merged, path)
    return versions.read_current(spark, path)


def record_delivery(spark, path: str, batch: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply a delivery of ``as_of`` to the versioned history table at ``path`` in one commit."""
    from salesmart.sinks import versions

    history = versions.read_current(spark, path)
    if history is None:
        history = empty_history(spark)
    updated, quarantine = apply_history(history, batch, as_of)
    versions.commit_version(quarantine, f"{path.rstrip('/')}/_quarantine")
    versions.commit_version(updated, path)
    return versions.read_current(spark, path)


# The merge of dimcustomer into customermaster in SQL.
MERGE_CUSTOMER_CHANGES_SQL = """
WITH b AS (SELECT DISTINCT customerkey, firstname, lastname, city, countryregion FROM dimcustomer),
clean AS (SELECT * FROM b WHERE customerkey IN (SELECT customerkey FROM b GROUP BY customerkey HAVING COUNT(*) = 1))
SELECT * FROM clean
UNION ALL
SELECT customerkey, firstname, lastname, city, countryregion FROM customermaster
WHERE customerkey NOT IN (SELECT customerkey FROM clean)
"""
