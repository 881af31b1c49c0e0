"""Star loading with declared schemas, the generated calendar and the star built from order tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.sources import FACT, StarSchemaError, load_star, star_row_counts
from salesmart.sources.calendar import generate_calendar
from salesmart.sources.order_tables import read_order_tables, star_from_order_tables
from salesmart.sources.star import conform, read_table


def test_row_counts_keep_every_row(spark, data_dir):
    star = load_star(spark, f"{data_dir}/odd")
    got = dict(star_row_counts(star).collect())
    for table in got:
        assert got[table] == spark.read.parquet(f"{data_dir}/odd/{table}.parquet").count()


def test_extra_columns_pass_and_integers_widen(spark, data_dir):
    fact = read_table(spark, FACT, f"{data_dir}/sf0.001")
    wider = fact.withColumn("quantity", F.col("quantity").cast("smallint")).withColumn("note", F.lit("x"))
    out = conform(wider, FACT)
    assert out.schema["quantity"].dataType.simpleString() == "int"
    assert out.columns[-1] == "note"


def test_missing_or_mistyped_columns_are_named(spark, data_dir):
    fact = read_table(spark, FACT, f"{data_dir}/sf0.001")
    with pytest.raises(StarSchemaError, match="quantity"):
        conform(fact.drop("quantity"), FACT)
    with pytest.raises(StarSchemaError, match="salestotal"):
        conform(fact.withColumn("salestotal", F.col("salestotal").cast("string")), FACT)
    with pytest.raises(StarSchemaError, match="salestotal"):
        conform(fact.withColumn("salestotal", F.col("salestotal").cast("double")), FACT)


def _days(first: dt.date, last: dt.date):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def test_calendar_covers_range_and_order_dates(spark):
    # Made-up order keys: one before the range, one after, a leap day, a broken key and a null.
    fact = spark.createDataFrame([(20180305,), (20260110,), (20240229,), (20230229,), (None,)],
                                 "salesorderdatekey int")
    rows = generate_calendar(fact, "2019-01-01", "2025-12-31").collect()
    days = _days(dt.date(2018, 3, 5), dt.date(2026, 1, 10))
    assert len(rows) == len(days)
    expected = {d.year * 10000 + d.month * 100 + d.day:
                (d.year, d.month, d.strftime("%B"), d.strftime("%A"), d.day) for d in days}
    assert {r["datekey"]: tuple(r)[1:] for r in rows} == expected


def test_calendar_keeps_the_default_range_without_orders(spark):
    fact = spark.createDataFrame([(None,)], "salesorderdatekey int")
    assert generate_calendar(fact).count() == 2557


def test_star_from_order_tables(spark, data_dir):
    tables = read_order_tables(spark, f"{data_dir}/sf0.001")
    star = star_from_order_tables(spark, tables)
    lines, orders = tables["lineitem"], tables["orders"]
    assert star.fact.count() == lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"]).count()
    assert star.date.count() == 2557
    sample = star.customer.first()
    assert sample["firstname"] == "Customer" and sample["lastname"].isdigit()
    keys = star.fact.select("salesorderdatekey").distinct().join(
        star.date, F.col("salesorderdatekey") == F.col("datekey"), "left_anti")
    assert keys.count() == 0
