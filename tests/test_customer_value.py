"""Recommendations, lifetime value, survival, residence and buyer overlap on small rows with directly computed results."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from oracle import duckdb_rows
from salesmart.plans import approximate, residence
from salesmart.sources.star import CUSTOMER_SCHEMA, DATE_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, load_star, star_from_frames

ARRIVAL = dt.datetime(2025, 1, 1)


def make_star(spark, lines, products=()):
    """A star from (order, datekey, product, customer, total) lines and (product, category) rows."""
    fact = [(o, day, p, c, 1, None if total is None else Decimal(total), ARRIVAL) for o, day, p, c, total in lines]
    return star_from_frames(
        spark.createDataFrame(fact, FACT_SCHEMA), spark.createDataFrame([(p, f"product {p}", g, None) for p, g in products], PRODUCT_SCHEMA),
        spark.createDataFrame([], CUSTOMER_SCHEMA), spark.createDataFrame([], DATE_SCHEMA))


def test_country_at_each_order(spark):
    day = dt.date
    deliveries = spark.createDataFrame(
        [(1, day(2020, 1, 1), "A", "B", "x", " France "), (1, day(2020, 1, 1), "A", "B", "x", " France "), (1, day(2021, 1, 1), "A", "B", "x", None),
         (1, day(2022, 1, 1), "A", "B", "x", "Spain"), (1, day(2022, 2, 1), "A", "B", "x", "Italy"), (1, day(2022, 2, 1), "A", "B", "y", "Italy")],
        "customerkey bigint, deliverydate date, firstname string, lastname string, city string, countryregion string")
    lines = [(1, 20191231, 1, 1, "1.00"), (2, 20200101, 1, 1, "2.00"), (3, 20210105, 1, 1, "3.00"), (4, 20220301, 1, 1, None),
             (5, 20220301, 1, None, "5.00"), (6, 20229999, 1, 1, "6.00"), (2, 20200101, 1, 1, "2.00")]
    rows = residence.sales_by_country_at_order(make_star(spark, lines), deliveries).collect()
    assert {(r.order_year, r.countryregion, r.line_count, float(r.sales_total)) for r in rows} == {
        (2019, None, 1, 1.0), (2020, "France", 2, 4.0), (2021, None, 1, 3.0), (2022, "Spain", 1, 0.0), (2022, None, 1, 5.0)}


def test_buyer_overlap_is_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in approximate.category_buyer_overlap(load_star(spark, folder)).collect()}
    names, exact = duckdb_rows(folder, approximate.CATEGORY_BUYER_OVERLAP_EXACT_SQL)
    assert len(rows) == len(exact)
    for *key, a, b, both in exact:
        got = rows[tuple(key)]
        assert abs(got[0] - a) <= 0.05 * a and abs(got[1] - b) <= 0.05 * b
        assert abs(got[2] - both) <= 0.05 * (a + b - both)


def test_small_buyer_sets_are_exact(spark):
    lines = [(1, 20240101, 1, c, "1.00") for c in range(40)] + [(1, 20240101, 2, c, "1.00") for c in range(30, 60)] + [(1, 20230101, 1, 1, None)]
    star = make_star(spark, lines, [(1, " Pumps"), (1, "pumps"), (2, "Locks "), (2, None), (3, "Bells")])
    assert [tuple(r) for r in approximate.category_buyer_overlap(star).collect()] == [(2024, "locks", "pumps", 30.0, 40.0, 10.0)]
