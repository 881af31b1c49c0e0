"""Physical plans: filters reach the scan, no cartesian products or row-at-a-time Python, few shuffles."""

from __future__ import annotations

import pytest
from salesmart.plans import analytics, customers, lookups, reports
from salesmart.sources import load_star


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return load_star(spark, f"{data_dir}/sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(star):
    assert "GreaterThan(listprice,100" in plan(lookups.products_above_price(star))
    assert "In(category" in plan(lookups.products_in_categories(star))
    assert "GreaterThan(quantity,10)" in plan(lookups.sales_above_quantity(star))


def test_scan_reads_only_needed_columns(star):
    text = plan(reports.top_products(star))
    fact_scans = [line for line in text.splitlines() if "factsalesorder" in line and "ReadSchema" in line]
    assert fact_scans and all("loadedat" not in line and "quantity" not in line for line in fact_scans)


def test_pivot_shuffles_the_fact_once(star):
    text = plan(analytics.category_month_pivot(star))
    # One exchange for the aggregation, plus at most the product join and the final sort.
    assert text.count("Exchange hashpartitioning") <= 2


def test_top_product_reads_the_fact_once(star):
    df = analytics.top_product_per_year(star)
    df.collect()  # adaptive execution shows exchange reuse in the final plan only
    text = plan(df).split("== Initial Plan ==")[0]
    scans = [line for line in text.splitlines() if "Scan parquet" in line and "factsalesorder" in line]
    reused = text.count("ReusedExchange")
    assert len(scans) - reused <= 1
