"""Reports on a small made-up star whose results are worked out by hand.

The rows are built for the edge cases: namesakes, a product sold only with
null totals, a never-sold product, an orphan product key, an order key equal
to a date key, a leap day, ties for a year's lead, a gap year and a price
bound hit exactly.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from salesmart.plans import analytics as A
from salesmart.plans import lookups as L
from salesmart.plans import reports as R
from salesmart.sources import star_from_frames
from salesmart.sources.calendar import calendar_between

ARRIVED = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)

PRODUCTS = [(1, "Tourer", "Road Bikes", D("500.00")), (2, "Sprinter", "Road Bikes", D("100.00")),
            (3, "Mini", "Locks", D("25.00")), (4, "Mini", "Pumps", D("20.00")),
            (5, "Floor", "Pumps", D("100.01")), (6, "Sample", None, None)]
CUSTOMERS = [(1, "Ada", "Vos", "Amsterdam", "Netherlands"), (2, "Ada", "Vos", "Toronto", "Canada"),
             (3, "Bo", "Lin", "Toronto", "Canada"), (4, "Cy", "Roe", None, None)]
LINES = [(1, 20210104, 1, 1, 2, D("1000.00")), (2, 20210306, 1, 1, 3, D("1400.00")),
         (3, 20220103, 1, 1, 2, D("600.00")), (3, 20220103, 2, 1, 6, D("600.00")),
         (4, 20241202, 3, 1, 11, D("275.00")), (5, 20241207, 4, 2, 10, D("200.00")),
         (6, 20240229, 6, 3, 1, None), (7, 20240301, 6, 3, 1, None),
         (8, 20241209, 3, 3, 1, D("25.01")), (20250101, 20230102, 99, 3, 4, D("40.00"))]


@pytest.fixture(scope="module")
def star(spark):
    fact = spark.createDataFrame(
        [(*r, ARRIVED) for r in LINES],
        "salesorderkey bigint, salesorderdatekey int, productkey bigint, customerkey bigint, quantity int, "
        "salestotal decimal(18,2), loadedat timestamp")
    product = spark.createDataFrame(PRODUCTS, "productkey bigint, productname string, category string, "
                                              "listprice decimal(18,2)")
    customer = spark.createDataFrame(CUSTOMERS, "customerkey bigint, firstname string, lastname string, "
                                                "city string, countryregion string")
    return star_from_frames(fact, product, customer, calendar_between(spark, "2021-01-01", "2025-12-31"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_lookups(star):
    assert [star.product.count(), star.customer.count()] == [6, 4]
    assert L.dates_in_year(star).count() == 365
    assert L.days_in_month(star).count() == 155
    assert rows(L.sales_row_count(star)) == [(10,)]
    assert set(rows(L.customer_countries(star))) == {("Netherlands",), ("Canada",), (None,)}
    assert sorted(r[0] for r in rows(L.products_above_price(star))) == [1, 5]
    assert [r[0] for r in rows(L.sales_above_quantity(star))] == [4]
    assert [r[0] for r in rows(L.customers_in_city(star))] == [1]
    assert sorted(r[0] for r in rows(L.products_in_categories(star))) == [3, 4, 5]


def test_basic_reports(star):
    assert set(rows(R.list_price_sales_by_product(star))) == {
        ("Tourer", D("3500.00")), ("Sprinter", D("600.00")), ("Mini", D("500.00")), ("Sample", None)}
    assert set(rows(R.order_count_by_customer(star))) == {("Ada", "Vos", 6), ("Bo", "Lin", 4)}
    assert rows(R.top_products(star, 4)) == [
        ("Sample", None), ("Tourer", D("3000.00")), ("Sprinter", D("600.00")), ("Mini", D("500.01"))]
    assert rows(R.avg_quantity_by_year(star)) == [(2025, 4.0)]
    assert sorted(rows(R.avg_quantity_by_year(star, by_order_date=True))) == [
        (2021, 2.5), (2022, 4.0), (2023, 4.0), (2024, 4.8)]
    assert rows(R.customers_above_spend(star)) == [("Ada", "Vos", D("4075.00"))]
    assert set(rows(R.sales_by_month(star))) == {
        (D("1000.00"), 1, 2021), (D("1400.00"), 3, 2021), (D("1200.00"), 1, 2022), (D("40.00"), 1, 2023),
        (None, 2, 2024), (None, 3, 2024), (D("500.01"), 12, 2024)}
    assert sorted(r[0] for r in rows(R.unsold_products(star))) == ["Floor", "Sample", "Sample"]
    assert [r[0] for r in rows(R.unsold_products(star, strict=True))] == ["Floor"]
    assert set(rows(R.order_count_by_weekday(star))) == {
        ("Monday", 6), ("Thursday", 1), ("Friday", 1), ("Saturday", 2)}
    assert rows(R.top_category_by_orders(star)) == [("Road Bikes", 3)]
    assert set(rows(R.customers_ordering_in_month(star))) == {("Ada", "Vos"), ("Bo", "Lin")}


def test_analytical_reports(star):
    growth = rows(A.product_monthly_growth(star))
    assert len(growth) == 9
    assert sorted(r for r in growth if r[0] == 1) == [
        (1, 2021, 1, D("1000.00"), None, None), (1, 2021, 3, D("1400.00"), D("1000.00"), D("400.00")),
        (1, 2022, 1, D("600.00"), D("1400.00"), D("-800.00"))]
    assert all(r[5] is None for r in rows(A.product_monthly_growth(star, adjacent=True)))
    assert rows(A.category_weekday_average(star)) == [
        ("Locks", "Monday", D("150.01")), ("Road Bikes", "Monday", D("733.33")),
        (None, "Friday", None), (None, "Thursday", None)]
    shares = {r[0]: r[4] for r in rows(A.product_category_contribution(star))}
    assert shares == {1: D("100.00"), 2: D("16.67"), 3: D("100.00"), 4: D("100.00"), 6: None}
    assert {r[0]: r[4] for r in rows(A.product_category_contribution(star, running=False))}[1] == D("83.33")
    assert rows(A.multi_year_customers(star)) == [(1, 3)]
    assert rows(A.weekend_stronger_products(star)) == [(1, D("1400.00"), D("800.00"))]
    assert rows(A.top_product_per_year(star)) == [
        (1, 2021, D("2400.00")), (1, 2022, D("600.00")), (2, 2022, D("600.00")), (99, 2023, D("40.00")),
        (3, 2024, D("300.01"))]
    assert rows(A.declining_customers(star)) == [(1, 2024, D("275.00"), D("1200.00"), D("-77.08"))]
    assert rows(A.declining_customers(star, adjacent=True)) == []
    assert rows(A.category_year_country_sales(star)) == [("Road Bikes", 2022, "Netherlands", D("1200.00"))]
    with_canada = set(rows(A.category_year_country_sales(star, country="Canada")))
    assert with_canada == {("Road Bikes", 2022, "Netherlands", D("1200.00")), ("Locks", 2024, "Canada", D("25.01")),
                           ("Pumps", 2024, "Canada", D("200.00")), (None, 2024, "Canada", None)}
    assert rows(A.category_year_country_sales(star, country="Canada", match_all=True)) == []


def test_month_pivot(star):
    pivot = {r[0]: r[1:] for r in rows(A.category_month_pivot(star))}
    zero = D("0.00")
    assert pivot["Locks"] == (zero,) * 11 + (D("300.01"),)
    assert pivot["Pumps"] == (zero,) * 11 + (D("200.00"),)
    assert pivot["Road Bikes"] == (D("2200.00"), zero, D("1400.00")) + (zero,) * 9
    assert list(pivot)[-1] is None


def _with_fact(star, spark, lines):
    fact = spark.createDataFrame(
        [(*r, ARRIVED) for r in lines],
        "salesorderkey bigint, salesorderdatekey int, productkey bigint, customerkey bigint, quantity int, "
        "salestotal decimal(18,2), loadedat timestamp")
    return star_from_frames(fact, star.product, star.customer, star.date)


def test_empty_fact(star, spark):
    empty = _with_fact(star, spark, [])
    assert rows(L.sales_row_count(empty)) == [(0,)]
    assert sorted(r[0] for r in rows(R.unsold_products(empty))) == sorted(p[1] for p in PRODUCTS)
    for report in (R.top_products, R.sales_by_month, A.product_monthly_growth, A.category_weekday_average,
                   A.top_product_per_year, A.declining_customers, A.category_month_pivot):
        assert rows(report(empty)) == []


def test_zero_divisors_give_null_percentages(star, spark):
    # Made-up lines: customer 1 totals 0.00 in 2022 and -5.00 in 2023; product 1, the first of
    # its category, totals 0.00, so its running category total is zero.
    lines = [(1, 20220110, 1, 1, 1, D("0.00")), (2, 20230110, 2, 1, 1, D("-5.00"))]
    changed = _with_fact(star, spark, lines)
    assert rows(A.declining_customers(changed)) == [(1, 2023, D("-5.00"), D("0.00"), None)]
    shares = {r[0]: r[4] for r in rows(A.product_category_contribution(changed))}
    assert shares[1] is None
    assert {r[0]: r[4] for r in rows(A.product_category_contribution(changed, running=False))}[1] == D("0.00")
