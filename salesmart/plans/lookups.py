"""Lookups over single star tables: catalogues, filters and counts.

Each report returns rows exactly as delivered: no trimming, case change or
de-duplication unless the report says so, and extra columns pass through.
Text comparisons are exact (case, spaces and Unicode form matter). Filters are
plain column predicates, so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.star import Star


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def product_catalog(star: Star) -> DataFrame:
    """Every product row's name and category, duplicates kept."""
    return star.product.select("productname", "category")


PRODUCT_CATALOG_SQL = "SELECT productname, category FROM dimproduct"


def customer_names(star: Star) -> DataFrame:
    """Every customer row's first and last name, duplicates and namesakes kept."""
    return star.customer.select("firstname", "lastname")


CUSTOMER_NAMES_SQL = "SELECT firstname, lastname FROM dimcustomer"


def dates_in_year(star: Star, year: int = 2025) -> DataFrame:
    """Calendar rows of one year, all columns."""
    return star.date.where(F.col("year") == int(year))


def dates_in_year_sql(year: int = 2025) -> str:
    return f"SELECT * FROM dimdate WHERE year = {int(year)}"


DATES_IN_YEAR_SQL = dates_in_year_sql()


def sales_row_count(star: Star) -> DataFrame:
    """Number of fact rows; one row holding 0 when the fact is empty."""
    return star.fact.agg(F.count(F.lit(1)).alias("count"))


SALES_ROW_COUNT_SQL = "SELECT COUNT(*) AS count FROM factsalesorder"


def customer_countries(star: Star) -> DataFrame:
    """Distinct countries of the customer table, compared exactly; null once."""
    return star.customer.select("countryregion").distinct()


CUSTOMER_COUNTRIES_SQL = "SELECT DISTINCT countryregion FROM dimcustomer"


def products_above_price(star: Star, price: Decimal | int | str = 100) -> DataFrame:
    """Product rows whose list price is strictly above ``price``."""
    return star.product.where(F.col("listprice") > F.lit(Decimal(str(price))))


def products_above_price_sql(price: Decimal | int | str = 100) -> str:
    return f"SELECT * FROM dimproduct WHERE listprice > {Decimal(str(price))}"


PRODUCTS_ABOVE_PRICE_SQL = products_above_price_sql()


def sales_above_quantity(star: Star, quantity: int = 10) -> DataFrame:
    """Fact rows whose quantity is strictly above ``quantity``."""
    return star.fact.where(F.col("quantity") > int(quantity))


def sales_above_quantity_sql(quantity: int = 10) -> str:
    return f"SELECT * FROM factsalesorder WHERE quantity > {int(quantity)}"


SALES_ABOVE_QUANTITY_SQL = sales_above_quantity_sql()


def customers_in_city(star: Star, city: str = "Amsterdam") -> DataFrame:
    """Customer rows whose city equals ``city`` exactly."""
    return star.customer.where(F.col("city") == city)


def customers_in_city_sql(city: str = "Amsterdam") -> str:
    return f"SELECT * FROM dimcustomer WHERE city = {_sql_text(city)}"


CUSTOMERS_IN_CITY_SQL = customers_in_city_sql()


def days_in_month(star: Star, month: str = "January") -> DataFrame:
    """Day name and day number of every calendar day of a named month, all years."""
    return star.date.where(F.col("monthname") == month).select("weekdayname", "dayofmonth")


def days_in_month_sql(month: str = "January") -> str:
    return f"SELECT weekdayname, dayofmonth FROM dimdate WHERE monthname = {_sql_text(month)}"


DAYS_IN_MONTH_SQL = days_in_month_sql()


def products_in_categories(star: Star, categories: Sequence[str] = ("Locks", "Pumps")) -> DataFrame:
    """Product rows whose category is exactly one of ``categories``."""
    return star.product.where(F.col("category").isin(*categories))


def products_in_categories_sql(categories: Sequence[str] = ("Locks", "Pumps")) -> str:
    return f"SELECT * FROM dimproduct WHERE category IN ({', '.join(_sql_text(c) for c in categories)})"


PRODUCTS_IN_CATEGORIES_SQL = products_in_categories_sql()
