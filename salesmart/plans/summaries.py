"""Summary reports: per-order and per-product totals, running and yearly sales, the
country breakdown and the category rollup.

Reports that join a dimension first reduce the fact to one row per join key
and day (map-side partial aggregation does most of that before the shuffle),
so the join and the final grouping move a fraction of the fact. A dimension
key delivered twice still repeats its fact rows, as the plain join would:
counts and sums of the pre-aggregated rows multiply in the same way.

Each ``*_SQL`` constant states the same result as one DuckDB statement over the
star tables; the tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numeric import rounded_percentage
from salesmart.functions.text import strip_space
from salesmart.operators.joins import join_calendar, join_on_key
from salesmart.operators.tasks import task_count
from salesmart.plans import sqltext as sq
from salesmart.sources.star import Star

KEY = "salesorderdatekey"
ZERO = Decimal("0.00")


# --- one row per order -------------------------------------------------------------------------

def order_summary(star: Star) -> DataFrame:
    """One row per sales order: lines, distinct products, units, amount, customers and date range.

    Every fact row counts, repeats included; date keys are reported as they
    are, real dates or not. The lines are shuffled once, by order. The products
    and customers of an order are few and are held as sets; a distinct count
    would copy every line twice.
    """
    lines = star.fact.select("salesorderkey", "productkey", "customerkey", "quantity", "salestotal", KEY)
    return (lines.repartition(task_count(star.fact), "salesorderkey").groupBy("salesorderkey").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.size(F.collect_set("productkey")).cast("bigint").alias("distinct_products"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("salestotal").cast("decimal(28,2)").alias("order_total"),
        F.size(F.collect_set("customerkey")).cast("bigint").alias("customer_count"),
        F.min(KEY).alias("first_datekey"),
        F.max(KEY).alias("last_datekey")))


ORDER_SUMMARY_SQL = f"""
SELECT salesorderkey, COUNT(*) AS line_count, COUNT(DISTINCT productkey) AS distinct_products,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, SUM(salestotal) AS order_total,
       COUNT(DISTINCT customerkey) AS customer_count, MIN({KEY}) AS first_datekey, MAX({KEY}) AS last_datekey
FROM factsalesorder GROUP BY salesorderkey
"""


# --- one row per product key -------------------------------------------------------------------

def product_totals_by_key(star: Star) -> DataFrame:
    """Lines, orders, units, sales and return lines per product key, unknown keys included.

    One product carries a large share of the lines. Counts and sums combine
    map-side before the shuffle, and the distinct order count first groups on
    (product, order), so the hot product is split across tasks rather than
    landing whole in one.
    """
    return (star.fact.groupBy("productkey").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("salesorderkey").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("salestotal").cast("decimal(28,2)").alias("sales_total"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("return_lines")))


PRODUCT_TOTALS_BY_KEY_SQL = """
SELECT productkey, COUNT(*) AS line_count, COUNT(DISTINCT salesorderkey) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units, SUM(salestotal) AS sales_total,
       COUNT(*) FILTER (WHERE quantity < 0) AS return_lines
FROM factsalesorder GROUP BY productkey
"""


# --- monthly sales with the year-to-date total -------------------------------------------------

def _by_day(fact: DataFrame, *keys: str) -> DataFrame:
    """Fact reduced to one row per (keys, date key): lines, sum and non-null count of salestotal."""
    return (fact.groupBy(*keys, KEY).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("salestotal").alias("_sales"),
        F.count("salestotal").alias("_n")))


def _sales(total: str = "_sales", n: str = "_n") -> F.Column:
    """Sum of pre-aggregated sums, null when no non-null salestotal took part."""
    return F.when(F.sum(n) > 0, F.sum(total)).cast("decimal(28,2)")


def running_monthly_sales(star: Star) -> DataFrame:
    """Sales and lines per calendar year and month, with the year-to-date running total.

    The fact joins the calendar (inner) after being reduced to one row per day;
    the running total is a window over each year's at most twelve months.
    """
    daily = join_calendar(_by_day(star.fact), star.date, ["year", "month"])
    monthly = (daily.groupBy("year", "month").agg(
        F.coalesce(_sales(), F.lit(ZERO)).cast("decimal(28,2)").alias("month_sales"),
        F.sum("_lines").cast("bigint").alias("line_count")))
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("year_to_date", F.sum("month_sales").over(ytd).cast("decimal(38,2)"))


RUNNING_MONTHLY_SALES_SQL = f"""
WITH m AS (
    SELECT d.year, d.month, COALESCE(SUM(f.salestotal), 0.00) AS month_sales, COUNT(*) AS line_count
    FROM factsalesorder f JOIN dimdate d ON f.{KEY} = d.datekey
    GROUP BY d.year, d.month)
SELECT year, month, month_sales, line_count,
       CAST(SUM(month_sales) OVER (PARTITION BY year ORDER BY month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS year_to_date
FROM m
"""


# --- country by month --------------------------------------------------------------------------

def sales_by_country_month(star: Star) -> DataFrame:
    """Lines, distinct customers and sales per trimmed customer country, year and month.

    The fact is reduced to one row per customer and month before it meets the
    customer table, which is reduced to one row per customer and country. Each
    customer then has one row in a country's month, so plain counts and sums
    are enough and no distinct values are held.
    """
    lines = join_calendar(star.fact.where(F.col("customerkey").isNotNull()).select("customerkey", "salestotal", KEY),
                          star.date, ["year", "month"])
    month = ["customerkey", "year", "month"]
    monthly = lines.repartition(task_count(star.fact), *month).groupBy(*month).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("salestotal").alias("_sales"), F.count("salestotal").alias("_n"))
    homes = (star.customer.groupBy("customerkey", strip_space(F.col("countryregion")).alias("countryregion"))
             .agg(F.count(F.lit(1)).alias("_copies")))
    copies = F.col("_copies").cast("decimal(10,0)")
    return (join_on_key(monthly, homes, "customerkey", ["countryregion", "_copies"])
            .groupBy("countryregion", "year", "month").agg(
                F.sum(F.col("_lines") * F.col("_copies")).cast("bigint").alias("line_count"),
                F.count(F.lit(1)).alias("customers"),
                F.when(F.sum("_n") > 0, F.sum(F.col("_sales") * copies)).cast("decimal(28,2)").alias("sales_total")))


_TRIM = r"'^\s+|\s+$'"

SALES_BY_COUNTRY_MONTH_SQL = f"""
SELECT regexp_replace(c.countryregion, {_TRIM}, '', 'g') AS countryregion, d.year, d.month,
       COUNT(*) AS line_count, COUNT(DISTINCT f.customerkey) AS customers, SUM(f.salestotal) AS sales_total
FROM factsalesorder f
JOIN dimcustomer c ON f.customerkey = c.customerkey
JOIN dimdate d ON f.{KEY} = d.datekey
GROUP BY 1, 2, 3
"""


# --- category and year rollup ------------------------------------------------------------------

def _category_year(star: Star, category: F.Column) -> DataFrame:
    """Lines, summed sales and non-null counts per category and calendar year."""
    per_product_day = _by_day(star.fact.where(F.col("productkey").isNotNull()), "productkey")
    joined = join_on_key(per_product_day, star.product, "productkey", [category.alias("category")])
    joined = join_calendar(joined, star.date, ["year"])
    return (joined.groupBy("category", "year").agg(
        F.sum("_lines").alias("_lines"), F.sum("_sales").alias("_sales"), F.sum("_n").alias("_n")))


def sales_rollup_category_year(star: Star) -> DataFrame:
    """Sales per category and year (level 2), per category (level 1) and in total (level 0).

    The rollup runs over the per-category-and-year totals, so its three-way
    expansion touches a few hundred rows, not the fact. A null category stays
    its own group; ``level`` tells it apart from a subtotal.
    """
    cy = _category_year(star, F.col("category"))
    rolled = cy.rollup("category", "year").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        _sales().alias("sales_total"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "category", "year", "line_count", "sales_total")


SALES_ROLLUP_CATEGORY_YEAR_SQL = f"""
SELECT CAST(2 - GROUPING(p.category) - GROUPING(d.year) AS INTEGER) AS level, p.category, d.year,
       COUNT(*) AS line_count, SUM(f.salestotal) AS sales_total
FROM factsalesorder f
JOIN dimproduct p ON f.productkey = p.productkey
JOIN dimdate d ON f.{KEY} = d.datekey
GROUP BY ROLLUP (p.category, d.year)
"""


# --- category year over year -------------------------------------------------------------------

def category_year_over_year(star: Star) -> DataFrame:
    """Yearly sales per category (trimmed, lower case) and the change from the previous calendar year.

    previous_total is the category's total for exactly year - 1, null when that
    year has no row; growth_pct is rounded half away from zero and null on a
    null or zero previous total.
    """
    cy = _category_year(star, F.lower(strip_space(F.col("category"))))
    yearly = cy.select("category", "year", F.when(F.col("_n") > 0, F.col("_sales")).cast("decimal(28,2)")
                       .alias("total_sales"))
    w = Window.partitionBy("category").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_sales").over(w))
    return (yearly.withColumn("previous_total", prev.cast("decimal(28,2)"))
            .withColumn("growth_pct", rounded_percentage(F.col("total_sales") - F.col("previous_total"),
                                                         F.col("previous_total"))))


CATEGORY_YEAR_OVER_YEAR_SQL = f"""
WITH y AS (
    SELECT lower(regexp_replace(p.category, {_TRIM}, '', 'g')) AS category, d.year, SUM(f.salestotal) AS total_sales
    FROM factsalesorder f
    JOIN dimproduct p ON f.productkey = p.productkey
    JOIN dimdate d ON f.{KEY} = d.datekey
    GROUP BY 1, 2)
SELECT a.category, a.year, a.total_sales, b.total_sales AS previous_total,
       {sq.rounded_quotient("a.total_sales - b.total_sales", "b.total_sales", 100)} AS growth_pct
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
"""


# --- returns per category ----------------------------------------------------------------------

def return_rate_by_category(star: Star) -> DataFrame:
    """Lines, return lines (quantity below zero), returned units and amount, and the return rate
    per product category (exact text; null is one group).

    The fact is reduced to one row per product before the product join, so the
    join moves one row per product rather than every line.
    """
    returned = F.col("quantity") < 0
    per_product = (star.fact.where(F.col("productkey").isNotNull()).groupBy("productkey").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(returned, 1)).alias("_returns"),
        F.sum(F.when(returned, -F.col("quantity"))).alias("_units"),
        F.sum(F.when(returned, -F.col("salestotal"))).alias("_amount")))
    joined = join_on_key(per_product, star.product, "productkey", ["category"])
    return (joined.groupBy("category").agg(
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_returns").cast("bigint").alias("return_lines"),
        F.sum("_units").cast("bigint").alias("returned_units"),
        F.sum("_amount").cast("decimal(28,2)").alias("returned_amount"))
        .withColumn("return_rate", (F.col("return_lines") / F.col("line_count")).cast("double")))


RETURN_RATE_BY_CATEGORY_SQL = """
SELECT p.category, COUNT(*) AS line_count, COUNT(*) FILTER (WHERE f.quantity < 0) AS return_lines,
       CAST(SUM(-f.quantity) FILTER (WHERE f.quantity < 0) AS BIGINT) AS returned_units,
       SUM(-f.salestotal) FILTER (WHERE f.quantity < 0) AS returned_amount,
       CAST(COUNT(*) FILTER (WHERE f.quantity < 0) AS DOUBLE) / COUNT(*) AS return_rate
FROM factsalesorder f JOIN dimproduct p ON f.productkey = p.productkey
GROUP BY p.category
"""


# --- basket sizes ------------------------------------------------------------------------------

def basket_size_distribution(star: Star) -> DataFrame:
    """How many orders hold 0, 1, 2, ... distinct products, with their share of all orders.

    The lines are shuffled once, by order; each task then finds the products of
    its orders and counts the orders per size. The total is summed over the
    result, which has one row per size.
    """
    lines = star.fact.select("salesorderkey", "productkey").repartition(task_count(star.fact), "salesorderkey")
    sizes = lines.distinct().groupBy("salesorderkey").agg(F.count("productkey").alias("products"))
    counts = sizes.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.withColumn("share", (F.col("orders") / total).cast("double"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT salesorderkey, COUNT(DISTINCT productkey) AS products FROM factsalesorder GROUP BY salesorderkey)
SELECT products, COUNT(*) AS orders, CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM s) AS share
FROM s GROUP BY products
"""
