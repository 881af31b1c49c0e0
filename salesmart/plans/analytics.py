"""Analytical reports: growth, shares, leaders, decline and the monthly pivot.

Every report takes a :class:`~salesmart.sources.Star` and returns a lazy
DataFrame. Reports that decode the order date read year and month from the
key's digits, keep rows with a null key (their year and month are null) and
leave out rows whose key is not a real date; see
:mod:`salesmart.plans.quality` for setting those rows aside.

Each ``*_SQL`` constant states the same result as one DuckDB statement over the
four star tables; the tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import decodable_or_null, is_real_date_key, is_weekend, key_month, key_year
from salesmart.functions.numeric import rounded_mean, rounded_percentage
from salesmart.operators.joins import join_calendar, join_on_key
from salesmart.operators.lineage import materialised
from salesmart.operators.prefix import running_sum
from salesmart.plans import sqltext as sq
from salesmart.sources.star import Star

KEY = "salesorderdatekey"
MONTH_COLUMNS = ("jan_sales", "feb_sales", "mar_sales", "apr_sales", "may_sales", "june_sales",
                 "july_sales", "aug_sales", "sep_sales", "oct_sales", "nov_sales", "dec_sales")
ZERO = Decimal("0.00")


def _decoded(fact: DataFrame, *columns: str) -> DataFrame:
    """Fact rows the key-decoding reports use, with year and month from the key."""
    return (fact.where(decodable_or_null(KEY))
            .select(*columns, key_year(KEY).alias("sales_year"), key_month(KEY).alias("sales_month")))


# --- month-over-month growth per product -------------------------------------------------------

def product_monthly_growth(star: Star, adjacent: bool = False) -> DataFrame:
    """Monthly sales per product and the change from the product's previous month with sales.

    The previous month is the product's preceding row in (year, month) order,
    however many months lie between; the null-date row sorts last. With
    ``adjacent=True`` the previous value is kept only when it is the calendar
    month just before, so a month after a gap shows no growth.

    Columns: productkey, sales_year, sales_month, total_monthly_sales,
    previous_monthly_sales, month_over_month_growth.
    """
    monthly = (_decoded(star.fact, "productkey", "salestotal")
               .groupBy("productkey", "sales_year", "sales_month")
               .agg(F.sum("salestotal").alias("total_monthly_sales")))
    w = Window.partitionBy("productkey").orderBy(F.col("sales_year").asc_nulls_last(),
                                                 F.col("sales_month").asc_nulls_last())
    prev = F.lag("total_monthly_sales").over(w)
    if adjacent:
        index = F.col("sales_year") * 12 + F.col("sales_month")
        prev = F.when(F.lag(index).over(w) == index - 1, prev)
    return (monthly.withColumn("previous_monthly_sales", prev)
            .withColumn("month_over_month_growth",
                        F.col("total_monthly_sales") - F.col("previous_monthly_sales"))
            .select("productkey", "sales_year", "sales_month", "total_monthly_sales",
                    "previous_monthly_sales", "month_over_month_growth"))


_MONTHLY_CTE = f"""
WITH m AS (
    SELECT productkey, {sq.key_year(KEY)} AS sales_year, {sq.key_month(KEY)} AS sales_month,
           SUM(salestotal) AS total
    FROM factsalesorder
    WHERE {KEY} IS NULL OR {sq.valid_key(KEY)}
    GROUP BY ALL
)"""

PRODUCT_MONTHLY_GROWTH_SQL = _MONTHLY_CTE + """,
l AS (
    SELECT *, LAG(total) OVER (PARTITION BY productkey
                               ORDER BY sales_year NULLS LAST, sales_month NULLS LAST) AS prev
    FROM m
)
SELECT CAST(productkey AS BIGINT) AS productkey, sales_year, sales_month,
       CAST(total AS DECIMAL(28,2)) AS total_monthly_sales,
       CAST(prev AS DECIMAL(28,2)) AS previous_monthly_sales,
       CAST(total - prev AS DECIMAL(29,2)) AS month_over_month_growth
FROM l
"""

PRODUCT_MONTHLY_GROWTH_ADJACENT_SQL = _MONTHLY_CTE + """
SELECT CAST(m.productkey AS BIGINT) AS productkey, m.sales_year, m.sales_month,
       CAST(m.total AS DECIMAL(28,2)) AS total_monthly_sales,
       CAST(p.total AS DECIMAL(28,2)) AS previous_monthly_sales,
       CAST(m.total - p.total AS DECIMAL(29,2)) AS month_over_month_growth
FROM m LEFT JOIN m AS p
  ON p.productkey IS NOT DISTINCT FROM m.productkey
 AND p.sales_year * 12 + p.sales_month = m.sales_year * 12 + m.sales_month - 1
"""


# --- mean line total per category and working day ----------------------------------------------

def category_weekday_average(star: Star) -> DataFrame:
    """Mean line total per product category and working day, rounded to cents.

    Weekend days are excluded. The mean is rounded half away from zero from
    the exact quotient. Sorted by the mean (nulls last), day name, category.

    Columns: category, weekdayname, average_sales.
    """
    working_days = star.date.where(~is_weekend("weekdayname"))
    lines = join_calendar(star.fact.select(KEY, "productkey", "salestotal")
                          .where(F.col("productkey").isNotNull()), working_days, ["weekdayname"])
    per_product = (lines.groupBy("productkey", "weekdayname")
                   .agg(F.sum("salestotal").alias("s"), F.count("salestotal").alias("c")))
    per_category = (join_on_key(per_product, star.product, "productkey", ["category"])
                    .groupBy("category", "weekdayname")
                    .agg(F.sum("s").alias("s"), F.sum("c").alias("c")))
    return (per_category
            .select("category", "weekdayname",
                    rounded_mean(F.col("s"), F.col("c"), "decimal(22,2)").alias("average_sales"))
            .orderBy(F.col("average_sales").asc_nulls_last(), F.col("weekdayname").asc(),
                     F.col("category").asc_nulls_last()))


CATEGORY_WEEKDAY_AVERAGE_SQL = f"""
SELECT p.category, d.weekdayname,
       {sq.rounded_quotient('SUM(f.salestotal)', 'COUNT(f.salestotal)', 1, 'DECIMAL(22,2)')} AS average_sales
FROM factsalesorder f
JOIN dimdate d ON f.{KEY} = d.datekey
JOIN dimproduct p ON f.productkey = p.productkey
WHERE d.weekdayname NOT IN ('Saturday', 'Sunday')
GROUP BY p.category, d.weekdayname
ORDER BY average_sales ASC NULLS LAST, d.weekdayname ASC, p.category ASC NULLS LAST
"""


# --- product share of category -----------------------------------------------------------------

def _product_category_totals(star: Star) -> DataFrame:
    per_key = (star.fact.where(F.col("productkey").isNotNull())
               .groupBy("productkey").agg(F.sum("salestotal").alias("s")))
    return (join_on_key(per_key, star.product, "productkey", ["category"])
            .groupBy("productkey", "category")
            .agg(F.sum("s").cast("decimal(28,2)").alias("total_sales")))


def product_category_contribution(star: Star, running: bool = True) -> DataFrame:
    """Each product's sales and its percentage of its category's total.

    By default the divisor is the category's running total in product-key
    order, so a category's first product shows 100.00 and shares need not add
    to 100. With ``running=False`` the divisor is the whole category's total.
    A zero or null divisor gives a null percentage.

    Columns: productkey, category, total_sales, total_per_category,
    percentage_contribution.
    """
    totals = materialised(_product_category_totals(star))
    if running:
        with_divisor = running_sum(totals, ["category"], "productkey", "total_sales", "total_per_category")
    else:
        whole = (totals.groupBy("category")
                 .agg(F.sum("total_sales").alias("_whole"), F.count("total_sales").alias("_n")))
        with_divisor = (totals.join(whole, totals["category"].eqNullSafe(whole["category"]), "inner")
                        .select(totals["*"], F.when(F.col("_n") > 0, F.col("_whole")).alias("total_per_category")))
    return with_divisor.select(
        "productkey", "category", "total_sales",
        F.col("total_per_category").cast("decimal(38,2)").alias("total_per_category"),
        rounded_percentage(F.col("total_sales"), F.col("total_per_category")).alias("percentage_contribution"))


def product_category_share(star: Star) -> DataFrame:
    """Each product's sales as a percentage of its whole category's sales."""
    return product_category_contribution(star, running=False)


_CATEGORY_TOTALS_CTE = f"""
WITH t AS (
    SELECT p.productkey, p.category, SUM(f.salestotal) AS total_sales
    FROM factsalesorder f JOIN dimproduct p ON f.productkey = p.productkey
    GROUP BY p.productkey, p.category
)"""

PRODUCT_CATEGORY_CONTRIBUTION_SQL = _CATEGORY_TOTALS_CTE + f""",
r AS (
    SELECT *, SUM(total_sales) OVER (PARTITION BY category ORDER BY productkey
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM t
)
SELECT CAST(productkey AS BIGINT) AS productkey, category,
       CAST(total_sales AS DECIMAL(28,2)) AS total_sales,
       CAST(running AS DECIMAL(38,2)) AS total_per_category,
       {sq.rounded_quotient('total_sales', 'running', 100)} AS percentage_contribution
FROM r
"""

PRODUCT_CATEGORY_SHARE_SQL = _CATEGORY_TOTALS_CTE + f""",
r AS (SELECT *, SUM(total_sales) OVER (PARTITION BY category) AS whole FROM t)
SELECT CAST(productkey AS BIGINT) AS productkey, category,
       CAST(total_sales AS DECIMAL(28,2)) AS total_sales,
       CAST(whole AS DECIMAL(38,2)) AS total_per_category,
       {sq.rounded_quotient('total_sales', 'whole', 100)} AS percentage_contribution
FROM r
"""


# --- customers active in several years ---------------------------------------------------------

def multi_year_customers(star: Star, min_years: int = 3) -> DataFrame:
    """Customers with sales in at least ``min_years`` distinct calendar years.

    ``orders_year`` holds the number of years (the name is kept from the
    original report). Unknown and null customer keys take part.
    """
    years = _decoded(star.fact, "customerkey")
    return (years.groupBy("customerkey")
            .agg(F.count_distinct("sales_year").alias("orders_year"))
            .where(F.col("orders_year") >= min_years))


def multi_year_customers_sql(min_years: int = 3) -> str:
    return f"""
SELECT CAST(customerkey AS BIGINT) AS customerkey,
       CAST(COUNT(DISTINCT {sq.key_year(KEY)}) AS BIGINT) AS orders_year
FROM factsalesorder
WHERE {KEY} IS NULL OR {sq.valid_key(KEY)}
GROUP BY customerkey
HAVING COUNT(DISTINCT {sq.key_year(KEY)}) >= {int(min_years)}
"""


MULTI_YEAR_CUSTOMERS_SQL = multi_year_customers_sql(3)


# --- weekend against weekday means -------------------------------------------------------------

def weekend_stronger_products(star: Star) -> DataFrame:
    """Products whose exact weekend mean line total beats their exact weekday mean.

    Means are compared unrounded (as cross products of sums and counts) and
    shown rounded to cents, so both may show equal. Sorted by product key.
    """
    lines = join_calendar(star.fact.select(KEY, "productkey", "salestotal"), star.date, ["weekdayname"])
    weekend = is_weekend("weekdayname")
    sums = lines.groupBy("productkey").agg(
        F.sum(F.when(weekend, F.col("salestotal"))).alias("swe"),
        F.count(F.when(weekend, F.col("salestotal"))).alias("cwe"),
        F.sum(F.when(~weekend, F.col("salestotal"))).alias("swd"),
        F.count(F.when(~weekend, F.col("salestotal"))).alias("cwd"))
    stronger = sums.where((F.col("cwe") > 0) & (F.col("cwd") > 0)
                          & (F.col("swe") * F.col("cwd") > F.col("swd") * F.col("cwe")))
    return (stronger.select(
        "productkey",
        rounded_mean(F.col("swe"), F.col("cwe"), "decimal(22,2)").alias("average_weekend_sales"),
        rounded_mean(F.col("swd"), F.col("cwd"), "decimal(22,2)").alias("average_weekday_sales"))
        .orderBy(F.col("productkey").asc_nulls_last()))


WEEKEND_STRONGER_PRODUCTS_SQL = f"""
WITH j AS (
    SELECT f.productkey, f.salestotal, d.weekdayname IN ('Saturday', 'Sunday') AS we
    FROM factsalesorder f JOIN dimdate d ON f.{KEY} = d.datekey
), g AS (
    SELECT productkey,
           SUM(CASE WHEN we THEN salestotal END) AS swe, COUNT(CASE WHEN we THEN salestotal END) AS cwe,
           SUM(CASE WHEN NOT we THEN salestotal END) AS swd, COUNT(CASE WHEN NOT we THEN salestotal END) AS cwd
    FROM j GROUP BY productkey
)
SELECT CAST(productkey AS BIGINT) AS productkey,
       {sq.rounded_quotient('swe', 'cwe', 1, 'DECIMAL(22,2)')} AS average_weekend_sales,
       {sq.rounded_quotient('swd', 'cwd', 1, 'DECIMAL(22,2)')} AS average_weekday_sales
FROM g
WHERE cwe > 0 AND cwd > 0
  AND CAST(swe * 100 AS HUGEINT) * cwd > CAST(swd * 100 AS HUGEINT) * cwe
ORDER BY productkey ASC NULLS LAST
"""


# --- each year's best product ------------------------------------------------------------------

def top_product_per_year(star: Star) -> DataFrame:
    """Each year's highest-selling product by summed line totals, all ties kept.

    The per-year maximum is an aggregate (one row per year, so at most a few
    thousand rows however large the fact) joined back by broadcast, instead of
    a window that would put a whole year in one task.
    """
    totals = (star.fact.where(is_real_date_key(KEY))
              .select("productkey", key_year(KEY).alias("orders_year"), "salestotal")
              .groupBy("productkey", "orders_year")
              .agg(F.sum("salestotal").alias("total_sales")))
    best = totals.groupBy("orders_year").agg(F.max("total_sales").alias("_best"))
    best = best.select(F.col("orders_year").alias("_year"), "_best")
    return (totals.join(F.broadcast(best),
                        (totals["orders_year"] == best["_year"]) & (totals["total_sales"] == best["_best"]))
            .select("productkey", "orders_year", "total_sales")
            .orderBy(F.col("orders_year").asc(), F.col("productkey").asc_nulls_last()))


TOP_PRODUCT_PER_YEAR_SQL = f"""
WITH t AS (
    SELECT productkey, {sq.key_year(KEY)} AS orders_year, SUM(salestotal) AS total_sales
    FROM factsalesorder WHERE {sq.valid_key(KEY)}
    GROUP BY ALL
)
SELECT CAST(productkey AS BIGINT) AS productkey, orders_year, CAST(total_sales AS DECIMAL(28,2)) AS total_sales
FROM t
WHERE total_sales = (SELECT MAX(t2.total_sales) FROM t t2 WHERE t2.orders_year = t.orders_year)
ORDER BY orders_year ASC, productkey ASC NULLS LAST
"""


# --- customers whose yearly sales fell ---------------------------------------------------------

def declining_customers(star: Star, ratio: Decimal | str = Decimal("0.5"), adjacent: bool = False) -> DataFrame:
    """Customer-years whose sales fell below ``ratio`` times the previous year with sales.

    The previous year is the customer's preceding row in year order, whatever
    the gap (null years sort last); with ``adjacent=True`` only exactly the year
    before counts. ``percentage_change`` is rounded half away from zero and is
    null when the previous total is zero. Sorted by year, change, customer.
    """
    ratio = Decimal(str(ratio))
    yearly = (_decoded(star.fact, "customerkey", "salestotal")
              .groupBy("customerkey", "sales_year")
              .agg(F.sum("salestotal").alias("total_sales")))
    w = Window.partitionBy("customerkey").orderBy(F.col("sales_year").asc_nulls_last())
    prev = F.lag("total_sales").over(w)
    if adjacent:
        prev = F.when(F.lag("sales_year").over(w) == F.col("sales_year") - 1, prev)
    with_prev = yearly.withColumn("previous_year_total_sales", prev)
    falling = with_prev.where(F.col("previous_year_total_sales").isNotNull()
                              & F.col("total_sales").isNotNull()
                              & (F.col("total_sales") < F.lit(ratio) * F.col("previous_year_total_sales")))
    change = rounded_percentage(F.col("total_sales") - F.col("previous_year_total_sales"),
                                F.col("previous_year_total_sales"))
    return (falling.select("customerkey", "sales_year", "total_sales", "previous_year_total_sales",
                           change.alias("percentage_change"))
            .orderBy(F.col("sales_year").asc_nulls_last(), F.col("percentage_change").asc_nulls_last(),
                     F.col("customerkey").asc_nulls_last()))


_YEARLY_CTE = f"""
WITH t AS (
    SELECT customerkey, {sq.key_year(KEY)} AS sales_year, SUM(salestotal) AS total
    FROM factsalesorder WHERE {KEY} IS NULL OR {sq.valid_key(KEY)}
    GROUP BY ALL
)"""

_DECLINE_SELECT = f"""
SELECT CAST(customerkey AS BIGINT) AS customerkey, sales_year,
       CAST(total AS DECIMAL(28,2)) AS total_sales,
       CAST(prev AS DECIMAL(28,2)) AS previous_year_total_sales,
       {sq.rounded_quotient('total - prev', 'prev', 100)} AS percentage_change
FROM l
WHERE prev IS NOT NULL AND total IS NOT NULL AND total < 0.5 * prev
ORDER BY sales_year ASC NULLS LAST, percentage_change ASC NULLS LAST, customerkey ASC NULLS LAST
"""

DECLINING_CUSTOMERS_SQL = _YEARLY_CTE + """,
l AS (SELECT *, LAG(total) OVER (PARTITION BY customerkey ORDER BY sales_year NULLS LAST) AS prev FROM t)
""" + _DECLINE_SELECT

DECLINING_CUSTOMERS_ADJACENT_SQL = _YEARLY_CTE + """,
l AS (
    SELECT t.*, p.total AS prev
    FROM t LEFT JOIN t AS p
      ON p.customerkey IS NOT DISTINCT FROM t.customerkey AND p.sales_year = t.sales_year - 1
)
""" + _DECLINE_SELECT


# --- category by month pivot -------------------------------------------------------------------

def category_month_pivot(star: Star) -> DataFrame:
    """One row per category, one sales column per calendar month, all years added.

    Built from conditional sums in one aggregation (a ``pivot`` would add a
    second shuffle). Empty cells are 0.00; null-date rows give their category a
    row but count in no month. Sorted by category, null last.
    """
    per_key = (_decoded(star.fact, "productkey", "salestotal")
               .where(F.col("productkey").isNotNull())
               .groupBy("productkey", "sales_month")
               .agg(F.sum("salestotal").alias("s")))
    joined = join_on_key(per_key, star.product, "productkey", ["category"])
    cells = [F.coalesce(F.sum(F.when(F.col("sales_month") == i + 1, F.col("s"))), F.lit(ZERO))
             .cast("decimal(28,2)").alias(name) for i, name in enumerate(MONTH_COLUMNS)]
    return joined.groupBy("category").agg(*cells).orderBy(F.col("category").asc_nulls_last())


CATEGORY_MONTH_PIVOT_SQL = f"""
WITH j AS (
    SELECT p.category, {sq.key_month('f.' + KEY)} AS m, f.salestotal
    FROM factsalesorder f JOIN dimproduct p ON f.productkey = p.productkey
    WHERE f.{KEY} IS NULL OR {sq.valid_key('f.' + KEY)}
)
SELECT category,
""" + ",\n".join(
    f"       CAST(COALESCE(SUM(salestotal) FILTER (WHERE m = {i + 1}), 0) AS DECIMAL(28,2)) AS {name}"
    for i, name in enumerate(MONTH_COLUMNS)) + """
FROM j GROUP BY category ORDER BY category ASC NULLS LAST
"""


# --- category, year and country ----------------------------------------------------------------

def category_year_country_sales(star: Star, category: str = "Road Bikes", year: int = 2022,
                                country: str = "Cananda", match_all: bool = False) -> DataFrame:
    """Sales per category, year and country over lines of (category and year) or country.

    The default keeps the original filter, where AND binds tighter than OR and
    the country is spelt as the original spells it; ``match_all=True`` needs
    all three to match. Sorted by total, nulls last.

    A filter spanning three tables cannot reach any scan, so the lines are
    taken in two disjoint branches that each filter early: lines of the year's
    calendar days and the category's products, and lines of the country's
    customers that the first branch does not hold. Each joined row is tested
    as the single four-way join would test it, so repeated dimension keys
    count as they would there.
    """
    fact = (star.fact.select(KEY, "productkey", "customerkey", "salestotal")
            .where(F.col("productkey").isNotNull() & F.col("customerkey").isNotNull()))
    products = star.product.select("productkey", "category")
    customers = star.customer.select("customerkey", "countryregion")
    on_category = (F.col("category") == category) & (F.col("year") == year)
    on_country = F.col("countryregion") == country

    in_year = join_calendar(fact, star.date.where(F.col("year") == year), ["year"])
    first = (join_on_key(in_year, products.where(F.col("category") == category), "productkey", ["category"])
             .groupBy("customerkey", "category", "year").agg(F.sum("salestotal").alias("s")))
    first = join_on_key(first, customers, "customerkey", ["countryregion"])
    if match_all:
        lines = first.where(on_country)
    else:
        of_country = join_on_key(fact, customers.where(on_country), "customerkey", ["countryregion"])
        second = join_calendar(of_country, star.date, ["year"])
        second = (join_on_key(second, products, "productkey", ["category"])
                  .where(~F.coalesce(on_category, F.lit(False)))
                  .groupBy("category", "year", "countryregion").agg(F.sum("salestotal").alias("s")))
        lines = first.select("category", "year", "countryregion", "s").unionByName(second)
    return (lines.groupBy("category", "year", "countryregion")
            .agg(F.sum("s").cast("decimal(28,2)").alias("total_sales"))
            .orderBy(F.col("total_sales").asc_nulls_last()))


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def category_year_country_sales_sql(category: str = "Road Bikes", year: int = 2022,
                                    country: str = "Cananda", match_all: bool = False) -> str:
    joiner = "AND" if match_all else "OR"
    return f"""
SELECT p.category, d.year, c.countryregion, CAST(SUM(f.salestotal) AS DECIMAL(28,2)) AS total_sales
FROM factsalesorder f
JOIN dimproduct p ON f.productkey = p.productkey
JOIN dimdate d ON f.{KEY} = d.datekey
JOIN dimcustomer c ON f.customerkey = c.customerkey
WHERE (p.category = {_sql_text(category)} AND d.year = {int(year)}) {joiner} c.countryregion = {_sql_text(country)}
GROUP BY p.category, d.year, c.countryregion
ORDER BY total_sales ASC NULLS LAST
"""


CATEGORY_YEAR_COUNTRY_SALES_SQL = category_year_country_sales_sql()
CATEGORY_YEAR_COUNTRY_SALES_ALL_SQL = category_year_country_sales_sql(match_all=True)
