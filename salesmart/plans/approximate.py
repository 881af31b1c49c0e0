"""Approximate reports: distinct counts, quantiles and heavy hitters.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg`` with 2^14
buckets, a relative standard error of about 0.8%, so 5% is several standard
errors). The sketch keeps exact coupons until it fills, so small counts come
out exact. Sketches combine map-side, so no (group, value) pairs are ever
shuffled. Quantiles use ``percentile_approx``, whose rank error is at most
count / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import is_real_date_key, key_year
from salesmart.functions.text import strip_space
from salesmart.operators.joins import join_calendar, join_on_key
from salesmart.operators.lineage import materialised
from salesmart.plans.sqltext import key_year as key_year_sql
from salesmart.plans.sqltext import valid_key
from salesmart.sources.star import Star

KEY = "salesorderdatekey"
HLL_LG_K = 14
THETA_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(column: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")


def approx_distinct_customers_by_month(star: Star) -> DataFrame:
    """Estimated distinct buying customers and exact lines per calendar year and month."""
    joined = join_calendar(star.fact.select(KEY, "customerkey"), star.date, ["year", "month"])
    return joined.groupBy("year", "month").agg(
        _distinct_estimate("customerkey").alias("customers_estimate"),
        F.count(F.lit(1)).alias("line_count"))


APPROX_DISTINCT_CUSTOMERS_BY_MONTH_EXACT_SQL = f"""
SELECT d.year, d.month, CAST(COUNT(DISTINCT f.customerkey) AS DOUBLE) AS customers_estimate, COUNT(*) AS line_count
FROM factsalesorder f JOIN dimdate d ON f.{KEY} = d.datekey GROUP BY d.year, d.month
"""


def approx_distinct_orders_by_category(star: Star) -> DataFrame:
    """Estimated distinct orders per product category (exact text; null is one group).

    Each product's orders become one sketch before the join, so a product with
    very many lines never meets it; a category's sketches are then united.
    """
    per_product = (star.fact.where(F.col("productkey").isNotNull())
                   .groupBy("productkey").agg(F.hll_sketch_agg("salesorderkey", HLL_LG_K).alias("_orders")))
    joined = join_on_key(per_product, star.product, "productkey", ["category"])
    return joined.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_orders")).cast("double").alias("orders_estimate"))


APPROX_DISTINCT_ORDERS_BY_CATEGORY_EXACT_SQL = """
SELECT p.category, CAST(COUNT(DISTINCT f.salesorderkey) AS DOUBLE) AS orders_estimate
FROM factsalesorder f JOIN dimproduct p ON f.productkey = p.productkey GROUP BY p.category
"""


def approx_line_total_quantiles(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of the line total per category.

    The quantiles are values of the category's own line totals whose rank is
    within count / ``accuracy`` of the exact rank; null when it has none.
    """
    joined = join_on_key(star.fact.select("productkey", "salestotal"), star.product, "productkey", ["category"])
    q = F.percentile_approx("salestotal", [0.5, 0.9], accuracy)
    return (joined.groupBy("category").agg(F.count("salestotal").alias("lines"), q.alias("_q"))
            .select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_hitter_products(star: Star, share: float = 0.01) -> DataFrame:
    """Product keys holding more than ``share`` of all fact lines, with their line counts.

    The counts are exact: a grouped count combines map-side to one row per
    product and task before the shuffle, which is cheaper than a sketch
    would be here and leaves no error to bound. The total N is a scalar
    subquery over the same scan.
    """
    n = star.fact.select(F.count(F.lit(1))).scalar()
    return (star.fact.where(F.col("productkey").isNotNull())
            .groupBy("productkey").agg(F.count(F.lit(1)).alias("lines_estimate"))
            .where(F.col("lines_estimate") > F.lit(share) * n))


def heavy_hitter_products_sql(share: float = 0.01) -> str:
    return f"""
SELECT productkey, COUNT(*) AS lines_estimate FROM factsalesorder WHERE productkey IS NOT NULL
GROUP BY productkey HAVING COUNT(*) > {share} * (SELECT COUNT(*) FROM factsalesorder)
"""


HEAVY_HITTER_PRODUCTS_SQL = heavy_hitter_products_sql()


def category_buyer_overlap(star: Star) -> DataFrame:
    """Estimated customers per order year who buy from both of two categories (trimmed, lower case).

    The customers of each product and year become one theta sketch, which are united per category. Sketches of two
    categories are intersected, so customers are never joined; a category and year has one row. An intersection
    is estimated within about 3 / sqrt(2^THETA_LG_K) of the union. Columns: order_year, category_a, category_b
    (a before b), buyers_a, buyers_b, buyers_both.
    """
    buyers = (star.fact.where(F.col("customerkey").isNotNull() & F.col("productkey").isNotNull() & is_real_date_key(KEY))
              .groupBy("productkey", key_year(KEY).alias("order_year")).agg(F.theta_sketch_agg("customerkey", THETA_LG_K).alias("buyers")))
    categories = (star.product.select("productkey", F.lower(strip_space(F.col("category"))).alias("category"))
                  .where("category IS NOT NULL").distinct())
    united = materialised(buyers.join(categories, "productkey").groupBy("order_year", "category")
                          .agg(F.theta_union_agg("buyers", THETA_LG_K).alias("buyers")))
    a, b = (united.select("order_year", F.col("category").alias(f"category_{x}"), F.col("buyers").alias(x)) for x in "ab")
    estimate = F.theta_sketch_estimate
    return a.join(b, "order_year").where("category_a < category_b").select(
        "order_year", "category_a", "category_b", *(estimate(x).cast("double").alias(f"buyers_{x}") for x in "ab"),
        estimate(F.theta_intersection("a", "b")).cast("double").alias("buyers_both"))


CATEGORY_BUYER_OVERLAP_EXACT_SQL = f"""
WITH b AS (SELECT DISTINCT {key_year_sql(KEY)} AS y, lower(trim(p.category)) AS g, f.customerkey AS c
           FROM factsalesorder f JOIN dimproduct p ON f.productkey = p.productkey
           WHERE f.customerkey IS NOT NULL AND p.category IS NOT NULL AND {valid_key(KEY)}),
n AS (SELECT y, g, COUNT(*) AS n FROM b GROUP BY ALL),
o AS (SELECT s.y, s.g AS a, t.g AS b, COUNT(*) AS n FROM b s JOIN b t ON s.y = t.y AND s.c = t.c AND s.g < t.g GROUP BY ALL)
SELECT s.y AS order_year, s.g AS category_a, t.g AS category_b, CAST(s.n AS DOUBLE) AS buyers_a, CAST(t.n AS DOUBLE) AS buyers_b,
       CAST(COALESCE(o.n, 0) AS DOUBLE) AS buyers_both
FROM n s JOIN n t ON s.y = t.y AND s.g < t.g LEFT JOIN o ON o.y = s.y AND o.a = s.g AND o.b = t.g
"""
