"""Why sales figures change: late lines, prices that differ from the list, and volume, price and range effects."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import is_real_date_key, key_month, key_year
from salesmart.functions.numeric import rounded_percentage, rounded_quotient
from salesmart.plans import sqltext as sq
from salesmart.sources.star import Star

KEY = "salesorderdatekey"
_DAY_MICROS = 86_400_000_000
_ZERO = Decimal("0.00")


def late_arrival_restatement(star: Star, close_days: int = 0) -> DataFrame:
    """Each order month's sales as known when the month closed, and what later lines changed.

    A month closes at 00:00 UTC on the first day of the next month, ``close_days`` days later. Late returns make
    late_sales negative; change_pct is null where nothing was sold by the close.
    Columns: order_year, order_month, sales_at_close, late_sales, late_lines, sales_now, change_pct.
    """
    dated = star.fact.where(is_real_date_key(KEY)).withColumns({"order_year": key_year(KEY), "order_month": key_month(KEY)})
    next_month = F.add_months(F.make_date("order_year", "order_month", F.lit(1)), 1)
    late = F.unix_micros("loadedat") >= (F.unix_date(next_month).cast("long") + close_days) * _DAY_MICROS
    months = dated.withColumn("late", late).groupBy("order_year", "order_month").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("salestotal"))), F.lit(_ZERO)).cast("decimal(28,2)").alias("sales_at_close"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("salestotal"))), F.lit(_ZERO)).cast("decimal(28,2)").alias("late_sales"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"))
    return months.withColumns({
        "sales_now": (F.col("sales_at_close") + F.col("late_sales")).cast("decimal(29,2)"),
        "change_pct": rounded_percentage(F.col("late_sales"), F.col("sales_at_close"))})


LATE_ARRIVAL_RESTATEMENT_SQL = f"""
WITH r AS (SELECT {sq.key_year(KEY)} AS order_year, {sq.key_month(KEY)} AS order_month, salestotal, loadedat FROM factsalesorder WHERE {sq.valid_key(KEY)}),
t AS (SELECT *, epoch_us(loadedat) >= epoch_us((make_date(order_year, order_month, 1) + INTERVAL 1 MONTH)::TIMESTAMP) AS late FROM r),
m AS (SELECT order_year, order_month, COALESCE(SUM(salestotal) FILTER (NOT late), 0.00)::DECIMAL(28,2) AS sales_at_close,
             COALESCE(SUM(salestotal) FILTER (late), 0.00)::DECIMAL(28,2) AS late_sales, COUNT(*) FILTER (late) AS late_lines FROM t GROUP BY ALL)
SELECT *, sales_at_close + late_sales AS sales_now, {sq.rounded_quotient("late_sales", "sales_at_close", 100)} AS change_pct FROM m
"""


def price_realisation_by_product(star: Star) -> DataFrame:
    """Each sold product's line amounts against quantity times list price.

    Figures that need a list price are null for products without one or with several. The products are reduced to one
    row per key before the join, so it never repeats a line. Columns: productkey, price_count, listprice, line_count,
    sales_total, list_total, realisation_pct, lines_below_list, lines_above_list.
    """
    prices = (star.product.where("listprice IS NOT NULL").select("productkey", "listprice").distinct().groupBy("productkey")
              .agg(F.count("*").alias("prices"), F.min("listprice").alias("lowest")))
    lines = (star.fact.where("productkey IS NOT NULL AND quantity IS NOT NULL AND salestotal IS NOT NULL")
             .groupBy("productkey", "quantity", "salestotal").agg(F.count("*").alias("lines")))  # fewer rows of a bestseller reach the join
    one_price = F.when(F.col("prices") == 1, F.col("lowest"))
    listed = F.col("quantity") * F.col("listprice")
    off = F.abs("salestotal") - F.abs(listed)
    totals = (lines.join(prices, "productkey", "left").withColumn("listprice", one_price)
              .groupBy("productkey").agg(
                  F.coalesce(F.max("prices"), F.lit(0)).cast("bigint").alias("price_count"), F.max("listprice").alias("listprice"),
                  F.sum("lines").alias("line_count"), F.sum(F.col("salestotal") * F.col("lines")).cast("decimal(28,2)").alias("sales_total"),
                  F.sum(listed * F.col("lines")).cast("decimal(38,2)").alias("list_total"),
                  F.sum(F.when(off < 0, F.col("lines")).when(off >= 0, 0)).alias("lines_below_list"),
                  F.sum(F.when(off > 0, F.col("lines")).when(off <= 0, 0)).alias("lines_above_list")))
    return (totals.withColumn("realisation_pct", rounded_percentage(F.col("sales_total"), F.col("list_total")))
            .select("productkey", "price_count", "listprice", "line_count", "sales_total", "list_total", "realisation_pct",
                    "lines_below_list", "lines_above_list"))


PRICE_REALISATION_BY_PRODUCT_SQL = f"""
WITH p AS (SELECT productkey, COUNT(DISTINCT listprice) AS n, MIN(listprice) AS lowest FROM dimproduct GROUP BY productkey),
l AS (SELECT f.productkey, f.quantity, f.salestotal, COALESCE(p.n, 0) AS n, CASE WHEN p.n = 1 THEN p.lowest END AS listprice
      FROM factsalesorder f LEFT JOIN p ON f.productkey = p.productkey
      WHERE f.productkey IS NOT NULL AND f.quantity IS NOT NULL AND f.salestotal IS NOT NULL),
t AS (SELECT productkey, n AS price_count, listprice, COUNT(*) AS line_count, SUM(salestotal)::DECIMAL(28,2) AS sales_total,
             SUM(quantity * listprice)::DECIMAL(28,2) AS list_total,
             CASE WHEN listprice IS NOT NULL THEN COUNT(*) FILTER (abs(salestotal) < abs(quantity * listprice)) END AS lines_below_list,
             CASE WHEN listprice IS NOT NULL THEN COUNT(*) FILTER (abs(salestotal) > abs(quantity * listprice)) END AS lines_above_list
      FROM l GROUP BY productkey, n, listprice)
SELECT productkey, price_count, listprice, line_count, sales_total, list_total,
       {sq.rounded_quotient("sales_total", "list_total", 100)} AS realisation_pct, lines_below_list, lines_above_list FROM t
"""


def sales_change_drivers(star: Star) -> DataFrame:
    """Each category's change in sales from the year before, split into volume, price and range effects.

    For a product sold in both years, volume is what its old sales would have changed with the quantity alone, and
    price is the rest. The whole change of new and dropped products, and of those with no net quantity in one of the
    years, is range. sales_before and the three effects add up to sales_now. A year's sales also stand as the next
    year's "before", so one grouping brings both together without a join of years.
    Columns: order_year, category, sales_before, sales_now, volume_effect, price_effect, range_effect.
    """
    lines = star.fact.where(is_real_date_key(KEY) & F.expr("productkey IS NOT NULL AND quantity IS NOT NULL AND salestotal IS NOT NULL"))
    sold = (lines.groupBy("productkey", key_year(KEY).alias("year"))
            .agg(F.sum("quantity").alias("q"), F.sum("salestotal").alias("s")))
    both = sold.select("productkey", "q", "s", F.posexplode(F.array("year", F.col("year") + 1)).alias("earlier", "order_year"))

    def total(column: str, earlier: int):
        return F.coalesce(F.sum(F.when(F.col("earlier") == earlier, F.col(column))), F.lit(0))

    years = (both.groupBy("productkey", "order_year")
             .agg(total("q", 0).alias("q1"), total("q", 1).alias("q0"), F.max(F.col("earlier") == 0).alias("sold"),
                  total("s", 0).cast("decimal(28,2)").alias("s1"), total("s", 1).cast("decimal(28,2)").alias("s0")))
    kept = (F.col("q0") > 0) & (F.col("q1") > 0)
    moved = F.col("s0") * (F.col("q1") - F.col("q0"))
    effects = (years.withColumn("volume", F.when(kept, rounded_quotient(moved, F.col("q0"))).otherwise(F.lit(_ZERO)))
               .withColumn("price", F.when(kept, F.col("s1") - F.col("s0") - F.col("volume")).otherwise(F.lit(_ZERO)))
               .withColumn("range", F.when(kept, F.lit(_ZERO)).otherwise(F.col("s1") - F.col("s0"))))
    categories = star.product.groupBy("productkey").agg(F.min(F.lower(F.trim("category"))).alias("category"))
    sums = {"sales_before": "s0", "sales_now": "s1", "volume_effect": "volume", "price_effect": "price", "range_effect": "range"}
    grouped = (effects.join(categories, "productkey", "left").groupBy("order_year", "category")
               .agg(*(F.sum(c).cast("decimal(38,2)").alias(name) for name, c in sums.items()), F.max("sold").alias("sold")))
    open_years = grouped.where("sold").select("order_year").distinct()  # the year after the last one has only a "before"
    return grouped.join(open_years, "order_year", "left_semi").select("order_year", "category", *sums)


SALES_CHANGE_DRIVERS_SQL = f"""
WITH y AS (SELECT productkey AS p, {sq.key_year(KEY)} AS y, SUM(quantity)::BIGINT AS q, SUM(salestotal)::DECIMAL(28,2) AS s FROM factsalesorder
           WHERE productkey IS NOT NULL AND quantity IS NOT NULL AND salestotal IS NOT NULL AND {sq.valid_key(KEY)} GROUP BY ALL),
b AS (SELECT COALESCE(n.p, o.p) AS p, COALESCE(n.y, o.y + 1) AS y, COALESCE(o.q, 0) AS q0, COALESCE(o.s, 0.00)::DECIMAL(28,2) AS s0,
             COALESCE(n.q, 0) AS q1, COALESCE(n.s, 0.00)::DECIMAL(28,2) AS s1 FROM y n FULL JOIN y o ON n.p = o.p AND n.y = o.y + 1),
v AS (SELECT *, CASE WHEN q0 > 0 AND q1 > 0 THEN {sq.rounded_quotient("s0::DECIMAL(18,2) * (q1 - q0)::DECIMAL(16,0)", "q0")} END AS volume FROM b),
c AS (SELECT productkey, MIN(lower(trim(category))) AS category FROM dimproduct GROUP BY productkey)
SELECT v.y AS order_year, c.category, SUM(s0)::DECIMAL(28,2) AS sales_before, SUM(s1)::DECIMAL(28,2) AS sales_now,
       COALESCE(SUM(volume), 0) AS volume_effect, COALESCE(SUM(s1 - s0 - volume), 0) AS price_effect,
       COALESCE(SUM(s1 - s0) FILTER (volume IS NULL), 0) AS range_effect
FROM v LEFT JOIN c ON v.p = c.productkey WHERE v.y IN (SELECT y FROM y) GROUP BY v.y, c.category
"""
