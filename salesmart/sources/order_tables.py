"""Build the sales star from order, line, part and customer tables of the classic
order-processing layout (orders, lineitem, part, customer, nation, region).

The fact is one row per line item with a matching order: the order key, the
order date as a yyyyMMdd key, the part as product, the order's customer, the
quantity and the extended price as exact money; the ship date stands in for
the warehouse arrival time. Parts become products (type as category), and
customers get their nation as city and region as country. The calendar covers
1995 to 2001, the span of such order dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.calendar import calendar_between
from salesmart.sources.star import MONEY, Star, star_from_frames

ORDER_TABLES = ("lineitem", "orders", "part", "customer", "nation", "region")
FIRST_DAY = dt.date(1995, 1, 1)
LAST_DAY = dt.date(2001, 12, 31)


def read_order_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in ORDER_TABLES}


def star_from_order_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> Star:
    """Shape the order tables into the four star tables (lazy; nothing is written)."""
    orders = tables["orders"].select(
        F.col("o_orderkey"), F.col("o_custkey"),
        F.date_format(F.col("o_orderdate"), "yyyyMMdd").cast("int").alias("salesorderdatekey"))
    lines = tables["lineitem"]
    fact = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"], "inner").select(
        F.col("l_orderkey").cast("bigint").alias("salesorderkey"),
        "salesorderdatekey",
        F.col("l_partkey").cast("bigint").alias("productkey"),
        F.col("o_custkey").cast("bigint").alias("customerkey"),
        F.col("l_quantity").cast("int").alias("quantity"),
        F.col("l_extendedprice").cast(MONEY).alias("salestotal"),
        F.col("l_shipdate").cast("timestamp").alias("loadedat"))
    product = tables["part"].select(
        F.col("p_partkey").cast("bigint").alias("productkey"),
        F.col("p_name").alias("productname"),
        F.col("p_type").alias("category"),
        F.col("p_retailprice").cast(MONEY).alias("listprice"))
    nation, region = tables["nation"], tables["region"]
    customer = (tables["customer"]
                .join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "inner")
                .join(region, F.col("n_regionkey") == F.col("r_regionkey"), "inner")
                .select(F.col("c_custkey").cast("bigint").alias("customerkey"),
                        F.substring_index(F.col("c_name"), "#", 1).alias("firstname"),
                        F.regexp_extract(F.col("c_name"), "#(.*)$", 1).alias("lastname"),
                        F.col("n_name").alias("city"),
                        F.col("r_name").alias("countryregion")))
    date = calendar_between(spark, FIRST_DAY, LAST_DAY)
    return star_from_frames(fact, product, customer, date)


# Row counts of the star built from the order tables, in SQL over those tables.
BUILD_STAR_FROM_ORDER_TABLES_SQL = """
SELECT 'factsalesorder' AS table_name, COUNT(*) AS row_count
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
UNION ALL SELECT 'dimproduct', COUNT(*) FROM part
UNION ALL SELECT 'dimcustomer', COUNT(*)
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
UNION ALL SELECT 'dimdate', COUNT(*) FROM generate_series(DATE '1995-01-01', DATE '2001-12-31', INTERVAL 1 DAY)
"""
