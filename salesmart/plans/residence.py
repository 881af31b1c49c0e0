"""Sales by the country a customer lived in at the time of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import key_to_date
from salesmart.plans.sqltext import valid_key
from salesmart.sources.star import Star

KEY = "salesorderdatekey"


def country_at(days: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``days`` (customerkey, day, ...) with the ``countryregion`` of the customer's latest delivery up to that day.

    Equal deliveries count once; those of one customer and day that differ count as none. The days and
    deliveries of a customer are merged in order, and each delivery is carried forward to the next one. A customer has
    at most one row per day on either side.
    """
    known = (deliveries.where("customerkey IS NOT NULL").dropDuplicates().groupBy("customerkey", F.col("deliverydate").alias("day"))
             .agg(F.count("*").alias("rows"), F.min("countryregion").alias("country")).where("rows = 1")
             .select("customerkey", "day", F.struct(F.trim("country").alias("name")).alias("delivered")))
    both = days.withColumn("asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    upto = Window.partitionBy("customerkey").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("countryregion", F.last("delivered", ignorenulls=True).over(upto)["name"])
            .where("asked").drop("asked", "delivered"))


def sales_by_country_at_order(star: Star, deliveries: DataFrame) -> DataFrame:
    """Fact rows and sales per order year and the country its customer lived in on the order date.

    Rows without a real order date are left out; null is the country of unknown customers, of those not delivered
    by then and of deliveries without one. The fact is first reduced to one row per customer and day.
    Columns: order_year, countryregion, line_count, sales_total.
    """
    days = (star.fact.select("customerkey", key_to_date(KEY).alias("day"), "salestotal").where("day IS NOT NULL")
            .groupBy("customerkey", "day").agg(F.count("*").alias("lines"), F.sum("salestotal").alias("sales")))
    return (country_at(days, deliveries).groupBy(F.year("day").alias("order_year"), "countryregion")
            .agg(F.sum("lines").alias("line_count"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,2)").alias("sales_total")))


SALES_BY_COUNTRY_AT_ORDER_SQL = f"""
WITH known AS (SELECT customerkey, deliverydate, MIN(trim(countryregion)) AS country FROM (SELECT DISTINCT * FROM customerdelivery)
               GROUP BY ALL HAVING COUNT(*) = 1),
f AS (SELECT customerkey, strptime(CAST({KEY} AS VARCHAR), '%Y%m%d')::DATE AS day, salestotal FROM factsalesorder WHERE {valid_key(KEY)})
SELECT CAST(year(f.day) AS INTEGER) AS order_year, k.country AS countryregion, COUNT(*) AS line_count,
       CAST(COALESCE(SUM(f.salestotal), 0) AS DECIMAL(28,2)) AS sales_total
FROM f ASOF LEFT JOIN known k ON f.customerkey = k.customerkey AND f.day >= k.deliverydate
GROUP BY ALL
"""
