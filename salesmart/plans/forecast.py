"""Monthly sales forecast per product category.

Each category's monthly sales history (real date keys only, months without
sales counted as zero between its first and last month) is fitted with a
least-squares linear trend times a factor per calendar month: that month's
sales over what the trend gives for it. A month counts by the number of fact
lines that all categories have in it, so the few stray lines from before
regular trading and a last month that has only begun hardly move the fit, and
no month has to be cut off.

Everything is grouped aggregation: the trend's closed form needs only weighted
sums per category, so no category's history is ever collected into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.functions.dates import is_real_date_key, key_month, key_year
from salesmart.functions.text import strip_space
from salesmart.operators.joins import join_on_key
from salesmart.operators.lineage import materialised
from salesmart.sources.star import Star

KEY = "salesorderdatekey"


def category_monthly_sales(star: Star) -> DataFrame:
    """category (trimmed, lower case), t (year x 12 + month - 1), sales, zero-filled between each
    category's first and last month with sales, and weight: the month's lines in all categories."""
    per_product_month = (star.fact.where(is_real_date_key(KEY) & F.col("productkey").isNotNull())
                         .groupBy("productkey", (key_year(KEY) * 12 + key_month(KEY) - 1).alias("t"))
                         .agg(F.sum("salestotal").alias("_s"), F.count(F.lit(1)).alias("_n")))
    joined = join_on_key(per_product_month, star.product, "productkey",
                         [F.lower(strip_space(F.col("category"))).alias("category")])
    monthly = (joined.groupBy("category", "t")
               .agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("double").alias("sales"), F.sum("_n").alias("lines")))
    span = monthly.groupBy("category").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    grid = span.select(F.col("category").alias("_gc"), F.explode(F.sequence("_first", "_last")).alias("_gt"))
    all_lines = F.coalesce(F.sum("lines").over(Window.partitionBy("_gt")), F.lit(0))
    return (grid.join(monthly, grid["_gc"].eqNullSafe(monthly["category"]) & (grid["_gt"] == monthly["t"]), "left")
            .select(F.col("_gc").alias("category"), F.col("_gt").alias("t"),
                    F.coalesce(F.col("sales"), F.lit(0.0)).alias("sales"), all_lines.cast("double").alias("weight")))


def monthly_category_sales_forecast(star: Star, horizon: int = 6) -> DataFrame:
    """Forecast sales per category for the ``horizon`` months after its last month with sales.

    Columns: category, year, month, forecast_sales (double, never below zero),
    trend_per_month (the fitted slope), history_months (months the fit used).
    """
    history = materialised(category_monthly_sales(star))
    w, x, y = F.col("weight"), F.col("x"), F.col("sales")
    # Months are counted from the category's last one, which keeps the sums small and exact.
    history = history.withColumn("x", F.col("t") - F.max("t").over(Window.partitionBy("category")))
    fit = history.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.max("t").alias("last_t"), F.sum(w).alias("sw"), F.sum(w * x).alias("swx"),
        F.sum(w * y).alias("swy"), F.sum(w * x * y).alias("swxy"), F.sum(w * x * x).alias("swxx"))
    spread = F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx")
    slope = F.when(spread > 0, (F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy")) / spread).otherwise(F.lit(0.0))
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("swy") - F.col("b") * F.col("swx")) / F.col("sw"))
    trend = F.col("a") + F.col("b") * x
    coefficients = fit.select(F.col("category").alias("_fc"), "a", "b")
    season = (history.join(coefficients, history["category"].eqNullSafe(coefficients["_fc"]))
              .groupBy(F.col("category").alias("_sc"), (F.col("t") % 12).alias("_moy"))
              .agg(F.sum(w * y).alias("_sold"), F.sum(w * trend).alias("_expected"))
              .where("_expected > 0").select("_sc", "_moy", (F.col("_sold") / F.col("_expected")).alias("factor")))
    future = (fit.select("category", "a", "b", "n", "last_t", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("x"))
              .withColumn("t", F.col("last_t") + x))
    return (future.join(season, F.col("category").eqNullSafe(F.col("_sc")) & ((F.col("t") % 12) == F.col("_moy")),
                        "left")
            .select("category",
                    F.floor(F.col("t") / 12).cast("int").alias("year"),
                    (F.col("t") % 12 + 1).cast("int").alias("month"),
                    F.greatest(trend * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("forecast_sales"),
                    F.col("b").alias("trend_per_month"),
                    F.col("n").cast("bigint").alias("history_months")))
