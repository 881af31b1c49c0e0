"""Streaming daily sales per order date with a seven-day arrival cutoff.

A line is on time when it arrives (``loadedat``) before 00:00 UTC of the
eighth day after its order date; otherwise it is late and only counted in
late_lines. Each micro-batch is reduced to one partial row per order date and
written into its own ``batch_id`` partition of the result folder, replacing
that partition only, so a micro-batch replayed after a restart rewrites the
same partial rather than adding it twice. The report adds the partials up.

A day's on-time figures stop changing once its cutoff has passed in arrival
time, because by definition no on-time line can arrive later. The stream
keeps no state at all: each batch's output is bounded by the dates it holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import is_real_date_key, key_to_date

KEY = "salesorderdatekey"
CUTOFF_DAYS = 8
_DAY_MICROS = 86_400_000_000


def is_on_time(order_date: F.Column, loadedat: F.Column) -> F.Column:
    """loadedat before 00:00 UTC of order_date + 8 days, whatever the session time zone."""
    closes = (F.unix_date(order_date).cast("long") + CUTOFF_DAYS) * _DAY_MICROS
    return F.unix_micros(loadedat) < closes


def daily_partials(batch: DataFrame) -> DataFrame:
    """One row per order date of a batch: on-time lines, on-time sales (sum and count) and late lines."""
    dated = batch.where(is_real_date_key(KEY)).withColumn("order_date", key_to_date(KEY))
    on_time = is_on_time(F.col("order_date"), F.col("loadedat"))
    return dated.groupBy("order_date").agg(
        F.count(F.when(on_time, 1)).alias("line_count"),
        F.sum(F.when(on_time, F.col("salestotal"))).cast("decimal(28,2)").alias("sales_total"),
        F.count(F.when(~on_time, 1)).alias("late_lines"))


def start_daily_sales(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream writing per-batch daily partials under ``target``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (daily_partials(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """order_date, line_count, sales_total (0.00 if none on time) and late_lines over all partials."""
    return (spark.read.parquet(target).groupBy("order_date").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.coalesce(F.sum("sales_total"), F.lit(Decimal("0.00"))).cast("decimal(28,2)").alias("sales_total"),
        F.sum("late_lines").cast("bigint").alias("late_lines")))


def _daily_sales_sql() -> str:
    from salesmart.plans import sqltext as sq
    day = (f"make_date({sq.key_year(KEY)}, {sq.key_month(KEY)}, CAST({KEY} % 100 AS INTEGER))")
    return f"""
WITH r AS (
    SELECT CASE WHEN {sq.valid_key(KEY)} THEN {day} END AS order_date, salestotal, loadedat
    FROM factsalesorder WHERE {sq.valid_key(KEY)}),
t AS (SELECT *, epoch_us(loadedat) < (CAST(order_date - DATE '1970-01-01' AS BIGINT) + {CUTOFF_DAYS}) * {_DAY_MICROS}
              AS on_time FROM r)
SELECT order_date, COUNT(*) FILTER (WHERE on_time) AS line_count,
       CAST(COALESCE(SUM(salestotal) FILTER (WHERE on_time), 0.00) AS DECIMAL(28,2)) AS sales_total,
       COUNT(*) FILTER (WHERE NOT on_time) AS late_lines
FROM t GROUP BY order_date
"""


# The whole-stream result in SQL over the fact table, for checking.
DAILY_SALES_SQL = _daily_sales_sql()
