"""Store the fact partitioned by order year and month, replacing only the months written.

The write uses Spark's dynamic partition overwrite, so a partition that the
written rows do not touch is left as it is. Before writing, the rows are
rebalanced on the partition columns: adaptive execution then groups each month
into few tasks and splits a large month into pieces of the advisory size, so
a month is written as a handful of files rather than one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import is_real_date_key, key_month, key_year
from salesmart.plans.sqltext import valid_key

KEY = "salesorderdatekey"
PARTITION_COLUMNS = ("order_year", "order_month")


def with_order_month(fact: DataFrame) -> DataFrame:
    """The fact with order_year and order_month from a real date key; null for null or broken keys."""
    real = is_real_date_key(KEY)
    return fact.withColumns({"order_year": F.when(real, key_year(KEY)),
                             "order_month": F.when(real, key_month(KEY))})


def write_by_month(fact: DataFrame, path: str) -> None:
    """Write the fact under ``path`` partitioned by order year and month, replacing only
    the partitions present in ``fact``."""
    (with_order_month(fact)
     .hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(path))


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """order_year, order_month and row_count of every stored partition."""
    return (spark.read.parquet(path).groupBy(*PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("row_count")))


# The partition counts of a fresh target in SQL over the fact, for checking.
PARTITION_COUNTS_SQL = """
SELECT CASE WHEN v THEN CAST(salesorderdatekey // 10000 AS INTEGER) END AS order_year,
       CASE WHEN v THEN CAST((salesorderdatekey // 100) % 100 AS INTEGER) END AS order_month,
       COUNT(*) AS row_count
FROM (SELECT *, COALESCE({valid}, FALSE) AS v FROM factsalesorder) GROUP BY 1, 2
""".format(valid=valid_key(KEY))
