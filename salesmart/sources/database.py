"""Read the star tables from a relational database over JDBC.

Each table is read in ``partitions`` parallel range reads on its key column,
so no single task pulls a whole table; the key's bounds come from one small
aggregate query to the database. Credentials and driver settings are passed
in ``properties`` by the caller, never stored here. The tables are then checked
against the declared star schema like any other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.sinks.tables import check_identifier
from salesmart.sources.star import CUSTOMER, DATE, FACT, PRODUCT, STAR_TABLES, Star, conform

# The column each table is split on for parallel reads.
SPLIT_COLUMNS = {FACT: "salesorderkey", PRODUCT: "productkey", CUSTOMER: "customerkey", DATE: "datekey"}


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    schema: str | None = None, partitions: int = 64) -> DataFrame:
    """One star table from the database, split into ``partitions`` range reads on its key."""
    name = check_identifier(table) if schema is None else f"{check_identifier(schema)}.{check_identifier(table)}"
    key = SPLIT_COLUMNS[table]
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                             properties=properties).first()
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, name, properties=properties)
    else:
        df = spark.read.jdbc(url, name, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                             numPartitions=partitions, properties=properties)
    return conform(df.toDF(*[c.lower() for c in df.columns]), table)


def load_star_jdbc(spark: SparkSession, url: str, properties: dict[str, str], schema: str | None = None,
                   partitions: int = 64) -> Star:
    """The four star tables from a database reachable at ``url``."""
    return Star(*(read_table_jdbc(spark, url, t, properties, schema, partitions) for t in STAR_TABLES))
