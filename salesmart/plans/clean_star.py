"""A clean copy of the star: every row once, one row per dimension key, and facts that match all dimensions.

Rows that do not make it into the clean copy are kept beside it with the reason. All
tables are written as one version of a set, so readers see the clean tables together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lineage import materialised
from salesmart.sinks import versions
from salesmart.sources.star import CUSTOMER, DATE, FACT, PRODUCT, Star

#: The key of each dimension and the fact's column that refers to it.
DIMENSION_KEYS = {PRODUCT: ("productkey", "productkey"), CUSTOMER: ("customerkey", "customerkey"), DATE: ("datekey", "salesorderdatekey")}
SET_ASIDE = "_set_aside"


def one_row_per_key(distinct_rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The row of each key that comes first when all columns are compared, and all other rows.

    ``distinct_rows`` has no two equal rows; null counts as a key.
    """
    columns = distinct_rows.columns
    first = distinct_rows.groupBy(key).agg(F.min(F.struct(columns)).alias("first"))
    kept = first.select("first.*")
    same = reduce(lambda a, b: a & b, (F.col(f"row.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in columns))
    others = distinct_rows.alias("row").join(kept.alias("kept"), same, "left_anti")
    return kept, others.withColumn("reason", F.lit(f"another row of this {key} is published"))


def flag_unmatched(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``facts`` with a ``reason`` that names the references no published dimension row answers, else null.

    ``dimensions`` hold each key once, so no join adds a fact row.
    """
    reasons = []
    for table, (key, reference) in DIMENSION_KEYS.items():
        keys = dimensions[table].select(F.col(key).alias(f"_{table}")).where(F.col(f"_{table}").isNotNull())
        facts = facts.join(keys, F.col(reference) == F.col(f"_{table}"), "left")
        reasons.append(F.when(F.col(f"_{table}").isNull(), F.lit(f"{reference} is not in {table}")))
    reason = F.concat_ws(", ", *reasons)
    return facts.withColumn("reason", F.when(reason != "", reason)).drop(*(f"_{t}" for t in DIMENSION_KEYS))


def publish_clean_star(spark: SparkSession, star: Star, path: str) -> DataFrame:
    """Publish the clean star under ``path`` and return what became of the rows of each table.

    The clean tables stand in the latest version of ``path`` under the star's table names, the rows set
    aside under the same names with ``_set_aside``. Values are published as they are. A run that stops
    before its commit publishes nothing and can be repeated; an earlier version stays readable.
    Columns: table_name, rows_read, copies_removed, rows_set_aside, rows_published.
    """
    read = star.tables()
    distinct = {name: materialised(df.dropDuplicates()) for name, df in read.items()}
    tables, clean = {}, {}
    for name, (key, _) in DIMENSION_KEYS.items():
        clean[name], tables[name + SET_ASIDE] = one_row_per_key(distinct[name], key)
    facts = materialised(flag_unmatched(distinct[FACT], clean))
    clean[FACT], tables[FACT + SET_ASIDE] = facts.where("reason IS NULL").drop("reason"), facts.where("reason IS NOT NULL")
    versions.commit_tables(clean | tables, path)

    stored = versions.read_tables(spark, path, [*clean, *tables])
    counts = []
    for name in read:
        rows, published, aside = read[name].count(), stored[name].count(), stored[name + SET_ASIDE].count()
        counts.append((name, rows, rows - published - aside, aside, published))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, copies_removed bigint, rows_set_aside bigint, rows_published bigint")


def _dimension_counts_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows_read,
    (SELECT COUNT(*) FROM {table}) - COUNT(*) AS copies_removed,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {key} FROM {table})) AS rows_set_aside,
    (SELECT COUNT(*) FROM (SELECT DISTINCT {key} FROM {table})) AS rows_published
FROM (SELECT DISTINCT * FROM {table})"""


PUBLISH_CLEAN_STAR_SQL = "\nUNION ALL\n".join(_dimension_counts_sql(t, key) for t, (key, _) in DIMENSION_KEYS.items()) + f"""
UNION ALL
SELECT '{FACT}', (SELECT COUNT(*) FROM {FACT}), (SELECT COUNT(*) FROM {FACT}) - COUNT(*),
    COUNT(*) FILTER (NOT matched), COUNT(*) FILTER (matched)
FROM (SELECT COALESCE(salesorderdatekey IN (SELECT datekey FROM dimdate), FALSE)
             AND COALESCE(productkey IN (SELECT productkey FROM dimproduct WHERE productkey IS NOT NULL), FALSE)
             AND COALESCE(customerkey IN (SELECT customerkey FROM dimcustomer WHERE customerkey IS NOT NULL), FALSE) AS matched
      FROM (SELECT DISTINCT * FROM {FACT}))
"""
