"""The sales star: schemas, loading and checking.

A star is one order-line fact table and three dimensions (product, customer,
calendar). Tables are read from a folder holding ``<name>.parquet`` (a file or
a directory of files) or ``<name>/``, or from a Spark catalog database. Each
named column is checked against its declared type; extra columns pass through
untouched and nothing is dropped, merged or altered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT = "factsalesorder"
PRODUCT = "dimproduct"
CUSTOMER = "dimcustomer"
DATE = "dimdate"
STAR_TABLES = (FACT, PRODUCT, CUSTOMER, DATE)

MONEY = T.DecimalType(18, 2)

FACT_SCHEMA = T.StructType([
    T.StructField("salesorderkey", T.LongType()),
    T.StructField("salesorderdatekey", T.IntegerType()),
    T.StructField("productkey", T.LongType()),
    T.StructField("customerkey", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("salestotal", MONEY),
    T.StructField("loadedat", T.TimestampType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("productkey", T.LongType()),
    T.StructField("productname", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("listprice", MONEY),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customerkey", T.LongType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("countryregion", T.StringType()),
])

DATE_SCHEMA = T.StructType([
    T.StructField("datekey", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("monthname", T.StringType()),
    T.StructField("weekdayname", T.StringType()),
    T.StructField("dayofmonth", T.IntegerType()),
])

SCHEMAS = {FACT: FACT_SCHEMA, PRODUCT: PRODUCT_SCHEMA, CUSTOMER: CUSTOMER_SCHEMA, DATE: DATE_SCHEMA}


# Columns that only the jobs about arrival times need; they ask for them with require_arrival.
OPTIONAL = {(FACT, "loadedat")}


class StarSchemaError(ValueError):
    """A star table is missing, or a named column is missing or of the wrong type."""


@dataclass(frozen=True)
class Star:
    """The four star tables as DataFrames with their declared column types."""

    fact: DataFrame
    product: DataFrame
    customer: DataFrame
    date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {FACT: self.fact, PRODUCT: self.product, CUSTOMER: self.customer, DATE: self.date}


def _widens_to(actual: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``actual`` is exactly representable in ``declared``."""
    if actual == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType):
        return isinstance(actual, integral)
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType))
    if isinstance(declared, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return (actual.scale <= declared.scale
                    and actual.precision - actual.scale <= declared.precision - declared.scale)
        return isinstance(actual, integral[:3])
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, T.TimestampNTZType)
    return False


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and cast widened columns.

    Raises StarSchemaError naming the first missing or unreadable column. Extra
    columns keep their position after the declared ones and their own types.
    """
    declared = SCHEMAS[table]
    actual = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in declared.fields:
        found = actual.get(field.name)
        if found is None and (table, field.name) in OPTIONAL:
            continue
        if found is None:
            raise StarSchemaError(f"{table}: column {field.name} is missing")
        if not _widens_to(found.dataType, field.dataType):
            raise StarSchemaError(
                f"{table}: column {field.name} is {found.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
        c = F.col(f"`{found.name}`")
        out.append((c if found.dataType == field.dataType else c.cast(field.dataType)).alias(field.name))
    names = {f.name for f in declared.fields}
    extras = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in names]
    return df.select(*out, *extras)


def require_arrival(fact: DataFrame) -> DataFrame:
    """``fact`` itself, if it says when each line arrived."""
    if "loadedat" not in fact.columns:
        raise StarSchemaError(f"{FACT}: column loadedat is missing")
    return fact


def table_path(spark: SparkSession, folder: str, table: str) -> str | None:
    """Location of ``table`` under ``folder`` (``<table>.parquet`` or ``<table>``), or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for candidate in (f"{folder.rstrip('/')}/{table}.parquet", f"{folder.rstrip('/')}/{table}"):
        path = jvm.org.apache.hadoop.fs.Path(candidate)
        if path.getFileSystem(conf).exists(path):
            return candidate
    return None


def read_table(spark: SparkSession, table: str, folder: str | None = None,
               database: str | None = None) -> DataFrame:
    """Read one star table from a folder or a catalog database and conform it."""
    if database is not None:
        name = f"{database}.{table}"
        if not spark.catalog.tableExists(name):
            raise StarSchemaError(f"table {name} does not exist")
        return conform(spark.table(name), table)
    if folder is None:
        raise ValueError("give a folder or a database")
    path = table_path(spark, folder, table)
    if path is None:
        raise StarSchemaError(f"table {table} not found under {folder}")
    found = spark.read.parquet(path)
    declared = SCHEMAS[table]
    if all(found.schema[f.name].dataType == f.dataType for f in declared.fields
           if f.name in found.schema.fieldNames()) and set(declared.fieldNames()) <= set(found.schema.fieldNames()):
        # Types match: read with the explicit schema so the scan never infers.
        extras = [f for f in found.schema.fields if f.name not in declared.fieldNames()]
        explicit = T.StructType(list(declared.fields) + extras)
        return conform(spark.read.schema(explicit).parquet(path), table)
    return conform(found, table)


def load_star(spark: SparkSession, folder: str | None = None, database: str | None = None) -> Star:
    """Read and check the four star tables from a folder or a catalog database."""
    return Star(*(read_table(spark, t, folder, database) for t in STAR_TABLES))


def star_from_frames(fact: DataFrame, product: DataFrame, customer: DataFrame, date: DataFrame) -> Star:
    """Build a star from DataFrames already in memory, checking each."""
    return Star(conform(fact, FACT), conform(product, PRODUCT), conform(customer, CUSTOMER), conform(date, DATE))


def star_row_counts(star: Star) -> DataFrame:
    """One row per star table: table_name and row_count (repeats included)."""
    frames = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in star.tables().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Row counts of the four tables in SQL, for checking star_row_counts.
STAR_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in STAR_TABLES)
