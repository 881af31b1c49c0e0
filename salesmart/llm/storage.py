"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import work_root


#: Most bytes of rows that go to a Python process at a time; rows may be wide, and Spark and Python both hold a copy.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bounds the Arrow batches of the jobs that run inside; the session's own setting returns afterwards."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared folder and read back.

    Cuts the lineage: later steps read the files, which outlive any executor.
    """
    path = f"{work_root(df.sparkSession, purpose)}/rows"
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system a URI or absolute path belongs to, and the path within it."""
    return arrow_fs.FileSystem.from_uri(uri)


def small_or_shuffled(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """A narrow table, marked for broadcast if it has at most ``max_rows`` rows; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df
