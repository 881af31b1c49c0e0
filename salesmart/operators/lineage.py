"""Cut the lineage of an intermediate result that a plan reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.session import work_root


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, with its lineage cut.

    For intermediates (per-customer totals, per-product totals, one level of a
    search) that a plan would otherwise rebuild from the fact once per use.
    The checkpoint is reliable (it survives the loss of executors), unlike a
    cache. Without a checkpoint folder the DataFrame is returned unchanged.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)


def stored_step(df: DataFrame) -> DataFrame:
    """``df`` written as a table of its own under the shared checkpoint folder and read back.

    For loops: a checkpoint keeps the size that Spark expected of its plan, and these estimates multiply with
    every join of a further round. A table that was read back has the size of its files.
    """
    path = work_root(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
