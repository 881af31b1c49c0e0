"""Ingest fact lines as a stream, dropping re-delivered copies, with exactly-once output.

A re-delivered copy equals a row read before it in every column, nulls equal to
nulls. Rows may come in any order and any time after others, so nothing is dropped
for being late. Copies share their arrival time, so a micro-batch is compared only
with the stored rows of its own arrival months; no row is held as state.

Each micro-batch is written to a folder of its own, partitioned by arrival month, and
becomes visible when a small file that names the folder is created. A batch that
Spark replays after a stop finds that file and adds nothing; one that stopped before
it is written again to a new folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.tasks import ROWS_PER_TASK, tasks_for
from salesmart.sinks import files
from salesmart.sources.star import FACT_SCHEMA

BATCHES = "_batches"
MONTH = "arrivalmonth"
#: Each batch is compared with what is stored, so many small batches would read and shuffle the table many times.
BYTES_PER_BATCH = 64 << 30


def read_fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The fact files under ``path`` as a stream, with the declared fact schema.

    A micro-batch takes ``max_files_per_trigger`` files, or as many as hold ``BYTES_PER_BATCH``.

    ``path`` is a folder that new files arrive in, or a single file; the file
    source only watches folders and patterns, so a file is watched as a
    pattern matching just itself.
    """
    if files.exists(spark, path) and not files.is_dir(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.schema(FACT_SCHEMA).option(*limit).parquet(path)


def _committed(spark: SparkSession, target: str) -> list[str]:
    """The data folders of all committed batches that hold rows."""
    folder = f"{target}/{BATCHES}"
    if not files.list_names(spark, folder):
        return []
    return sorted(f"{target}/{r.value}" for r in spark.read.text(folder).where("value != '-'").collect())


def _stored(spark: SparkSession, target: str) -> DataFrame | None:
    folders = _committed(spark, target)
    schema = T.StructType([*FACT_SCHEMA.fields, T.StructField(MONTH, T.DateType())])
    return spark.read.schema(schema).option("basePath", target).parquet(*folders) if folders else None


def store_batch(batch: DataFrame, target: str, number: str) -> None:
    """Add the rows of a micro-batch that are not stored yet, once for each ``number``."""
    spark = batch.sparkSession
    marker = f"{target}/{BATCHES}/{number}"
    if files.has_content(spark, marker):
        return
    rows = batch.withColumn(MONTH, F.trunc("loadedat", "month"))
    sizes = rows.groupBy(F.col(MONTH).alias("month")).count().collect()  # at most one row a month
    months = F.broadcast(spark.createDataFrame([(r["month"], 1 + r["count"] // ROWS_PER_TASK) for r in sizes], "month date, parts bigint"))
    stored = _stored(spark, target)
    if stored is not None:
        known = stored.join(months, F.col(MONTH).eqNullSafe(F.col("month")), "left_semi").alias("known")
        rows = rows.alias("new")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in batch.columns]
        rows = rows.join(known, same, "left_anti")
    name = f"batch={number}-{uuid.uuid4().hex}"
    # Copies share a month and a part of it, so one shuffle serves to find them and to write few files.
    part = F.pmod(F.xxhash64(*batch.columns), F.col("parts")).alias("part")
    dealt = (rows.join(months, F.col(MONTH).eqNullSafe(F.col("month"))).select(*batch.columns, MONTH, part)
             .repartition(tasks_for(spark, sum(r["count"] for r in sizes)), MONTH, "part"))
    dealt.distinct().drop("part").write.partitionBy(MONTH).parquet(f"{target}/{name}")
    filled = any(n.startswith(f"{MONTH}=") for n in files.list_names(spark, f"{target}/{name}"))
    files.create_once(spark, marker, name if filled else "-")


def start_ingest(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start adding the stream's distinct rows to the table under ``target``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs until stopped. Restarting with the same ``checkpoint``
    resumes where the last committed micro-batch ended; to read everything anew,
    give a checkpoint folder that was never used.
    """
    target = target.rstrip("/")
    source = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: store_batch(batch, target, f"{source}-{number}")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The rows of every committed micro-batch."""
    stored = _stored(spark, target.rstrip("/"))
    return spark.createDataFrame([], FACT_SCHEMA) if stored is None else stored.select(FACT_SCHEMA.names)
