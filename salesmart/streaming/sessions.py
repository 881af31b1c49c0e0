"""Group each user's events into sessions as they stream in.

Events may come in any order and at any time, and a late one may extend a session or join
two, so no session is ever closed for good and no event is dropped for being late. Each
micro-batch only adds its distinct events, reduced to user, time slice and event, as a
``batch_id`` partition that a replay after a restart writes again. Sessions follow from
the set of all events: neither their order nor repeats change it, so there are no
outdated session rows to take back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.sinks import files

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint"
STORED_SCHEMA = "user_id bigint, slice timestamp_ntz, event_id bigint, first timestamp_ntz, last timestamp_ntz"
GAP = "6 hours"


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 200) -> DataFrame:
    """The event files under ``path``, a folder that new files arrive in or a single file, as a stream."""
    if files.exists(spark, path) and not files.is_dir(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"  # the file source watches patterns, not files
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def sliced(events: DataFrame, gap: str) -> DataFrame:
    """First and last time of each user's event within slices as long as ``gap``; all events of a slice share a session."""
    return (events.where("user_id IS NOT NULL AND ts IS NOT NULL")
            .groupBy("user_id", F.window("ts", gap).start.alias("slice"), "event_id")
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))


def start_sessions(stream: DataFrame, target: str, checkpoint: str, gap: str = GAP, available_now: bool = True) -> StreamingQuery:
    """Start adding the stream's events under ``target``. ``gap`` must stay the same for one ``target``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (sliced(batch, gap).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def user_sessions(spark: SparkSession, target: str, gap: str = GAP) -> DataFrame:
    """user_id, session_start, session_end and event_count of all sessions among the events stored so far.

    A new session starts where ``gap`` or more lies between neighbours. Only one row a slice is put in
    order, so a user with very many events is no larger there than the time they span.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(target)
    slices = stored.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slice")
    starts = F.col("first") - F.lag("last").over(in_order) >= F.expr(f"INTERVAL {gap}")
    slices = (slices.withColumn("start", F.when(F.coalesce(starts, F.lit(True)), F.col("first")))
              .withColumn("session_start", F.last("start", ignorenulls=True).over(in_order)))
    session = ["user_id", "session_start"]
    ends = slices.groupBy(*session).agg(F.max("last").alias("session_end"))
    events = (stored.select("user_id", "slice", "event_id").join(slices.select(*session, "slice"), ["user_id", "slice"])
              .select(*session, "event_id").distinct().groupBy(*session).agg(F.count("event_id").alias("event_count")))
    return ends.join(events, session).select(*session, "session_end", "event_count")


# Sessions of all events with the default gap.
USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, event_id, COALESCE(ts - LAG(ts) OVER u >= INTERVAL 6 HOURS, TRUE) AS starts
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL WINDOW u AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM e)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(DISTINCT event_id) AS event_count FROM s GROUP BY user_id, session
"""
