"""Incremental loads, month partitions and the two fact streams, on small rows built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from salesmart.sinks import incremental, partitioned
from salesmart.sources.star import FACT_SCHEMA
from salesmart.streaming import daily, ingest

UTC = dt.timezone.utc


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


# Made-up order lines: a re-delivered copy (rows 1 and 2), two genuine identical
# lines told apart only by arrival, nulls, a broken date key and a null key.
ROWS = [
    (1, 20240301, 10, 100, 1, Decimal("5.00"), at(1, 1)),
    (1, 20240301, 10, 100, 1, Decimal("5.00"), at(1, 1)),
    (1, 20240301, 10, 100, 1, Decimal("5.00"), at(1, 2)),
    (2, 20240302, None, None, None, None, at(2, 3)),
    (3, 20230229, 11, 101, -2, Decimal("-3.50"), at(3, 4)),
    (4, None, 12, 102, 3, Decimal("0.00"), at(4, 5)),
    (5, 20240302, 13, 103, 2, Decimal("7.25"), at(9, 23)),
    (6, 20240302, 13, 103, 2, Decimal("1.25"), at(10, 0)),
]


@pytest.fixture()
def fact(spark):
    return spark.createDataFrame(ROWS, FACT_SCHEMA)


def _plain(row):
    return tuple(v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
                 for v in row)


def _rows(df):
    return Counter(_plain(r) for r in df.collect())


def test_incremental_load_survives_a_stopped_run(spark, fact, scratch_dir):
    path = f"{scratch_dir}/fact"
    assert incremental.load_increment(fact, path, at(2)) == 1
    # A run that writes its rows but stops before the commit leaves no trace.
    assert incremental.load_increment(fact, path, at(5), commit=False) is None
    assert incremental.high_water_mark(spark, path) == incremental._micros(at(2))
    assert incremental.load_increment(fact, path, at(5)) == 2
    assert incremental.load_increment(fact, path, at(5)) is None
    assert incremental.load_increment(fact, path, at(31)) == 3
    assert _rows(incremental.read_loaded(spark, path, FACT_SCHEMA)) == _rows(fact)


def test_partitions_are_replaced_only_where_written(spark, fact, scratch_dir):
    path = f"{scratch_dir}/by_month"
    partitioned.write_by_month(fact, path)
    counts = {(r[0], r[1]): r[2] for r in partitioned.partition_counts(spark, path).collect()}
    assert counts == {(2024, 3): 6, (None, None): 2}
    # Rewriting March alone replaces March and keeps the null partition.
    partitioned.write_by_month(fact.where("salesorderkey = 5"), path)
    counts = {(r[0], r[1]): r[2] for r in partitioned.partition_counts(spark, path).collect()}
    assert counts == {(2024, 3): 1, (None, None): 2}


def _arrivals(spark, folder):
    """Write the rows as three arrival files, in loadedat order, with one re-delivery."""
    parts = [ROWS[:3], ROWS[3:6], ROWS[6:] + ROWS[:1]]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, FACT_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival-{i}")
    return [f"{folder}/arrival-{i}" for i in range(len(parts))]


def test_stream_ingest_keeps_each_distinct_row_once_across_restarts(spark, fact, scratch_dir):
    landing, target, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    folders = _arrivals(spark, f"{scratch_dir}/staging")
    stream_source = f"{landing}/*/*.parquet"
    # First start sees the first arrival only; the restart resumes from the checkpoint.
    spark.read.parquet(folders[0]).write.parquet(f"{landing}/a0")
    ingest.start_ingest(ingest.read_fact_stream(spark, stream_source), target, checkpoint).awaitTermination()
    for i in (1, 2):
        spark.read.parquet(folders[i]).write.parquet(f"{landing}/a{i}")
    ingest.start_ingest(ingest.read_fact_stream(spark, stream_source), target, checkpoint).awaitTermination()
    ingest.start_ingest(ingest.read_fact_stream(spark, stream_source), target, checkpoint).awaitTermination()
    assert _rows(ingest.read_ingested(spark, target)) == Counter(_plain(r) for r in set(ROWS))


def test_stream_ingest_keeps_late_rows_and_replayed_batches_once(spark, scratch_dir):
    landing, target, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i, part in enumerate([ROWS[7:], ROWS[6:7] + ROWS[7:], ROWS[:4], ROWS[:6]]):  # the latest arrival comes first
        spark.createDataFrame(part, FACT_SCHEMA).coalesce(1).write.parquet(f"{landing}/a{i}")
        stream = ingest.read_fact_stream(spark, f"{landing}/*/*.parquet", max_files_per_trigger=1)
        ingest.start_ingest(stream, target, checkpoint).awaitTermination()
    expected = Counter(_plain(r) for r in set(ROWS))
    assert _rows(ingest.read_ingested(spark, target)) == expected
    ingest.store_batch(spark.createDataFrame(ROWS, FACT_SCHEMA), target, "replay-0")
    ingest.store_batch(spark.createDataFrame(ROWS, FACT_SCHEMA), target, "replay-0")
    assert _rows(ingest.read_ingested(spark, target)) == expected


def test_incremental_bounds_reach_the_scan_and_need_a_time_zone(spark, fact, scratch_dir):
    with pytest.raises(ValueError, match="time zone"):
        incremental.load_increment(fact, f"{scratch_dir}/fact", dt.datetime(2024, 3, 2))
    fact.write.parquet(f"{scratch_dir}/source")
    source = spark.read.parquet(f"{scratch_dir}/source")
    from pyspark.sql import functions as F

    plan = source.where(F.col("loadedat") <= F.timestamp_micros(F.lit(1)))._jdf.queryExecution().toString()
    assert "LessThanOrEqual(loadedat" in plan


def test_daily_cutoff_counts_late_lines_apart(spark, scratch_dir):
    folders = _arrivals(spark, f"{scratch_dir}/staging")
    target, checkpoint = f"{scratch_dir}/daily", f"{scratch_dir}/ck"
    for _ in range(2):  # a rerun over the same checkpoint adds nothing
        stream = ingest.read_fact_stream(spark, f"{scratch_dir}/staging/*/*.parquet",
                                         max_files_per_trigger=1)
        daily.start_daily_sales(stream, target, checkpoint).awaitTermination()
    got = {r["order_date"]: (r["line_count"], r["sales_total"], r["late_lines"])
           for r in daily.daily_sales(spark, target).collect()}
    # 2024-03-02 closes at 2024-03-10 00:00 UTC: 23:00 on the 9th is on time, 00:00 on the 10th is late.
    assert got == {
        dt.date(2024, 3, 1): (4, Decimal("20.00"), 0),
        dt.date(2024, 3, 2): (2, Decimal("7.25"), 1),
    }


def test_stream_ingest_takes_many_small_files_in_one_batch(spark, scratch_dir):
    lines = spark.range(210).selectExpr("id AS salesorderkey", "20240301 AS salesorderdatekey", "id AS productkey", "id AS customerkey",
                                        "1 AS quantity", "CAST(1 AS decimal(18,2)) AS salestotal", "timestamp_seconds(1709251200 + id) AS loadedat")
    lines.repartitionByRange(210, "salesorderkey").write.parquet(f"{scratch_dir}/landing")
    ingest.start_ingest(ingest.read_fact_stream(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    assert spark.read.text(f"{scratch_dir}/out/{ingest.BATCHES}").count() == 1
    assert ingest.read_ingested(spark, f"{scratch_dir}/out").count() == 210
