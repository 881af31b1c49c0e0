"""Append newly arrived fact lines to a warehouse fact table by arrival time.

The target folder holds one data folder per committed load and a ``_commits``
folder with one small file per load, numbered 1, 2, 3, ... Load n's file
names its data folder and the cutoff it loaded up to; the high-water mark is
the cutoff of the highest-numbered commit. A load:

1. reads the mark (none before the first load),
2. writes the source rows with mark < loadedat <= cutoff into a fresh data folder,
3. creates commit file n + 1 without overwrite, naming that folder and cutoff.

Rows and mark are therefore committed together by step 3. A load that stops
before it leaves a data folder no commit names; readers ignore it and the next
load redoes the work in a new folder, so no row is lost or loaded twice. Two
loads racing for the same number cannot both commit: the loser gets an error
and commits nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sinks import files

COMMITS = "_commits"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class ConcurrentLoadError(RuntimeError):
    """Another load committed the same load number first."""


def _micros(t: dt.datetime | int) -> int:
    if isinstance(t, int):
        return t
    if t.tzinfo is None:
        raise ValueError(f"the cutoff {t} has no time zone")
    delta = t - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def commits(spark: SparkSession, path: str) -> list[tuple[int, str, int]]:
    """(number, data folder, cutoff in microseconds since the epoch) of each committed load."""
    folder = f"{path.rstrip('/')}/{COMMITS}"
    if not files.exists(spark, folder):
        return []
    out = []
    for name in files.list_names(spark, folder):
        if name.isdigit():
            parts = files.read_text(spark, f"{folder}/{name}").split()
            if len(parts) == 2 and parts[1].lstrip("-").isdigit():
                out.append((int(name), parts[0], int(parts[1])))
    return sorted(out)


def _next_number(spark: SparkSession, path: str) -> int:
    """One past the highest commit number taken, counting a half-written commit file too."""
    taken = [int(n) for n in files.list_names(spark, f"{path.rstrip('/')}/{COMMITS}") if n.isdigit()]
    return max(taken, default=0) + 1


def high_water_mark(spark: SparkSession, path: str) -> int | None:
    """The cutoff of the latest committed load in microseconds since the epoch, or None."""
    done = commits(spark, path)
    return done[-1][2] if done else None


def read_loaded(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of every committed load; uncommitted data folders are ignored."""
    folders = [f"{path.rstrip('/')}/{data}" for _, data, _ in commits(spark, path)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def load_increment(source: DataFrame, path: str, cutoff: dt.datetime | int, commit: bool = True) -> int | None:
    """Load the source rows that arrived after the mark and up to ``cutoff``; returns the
    number of the new commit, or None when ``cutoff`` is not past the mark.

    ``cutoff`` is a datetime with a time zone, or microseconds since the epoch.

    ``commit=False`` writes the rows but stops before the commit, as a load that
    is interrupted would; such a load changes nothing visible.
    """
    spark = source.sparkSession
    done = commits(spark, path)
    mark = done[-1][2] if done else None
    number = _next_number(spark, path)
    upto = _micros(cutoff)
    if mark is not None and upto <= mark:
        return None
    arrived = F.col("loadedat")  # compared as it is stored, so that the bounds reach the scan
    rows = source.where(arrived <= F.timestamp_micros(F.lit(upto)))
    if mark is not None:
        rows = rows.where(arrived > F.timestamp_micros(F.lit(mark)))
    data = f"data-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{data}")
    if not commit:
        return None
    if not files.create_once(spark, f"{path.rstrip('/')}/{COMMITS}/{number}", f"{data} {upto}"):
        raise ConcurrentLoadError(f"load {number} of {path} was committed by another run")
    return number
