"""A table, or a set of tables, stored as numbered versions, each replacing the last in one commit.

The table folder holds data folders and a ``_versions`` folder with one small
file per version, numbered 1, 2, 3, ..., naming that version's data folder.
Writing a version writes a fresh data folder and then creates the next
version file without overwrite, so readers see either the old version or the
new one, never a mix, and a write that stops before its version file changes
nothing. Two writers racing for one number cannot both commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from salesmart.sinks import files

VERSIONS = "_versions"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed the same version number first."""


def _folder(path: str) -> str:
    return f"{path.rstrip('/')}/{VERSIONS}"


def all_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, data folder) of each committed version, in order."""
    names = (name for name in files.list_names(spark, _folder(path)) if name.isdigit())
    found = ((int(name), files.read_text(spark, f"{_folder(path)}/{name}").strip()) for name in names)
    return sorted((number, data) for number, data in found if data)


def current_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """(number, data folder) of the latest committed version, or None."""
    found = all_versions(spark, path)
    return found[-1] if found else None


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The rows of the latest version, or None when the table has none."""
    current = current_version(spark, path)
    if current is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path.rstrip('/')}/{current[1]}")


def commit_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the table's next version; returns its number."""
    return _commit(df.sparkSession, path, lambda folder: df.write.mode("errorifexists").parquet(folder))


def commit_tables(tables: dict[str, DataFrame], path: str) -> int:
    """Write several tables as the next version of a set, which readers see together or not at all."""
    def write(folder: str) -> None:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return _commit(next(iter(tables.values())).sparkSession, path, write)


def read_tables(spark: SparkSession, path: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """The named tables of the set's latest version."""
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no version of {path} has been committed")
    return {name: spark.read.parquet(f"{path.rstrip('/')}/{current[1]}/{name}") for name in names}


def _commit(spark: SparkSession, path: str, write: Callable[[str], None]) -> int:
    taken = [int(n) for n in files.list_names(spark, _folder(path)) if n.isdigit()]
    number = max(taken, default=0) + 1
    data = f"data-{uuid.uuid4().hex}"
    write(f"{path.rstrip('/')}/{data}")
    if not files.create_once(spark, f"{_folder(path)}/{number}", data):
        raise ConcurrentWriteError(f"version {number} of {path} was committed by another writer")
    return number
