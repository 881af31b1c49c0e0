"""Report tables stored under a namespace folder, written once and committed atomically.

A stored table lives in ``<root>/<namespace>/<table>/``. Each write goes to a
fresh ``data-<id>/`` folder inside it; only when Spark has committed that
folder (its ``_SUCCESS`` file is there) does the job create the table's
``_COMMITTED`` marker, naming the folder. So a table is

* complete when the marker exists,
* partial when the folder exists without a marker (a write that stopped), and
* absent otherwise.

Readers only ever see a committed folder, a rerun never rewrites a complete
table, and a stopped write is redone in a new folder without touching the old
one. The marker is created without overwrite, so two runs racing for a table
cannot both commit.

:func:`replace_rows` gives a complete table new rows as its next version (see
:mod:`salesmart.sinks.versions`), which readers see from its commit on.
:func:`register_table` makes a stored table known to the catalog for SQL; it
never changes an entry that exists.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart.sinks import files, versions

MARKER = "_COMMITTED"
_IDENTIFIER = re.compile(r"^[A-Za-z0-9_]+$")


class UnsafeNameError(ValueError):
    """A namespace or table name that is not a plain identifier."""


def check_identifier(name: str) -> str:
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise UnsafeNameError(f"not a plain identifier (letters, digits, underscore): {name!r}")
    return name


@dataclass(frozen=True)
class StoredTable:
    root: str
    namespace: str
    name: str

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{self.name}"

    @property
    def marker(self) -> str:
        return f"{self.folder}/{MARKER}"


def namespace_folder(root: str, namespace: str) -> str:
    return f"{root.rstrip('/')}/{check_identifier(namespace)}"


def ensure_namespace(spark: SparkSession, root: str, namespace: str) -> bool:
    """Create the namespace folder if absent; True if it was absent."""
    folder = namespace_folder(root, namespace)
    created = not files.exists(spark, folder)
    if created:
        files.mkdirs(spark, folder)
    return created


def table_state(spark: SparkSession, table: StoredTable) -> str:
    """'complete', 'partial' or 'absent'."""
    if committed_folders(spark, table):
        return "complete"
    if files.exists(spark, table.folder):
        return "partial"
    return "absent"


def committed_folders(spark: SparkSession, table: StoredTable) -> list[str]:
    """The names of the data folders that were committed, the current one last."""
    first = [files.read_text(spark, table.marker).strip()] if files.has_content(spark, table.marker) else []
    return first + [data for _, data in versions.all_versions(spark, table.folder)]


def _data_folder(spark: SparkSession, table: StoredTable) -> str:
    return f"{table.folder}/{committed_folders(spark, table)[-1]}"


def register_table(spark: SparkSession, table: StoredTable) -> bool:
    """Add a complete table to the catalog as ``namespace.name``; False if that name is taken."""
    if spark.catalog.tableExists(f"{table.namespace}.{table.name}"):
        return False
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.namespace}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{table.namespace}`.`{table.name}` "
              f"USING parquet LOCATION '{_data_folder(spark, table)}'")
    return True


def read_stored(spark: SparkSession, table: StoredTable) -> DataFrame:
    """The committed rows of a complete table."""
    return spark.read.parquet(_data_folder(spark, table))


def replace_rows(df: DataFrame, table: StoredTable) -> int:
    """Store ``df`` as the next version of a complete table; returns the version's number."""
    if table_state(df.sparkSession, table) != "complete":
        raise ValueError(f"{table.namespace}.{table.name} has not been stored yet")
    return versions.commit_version(df, table.folder)


def write_if_absent(df: DataFrame, root: str, namespace: str, name: str) -> tuple[bool, DataFrame]:
    """Store ``df`` as ``namespace.name`` unless a complete table of that name exists.

    Returns (created, stored rows). An existing complete table is left
    untouched and its rows are returned; a partial one is superseded by a new
    committed folder.
    """
    spark = df.sparkSession
    table = StoredTable(root, check_identifier(namespace), check_identifier(name))
    if table_state(spark, table) == "complete":
        return False, read_stored(spark, table)
    data_name = f"data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table.folder}/{data_name}")
    created = files.create_once(spark, table.marker, data_name)
    if not created and table_state(spark, table) != "complete":  # an empty marker keeps its place; the table starts with a version
        created = files.create_once(spark, f"{table.folder}/{versions.VERSIONS}/1", data_name)
    return created, read_stored(spark, table)


def store_report_if_absent(df: DataFrame, root: str, namespace: str, name: str) -> DataFrame:
    """Store a report's rows as ``namespace.name`` only if no such table exists yet."""
    return write_if_absent(df, root, namespace, name)[1]
