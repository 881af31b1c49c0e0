"""Commits by several writers at once, and by writers that stop half-way."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from salesmart.sinks import files, tables, versions


def test_one_of_many_writers_succeeds(spark, scratch_dir):
    for i in range(5):
        path = f"{scratch_dir}/marker-{i}"
        with ThreadPoolExecutor(8) as pool:
            won = list(pool.map(lambda w: files.create_once(spark, path, f"writer {w}"), range(8)))
        assert won.count(True) == 1
        assert files.read_text(spark, path) == f"writer {won.index(True)}"


def test_second_commit_while_the_first_is_half_way(spark, scratch_dir):
    path, rows = f"{scratch_dir}/table", spark.range(3)

    def write(folder):
        rows.write.parquet(folder)
        if len(files.list_names(spark, f"{path}/{versions.VERSIONS}")) == 0:
            assert versions.commit_version(spark.range(7), path) == 1

    with pytest.raises(versions.ConcurrentWriteError):
        versions._commit(spark, path, write)
    assert versions.read_current(spark, path).count() == 7
    assert versions.commit_version(rows, path) == 2
    assert versions.read_current(spark, path).count() == 3


def test_stop_before_the_marker_has_its_name(spark, scratch_dir, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    table = tables.StoredTable(scratch_dir, "reports", "numbers")
    with monkeypatch.context() as m:
        m.setattr(files, "_name_once", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.write_if_absent(spark.range(4), scratch_dir, "reports", "numbers")
    assert tables.table_state(spark, table) == "partial"
    created, stored = tables.write_if_absent(spark.range(5), scratch_dir, "reports", "numbers")
    assert created and stored.count() == 5


def test_rename_without_overwriting(spark, scratch_dir):
    """The way taken on shared file systems, tried on a local one."""
    fs, a = files._fs_path(spark, f"{scratch_dir}/a")
    _, b = files._fs_path(spark, f"{scratch_dir}/b")
    for p in (a, b):
        fs.create(p, False).close()

    class Shared:
        def __getattr__(self, name):
            return getattr(fs, name)

        def getScheme(self):
            return "shared"

    with pytest.raises(Exception, match="exist"):
        files._name_once(spark, Shared(), fs.makeQualified(a), fs.makeQualified(b))
    _, c = files._fs_path(spark, f"{scratch_dir}/c")
    files._name_once(spark, Shared(), fs.makeQualified(a), fs.makeQualified(c))
    assert fs.exists(c) and not fs.exists(a)


def test_set_of_tables_is_shown_at_once(spark, scratch_dir):
    path = f"{scratch_dir}/set"
    versions.commit_tables({"a": spark.range(1), "b": spark.range(2)}, path)

    def fail(folder):
        spark.range(9).write.parquet(f"{folder}/a")
        raise RuntimeError("stopped after the first table")

    with pytest.raises(RuntimeError):
        versions._commit(spark, path, fail)
    assert {k: df.count() for k, df in versions.read_tables(spark, path, "ab").items()} == {"a": 1, "b": 2}
