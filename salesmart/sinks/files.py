"""Small file-system helpers over Hadoop's FileSystem API (local, HDFS or object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def has_content(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).getLen() > 0


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file holding ``text`` unless a file of that name exists; False if one does.

    The text is written under a hidden name of its own, which then gets its final name
    without overwriting. So a visible file is never empty or half-written, of several
    writers only one succeeds, and a writer that stops earlier leaves no visible file.
    """
    fs, target = _fs_path(spark, path)
    if fs.exists(target):
        return False
    target = fs.makeQualified(target)
    source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(source, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    try:
        _name_once(spark, fs, source, target)
    except Exception:
        if fs.exists(target):
            return False
        raise
    finally:
        if fs.exists(source):
            fs.delete(source, False)
    return True


def _name_once(spark: SparkSession, fs, source, target) -> None:
    """Give a file its final name, or fail if that exists."""
    jvm = spark.sparkContext._jvm
    if fs.getScheme() == "file":  # renaming a local file may overwrite; a link never does
        link = [jvm.java.nio.file.Path.of(p.toUri()) for p in (target, source)]
        jvm.java.nio.file.Files.createLink(*link)
        return
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.NONE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, options)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, p = _fs_path(spark, source)
    _, q = _fs_path(spark, target)
    return bool(fs.rename(p, q))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
