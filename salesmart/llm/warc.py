"""Web archives (WARC 1.0) as a Spark data source, with revisit records for repeated payloads.

Reading plans one task per archive file. Each record's header is parsed first;
record-type and other header predicates that Spark pushes down are tested on it,
and the body of a record that fails them, or whose payload no requested column
needs, is skipped over without being read or decoded. Ask for columns with
``spark.read.format("warc").schema(...)``: any of those in :data:`FIELDS`.

Writing gives one file per task, made visible under its final name only when the
task is complete, and a list of the files of the whole write once all are there.
Payloads are stored with the HTTP content encoding gzip, so that records can still be
skipped over; digests and lengths are those of the payload before it.
"""

from __future__ import annotations

import base64
import gzip
import json
import uuid
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage)

from salesmart.llm.storage import open_store

FIELDS = ("record_type string, record_id string, target_uri string, record_date string, payload_digest string, "
          "payload_bytes bigint, refers_to string, payload binary")
#: The header that each column holds.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "record_date": "warc-date", "payload_digest": "warc-payload-digest",
           "payload_bytes": "x-payload-length", "refers_to": "warc-refers-to"}
CHUNK = 1 << 20
LISTING = "_files.json"


class WarcSource(DataSource):
    """``format("warc")``; the option ``path`` is the folder of the archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FIELDS

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return WarcWriter(self.options["path"], schema.names)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and list predicates on text headers; leave the rest to Spark."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In) else None
            if column in HEADERS and column != "payload_bytes":
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = open_store(self.path)
        with store.open_input_stream(f"{folder}/{LISTING}") as f:
            return [InputPartition(f"{folder}/{name}") for name in json.loads(f.read())] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        store, _ = open_store(self.path)
        payload_wanted = "payload" in self.columns
        with store.open_input_file(partition.value) as f:
            at, size = 0, f.size()
            while at < size:
                header, at = _header(f, at)
                length = int(header["content-length"])
                row = {c: header.get(h) for c, h in HEADERS.items()}
                if all(row[c] in values for c, values in self.wanted.items()):
                    row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
                    row["payload"] = None
                    if payload_wanted and row["record_type"] == "response":
                        f.seek(at)
                        head, _, body = f.read(length).partition(b"\r\n\r\n")
                        row["payload"] = gzip.decompress(body) if b"\r\ncontent-encoding: gzip" in head.lower() else body
                    yield tuple(row[c] for c in self.columns)
                at += length + 4


def _header(f, at: int) -> tuple[dict[str, str], int]:
    """The named fields of the record that starts at ``at``, and where its body starts."""
    f.seek(at)
    head = b""
    while (end := head.find(b"\r\n\r\n")) < 0:
        more = f.read(1024 if not head else CHUNK)
        if not more:
            raise ValueError(f"the record at byte {at} has no complete header")
        head += more
    lines = head[:end].decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"no record starts at byte {at}")
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}, at + end + 4


class WarcWriter(DataSourceWriter):
    """Rows with the columns of :data:`FIELDS`, each as one record, ``payload`` null in revisits."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc"
        with store.open_output_stream(f"{folder}/.{name}") as f:
            for row in iterator:
                f.write(_record(dict(zip(self.columns, row))))
        store.move(f"{folder}/.{name}", f"{folder}/{name}")
        return Written(name)

    def commit(self, messages: list) -> None:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{LISTING}") as f:
            f.write(json.dumps(sorted(m.name for m in messages if m)).encode())

    def abort(self, messages: list) -> None:
        """Nothing is listed, so no reader sees the files of a stopped write."""


class Written(WriterCommitMessage):
    def __init__(self, name: str):
        self.name = name


def _record(row: dict) -> bytes:
    payload = row["payload"]
    content = gzip.compress(payload, 1, mtime=0) if payload else b""
    encoding = "Content-Encoding: gzip\r\n" if content else ""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{encoding}Content-Length: {len(content)}\r\n\r\n"
    body = http.encode() + content
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"],
              "WARC-Date": row["record_date"], "WARC-Target-URI": row["target_uri"],
              "WARC-Payload-Digest": row["payload_digest"], "X-Payload-Length": row["payload_bytes"],
              "WARC-Refers-To": row["refers_to"],
              "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
              if row["record_type"] == "revisit" else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    lines = (f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.0\r\n" + "".join(lines).encode("utf-8", "replace") + b"\r\n" + body + b"\r\n\r\n"


def record_id(page_id) -> F.Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def page_id_of(record) -> F.Column:
    return F.regexp_extract(record, "<urn:page:(-?[0-9]+)>", 1).try_cast("bigint")


def archive_records(pages: DataFrame, *, date: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) as archive records, repeated payloads as revisits.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of at least
    ``min_bytes`` bytes, the one with the smallest page_id is a response and the
    others are revisits that refer to it; shorter payloads are all responses. Rows
    that repeat that smallest page_id are responses too. Rows without a page_id
    cannot be referred to and are left out. Other columns are not read.
    """
    base32 = F.udf(lambda h: base64.b32encode(bytes.fromhex(h)).decode(), "string")
    pages = (pages.where(F.col("page_id").isNotNull())
             .select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
             .withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")}))
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("payload_bytes") >= min_bytes) & (F.col("page_id") != F.col("first_id"))
    return pages.join(first, "sha1").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        record_id(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"),
        F.lit(date).alias("record_date"), F.concat(F.lit("sha1:"), base32("sha1")).alias("payload_digest"),
        "payload_bytes", F.when(revisit, record_id(F.col("first_id"))).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records with the columns of :data:`FIELDS` to a new folder of archives."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").option("path", path).save()


def read_archives(spark: SparkSession, path: str, columns: str = FIELDS) -> DataFrame:
    """The records of a folder of archives, with the asked-for ``columns``.

    Turns on Spark's filter push-down for Python data sources in this session,
    which Spark requires of a source that accepts filters.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).option("path", path).load()
