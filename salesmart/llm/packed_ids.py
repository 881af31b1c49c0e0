"""Token ids of a corpus in word-aligned Simple-8b files, written and read by Spark.

A 64-bit word holds a 4-bit selector and 60 bits that the selector divides among
1 to 60 ids. A value of over 60 bits is kept aside, and an escape word holds its
place. Ids are packed in blocks of 128 that start on a word of their own; the
offsets of the blocks let a reader unpack all blocks of a segment at once.

A file is a run of segments, each with the documents it covers. Files hold
documents in ascending order of their id; the list of files, written last, says
how many ids stand before each.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage)

from salesmart.llm.storage import open_store

BLOCK = 128
#: How many values a word holds under each selector, in 60 // count bits each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
LISTING = "_files.json"
#: A task keeps up to twice so many words.
KEPT_WORDS = 300_000
#: Plain words are of these Latin letters, and these marks may follow them.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
MARKS = ".,!?;:*#%&$"
PLAIN = re.compile(f"[{LETTERS}]+")
WORDS_AT_ONCE = 1000
DOCS_AT_ONCE = 256
#: More texts at a time hold fewer distinct words each.
TEXTS_AT_ONCE = 512


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and values aside, for an array of unsigned 64-bit values."""
    blocks = -(-len(values) // BLOCK)
    v = np.zeros((blocks, BLOCK + 60), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(values)] = values
    v[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    best = np.full((blocks, BLOCK), ESCAPE, np.int8)
    compared = v.astype(np.min_scalar_type(v.max(initial=0)))  # narrow numbers are compared faster
    widest = int(compared.max(initial=0)).bit_length()
    for selector in range(len(COUNTS) - 1, -1, -1):  # from one wide value to many narrow ones
        n = int(COUNTS[selector])
        if widest <= 60 // n:
            best[:] = selector
            continue
        too_wide = np.zeros((blocks, BLOCK + 61), np.uint8)  # may wrap: at most 60 are compared
        np.cumsum(compared >= 1 << 60 // n, axis=1, out=too_wide[:, 1:], dtype=np.uint8)
        fits = too_wide[:, n:n + BLOCK] == too_wide[:, :BLOCK]
        if np.count_nonzero(fits) * 64 < fits.size:
            break  # narrower values are too rare here to be worth a look
        best[fits] = selector
    taken = np.append(COUNTS, [1, 1])
    at, rows, chosen = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(rows):
        chosen.append((rows, at[rows]))
        at[rows] += taken[best[rows, at[rows]]]
        rows = rows[at[rows] < BLOCK]
    row, start = (np.concatenate(x) for x in zip(*chosen)) if chosen else (np.zeros(0, np.int64),) * 2
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    selectors = best[row, start].astype(np.uint64)
    words = selectors << np.uint64(60)
    for selector, n in enumerate(COUNTS.tolist()):
        own = np.flatnonzero(selectors == selector)
        for i in range(n):
            words[own] |= v[row[own], start[own] + i] << np.uint64(i * (60 // n))
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(row, np.arange(blocks)).astype(np.uint32), v[row[escaped], start[escaped]]


def unpack(words: np.ndarray, offsets: np.ndarray, aside: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` values of packed blocks."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [1, 1])[selectors]
    before = np.concatenate([[0], np.cumsum(counts)])
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    start = before[:-1] - before[offsets[block]] + block * (BLOCK + 60)
    out = np.zeros(len(offsets) * (BLOCK + 60), np.uint64)
    for selector, n in enumerate(COUNTS.tolist()):
        own = np.flatnonzero(selectors == selector)
        bits = 60 // n
        for i in range(n):
            out[start[own] + i] = words[own] >> np.uint64(i * bits) & np.uint64((1 << bits) - 1)
    own = np.flatnonzero(selectors == ESCAPE)
    out[start[own]] = aside[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out.reshape(-1, BLOCK + 60)[:, :BLOCK].reshape(-1)[:length]


def segment(doc_ids: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> bytes:
    words, offsets, aside = pack(values)
    parts = [x.tobytes() for x in (doc_ids.astype("<i8"), lengths.astype("<i8"), offsets.astype("<u4"),
                                   words.astype("<u8"), aside.astype("<u8"))]
    return b"SIDS" + struct.pack("<5Q", *map(len, parts)) + b"".join(parts)


def read_segments(f) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their numbers of ids, and all their ids, of one segment after another."""
    while head := f.read(44):
        if head[:4] != b"SIDS":
            raise ValueError("no segment starts here")
        doc_ids, lengths, offsets, words, aside = (
            np.frombuffer(f.read(n), kind) for n, kind in zip(struct.unpack("<5Q", head[4:]), ("<i8", "<i8", "<u4", "<u8", "<u8")))
        yield doc_ids, lengths, unpack(words, offsets, aside, int(lengths.sum()))


class PackedIds(DataSource):
    """``format("packed_ids")``: rows of doc_id and ids (little-endian unsigned 32-bit), with ``start`` when read."""

    @classmethod
    def name(cls) -> str:
        return "packed_ids"

    def schema(self) -> str:
        return "doc_id bigint, start bigint, ids binary"

    def reader(self, schema) -> DataSourceReader:
        return PackedIdsReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return PackedIdsWriter(self.options["path"])


class PackedIdsWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        partition = TaskContext.get().partitionId()
        name, total = f"part-{partition:06d}-{uuid.uuid4().hex}.ids", 0
        with store.open_output_stream(f"{folder}/.{name}") as f:
            for batch in iterator:
                for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                    part = batch.slice(at, DOCS_AT_ONCE)
                    packed = [x.as_py() for x in part.column(1)]
                    lengths = np.array([len(x) // 4 for x in packed])
                    total += int(lengths.sum())
                    f.write(segment(part.column(0).to_numpy(), lengths, np.frombuffer(b"".join(packed), "<u4").astype(np.uint64)))
        store.move(f"{folder}/.{name}", f"{folder}/{name}")
        return WrittenIds(partition, name, total)

    def commit(self, messages: list) -> None:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        files, start = [], 0
        for m in sorted((m for m in messages if m), key=lambda m: m.partition):
            files.append((m.name, start))
            start += m.total
        with store.open_output_stream(f"{folder}/{LISTING}") as f:
            f.write(json.dumps(files).encode())

    def abort(self, messages: list) -> None:
        """Nothing is listed, so no reader sees the files of a stopped write."""


class WrittenIds(WriterCommitMessage):
    def __init__(self, partition: int, name: str, total: int):
        self.partition, self.name, self.total = partition, name, total


class PackedIdsReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[InputPartition]:
        store, folder = open_store(self.path)
        with store.open_input_stream(f"{folder}/{LISTING}") as f:
            return [InputPartition((f"{folder}/{name}", start)) for name, start in json.loads(f.read())] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        name, start = partition.value
        store, _ = open_store(self.path)
        with store.open_input_stream(name) as f:
            for doc_ids, lengths, values in read_segments(f):
                ends = np.cumsum(lengths)
                packed = values.astype("<u4").tobytes()
                ids = [packed[4 * a:4 * b] for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(start + ends - lengths), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"])
                start += int(ends[-1])


class WordTokenizer:
    """Ids of texts by the ``tokenizers`` library, which sees each distinct word once.

    For vocabularies that drop white space before they look at words, so that the
    ids of a text are those of its words in order.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lower_case = Tokenizer.from_str(self.tokenizer.to_str())  # for words that normalising leaves as they are
        self.lower_case.normalizer = normalizers.Sequence([])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        return self.encode_column(pa.array(texts, pa.string())).to_pylist()

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text; none for null."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        _, ends, packed = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy() - split.offsets[0].as_py()] if len(ids) else np.zeros(len(texts) + 1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), packed or pa.py_buffer(b"")])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word; plain ones are looked up in lower case, without the punctuation that follows."""
        bare = pc.ascii_rtrim(words, MARKS)
        plain = pc.match_substring_regex(bare, f"^[{LETTERS}]+$")
        stems = pc.if_else(plain, pc.utf8_lower(bare), words)
        marks = pc.if_else(plain, pc.utf8_ltrim(words, LETTERS), "")
        return pc.binary_join_element_wise(self._look_up(stems), self._look_up(marks), pa.scalar(b"", pa.large_binary()))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word as it stands; new ones are learned."""
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KEPT_WORDS:  # words not met since the last change are forgotten
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, distinct))
        missing = [i for i, x in enumerate(found) if x is None]
        if missing:
            new = [distinct[i] for i in missing]
            self.known.update((w, x) for w in new if (x := self.older.get(w)) is not None)
            new = [w for w in new if w not in self.known]
            plain = [w for w in new if PLAIN.fullmatch(w)]
            for at in range(0, len(plain), WORDS_AT_ONCE):
                self._look_up_plain(plain[at:at + WORDS_AT_ONCE])
            self._look_up_each([w for w in new if w not in self.known])
            for i in missing:
                found[i] = self.known[distinct[i]]
        return pa.array(found, pa.large_binary()).take(words.indices)

    def _look_up_plain(self, words: list[str]) -> None:
        """Learn words of lower-case letters from one text that holds them all."""
        found, = self.lower_case.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = 4 * np.flatnonzero(self.ends_word[ids]) + 4
        if len(ends) != len(words):  # this vocabulary splits some of them, or does not mark their ends
            return self._look_up_each(words)
        packed, cuts = ids.tobytes(), [0, *ends.tolist()]
        self.known.update((w, packed[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def _look_up_each(self, words: list[str]) -> None:
        self.known.update((w, struct.pack(f"<{len(ids := e.ids)}I", *ids)) for w, e in
                          zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)))


@lru_cache(maxsize=2)
def tokenizer_of(tokenizer_json: str) -> WordTokenizer:
    """The tokenizer of a vocabulary, kept with its known words for the process's next tasks."""
    return WordTokenizer(tokenizer_json)


def write_token_ids(docs: DataFrame, tokenizer_path: str, path: str, *, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to a new folder in ascending order of doc_id.

    Each document's ids are followed by ``end_id``; a null or empty text gives that
    alone. Rows with equal doc_id are all written, in any order; rows without a
    doc_id have no place in the order and are left out. Other columns are not read.
    """
    spark = docs.sparkSession
    spark.dataSource.register(PackedIds)
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end = pa.scalar(struct.pack("<I", end_id), pa.large_binary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = pc.binary_join_element_wise(tokenizer.encode_column(part.column(1)), end, pa.scalar(b"", pa.large_binary()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids.cast(pa.binary())], ["doc_id", "ids"])

    ordered = (docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, "doc_id bigint, ids binary").write.format("packed_ids").mode("append").option("path", path).save()


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it) and packed ``ids`` from a written folder."""
    spark.dataSource.register(PackedIds)
    return spark.read.format("packed_ids").option("path", path).load()
