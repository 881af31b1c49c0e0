"""Byte-level byte-pair encoding and decoding of whole texts.

:class:`BytePairCodec` merges the symbols of one word with a priority queue of
merge ranks over a doubly linked symbol list; queue entries whose symbols have
changed since are skipped. Decoding concatenates the vocabulary's byte strings.
It reads the JSON vocabulary files of the ``tokenizers`` library (byte-level
BPE, no normaliser) and returns the ids that library returns.

Words repeat, so each task keeps the ids of the words it has seen, up to a fixed
number of entries; what no longer fits is merged anew each time.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Splits text into words the way byte-level BPE vocabularies were trained.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A single space between two visible characters always starts a new word.
SPACE = re.compile(r"(?<=\S) (?=\S)")
CACHE_ENTRIES = 500_000
CACHED_CHARS = 48


def byte_letters() -> list[str]:
    """The printable stand-in of each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in kept else chr(next(spare)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary_json: str):
        model = json.loads(vocabulary_json)
        vocabulary = model["model"]["vocab"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.first = [vocabulary.get(c) for c in letters]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []  # the symbol that each rank's merge makes
        for rank, (a, b) in enumerate(merges):
            self.ranks[vocabulary[a], vocabulary[b]] = rank
            self.merged.append(vocabulary[a + b])
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in vocabulary.items()
                        if s not in self.special}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.split_special = (re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
                              if self.special else None)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word: the lowest-ranked, leftmost pair is merged until none is left."""
        ids = [self.first[b] for b in word.encode("utf-8", "replace")]
        n = len(ids)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        rank_of, merged_at = self.ranks.get, self.merged
        ranks = [*map(rank_of, zip(ids, ids[1:])), None]
        shift = n.bit_length()
        mask = (1 << shift) - 1
        queue = [r << shift | i for i, r in enumerate(ranks) if r is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i, rank = entry & mask, entry >> shift
            if ranks[i] != rank:
                continue  # stale: a symbol of this pair has been merged since
            j = after[i]
            merged = ids[i] = merged_at[rank]
            ids[j] = -1
            ranks[i] = ranks[j] = None
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                r = ranks[i] = rank_of((merged, ids[k]))
                if r is not None:
                    heapq.heappush(queue, r << shift | i)
            h = before[i]
            if h >= 0:
                r = ranks[h] = rank_of((ids[h], merged))
                if r is not None:
                    heapq.heappush(queue, r << shift | h)
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> bytes:
        packed = self.words.get(word)
        if packed is None:
            packed = struct.pack(f"<{len(ids := self.merge(word))}I", *ids)
            if len(self.words) < CACHE_ENTRIES and len(word) <= CACHED_CHARS:
                self.words[word] = packed
        return packed

    def _chunk(self, chunk: str) -> bytes:
        """The ids of a space and the characters up to the next one."""
        packed = b"".join(map(self._word, WORDS.findall(" " + chunk)))
        if len(self.chunks) < CACHE_ENTRIES and len(chunk) <= CACHED_CHARS:
            self.chunks[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                # As many separators as gaps between words: none stands beside another.
                single = len(part.split()) == part.count(" ") + part.count("\n") + 1
                start, *rest = part.split(" ") if single else SPACE.split(part)
                out += map(self._word, WORDS.findall(start))
                out += [packed or self._chunk(c) for c, packed in zip(rest, map(self.chunks.get, rest))]
        return b"".join(out)

    def forget_words(self) -> None:
        """Free the memory of all words met so far."""
        self.words.clear()
        self.chunks.clear()

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec_of(vocabulary_json: str) -> BytePairCodec:
    """The codec of a vocabulary, kept for the process's next tasks."""
    return BytePairCodec(vocabulary_json)


def encode_texts(docs: DataFrame, vocabulary_path: str, *, id_column: str = "doc_id",
                 text_column: str = "text", digests_only: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, the packed ``ids`` and the ``decoded`` text.

    With ``digests_only`` the two long columns are replaced by their SHA-256 in
    lower-case hex (``ids_sha256``, ``decoded_sha256``), computed in the task
    that holds them. A null text counts as an empty one and gives no ids.
    Repeated rows are all kept; other columns of ``docs`` are not read.
    ``vocabulary_path`` is read once on the driver and sent to the executors (a
    vocabulary file is a few megabytes).
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, ids, texts = [], [], []
                for text in part.column(1):
                    packed = codec.encode(text.as_py() or "")
                    decoded = codec.decode(packed)
                    counts.append(len(packed) // 4)
                    ids.append(hashlib.sha256(packed).hexdigest() if digests_only else packed)
                    texts.append(hashlib.sha256(decoded.encode()).hexdigest() if digests_only else decoded)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.string() if digests_only else pa.binary()), pa.array(texts, pa.string())],
                    names)
        codec.forget_words()  # the process may serve other steps next, which need the memory

    kind = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests_only else ("ids", "decoded"))]
    schema = f"`{id_column}` {kind}, n_tokens bigint, {names[2]} {'string' if digests_only else 'binary'}, {names[3]} string"
    return docs.select(id_column, text_column).mapInArrow(encode, schema)
