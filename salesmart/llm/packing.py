"""Token windows of one length, filled with documents so that hardly any padding is left.

Each task packs the documents of its partition as they come. A document goes to the
window whose new fill level keeps the sum of squared counts of partly filled windows
least, over an array with the number of windows at each level. That spreads the
windows over all levels, so that nearly every later document finds one it fills exactly.
Windows still open at the end are completed with ids cut from the emptiest ones.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmart.llm.bpe import byte_letters

#: How byte-level vocabularies split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task holds the ids of at most so many partly filled windows.
MAX_OPEN = 4096
DOCS_AT_ONCE = 128
#: The first sequence of each task is this many apart.
TASK_SEQUENCES = 1 << 40


@lru_cache(maxsize=2)
def encoding_of(vocabulary_json: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library."""
    model = json.loads(vocabulary_json)
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    vocabulary = model["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    made = [vocabulary[a + b] for a, b in merges]
    if made != sorted(made):
        raise ValueError("the vocabulary's ids are not in the order of its merges")
    ranks = {bytes(byte_of[c] for c in s): i for s, i in vocabulary.items() if s not in special}
    return tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


class Windows:
    """Packs pieces (doc_id, start, ids, tokens of the document) into sequences of ``size`` ids."""

    def __init__(self, size: int, first: int):
        self.size, self.next = size, first
        self.count = np.zeros(size + 1)
        self.count[size] = -0.5  # a full window adds nothing to the sum of squares
        self.at_level: dict[int, list[list[tuple]]] = defaultdict(list)
        self.open = 0
        self.done: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Fill whole windows with a long document and place what is left of it."""
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, ids[start:start + self.size], len(ids))])
        if whole < len(ids):
            self._place((doc_id, whole, ids[whole:], len(ids)))
            if self.open > MAX_OPEN:
                self.complete()

    def _place(self, piece: tuple) -> None:
        n = len(piece[2])
        # Moving a window from level h to h + n changes the sum of squares by 2 * (count[h + n] - count[h] + 1).
        before = self.count[1:self.size - n + 1]
        change = np.where(before > 0, self.count[n + 1:] - before + 1, np.inf)
        level = len(change) - int(change[::-1].argmin()) if len(change) else 0
        if level and change[level - 1] <= self.count[n] + 0.5:
            window = self.at_level[level].pop()
            self.count[level] -= 1
            self.open -= 1
        else:
            window, level = [], 0
        window.append(piece)
        self._keep(window, level + n)

    def _keep(self, window: list[tuple], level: int) -> None:
        if level == self.size:
            self._close(window)
        else:
            self.at_level[level].append(window)
            self.count[level] += 1
            self.open += 1

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for piece in window:
            self.done.append((*piece, self.next, offset))
            offset += len(piece[2])
        self.next += 1

    def complete(self) -> None:
        """Fill the fullest open windows with pieces cut from the emptiest, until at most one is open."""
        windows = [(level, w) for level in sorted(self.at_level) for w in self.at_level[level]]
        self.at_level.clear()
        self.count[:self.size], self.open = 0, 0
        spare: list[tuple] = []
        low, high = 0, len(windows)
        while low < high:
            high -= 1
            level, window = windows[high]
            while level < self.size and (spare or low < high):
                if not spare:
                    spare, low = windows[low][1], low + 1
                doc_id, start, ids, total = spare.pop()
                room = self.size - level
                window.append((doc_id, start, ids[:room], total))
                level += len(window[-1][2])
                if len(ids) > room:
                    spare.append((doc_id, start + room, ids[room:], total))
            self._keep(window, level)
        while spare:  # the rest of a window that was taken apart
            window, level = [], 0
            while spare and level < self.size:
                doc_id, start, ids, total = spare.pop()
                window.append((doc_id, start, ids[:self.size - level], total))
                if len(ids) > self.size - level:
                    spare.append((doc_id, start + self.size - level, ids[self.size - level:], total))
                level += len(window[-1][2])
            self._keep(window, level)

    def finish(self) -> None:
        """Close the last window as sequences whose lengths are powers of two, which need no padding."""
        self.complete()
        rest = [piece for windows in self.at_level.values() for w in windows for piece in w]
        left = sum(len(p[2]) for p in rest)
        while left:
            room, window = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                doc_id, start, ids, total = rest.pop(0)
                window.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(window[-1][2])
            self._close(window)


def pack_documents(docs: DataFrame, vocabulary_path: str, *, size: int = 1024, end_id: int = 0) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text) in sequences of ``size`` ids, one row per piece of a document.

    A document's ids are those that the ``tokenizers`` library returns, then ``end_id``; a null or
    empty text gives that alone. Each row holds ``ids`` (little-endian unsigned 32-bit) from
    ``start`` of the document's ``doc_tokens``, which stand at ``offset`` of sequence ``sequence_id``.
    Sequences are full, except for at most log2(size) short ones of each task, whose lengths are powers of
    two. Documents are cut only if longer than a sequence or to complete the last open ones.
    Repeated rows are all packed; other columns of ``docs`` are not read. Packing anew may
    deal documents to other sequences, so store the result before it is read twice.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding_of(vocabulary.value).encode_to_numpy
        windows = Windows(size, TaskContext.get().partitionId() * TASK_SEQUENCES)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    windows.add(doc_id, np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4"))
                yield _pieces(windows)
        windows.finish()
        yield _pieces(windows)

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        pack, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def _pieces(windows: Windows) -> pa.RecordBatch:
    done, windows.done = windows.done, []
    columns = list(zip(*done)) or [()] * 6
    columns[2] = [ids.tobytes() for ids in columns[2]]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)
