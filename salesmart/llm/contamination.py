"""Benchmark items that leaked into a corpus, with small edits, by exact pieces and edit distance.

An item with room for ``e`` edits is cut into ``e + 1`` pieces. Edits can touch
at most ``e`` of them, so a copy within the budget holds at least one piece
unchanged. All pieces are looked up in one pass over each text; every hit is
verified with Myers' bit-parallel edit distance around the place it points to.
Texts and items are compared in lower case with single spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items are looked up in blocks of about so many characters, which bounds what is sent to the executors.
BLOCK_CHARS = 4_000_000


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def edit_budget(length: int, error_rate: float) -> int:
    return int(length * error_rate)


def pieces(item: str, errors: int) -> Iterator[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length, each with its place in the item."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


def best_distance(masks: dict[str, int], length: int, text: str, most: int) -> tuple[int, int]:
    """The least edit distance of a pattern to any part of ``text``, and where that part ends.

    ``masks``: for each character the bits of its places in the pattern. Gives
    ``most + 1`` if no part is within ``most`` edits.
    """
    top, full = 1 << (length - 1), (1 << length) - 1
    plus, minus, distance = full, 0, length
    best, end = most + 1, -1
    for i, c in enumerate(text):
        equal = masks.get(c, 0)
        vertical = equal | minus
        diagonal = (((equal & plus) + plus) ^ plus) | equal
        h_plus = minus | ~(diagonal | plus) & full
        h_minus = plus & diagonal
        distance += bool(h_plus & top) - bool(h_minus & top)
        h_plus, h_minus = h_plus << 1 & full, h_minus << 1 & full
        plus = h_minus | ~(vertical | h_plus) & full
        minus = h_plus & vertical
        if distance < best:
            best, end = distance, i + 1
    return best, end


class LeakFinder:
    """Finds near copies of a block of items in one text after another."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float, min_chars: int):
        self.items, self.budget, self.masks, self.min_chars = [], [], [], min_chars
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, item in items:
            k, errors = len(self.items), edit_budget(len(item), error_rate) if len(item) >= min_chars else 0
            masks: dict[str, int] = {}
            for i, c in enumerate(item):
                masks[c] = masks.get(c, 0) | 1 << i
            self.items.append((item_id, item))
            self.budget.append(errors)
            self.masks.append(masks)
            for at, piece in pieces(item, errors):
                places.setdefault(piece, []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        if places:
            self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """(item_id, edits) of each item with a copy in ``text``, at its least distance."""
        if not self.items:
            return
        text = normalised(text)
        starts: dict[int, list[int]] = {}
        for end, (length, found) in self.automaton.iter(text):
            for k, at in found:
                starts.setdefault(k, []).append(end + 1 - length - at)
        for k, at in starts.items():
            item_id, item = self.items[k]
            errors = self.budget[k]
            if len(item) < self.min_chars:
                if any(text[max(0, i - 1):i] in " " and text[i + len(item):i + len(item) + 1] in " " for i in at):
                    yield item_id, 0
                continue
            if item in text:
                yield item_id, 0
                continue
            best, seen = errors + 1, -1
            for start in sorted(at):
                low, high = max(0, start - errors, seen - len(item) - errors), start + len(item) + errors
                if high > seen:  # else an earlier stretch holds this copy
                    best = min(best, best_distance(self.masks[k], len(item), text[low:high], errors)[0])
                    seen = high
            if best <= errors:
                yield item_id, best


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], error_rate: float, min_chars: int) -> LeakFinder:
    return LeakFinder(items, error_rate, min_chars)


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, error_rate: float = 0.06, min_chars: int = 40) -> DataFrame:
    """One row per document and benchmark item that it holds a near copy of: doc_id, item_id, edits.

    ``error_rate``: edits allowed per character of the item. Items shorter than ``min_chars``
    (normalised) are looked for without edits, between spaces or the ends of the text, since
    near copies of them stand in many texts by chance. Items that are null or blank are not looked for; repeated items are looked for once per item_id. Documents with null
    or empty text hold none. Other columns are not read. Repeated doc_ids give a row each.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        held = tuple(sorted((r.item_id, t) for r in rows if (t := normalised(r.text))))
        known = docs.sparkSession.sparkContext.broadcast(held)

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            finder = _finder(known.value, error_rate, min_chars)
            for batch in batches:
                hits = [(i, item, edits) for i, text in enumerate(batch.column(1))
                        if text.is_valid for item, edits in finder.find(text.as_py())]
                at, item, edits = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item, pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, item_id bigint, edits int")
        found = part if found is None else found.unionAll(part)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))
