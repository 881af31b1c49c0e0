"""Passages that documents share, found with compact windows over min-hashes.

A text is read as its sequence of five-word shingles. Under one hash function, all
stretches whose smallest hash stands at the same place form a compact window; the
windows of a text are the nodes of the Cartesian tree of its hashes. Only windows
that hold a stretch of the wanted length are kept, which is about one for
every half of that length. Texts that share a passage have windows with the same
smallest shingle under every hash function that the copies' changes have spared.

Links are first looked for without chance. All shingles have one order, rare ones first.
Two stretches that are similar enough share one of their first few shingles in that
order. A line that many documents hold is seldom among these, unless it is nearly the
whole passage. Documents that share no such shingle are left alone. Among the others,
windows of several hash functions that overlap in a stretch of the wanted length
form a group with those of other documents that have the same smallest shingles.

The documents of a window's group or of a first shingle are joined through the first one
and through the one before. Window groups that are large enough for a pair to be missed
are split by their whole stretches, so that equal stretches always meet. Pairs are
verified on their shingles, and documents that are linked, directly or through others,
form a class. Last, all documents of different classes that share a first shingle are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.shingles import WORDS_PER_SHINGLE, shingle_hashes, word_hashes
from salesmart.llm.similar import bucket, frequency_classes
from salesmart.llm.storage import small_or_shuffled, stored

DOCS_AT_ONCE = 64
#: Neighbouring stretches whose first shingles are found together, and how many such parts are sorted at a time.
STARTS_AT_ONCE, STRETCHES_AT_ONCE = 4, 1 << 13
HASHES = np.random.default_rng(3).integers(1, 1 << 62, 4).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def compact_windows(hashes: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(start, place of the smallest hash, end) of each window that holds ``length`` hashes or more."""
    found, open_parts = [], [(0, len(hashes))]
    while open_parts:
        start, end = open_parts.pop()
        if end - start >= length:
            least = start + int(hashes[start:end].argmin())
            found.append((start, least, end))
            open_parts += [(start, least), (least + 1, end)]
    return found


def smallest_shingles(shingles: np.ndarray, factor: np.uint64, length: int) -> np.ndarray:
    """The shingle with the smallest hash in each stretch of ``length``, by the stretch's start.

    It changes where one compact window gives way to the next.
    """
    least = _over_stretches(np.minimum, shingles * factor, length)
    return least * np.uint64(pow(int(factor), -1, 1 << 64))  # an odd factor can be undone


def _over_stretches(join: Callable[[np.ndarray, np.ndarray], np.ndarray], values: np.ndarray, length: int) -> np.ndarray:
    """Joins the values of each stretch of ``length``, from parts that double in size."""
    if len(values) < length:
        return values[:0]
    size = 1
    while 2 * size <= length:
        values = join(values[:-size], values[size:])
        size *= 2
    rest = length - size  # the last two parts overlap
    return join(values[:-rest], values[rest:]) if rest else values


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * HASHES[0] + b * HASHES[1]
    return (h ^ h >> np.uint64(32)) * HASHES[2]


def group_keys(smallest: dict[int, np.ndarray], hashes: tuple[int, ...]) -> np.ndarray:
    """For each stretch a key of its smallest shingles under the given hash functions.

    Keys of the first functions are odd, those of any other choice even.
    """
    mark = np.full(len(smallest[hashes[0]]), sum(1 << i for i in hashes), np.uint64)
    first = np.uint64(hashes == tuple(range(len(hashes))))
    return reduce(_mixed, (smallest[i] for i in hashes), mark) & ~np.uint64(1) | first


def window_keys(sequences: list[np.ndarray], length: int, agreeing: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct group keys of each sequence, and the place of their sequence in the list."""
    sizes = np.array([len(s) for s in sequences])
    shingles, row = np.concatenate(sequences), np.repeat(np.arange(len(sizes)), sizes)
    rest = np.cumsum(sizes)[row] - np.arange(len(row))  # shingles from here to the sequence's end
    starts = np.flatnonzero(rest >= length)
    first = rest[starts] == sizes[row[starts]]
    smallest = {i: smallest_shingles(shingles, factor, length)[starts] for i, factor in enumerate(HASHES)}
    changed = {i: first | (np.diff(x, prepend=x[:1]) != 0) for i, x in smallest.items()}
    keys, rows = [], []
    for hashes in combinations(smallest, agreeing):
        at = np.flatnonzero(reduce(np.logical_or, (changed[i] for i in hashes)))
        found, owner = group_keys({i: smallest[i][at] for i in hashes}, hashes), row[starts[at]]
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        keys.append(found[new])
        rows.append(owner[new])
    return np.concatenate(keys), np.concatenate(rows)


def first_shingles(shingles: np.ndarray, order: np.ndarray, length: int, first: int) -> np.ndarray:
    """The distinct shingles that are among the ``first`` ones of a stretch of ``length``, in the given order.

    Neighbouring stretches are judged by the part they have in common, which can only add shingles.
    """
    starts = len(shingles) - length + 1
    if starts < 1:
        return shingles[:0]
    step = min(STARTS_AT_ONCE, length - first + 1)
    common = np.lib.stride_tricks.sliding_window_view(order, length - step + 1)[step - 1::step][:-(-starts // step)]
    limits = [np.partition(common[at:at + STRETCHES_AT_ONCE], first - 1, axis=1)[:, first - 1] for at in range(0, len(common), STRETCHES_AT_ONCE)]
    edge = np.zeros(length - 1, order.dtype)
    limit = np.concatenate([edge, np.repeat(np.concatenate(limits), step)[:starts], edge])
    return np.unique(shingles[order <= _over_stretches(np.maximum, limit, length)])


def stretch_hashes(shingles: np.ndarray, length: int) -> np.ndarray:
    """A hash of each whole stretch of ``length`` shingles, by its start."""
    return _over_stretches(_mixed, shingles, length)


def equal_stretches(x: np.ndarray, y: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """The stretches of one sequence, of at least ``length``, that stand in another without a change.

    Both are given by their stretch hashes.
    """
    if not len(x) or not len(y):
        return
    order = np.argsort(y, kind="stable")
    place = order[np.minimum(np.searchsorted(y[order], x), len(y) - 1)]
    held = np.flatnonzero(y[place] == x)
    for run in np.split(held, np.flatnonzero((np.diff(held) != 1) | (np.diff(place[held]) != 1)) + 1) if len(held) else ():
        yield int(run[0]), int(run[-1]) + length, int(place[run[0]]), int(place[run[-1]]) + length


def _not_within(new: list[tuple[int, int, int, int]], rows: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Those of ``new`` whose first stretch is not part of the first stretch of one of ``rows``."""
    if not new or not rows:
        return new
    starts, ends = np.array(sorted(r[:2] for r in rows)).T
    ends = np.append(np.maximum.accumulate(ends), -1)
    reach = ends[np.searchsorted(starts, [n[0] for n in new], side="right") - 1]
    return [n for n, end in zip(new, reach.tolist()) if n[1] > end]


def common_stretches(a: np.ndarray, b: np.ndarray, length: int, threshold: float) -> list[tuple[int, int, int, int]]:
    """The stretches that two sequences share, so that every copy in either one is part of a row.

    Looking from ``a`` gives each copy in ``a`` one partner; further copies in ``b`` come from looking from there.
    """
    if len(a) >= length and np.array_equal(a, b) and len(np.unique(a)) == len(a):
        return [(0, len(a), 0, len(a))]
    whole_a, whole_b = stretch_hashes(a, length), stretch_hashes(b, length)
    rows, equal = list(shared_stretches(a, b, length, threshold)), list(equal_stretches(whole_a, whole_b, length))
    rows += _not_within(equal, rows)
    turned = [(low, high, start, end) for start, end, low, high in rows]
    covered = np.zeros(len(b), bool)
    for low, high, _, _ in turned:
        covered[low:high] = True
    if not covered.all():
        turned += [r for r in shared_stretches(b, a, length, threshold) if 2 * np.count_nonzero(covered[r[0]:r[1]]) < r[1] - r[0]]
    if equal:
        turned += _not_within(list(equal_stretches(whole_b, whole_a, length)), turned)
    return [(start, end, low, high) for low, high, start, end in turned]


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_AT_ONCE):
            part = batch.slice(at, DOCS_AT_ONCE)
            words, starts = word_hashes(part.column(1).to_pylist())
            yield part, [shingle_hashes(words[a:b]) for a, b in zip(starts, starts[1:])]


def shared_stretches(a: np.ndarray, b: np.ndarray, length: int, threshold: float) -> Iterator[tuple[int, int, int, int]]:
    """Stretches of two shingle sequences, of at least ``length``, whose sets reach a Jaccard similarity of ``threshold``.

    Runs of ``a`` that ``b`` holds are joined over gaps as long as enough of the whole is held.
    """
    order = np.argsort(b, kind="stable")
    place = order[np.minimum(np.searchsorted(b[order], a), len(b) - 1)]
    held = b[place] == a
    edges = np.flatnonzero(np.diff(held.astype(np.int8), prepend=0, append=0))
    share, stretches = 2 * threshold / (1 + threshold), []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        count = end - start
        while stretches and (stretches[-1][2] + count) >= share * (end - stretches[-1][0]):
            start, _, more = stretches.pop()
            count += more
        stretches.append((start, end, count))
    runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    for start, end, _ in stretches:
        if end - start < length * share:
            continue
        whole = _alike(a, b, place, held, start, end, length, threshold)
        if whole:
            yield whole
        else:  # what was joined is too uneven; its long runs stand for themselves
            parts = (_alike(a, b, place, held, x, y, length, threshold) for x, y in runs if start <= x and y <= end and y - x >= length)
            yield from filter(None, parts)


def _alike(a, b, place, held, start: int, end: int, length: int, threshold: float) -> tuple[int, int, int, int] | None:
    """A stretch of ``a`` and the one of ``b`` that holds it, if they are long and similar enough."""
    there = place[start:end][held[start:end]]
    there = there[np.abs(there - np.sort(there)[len(there) // 2]) <= end - start]
    low, high = int(there.min()), int(there.max()) + 1
    x, y = np.unique(a[start:end]), np.unique(b[low:high])
    both = len(np.intersect1d(x, y, assume_unique=True))
    if max(end - start, high - low) >= length and both >= threshold * (len(x) + len(y) - both):
        return start, end, low, high
    return None


def _class_pairs(members: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs (a, b) of documents that share a key and are of different classes.

    The documents of a class come in blocks, so that no pair within a class is formed.
    """
    blocks = (members.join(small_or_shuffled(classes), "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))
              .groupBy("key", "class", F.expr("pmod(hash(doc_id), 64)").alias("block")).agg(F.collect_list("doc_id").alias("docs")))
    mixed = blocks.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("key")
    blocks = stored(blocks.join(mixed, "key").select("key", "class", "docs"), "passage-classes")
    return (blocks.join(blocks.toDF("key", "other", "others"), "key").where("class < other")
            .select(F.explode("docs").alias("a"), "others").select("a", F.explode("others").alias("b"))
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct())


def repeated_passages(docs: DataFrame, *, words: int = 50, threshold: float = 0.75, agreeing: int = 2) -> DataFrame:
    """Passages of ``words`` words or more that a document shares with another one.

    One row per document, passage and partner: doc_id, start_word, end_word (exclusive),
    other_id, other_start, other_end, class_id. Each shared passage is listed for both documents.
    Documents that share a passage are of one class, whose id is the smallest doc_id that such
    links lead to. Within a class not every pair is listed: a document has rows with the first
    document that holds the passage or with another one. Pairs without which a class would fall
    apart are always listed, and so is each passage that another document holds word for word.
    A passage that stands more than once in a document has a row for each place. Texts shorter
    than the passage, null and empty ones have no rows; rows that repeat a doc_id are one
    document; rows without doc_id are left out. Other columns are not read.
    """
    docs = docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    length = words - WORDS_PER_SHINGLE + 1
    first = length - ceil(threshold * length) + 1  # two similar stretches share one of as many
    common = docs.sparkSession.sparkContext.broadcast(frequency_classes(docs, WORDS_PER_SHINGLE))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sequences in _sequences(batches):
            found = [first_shingles(s, common.value[bucket(s)].astype(np.uint64) << np.uint64(56) | s >> np.uint64(8), length, first) for s in sequences]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), part.column(0).take(pa.array(rows))], ["key", "doc_id"])

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For rows in order of key and document: the first and the previous document of the same key.

        An odd key with more than three documents, not all of which meet, comes once as a row without ``b``.
        """
        last_key, first, last, size = None, 0, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            starts = np.diff(key, prepend=key[0]) != 0
            starts[0] = key[0] != last_key
            run = np.maximum.accumulate(np.where(starts, np.arange(len(key)), -1))
            leader = np.where(run < 0, first, doc[run])
            rank = np.arange(len(key)) - np.where(run < 0, -size, run)
            before = np.concatenate([[last], doc[:-1]])
            same = ~starts & (before != doc)
            far = same & (before != leader)
            large = key[(rank == 3) & (key & 1 == 1)]
            a, b = np.concatenate([doc[same], doc[far], large]), np.concatenate([leader[same], before[far], large])
            last_key, first, last, size = key[-1], leader[-1], doc[-1], int(rank[-1]) + 1
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=np.arange(len(b)) >= len(b) - len(large))], ["a", "b"])

    def meet(keys: DataFrame) -> DataFrame:
        return (keys.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(partners, "a bigint, b bigint")
                .where("b IS NULL OR a != b").distinct())

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For rows in order of key and document: those whose key another document has too, some of them twice."""
        last = np.zeros((2, 0), np.int64)
        for batch in batches:
            key, doc = np.concatenate([last, [c.to_numpy() for c in batch.columns]], axis=1)
            at = np.flatnonzero((key[1:] == key[:-1]) & (doc[1:] != doc[:-1]))
            at, last = np.union1d(at, at + 1), np.stack([key[-1:], doc[-1:]])
            yield pa.RecordBatch.from_arrays([pa.array(key[at]), pa.array(doc[at])], ["key", "doc_id"])

    members = stored(docs.mapInArrow(rare, "`key` bigint, doc_id bigint").repartition("key").sortWithinPartitions("key", "doc_id")
                     .mapInArrow(together, "`key` bigint, doc_id bigint").distinct(), "rare-shingles")
    ids = members.select("doc_id").distinct()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _sequences(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in found], pa.binary()), pa.array(map(len, found), pa.int64())],
                                             ["doc_id", "shingles", "n"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The odd keys of each document."""
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                keys, rows = window_keys([np.frombuffer(s.as_py(), np.uint64) for s in part.column(1)], length, agreeing)
                odd = keys & np.uint64(1) == 1
                yield pa.RecordBatch.from_arrays([pa.array(keys[odd].view(np.int64)), part.column(0).take(pa.array(rows[odd]))], ["key", "doc_id"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hashes of all stretches of a document, by the odd key of their group."""
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                s = np.frombuffer(packed.as_py(), np.uint64)
                hashes = tuple(range(agreeing))
                keys = group_keys({i: smallest_shingles(s, HASHES[i], length) for i in hashes}, hashes)
                starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                whole = pa.array((stretch_hashes(s, length) & ~np.uint64(1)).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(keys)), pa.int32()), whole)
                yield pa.RecordBatch.from_arrays([pa.array(keys[starts].view(np.int64)), pa.array(np.full(len(starts), doc_id)), lists], ["key", "doc_id", "whole"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, x, y in zip(*(batch.column(i) for i in range(4))):
                a, b = a.as_py(), b.as_py()
                x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
                for start, end, low, high in common_stretches(x, y, length, threshold):
                    end, high = end + WORDS_PER_SHINGLE - 1, high + WORDS_PER_SHINGLE - 1
                    rows += [(a, start, end, b, low, high), (b, low, high, a, start, end)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 6)], names)

    names = ["doc_id", "start_word", "end_word", "other_id", "other_start", "other_end"]
    texts = docs.join(small_or_shuffled(ids), "doc_id", "left_semi")
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():  # else no text needs to be shuffled
        texts = texts.dropDuplicates(["doc_id"])
    held = stored(texts.mapInArrow(sequences, "doc_id bigint, shingles binary, n bigint"), "shingle-sequences")
    met = stored(meet(held.select("doc_id", "shingles").mapInArrow(windows, "`key` bigint, doc_id bigint")), "passage-pairs")
    large = met.where("b IS NULL").select(F.col("a").alias("key"))
    whole = held.mapInArrow(stretches, "`key` bigint, doc_id bigint, whole array<bigint>").join(small_or_shuffled(large), "key", "left_semi")
    equal = meet(whole.select(F.explode("whole").alias("key"), "doc_id"))
    pairs = stored(met.unionAll(equal).unionAll(meet(members)).where("b IS NOT NULL").distinct(), "passage-pairs")

    def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [(np.frombuffer(s.as_py(), np.uint64) >> np.uint64(32)).astype(np.uint32).tobytes() for s in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(short, pa.binary())], ["doc_id", "half"])

    def shared(pairs: DataFrame, held: DataFrame) -> DataFrame:
        """The common passages of each pair.

        Its shorter text travels to the longer one, both with half of each hash: enough to compare two texts.
        """
        size = held.select("doc_id", "n")
        sent = held.select("doc_id", "shingles").mapInArrow(halved, "doc_id bigint, half binary")
        pairs = (pairs.join(size.toDF("a", "n"), "a").join(size.toDF("b", "m"), "b")
                 .select(F.when(F.col("n") <= F.col("m"), F.struct("a", "b")).otherwise(F.struct(F.col("b").alias("a"), F.col("a").alias("b"))).alias("p")).select("p.*"))
        return stored(pairs.join(sent.toDF("a", "x"), "a").join(sent.toDF("b", "y"), "b").select("a", "b", "x", "y")
                      .mapInArrow(verify, ", ".join(f"{n} bigint" for n in names)), "passages")

    def classes(rows: DataFrame) -> DataFrame:
        return connected_components(rows.selectExpr("doc_id AS a", "other_id AS b").where("a < b").distinct()).toDF("doc_id", "class")

    rows = shared(pairs, held)
    pairs = stored(_class_pairs(members, stored(classes(rows), "classes")), "passage-pairs")
    ids = small_or_shuffled(pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct())
    rows = rows.unionAll(shared(pairs, held.join(ids, "doc_id", "left_semi")))
    return rows.join(small_or_shuffled(stored(classes(rows), "classes")), "doc_id").select(*names, F.col("class").alias("class_id"))
