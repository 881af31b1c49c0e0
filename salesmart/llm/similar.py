"""Documents linked by the Jaccard similarity of their word shingles, through a token-group matrix.

Similar documents are first put into groups. The matrix holds, for each shingle,
the groups whose members contain it. A document can only be linked to a member of
another group if enough of its shingles lie in that group's union, so the union
bounds the similarity to every member at once; only groups within the bound are
opened and compared set by set. No linked pair is missed:

* The order of shingles is fixed for all documents, rare ones first. Two sets
  with a similarity of ``t`` share a shingle among their first ``n - ceil(t n) + 1``,
  so the matrix needs only those rows.
* Unions are kept as bit maps of hashed shingles. A bit that is set for a
  document and not for a group stands for at least one shingle that the group
  lacks.

Frequencies come from counters of a fixed number of hashed buckets over all
documents. Their exactness affects the work done, not the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.shingles import WORDS_PER_SHINGLE, shingle_sets
from salesmart.llm.storage import small_batches, small_or_shuffled, stored

BUCKETS = 1 << 22
CHUNK = 1 << 14
DOCS_AT_ONCE = 64
#: Documents whose matrix rows are formed at a time; each has about a hundred.
ROWS_AT_ONCE = 256
#: Odd multipliers whose least products are the keys that gather similar documents.
KEYS = np.random.default_rng(8).integers(1, 1 << 62, 8).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_AT_ONCE):
            part = batch.slice(at, DOCS_AT_ONCE)
            yield part, shingle_sets(part.column(1).to_pylist(), size)


def bucket(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle in ``frequency_classes``."""
    return (shingles >> np.uint64(42)).astype(np.int64)


def frequency_classes(docs: DataFrame, size: int) -> np.ndarray:
    """For each bucket of shingles the number of documents in it, as eight times the binary logarithm.

    A task reports no more than 255 for a bucket, which is enough to put it last.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.uint32)
        for _, sets in _sets(batches, size):
            np.add.at(total, bucket(np.concatenate(sets)), 1)
        yield _chunks(dict(enumerate(np.minimum(total, 255).astype(np.uint8).reshape(-1, CHUNK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(counts, np.uint8 if len(counts) == CHUNK else np.int64)
                totals[chunk] = totals.get(chunk, np.int64(0)) + counts
        yield _chunks(totals)

    schema = "chunk int, counts binary"
    with small_batches(docs.sparkSession):
        rows = docs.select("doc_id", "text").mapInArrow(count, schema).repartition(16, "chunk").mapInArrow(add, schema).collect()
    counts = np.zeros((BUCKETS // CHUNK, CHUNK), np.int64)
    for row in rows:  # a fixed number of rows, however many documents there are
        counts[row.chunk] = np.frombuffer(row.counts, np.int64)
    return (8 * np.log2(np.maximum(counts.reshape(-1), 1))).astype(np.uint8)


def _chunks(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                      ["chunk", "counts"])


def bit_map(shingles: np.ndarray) -> bytes:
    """A bit for each shingle's hash, in a map of 2 to 4 bits per shingle, or 8 to 16 for short texts."""
    room = 8 if len(shingles) <= 512 else 2
    width = 1 << max(6, int(room * len(shingles) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_or.reduce(bits.reshape(-1, width), axis=0)


def surely_absent(query: bytes, union: bytes) -> int:
    """How many shingles of a document are missing from a union, at least."""
    a, b = np.frombuffer(query, np.uint8), np.frombuffer(union, np.uint8)
    width = min(len(a), len(b))
    return int(np.bitwise_count(_folded(a, width) & ~_folded(b, width)).sum())


def _summaries(docs: DataFrame, classes: np.ndarray, threshold: Fraction, size: int) -> DataFrame:
    """Per document its set's size, digest, group keys, bit map and the shingles of its matrix rows."""
    known = docs.sparkSession.sparkContext.broadcast(classes)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, size):
            rows = []
            for s in sets:
                n = len(s)
                if not n:
                    rows.append((0, None, None, None, None))
                    continue
                first = n + 1 + (-n * threshold.numerator // threshold.denominator)  # n - ceil(t n) + 1
                order = np.lexsort((s, known.value[bucket(s)]))[:first]
                rows.append((n, hashlib.blake2b(s.tobytes(), digest_size=16).digest(), [int((s * k).min().astype(np.int64)) for k in KEYS],
                             bit_map(s), s[order].tobytes()))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             ["doc_id", "n", "digest", "keys", "bits", "rare"])

    return docs.mapInArrow(summarise, "doc_id bigint, n bigint, digest binary, `keys` array<bigint>, bits binary, rare binary")


def _group_pairs(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs of groups that share a shingle of the matrix and may have linked members.

    Two sets share nothing before their first common shingle, so what follows it in
    the smaller rest bounds their overlap; ``rest`` is the longest such rest in a group.
    Rows are grouped on one thread: Spark's tasks use all cores, and each further thread keeps memory.
    """
    t = float(threshold) * (1 - 1e-9)
    schema = pa.schema([("shingle", pa.int64()), ("grp", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("rest", pa.int32())])

    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rare = [np.frombuffer(x, np.int64) for x in part.column(2).to_pylist()]
                each = [len(x) for x in rare]
                held = pa.table({"shingle": np.concatenate(rare), "grp": np.repeat(part.column(0).to_numpy(), each),
                                 "n": np.repeat(part.column(1).to_numpy(), each)})
                before = np.arange(len(held)) - np.repeat(np.cumsum(each) - each, each)
                held = held.append_column("rest", pa.array(held["n"].to_numpy() - before))
                held = held.group_by(["shingle", "grp"], use_threads=False).aggregate([("n", "min"), ("n", "max"), ("rest", "max")])
                yield from held.rename_columns(["shingle", "grp", "low", "high", "rest"]).cast(schema).to_batches(max_chunksize=1 << 16)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of a shingle come together; groups met so far are kept for the shingle being read."""
        kept = np.zeros((5, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], 1)
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            yield from _paired(rows[:, :last])
            kept = rows[:, last:]
            if kept.shape[1] > 4096:  # rows of a group that came from many tasks may be equal
                kept = np.unique(kept, axis=1)
        yield from _paired(kept)

    def _paired(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        shingle, group, low, high, rest = rows
        step = 1
        left = np.arange(len(shingle))
        while len(left := left[left + step < len(shingle)]):  # neighbours at growing distance, as long as the shingle is the same
            left = left[shingle[left] == shingle[left + step]]
            a, b = left, left + step
            fit = (group[a] != group[b]) & (high[a] >= t * low[b]) & (high[b] >= t * low[a])
            fit &= np.minimum(rest[a], rest[b]) * (1 + t) >= t * (low[a] + low[b])
            a, b = a[fit], b[fit]
            a, b = np.where(group[a] < group[b], a, b), np.where(group[a] < group[b], b, a)
            found = pa.table({"a": group[a], "b": group[b], "rest_a": rest[a], "rest_b": rest[b]})
            found = found.group_by(["a", "b"], use_threads=False).aggregate([("rest_a", "max"), ("rest_b", "max")])
            yield from found.rename_columns(["a", "b", "rest_a", "rest_b"]).to_batches()
            step += 1

    return (rows.select("grp", "n", "rare").mapInArrow(matrix, "shingle bigint, grp bigint, low int, high int, rest int")
            .repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(pairs, "a bigint, b bigint, rest_a bigint, rest_b bigint")
            .groupBy("a", "b").agg(F.max("rest_a").alias("rest_a"), F.max("rest_b").alias("rest_b")))


def _within_bound(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Rows whose document (n, bits) may reach the threshold with a set or union (other_bits)."""
    least = threshold.numerator, threshold.denominator
    at = [rows.columns.index(c) for c in ("n", "bits", "other_bits")]

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, bits, other = (batch.column(i).to_pylist() for i in at)
            yield batch.filter(pa.array([(k - surely_absent(x, y)) * least[1] >= least[0] * k for k, x, y in zip(n, bits, other)], pa.bool_()))

    return rows.mapInArrow(bound, rows.schema)


def _led(keys: DataFrame) -> DataFrame:
    """doc_id, leader and the number of keys they share, for all documents that share a key with others.

    A key is led by the document whose keys are the most common ones: among many
    copies of one text, each with changes of its own, that is the one closest to all.
    """
    sizes = keys.groupBy("i", "key").agg(F.count("*").alias("size")).where("size > 1")
    keys = stored(keys.join(sizes, ["i", "key"]), "shared-keys")
    common = keys.groupBy("doc_id").agg(F.sum("size").alias("common"))
    leaders = keys.join(common, "doc_id").groupBy("i", "key").agg(F.max_by("doc_id", F.struct("common", -F.col("doc_id"))).alias("leader"))
    return keys.join(leaders, ["i", "key"]).where("doc_id != leader").groupBy("doc_id", "leader").agg(F.count("*").alias("shared"))


def _bounded(pairs: DataFrame, bits: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs (a, b) of documents whose sizes and bit maps leave the threshold possible."""
    both = _comparable(pairs.join(bits.toDF("a", "n", "bits"), "a").join(bits.toDF("b", "other_n", "other_bits"), "b"), threshold)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns[2:]))
            yield batch.select(["a", "b"]).filter(pa.array([may_reach(*row, threshold) for row in rows], pa.bool_()))

    return both.select("a", "b", "n", "bits", "other_n", "other_bits").mapInArrow(bound, "a bigint, b bigint")


def may_reach(n: int, bits: bytes, other_n: int, other_bits: bytes, threshold: Fraction) -> bool:
    """Whether two sets can reach the threshold, by what each is sure to have that the other lacks."""
    top, whole = threshold.numerator, threshold.numerator + threshold.denominator
    least = top * (n + other_n)  # overlap * whole must come to this
    return ((n - surely_absent(bits, other_bits)) * whole >= least
            and (other_n - surely_absent(other_bits, bits)) * whole >= least)


def _packed(members: DataFrame) -> DataFrame:
    """The members of each group in rows of up to 128, so that a group is opened by reading few rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1)).tolist() if len(group) else []
            parts = [(x, min(end, x + 128)) for start, end in zip(cuts, [*cuts[1:], len(group)]) for x in range(start, end, 128)]
            starts = pa.array([x for x, _ in parts] + [len(group)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(group[starts.to_numpy()[:-1]]), *(pa.ListArray.from_arrays(starts, c) for c in batch.columns[1:])],
                                             ["b", "others", "sizes", "maps"])

    return (members.select("grp", "doc_id", "n", "bits").repartition("grp").sortWithinPartitions("grp")
            .mapInArrow(pack, "b bigint, others array<bigint>, sizes array<bigint>, maps array<binary>"))


def _opened(queries: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs (a, b) of a document and a member of a group that it opens, as far as sizes and bit maps allow."""
    top, whole = threshold.numerator, threshold.numerator + threshold.denominator

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for row in zip(*batch.columns):
                doc_id, n, bits, rest, others, sizes, maps = (x.as_py() for x in row)
                pairs += [(doc_id, other) for other, size, held in zip(others, sizes, maps)
                          if rest * whole >= top * (n + size) and may_reach(n, bits, size, held, threshold)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*pairs) if pairs else ((), ()))], ["a", "b"])

    return (queries.join(_packed(members), "b").select("doc_id", "n", "bits", "rest", "others", "sizes", "maps")
            .mapInArrow(compare, "a bigint, b bigint"))


def _comparable(rows: DataFrame, threshold: Fraction) -> DataFrame:
    return rows.where(F.least("n", "other_n") * threshold.denominator >= F.greatest("n", "other_n") * threshold.numerator)


def _verified(pairs: DataFrame, docs: DataFrame, threshold: Fraction, size: int) -> DataFrame:
    """The pairs (a, b) of documents whose shingle sets reach the threshold."""
    pairs = stored(pairs.distinct(), "candidate-pairs")
    ids = pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in found], pa.binary())], ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both * threshold.denominator >= threshold.numerator * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    held = stored(docs.join(small_or_shuffled(ids), "doc_id", "left_semi").mapInArrow(sets, "doc_id bigint, shingles binary"), "shingle-sets")
    return (pairs.join(held.toDF("a", "x"), "a").join(held.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(compare, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, *, threshold: Fraction = Fraction(3, 4), size: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``threshold``; the component is the smallest
    doc_id that links lead to, the document's own included. Words are compared with
    A to Z in lower case. A text of fewer words is one shingle; a text without words
    (or null) has none, and is linked to nothing. Rows without doc_id have no
    component; rows that repeat a doc_id are one document. Other columns are not read.
    """
    docs = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    rows = stored(_summaries(docs, frequency_classes(docs, size), threshold, size), "shingle-summaries")
    some = rows.where("n > 0 AND doc_id IS NOT NULL")

    # Equal sets: all but the first document of each stand aside, linked to it.
    firsts = some.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(some.select("doc_id", "digest").join(firsts, "digest").where("doc_id > first").select("doc_id", "first"), "copies")
    some = some.join(small_or_shuffled(copies.select("doc_id").distinct()), "doc_id", "left_anti")

    # Groups: documents that share keys with the leader of a key, and are linked to it. Those that
    # are not linked to their closest leader are then compared with the leaders of their other keys.
    bits = some.select("doc_id", "n", "bits")
    near = stored(_led(some.select("doc_id", F.posexplode("keys").alias("i", "key"))), "leaders")
    closest = near.groupBy("doc_id").agg(F.max_by("leader", F.struct("shared", -F.col("leader"))).alias("leader"))
    links = stored(_verified(_bounded(closest.toDF("a", "b"), bits, threshold), docs, threshold, size), "links")
    linked = small_or_shuffled(links.selectExpr("explode(array(a, b)) AS doc_id").distinct())
    others = near.join(linked, "doc_id", "left_anti").select("doc_id", "leader")
    links = links.unionAll(_verified(_bounded(others.toDF("a", "b"), bits, threshold), docs, threshold, size))
    links = stored(links, "links")
    groups = stored(connected_components(links).toDF("doc_id", "grp"), "groups")

    # The matrix gives pairs of groups; the union of one bounds each member of the other.
    members = some.join(small_or_shuffled(groups), "doc_id", "left").select(
        "doc_id", "n", "bits", "rare", F.coalesce("grp", "doc_id").alias("grp"))
    sizes = small_or_shuffled(groups.groupBy("grp").count())
    pairs = (_group_pairs(members, threshold).join(sizes.toDF("a", "size_a"), "a", "left").join(sizes.toDF("b", "size_b"), "b", "left"))
    swap = F.coalesce("size_a", F.lit(1)) > F.coalesce("size_b", F.lit(1))  # the smaller group asks
    pairs = stored(pairs.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"),
                                F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b"),
                                F.when(swap, F.col("rest_b")).otherwise(F.col("rest_a")).alias("rest")), "group-pairs")
    members = members.select("grp", "doc_id", "n", "bits")
    involved = pairs.selectExpr("explode(array(a, b)) AS grp").distinct()
    members = stored(members.join(small_or_shuffled(involved), "grp", "left_semi"), "group-members")
    unions = stored(_unions(members), "group-unions")
    queries = pairs.join(members.toDF("a", "doc_id", "n", "bits"), "a").join(unions.toDF("b", "other_bits"), "b")
    open_groups = _within_bound(queries, threshold).select("b", "doc_id", "n", "bits", "rest")
    found = _verified(_opened(open_groups, members, threshold), docs, threshold, size)

    classes = connected_components(copies.toDF("a", "b").unionAll(links).unionAll(found)).toDF("doc_id", "component")
    return rows.select("doc_id", F.col("n").alias("n_shingles")).join(classes, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _unions(members: DataFrame) -> DataFrame:
    """The bit map of each group's union; groups of one keep their document's."""
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        united: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                new = np.frombuffer(bits, np.uint8)
                old = united.get(group, new)
                width = min(len(old), len(new))
                united[group] = _folded(old, width) | _folded(new, width)
            if len(united) > 4096:
                yield _bits(united)
                united = {}
        yield _bits(united)

    schema = "grp bigint, bits binary"
    partial = members.select("grp", "bits").mapInArrow(unite, schema)  # many members become few rows before the shuffle
    return partial.repartition("grp").sortWithinPartitions("grp").mapInArrow(_united_runs, schema)


def _united_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unites the neighbouring rows of each group."""
    last, union = None, None
    for batch in batches:
        done: dict[int, np.ndarray] = {}
        for group, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            new = np.frombuffer(bits, np.uint8)
            if group == last:
                width = min(len(union), len(new))
                union = _folded(union, width) | _folded(new, width)
            else:
                if last is not None:
                    done[last] = union
                last, union = group, new
        yield _bits(done)
    if last is not None:
        yield _bits({last: union})


def _bits(united: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(united.keys(), pa.int64()), pa.array([b.tobytes() for b in united.values()], pa.binary())],
                                      ["grp", "bits"])
