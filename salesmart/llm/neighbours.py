"""Nearest vectors by inner product, through an inverted multi-index.

The halves of the vectors are quantised separately, each with its own centroids; a
cell is a pair of them. A query takes the cells in order of their summed nearness,
drawn from a heap that holds the frontier of pairs, until the cells seen hold a set
share of all vectors. The vectors in these cells are then ranked by their exact
inner product in double precision.

The share sets the balance of work and recall. Vectors without clusters need a large
one: for isotropic vectors of 64 dimensions 0.6 gives a recall of about 0.95.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesmart.llm.storage import stored

#: Queries that are sent to the executors at a time.
QUERY_BLOCK = 8192
CANDIDATES_HELD = 2_000_000


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means with random starts; fewer centroids if there are fewer points."""
    rng = np.random.default_rng(0)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres * centres).sum(1) / 2).argmax(1)


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by falling sum of their nearness to the halves of a query."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    near_a, near_b = first[a].tolist(), second[b].tolist()
    frontier = [(-near_a[0] - near_b[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(frontier, (-near_a[i] - near_b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):  # each pair enters once: along its row, rows by their first pair
            heapq.heappush(frontier, (-near_a[i + 1] - near_b[0], i + 1, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, k: int = 20, centroids: int = 64,
                    share: float = 0.6, sample: int = 50_000) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``k`` nearest vectors found for each query.

    ``vectors`` and ``queries`` have vec_id and embedding. A query's own vec_id is no
    candidate; ties go to the smaller vec_id. Embeddings that are null, zero, or hold
    null or non-finite components take no part, nor do those whose length differs
    from the commonest one; rows without vec_id neither. Rows that repeat a vec_id count
    once if they are equal. Centroids are fitted on at most about ``sample`` vectors, chosen
    by a hash of their id; every vector is indexed.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select("vec_id", values.alias("embedding"))
                .where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)).distinct())

    vectors = stored(usable(vectors), "vectors")
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    size, total = sizes[0]
    fits = F.size("embedding") == size
    vectors, queries = vectors.where(fits), stored(usable(queries).where(fits), "queries")
    part = max(1, -(-total // sample))
    held = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(part)) == 0).orderBy("vec_id").limit(2 * sample).toPandas()
    points = np.stack((held if len(held) else vectors.limit(sample).toPandas())["embedding"])
    half = size // 2
    centres = [_centroids(points[:, :half], centroids), _centroids(points[:, half:], centroids)]
    width = len(centres[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(1))
                cell = _nearest(v[:, :half], centres[0]) * width + _nearest(v[:, half:], centres[1])
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *batch.columns], ["cell", "vec_id", "embedding"])

    index = stored(vectors.mapInArrow(assign, "cell int, vec_id bigint, embedding array<double>")
                   .repartitionByRange("cell", "vec_id").sortWithinPartitions("cell"), "multi-index")
    filled = np.zeros(len(centres[0]) * width, np.int64)
    for row in index.groupBy("cell").count().collect():  # at most one row for each pair of centroids
        filled[row.cell] = row["count"]

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for v in _matrix(batch.column(1)) if batch.num_rows else ():
                mask, entries = np.zeros(len(filled), bool), 0
                for i, j in cells_in_order(centres[0] @ v[:half], centres[1] @ v[half:]):
                    mask[i * width + j] = True
                    entries += filled[i * width + j]
                    if entries >= max(share * total, k + 1):
                        break
                seen.append(np.packbits(mask).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seen, pa.binary())], ["vec_id", "embedding", "cells"])

    asked = stored(queries.mapInArrow(traverse, "vec_id bigint, embedding array<double>, cells binary"), "traversals")
    blocks = asked.count() // QUERY_BLOCK + 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if len(rows):
            part = _ranked(index, rows, len(filled), k)
            found = part if found is None else found.unionAll(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _ranked(index: DataFrame, rows, cells: int, k: int) -> DataFrame:
    """The best ``k`` candidates of each query in each task of the index."""
    ids, asked = rows["vec_id"].to_numpy(np.int64), np.stack(rows["embedding"])
    visits = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in rows["cells"]]), axis=1)[:, :cells].astype(bool)
    known = index.sparkSession.sparkContext.broadcast((ids, asked, np.packbits(visits, axis=0)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, packed = known.value
        least = np.full(len(ids), -np.inf)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def best() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            query, vector, score = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((vector, -score, query))
            query, vector, score = query[order], vector[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            full = place == k - 1
            least[query[full]] = score[full]
            return query[place < k], vector[place < k], score[place < k]

        waiting = 0
        for batch in batches:
            cell, vec_id, v = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2))
            cuts = np.flatnonzero(np.diff(cell, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(cell)]):
                visitors = np.flatnonzero(np.unpackbits(packed[:, cell[a]])[:len(ids)])
                for at in range(a, b, 256):
                    end = min(b, at + 256)
                    score = np.einsum("qd,vd->qv", asked[visitors], v[at:end])  # equal vectors get equal sums
                    i, j = np.nonzero((score >= least[visitors, None]) & (ids[visitors, None] != vec_id[None, at:end]))
                    held.append((visitors[i], vec_id[at + j], score[i, j]))
                    waiting += len(i)
                    if waiting > CANDIDATES_HELD:
                        held = [best()]
                        waiting = 0
        if held:
            query, vector, score = best()
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vector), pa.array(score)], ["query_id", "vec_id", "score"])

    return index.mapInArrow(rank, "query_id bigint, vec_id bigint, score double")
