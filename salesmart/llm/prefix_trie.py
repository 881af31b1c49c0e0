"""What conversations share from their first turn on: a trie of turns with figures for every node.

Equal conversations are first merged into one sequence of turn digests. The sequences,
in order, are dealt to shards. A shard writes its trie as balanced parentheses: a
node opens, holds its subtree, and closes. :class:`Parentheses` finds the closing
parenthesis of every node with the least excess of blocks; what lies between is
the subtree, so that counts and savings come from cumulative arrays, and leaves are
counted as pairs "()".

Only the first and the last sequence of a shard, its spines, can share nodes with
other shards. Their nodes are left open, with sums over what hangs below them, and
form the sequences of the next, much smaller trie, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.llm.storage import small_or_shuffled, stored

DIGEST = 16
#: Sequences with at most so many turns in all are put into one last shard.
ONE_SHARD_TURNS = 50_000
#: A task starts a new shard once the current one has so many turns.
SHARD_TURNS = 500_000
#: A task takes at least so many sequences, so that every round leaves far fewer of them.
SEQUENCES_PER_TASK = 64
#: Ids of equal conversations are joined in blocks of 2**BLOCK_BITS numbers.
BLOCK_BITS = 10
#: What is known of the nodes of a sequence; a new sequence has one mark, where its conversations end.
MARK = pa.struct({"depth": pa.int64(), "n": pa.int64(), "least": pa.int64(), "children": pa.int64(), "leaves": pa.int64(),
                  "saved": pa.int64(), "ends": pa.string()})
SEQUENCE = pa.schema({"path": pa.binary(), "lengths": pa.list_(pa.int32()), "marks": pa.list_(MARK)})
NODE = pa.schema({**dict.fromkeys(("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), pa.int64()),
                  "ends_sha256": pa.string()})
KEYS = pa.schema({"node_key": pa.binary(), "parent_key": pa.binary()})
SHARD_ROWS = pa.schema([*NODE, *KEYS, *SEQUENCE])
NO_ENDS = hashlib.sha256(b"").hexdigest()
NOBODY = np.iinfo(np.int64).max


class Parentheses:
    """A tree as balanced parentheses, with the least excess of each block and of pairs of blocks above."""

    BLOCK = 64

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1), dtype=np.int32)
        blocks = 1 << max(0, (-(-len(opens) // self.BLOCK) - 1).bit_length())
        padded = np.full(blocks * self.BLOCK, -1, np.int32)  # lower than any node's, so that a search always ends
        padded[: len(opens)] = self.excess
        self.cells = padded.reshape(blocks, self.BLOCK)
        self.least = np.empty(2 * blocks, np.int32)
        self.least[blocks:] = self.cells.min(axis=1)
        for level in range(blocks.bit_length() - 2, -1, -1):
            a, b = 1 << level, 2 << level
            self.least[a:b] = np.minimum(self.least[2 * a:2 * b:2], self.least[2 * a + 1:2 * b:2])

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        goal = self.excess[at] - 1
        out = np.full(len(at), -1)
        for a in range(0, len(at), 1 << 14):  # a block's cells are compared for so many nodes at a time
            part = slice(a, a + (1 << 14))
            block, low = at[part] // self.BLOCK, goal[part]
            after = np.arange(self.BLOCK) > (at[part] % self.BLOCK)[:, None]
            hit = after & (self.cells[block] <= low[:, None])
            near = hit.any(axis=1)
            node = block[~near] + len(self.cells)
            low = low[~near]
            up = np.ones(len(node), bool)
            while up.any():  # climb until the block to the right falls low enough
                right = up & (node % 2 == 0)
                found = right.copy()
                found[right] = self.least[node[right] + 1] <= low[right]
                node = np.where(found, node + 1, np.where(up, node // 2, node))
                up &= ~found
            while (inner := node < len(self.cells)).any():  # and down to the first such block
                left = 2 * node[inner]
                node[inner] = left + (self.least[left] > low[inner])
            block[~near] = node - len(self.cells)
            cell = hit.argmax(axis=1)
            cell[~near] = (self.cells[block[~near]] <= low[:, None]).argmax(axis=1)
            out[part] = block * self.BLOCK + cell
        return out


class Shard:
    """The trie of distinct sequences (path, lengths, marks) that stand in the order of their paths.

    ``n_convs``, ``least``, ``children``, ``leaves`` and ``saved`` hold the figures of each
    node in preorder. The nodes on ``spines`` may go on in other shards: theirs leave out
    what belongs to other nodes of the spines. ``whole``: there is no other shard.
    """

    def __init__(self, rows: list[dict], whole: bool):
        sizes = np.array([len(r["lengths"]) for r in rows])
        self._nodes(rows, sizes)
        n = len(self.depth)
        own = np.zeros((4, n), np.int64)
        self.least, self.ends = np.full(n, NOBODY), {}
        for v, mark in self.marks:
            own[:, v] += mark["n"], mark["children"], mark["leaves"], mark["saved"]
            self.least[v] = min(self.least[v], mark["least"])
            if mark["ends"]:
                self.ends[v] = mark["ends"]
        first, last = ([], []) if whole else (list(range(sizes[0] + 1)), [v for v in self.path if v > sizes[0]])
        self.spines = [(rows[i], nodes) for i, nodes in ((0, first), (-1, last)) if nodes]
        self.open = np.zeros(n, bool)
        self.open[first + last] = True

        # A node's subtree is every node that opens before it closes.
        at = np.arange(n) + self.closed
        opens = np.zeros(2 * n, bool)
        opens[at] = True
        close = Parentheses(opens).find_close(at)
        until = np.cumsum(opens)[close]

        def subtree(values: np.ndarray) -> np.ndarray:
            total = _before(values)
            return total[until] - total[:n]

        self.n_convs = subtree(own[0])
        self.children = own[1] + np.bincount(self.parent[1:][~self.open[1:]], minlength=n)
        pairs = _before(opens & ~np.append(opens[1:], True))
        childless = opens[at] & ~np.append(opens[1:], True)[at]
        self.leaves = pairs[close] - pairs[at] + subtree(own[2] - (childless & (self.open | (own[1] > 0))))
        self.saved = subtree(own[3] + np.where(self.open, 0, (self.n_convs - 1) * self.length))
        by_depth = np.argsort(self.depth, kind="stable")
        for level in np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])[:0:-1]:
            level = level[~self.open[level]]
            np.minimum.at(self.least, self.parent[level], self.least[level])
        inner = np.flatnonzero(self.open)[1:]
        for figures in (self.n_convs, self.leaves, self.saved):
            np.subtract.at(figures, self.parent[inner], figures[inner].copy())

    def _nodes(self, rows: list[dict], sizes: np.ndarray) -> None:
        """Depth, parent, last turn's length and key of each node in preorder, and how many nodes closed before it."""
        first = _before(sizes)
        turns = np.frombuffer(b"".join(r["path"] for r in rows), "<u8").reshape(-1, 2)
        row = np.repeat(np.arange(len(rows)), sizes)
        at = np.arange(len(row)) - first[row]
        # A sequence shares the nodes of the one before it up to the first turn that differs.
        both = np.flatnonzero((row > 0) & (at < sizes[row - 1]))
        equal = np.zeros(len(row), bool)
        equal[both] = (turns[both] == turns[first[row[both] - 1] + at[both]]).all(axis=1)
        shared = sizes.copy()
        np.minimum.at(shared, row[~equal], at[~equal])

        new = at >= shared[row]
        self.depth = np.append(0, at[new] + 1)
        self.length = np.append(0, np.concatenate([np.asarray(r["lengths"], np.int64) for r in rows])[new])
        self.closed = np.append(0, np.cumsum(np.append(0, sizes[:-1] - shared[1:]))[row[new]])
        self.parent = np.arange(-1, len(self.depth) - 1)
        self.path, self.marks, self.keys = [0], [], [hashlib.blake2b(digest_size=DIGEST)]
        for r, start, size in zip(rows, shared.tolist(), sizes.tolist()):
            node = len(self.keys)
            if start < size:
                self.parent[node] = self.path[start]
            self.path[start + 1:] = range(node, node + size - start)
            for i in range(start, size):
                key = self.keys[self.path[i]].copy()
                key.update(r["path"][i * DIGEST:(i + 1) * DIGEST])
                self.keys.append(key)
            self.marks += [(self.path[m["depth"]], m) for m in r["marks"]]
        self.keys = [k.digest() for k in self.keys]

    def finished(self) -> pa.RecordBatch:
        """The nodes off the spines; those right below a spine name its node by ``parent_key``."""
        shut = np.flatnonzero(~self.open)
        above = self.parent[shut]
        inner = (above >= 0) & ~self.open[above]
        columns = {
            "conv_id": self.least[shut], "depth": self.depth[shut],
            "parent_conv_id": pa.array(self.least[above], mask=~inner),
            "n_convs": self.n_convs[shut], "n_children": self.children[shut], "n_leaves": self.leaves[shut],
            "saved_tokens": self.saved[shut], "ends_sha256": [self.ends.get(v, NO_ENDS) for v in shut.tolist()],
            "node_key": [self.keys[v] for v in shut.tolist()],
            "parent_key": [self.keys[p] if p >= 0 and not i else None for p, i in zip(above.tolist(), inner.tolist())]}
        return _batch(columns, len(shut))

    def unfinished(self) -> pa.RecordBatch:
        """The spines as sequences, with what hangs below each of their nodes."""
        marks = [[{"depth": int(self.depth[v]), "n": int(self.n_convs[v]), "least": int(self.least[v]),
                   "children": int(self.children[v]), "leaves": int(self.leaves[v]), "saved": int(self.saved[v]),
                   "ends": self.ends.get(v)} for v in nodes if self.least[v] < NOBODY] for _, nodes in self.spines]
        return _batch({"path": [r["path"] for r, _ in self.spines], "lengths": [r["lengths"] for r, _ in self.spines],
                       "marks": marks}, len(marks))


def _before(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))


def _batch(columns: dict, rows: int, schema: pa.Schema = SHARD_ROWS) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)


def _build_shards(whole: bool):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turns = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if turns > SHARD_TURNS and not whole:
                    shard = Shard(rows, whole)
                    yield from (shard.finished(), shard.unfinished())
                    rows, turns = [], 0
                rows.append(row)
                turns += len(row["lengths"])
        if rows:
            shard = Shard(rows, whole)
            yield from (shard.finished(), shard.unfinished())
    return build


def _join_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sequence for each path, from sorted blocks of its members; their ids are hashed as they pass."""
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or row["path"] != current["path"]:
                done += [current] if current else []
                current = row | {"digest": hashlib.sha256(row["ids"].encode())}
            else:
                current["digest"].update(b"," + row["ids"].encode())
                current["n"] += row["n"]
        if done:
            yield _sequences(done)
    if current:
        yield _sequences([current])


def _sequences(rows: list[dict]) -> pa.RecordBatch:
    marks = [[{"depth": len(r["lengths"]), "n": r["n"], "least": r["least"], "children": 0, "leaves": 0, "saved": 0,
               "ends": r["digest"].hexdigest()}] for r in rows]
    return _batch({"path": [r["path"] for r in rows], "lengths": [r["lengths"] for r in rows], "marks": marks}, len(rows), SEQUENCE)


def distinct_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each distinct sequence of turns with the number, least id and id digest of its conversations."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    digest = F.substring(F.sha2(F.concat(F.length(text[0]).cast("string"), F.lit(":"), *text), 256), 1, 2 * DIGEST)
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct(
        F.col("turn").cast("bigint").alias("turn"), digest.alias("digest"), F.length(text[1]).alias("length")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    paths = (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.length").alias("lengths")))
    # Many conversations may be equal: their ids are first joined in blocks, on all executors.
    blocks = paths.groupBy("path", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.any_value("lengths").alias("lengths"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(_join_members, from_arrow_schema(SEQUENCE))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns are taken in the order of ``turn``, null first, equal ones in an
    order that depends on their content alone. A node stands for the first ``depth``
    turns (role and text, null counts as empty) of at least one conversation; the root is
    the empty beginning. ``conv_id`` is the smallest conversation of the node and
    ``parent_conv_id`` that of the node one turn shorter (root: null). ``n_convs``: its conversations;
    ``n_children``: the nodes one turn longer; ``n_leaves``: the nodes without children below it, itself
    included; ``saved_tokens``: the characters that need not be stored or processed again when each node
    of its subtree is kept once; ``ends_sha256``: SHA-256 of the comma-joined ids, in ascending order, of
    the conversations that end there.

    ``conversations`` may name (by conv_id) conversations without turns, which end at
    the root. Repeated rows of ``turns`` are turns of their own, rows without conv_id are
    left out, other columns are not read, and no conversation gives no node. The
    digests of one conversation's turns (32 bytes each) have to fit into a task.
    """
    spark = turns.sparkSession
    rows, finished = stored(distinct_sequences(turns, conversations), "sequences"), []
    while True:
        n, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.size("lengths")), F.lit(0))).first()
        whole = size <= ONE_SHARD_TURNS or n <= SEQUENCES_PER_TASK
        tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // SEQUENCES_PER_TASK))
        dealt = rows.repartition(1) if whole else rows.repartitionByRange(tasks, "path")
        built = stored(dealt.sortWithinPartitions("path").mapInArrow(_build_shards(whole), from_arrow_schema(SHARD_ROWS)), "trie-shards")
        finished.append(built.where("depth IS NOT NULL").drop(*SEQUENCE.names))
        if whole:
            break
        rows = built.where("path IS NOT NULL").select(SEQUENCE.names)

    nodes = reduce(DataFrame.unionAll, finished)
    if len(finished) == 1:
        return nodes.select(NODE.names)
    spines = reduce(DataFrame.unionAll, finished[1:]).select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = nodes.where("parent_key IS NOT NULL").join(small_or_shuffled(spines), "parent_key").withColumn("parent_conv_id", F.col("above"))
    return nodes.where("parent_key IS NULL").select(NODE.names).unionAll(below.select(NODE.names))
