"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of characters.

The model learns from trusted text. Its counts are gathered and joined in Spark:
the highest order counts n-grams, the lower orders the different characters seen
before them, and each order has three discounts taken from its counts of counts.

Texts are scored against one shard of the model at a time. A shard holds
everything that is needed to predict the character after certain bytes: the
n-grams of all orders with such a byte in the last place but one, and the weights
of the contexts that end in it. So each character is scored in one shard, and the
parts of a document's sum are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import open_store, small_or_shuffled, stored
from salesmart.session import work_root

ORDER = 5
DOCS_AT_ONCE = 128
#: A task holds about so many model entries at a time.
SHARD_ENTRIES = 4_000_000
SENT_IDS = 4_000_000
MODEL = pa.schema({"order": pa.int32(), "kind": pa.string(), "key": pa.int64(), "value": pa.float64()})


def _byte_table() -> np.ndarray:
    """Bytes as the model sees them: lower case, any digit as 0, control characters as spaces."""
    table = np.arange(256).astype(np.uint8)
    table[:0x21] = 0x20
    table[ord("0"):ord("9") + 1] = ord("0")
    table[ord("A"):ord("Z") + 1] += 32
    return table


_TABLE = _byte_table()


def character_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts the n-gram that ends in it (its last byte highest), and its text's index."""
    gap = b" " * (ORDER - 1)
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = _TABLE[np.frombuffer(gap + gap.join(parts), np.uint8)].astype(np.int64)
    size = max(0, len(data) - ORDER + 1)
    grams = np.zeros(size, np.int64)
    for i in range(ORDER):
        grams |= data[i:i + size] << 8 * i
    lengths = [len(p) for p in parts]
    starts = np.cumsum([0, *(n + ORDER - 1 for n in lengths[:-1])])
    text = np.repeat(np.arange(len(parts)), lengths)
    at = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts, lengths)
    return grams[at], text


def _discounted(counts: DataFrame, order: int) -> DataFrame:
    """gram, context, the discounted share of each n-gram, and the weight its context leaves to the order below."""
    n = {r.n: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(1, n.get(i, 0)) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    d = [min(max(x, 0.05), i + 0.95) for i, x in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3))]
    cut = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
    counts = counts.withColumn("context", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)).withColumn("cut", cut)
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cuts"))
    return counts.join(contexts, "context").select(
        "gram", "context", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"), (F.col("cuts") / F.col("total")).alias("weight"))


def train(texts: DataFrame) -> DataFrame:
    """The model of a column ``text``: rows of order, key, logarithm of the value, kind and shard byte.

    ``kind`` is "p" for the probability of an n-gram, "w" for the weight of a context.
    Null and empty texts add nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                grams, _ = character_ngrams(batch.column(0).slice(at, DOCS_AT_ONCE).to_pylist())
                parts.append(np.unique(grams, return_counts=True))
                if len(parts) > 16:
                    parts = [_added(parts)]
        if parts:
            grams, n = _added(parts)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    counts = texts.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    orders = {ORDER: stored(counts, "ngram-counts")}
    for order in range(ORDER - 1, 0, -1):  # how many different characters stand before each shorter n-gram
        orders[order] = stored(orders[order + 1].groupBy(F.shiftright("gram", 8).alias("gram")).agg(F.count("*").alias("n")), "ngram-counts")
    below, rows = None, None
    for order in range(1, ORDER + 1):
        level = _discounted(orders[order], order)
        if below is None:
            level = level.withColumn("p", F.col("share") + F.col("weight") / 256)
        else:
            level = level.withColumn("lower", F.shiftright("gram", 8)).join(below, "lower").withColumn("p", F.col("share") + F.col("weight") * F.col("q"))
        level = stored(level, "ngram-probabilities")
        below = level.select(F.col("gram").alias("lower"), F.col("p").alias("q"))
        grams = _entries(level.select("gram", "p"), order, "p", F.shiftright("gram", 8 * (order - 2)) if order > 1 else None)
        weights = _entries(level.select("context", "weight").distinct(), order, "w", F.shiftright("context", 8 * (order - 2)) if order > 1 else None)
        rows = grams.unionAll(weights) if rows is None else rows.unionAll(grams).unionAll(weights)
    return rows


def _entries(rows: DataFrame, order: int, kind: str, before: Column | None) -> DataFrame:
    key, value = rows.columns
    return rows.select(F.lit(order).alias("order"), F.lit(kind).alias("kind"), F.col(key).alias("key"), F.log(value).alias("value"),
                       (F.lit(-1) if before is None else before.bitwiseAND(255)).cast("int").alias("before"))


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, back = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(back, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


class Shard:
    """The part of a model that predicts the characters after certain bytes."""

    def __init__(self, rows, before: np.ndarray):
        self.before = before
        self.tables = {}
        for (order, kind), part in rows.groupby(["order", "kind"]):
            part = part.sort_values("key")
            self.tables[int(order), kind] = part["key"].to_numpy(np.int64), part["value"].to_numpy(float)

    def _find(self, order: int, kind: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = self.tables.get((order, kind), (np.zeros(0, np.int64), np.zeros(0)))
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, values[at]

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of each n-gram's last character after the others; unseen n-grams fall back order by order."""
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            keys = grams[left] >> 8 * (ORDER - order)
            found, value = self._find(order, "p", keys)
            out[left[found]] += value[found]
            left, keys = left[~found], keys[~found]
            known, weight = self._find(order, "w", keys & (1 << 8 * (order - 1)) - 1)
            out[left[known]] += weight[known]
        out[left] -= np.log(256)
        return out


def _store_shards(model: DataFrame) -> tuple[str, list[list[int]]]:
    """Write the model in parts of bounded size: their folder, and the bytes before the characters that each part predicts."""
    model = stored(model, "ngram-model")
    sizes = {r.before: r["count"] for r in model.groupBy("before").count().collect()}  # 257 rows at most
    shards, room = [[]], SHARD_ENTRIES
    for before in range(256):
        if sizes.get(before, 0) > room and shards[-1]:
            shards.append([])
            room = SHARD_ENTRIES
        shards[-1].append(before)
        room -= sizes.get(before, 0)
    numbers = {before: [i] for i, own in enumerate(shards) for before in own} | {-1: list(range(len(shards)))}
    number = F.create_map(*(F.lit(x) for before, own in numbers.items() for x in (before, own)))[F.col("before")]
    path = work_root(model.sparkSession, "ngram-shards")
    model.select("order", "kind", "key", "value", F.explode(number).alias("shard")).repartition("shard").write.partitionBy("shard").parquet(path)
    return path, shards


@lru_cache(maxsize=1)
def _read_shard(path: str, number: int, before: tuple[int, ...]) -> Shard:
    """A part of the model, kept for the process's next tasks."""
    store, folder = open_store(path)
    part = f"{folder}/shard={number}"
    empty = store.get_file_info(part).type == arrow_fs.FileType.NotFound
    table = MODEL.empty_table() if empty else dataset.dataset(part, MODEL, format="parquet", filesystem=store).to_table()
    return Shard(table.to_pandas(), np.isin(np.arange(256), before))


def repeated_words(text: str) -> float:
    """The share of a text's words that repeat the word before."""
    words = text.split()
    return sum(map(eq, words, words[1:])) / max(1, len(words) - 1)


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id, ``perplexity`` per byte of each whole text, and its share of ``repeats``; null for texts that are null or empty.

    The tasks read the model from the shared folder, one part of bounded size at a time.
    """
    path, shards = _store_shards(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    sums = None
    for number, held in enumerate(shards):
        def add(batches: Iterator[pa.RecordBatch], number=number, held=tuple(held)) -> Iterator[pa.RecordBatch]:
            shard = _read_shard(path, number, held)
            for batch in batches:
                for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                    part = batch.slice(at, DOCS_AT_ONCE)
                    texts = part.column(1).to_pylist()
                    grams, text = character_ngrams(texts)
                    own = shard.before[grams >> 8 * (ORDER - 2) & 255]
                    unique, back = np.unique(grams[own], return_inverse=True)
                    total = np.bincount(text[own], shard.log_probability(unique)[back], part.num_rows)
                    repeats = [0.0 if number else repeated_words(t or "") for t in texts]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(total), pa.array(np.bincount(text[own], minlength=part.num_rows)), pa.array(repeats)],
                        ["doc_id", "total", "n", "repeats"])

        part = docs.select("doc_id", "text").mapInArrow(add, f"doc_id {kind}, total double, n bigint, repeats double")
        sums = part if sums is None else sums.unionAll(part)
    if len(shards) > 1:
        sums = sums.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("total", "n", "repeats")))
    return sums.select("doc_id", F.when(F.col("n") > 0, F.exp(-F.col("total") / F.col("n"))).alias("perplexity"),
                       F.when(F.col("n") > 0, F.col("repeats")).alias("repeats"))


def judge_quality(docs: DataFrame, trusted: DataFrame, *, quantile: float = 0.995, slack: float = 1.15, more_repeats: float = 0.05) -> DataFrame:
    """doc_id, lang, ``perplexity``, ``repeats``, the language's ``threshold``, and whether to ``keep`` the document.

    ``docs`` has doc_id, text and lang; ``trusted`` has the doc_id of documents known to be good. The model learns from
    four fifths of them; the others set the limits of their language: ``slack`` times the ``quantile`` of their perplexity, and
    the same quantile of their share of repeated neighbouring words plus ``more_repeats``, since text that repeats itself
    is easy to predict. If none of the few trusted is among the others, all of them set the limits. Languages without such documents (and null) have the limits of all; without any, nothing with a text is dropped.
    Texts that are null or empty have no perplexity and are not kept. A doc_id that repeats stands for one
    document. Other columns are not read.
    """
    trusted = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # Ids are 8 bytes each; up to the bound they are sent to all executors, so that no text is shuffled.
    learned = docs.join(small_or_shuffled(trusted.where(~held_back), SENT_IDS), "doc_id", "left_semi")
    scored = score(docs.select("doc_id", "text"), train(learned))
    scored = stored(scored.dropDuplicates(["doc_id"]), "perplexities")
    scored = scored.join(docs.select("doc_id", "lang").dropDuplicates(["doc_id"]), "doc_id", "left")
    limits = [(F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("threshold"),
              (F.percentile_approx("repeats", quantile, 10_000) + more_repeats).alias("most_repeats")]

    def measured(rows: DataFrame) -> DataFrame:
        return stored(rows.join(trusted, "doc_id", "left_semi").where("perplexity IS NOT NULL"), "trusted-perplexities")

    known = measured(scored.where(held_back))
    if known.isEmpty():  # so few are trusted that none was held back
        known = measured(scored)
    overall = known.agg(*limits).first()
    own = known.where("lang IS NOT NULL").groupBy("lang").agg(*limits)  # one row a language
    found = [F.coalesce(F.col(c), F.lit(overall[c]), F.lit(float("inf"))).alias(c) for c in ("threshold", "most_repeats")]
    return (scored.join(F.broadcast(own), "lang", "left").select("doc_id", "lang", "perplexity", "repeats", *found)
            .withColumn("keep", F.coalesce((F.col("perplexity") <= F.col("threshold")) & (F.col("repeats") <= F.col("most_repeats")), F.lit(False)))
            .drop("most_repeats"))
