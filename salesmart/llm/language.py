"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each slot of the filter is a bit mask with one bit per language (several 64-bit words beyond 64 languages). The slots of an
n-gram, combined by AND, give all languages that contain it in one look-up. A
text goes to the language that holds most of its n-grams, after the number that
the filter would report by chance is taken off.

N-grams are four bytes of lower-case UTF-8 text, where everything but letters
reads as a space. A language contains those with at least a set share of its own
n-grams, so that it has at most ``1 / min_share`` of them however much text it is
learned from; an n-gram much commoner in another language is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

LETTER = re.compile(r"[^\W\d_]")
#: Odd multipliers that give the slots of an n-gram.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"
DOCS_AT_ONCE = 512
#: Bytes whose n-grams are formed at a time, so that long texts need little more memory than short ones.
BLOCK_BYTES = 1 << 19


def _byte_table() -> np.ndarray:
    """Each byte as n-grams see it: lower-case letters, bytes of other alphabets, or a space."""
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for b in range(ord("a"), ord("z") + 1):
        table[b] = table[b - 32] = b
    return table


_TABLE = _byte_table()


def text_ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All n-grams of the texts as 32-bit numbers, and the index of the text that each comes from, in blocks."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = _TABLE[np.frombuffer(b" " + b"   ".join(parts) + b"   ", np.uint8)]
    ends = np.cumsum([len(p) + 3 for p in parts])
    for start in range(0, len(data) - 3, BLOCK_BYTES):
        block = data[start:start + BLOCK_BYTES + 3]
        real = np.flatnonzero((block[1:-2] != 0x20) & (block[2:-1] != 0x20))
        grams = (block[:-3].astype(np.uint32) | block[1:-2].astype(np.uint32) << 8
                 | block[2:-1].astype(np.uint32) << 16 | block[3:].astype(np.uint32) << 24)
        yield grams[real], np.searchsorted(ends, real + start, side="right")


@dataclass
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray  # a row of slots for every 64 languages
    chance: np.ndarray  # share of absent n-grams that the filter reports, per language

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, held: np.ndarray) -> LanguageFilter:
        """``held``: for each of the ``grams`` the index of a language that contains it."""
        size = 1 << max(10, int(16 * max(1, len(grams)) - 1).bit_length())
        masks = np.zeros((len(languages) // 64 + 1, size), np.uint64)
        bits = np.uint64(1) << (held % 64).astype(np.uint64)
        for slot in _slots(grams, size):
            np.bitwise_or.at(masks, (held // 64, slot), bits)
        filled = [float(np.mean(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1))) for i in range(len(languages))]
        return cls(languages, masks, np.array(filled) ** len(HASHES))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        total, hits = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        for grams, text in text_ngrams(texts):
            found = np.full((len(self.masks), len(grams)), ~np.uint64(0))
            for slot in _slots(grams, self.masks.shape[1]):
                found &= self.masks[:, slot]
            total += np.bincount(text, minlength=len(texts))
            for i in range(len(self.languages)):
                hits[:, i] += np.bincount(text, found[i // 64] >> np.uint64(i % 64) & np.uint64(1), len(texts))
        share = (hits / np.maximum(total, 1)[:, None] - self.chance) / (1 - np.minimum(self.chance, 0.999))
        best = share.argmax(1)
        score = np.clip(share[np.arange(len(texts)), best], 0, 1)
        lettered = [bool(t and LETTER.search(t)) for t in texts]
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                [float(s) if ok else 0.0 for s, ok in zip(score, lettered)])


def _slots(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    shift = np.uint64(64 - size.bit_length() + 1)
    for h in HASHES:
        yield ((grams.astype(np.uint64) + np.uint64(1)) * np.uint64(h) >> shift).astype(np.int64)


def learn_languages(docs: DataFrame, *, min_share: float = 2e-5, rival: float = 4.0) -> LanguageFilter:
    """Learn from the ``text`` and ``lang`` of all rows; rows without either are passed over.

    Without any such row there is no language to find, and every text will be ``und``.
    ``min_share``: the smallest share of a language's n-grams that counts as contained.
    ``rival``: an n-gram that is this many times as common in another language is not.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                langs = np.array(part.column(1).to_pylist(), object)
                for grams, text in text_ngrams(part.column(0).to_pylist()):
                    own = langs[text]
                    for lang in set(own):
                        parts = totals.setdefault(lang, [])
                        parts.append(np.unique(grams[own == lang], return_counts=True))
                        if len(parts) > 16:
                            totals[lang] = [_added(parts)]
        for lang, parts in totals.items():
            grams, counts = _added(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                                             ["lang", "gram", "n"])

    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = stored(counts, "language-ngrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    commonest = shares.groupBy("gram").agg(F.max("share").alias("most"))
    # At most 1 / min_share rows per language reach the driver.
    kept = (shares.where(F.col("share") >= min_share).join(commonest, "gram")
            .where(F.col("share") * rival > F.col("most")).select("lang", "gram").toPandas())
    languages = sorted(r.lang for r in totals.collect())
    index = {lang: i for i, lang in enumerate(languages)}
    return LanguageFilter.build(languages, kept["gram"].to_numpy(np.uint32), kept["lang"].map(index).to_numpy(np.int64))


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, back = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(back, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def predict_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole of each ``text``.

    A text that is null or has no letter is ``und`` with score 0. All rows and
    columns stay; columns named lang_pred or score are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            langs, scores = [], []
            for start in range(0, len(batch), DOCS_AT_ONCE):
                found = known.value.predict(batch.slice(start, DOCS_AT_ONCE).to_pylist())
                langs += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")  # only the text leaves the JVM
    return kept.select("*", predict("text").alias("found")).select(*(kept[c] for c in kept.columns), "found.lang_pred", "found.score")


def fold(doc_id: Column) -> Column:
    """The part (0, 1 or 2) that a document belongs to; part 1 is kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3
