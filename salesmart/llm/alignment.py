"""How the tokens of two vocabularies line up in the same texts.

One vocabulary is a byte-level BPE read by ``tokenizers``, the other a BPE with byte
fallback read by ``sentencepiece``. The character offsets that both libraries return
give coarse cuts, where whole characters end under both. Tokens that hold
parts of a character have no clean offsets, so what lies between two cuts is cut further by
the bytes that its tokens stand for.

Neither vocabulary merges across the ends of words. Texts are therefore aligned word by word,
and each task keeps the words it has met lately.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.bpe import byte_letters
from salesmart.llm.storage import small_or_shuffled, stored

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
#: Parts of a text that both vocabularies encode apart from what stands around them.
WORDS = re.compile(
    rf"[ \t\n]*(?:[{LETTERS}]++(?=[ \t\n.,]|\Z)|[^{WHITE_SPACE}]++(?=[ \t\n]|\Z))"
    rf"|[\s\S]+?(?:(?<=[^{WHITE_SPACE}])(?=[ \t\n])|\Z)")
#: A piece that would join two such parts.
JOINING = re.compile(rf"[\t\n]|[^▁ ][▁ ]|[{LETTERS}][.,]")
#: A task keeps up to twice so many words of up to so many characters.
KEPT_WORDS, KEPT_CHARS = 250_000, 48
DOCS_AT_ONCE = 64
#: Links of a document: the first vocabulary's id << 32 | the second one's, and how often both are linked.
LINK = np.dtype([("pair", "<i8"), ("n", "<i8")])
#: Pairs are sent to all executors up to this number, 16 bytes each; more are joined by a shuffle.
SENT_PAIRS = 3_000_000


class Aligner:
    """Aligns texts under two vocabularies, given as the contents of their files."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_vocabulary)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        vocabulary = json.loads(byte_vocabulary)["model"]["vocab"]
        self.first_bytes = {i: bytes(byte_of.get(c, 0) for c in s) for s, i in vocabulary.items()}
        self.second = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.by_word = not any(JOINING.search(p) for p in pieces)
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def align(self, texts: list[str]) -> list[tuple | None]:
        """For each text the numbers of tokens (two), the groups as text and the links; None if it has no tokens."""
        split = [(WORDS.findall(" " + t) if self.by_word else [" " + t]) if t else [] for t in texts]
        if len(self.known) > KEPT_WORDS:  # words not met since the last change are forgotten
            self.known, self.older = {}, self.known
        new = set(chain.from_iterable(split)).difference(self.known)
        met = {w: x for w in new if (x := self.older.get(w))}
        self.known |= met
        new = list(new.difference(met))
        self.known.update(zip(new, self._align_words(new)))
        done = [self._joined([*map(self.known.__getitem__, words)]) for words in split]
        for word in new:
            if len(word) > KEPT_CHARS:
                del self.known[word]
        return done

    @staticmethod
    def _joined(words: list[tuple]) -> tuple | None:
        if not words:
            return None
        groups, sizes, links = zip(*words)
        if None in groups:
            return None
        all_links = np.frombuffer(b"".join(links), LINK)
        pairs, at = np.unique(all_links["pair"], return_inverse=True)
        n = np.bincount(at, all_links["n"], len(pairs)).astype(np.int64)
        n_a, n_b = np.frombuffer(b"".join(sizes), "<i4").reshape(-1, 2).sum(axis=0).tolist()
        return n_a, n_b, ";".join(groups), pairs, n

    def _align_words(self, words: list[str]) -> Iterator[tuple]:
        # A text is read with a space before it unless it is empty. Words that start with none follow a line feed, which merges with nothing.
        spaced = [w.startswith(" ") and w != " " for w in words]
        second = self.second.encode([w[1:] if s else "\n" + w for w, s in zip(words, spaced)], return_type="offset_mapping", num_threads=1)
        for word, space, a, b in zip(words, spaced, self.first.encode_batch(words, add_special_tokens=False), second):
            skipped, shift = (0, 1) if space else (2, -1)
            yield self._align_word(word, a.ids, a.offsets, b["ids"][skipped:], [(s + shift, e + shift) for s, e in b["offsets"][skipped:]])

    def _align_word(self, word: str, a: list[int], a_spans: list, b: list[int], b_spans: list) -> tuple:
        whole = word.encode()
        a_bytes, b_bytes = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            return None, b"", b""
        texts, links, i, j = [], [], 0, 0
        cuts_a = _clean_cuts(a_spans) if len(a) > 1 < len(b) else {}
        cuts_b = _clean_cuts(b_spans) if cuts_a else {}
        for k, m in [*((k, cuts_b[at]) for at, k in cuts_a.items() if at in cuts_b), (len(a), len(b))]:
            if k - i == 1 == m - j:
                texts.append(f"{a[i]}|{b[j]}")
                links += a[i] << 32 | b[j], 1
            elif k - i == 1 or m - j == 1:
                _link(a[i:k], b[j:m], texts, links)
            else:
                ends_b = {at: x for x, at in enumerate(accumulate(map(len, b_bytes[j:m])), j + 1)}
                for x, at in enumerate(accumulate(map(len, a_bytes[i:k])), i + 1):
                    if at in ends_b:
                        _link(a[i:x], b[j:ends_b[at]], texts, links)
                        i, j = x, ends_b[at]
            i, j = k, m
        return ";".join(texts), struct.pack("<2i", len(a), len(b)), struct.pack(f"<{len(links)}q", *links)


def _link(a: list[int], b: list[int], texts: list[str], links: list[int]) -> None:
    """Add one group: its text, and each pair of ids with its number of links."""
    texts.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
    if len(a) * len(b) > 64:  # a long group repeats its ids
        counts = Counter(b).items()
        links += chain.from_iterable((x << 32 | y, n * m) for x, n in Counter(a).items() for y, m in counts)
    else:
        for x in a:
            for y in b:
                links += x << 32 | y, 1


def _clean_cuts(spans: list[tuple[int, int]]) -> dict[int, int]:
    """Places where one token's span ends and the next one's begins, with the number of tokens before."""
    return {e: k for k, ((s, e), (t, u)) in enumerate(zip(spans, spans[1:]), 1) if s < e == t < u}


@lru_cache(maxsize=2)
def aligner_of(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The aligner of two vocabularies, kept with its known words for the process's next tasks."""
    return Aligner(byte_vocabulary, piece_model)


def align_texts(docs: DataFrame, byte_vocabulary_path: str, piece_model_path: str, *, digests_only: bool = False) -> DataFrame:
    """How the tokens of a byte-level vocabulary (A) and a piece vocabulary (B) line up in each text of ``docs``.

    Texts are read with a space before them and without special tokens. ``groups`` lists the
    least groups of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``; with
    ``digests_only`` its SHA-256 (``groups_sha256``) stands in its place. Every A token of a group is
    linked with every B token: ``links`` has each pair of ids (``A << 32 | B``) with its number
    of links, and ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count them. A null or empty text, or one
    that the tokens do not spell (a text with U+2581, which B takes for a space), has no tokens: zeros and
    an empty string. Repeated rows are all kept; other columns of ``docs`` are not read.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_vocabulary_path, encoding="utf-8") as f, open(piece_model_path, "rb") as g:
        files = context.broadcast((f.read(), g.read()))
    name = "groups_sha256" if digests_only else "groups"
    link = pa.list_(pa.struct({"pair": pa.int64(), "n": pa.int64()}))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*files.value)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                found = aligner.align([text.as_py() for text in part.column(1)])
                nothing = (0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
                n_a, n_b, groups, pairs, n = zip(*(x or nothing for x in found))
                ends = np.cumsum([0, *map(len, pairs)])
                links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(n))], fields=list(link.value_type))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array([g.count(";") + 1 if g else 0 for g in groups], pa.int64()), pa.array([int(x.sum()) for x in n], pa.int64()),
                     pa.array([hashlib.sha256(g.encode()).hexdigest() if g and digests_only else g for g in groups]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", name, "links"])

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        align, f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, {name} string, links array<struct<pair: bigint, n: bigint>>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """In how many of the ``aligned`` texts each pair of ids is linked, and whether no pair of its A id is in more."""
    counts = stored(aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")), "pair-counts")
    own = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each id of B
    return counts.withColumn("best", F.col("texts") == F.max("texts").over(own))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` texts with two figures for their links in place of the ``links`` themselves.

    ``count_sum`` adds up, over all links of a text, in how many texts the pair of ids is linked.
    ``n_best`` counts the links whose pair is linked in as many texts as any pair with the same A id.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    # Most pairs are in one text only, and few of them are the best of their id: these need no lookup.
    counts = stored(count_pairs(aligned).where("texts > 1 OR best"), "common-pairs")
    scores = (aligned.select("row", F.inline("links")).join(small_or_shuffled(counts, SENT_PAIRS), "pair", "left").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.coalesce("texts", F.lit(1))).alias("count_sum")))
    figures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.drop("links").join(scores, "row", "left").select(*(c for c in aligned.columns if c not in ("row", "links")), *figures)
