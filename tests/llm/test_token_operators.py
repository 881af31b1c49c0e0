"""Packing and alignment of tokens, against direct computations with whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import alignment, packing

SCHEMA = "doc_id bigint, text string, n_a string, row int, ids int"
PARTS = ["a", "the", " ", "  ", "\n", "\t", "\r\n", ";\r", "\x1c", "\x85", "\xa0", "　", "é", "É.", "'s", "12", "½", "!?", "<|endoftext|>",
         "<s>", "<0x0A>", "😀", "́", "日本", "ⵣ", "İ", ",", "foo", " bar", ". Baz", "\x00"]


def _texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_file("byte_bpe_50k.json"))


def _rows(texts):
    return [(i, t, "x", 1, 2) for i, t in enumerate(texts)]


def check_sequences(pieces, ids_of, size):
    """Every id stands in one piece, and sequences are gapless and full, or short with a power of two."""
    documents, sequences = {}, {}
    for p in pieces:
        documents.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for doc_id, ids in ids_of.items():
        own = sorted(documents.pop(doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == list(np.cumsum([0, *(len(p.ids) // 4 for p in own)]))[:-1]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert not documents
    short = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([len(p.ids) // 4 for p in own]).tolist()
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1] == size or ends[-1].bit_count() == 1
        short += ends[-1] < size
    return short


def test_packed_documents_keep_every_id(spark, library):
    texts = [*_texts(5, 300), None, "", "word " * 5000, *["the same text again"] * 30]
    docs = spark.createDataFrame(_rows(texts), SCHEMA).repartition(3)
    ids_of = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for size in (64, 1024):
        pieces = packing.pack_documents(docs, _file("byte_bpe_50k.json"), size=size).collect()
        assert check_sequences(pieces, ids_of, size) <= 3 * 10
    assert packing.pack_documents(docs.limit(0), _file("byte_bpe_50k.json")).count() == 0


def test_encoder_equals_the_library(library):
    encoding = packing.encoding_of(open(_file("byte_bpe_50k.json"), encoding="utf-8").read())
    for text in _texts(6, 5000):
        assert encoding.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids, text


def test_windows_follow_the_least_sum_of_squares():
    rng = random.Random(7)
    size, windows, counts = 20, packing.Windows(20, 0), Counter()
    for i in range(2000):
        n = rng.randint(1, size - 1)

        def squares(level):
            new = Counter(counts)
            new[level] -= level > 0
            new[level + n] += level + n < size
            return sum(x * x for x in new.values())

        allowed = [0, *(h for h, x in counts.items() if x > 0 and h + n <= size)]
        windows.add(i, np.zeros(n, "<u4"))
        levels = Counter({h: len(w) for h, w in windows.at_level.items() if w})
        assert sum(x * x for x in levels.values()) == min(map(squares, allowed))
        counts = levels


def test_cutting_open_windows_leaves_at_most_one(monkeypatch):
    monkeypatch.setattr(packing, "MAX_OPEN", 5)
    windows = packing.Windows(10, 0)
    for i in range(500):
        windows.add(i, np.full(6, i, "<u4"))
    windows.finish()
    lengths = Counter()
    for doc_id, start, ids, total, sequence, offset in windows.done:
        assert set(ids) == {doc_id}
        lengths[sequence] += len(ids)
    assert sum(lengths.values()) == 3000 and sum(n < 10 for n in lengths.values()) <= 4


def direct_groups(text, library, pieces):
    """Groups of the tokens of a whole text, cut wherever both sides have covered the same bytes."""
    from salesmart.llm.bpe import byte_letters

    byte_of = {c: b for b, c in enumerate(byte_letters())}
    whole = (" " + text).encode()
    a = [(i, bytes(byte_of[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if not text or any(b"".join(x for _, x in side) != whole for side in (a, b)):
        return []
    groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            groups[-1][0].append(a[i][0])
            at_a, i = at_a + len(a[i][1]), i + 1
        else:
            groups[-1][1].append(b[j][0])
            at_b, j = at_b + len(b[j][1]), j + 1
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_direct_computation(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    texts = [*_texts(8, 3000), None, "", "a▁b", " ", "x" * 3000, "one, two. three\nfour " * 2000, "same", "same"]
    expected = [direct_groups(t or "", library, pieces) for t in texts]
    count = Counter(pair for groups in expected for pair in {(x, y) for a, b in groups for x in a for y in b})
    best: Counter = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)

    docs = spark.createDataFrame(_rows(texts), SCHEMA)
    aligned = alignment.align_texts(docs, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
    assert alignment.score_links(aligned.limit(0)).count() == 0
    rows = {r.doc_id: r for r in alignment.score_links(aligned).collect()}
    assert len(rows) == len(texts)
    for i, groups in enumerate(expected):
        r, links = rows[i], [(x, y) for a, b in groups for x in a for y in b]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), repr(texts[i])
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links))
