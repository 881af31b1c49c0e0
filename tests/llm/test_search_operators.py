"""Similarity joins, vector search and shared passages on small rows, against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from salesmart.llm import components, neighbours, passages, similar


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100 + i, 99) for i in range(1, 30)] + [(5, 5), (None, 7), (21, 20)]
    rows = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 20 for i in range(20, 61)}, **{i: 99 for i in range(99, 130) if i != 100}}


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(1)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one two", 3: "ONE  two", 4: "\x1c"}
    for group in range(6):  # copies with one or more changes, chained so that only neighbours are alike
        words = _words(rng, rng.choice([12, 60, 200]))
        for _ in range(12):
            texts[len(texts)] = " ".join(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(_words(rng, 1))
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().replace("\x1c", "X").split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            if sets[i] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "'x' AS digest")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert similar.similar_documents(docs.limit(0)).count() == 0


def test_neighbours_with_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist()) for i in range(30)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] + [1.0] * 7), (403, [None] + [1.0] * 7), (404, [1.0])]
    df = spark.createDataFrame(rows + odd + rows[:1], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0 OR vec_id = 7"), k=10, share=1.0).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    for query in {r.query_id for r in got}:
        score = np.einsum("d,vd->v", matrix[ids == query][0], matrix)
        best = [int(ids[i]) for i in np.lexsort((ids, -score)) if ids[i] != query][:10]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == best
    assert {r.query_id for r in got} == {i for i in ids.tolist() if i % 20 == 0 or i == 7}
    assert neighbours.nearest_vectors(df.limit(0), df).count() == 0


def test_every_cell_comes_once_and_in_order():
    first, second = np.random.default_rng(4).normal(size=(2, 9))
    cells = list(neighbours.cells_in_order(first, second))
    sums = [first[i] + second[j] for i, j in cells]
    assert len(set(cells)) == 81 and sums == sorted(sums, reverse=True)


def test_compact_windows_cover_every_long_stretch_once():
    hashes = np.random.default_rng(5).permutation(200).astype(np.uint64)
    windows = passages.compact_windows(hashes, 30)
    for start in range(200):
        for end in range(start + 30, 201):
            held = [c for a, c, b in windows if a <= start <= c < end <= b]
            assert held == [start + int(hashes[start:end].argmin())]


def test_window_keys_of_many_texts_are_those_of_each_stretch():
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, top, n).astype(np.uint64) for n, top in ((90, 1 << 62), (0, 2), (29, 9), (30, 1 << 62), (200, 12), (75, 1 << 62))]
    found = set(zip(*(x.tolist() for x in passages.window_keys(texts, 30, 2))))
    wanted = set()
    for row, text in enumerate(texts):
        for start in range(len(text) - 29):
            stretch = text[start:start + 30]
            smallest = {i: stretch[[(stretch * factor).argmin()]] for i, factor in enumerate(passages.HASHES)}
            wanted |= {(int(passages.group_keys(smallest, hashes)[0]), row) for hashes in combinations(smallest, 2)}
    assert found == wanted


def test_shared_passages_are_found(spark):
    rng = random.Random(6)
    passage = _words(rng, 55)
    changed = [*passage[:20], "other", *passage[21:], *_words(rng, 3)]
    texts = [[*_words(rng, 80), *passage, *_words(rng, 40)], [*passage, *_words(rng, 90)], [*_words(rng, 30), *passage],
             _words(rng, 150), [*_words(rng, 60), *passage[:30], *_words(rng, 60)], changed]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(8, None), (9, "")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {0, 1, 2} <= {r.doc_id for r in found} <= {0, 1, 2, 5}
    for r in found:
        if r.doc_id < 3 and r.other_id < 3:
            assert texts[r.doc_id][r.start_word:r.end_word] == texts[r.other_id][r.other_start:r.other_end] == passage


def test_passages_around_a_frequent_line_are_found(spark):
    rng = random.Random(7)
    line = _words(rng, 40)
    texts = [[*_words(rng, 30), *line, *_words(rng, 30)] for _ in range(120)]
    shared = {}
    for pair in range(20):
        passage = [*line, *_words(rng, 20)]
        for _ in range(2):
            shared[len(texts)] = pair, passage
            texts.append([*_words(rng, 30), *passage, *_words(rng, 30)])
    order = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(order[i], " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {(r.doc_id, r.other_id) for r in passages.repeated_passages(docs).collect()}
    assert {(order[i], order[j]) for i in shared for j in shared if i != j and shared[i][0] == shared[j][0]} <= found


def test_every_copy_of_a_passage_within_a_document_is_listed(spark):
    rng = random.Random(8)
    passage = _words(rng, 60)
    twice = [*passage[:40], *_words(rng, 50), *passage, *_words(rng, 70), *passage]
    once = [*_words(rng, 20), *passage]
    for texts in ([twice, once], [once, twice]):
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
        starts = {r.start_word for r in passages.repeated_passages(docs).where(f"doc_id = {texts.index(twice)}").collect()}
        assert {90, 220} <= starts


def test_documents_that_share_a_changed_passage_are_of_one_class(spark):
    rng = random.Random(9)
    texts = [[*_words(rng, 30), *_words(rng, 60), *_words(rng, 30)] for _ in range(3)]
    for _ in range(12):  # copies with changes of their own, and then copies of these
        line = _words(rng, 60)
        for _ in range(10):
            line = list(line)
            for at in rng.sample(range(60), rng.randrange(1, 3)):
                line[at] = _words(rng, 1)[0]
            texts.append([*_words(rng, 20), *line, *_words(rng, 20)])
    rng.shuffle(texts)
    sequences = [passages.shingle_hashes(passages.word_hashes([" ".join(t)])[0]) for t in texts]
    wanted = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if passages.common_stretches(sequences[a], sequences[b], 46, 0.75):
            low, high = sorted((wanted[a], wanted[b]))
            wanted = [low if c == high else c for c in wanted]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {(r.doc_id, r.class_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(i, c) for i, c in enumerate(wanted) if wanted.count(c) > 1}


def test_first_shingles_of_every_stretch_are_found():
    rng = np.random.default_rng(10)
    for n in (46, 47, 50, 131, 30):
        text = rng.permutation(1 << 12)[:n].astype(np.uint64)
        wanted = {int(x) for at in range(n - 45) for x in np.sort(text[at:at + 46])[:12]}
        assert wanted <= set(passages.first_shingles(text, text, 46, 12).tolist())
