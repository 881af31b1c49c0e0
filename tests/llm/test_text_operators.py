"""Corpus operators on small rows, against brute force, library results and exact round trips.

All texts, keys and tokens here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from salesmart.llm import bpe, contamination, language, packed_ids, perplexity, secret_scan, warc

SCHEMA = "doc_id bigint, text string, lang string, score string"
# Null and empty texts, repeated rows, a very long text, and a column whose name an operator also uses.
ODD = [(1, None, None, "x"), (2, "", "en", None), (3, "the cat and the dog", "en", "y"), (3, "the cat and the dog", "en", "y"),
       (4, "word " * 30_000, "en", "z"), (5, "😀  \n\t 123", None, "z")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _strings(seed: int, n: int):
    parts = ["a", "the", " ", "  ", "\n", "\x1c", "\x85", " ", "é", "É.", "'s", "12", "½", "!?", "<|endoftext|>", "😀", "́", "日本", "İ", "ſ", ","]
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_byte_pair_codec_equals_the_library(byte_vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(byte_vocabulary)
    codec = bpe.BytePairCodec(open(byte_vocabulary, encoding="utf-8").read())
    for text in _strings(1, 3000):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids, text
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_encoding_odd_rows(odd, byte_vocabulary):
    rows = bpe.encode_texts(odd, byte_vocabulary).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == sorted((i, t or "") for i, t, _, _ in ODD)
    assert bpe.encode_texts(odd.limit(0), byte_vocabulary).count() == 0


def test_processes_keep_no_words_between_tasks(spark, odd, byte_vocabulary):
    assert bpe.encode_texts(odd, byte_vocabulary).count() == len(ODD)
    with open(byte_vocabulary, encoding="utf-8") as f:
        vocabulary = f.read()

    def kept(batches):
        codec = bpe.codec_of(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(codec.words) + len(codec.chunks)] * batch.num_rows, pa.int64())], ["kept"])

    assert {r.kept for r in spark.range(64, numPartitions=16).mapInArrow(kept, "kept bigint").collect()} == {0}


def test_packing_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 127, 128, 129, 5000):
        for bits in (0, 20, 48, 63):
            values = rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2) >> np.uint64(bits)
            assert (packed_ids.unpack(*packed_ids.pack(values), n) == values).all()


def test_token_files_in_document_order(spark, odd, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    packed_ids.write_token_ids(odd, path, f"{scratch_dir}/ids", end_id=1)
    rows = sorted(packed_ids.read_token_ids(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r[0] for r in ODD)
    texts, start = {r[0]: r[1] or "" for r in ODD}, 0
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    words = packed_ids.WordTokenizer(open(path, encoding="utf-8").read())
    for text in _strings(3, 2000):
        assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    packed_ids.write_token_ids(odd.limit(0), path, f"{scratch_dir}/none", end_id=1)
    assert packed_ids.read_token_ids(spark, f"{scratch_dir}/none").count() == 0


def test_new_words_are_looked_up_together():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packed_ids.WordTokenizer(open(path, encoding="utf-8").read())
    library, seen = words.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return library.encode_batch_fast(texts, **options)

    words.tokenizer = Counted()
    text = " ".join(a + b + c + end for a in ("Wor", "éa", "tion") for b in ("ßu", "re", "anth") for c in ("", "EL", "ou") for end in ("", ".", "***", "?!"))
    assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(seen) <= 4  # the signs alone; 27 words in four spellings go in one text


def test_spellings_of_a_word_are_kept_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packed_ids.WordTokenizer(open(path, encoding="utf-8").read())
    text = "Éclair éclair, ÉCLAIR?! éclair. 'éclair' éclair2, e\u0301clair. !?"
    assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert {w for w in words.known if w.strip(",.?!").lower() == "éclair"} == {"éclair"}


def test_archives_round_trip_and_skip_payloads(spark, scratch_dir):
    pages = [(1, "http://a/ x", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "WARC/1.0\r\n\r\n é")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archives(warc.archive_records(df, date="2024-01-01T00:00:00Z"), f"{scratch_dir}/w")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        "<urn:page:1>": ("response", None, 4), "<urn:page:2>": ("revisit", "<urn:page:1>", 4),
        "<urn:page:3>": ("response", None, 0), "<urn:page:4>": ("revisit", "<urn:page:3>", 0),
        "<urn:page:5>": ("response", None, len("WARC/1.0\r\n\r\n é".encode()))}
    assert bytes(got["<urn:page:5>"].payload).decode() == pages[4][2]
    revisits = warc.read_archives(spark, f"{scratch_dir}/w", "record_type string, record_id string").where("record_type = 'revisit'")
    assert revisits.count() == 2
    warc.write_archives(warc.archive_records(df, date="d", min_bytes=1), f"{scratch_dir}/least")
    assert warc.read_archives(spark, f"{scratch_dir}/least").where("record_type = 'revisit'").count() == 1
    reader = warc.WarcReader("", ["record_type"])
    assert not list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")])) and reader.wanted == {"record_type": {"revisit"}}


def test_secret_spans():
    allow = re.compile("|".join(f"(?:{x})" for x in secret_scan.ALLOWED), re.S)
    key, noise = "0123456789abcdef" * 2, "q7Rz9LmX2vTb8KpW4nYc6JdH"
    text = f"é Token: 'abcdefgh' secret=short AKIA{'Z9' * 8} {key} {noise} 123e4567-e89b-12d3-a456-426614174000"
    found = {(kind, text[a:b]) for kind, a, b in secret_scan.find_secrets(text, allow)}
    assert found == {("assign", "Token: 'abcdefgh"), ("access", "AKIA" + "Z9" * 8), ("hex", key), ("entropy", noise)}
    assert secret_scan.find_secrets("secret: token: abcdefgh1", allow) == []  # the first match takes the second name
    assert noise not in secret_scan.redact(text, secret_scan.find_secrets(text, allow), "#")


def test_window_entropy_equals_direct_computation():
    rng = random.Random(5)
    s = "".join(rng.choice("abcdefghij0123456789" if i // 40 % 2 else "ab") for i in range(400))
    size = secret_scan.WINDOW
    flags = np.zeros(len(s), bool)
    for i in range(len(s) - size + 1):
        p = np.unique(list(s[i:i + size]), return_counts=True)[1] / size
        if -(p * np.log2(p)).sum() >= 3.5:
            flags[i:i + size] = True
    found = np.zeros(len(s), bool)
    for a, b in secret_scan.entropy_spans(s, 3.5):
        found[a:b] = True
    assert (found == flags).all() and flags.any() and not flags.all()


def test_secrets_of_odd_rows(odd):
    assert odd.count() == secret_scan.scan_secrets(odd).where("spans = ''").count()
    assert secret_scan.redact_secrets(odd).exceptAll(odd).count() == 0


def test_myers_distance_equals_dynamic_programming():
    rng = random.Random(4)
    for _ in range(300):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 30)))
        row = list(range(len(pattern) + 1))
        best = len(pattern)
        for c in text:
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
            row = new
            best = min(best, row[-1])
        masks = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in pattern}
        got, _ = contamination.best_distance(masks, len(pattern), text, len(pattern))
        assert min(got, len(pattern)) == best


def test_leaks_within_the_budget(spark, odd):
    item = "which of these invented rivers runs past the town of examples and into the grey sea"
    typo = item.replace("rivers", "rivets").replace("grey", "gray")
    far = item.replace("invented", "real").replace("examples", "proofs")
    docs = spark.createDataFrame([(1, f"Before. {item.upper()}\n after"), (2, f"x {typo} y"), (3, far), (4, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "short")], "item_id bigint, text string")
    assert {tuple(r) for r in contamination.find_leaks(docs, items).collect()} == {(1, 7, 0), (2, 7, 2)}
    assert contamination.find_leaks(odd, items).count() == contamination.find_leaks(docs, items.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark, odd):
    words = {"en": "the house and water with that thing", "de": "das haus und wasser mit dem ding nicht", "es": "la casa y el agua con esta cosa"}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=20)), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = language.learn_languages(docs.where("doc_id % 2 = 0"))
    got = language.predict_languages(docs.where("doc_id % 2 = 1"), known)
    assert got.where("lang = lang_pred AND score BETWEEN 0 AND 1").count() == got.count() > 0
    strange = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(odd, known).collect()}
    assert strange[1] == strange[2] == strange[5] == ("und", 0.0) and strange[3][0] == "en"


def test_character_model_is_a_distribution_and_tells_noise(spark):
    good = [(i, "the small cat sat on the mat and saw the dog ", "en") for i in range(5)]
    docs = spark.createDataFrame([*good, (8, "zq#x9 vk@w7 jj!!", "en"), (9, None, "en"), (10, "a cat and a dog", None)], "doc_id bigint, text string, lang string")
    model = perplexity.train(docs.where("doc_id < 5"))
    shard = perplexity.Shard(model.toPandas(), np.ones(256, bool))
    for context in (b"the ", b"zzzz", b"cat "):
        grams = np.array([int.from_bytes(context, "little") | last << 32 for last in range(256)])
        assert np.exp(shard.log_probability(grams)).sum() == pytest.approx(1)
    rows = {r.doc_id: r for r in perplexity.judge_quality(docs, docs.where("doc_id < 5").select("doc_id")).collect()}
    assert all(rows[i].keep for i in range(5)) and not rows[8].keep
    assert rows[9].perplexity is None and rows[8].perplexity > 10 * rows[0].perplexity


def test_pipeline_decodes_the_tokens_of_every_document(odd):
    rows = corpus_pipeline.encode_tokens(odd.sparkSession, odd, "").collect()
    assert sorted((r.doc_id, r.decoded_sha256) for r in rows) == sorted((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _, _ in ODD)


def test_unquoted_values_behind_names_are_covered_whole():
    allow = re.compile("|".join(f"(?:{x})" for x in secret_scan.ALLOWED), re.S)
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Made-up keys: upper-case hex, short lower-case hex, letters and digits, and base64.
    for alphabet, size in (("0123456789ABCDEF", 40), ("0123456789abcdef", 30), (letters + letters.upper() + "0123456789", 40),
                           (letters + letters.upper() + "0123456789+/", 44)):
        alone = 0
        for _ in range(500):
            key = "".join(rng.choices(alphabet, k=size))
            if secret_scan.find_secrets(f'"{key}"', allow):  # a few random keys repeat too many characters to stand out
                alone += 1
                spans = secret_scan.find_secrets(f"export PRIVATE_KEY={key} # made up", allow)
                assert any(a <= 19 and b >= 19 + size for _, a, b in spans), key
        assert alone > 480, alphabet


def test_languages_without_labels_and_beyond_one_mask_word(spark, odd):
    nothing = language.learn_languages(odd.withColumn("lang", odd["lang"].substr(9, 1)).where("lang != ''"))
    rows = language.predict_languages(odd, nothing).collect()
    assert len(rows) == len(ODD) and {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    rng = random.Random(9)
    words = {f"l{i:03}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(20)] for i in range(130)}
    docs = spark.createDataFrame([(i, " ".join(rng.choices(own, k=40)), lang, "x") for lang, own in words.items() for i in range(3)], SCHEMA)
    found = language.predict_languages(docs, language.learn_languages(docs))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert found.where("lang_pred = lang").count() == 390


def test_short_benchmark_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "What is  two plus two?"), (2, "red fox"), (3, " "), (4, None)], "item_id bigint, text string")
    texts = ["so: what is two\nplus two? yes", "what is two plus twoo?", "RED FOX", "a red foxes", "tired fox red fox.", "the red fox ran"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.item_id, r.edits) for r in contamination.find_leaks(docs, benchmark).collect()} == {(0, 1, 0), (2, 2, 0), (5, 2, 0)}
    assert contamination.find_leaks(docs.limit(0), benchmark).count() == 0
