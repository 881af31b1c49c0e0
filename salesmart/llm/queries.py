"""Runnable corpus queries: each applies one operator to a whole table of a folder.

Every function takes the Spark session and the folder that holds the tables
(``documents.parquet``, ``benchmark.parquet``, ...). The tokenizer vocabularies
are read from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    alignment, bpe, contamination, language, neighbours, packed_ids, packing, passages, perplexity, secret_scan, similar, warc)
from salesmart.session import work_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(_table(spark, folder, "documents"), vocabulary, digests_only=True)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, equal payloads as revisits, and list the records read back."""
    path = work_root(spark, "archives")
    warc.write_archives(warc.archive_records(_table(spark, folder, "pages"), date="2024-01-01T00:00:00Z"), path)
    records = warc.read_archives(
        spark, path, "record_type string, record_id string, payload_digest string, payload_bytes bigint, refers_to string")
    return records.select(
        warc.page_id_of(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        warc.page_id_of(F.col("refers_to")).alias("refers_to"))


def pack_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to packed files and digest what is read back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_root(spark, "token-ids")
    packed_ids.write_token_ids(_table(spark, folder, "documents"), vocabulary, path, end_id=1)
    return packed_ids.read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = language.fold(F.col("doc_id")) == 1
    known = language.learn_languages(docs.where(~held_out))
    return language.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), known).drop("text")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a near copy of a benchmark item."""
    return contamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    return similar.similar_documents(_table(spark, folder, "documents"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether to keep it."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return perplexity.judge_quality(_table(spark, folder, "documents"), good)


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of 1024, with a digest of each piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.score_links(alignment.align_texts(_table(spark, folder, "documents"), *vocabularies, digests_only=True))
