"""Prepare a corpus for training: language, near duplicates, benchmark leaks, secrets, tokens.

``STAGES`` lists the steps. Each takes the Spark session, the documents its
predecessor kept and the folder of the input tables, and returns a DataFrame; all
but the last return the columns of ``documents``. ``run`` applies them in order and
writes each result as Parquet to the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, contamination, language, secret_scan, similar
from salesmart.llm.storage import small_or_shuffled, stored

#: Texts whose best language holds a smaller share of their n-grams are in none of the learned languages.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the languages of the corpus; texts without letters go."""
    known = language.learn_languages(docs)
    return (language.predict_languages(docs, known)
            .where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    extra = stored(similar.similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(small_or_shuffled(extra), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no near copy of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = stored(contamination.find_leaks(docs, benchmark).select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(small_or_shuffled(leaks), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers, and the digest of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, vocabulary).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents in ``folder`` that every stage keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
