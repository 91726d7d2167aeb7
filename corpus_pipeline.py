"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes the documents that the stage before it kept and returns the
documents that it keeps, with the same columns; the last one returns token ids.
``run`` applies them in order and stores every result below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, credentials, language, near_copies, postings
from tidemark.llm.common import pick
from tidemark.llm.queries import is_contaminated, tokenizer_file
from tidemark.session import shared_folder
from tidemark.sources.bars import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_CONFIDENCE = 0.35  # texts in two languages reach it, texts in none do not


def _with_key(docs: DataFrame) -> DataFrame:
    """The documents with a ``key`` of id and text, as ids may repeat."""
    return pick(docs, *COLUMNS).withColumn("key", F.struct("doc_id", F.md5("text").alias("digest")))


def _as_documents(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("key").alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts that are null or without letters go."""
    rows = pick(docs, *COLUMNS)
    found = language.predicted(F.col("text"), rows, language.fit(rows))
    return (rows.withColumn("found", found)
            .filter((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") > LEAST_CONFIDENCE))
            .select(*COLUMNS))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or nearly equal ones: that with the least id."""
    rows = _with_key(docs)
    kept = near_copies.find_copies(_as_documents(rows)).filter(~F.col("is_copy")).select(
        F.col("doc_id").alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    rows = _with_key(docs)
    found = postings.benchmark_overlap(_as_documents(rows), read_table(spark, sf_dir, "benchmark"))
    gone = found.filter(is_contaminated()).select(F.col("doc_id").alias("key"))
    return rows.join(gone, "key", "left_anti").select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret in their texts."""
    rows = _with_key(docs)
    runs = credentials.secret_runs(credentials.find_secrets(_as_documents(rows))).withColumnRenamed("doc_id", "key")
    return (rows.join(runs, "key", "left")
            .withColumn("text", credentials.mask_secrets(F.col("text"), F.col("runs")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, packed four bytes each."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("decontamination", uncontaminated),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
