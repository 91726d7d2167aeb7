"""The text jobs over a data folder: each takes ``(spark, root)`` and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_bpe, credentials, jaccard_join, language, near_copies, pivot_index,
                          postings, sharding, token_count, toxicity, url_filter)
from tidemark.llm.common import pick, python_stage
from tidemark.llm.url_filter import Rule
from tidemark.session import checkpoint_root
from tidemark.sources.bars import read_table

URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, by default from the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def nearest_embeddings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """For every twentieth embedding, the ``k`` others with the highest inner product.

    Components count in whole 64ths. Vectors that are null or hold a null or
    non-finite component take no part.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = (pick(read_table(spark, root, "embeddings"), "vec_id", "embedding")
               .select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
               .filter(F.col("vector").isNotNull() & finite)
               .withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64))))
    return (pivot_index.top_products(vectors, "id % 20 = 0", k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All documents dealt to shards by their id."""
    python_stage(spark, 10_000)
    sizes = sharding.document_sizes(pick(read_table(spark, root, "documents"), "doc_id", "text"))
    return sharding.assign_shards(sizes, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return token_count.count_tokens(read_table(spark, root, "documents"),
                                    tokenizer_file("piece_bpe_32k.model"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every crawled page's URL judged by the standing rules."""
    return url_filter.filter_urls(read_table(spark, root, "pages"), URL_RULES)


def document_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of the ids and the bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, root, "documents"), ranks)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), encoded, ranks), 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of equal and nearly equal documents it belongs to."""
    checkpoint_root(spark)
    return near_copies.find_copies(read_table(spark, root, "documents"))


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the component of documents that share most of their phrases."""
    checkpoint_root(spark)
    return jaccard_join.link_documents(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    checkpoint_root(spark)
    return credentials.secret_report(
        credentials.find_secrets(read_table(spark, root, "documents")))


def _remainder(parts: int):
    """A part of 0 to ``parts`` - 1 for each document, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = pick(read_table(spark, root, "documents"), "doc_id", "text", "lang")
    model = language.fit(docs.filter(_remainder(3) != 1))
    return language.identify(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def is_contaminated():
    """Whether a twentieth of a document's words or more stand in benchmark items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = postings.benchmark_overlap(read_table(spark, root, "documents"),
                                       read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents")
    labels = pick(read_table(spark, root, "labels"), "doc_id", "toxic")
    model = toxicity.fit(docs, labels.filter(_remainder(4) != 2))
    return toxicity.score_texts(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
