"""Standard runs of the corpus jobs over the tables of one folder, with their production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm import bpe, captures, hamming, importance, mixing, near_duplicates, ordering, packing, quality, search, shards, surrogates, vectors
from campaign_lens.session import new_work_dir

#: The session setting that holds the secret key of the surrogates; Spark hides values of such names in its logs.
KEY_SETTING = "spark.campaign_lens.surrogates.secret"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def ranks_file() -> str:
    """The vocabulary: byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def word_vocabulary_file() -> str:
    """The vocabulary with word ends: word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key(spark: SparkSession) -> str:
    """The session's secret key.  Where none is set, the session gets a random one, and no other run can repeat its surrogates."""
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token piece of every document lies in the training sequences."""
    return packing.pack_documents(_table(spark, root, "documents"), ranks_file())


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest codes of every hundredth vector among all vectors."""
    return hamming.nearest_vectors(_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document's classes, its calibrated probability and whether it is taken."""
    return mixing.mixture(mixing.with_topics(_table(spark, root, "documents"), ranks_file()))


def near_equal_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all vectors."""
    return vectors.near_equal_vectors(_table(spark, root, "embeddings"))


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Store all documents in training order and report every record as read back, without its ids."""
    path = f"{new_work_dir(spark, 'training-order')}/shards"
    ordering.write_in_training_order(_table(spark, root, "documents"), path, ranks_file())
    return ordering.stored_sequences(spark, path).drop("ids")


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return surrogates.with_surrogates(_table(spark, root, "documents"), surrogate_key(spark))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt over 24 contiguous shards of near-equal size."""
    sizes = shards.document_sizes(_table(spark, root, "documents"))
    dealt = shards.byte_balanced_shards(sizes, 24)
    none = F.lit(None).cast("int")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none.alias("grown_shard"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages as web archives and report each as read back from them."""
    return captures.archive_round_trip(_table(spark, root, "pages"), f"{new_work_dir(spark, 'archives')}/warc")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), words=3, percent=85)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn by it."""
    scored = importance.importance_scores(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return importance.drawn_documents(scored).select("doc_id", "n_features", "weight", "score", "rank")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The number and digest of every document's ids, and the digest of the text they decode to."""
    path = word_vocabulary_file()
    coded = bpe.decoded_texts(bpe.encoded_texts(_table(spark, root, "documents"), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark text best."""
    return search.ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
