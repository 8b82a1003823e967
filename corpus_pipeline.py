"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, documents, folder of the tables) and returns a DataFrame that is
written and read again before the next: low quality goes, one document of each group of near
duplicates stays, personal data is replaced, sources are mixed, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.common import staged
from campaign_lens.llm.mixing import mixed_sources
from campaign_lens.llm.near_duplicates import without_near_duplicates
from campaign_lens.llm.packing import pack_documents
from campaign_lens.llm.quality import without_low_quality
from campaign_lens.llm.queries import ranks_file, surrogate_key
from campaign_lens.llm.surrogates import with_surrogates


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    safe = with_surrogates(docs, surrogate_key(spark))
    return safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_sources(docs, ranks_file())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, ranks_file(), keep_ids=True)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
