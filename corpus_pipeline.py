"""From raw documents to sharded training text in five stages.

Texts in no known language go, near duplicates and texts with benchmark items go, sources are
mixed to their target weights, and every row of the mix gets a shard. Each stage reads what
the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_spark.llm import decontamination, language, mixing, ngram_join, sharding
from catalog_spark.session import new_output_dir

#: Least probability of the predicted language. Texts in other languages have no evidence for any.
SURE = 0.6


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in one of the labelled languages, and fill in the language where it is missing."""
    model = language.fit(docs)
    if not model.languages:  # without a single label there is nothing to go by
        return docs
    told = language.identify(docs, model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE))
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return ngram_join.without_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights."""
    return mixing.mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each row."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; stages are stored in the shared folder."""
    folder = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
