"""Rendezvous hashing of records over weighted shards.

Every shard draws a number for a record from the record's key, and the best draw wins. The
draws of other shards do not matter to a shard's own, so one more shard takes records from all
others and moves none between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.functions.ordering import index_within

SHARDS = 24


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 for the first weight) of a record; shards get records in proportion to weight.

    Records with equal keys share a shard; so do all records with a null key.
    """
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0))

    def draw(shard: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(chance) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, key: str = "doc_id",
                  to: str = "shard") -> DataFrame:
    """Add the column ``to`` with each row's shard; a column of that name is replaced.

    Rows stay where they are; nothing is shuffled.
    """
    return docs.withColumn(to, shard_of(F.col(key), weights))


def number_slots(rows: DataFrame, shard: str = "shard", to: str = "slot") -> DataFrame:
    """Add each row's place in its shard, from 0 without gaps, however large a shard is."""
    packed = rows.select(F.struct(*(c for c in rows.columns if c != to)).alias("whole"), F.col(shard).alias("shard"),
                         F.monotonically_increasing_id().alias("place"))
    return index_within(packed, "shard", "place", "slot").select("whole.*", F.col("slot").alias(to))


def document_shards(spark, folder: str) -> DataFrame:
    """Deal all documents to 24 equal shards, and tell where each would go with one more."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    grown = assign_shards(assign_shards(docs), (1.0,) * (SHARDS + 1), to="grown_shard")
    return number_slots(grown).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
                                      "grown_shard")
