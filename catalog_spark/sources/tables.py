"""Readers for the captured-traffic tables of a catalogue folder.

A folder holds one Parquet table per name: ``captures``, ``queue_entries``,
``category_pages``, ``category_seeds`` and ``feed_lines``. Reading is lazy; Catalyst pushes
filters and column pruning down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


def queue_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "queue_entries")


def category_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_pages")


def category_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_seeds")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def select_captures(df: DataFrame, marketplace: str | None = None, stage: str | None = None,
                    statuses: tuple[int, ...] | None = None) -> DataFrame:
    """Filter captures by marketplace, stage and status; the filters reach the scan."""
    cond = F.lit(True)
    if marketplace:
        cond = cond & (F.col("marketplace") == marketplace)
    if stage:
        cond = cond & (F.col("stage") == stage)
    if statuses:
        cond = cond & F.col("status").isin(list(statuses))
    return df.where(cond)
