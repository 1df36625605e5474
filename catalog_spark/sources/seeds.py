"""Category seed lists: clean lines and derive the listing search's category code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_spark.functions.columns import empty_to_null, last_segment, strip_ws


def read_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-column CSV URL list with a header line as ``(url)``."""
    return (
        spark.read.schema("url string").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_category_seeds(seeds: DataFrame) -> DataFrame:
    """``(url, category)`` per non-empty stripped seed; category is the last path piece."""
    url = empty_to_null(strip_ws("url"))
    return (
        seeds.select(url.alias("url"))
        .where(F.col("url").isNotNull())
        .select("url", last_segment("url").alias("category"))
    )


def seeds_as_queue_entries(seeds: DataFrame, run_id: str, queue: str,
                           first_seq: int = 0) -> DataFrame:
    """Turn cleaned seeds into discovery queue entries ``(run_id, queue, seq, value)``.

    ``seq`` comes from ``monotonically_increasing_id``, which is unique without a global
    sort; it orders entries but is not dense.
    """
    return seeds.select(
        F.lit(run_id).alias("run_id"),
        F.lit(queue).alias("queue"),
        (F.monotonically_increasing_id() + F.lit(first_seq)).alias("seq"),
        F.col("url").alias("value"),
    )


# DuckDB statement of load_category_seeds over the tables registered as views.
LOAD_CATEGORY_SEEDS_SQL = r"""
WITH s AS (SELECT regexp_replace(url, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS url FROM category_seeds)
SELECT url, regexp_extract(url, '([^/]*)$', 1) AS category FROM s WHERE url <> ''
"""
