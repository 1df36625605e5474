"""Hand-offs between crawl stages: each stage's output as the next stage's input rows.

A stage table holds ``(stage, run_id, seq, value)``, partitioned by stage and run, as
:mod:`catalog_spark.sources.stage` writes it. Rewriting a run replaces only that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_spark.profiles import BELANJAKU, PASARNUSA
from catalog_spark.sources import stage as ST


def stage_input(df: DataFrame, stage: str, value: str, run_id: str | None = None,
                seq: str | None = None) -> DataFrame:
    """Rows ``(stage, run_id, seq, value)`` from ``df``.

    ``run_id`` names a constant run when ``df`` has no ``run_id`` column; without a
    ``seq`` column, ``monotonically_increasing_id`` orders the rows (unique, not dense).
    """
    run = F.lit(run_id) if run_id is not None else F.col("run_id")
    order = F.col(seq) if seq else F.monotonically_increasing_id()
    return df.select(F.lit(stage).alias("stage"), run.alias("run_id"), order.cast("bigint").alias("seq"),
                     F.col(value).alias("value")).where(F.col("value").isNotNull())


def leaves_to_discovery(leaves: DataFrame, run_id: str) -> DataFrame:
    """Leaf slugs of a run's category pages as pasarnusa discovery input, in page and
    emission order."""
    ordered = leaves.withColumn("_o", F.row_number().over(Window.orderBy("page_key", "ord")))  # few pages
    return stage_input(ordered, f"{PASARNUSA.marketplace}_discovery", "category_slug", run_id, "_o")


def links_to_discovery(links: DataFrame, run_id: str) -> DataFrame:
    """Category links (or cleaned seeds) as belanjaku discovery input."""
    if "pos" in links.columns and "page_key" in links.columns:
        links = links.withColumn("_o", F.row_number().over(Window.orderBy("page_key", "pos")))  # few pages
        return stage_input(links, f"{BELANJAKU.marketplace}_discovery", "url", run_id, "_o")
    return stage_input(links, f"{BELANJAKU.marketplace}_discovery", "url", run_id)


def urls_to_products(urls: DataFrame, marketplace: str) -> DataFrame:
    """A discovery walk's ``(run_id, url, seq)`` as the products stage input."""
    return stage_input(urls, f"{marketplace}_products", "url", seq="seq")


def hand_off(rows: DataFrame, stage_root: str) -> None:
    """Store stage rows; a rewrite of a run replaces only that run's partitions."""
    ST.write_stage(rows, stage_root)
