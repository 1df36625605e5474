"""The lasting product table: every crawl run's product rows, one partition per run.

Loading a run again replaces its own partition only, and runs may be loaded in any order. A
product counts as its latest readable capture of the run shows it, so a broken or failed
refetch removes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_spark.operators import layout as L
from catalog_spark.operators import summary as S
from catalog_spark.schemas import PRODUCT_COLUMNS, PRODUCT_DDL
from catalog_spark.session import materialize

TABLE_DDL = f"{PRODUCT_DDL}, run_id string"


def run_products(captures: DataFrame) -> DataFrame:
    """``run_id`` and the 19 fields of each run's products, from all its product captures.

    pasarnusa: of the documents of one product URL, the one captured last gives all its rows; documents
    without that URL all count. belanjaku: of the rows of one URL, the one captured last.
    """
    own = F.col("layout.basicInfo.url")
    document = F.coalesce(F.concat(F.lit("url "), own), F.concat_ws(" ", F.lit("at"), "page_key", "pos"))
    keys = ("run_id", "document", "seq", "pos", "page_key")
    rows = materialize(L.layout_product_rows(L.layout_documents(captures).withColumn("document", document), keys))
    latest = rows.groupBy("run_id", "document").agg(F.max(F.struct("seq", "pos", "page_key")).alias("last")).select(
        "run_id", "document", "last.*")
    pasarnusa = rows.join(latest, list(keys), "left_semi").dropDuplicates(["page_key", "pos", "child_pos"])
    summaries = S.summary_product_rows(captures, ("run_id", "seq", "page_key")).where(F.col("url").isNotNull())
    belanjaku = summaries.groupBy("run_id", "url").agg(
        F.max_by(F.struct(*PRODUCT_COLUMNS), F.struct("seq", "page_key")).alias("row")).select("run_id", "row.*")
    return pasarnusa.select("run_id", *PRODUCT_COLUMNS).unionByName(belanjaku)


def store_runs(products: DataFrame, path: str) -> None:
    """Write ``run_id`` and the product fields into the table at ``path``; only the runs at hand are replaced."""
    (products.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_DDL).parquet(path).select("run_id", *PRODUCT_COLUMNS)


def stored_counts(products: DataFrame) -> DataFrame:
    """Rows that the table holds of each run and marketplace: the load's report."""
    return products.groupBy("run_id", "marketplace").agg(F.count(F.lit(1)).alias("n_rows"))
