"""Import of product feed files as they lie on disk.

A folder of JSON-lines files is read as a stream whose checkpoint remembers the files, so an
import takes in only those that arrived since the last one. Each batch of files has its own
partition in the product table, the rejects and the log, and writing it again replaces just that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_spark.session import materialize, path_kind
from catalog_spark.sources.feeds import loaded_lines, reject_reason

LOG_DDL = "path string, n_lines bigint, n_loaded bigint, n_rejected bigint, n_options bigint, n_priced bigint, price_total bigint"


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Turn ``(path, block, line)`` rows, as Spark reads them from files, into ``(path, line_no, line)``.

    A large file is read in blocks by several tasks. Lines are counted within their block, and a table with a
    row for each block tells how many lines stand before it.
    """
    lines = lines.withColumn("place", F.monotonically_increasing_id())
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(blocks.select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("start")))
    return lines.join(starts, ["path", "block"]).select("path", (F.col("place") + F.col("start")).alias("line_no"), "line")


def import_feed_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Import the files below ``root`` that ``out`` doesn't have yet, and return the log of all.

    ``out`` gets ``products`` (the typed rows with path and line_no), ``rejects`` (path, line_no, reason) and
    ``log``: for each file its lines, loaded and rejected ones, elements of loaded options lists, and priced rows with
    the sum of their prices. Paths are relative to ``root``.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(loaded_lines(numbered_lines(batch)))
        at = f"batch={batch_id}"
        rows.where("loaded").drop("loaded", "line").write.mode("overwrite").parquet(f"{out}/products/{at}")
        rows.where("not loaded").select("path", "line_no", reject_reason("line").alias("reason")).write.mode("overwrite").parquet(f"{out}/rejects/{at}")
        rows.groupBy("path").agg(
            F.count(F.lit(1)).alias("n_lines"), F.count_if("loaded").alias("n_loaded"), F.count_if(~F.col("loaded")).alias("n_rejected"),
            F.coalesce(F.sum(F.when(F.col("options").isNotNull(), F.size("options"))), F.lit(0)).alias("n_options"),
            F.count("price").alias("n_priced"), F.coalesce(F.sum("price"), F.lit(0)).alias("price_total")).write.mode("overwrite").parquet(f"{out}/log/{at}")

    file = F.col("_metadata.file_path")
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    relative = F.call_function("url_decode", F.replace(F.substring_index(file, f"/{base}/", -1), F.lit("+"), F.lit("%2B")))
    lines = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root).select(
        relative.alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    lines.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    if not path_kind(spark, f"{out}/log"):  # no file has ever come
        return spark.createDataFrame([], LOG_DDL)
    return spark.read.schema(LOG_DDL).parquet(f"{out}/log").drop("batch")
