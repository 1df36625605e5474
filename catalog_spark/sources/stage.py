"""Per-run stage tables: what one crawl stage hands to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_spark.session import materialize, path_kind

STAGE_DDL = "seq bigint, value string, stage string, run_id string"


def stage_rows(decoded: DataFrame) -> DataFrame:
    """Decoded queue entries as stage rows ``(stage, run_id, seq, value)``.

    The stage is the queue name before ``:``; entries without a decoded value are left out.
    """
    return decoded.where(F.col("decoded").isNotNull()).select(
        F.substring_index("queue", ":", 1).alias("stage"),
        "run_id", "seq", F.col("decoded").alias("value"),
    )


def write_stage(df: DataFrame, path: str) -> None:
    """Store stage rows partitioned by stage and run.

    Dynamic partition overwrite replaces only the (stage, run) partitions present in
    ``df``; other runs stay readable. No repartition by run: one run may hold a large
    share of the rows, and each task writes its own files per partition.
    """
    (
        df.select("seq", "value", "stage", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stage", "run_id")
        .parquet(path)
    )


def extend_stage(df: DataFrame, path: str) -> None:
    """Add the rows whose (stage, run, value) the stored runs lack, each value once.

    What is there stays, other runs included, so a retry adds nothing twice.
    """
    spark = df.sparkSession
    keys = ["stage", "run_id", "value"]
    new = df.groupBy(*keys).agg(F.min("seq").alias("seq"))
    if path_kind(spark, path):
        new = new.join(read_stage(spark, path), keys, "left_anti")
    materialize(new).select("seq", "value", "stage", "run_id").write.mode("append").partitionBy("stage", "run_id").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGE_DDL).parquet(path).select("stage", "run_id", "seq", "value")
