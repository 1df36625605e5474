"""Batched lookups while queue entries still stream in.

Entries of a micro-batch join those that wait, and every full request is issued at once. What is
left of each run waits in a table of its own for the next micro-batch, so a restart finds it. Once the
input has been dry for a while, incomplete requests are issued as they are.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_spark.functions.ordering import index_within
from catalog_spark.operators import lookups as LK
from catalog_spark.session import child_names, materialize, path_kind
from catalog_spark.sources import queue as Q
from catalog_spark.streaming.streams import read_stream

WAITING_DDL = "run_id string, seq bigint, shop_domain string, product_key string"
LOOKUPS_DDL = "seq bigint, run_id string, shop_domain string, product_key string, request_id string, n int"
#: Seconds without new entries after which incomplete requests are issued.
DRY_SECONDS = 7


def grouped_lookups(lookups: DataFrame, label: str) -> DataFrame:
    """Add ``request_id``, shared by up to three lookups of a run in ``seq`` order, and ``n``, their number."""
    placed = index_within(lookups, "run_id", "seq").withColumn(
        "request_id", F.concat_ws(":", "run_id", F.lit(label), F.floor(F.col("idx") / LK.BATCH_SIZE).cast("string"))).drop("idx")
    sizes = placed.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return materialize(placed.join(sizes, "request_id"))


def _issue(lookups: DataFrame, out: str, name: str) -> None:
    """Store lookups with their request, and the body of each request."""
    bodies = lookups.groupBy("run_id", "request_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("seq", "shop_domain", "product_key"))).alias("keys")).select(
        "run_id", "request_id", "n", LK.request_body(F.col("keys")).alias("body"))
    bodies.write.mode("overwrite").parquet(f"{out}/requests/part={name}")
    lookups.select("seq", "run_id", "shop_domain", "product_key", "request_id", "n").write.mode("overwrite").parquet(f"{out}/lookups/part={name}")


def _waiting(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Lookups left by a micro-batch; none if they have been issued since."""
    path = f"{out}/waiting/{batch_id}"
    if not path_kind(spark, f"{path}/_SUCCESS") or path_kind(spark, f"{out}/lookups/part={batch_id}-rest/_SUCCESS"):
        return spark.createDataFrame([], WAITING_DDL)
    return spark.read.schema(WAITING_DDL).parquet(path)


def issue_waiting(spark: SparkSession, out: str) -> None:
    """Issue what still waits as incomplete requests; doing it again changes nothing."""
    done = [int(name) for name in child_names(spark, f"{out}/waiting")]
    if done and not path_kind(spark, f"{out}/lookups/part={max(done)}-rest/_SUCCESS"):
        _issue(grouped_lookups(_waiting(spark, out, max(done)), f"{max(done)}-rest"), out, f"{max(done)}-rest")


def stream_lookup_batches(spark: SparkSession, entries_path: str, out: str, dry: float = DRY_SECONDS, max_files: int = 1000) -> DataFrame:
    """Follow the queue entries at ``entries_path`` until no new ones have come for ``dry`` seconds.

    Returns a row per lookup: ``seq, run_id, shop_domain, product_key, request_id, n``. The requests with their
    bodies lie in ``requests`` below ``out``. Calling it again takes up where the last call ended.
    """
    batches = []

    def pack(batch: DataFrame, batch_id: int) -> None:
        new = LK.product_keys(Q.product_requests(batch, Q.PASARNUSA_PRODUCTS)).where(F.col("shop_domain").isNotNull())
        ready = new.select("run_id", "seq", "shop_domain", "product_key").unionByName(_waiting(spark, out, batch_id - 1))
        grouped = grouped_lookups(ready, str(batch_id))
        _issue(grouped.where(F.col("n") == LK.BATCH_SIZE), out, str(batch_id))
        grouped.where(F.col("n") < LK.BATCH_SIZE).select("run_id", "seq", "shop_domain", "product_key").write.mode("overwrite").parquet(f"{out}/waiting/{batch_id}")
        batches.append(batch_id)

    last = time.monotonic()
    while True:
        seen = len(batches)
        read_stream(spark, entries_path, max_files).writeStream.foreachBatch(pack).option(
            "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
        if len(batches) > seen:
            last = time.monotonic()
        elif time.monotonic() - last >= dry:
            break
        else:
            time.sleep(min(1.0, dry))
    issue_waiting(spark, out)
    if not path_kind(spark, f"{out}/lookups"):  # no entry has ever come
        return spark.createDataFrame([], LOOKUPS_DDL)
    return spark.read.schema(LOOKUPS_DDL).parquet(f"{out}/lookups").drop("part")
