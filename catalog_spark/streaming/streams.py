"""Incremental catalogue jobs on Structured Streaming.

Each job reads a table folder (or a landing folder where new Parquet files arrive) as a
stream, applies the same column operators as the batch jobs, and writes to a sink with a
checkpoint. ``trigger(availableNow=True)`` processes what has arrived, in batches of at
most ``max_files`` files, and stops once the input has run dry; rerunning with the same
checkpoint picks up only new files. Append sinks are Spark's file sink, whose commit log
makes a replayed batch add nothing twice. Seen-sets are streaming ``dropDuplicates`` state
in the checkpoint and never expire, so a key passes once across batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_spark.functions.columns import decode_entry
from catalog_spark.operators import frontier as FR
from catalog_spark.operators import layout as L
from catalog_spark.operators import summary as S
from catalog_spark.operators.listings import listed_urls
from catalog_spark.schemas import PRODUCT_COLUMNS, PRODUCT_DDL
from catalog_spark.session import path_kind
from catalog_spark.sources import feeds as FD
from catalog_spark.sources.queue import PRODUCT_QUEUES

#: Files of a micro-batch; one at a time would spend a large table's load on scheduling.
MAX_FILES = 1000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep large seen-sets in RocksDB on local disk instead of executor memory, unless
    the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB)
        except Exception:
            pass


def read_stream(spark: SparkSession, path: str, max_files: int = MAX_FILES) -> DataFrame:
    """A Parquet table or landing folder as a stream, with the schema of what is there.

    A path to a single table file streams that file out of its folder, through a glob
    filter on its name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if path_kind(spark, path) == "file":
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_append(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append a stream to Parquet files at ``out`` until the input has run dry."""
    q = (
        stream.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def run_complete(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Maintain a streaming aggregate as a Parquet table at ``out``.

    Each batch rewrites the whole current result, so replaying a batch after a failure
    writes the same table again.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        stream.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def product_rows_stream(captures: DataFrame) -> DataFrame:
    """19-field rows from product-stage captures of both marketplaces, as they arrive.

    Parsing is stateless; copies of a capture are dropped on the small output keys.
    """
    pn = L.layout_product_rows(L.layout_documents(captures), ("page_key", "pos")).select(
        "page_key", "pos", "child_pos", *PRODUCT_COLUMNS)
    bl = S.summary_product_rows(captures, ("page_key",)).select(
        "page_key", F.lit(1).alias("pos"), F.lit(1).alias("child_pos"), *PRODUCT_COLUMNS)
    return pn.unionByName(bl).dropDuplicates(["page_key", "pos", "child_pos"])


def dedupe_urls_stream(entries: DataFrame) -> DataFrame:
    """Each exact product URL of the product queues once, across all runs."""
    decoded = entries.where(F.col("queue").isin(list(PRODUCT_QUEUES))).select(
        "queue", decode_entry("value", ("url",)).alias("url"))
    return decoded.where(F.col("url").isNotNull()).dropDuplicates(["queue", "url"])


def capture_outcomes_stream(captures: DataFrame) -> DataFrame:
    """Counts of distinct captures per (run_id, marketplace, stage, outcome)."""
    return (
        captures.select("page_key", "run_id", "marketplace", "stage", "status")
        .dropDuplicates(["page_key"])
        .groupBy("run_id", "marketplace", "stage", FR.outcome().alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def listing_urls_stream(captures: DataFrame) -> DataFrame:
    """Each run's distinct listed product URLs, from status-200 listing captures."""
    pages = captures.where((F.col("stage") == "discovery") & (F.col("status") == 200)).select(
        "run_id", "marketplace", "body")
    return listed_urls(pages, ("run_id", "marketplace")).select("run_id", "marketplace", "url").dropDuplicates(
        ["run_id", "marketplace", "url"])


def feed_load_stream(lines: DataFrame) -> DataFrame:
    """Typed product rows of feed lines as new feed files land."""
    return FD.parse_feed_lines(lines)


def feed_rejects_stream(lines: DataFrame) -> DataFrame:
    return FD.feed_rejects(lines)


def stream_to_table(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                    complete: bool = False) -> DataFrame:
    """Run ``stream`` until dry into ``out`` and return the stored table."""
    if complete:
        run_complete(stream, out, checkpoint)
    else:
        run_append(stream, out, checkpoint)
    return spark.read.parquet(out)


def stream_products(spark: SparkSession, src: str, dst: str, checkpoint: str, max_files: int = MAX_FILES) -> DataFrame:
    """Consume captures landing in ``src`` in batches of ``max_files`` files, append their
    19-field product rows to ``dst``, stop once the input has run dry, and return the
    stored rows. Rerunning with the same checkpoint adds only rows of new files."""
    use_disk_state(spark)
    stream = product_rows_stream(read_stream(spark, src, max_files))
    return stream_to_table(spark, stream, dst, checkpoint)


def stream_dedupe_urls(stream: DataFrame) -> DataFrame:
    """Queue entries as a stream, each exact product URL passed once per queue."""
    return dedupe_urls_stream(stream)


def feed_load_with_quarantine(spark: SparkSession, src: str, products_out: str, rejects_out: str,
                              checkpoint: str, max_files: int = MAX_FILES) -> DataFrame:
    """Load feed lines landing in ``src`` into typed rows at ``products_out`` and
    unreadable lines into ``rejects_out``, until the input has run dry.

    Each micro-batch writes both tables into a folder named after its batch id, replacing
    that folder, so a batch replayed after a failure rewrites the same files and a restart
    adds no line twice. Returns the stored product rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            FD.parse_feed_lines(batch).write.mode("overwrite").parquet(f"{products_out}/batch={batch_id}")
            FD.feed_rejects(batch).write.mode("overwrite").parquet(f"{rejects_out}/batch={batch_id}")
        finally:
            batch.unpersist()

    q = (
        read_stream(spark, src, max_files).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return read_batches(spark, products_out)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by :func:`feed_load_with_quarantine`, without the batch folder column.

    Before the first batch there are no rows, in the columns of loaded products.
    """
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], f"path string, line_no bigint, {PRODUCT_DDL}")
    return spark.read.parquet(path).drop("batch")
