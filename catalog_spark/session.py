"""Session helpers: a tuned SparkSession and the shared folder for written intermediates."""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession


def build_session(app: str = "catalog_spark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with AQE on and the settings the catalogue jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Captured pages can be large; keep Arrow batches for the HTML readers small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables a job writes and reads back.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can reach. Only a
    local session without that setting gets a fresh private folder, which is then also
    registered as its checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="catalog-spark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder; Spark's writers create it wherever that is."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None for a path in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.exists(target):
        return None
    return "folder" if store.getFileStatus(target).isDirectory() else "file"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, in any store that Spark reads; none if it is absent."""
    if path_kind(spark, path) != "folder":
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return [status.getPath().getName() for status in store.listStatus(target)]


def lasting_dir(spark: SparkSession, folder: str, name: str) -> str:
    """A path under the shared folder that stays the same for a catalogue folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{zlib.crc32(folder.rstrip('/').encode()):08x}"


def materialize(df):
    """Write a small intermediate table to the shared checkpoint folder and continue from it.

    Used at stage boundaries whose result feeds several later branches: the branches then
    read the stored rows instead of recomputing the parse and shuffles behind them, and a
    lost executor cannot force that work to be redone.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
