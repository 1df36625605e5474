"""Dense positions within large groups without gathering a group into one task.

``row_number`` over ``partitionBy(group)`` sorts each whole group in one task, which stalls
when one group holds a large share of the rows. Here rows are range-partitioned on
``(group, order)`` so every task holds a balanced slice, each row gets its position within
its slice from ``monotonically_increasing_id``, and a small table of per-slice counts turns
those into positions within the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOW_BITS = (1 << 33) - 1


def index_within(df: DataFrame, group: str, order: str, alias: str = "idx",
                 partitions: int | None = None) -> DataFrame:
    """Add ``alias``: the 0-based position of each row within ``group`` by ``order``.

    ``order`` must be unique within a group. The per-slice table has at most one row per
    (slice, group), so it stays small whatever the data size. The sliced rows are stored
    once in the shared checkpoint folder, so the counts and the rows see the same ids even
    if a task is rerun.
    """
    from catalog_spark.session import materialize

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    sliced = (
        df.repartitionByRange(n, group, order)
        .sortWithinPartitions(group, order)
        .withColumn("_mid", mid)
        .withColumn("_slice", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    sliced = materialize(sliced)
    per_slice = sliced.groupBy(group, "_slice").agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        sliced.join(offsets.select(group, "_slice", "_first", "_offset"), [group, "_slice"])
        .withColumn(alias, F.col("_offset") + F.col("_local") - F.col("_first"))
        .drop("_mid", "_slice", "_local", "_first", "_offset")
    )
