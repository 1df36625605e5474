"""Mixing sources to target weights by repeating or thinning out their documents.

The words of each source are added up, the sources' targets give a repetition rate for each,
and a document is emitted floor(rate) times, plus once more with the remaining fraction as
probability. That draw comes from a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights of the sources in the order of their names; they repeat.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: No source is taken more often than this.
MOST = 2.0


def word_count(text: Column) -> Column:
    """Number of runs of bytes other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Add ``target`` to a table of (source, source_size) with one row per source.

    Sources share the words of the mix by weight. One whose share would exceed ``most`` times
    its size gets just that, and the others share the excess by weight. All end at the same
    level of words per weight or below it: the level is the highest of those found when the
    sources that fill up first are capped one after another.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full", "place")
    whole = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    table = F.array(*map(F.lit, map(float, weights)))
    ranked = sizes.withColumn("place", F.row_number().over(names) - 1).withColumn(
        "weight", F.get(table, F.col("place") % len(weights)))
    ranked = ranked.withColumn("cap", most * F.col("source_size")).withColumn("full", F.col("cap") / F.col("weight"))
    capped = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(whole) - F.coalesce(capped, F.lit(0.0))) / open_weight
    return ranked.withColumn("level", level).withColumn("level", F.max("level").over(whole)).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def plan_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
                seed: int = 7) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes the row) to ``docs``.

    ``docs`` has doc_id, text and source. Null is a source of its own, last in order. A text
    without words has size 0; a source without any words is kept as it is. Columns that already
    have one of the added names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    drawing, of = (name + "_" * max(map(len, docs.columns)) for name in ("draw", "of"))  # longer than any name there
    drawn = docs.withColumn(drawing, draw)  # before the join, which then needs no text of its own
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", of)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    copies = F.floor(rate) + (F.col(drawing) < rate - F.floor(rate)).cast("long")
    return drawn.join(targets, F.col("source").eqNullSafe(F.col(of))).withColumn("copies", copies).drop(of, drawing)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as planned, with its own columns."""
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("whole"))  # columns may share names with the plan's
    planned = plan_copies(whole, **options).where("copies > 0")
    return planned.select("whole", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("whole.*")


def document_mix(spark, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return plan_copies(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
