"""A trie of shared conversation beginnings, with totals of every subtree.

A node is a distinct sequence of first turns. Its id is the xor of one hash for each turn and
place, so the ids along a conversation are running xors. Totals climb in bands of ``BAND``
depths: a node adds to its ancestors inside its band only, and the finished total of each
band's top then counts as one value for the band above. The tops form a trie themselves that is
``BAND`` times less deep, so the same step adds them up, and few rounds suffice at any depth.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_spark.functions.ordering import index_within
from catalog_spark.session import materialize

#: Depths in one band.
BAND = 16
#: Characters of member lists that one row holds.
PACKED = 1 << 20


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's nodes from the root down: conv_id, depth, band, a, b (the node), up_a, up_b (its parent), bytes.

    ``turns`` has conv_id, turn, role and text. Turns without a number come first; turns with the
    same number are ordered by role, then by a hash of the text; repeated rows are kept. Null roles and
    texts are empty. ``conversations`` may name more conversations, which have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"),
        F.xxhash64(F.lit(1), text).alias("x"), F.xxhash64(F.lit(2), text).alias("y")).alias("said"),
        F.octet_length(text).cast("long").alias("bytes"))
    placed = index_within(said, "conv_id", "said", "place").withColumn("depth", (F.col("place") + 1).cast("long"))
    terms = placed.select("conv_id", "depth", "bytes", *(
        F.xxhash64(F.lit(seed), "depth", "said.role", "said.x", "said.y").alias(name) for seed, name in ((3, "own_a"), (4, "own_b"))))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    terms = terms.unionByName(ids.distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("bytes"), zero.alias("own_a"), zero.alias("own_b")))
    terms = terms.withColumn("band", F.floor(F.col("depth") / BAND))

    inside = Window.partitionBy("conv_id", "band").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = terms.groupBy("conv_id", "band").agg(F.expr("bit_xor(own_a)").alias("a"), F.expr("bit_xor(own_b)").alias("b")).select(
        "conv_id", "band", *(F.coalesce(F.expr(f"bit_xor({c})").over(before), zero).alias(f"start_{c}") for c in "ab"))
    paths = terms.select("*", *(F.expr(f"bit_xor(own_{c})").over(inside).alias(f"run_{c}") for c in "ab")).join(bands, ["conv_id", "band"])
    node = {c: F.col(f"run_{c}").bitwiseXOR(F.col(f"start_{c}")) for c in "ab"}
    return paths.select("conv_id", "depth", "band", "bytes", *(node[c].alias(c) for c in "ab"),
                        *(node[c].bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "ab"))


def subtree_totals(paths: DataFrame, own: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over each node's subtree; returns a, b, conv_id, depth and the sums.

    ``paths`` has the nodes (a, b) of each conversation by conv_id and depth. ``own`` has one row
    per node: a, b, depth, conv_id (a member whose path holds the node) and its own values.
    """
    band = F.floor(F.col("depth") / BAND)
    bands = paths.groupBy("conv_id", band.alias("band")).agg(F.collect_list(F.struct("depth", "a", "b")).alias("path"))

    def climbed(rows: DataFrame, at) -> DataFrame:
        """Hand the values of ``rows`` to their nodes and ancestors in the band ``at``."""
        up = rows.withColumn("band", at).withColumnRenamed("depth", "from").drop("a", "b").join(bands, ["conv_id", "band"]).select(
            "from", *values, F.explode("path").alias("node")).where("node.depth <= from")
        return up.groupBy("node.a", "node.b").agg(*(F.sum(v).alias(v) for v in values))

    within = climbed(own, band)
    if (paths.agg(F.max("depth")).first()[0] or 0) < BAND:
        return own.drop(*values).join(within, ["a", "b"])
    within = materialize(own.drop(*values).join(within, ["a", "b"]))
    raised = F.floor(F.col("depth") / BAND)
    tops = subtree_totals(paths.where(F.col("depth") % BAND == 0).withColumn("depth", raised),
                          within.where(F.col("depth") % BAND == 0).withColumn("depth", raised), values)
    handed = climbed(tops.where("depth > 0").withColumn("depth", F.col("depth") * BAND), F.floor(F.col("depth") / BAND) - 1)
    handed = handed.select("a", "b", *(F.col(v).alias(f"more_{v}") for v in values))
    return within.join(handed, ["a", "b"], "left").select(
        "a", "b", "conv_id", "depth", *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values))


def ended_members(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: a, b and ends_sha256 over their ids in ascending order, joined by commas.

    Ids are packed where they lie in order, so a node where very many end has few rows, which are
    hashed one after another.
    """
    def pack(batches):
        node, first, ids, size = None, 0, [], 0

        def row():
            return pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "first": first, "ids": ",".join(ids)}], schema)
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
        done = []
        for batch in batches:
            for a, b, conv in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if node != (a, b) or size >= PACKED:
                    if node:
                        done.append(row())
                    node, first, ids, size = (a, b), conv, [], 0
                ids.append(str(conv))
                size += len(ids[-1]) + 1
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if node:
            yield row()

    def digest(batches):
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if node == (a, b):
                    sha.update(b",")
                else:
                    if node:
                        done.append({"a": node[0], "b": node[1], "ends_sha256": sha.hexdigest()})
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if node:
            yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": sha.hexdigest()}], schema)

    n = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("end.a", "end.b", "conv_id")
    packed = last.repartitionByRange(n, "a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        pack, "a long, b long, first long, ids string")
    return packed.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations; see ``conversation_paths`` for the input.

    conv_id is the smallest member; depth the number of turns; parent_conv_id the parent's conv_id (null at the
    root); n_convs the members; n_children the children; n_leaves the childless nodes in the
    subtree; saved_tokens the UTF-8 bytes of last turns that the subtree's members share with an
    earlier one; ends_sha256 digests the ids of the conversations that end here. Without
    conversations there are no nodes.
    """
    paths = materialize(conversation_paths(turns, conversations))
    nodes = materialize(paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("depth", "bytes", "up_a", "up_b"))))
    below = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(below, ["a", "b"], "left").fillna(0, "n_children"))
    own = nodes.select("a", "b", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    totals = subtree_totals(paths, own, ["n_leaves", "saved_tokens"]).drop("conv_id", "depth")
    parents = nodes.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    whole = nodes.join(totals, ["a", "b"]).join(ended_members(paths), ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
    return whole.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
                        "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
