"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

Equal sets count once. A first exchange tells for every shingle in how many sets it occurs.
Two sets can only be similar if they share one of the rarest shingles of each (as many as
the threshold lets differ, and one more), so sets made mostly of shingles of their own drop
out, and the others fall into small candidate groups. Within a group a T-occurrence search
finds the partners of a set: the short inverted lists of its shingles are merged, the longest
lists are only probed for what the merge leaves (by binary search, or in a table if they name
much of the group), and sets that reach the required overlap are linked. All counts are exact up to collisions of 64-bit hashes.

Jaccard distance is a metric, which saves searches without losing a link: a set close to one
that was searched needs no search of its own if everything in its reach is linked already.
Nor does a set of the main cluster of its group: links within a cluster add nothing, and those that
lead out of it are found from the other end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.llm.components import components
from catalog_spark.llm.words import shingle_sets, text_slices, words_of
from catalog_spark.session import materialize

#: Shingles that one task handles at a time when shingles or candidate groups are gathered.
GATHERED = 1_000_000
#: Shingles that a scanning task holds before it hands them on.
HELD = 250_000
#: A shingle in this share of the sets that a task holds may be a very common one.
COMMON = 0.02
#: An inverted list with over this share of a group's sets is a row of a table, with a byte for each set.
TABLED = 1 / 16


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _scan(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, list, list]]:
    """Yield (row keys, set ids, shingle sets) of runs of documents."""
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            sets = list(shingle_sets(words_of(data, offsets), size))
            yield batch.column("row_key").slice(row, len(sets)), [_set_id(s) for s in sets], sets


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    return values[first], np.diff(np.append(first, len(values)))


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set's id and size; ``common`` lists shingles that many neighbours share."""
    def run(batches):
        for keys, ids, sets in _scan(batches, size):
            shingles, n = _repeated(np.sort(np.concatenate(list(dict(zip(ids, sets)).values()))))
            common = shingles[n >= max(8, COMMON * len(set(ids)))].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                 pa.array([common] + [None] * (len(sets) - 1), pa.list_(pa.int64()))],
                ["row_key", "n_shingles", "set_id", "common"])

    key = docs.schema["row_key"].dataType.simpleString()
    return docs.mapInArrow(run, f"row_key {key}, n_shingles long, set_id long, common array<long>")


_PARCEL = "part int, hot boolean, sets binary, sizes binary, counts binary, shingles binary, spread binary"


def _parcels(part: np.ndarray, hot: bool, sets, sizes, shingles, spread=None) -> Iterator[pa.RecordBatch]:
    """Pack one row per part from arrays with an element per shingle, grouped by set."""
    if not len(part):
        return
    order = np.argsort(part, kind="stable")
    part, sets, sizes, shingles = part[order], sets[order], sizes[order], shingles[order]
    spread = spread[order] if spread is not None else None
    cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))).tolist() + [len(part)]
    rows = []
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        own = sets[lo:hi]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        rows.append((int(part[lo]), hot, own[first].tobytes(), sizes[lo:hi][first].astype(np.uint32).tobytes(),
                     np.diff(np.append(first, hi - lo)).astype(np.uint32).tobytes(),
                     shingles[lo:hi].tobytes(), b"" if spread is None else spread[lo:hi].tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.bool_()] + [pa.binary()] * 5)],
            ["part", "hot", "sets", "sizes", "counts", "shingles", "spread"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The arrays that ``_parcels`` packed, over all rows: set, size, shingle and spread."""
    whole = {c: np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (
        ("sets", np.int64), ("sizes", np.uint32), ("counts", np.uint32), ("shingles", np.uint64), ("spread", np.uint32))}
    return (np.repeat(whole["sets"], whole["counts"]), np.repeat(whole["sizes"], whole["counts"]),
            whole["shingles"], whole["spread"])


def _by_shingle(docs: DataFrame, size: int, parts: int, common: np.ndarray) -> DataFrame:
    """Send each set's shingles to the part that counts them; very common ones are spread out."""
    def run(batches):
        seen, held, n = set(), [], 0

        def packed():
            sets = np.repeat(np.array([i for i, _ in held], np.int64), [len(s) for _, s in held])
            sizes = np.repeat([len(s) for _, s in held], [len(s) for _, s in held])
            shingles = np.concatenate([s for _, s in held])
            hot = np.zeros(len(shingles), bool)
            if len(common):
                hot = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
            for of, part in ((~hot, (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)),
                             (hot, sets.view(np.uint64) % np.uint64(parts))):
                if of.any():
                    yield from _parcels(part[of].astype(np.uint16 if parts < 65536 else np.int32), of is hot,
                                        sets[of], sizes[of], shingles[of])

        for _, ids, sets in _scan(batches, size):
            for i, s in zip(ids, sets):
                if len(s) and i not in seen:
                    seen.add(i)
                    held.append((i, s))
                    n += len(s)
            if len(seen) > 200_000:
                seen.clear()  # copies that come later are told apart after the exchange
            if n >= HELD:
                yield from packed()
                held, n = [], 0
        if held:
            yield from packed()

    return docs.mapInArrow(run, _PARCEL)


def _with_spread(parcels: DataFrame, parts: int) -> DataFrame:
    """Keep the shingles that several sets have, with the number of sets, and send them home."""
    def run(table: pa.Table) -> pa.Table:
        hot = table.column("hot").to_numpy(zero_copy_only=False)
        sets, sizes, shingles, _ = _unpacked(table.filter(pa.array(~hot)))
        order = np.argsort(shingles)
        same = shingles[order][1:] == shingles[order][:-1]
        order = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(order) else order
        order = order[np.lexsort((sets[order], shingles[order]))]
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        new = np.ones(len(sets), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])
        sets, sizes, shingles = sets[new], sizes[new], shingles[new]
        _, n = _repeated(shingles)
        spread = np.repeat(n, n).astype(np.uint32)
        common = _unpacked(table.filter(pa.array(hot)))
        sets, sizes, shingles, spread = (np.concatenate(x) for x in zip(
            (sets, sizes, shingles, spread),
            (*common[:3], np.full(len(common[0]), 0xFFFFFFFF, np.uint32))))
        shared = np.flatnonzero(spread > 1)
        shared = shared[np.argsort(sets[shared], kind="stable")]
        home = (sets[shared].view(np.uint64) >> np.uint64(20)) % np.uint64(parts)
        out = list(_parcels(home.astype(np.int32), False, sets[shared], sizes[shared], shingles[shared], spread[shared]))
        return pa.Table.from_batches(out) if out else table.slice(0, 0)

    return parcels.groupBy("part").applyInArrow(run, _PARCEL)


def _candidates(parcels: DataFrame, threshold: float) -> DataFrame:
    """Sets that may have partners: their shared shingles, the rarest ones to meet at, and how common they are on average."""
    names = ["set_id", "size", "shingles", "meet", "centre"]

    def run(table: pa.Table) -> pa.Table:
        sets, sizes, shingles, spread = _unpacked(table)
        order = np.lexsort((shingles, spread, sets))
        sets, sizes, shingles, spread = sets[order], sizes[order], shingles[order], spread[order]
        new = np.ones(len(sets), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])  # copies from several tasks
        sets, sizes, shingles, spread = sets[new], sizes[new], shingles[new], spread[new]
        first = np.flatnonzero(np.concatenate(([True], sets[1:] != sets[:-1])))
        rows = []
        for lo, hi in zip(first.tolist(), first[1:].tolist() + [len(sets)]):
            n = int(sizes[lo])
            meet = hi - lo - math.ceil(threshold * n - 1e-9) + 1
            if meet > 0:
                rows.append((int(sets[lo]), n, np.sort(shingles[lo:hi]).tobytes(), shingles[lo:lo + meet].view(np.int64),
                             float(spread[lo:hi].sum(dtype=float)) / n))
        return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(
            zip(*rows) if rows else [[]] * 5, [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.float64()])], names)

    return parcels.groupBy("part").applyInArrow(run, "set_id long, size long, shingles binary, meet array<long>, centre double")


class Lists:
    """Inverted lists over the shingles of some sets, and the T-occurrence search in them."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        values, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(self.flat, kind="stable")
        self.owners = owner[order].astype(np.int32)
        self.starts = np.searchsorted(self.flat[order], np.arange(len(values) + 1))
        self.cuts = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
        self.sizes = sizes
        tabled = np.diff(self.starts) > TABLED * len(sets)
        self.rows = np.where(tabled, np.cumsum(tabled) - 1, -1)
        self.table = np.zeros((int(tabled.sum()), len(sets)), np.uint8)
        of = self.rows[self.flat]
        self.table[of[of >= 0], owner[of >= 0]] = 1

    def lists_of(self, q: int) -> np.ndarray:
        return self.flat[self.cuts[q]:self.cuts[q + 1]]

    def search(self, q: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Sets whose similarity with set ``q`` is ``least`` or more, and their similarities."""
        lists = self.lists_of(q)
        rows = self.rows[lists]
        lists, rows = lists[rows < 0], rows[rows >= 0]
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        overlap = max(1, math.ceil(least * self.sizes[q] - 1e-9))
        longest = int(lengths.max(initial=1))
        n_long = min(len(lists), max(0, overlap - 1 - len(rows)), int(overlap / (0.05 * math.log2(longest) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        merged = np.concatenate([self.owners[self.starts[x]:self.starts[x + 1]] for x in short.tolist()] or [lists[:0]])
        needed = overlap - n_long - len(rows)
        if needed <= 0 or len(merged) * 8 > len(self.sizes):
            counts = np.bincount(merged, minlength=len(self.sizes))
            found = np.flatnonzero(counts >= needed)
            counts = counts[found]
        else:
            found, counts = _repeated(np.sort(merged))
            keep = counts >= needed
            found, counts = found[keep], counts[keep]
        for x in long.tolist():
            own = self.owners[self.starts[x]:self.starts[x + 1]]
            counts = counts + (own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found)
        counts = counts + self.table[rows].sum(0, dtype=np.int32)[found]
        alike = counts / (self.sizes[q] + self.sizes[found] - counts)
        keep = alike >= least - 1e-12
        return found[keep], alike[keep]


def linked(sets: list[np.ndarray], sizes: np.ndarray, threshold: float, joined: np.ndarray | None = None) -> np.ndarray:
    """Label sets so that two have the same label if links of ``threshold`` or more join them.

    The sets marked in ``joined`` count as linked with each other.
    """
    n = len(sets)
    label, open_ = np.arange(n), np.ones(n, bool)
    main = -1  # a set of the cluster whose members are not searched
    if joined is not None and joined.any():
        main = int(np.argmax(joined))
        label[joined] = main
    lists = Lists(sets, sizes)
    reach = 1 - threshold
    lengths = np.diff(lists.starts)
    centre = np.array([lengths[lists.lists_of(q)].sum() / sizes[q] for q in range(n)])
    for rank, q in enumerate(np.argsort(-centre, kind="stable").tolist()):
        if not open_[q] or main >= 0 and label[q] == label[main]:
            continue
        main = q if main < 0 else main
        wide = threshold - reach * 0.8 if rank < 16 and centre[q] > 50 else threshold  # may close many at once
        found, alike = lists.search(q, wide)
        near = found[alike >= threshold - 1e-12]
        joined = np.unique(label[near])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
        apart = label[found] != label[q]
        nearest = min((1 - alike[apart]).min(initial=2), 1 - wide)  # nothing closer is outside
        open_[found[(1 - alike) + reach < nearest - 1e-9]] = False
        open_[q] = False
    return label


def _group_links(groups: DataFrame, threshold: float) -> DataFrame:
    """Links that join the similar sets of each group."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        ids, first = np.unique(ids, return_index=True)
        table = table.take(pa.array(first))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        label = linked(sets, table.column("size").to_numpy(), threshold, table.column("joined").to_numpy())
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[label], pa.int64())})

    return groups.groupBy("part_of", "block").applyInArrow(run, "a long, b long")


def _in_blocks(groups: DataFrame, gathered: int) -> DataFrame:
    """Cut groups over the bound into blocks and bring every two together once, but no two of joined sets."""
    def blocks(of: Column) -> Column:
        return F.ceil(F.sum(F.when(of, F.col("size")).otherwise(0)) * 2 / gathered).cast("int")

    total = groups.groupBy("part_of").agg(blocks(~F.col("joined")).alias("apart"), blocks(F.col("joined")).alias("together"),
                                          (F.sum("size") <= gathered).alias("whole"))
    place = F.xxhash64("set_id")
    mine = F.when(F.col("joined"), F.col("apart") + F.pmod(place, "together")).otherwise(F.pmod(place, "apart"))
    parted = (groups.join(total, "part_of").where("not whole and apart > 0").withColumn("mine", mine.cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, if(joined, apart, apart + together) - 1)")))
              .where("other <> mine")
              .withColumn("block", F.least("mine", "other") * (F.col("apart") + F.col("together")) + F.greatest("mine", "other")))
    whole = groups.join(total.where("whole and apart > 0"), "part_of").withColumn("block", F.lit(0))
    return parted.select(*groups.columns, "block").unionByName(whole.select(*groups.columns, "block"))


def _joined_by_hub(groups: DataFrame, threshold: float, gathered: int) -> tuple[DataFrame, DataFrame]:
    """Compare each group with too much apart with its most central set; return links and what stays.

    A set needs no further search if all sets in its reach are linked to the hub. The others near
    the hub are marked as joined, unless the group has joined sets that the hub doesn't reach.
    """
    large = groups.where("not joined").groupBy("part_of").agg(
        F.sum("size").alias("total"),
        F.max_by(F.struct("set_id", "size", "shingles"), F.struct("centre", "set_id")).alias("hub"))
    big = groups.join(large.where(F.col("total") > gathered), "part_of")

    def run(batches):
        for batch in batches:
            rows = []
            for x in batch.select(["part_of", "set_id", "size", "shingles", "hub", "joined"]).to_pylist():
                n = len(np.intersect1d(np.frombuffer(x["shingles"], np.uint64),
                                       np.frombuffer(x["hub"]["shingles"], np.uint64), True))
                rows.append((x["part_of"], x["set_id"], x["hub"]["set_id"], 1 - n / (x["size"] + x["hub"]["size"] - n), x["joined"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()])],
                ["part_of", "a", "b", "apart", "joined"])

    far = materialize(big.mapInArrow(run, "part_of long, a long, b long, apart double, joined boolean"))
    reach = 1 - threshold + 1e-12
    near = F.col("apart") <= reach
    around = far.groupBy("part_of").agg(F.min(F.when(~near, F.col("apart"))).alias("nearest"), F.max("joined").alias("some"),
                                        F.max(F.col("joined") & near).alias("reached"))
    state = far.join(around, "part_of").select(
        F.col("a").alias("set_id"), (F.col("apart") + reach + 1e-9 < F.coalesce("nearest", F.lit(9.0))).alias("closed"),
        (near & (F.col("reached") | ~F.col("some"))).alias("joins"))
    still = groups.join(state, "set_id", "left").where("not coalesce(closed, false)").withColumn(
        "joined", F.expr("joined or coalesce(joins, false)"))
    return far.where(near).select("a", "b"), still.select(groups.columns)


def similar_sets(docs: DataFrame, sets: DataFrame, size: int, threshold: float,
                 gathered: int = GATHERED) -> DataFrame:
    """Links (a, b) that join the ids of similar, unequal shingle sets."""
    spark = docs.sparkSession
    total, common = sets.agg(F.sum("n_shingles"), F.count("common")).first()
    parts = 1 + (total or 0) // gathered
    # In a share of all runs of documents, hence in a share of all sets: bounded by their mean size.
    hot = sets.select(F.explode("common").alias("x")).groupBy("x").count().where(F.col("count") >= max(2, common / 4))
    hot = np.sort(np.array([r.x for r in hot.select("x").collect()], np.int64).view(np.uint64))
    found = materialize(_candidates(_with_spread(_by_shingle(docs, size, parts, hot), parts), threshold))
    met = found.select("set_id", F.explode("meet").alias("shingle"))
    first = met.groupBy("shingle").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = components(met.join(first, "shingle").select(F.col("set_id").alias("a"), "b"))
    groups = found.join(groups.select(F.col("node").alias("set_id"), F.col("component").alias("part_of")), "set_id")
    groups = materialize(groups.withColumn("joined", F.lit(False)))
    links = spark.createDataFrame([], "a long, b long")
    before = math.inf
    for _ in range(8):
        apart = groups.where("not joined").groupBy("part_of").agg(F.sum("size").alias("n")).where(
            F.col("n") > gathered).agg(F.sum("n")).first()[0] or 0
        if apart == 0 or apart > 0.8 * before:  # another hub would settle little
            break
        before = apart
        more, groups = _joined_by_hub(groups, threshold, gathered)
        links, groups = links.unionByName(more), materialize(groups)
    return links.unionByName(_group_links(_in_blocks(groups, gathered), threshold))


def _grouped(docs: DataFrame, size: int, threshold: float, gathered: int) -> DataFrame:
    """Per document (row_key, text) its row_key, n_shingles and the set_id that stands for its group."""
    sets = materialize(document_sets(docs, size))
    joined = components(similar_sets(docs, sets, size, threshold, gathered))
    return sets.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "row_key", "n_shingles", F.coalesce("component", "set_id").alias("set_id"))


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                 threshold: float = 0.75, gathered: int = GATHERED) -> DataFrame:
    """Return (``key``, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of ``size``-word
    shingles is ``threshold`` or more; ``component_id`` is the smallest key that links reach.
    A null, empty or blank text has no shingles and is linked with nothing. Rows with the
    same key or text each get a row. A row without a key keeps a null key; its component is
    the smallest key of the others. ``key`` is an integer column; other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("row_key"), F.col(text).cast("string").alias("text"))
    rows = _grouped(docs, size, threshold, gathered)
    full = rows.where("n_shingles > 0")
    smallest = full.groupBy("set_id").agg(F.min("row_key").alias("component_id"))
    return full.join(smallest, "set_id").select(F.col("row_key").alias(key), "n_shingles", "component_id").unionByName(
        rows.where("n_shingles = 0").select(F.col("row_key").alias(key), "n_shingles", F.col("row_key").alias("component_id")))


def near_duplicates(spark, folder: str) -> DataFrame:
    """Group all documents whose 5-word shingle sets are similar to 75 % or more."""
    return link_similar(spark.read.parquet(f"{folder}/documents.parquet"))


def without_similar(docs: DataFrame, size: int = 5, threshold: float = 0.75, gathered: int = GATHERED) -> DataFrame:
    """One row of ``docs`` for each group of similar documents: that with the smallest doc_id.

    Rows with equal doc_id and text count as one document; of different texts with that doc_id in
    one group, one stays. Rows without a doc_id or words are in no group and all stay.
    """
    row = F.xxhash64("doc_id", "text")
    keyed = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), row.alias("row")).alias("row_key"), "text")
    members = materialize(_grouped(keyed, size, threshold, gathered).where("n_shingles > 0 and row_key.doc_id is not null"))
    first = members.groupBy("set_id").agg(F.min("row_key").alias("first"), F.count("*").alias("n")).where("n > 1")
    others = members.join(first, "set_id")
    gone = others.where("row_key <> first").select(F.col("row_key.row").alias("gone")).distinct()
    rest = docs.join(gone, row == gone["gone"], "left_anti")
    again = others.where("row_key = first").groupBy("row_key.row").count().where("count > 1").select(F.col("row").alias("again"))
    if again.isEmpty():
        return rest
    repeated = rest.join(again, row == again["again"], "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(again, row == again["again"], "left_anti").unionByName(repeated)
