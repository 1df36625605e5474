"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted exactly in two steps: single words and pairs first, then the longer phrases
whose pairs are all frequent. A task adds up what it holds and sends hashes with their counts, packed,
to the part that each hash names. Only for frequent phrases are the words looked up in the texts
again, and only in few of the texts that have them. Counts are per language and exact up to
collisions of 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_spark.llm.word_counts import cuts, part_of
from catalog_spark.llm.words import mixed, restored, run_hashes, squeezed, text_slices, words_of
from catalog_spark.session import materialize

LONGEST = 5
SUPPORT = 100
KEPT = 2000
#: Words that a task holds at once.
SHARD = 1_500_000
#: Words of a language for each part that adds up counts.
PART = 1_000_000
BLOCK = 1 << 19
#: Languages up to which their sizes are sent to every task.
LANGUAGES = 100_000
#: Bits that tell tasks which phrases may be frequent, and where a hash has its three. A false positive only costs work.
BITS = 1 << 27
PROBES = (0, 18, 36)
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS
_IN_WORD[[0x20, 0x09]] = False
UNKNOWN = "und"


class Shard:
    """Words of one language: their hashes, the piece and a tag of the text that each stands in, and if wanted their bytes."""

    def __init__(self, texts: bool):
        self.texts, self.held, self.size, self.at, self.pieces = texts, [], 0, 0, 0

    def add(self, data: np.ndarray, offsets: np.ndarray):
        words = words_of(data, offsets, _IN_WORD)
        ended = np.concatenate(([0], np.cumsum(_ENDS[data])))
        lengths = np.diff(words.bounds)
        piece = ended[words.starts] + np.repeat(np.arange(len(offsets) - 1), lengths) + self.pieces
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes)))[words.bounds]
        tags = (mixed(sums[1:] - sums[:-1]) >> np.uint64(56)).astype(np.uint8)  # equal for equal texts in every run
        columns = [words.hashes, piece.astype(np.int32), np.repeat(tags, lengths)]
        if self.texts:
            columns += [data.copy(), (words.starts + self.at).astype(np.int32), (words.ends + self.at).astype(np.int32)]
        self.held.append(columns)
        self.size, self.at, self.pieces = self.size + len(words.hashes), self.at + len(data), self.pieces + int(ended[-1]) + len(offsets)

    def whole(self) -> list[np.ndarray]:
        """The columns in one piece each; the parts are given up on the way."""
        return [np.concatenate([columns.pop(0) for columns in self.held]) for _ in range(6 if self.texts else 3)]


def _runs(hashes: np.ndarray, piece: np.ndarray, size: int, chosen) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of ``size`` words within one piece that ``chosen(places, hashes)`` picks.

    Long texts are done in blocks, so only what is picked takes memory.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for lo in range(0, len(hashes) - size + 1, BLOCK):
        runs = run_hashes(hashes[lo:lo + BLOCK + size - 1], size)
        at = np.flatnonzero(piece[lo:lo + len(runs)] == piece[lo + size - 1:lo + size - 1 + len(runs)])
        runs, at = runs[at], at + lo
        picked = chosen(at, runs)
        found.append((at[picked], runs[picked]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _distinct(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the hashes, and where in it each different one starts."""
    order = np.argsort(runs)
    runs = runs[order]
    return order, np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1]))) if len(runs) else order


def _shards(batches, texts: bool):
    """Yield (language, its words in the corpus, shard) so that a task never holds more than ``SHARD`` words."""
    held = {}
    for batch in batches:
        langs, sizes = (batch.column(c).to_pylist() for c in ("lang", "n"))
        for row, data, offsets in text_slices(batch.column("text")):
            mine = langs[row:row + len(offsets) - 1]
            for lang in sorted(set(mine)):
                if len(set(mine)) == 1:
                    part, cut = data, offsets
                else:
                    rows = [i for i, x in enumerate(mine) if x == lang]
                    part = np.concatenate([data[offsets[i]:offsets[i + 1]] for i in rows])
                    cut = np.concatenate(([0], np.cumsum([offsets[i + 1] - offsets[i] for i in rows])))
                held.setdefault(lang, (sizes[row + mine.index(lang)], Shard(texts)))[1].add(part, cut)
            if sum(s.size for _, s in held.values()) >= SHARD:
                yield from ((lang, n, s) for lang, (n, s) in held.items() if s.size)
                held = {}
    yield from ((lang, n, s) for lang, (n, s) in held.items() if s.size)


def _bits(hashes: DataFrame) -> np.ndarray:
    """A bitmap of ``BITS`` bits with the places of the only column's hashes set."""
    of = F.col(hashes.columns[0])
    places = F.array(*(F.shiftrightunsigned(of, n).bitwiseAND(F.lit(BITS - 1)) for n in PROBES))
    place = F.col("place") + 1  # Spark counts both places and buckets from 1
    rows = hashes.select(F.explode(places).alias("place")).groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros((BITS // 32768 + 2, 4096), np.uint8)
    for bucket, bits in rows:
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    return bitmap


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether all bits of each hash are set."""
    found = np.ones(len(hashes), bool)
    for n in PROBES:
        place = (hashes >> np.uint64(n) & np.uint64(BITS - 1)).astype(np.int64)
        found &= (bits[(place >> 15) + 1, (place & 32767) >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
    return found


def _counted(texts: DataFrame, sizes: range, support: int, pairs=None) -> DataFrame:
    """Phrases of some lengths that occur ``support`` times: lang, run, f and, to find it again, mark.

    With ``pairs``, the bitmap of frequent pairs, phrases with another pair are left out. ``mark`` is a hash of the
    phrase and the tag of one of its texts.
    """
    def scan(batches):
        for lang, n, shard in _shards(batches, texts=False):
            hashes, piece, tags = shard.whole()
            alive = np.ones(len(hashes), bool)
            if pairs is not None:
                alive[:] = False
                alive[_runs(hashes, piece, 2, lambda _, runs: _marked(pairs.value, runs))[0]] = True
            for size in sizes:
                at, runs = _runs(hashes, piece, size, lambda at, _: np.logical_and.reduce([alive[at + i] for i in range(max(1, size - 1))]))
                order, first = _distinct(runs)
                runs, tag, counts = runs[order[first]], tags[at[order[first]]], np.diff(np.append(first, len(order))).astype(np.uint32)
                part = part_of(runs, 1 + n // PART)
                rows = [(lang, int(part[lo]), squeezed(np.diff(runs[lo:hi], prepend=np.uint64(0))), squeezed(counts[lo:hi]), tag[lo:hi].tobytes())
                        for lo, hi in cuts(part)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "part", "runs", "counts", "tags"])

    def merge(table: pa.Table) -> pa.Table:
        runs = np.concatenate([np.cumsum(restored(x.as_py(), np.uint64)) for x in table.column("runs")])
        counts = np.concatenate([restored(x.as_py(), np.uint32) for x in table.column("counts")])
        tags = np.frombuffer(b"".join(table.column("tags").to_pylist()), np.uint8)
        order, first = _distinct(runs)
        f = np.add.reduceat(counts[order], first, dtype=np.int64)
        kept = order[first[f >= support]]
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(kept), pa.string()), "run": runs[kept].view(np.int64),
                         "f": f[f >= support], "mark": mixed(runs[kept] + tags[kept]).view(np.int64)})

    sent = texts.mapInArrow(scan, "lang string, part long, runs binary, counts binary, tags binary")
    return materialize(sent.groupBy("lang", "part").applyInArrow(merge, "lang string, run long, f long, mark long"))


def _spelled(texts: DataFrame, marks) -> DataFrame:
    """The words of phrases whose mark is in a bitmap: lang, run, phrase, size. Copies of a text may repeat them."""
    def scan(batches):
        for lang, _, shard in _shards(batches, texts=True):
            hashes, piece, tags, data, starts, ends = shard.whole()
            for size in range(1, LONGEST + 1):
                at, runs = _runs(hashes, piece, size, lambda at, runs: _marked(marks.value, mixed(runs + tags[at])))
                runs, first = np.unique(runs, return_index=True)
                for lo in range(0, len(first), 1 << 14):
                    some = at[first[lo:lo + (1 << 14)]]
                    phrases = [b" ".join(data[starts[i]:ends[i]].tobytes() for i in range(j, j + size)).lower().decode() for j in some.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(some)), pa.array(runs[lo:lo + (1 << 14)].view(np.int64)), pa.array(phrases),
                         pa.array(np.full(len(some), size, np.int32))], ["lang", "run", "phrase", "size"])

    return texts.mapInArrow(scan, "lang string, run long, phrase string, size int")


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """All phrases of 1 to ``LONGEST`` words that occur ``support`` times in a language: lang, phrase, size, f, n.

    ``docs`` has text and lang; a null text is empty, a null language is ``und``. Phrases stay within the
    pieces between ``. , ; : ! ?`` and line ends; A-Z are lower-cased, and words are joined by one blank.
    Overlapping occurrences count. n is the number of words of the language.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where(F.length("text") > 0)
    sizes = materialize(docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))).cast("long").alias("n")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    known = F.broadcast(sizes) if sizes.count() <= LANGUAGES else sizes
    texts = docs.join(known.where("n > 0"), "lang").select("lang", "n", "text").coalesce(5 + total // (2 * SHARD))
    send = docs.sparkSession.sparkContext.broadcast
    short = _counted(texts, range(1, 3), support)
    found = short.unionByName(_counted(texts, range(3, LONGEST + 1), support, send(_bits(short.select("run")))))
    spelled = _spelled(texts, send(_bits(found.select("mark")))).dropDuplicates(["lang", "run"])
    return spelled.join(found, ["lang", "run"]).join(sizes, "lang").select("lang", "phrase", "size", "f", "n")


def _words(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, support: int = SUPPORT, kept: int = KEPT) -> DataFrame:
    """The ``kept`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of two words or more, occurring a times, is cut after its first k words into parts with l and r
    occurrences, which gives floor(1000 * a * n / (l * r)); the worst cut counts, the first of equal ones. Phrases
    that occur only inside one longer phrase are left out. Equal scores are ordered by a, then by phrase.
    """
    known = materialize(frequent_phrases(docs, support))
    whole, size, cut = F.col("phrase"), F.col("size"), F.col("k")
    long_ones = known.where("size > 1")
    # a longer phrase as frequent as this one holds one that is a single word longer and as frequent
    inner = F.explode(F.array_distinct(F.array(_words(whole, F.lit(1), size - 1), _words(whole, F.lit(2), size - 1))))
    hidden = known.where("size > 2").select("lang", "f", inner.alias("phrase"))
    cuts = long_ones.join(hidden, ["lang", "phrase", "f"], "left_anti").select(
        "*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", _words(whole, F.lit(1), cut).alias("head"), _words(whole, cut + 1, size - cut).alias("tail"))
    parts = known.select("lang", "phrase", "f")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
              .withColumn("score", F.expr("(cast(f as decimal(16,0)) * 1000 * cast(n as decimal(17,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")))
    worst = scored.groupBy("lang", "phrase", "n", F.col("f").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return worst.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark, folder: str) -> DataFrame:
    """Collocations of all documents, per language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
