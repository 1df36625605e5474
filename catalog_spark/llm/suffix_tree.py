"""Probabilistic suffix tree over words: a language model with contexts of variable length.

A word is predicted from the longest kept context among the last one to three words. A context
is kept if it passes a divergence test: its own training words, each left out in turn, must be
likelier after it than after the next shorter kept context by a given factor in all. The
distribution of a context is smoothed with that of the shorter one, down to add-one word
frequencies at the root.

Each subtree lives where the words before it are gathered: all positions that follow a word
travel to that word's part in packed arrays, in training and in scoring alike, so the tree has
no bound and is never sent around. Words with more followers than one part should take are
spread by the last two words instead. How often each word follows them is counted first, and
every part is told the counts that its positions need, as it is told those of infrequent words.

Positions name their text by its place in the parcel that a task packs at a time, and the sums
of a text go back to its parcel, so neither grows with the number of parts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_spark.llm.word_counts import END, WordCounts, count_words, cuts, looked_up, part_of, stored, summed, text_tokens
from catalog_spark.llm.words import mixed, restored, squeezed, text_slices

#: Longest context in words.
DEPTH = 3
#: Words with at least this many followers are spread over parts.
GATHERED = 500_000
#: Gain in natural log-likelihood that a kept context needs.
GAIN = 3.0
#: Weight of the shorter context's distribution, in observations.
PRIOR = 50.0
#: Positions that a task holds before it hands them on.
HELD = 1_000_000
#: Bytes of text for each part.
PART_BYTES = 1 << 23
#: Stands for the word before an infrequent first word, which has no context.
FIRST = np.uint32(0xFFFFFFFF)
#: Stands for what is before the first word in longer contexts.
START = np.uint32(1 << 30)
#: Marks the hash of an infrequent word among numbers of frequent ones.
RARE = np.uint64(1 << 31)
#: Positions whose contexts are compared at a time; those of one last word are never parted.
COMPARED = 250_000
#: Sums of logarithms travel as whole numbers of this fraction.
FINE = 2.0 ** 24
#: Positions in runs that share a context: ``heads`` are once for each run, and ``spots`` once if it has no frequent one.
#: Words are their numbers, or 0 and then the next hash of ``others``, ``older_others`` or ``oldest_others``. ``texts`` are
#: steps from place to place in the parcel, anew in each run; lowest bits of places tell whether the text is learned from.
_FIELDS = (("spots", np.uint64), ("sizes", np.uint32), ("heads", np.uint32), ("older", np.uint32), ("older_others", np.uint32),
           ("oldest", np.uint32), ("oldest_others", np.uint32), ("words", np.uint32), ("others", np.uint64), ("texts", np.uint32))
_WANTED = (("heads", np.uint64), ("words", np.uint64), ("askers", np.int32), ("times", np.int64))
_TOLD = (("keys", np.uint64), ("times", np.int64), ("counts", np.int64))
#: What one part knows of the texts of a parcel.
_SUMS = (("texts", np.uint32), ("known", np.uint32), ("logs", np.int64), ("gains", np.float32))
#: What a text has on its own: its key, if any, its tokens, and the sums over its frequent words.
_OWN = np.dtype([("key", "i8"), ("keyed", "?"), ("n_tokens", "i8"), ("n_known", "i8"), ("log_sum", "f8")])


class Common(NamedTuple):
    """Frequent words: hashes in order and their numbers; by number, hashes, counts and whether followers are spread.

    The most frequent word has number 1. Number 0 stands for all infrequent ones.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    spread: np.ndarray


def _common(counts: WordCounts, gathered: int) -> Common:
    order = np.argsort(-counts.frequent_counts, kind="stable")
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.arange(1, len(order) + 1)
    words, times = np.append(np.uint64(0), counts.frequent[order]), np.append(0, counts.frequent_counts[order])
    return Common(counts.frequent, numbers, words, times, (times >= gathered) & (words != END) & (words != 0))


def _binary(fields) -> str:
    return "part int, " + ", ".join(f"{n} binary" for n, _ in fields)


def _joined(table: pa.Table, fields) -> dict[str, np.ndarray]:
    return {n: np.concatenate([np.zeros(0, t), *(restored(x.as_py(), t) for x in table.column(n))]) for n, t in fields}


class Positions(NamedTuple):
    """Words in their contexts: the text of each, what its part is named by, the words before it, latest first, and itself."""

    texts: np.ndarray
    spots: np.ndarray
    heads: np.ndarray
    older: np.ndarray
    oldest: np.ndarray
    words: np.ndarray
    hashes: np.ndarray


def _spread(heads: np.ndarray, common: Common) -> np.ndarray:
    """The numbers of words whose followers are spread, 0 for others."""
    heads = np.where(heads == FIRST, 0, heads)
    return np.where(common.spread[heads], heads, 0)


def _positions(numbers: np.ndarray, tokens: np.ndarray, bounds: np.ndarray, common: Common) -> Positions:
    """All positions after a word, and those of infrequent first words."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(tokens)) - bounds[owner]
    codes = np.where(numbers > 0, numbers.view(np.uint64), tokens | RARE).astype(np.uint32)
    at = np.flatnonzero((place > 0) | (numbers == 0))
    place = place[at]
    older, oldest = (np.where(place > n, codes[np.maximum(at - n - 1, 0)], START) for n in (1, 2))
    first, head = place == 0, numbers[at - 1]
    spots = np.where(first, tokens[at], tokens[at - 1])
    wide = np.flatnonzero(common.spread[head] & ~first)
    spots[wide] = mixed(spots[wide] + mixed(older[wide].astype(np.uint64)))
    return Positions(owner[at], spots, np.where(first, FIRST, head.astype(np.uint32)), older, oldest, numbers[at].astype(np.uint32), tokens[at])


def _parted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of frequent words, 0 for others, and the hashes of these."""
    rare = codes >= RARE
    return np.where(rare, 0, codes), codes[rare]


def _united(numbers: np.ndarray, others: np.ndarray) -> np.ndarray:
    numbers[numbers == 0] = others
    return numbers


def _parcels(docs: DataFrame, parts: int, common: Common) -> DataFrame:
    """Every position, packed by parcel and part, and what each text of a parcel has on its own."""
    logs = np.log10(common.counts + 1.0)
    names = ["part", "parcel", "own", *(n for n, _ in _FIELDS)]
    nothing = [squeezed(np.zeros(0, t)) for _, t in _FIELDS]

    def sent(parcel, held, own):
        x = Positions(*(np.concatenate(c) for c in zip(*held)))
        order = np.argsort(x.spots, kind="stable")  # texts stay in order
        x = Positions(*(c[order] for c in x))
        new = np.ones(len(order), bool)
        new[1:] = (x.spots[1:] != x.spots[:-1]) | (x.heads[1:] != x.heads[:-1])
        out = [(parcel % parts, parcel, np.concatenate(own).tobytes(), *nothing)]
        for lo, hi in cuts(part_of(x.spots, parts)):
            runs = np.flatnonzero(new[lo:hi])
            mine = Positions(*(c[lo:hi] for c in x))
            steps = np.diff(mine.texts, prepend=np.uint32(0))
            steps[runs] = mine.texts[runs]
            heads = mine.heads[runs]
            unnamed = mine.spots[runs[(heads == 0) | (heads == FIRST)]]
            columns = (np.diff(unnamed, prepend=np.uint64(0)), np.diff(runs, append=hi - lo).astype(np.uint32), heads,
                       *_parted(mine.older), *_parted(mine.oldest), mine.words, mine.hashes[mine.words == 0], steps)
            out.append((int(part_of(mine.spots[:1], parts)[0]), parcel, b"", *map(squeezed, columns)))
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * (1 + len(_FIELDS))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    def scan(batches):
        parcel = TaskContext.get().partitionId() << 32
        held, owns, n, texts = [], [], 0, 0
        for batch in batches:
            keys, learns = batch.column("row_key"), batch.column("learns").to_numpy(zero_copy_only=False)
            keyed, keys = keys.is_valid().to_numpy(zero_copy_only=False), keys.fill_null(0).to_numpy()
            for at, data, offsets in text_slices(batch.column("text")):
                tokens, bounds = text_tokens(data, offsets)
                numbers = looked_up(tokens, common.hashes, common.numbers)
                found = _positions(numbers, tokens, bounds, common)
                own = np.zeros(len(bounds) - 1, _OWN)
                here = slice(at, at + len(own))
                own["key"], own["keyed"], own["n_tokens"] = keys[here], keyed[here], np.diff(bounds)
                own["n_known"], own["log_sum"] = (np.add.reduceat(c, bounds[:-1]) for c in (numbers > 0, logs[numbers]))
                held.append(found._replace(texts=(2 * (found.texts + texts) + learns[here][found.texts]).astype(np.uint32)))
                owns.append(own)
                n, texts = n + len(tokens), texts + len(own)
                if n >= HELD:
                    yield sent(parcel, held, owns)
                    held, owns, n, texts, parcel = [], [], 0, 0, parcel + 1
        if held:
            yield sent(parcel, held, owns)

    return docs.mapInArrow(scan, "part int, parcel long, " + ", ".join(f"{n} binary" for n in names[2:]))


def _refined(times, total, chances, ratio, left_out, learns) -> tuple[np.ndarray, np.ndarray]:
    """Likelihood ratios to the root in a context, from those in the shorter one: with all words, and with each left out."""
    return ((times / chances + PRIOR * ratio) / (total + PRIOR),
            np.where(learns > 0, (np.maximum(times - 1, 0) / chances + PRIOR * left_out) / (np.maximum(total - 1, 0) + PRIOR), 1))


def _told(docs: DataFrame, counts: WordCounts, common: Common) -> DataFrame:
    """What each part has to know: counts of infrequent words, and how often a word follows a spread one.

    The rows of part -1 have the gains of the spread words as contexts, to be added up.
    """
    parts, frequent, frequent_counts = counts.parts, counts.frequent, counts.frequent_counts
    whole = counts.tokens + counts.distinct + 1

    def sent(held):
        heads, words, askers, times = (np.concatenate(x) for x in zip(*held))
        _, first, which = np.unique(mixed(mixed(heads) + words) + askers.astype(np.uint64), return_index=True, return_inverse=True)
        heads, words, askers, times = heads[first], words[first], askers[first], np.bincount(which, times).astype(np.int64)
        part = part_of(np.where(looked_up(words, frequent, frequent_counts) > 0, mixed(heads + words), words), parts)
        order = np.argsort(part, kind="stable")
        part, columns = part[order], [x[order] for x in (heads, words, askers, times)]
        out = [(int(part[lo]), *(squeezed(x[lo:hi]) for x in columns)) for lo, hi in cuts(part)]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), [pa.int32()] + [pa.binary()] * 4)],
                                          ["part", *(n for n, _ in _WANTED)])

    def scan(batches):
        held, n = [], 0
        for batch in batches:
            learns = batch.column("learns").to_numpy(zero_copy_only=False)
            for at, data, offsets in text_slices(batch.column("text")):
                tokens, bounds = text_tokens(data, offsets)
                x = _positions(looked_up(tokens, common.hashes, common.numbers), tokens, bounds, common)
                spread = _spread(x.heads, common)
                some = np.flatnonzero((spread > 0) | (x.words == 0))
                if len(some):
                    held.append((common.words[spread[some]], x.hashes[some], part_of(x.spots[some], parts),
                                 learns[at + x.texts[some]].astype(np.int64)))
                    n += len(some)
                if n >= HELD:
                    yield sent(held)
                    held, n = [], 0
        if held:
            yield sent(held)

    def answer(wanted: pa.Table, table: pa.Table) -> pa.Table:
        x = _joined(wanted, _WANTED)
        words, numbers = (np.frombuffer(b"".join(table.column(n).to_pylist()), t) for n, t in (("words", np.uint64), ("counts", np.int64)))
        keys, first, which = np.unique(mixed(x["heads"]) + x["words"], return_index=True, return_inverse=True)
        heads, times = x["heads"][first], np.bincount(which, x["times"], len(keys)).astype(np.int64)
        found = looked_up(x["words"][first], frequent, frequent_counts)
        found = np.where(found > 0, found, looked_up(x["words"][first], words, numbers))
        left_out = _refined(times, looked_up(heads, frequent, frequent_counts), (found + 1) / whole, 1, 1, times)[1]
        wide = heads > 0
        contexts, gains = summed(heads[wide], (times * np.log(left_out))[wide])
        order = np.lexsort((which, x["askers"]))
        askers, which = x["askers"][order], which[order]
        new = np.ones(len(order), bool)
        new[1:] = (askers[1:] != askers[:-1]) | (which[1:] != which[:-1])
        askers, which = askers[new], which[new]
        out = [(-1, b"", b"", b"", contexts.view(np.int64), gains)]
        out += [(int(askers[lo]), squeezed(np.diff(keys[which[lo:hi]], prepend=np.uint64(0))),
                 *(squeezed(c[which[lo:hi]]) for c in (times, found)), [], []) for lo, hi in cuts(askers)]
        kinds = [pa.int32(), *[pa.binary()] * 3, pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["part", *(n for n, _ in _TOLD), "contexts", "gains"])

    wanted = docs.select("text", "learns").mapInArrow(scan, _binary(_WANTED))
    return stored(wanted.groupBy("part").cogroup(counts.table.groupBy("part")).applyInArrow(
        answer, _binary(_TOLD) + ", contexts array<long>, gains array<double>"))


def context_gains(contexts: list[np.ndarray], words: np.ndarray, chances: np.ndarray, learns: np.ndarray,
                  settled: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Natural log of how much likelier each word is in its longest kept context than at the root.

    ``contexts`` has the contexts of every position, shorter ones first; ``chances`` the
    probabilities of the words at the root; ``learns`` is 1 for training positions. ``settled``
    tells at which positions the first context is reckoned already, and both ratios there.
    """
    ratio = left_out = np.ones(len(words))
    for level, context in enumerate(contexts):
        state, pair = pd.factorize(context)[0], pd.factorize(mixed(context) + words)[0]
        total, times = np.bincount(state, learns)[state], np.bincount(pair, learns)[pair]
        new, new_left_out = _refined(times, total, chances, ratio, left_out, learns)
        gain = np.bincount(state, np.where(learns > 0, np.log(new_left_out / left_out), 0))
        kept = gain[state] >= GAIN
        ratio, left_out = np.where(kept, new, ratio), np.where(kept, new_left_out, left_out)
        if settled and not level:
            ratio, left_out = np.where(settled[0], settled[1], ratio), np.where(settled[0], settled[2], left_out)
    return np.log(ratio)


def _rising(packed: pa.ChunkedArray) -> np.ndarray:
    """Join arrays of numbers in order that travelled as differences."""
    return np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(restored(x.as_py(), np.uint64), dtype=np.uint64) for x in packed)])


def _sums(docs: DataFrame, counts: WordCounts, common: Common) -> DataFrame:
    """Packed sums, for each parcel and part, of what its texts have there, and what they have on their own."""
    parts, whole = counts.parts, counts.tokens + counts.distinct + 1
    told = _told(docs, counts, common)
    gains = told.where("part < 0").select(F.explode(F.arrays_zip("contexts", "gains")).alias("x")).groupBy("x.contexts").agg(
        F.sum("x.gains").alias("gain")).where(F.col("gain") >= GAIN).select("contexts").toPandas()
    kept = np.isin(common.words, gains["contexts"].to_numpy(np.int64).view(np.uint64))
    names = ["parcel", "own", *(n for n, _ in _SUMS)]

    def compared(keys, times, found, spots, heads, older, oldest, numbers, words, learns):
        """Training counts and gains of some positions."""
        first, spread = heads == FIRST, _spread(heads, common)
        wide = spread > 0
        count, follows = common.counts[numbers], np.zeros(len(words), np.int64)
        asked = np.flatnonzero(wide | (numbers == 0))
        at = np.searchsorted(keys, mixed(common.words[spread[asked]]) + words[asked])
        count[asked], follows[asked] = found[at], times[at]
        learns, chances = np.where(first, 0.0, learns), (count + 1) / whole
        settled = _refined(follows, common.counts[spread], chances, 1, 1, learns)
        longer = np.where(wide, spots, mixed(mixed(spots) + older))
        contexts = [np.where(first, 0, c) for c in (np.where(wide, spread, spots), longer, mixed(longer + oldest))]
        return count, context_gains(contexts[:DEPTH], words, chances, learns, (wide, *(np.where(kept[spread], r, 1) for r in settled)))

    def run(table: pa.Table, told: pa.Table) -> pa.Table:
        x, known = _joined(table, _FIELDS[1:]), _joined(told, _TOLD[1:])
        keys = _rising(told.column("keys"))
        order = np.argsort(keys)
        answers = keys[order], known["times"][order], known["counts"][order]
        sizes, steps = x["sizes"], np.cumsum(x["texts"], dtype=np.uint32)
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        texts = steps - np.repeat(steps[starts] - x["texts"][starts], sizes)
        words = common.words[x["words"]]
        words[x["words"] == 0] = x["others"]
        older, heads = _united(x["older"], x["older_others"]), x["heads"]
        unnamed = (heads == 0) | (heads == FIRST)
        spots, wide = common.words[np.where(unnamed, 0, heads)], _spread(heads, common) > 0
        spots[unnamed] = _rising(table.column("spots"))
        spots[wide] = mixed(spots[wide] + mixed(older[starts[wide]].astype(np.uint64)))
        columns = (np.repeat(spots, sizes), np.repeat(heads, sizes), older, _united(x["oldest"], x["oldest_others"]), x["words"], words, texts & 1)
        rare, texts = x["words"] == 0, texts >> 1
        del x, known, keys, order, steps
        count, gains = np.zeros(len(words), np.int64), np.zeros(len(words))
        rounds = 1 + len(words) // COMPARED
        turn = (columns[0] % np.uint64(rounds)).astype(np.uint16)
        for i in range(rounds):
            some = np.flatnonzero(turn == i)
            count[some], gains[some] = compared(*answers, *(c[some] for c in columns))
        gains /= math.log(10)
        logs = np.where(rare, np.log10(count + 1.0), 0)
        out, lo = [], 0
        for parcel, own, packed in zip(*(table.column(n).to_pylist() for n in ("parcel", "own", "words"))):
            hi = lo + int.from_bytes(packed[:8], "little")
            mine = texts[lo:hi]
            some = np.flatnonzero(np.bincount(mine))
            sums = [np.bincount(mine, c[lo:hi])[some] for c in (rare & (count > 0), logs, gains)]
            out.append((parcel, own, *map(squeezed, (some.astype(np.uint32), sums[0].astype(np.uint32), np.rint(sums[1] * FINE).astype(np.int64),
                                                     sums[2].astype(np.float32)))))
            lo = hi
        columns = zip(*out) if out else [[]] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.binary()] * (len(names) - 1)])], names)

    return _parcels(docs, parts, common).groupBy("part").cogroup(told.where("part >= 0").drop("contexts", "gains").groupBy("part")).applyInArrow(
        run, "parcel long, " + ", ".join(f"{n} binary" for n in names[1:]))


def _text_sums(table: pa.Table) -> pa.Table:
    """One row for each text of a parcel."""
    own, x = np.frombuffer(b"".join(table.column("own").to_pylist()), _OWN), _joined(table, _SUMS)
    known, logs, gains = (np.bincount(x["texts"], x[n], len(own)) for n in ("known", "logs", "gains"))
    return pa.table({"row_key": pa.array(own["key"], mask=~own["keyed"]), "n_tokens": own["n_tokens"],
                     "n_known": own["n_known"] + known.astype(np.int64), "log_sum": own["log_sum"] + logs / FINE, "gain": gains.astype(float)})


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                gathered: int = GATHERED) -> DataFrame:
    """Score every row of ``docs`` with a tree learned from the rows where ``training`` is true.

    Returns ``key`` (an integer), n_tokens (words and the end), n_known (those that the training
    texts have), train_tokens, base_score (log10 probability under add-one word frequencies)
    and score (that of the suffix tree). A null or blank text is an end only. Repeated rows get
    a row each; a null ``training`` counts as false; other columns are ignored. Words with at
    least ``gathered`` followers are spread over parts, which doesn't change the scores.
    """
    rows = docs.select(F.col(key).cast("long").alias("row_key"), F.col(text).cast("string").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("learns"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = count_words(rows.where("learns"), 1 + size // PART_BYTES)
    whole = math.log10(counts.tokens + counts.distinct + 1)
    each = _sums(rows, counts, _common(counts, gathered)).groupBy("parcel").applyInArrow(
        _text_sums, "row_key long, n_tokens long, n_known long, log_sum double, gain double")
    base = F.col("log_sum") - F.col("n_tokens") * whole
    return each.select(
        F.col("row_key").alias(key), "n_tokens", "n_known", F.lit(counts.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain")).alias("score"))


def text_scores(spark, folder: str) -> DataFrame:
    """Score all documents with a model that never saw a fixed seventh of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
