"""Corpus-wide word counts.

Counts are held in parts: each word belongs to the part that its hash names. Words that make up
a fixed share of the corpus, of which there can only be so many, are known everywhere, so no part
is asked for a word that every text has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_spark.llm.words import text_slices, words_of
from catalog_spark.session import materialize

#: The token that ends every text.
END = np.uint64(0x656E64)
#: Words that a task holds before it hands them on, and that one part is made for.
HELD = 1_000_000
#: Words with at least this share of all tokens are frequent; there are at most 500,000.
FREQUENT = 2e-6


class WordCounts(NamedTuple):
    parts: int
    table: DataFrame
    tokens: int
    distinct: int
    frequent: np.ndarray
    frequent_counts: np.ndarray


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(values, first)


def part_of(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def cuts(part: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))).tolist() if len(part) else []
    return list(zip(first, first[1:] + [len(part)]))


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, each text with its end, and the bounds of the texts."""
    words = words_of(data, offsets)
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    return tokens, words.bounds + np.arange(len(words.bounds))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a table and free the disk that the shuffles behind it took."""
    table = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return table


def count_words(texts: DataFrame, parts: int) -> WordCounts:
    """Count every word of the column ``text``; null texts are empty."""
    schema = "part int, words binary, counts binary"

    def packed(words, counts):  # words are in order, so parts are too
        part = part_of(words, parts)
        rows = [(int(part[lo]), words[lo:hi].tobytes(), counts[lo:hi].tobytes()) for lo, hi in cuts(part)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "words", "counts"])

    def scan(batches):
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        held, n = [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                tokens = text_tokens(data, offsets)[0]
                held.append(tokens)
                n += len(tokens)
                if n >= HELD:
                    new = np.concatenate([words, *held])
                    words, counts = summed(new, np.concatenate([counts, np.ones(n, np.int64)]))
                    held, n = [], 0
                    if len(words) >= 2 * HELD:
                        yield packed(words, counts)
                        words, counts = words[:0], counts[:0]
        words, counts = summed(np.concatenate([words, *held]), np.concatenate([counts, np.ones(n, np.int64)]))
        if len(words):
            yield packed(words, counts)

    def merge(table: pa.Table) -> pa.Table:
        words, counts = summed(*(np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                                 for c, t in (("words", np.uint64), ("counts", np.int64))))
        order = np.argsort(-counts, kind="stable")
        top = order[:int(np.searchsorted(-counts[order], -FREQUENT * counts.sum(), "right"))]
        return pa.table({
            "part": table.column("part")[:1], "words": pa.array([words.tobytes()]), "counts": pa.array([counts.tobytes()]),
            "tokens": pa.array([int(counts.sum())]), "distinct": pa.array([len(words)]),
            "top": pa.array([words[top].view(np.int64)], pa.list_(pa.int64())),
            "top_counts": pa.array([counts[top]], pa.list_(pa.int64()))})

    table = stored(texts.select("text").mapInArrow(scan, schema).groupBy("part").applyInArrow(
        merge, schema + ", tokens long, distinct long, top array<long>, top_counts array<long>"))
    tokens, distinct = table.agg(F.sum("tokens"), F.sum("distinct")).first()
    top = table.select(F.explode(F.arrays_zip("top", "top_counts")).alias("x")).select("x.*").where(
        F.col("top_counts") >= FREQUENT * (tokens or 0)).toPandas().astype("int64")
    words = top["top"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return WordCounts(parts, table.select("part", "words", "counts"), tokens or 0, distinct or 0,
                      words[order], top["top_counts"].to_numpy()[order])


def looked_up(words: np.ndarray, table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each word, 0 where the ordered table lacks it."""
    if not len(table):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return np.where(table[at] == words, counts[at], 0)
