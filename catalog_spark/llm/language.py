"""Language identification by known words first, then by shorter and shorter letter runs.

A word that the training texts have counts with its log frequency in each language. An unseen
word is told by its longest letter runs that the training texts have: runs of five letters,
then of four, down to single letters. Words are runs of letters here.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_spark.llm.words import prefix_sums, span_hashes, text_slices, words_of

#: Labelled texts per language that the model is fitted on, about; taken by a hash of the text.
TRAINING_TEXTS = 1500
#: Longest letter run.
LETTERS = 5
#: Occurrences that a word or run needs in the training texts.
LEAST = 3
UNKNOWN = "und"
_LETTERS = np.array([x >= 128 or chr(x).isalpha() for x in range(256)])


class LanguageModel(NamedTuple):
    """Per length of runs (0: words): hashes in order, and log frequencies by language."""

    languages: list[str]
    prior: int
    tables: list[tuple[np.ndarray, np.ndarray]]


def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-letter runs inside the given words, and the word of each."""
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, last = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    n = np.maximum(last - first - size + 1, 0)
    word = np.repeat(np.arange(len(starts)), n)
    at = np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n) + first[word]
    return span_hashes(*prefix_sums(data), letters[at], letters[at + size]), word


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on about ``texts`` rows of each language; rows without text or language don't count."""
    labelled = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], 0, [])
    code = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    share = F.get(F.array(*(F.lit(min(1.0, texts / sizes[x])) for x in languages)), code)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches):
        for batch in batches:
            codes = batch.column("code").to_numpy()
            for row, data, offsets in text_slices(batch.column("text")):
                words = words_of(data, offsets, _LETTERS)
                owner = np.repeat(codes[row:row + len(offsets) - 1], np.diff(words.bounds))
                for size in range(LETTERS + 1):
                    runs, word = (words.hashes, slice(None)) if not size else _runs(data, words.starts, words.ends, size)
                    for one in np.unique(owner):
                        found, n = np.unique(runs[owner[word] == one], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(n), size, np.int32)), pa.array(found.view(np.int64)),
                             pa.array(np.full(len(n), one, np.int32)), pa.array(n.astype(np.int64))], ["size", "run", "code", "n"])

    counts = (chosen.select("text", code.cast("int").alias("code"))
              .mapInArrow(count, "size int, run long, code int, n long").groupBy("size", "run", "code").agg(F.sum("n").alias("n")))
    sums = F.array(*(F.coalesce(F.sum(F.when(F.col("code") == i, F.col("n"))), F.lit(0)) for i in range(len(languages))))
    rows = counts.groupBy("size", "run").agg(sums.alias("n"), F.sum("n").alias("all")).where(F.col("all") >= LEAST).toPandas()
    tables = []
    for size in range(LETTERS + 1):
        own = rows[rows["size"] == size].sort_values("run", key=lambda x: x.astype("uint64"))
        n = np.array(own["n"].tolist(), float).reshape(-1, len(languages)) + 0.5
        tables.append((own["run"].to_numpy(np.int64).view(np.uint64), np.log(n / n.sum(0)).astype(np.float32)))
    return LanguageModel(languages, max(range(len(languages)), key=lambda i: sizes[languages[i]]), tables)


def _evidence(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text in each language."""
    words = words_of(data, offsets, _LETTERS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    out = np.zeros((len(offsets) - 1, len(model.languages)))

    def look_up(hashes, table):
        at = np.minimum(np.searchsorted(table, hashes), max(0, len(table) - 1))
        return at, table[at] == hashes if len(table) else np.zeros(len(hashes), bool)

    at, known = look_up(words.hashes, model.tables[0][0])
    for i in range(out.shape[1]):
        out[:, i] = np.bincount(owner[known], model.tables[0][1][at[known], i], len(out))
    rest = np.flatnonzero(~known)
    for size in range(LETTERS, 0, -1):
        runs, word = _runs(data, words.starts[rest], words.ends[rest], size)
        at, known = look_up(runs, model.tables[size][0])
        at, word = at[known], word[known]
        n = np.bincount(word, minlength=len(rest))
        for i in range(out.shape[1]):
            out[:, i] += np.bincount(owner[rest[word]], model.tables[size][1][at, i] / n[word], len(out))
        rest = rest[n == 0]
    return out


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score, the probability of that language, to the columns ``keep`` (default: all).

    A text that is null or has no letter is ``und`` with score 0. Without any evidence the most
    common training language is returned, with an even share as score. Every row is kept;
    columns that already have the added names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    keep = docs.columns if keep is None else keep
    names = [*keep, "text", "letters"]
    rows = docs.select(*keep, F.col(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    rows = rows.toDF(*(f"c{i}" for i in range(len(names))))  # the columns kept may have any names
    schema = T.StructType([*docs.select(*keep).schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    languages = np.array(model.languages or [UNKNOWN], object)

    def run(batches):
        for batch in batches:
            best, score = np.full(len(batch), model.prior), np.zeros(len(batch))
            for row, data, offsets in text_slices(batch.column(len(names) - 2)) if model.languages else ():
                found = _evidence(model, data, offsets)
                found[:, model.prior] += 1e-9
                odds = np.exp(found - found.max(1, keepdims=True))
                best[row:row + len(found)], score[row:row + len(found)] = found.argmax(1), 1 / odds.sum(1)
            letters = batch.column(len(names) - 1).to_numpy(zero_copy_only=False) & bool(model.languages)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(np.where(letters, languages[best], UNKNOWN), pa.string()),
                 pa.array(np.where(letters, score, 0.0))], [*keep, "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def document_languages(spark, folder: str) -> DataFrame:
    """Predict the language of all documents; a fixed fifth of them is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify(docs.withColumn("held_out", held_out), fit(docs.where(~held_out)), keep=["doc_id", "held_out"])
