"""Removal of passages that other documents have too: runs of lines, or one long line.

Lines are first grouped into chunks whose ends depend on the lines around them alone: a rolling
hash runs over the hashes of neighbouring lines, and a chunk ends where it is lowest. A shared
passage is therefore cut alike wherever it stands. Of the chunks with equal hashes and equal
bytes, the first stays and the others go.

What chunks can't see is looked up exactly afterwards: passages too short to hold a whole chunk,
and the lines between a passage's ends and its first and last chunk. These are every two
neighbouring lines that no removed chunk holds, and every long line on its own.

Each removed line has an equal one before it, so one copy always stays. Blank lines don't
count; they go with the line before them.
"""

from __future__ import annotations

from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_spark.llm.words import mixed

#: A line with more words than this is a passage on its own.
LONG = 50
_PRIME = np.uint64(0x100000001B3)


def text_lines(text: bytes) -> list[bytes]:
    """The lines of a text that aren't blank, without their line feeds."""
    return [x for x in text.split(b"\n") if x and not x.isspace()]


def chunk_ends(lines: list[bytes], bounds: np.ndarray) -> np.ndarray:
    """Where chunks end among the lines of some texts; text i has lines[bounds[i]:bounds[i + 1]].

    A chunk ends after a line at which the rolling hash is lower than at both its neighbours, and
    at the end of its text.
    """
    hashes = np.fromiter(map(crc32, lines), np.uint64, len(lines))
    first = np.zeros(len(lines) + 1, bool)
    first[bounds] = True
    before = np.where(first[:-1], np.uint64(0), np.roll(hashes, 1))
    rolled = mixed(hashes * _PRIME + before)
    ends = first[1:].copy()
    ends[1:-1] |= (rolled[1:-1] < rolled[:-2]) & (rolled[1:-1] <= rolled[2:]) & ~first[1:-2]
    return np.flatnonzero(ends) + 1


def text_chunks(texts: list[str | None]) -> list[tuple[int, int, bytes]]:
    """(text, first line, bytes) of the chunks of two lines or more."""
    each = [text_lines((x or "").encode()) for x in texts]
    lines = [x for own in each for x in own]
    if not lines:
        return []
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in each])))
    ends = chunk_ends(lines, bounds)
    starts = np.concatenate(([0], ends[:-1]))
    some = ends - starts > 1
    text = np.searchsorted(bounds, starts[some], "right") - 1
    return [(i, lo - start, b"\n".join(lines[lo:hi])) for i, lo, hi, start in zip(
        text.tolist(), starts[some].tolist(), ends[some].tolist(), bounds[text].tolist())]


def _digests(passages: list[bytes]) -> np.ndarray:
    """Two 64-bit halves of each passage's hash."""
    return np.frombuffer(b"".join(blake2b(x, digest_size=16).digest() for x in passages), np.int64).reshape(-1, 2)


def _chunks(docs: DataFrame) -> DataFrame:
    """Row, key, first line and hash of each chunk."""
    def run(batches):
        for batch in batches:
            found = text_chunks(batch.column("text").to_pylist())
            at = pa.array([i for i, _, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(at), batch.column("row_key").take(at), pa.array([j for _, j, _ in found], pa.int32()),
                 pa.array(_digests([x for _, _, x in found])[:, 0].copy())], ["row", "row_key", "place", "hash"])

    return docs.mapInArrow(run, "row long, row_key long, place int, hash long")


def _first_chunks(texts: DataFrame) -> DataFrame:
    """The bytes of the chunks at the places ``wanted`` of each text, with their hash, row and place."""
    def run(batches):
        for batch in batches:
            batch = batch.filter(batch.column("wanted").is_valid())
            wanted = [set(x) for x in batch.column("wanted").to_pylist()]
            found = [x for x in text_chunks(batch.column("text").to_pylist()) if x[1] in wanted[x[0]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_digests([x for _, _, x in found])[:, 0].copy()), batch.column("row").take(pa.array([i for i, _, _ in found], pa.int64())),
                 pa.array([j for _, j, _ in found], pa.int32()), pa.array([x for _, _, x in found], pa.binary())],
                ["hash", "first_row", "first_place", "chunk"])

    return texts.mapInArrow(run, "hash long, first_row long, first_place int, chunk binary")


def removed_runs(lines: list[bytes], chunks: list[dict] | None) -> list[tuple[int, int]]:
    """Bounds of the runs of lines that equal the chunk expected at their place, byte for byte."""
    runs = []
    for x in chunks or ():
        stop = x["place"] + x["chunk"].count(b"\n") + 1
        if b"\n".join(lines[x["place"]:stop]) == x["chunk"]:
            runs.append((x["place"], stop))
    return runs


def short_passages(lines: list[bytes], runs: list[tuple[int, int]]) -> list[tuple[int, bytes]]:
    """Two neighbouring lines at twice the number of the first, and long lines at one more.

    What lies within one removed run is left out; an equal passage before it stays.
    """
    inside = {j for lo, hi in runs for j in range(lo, hi)}
    within = {j for lo, hi in runs for j in range(lo, hi - 1)}
    found = [(2 * j, a + b"\n" + b) for j, (a, b) in enumerate(zip(lines, lines[1:])) if j not in within]
    return found + [(2 * j + 1, x) for j, x in enumerate(lines)
                    if len(x) > 2 * LONG and j not in inside and len(x.split()) > LONG]


def _passages(texts: DataFrame) -> DataFrame:
    """Row, key, place and hash of the short passages that removed chunks leave."""
    def run(batches):
        for batch in batches:
            owner, places, passages = [], [], []
            for i, (text, chunks) in enumerate(zip(batch.column("text").to_pylist(), batch.column("chunks").to_pylist())):
                lines = text_lines((text or "").encode())
                found = short_passages(lines, removed_runs(lines, chunks))
                owner += [i] * len(found)
                places += [j for j, _ in found]
                passages += [x for _, x in found]
            at, halves = pa.array(owner, pa.int64()), _digests(passages)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(at), batch.column("row_key").take(at), pa.array(places, pa.int32()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["row", "row_key", "place", "hash", "check"])

    return texts.mapInArrow(run, "row long, row_key long, place int, hash long, check long")


def without_lines(text: bytes, gone: set[int]) -> tuple[bytes, int]:
    """The text without these of its lines, and the number of gaps that leaves."""
    stay, number, gaps, cut = [], -1, 0, False
    for line in text.split(b"\n"):
        if line and not line.isspace():
            number += 1
            gaps += number in gone and not cut
            cut = number in gone
        if not cut:
            stay.append(line)
    return b"\n".join(stay), gaps


def _first(passages: DataFrame, *by: str) -> DataFrame:
    """The first place of every passage that occurs more than once."""
    return passages.groupBy(*by).agg(F.count("*").alias("n"), F.min(F.struct("row_key", "row", "place")).alias("first")).where(
        "n > 1").select(*by, F.col("first.row").alias("first_row"), F.col("first.place").alias("first_place"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and their number as removed_chunks.

    The copy in the row with the smallest ``key`` (an integer; null first) stays, and in that
    row the first. Rows with equal key and text count as one, and all of them are kept and cut
    alike. A row whose text is gone entirely keeps an empty text. Null texts stay null.
    """
    columns = [c for c in docs.columns if c != "removed_chunks"]
    # One exchange of the texts serves all three joins, so every branch takes all columns.
    rows = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("row"), F.col(key).cast("long").alias("row_key"),
                       F.col(text).alias("text"), F.struct(*(c for c in columns if c != text)).alias("rest"))
    chunks = _chunks(rows.select("row", "row_key", "text"))
    wanted = _first(chunks, "hash").groupBy("first_row").agg(F.collect_set("first_place").alias("wanted"))
    known = _first_chunks(rows.join(wanted.withColumnRenamed("first_row", "row"), "row", "left")).dropDuplicates(["hash"])
    copies = chunks.join(known, "hash").where("row <> first_row or place <> first_place")
    texts = rows.join(copies.groupBy("row").agg(F.collect_set(F.struct("place", "chunk")).alias("chunks")), "row", "left")
    passages = _passages(texts)
    repeated = passages.join(_first(passages, "hash", "check"), ["hash", "check"]).where("row <> first_row or place <> first_place")
    marked = texts.join(repeated.groupBy("row").agg(F.collect_set("place").alias("places")), "row", "left")

    def cut(batches):
        for batch in batches:
            new, counts = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64)
            changed = batch.column("chunks").is_valid().to_numpy(False) | batch.column("places").is_valid().to_numpy(False)
            for i in np.flatnonzero(changed).tolist():
                data, places = new[i].encode(), batch.column("places")[i].as_py() or ()
                gone = {j for lo, hi in removed_runs(text_lines(data), batch.column("chunks")[i].as_py()) for j in range(lo, hi)}
                gone |= {p // 2 for p in places} | {p // 2 + 1 for p in places if p % 2 == 0}
                data, counts[i] = without_lines(data, gone)
                new[i] = data.decode()
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(new, pa.string()), pa.array(counts)], ["rest", "text", "n"])

    result = marked.mapInArrow(cut, T.StructType([marked.schema["rest"], T.StructField("text", T.StringType()), T.StructField("n", T.LongType())]))
    return result.select(*(F.col("text").alias(c) if c == text else F.col("rest")[c].alias(c) for c in columns), F.col("n").alias("removed_chunks"))


def deduplicated_documents(spark, folder: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
