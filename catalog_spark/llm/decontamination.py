"""Finding benchmark items in documents, also where a few words were changed.

Edit distance between words is mapped to Hamming distance by a random walk: at each step the
walk writes the word it stands on, and a random bit of that word and step tells whether it
moves on. Two texts a few edits apart soon walk in step again. A repetition samples a few of
the written words as a key, and windows of a document and items with equal keys are
candidates; as many repetitions follow as the wanted recall needs. Edit distance then decides.

Each edit destroys at most two of an item's word pairs, so only windows with enough pairs of
the benchmark are walked at all. Items of a few words are found by the hash of their exact
sequence of words. The benchmark goes to the documents in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_spark.llm.words import mixed, run_hashes, text_slices, words_of

#: Edits, as a share of an item's words, up to which a passage counts as the item.
EDITS = 0.2
#: Share of passages at that distance that the repetitions find at least.
RECALL = 0.99
#: Items with fewer words leave no room for edits and are looked for word by word.
LEAST_WORDS = 8
#: Words sampled for a key.
SAMPLED = 3
#: Bytes of benchmark text that travel to the documents at a time.
BLOCK_BYTES = 1 << 23
#: Windows that are walked at a time.
HELD = 20_000
_LETTERS = np.array([x >= 128 or chr(x).isalnum() for x in range(256)])


class Group(NamedTuple):
    """Items of about one length with their keys, in order, for each repetition."""

    size: int
    longest: int
    pairs_needed: int
    keys: list[tuple[np.ndarray, np.ndarray]]


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]
    pairs: np.ndarray
    groups: list[Group]
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # per number of words: hashes in order, and their items


def padded(texts: list[np.ndarray], width: int) -> np.ndarray:
    """A row of ``width`` words for each text, cut or filled up with zeros."""
    out = np.zeros((len(texts), width), np.uint64)
    for row, words in zip(out, texts):
        row[:len(words)] = words[:width]
    return out


def walked_keys(windows: np.ndarray, size: int, repetition: int) -> np.ndarray:
    """The key of each window: words that a walk from its start writes at a few steps."""
    random = np.random.Generator(np.random.PCG64([size, repetition]))
    steps = _steps(size)
    sampled = set(random.choice(steps, SAMPLED, replace=False).tolist())
    salts = random.integers(0, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    words, at = windows.ravel(), np.arange(len(windows), dtype=np.uint64) * np.uint64(windows.shape[1])
    key = np.zeros(len(windows), np.uint64)
    for step in range(max(sampled) + 1):
        word = words[at.view(np.int64)]
        if step in sampled:
            key = mixed(key * np.uint64(31) + word)
        at += (word * salts[step]) >> np.uint64(63)
    return key


def _steps(size: int) -> int:
    """Steps from which words are sampled; a walk gets about half as many words far."""
    return int(1.6 * size)


def _repetitions(items: list[np.ndarray], size: int) -> int:
    """Repetitions that find the wanted share of items after as many edits as allowed, by trial."""
    random = np.random.Generator(np.random.PCG64(size))
    plain, edited = (items * (1 + 200 // len(items)))[:200], []
    for words in plain:
        words = words.tolist()
        for _ in range(int(EDITS * len(words))):
            i, kind = int(random.integers(len(words))), random.integers(4)
            words[i:i + (kind != 1)] = [] if kind == 2 else [int(random.integers(1 << 62))]  # mostly replaced
        edited.append(np.array(words, np.uint64))
    plain, edited = padded(plain, _steps(size)), padded(edited, _steps(size))
    same = np.stack([walked_keys(plain, size, r) == walked_keys(edited, size, r) for r in range(64)], 1)
    found = np.logical_or.accumulate(same, 1).mean(0) >= RECALL
    if found.any():
        return int(found.argmax()) + 1
    return int(np.ceil(np.log(1 - RECALL) / np.log(1 - max(0.02, same.mean()))))


def prepared(ids: list, texts: list[str]) -> Items:
    """Index benchmark items for the search."""
    words = [words_of(np.frombuffer(x, np.uint8), np.array([0, len(x)]), _LETTERS).hashes
             for x in ((text or "").encode() for text in texts)]
    groups, short, sizes = [], {}, np.array([len(w) for w in words], int)
    for n in range(1, LEAST_WORDS):
        own = np.flatnonzero(sizes == n)
        if len(own):
            hashes = np.concatenate([run_hashes(words[i], n) for i in own])
            order = np.argsort(hashes, kind="stable")
            short[n] = hashes[order], own[order]
    size = LEAST_WORDS
    while size <= sizes.max(initial=0):
        longer = max(size + 1, int(size * 1.2))
        own = np.flatnonzero((sizes >= size) & (sizes < longer))
        if len(own):
            mine = [words[i] for i in own]
            keys = []
            for r in range(_repetitions(mine, size)):
                key = walked_keys(padded(mine, _steps(size)), size, r)
                order = np.argsort(key)
                keys.append((key[order], own[order]))
            needed = min(n - 1 - 2 * int(EDITS * n) for n in range(size, longer))
            groups.append(Group(size, longer - 1 + int(EDITS * (longer - 1)), needed, keys))
        size = longer
    long = [run_hashes(w, 2) for w in words if len(w) >= LEAST_WORDS]
    return Items(ids, words, np.unique(np.concatenate(long)) if long else np.zeros(0, np.uint64), groups, short)


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``wanted``, in the ordered ``keys``) of all equal pairs."""
    lo = np.searchsorted(keys, wanted)
    n = np.searchsorted(keys, wanted, "right") - lo
    at = np.repeat(np.arange(len(wanted)), n)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + lo[at]


def _short_items(items: Items, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first word, words) of each place where a text has an item of a few words."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for n, (keys, own) in items.short.items():
        at, key = _matches(keys, run_hashes(words, n))
        inside = text[at] == text[at + n - 1]
        at, key = at[inside], key[inside]
        yield from zip(text[at].tolist(), own[key].tolist(), (at - bounds[text[at]]).tolist(), [n] * len(at))


def edit_distances(item: np.ndarray, windows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest word edits from ``item`` to the beginning of each window, and the words it takes.

    ``windows`` has a row of words for each window, of which the first ``sizes`` count.
    """
    passage = windows[:, :int(len(item) * (1 + EDITS)) + 1]
    across = np.arange(passage.shape[1] + 1)
    row = np.broadcast_to(across, (len(windows), len(across))).copy()
    for i, word in enumerate(item, 1):
        new = np.full_like(row, i)
        new[:, 1:] = np.minimum(row[:, :-1] + (passage != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - across, 1) + across
    row[across > sizes[:, None]] = len(item) + len(across)
    length = row.argmin(1)
    return row[np.arange(len(row)), length], length


def _windows(items: Items, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Per group of items, the windows that may match: (text, first word, size, words)."""
    if not len(words) or not items.groups:
        return
    pairs = run_hashes(words, 2)
    hits = items.pairs[np.minimum(np.searchsorted(items.pairs, pairs), len(items.pairs) - 1)] == pairs
    hits = np.concatenate(([0], np.cumsum(hits)))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[text + 1]
    for i, group in enumerate(items.groups):
        stop = np.minimum(np.arange(len(words)) + group.longest, ends)
        starts = np.flatnonzero(hits[stop - 1] - hits >= group.pairs_needed)
        if len(starts):
            at = starts[:, None] + np.arange(group.longest)
            inside = at < stop[starts][:, None]
            yield i, (text[starts], starts - bounds[text[starts]], inside.sum(1),
                      np.where(inside, words[np.minimum(at, len(words) - 1)], 0))


def _same(items: Items, group: Group, windows: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(window, item, words, edits) of the windows that begin with an item."""
    found = []
    wide = np.pad(windows, ((0, 0), (0, max(0, _steps(group.size) - windows.shape[1]))))
    for r, (keys, own) in enumerate(group.keys):
        key = walked_keys(wide, group.size, r)
        at, item = _matches(keys, key)
        found.append(own[item] * len(windows) + at)
    which, window = np.divmod(np.unique(np.concatenate(found)), len(windows))
    for item in np.unique(which).tolist():
        mine = window[which == item]
        edits, length = edit_distances(items.words[item], windows[mine], sizes[mine])
        near = edits <= EDITS * len(items.words[item])
        yield mine[near], np.full(near.sum(), item), length[near], edits[near]


def search(items: Items, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """(text, item, first word, words, edits) of the best passage for each text and item in it."""
    held: dict[int, list] = {}
    best: dict[tuple[int, int], tuple[int, int, int]] = {}

    def compare(i):
        text, first, sizes, windows = (np.concatenate(x) for x in zip(*held.pop(i)))
        for window, item, length, edits in _same(items, items.groups[i], windows, sizes):
            for key, new in zip(zip(text[window].tolist(), item.tolist()),
                                zip(edits.tolist(), first[window].tolist(), length.tolist())):
                best[key] = min(best.get(key, new), new)

    for row, data, offsets in text_slices(texts):
        words = words_of(data, offsets, _LETTERS)
        for text, item, first, length in _short_items(items, words.hashes, words.bounds):
            key, new = (text + row, item), (0, first, length)
            best[key] = min(best.get(key, new), new)
        for i, (text, *rest) in _windows(items, words.hashes, words.bounds):
            held.setdefault(i, []).append((text + row, *rest))
            if sum(len(x[0]) for x in held[i]) > HELD:
                compare(i)
    for i in list(held):
        compare(i)
    return [(*key, first, length, edits) for key, (edits, first, length) in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark (item_id, text) in blocks of about ``BLOCK_BYTES``."""
    n = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for i in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).select("item_id", "text").collect()
        yield prepared([r.item_id for r in rows], [r.text for r in rows])


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, item_id, first_word, n_words, edits) for each benchmark item in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; ids are integers. The passage with
    the fewest edits counts, then the first; items under ``LEAST_WORDS`` words match without edits only. Null and empty texts contain nothing; a repeated row
    or item is reported each time. Words are runs of letters and digits, lower-cased in A-Z.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long"

    def run(items):
        def scan(batches):
            for batch in batches:
                rows = search(items, batch.column("text"))
                if rows:
                    at, item, *rest = (np.array(x, np.int64) for x in zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(at)), pa.array([items.ids[i] for i in item], pa.int64()),
                         *map(pa.array, rest)], ["doc_id", "item_id", "first_word", "n_words", "edits"])
        return scan

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return reduce(DataFrame.unionByName, (rows.mapInArrow(run(items), schema) for items in _blocks(benchmark)))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns."""
    def run(items, text):
        def scan(batches):
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[x[0] for x in search(items, batch.column(text))]] = False
                yield batch.filter(pa.array(keep))
        return scan

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(run(items, docs.columns.index("text")), docs.schema)
    return docs


def leaked_items(spark, folder: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
