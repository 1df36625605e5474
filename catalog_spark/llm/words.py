"""Words and shingles of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return; A-Z are lower-cased. Texts are hashed from the bytes of the column, without
a Python object per word, in slices of bounded size, so a very long text costs memory in
proportion to itself only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Word hashes of some texts in order; text i has hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def squeezed(values: np.ndarray) -> bytes:
    """The length and the compressed bytes of an array, first bytes of all values first."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def restored(packed: bytes, kind) -> np.ndarray:
    n, size = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).reshape(-1).view(kind)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of runs of whole texts; a null text is empty."""
    column = (pc.fill_null(column, "") if column.null_count else column).cast(pa.large_string())
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rolling-hash sums before each byte, and the factors that make them position-free."""
    if len(_powers[0]) <= len(data):
        n = max(len(data) + 1, SLICE_BYTES + 1)
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers[0][:len(data)], out=sums[1:])
    return sums, _powers[1]


def span_hashes(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray,
                ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [starts, ends), equal for equal bytes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def words_of(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> Words:
    """Hash the words of the texts that ``offsets`` cut ``data`` into."""
    inside = in_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(*prefix_sums(data), starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i:i + n]
    return mixed(out)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted distinct ``size``-word shingle hashes of each text.

    A shorter text has its whole word sequence as its only shingle; without words it has none.
    """
    runs = run_hashes(words.hashes, size)
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if hi - lo >= size:
            found = np.sort(runs[lo:hi - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield run_hashes(words.hashes[lo:hi], hi - lo) if hi > lo else runs[:0]
