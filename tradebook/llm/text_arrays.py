"""Texts of an Arrow batch as flat numpy arrays: bytes, words, word hashes and shingle sets.

Python runs once per batch, not once per word: words are found by comparing neighbouring bytes, and
a word's hash is the difference of two prefix sums. Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
"""Text that is worked on at once; a single longer document makes a larger chunk."""

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_SEED = np.random.default_rng(20160801)
_BYTE_VALUE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = int(_SEED.integers(2**40, 2**62)) | 5
_PLACE = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers = {"n": 0, "up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for `n` + 1 places."""
    if _powers["n"] < n:
        size = max(n, CHUNK_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with their texts as one byte array and the documents' offsets in it.

    A null text is an empty one.
    """
    column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "").cast(pa.large_string())
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, batch.num_rows)
        yield (
            batch.slice(first, last - first),
            data[offsets[first] : offsets[last]],
            offsets[first : last + 1] - offsets[first],
        )
        first = last


def string_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that gives the hash of the bytes at (start, length), for arrays of them."""
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=total[1:])
    return lambda start, length: mix((total[start + length] - total[start]) * down[start])


class Words:
    """The words of a chunk: `start` and `end` as byte places, and `first`, where each document's
    words begin (one more entry than documents)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = ASCII_SPACE):
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~separator[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.data, self.offsets = data, offsets

    def hashes(self, fold: np.ndarray = LOWER_ASCII) -> np.ndarray:
        """A 64-bit hash of each word after `fold` has been applied to its bytes."""
        up, down = _power_tables(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[fold][self.data] * up[: len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of `size` words and the documents' offsets among them; a document of
    fewer words, but not none, has its whole sequence as its only shingle."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    doc = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(offsets[-1]) - offsets[doc] + words.first[doc]
    end = words.first[doc + 1]
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total += np.where(at + k < end, padded[at + k] * _PLACE[k], np.uint64(0))
    return mix(total), offsets


def run_hashes(hashes: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` word hashes from each start on, by prefix sums, for long runs."""
    up, down = _power_tables(len(hashes))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mix((total[start + length] - total[start]) * down[start])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each document's distinct shingles, sorted; white space separates words and case is ignored."""
    words = Words(data, offsets)
    values, ends = shingles(words, words.hashes(), size)
    return [np.unique(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
