"""Vectorised work on many texts at once: blocks of bounded size, spans and their hashes.

A block is a slice of an Arrow batch. Its texts lie in one flat array, and a span is a
pair of positions in it, so words, shingles and substrings of all texts of a block are
found and hashed with a few numpy calls instead of a Python loop over words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = (2 << 20) - 1
_STEP = 0x9E3779B97F4A7C15
_MIX = 0xBF58476D1CE4E5B9
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts have at most `size` bytes together; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start, before = 0, 0
        while start < len(batch):
            stop = max(int(np.searchsorted(ends, before + size, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start, before = stop, int(ends[stop - 1])


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def column_of(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary column whose values are data[offsets[i]:offsets[i + 1]]; offsets count bytes."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true values that don't cross a text's edge."""
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        x = np.full(n, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits; one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(29))


class Hasher:
    """64-bit hashes of any spans of one flat array, from sums over its prefixes."""

    def __init__(self, values: np.ndarray, lower: bool = False, seed: int = 0):
        if lower:  # ASCII capitals count as small letters
            table = np.arange(256, dtype=np.uint8)
            table[65:91] += 32
            values = table[values]
        size = 1 << max(int(len(values)).bit_length(), 16)
        powers, self._inverse = _powers(size)
        if values.dtype == np.uint8:
            terms = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP + 2 * seed))[values]
        else:
            terms = mix((values.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP + 2 * seed))
        terms *= powers[:len(values)]
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(sums + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hashes of all spans of `size` values, by start."""
        count = max(len(self._sums) - size, 0)
        return mix((self._sums[size:] - self._sums[:count]) * self._inverse[:count] + np.uint64(size))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ... of every span, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum()), dtype=np.int64) + np.repeat(starts - before, lengths)


def distinct(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One span of each content, as its index, and for every span which of these it equals.

    Spans are told apart by hash; equal hashes are confirmed on the values themselves, and
    another hash is taken in the rare case that two contents share one.
    """
    lengths, seed = ends - starts, 0
    while True:
        _, first, code = np.unique(Hasher(values, seed=seed)(starts, ends), return_index=True, return_inverse=True)
        if np.array_equal(lengths[first][code], lengths) and np.array_equal(
                values[ranges(starts, lengths)], values[ranges(starts[first][code], lengths)]):
            return first, code
        seed += 1


class Memo:
    """Ids of words, learned once per distinct word and kept for later blocks.

    learn: gives for a list of words the ids of each, as little-endian unsigned 32-bit integers.
    Once `limit` words are kept, further words are learned again for each block that has them.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]], limit: int = 1_000_000):
        self._learn, self._limit = learn, limit
        self._known: dict[str, bytes] = {}

    def ids(self, text: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has. points: the code points of text."""
        first, code = distinct(points, starts, ends)
        words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        new = [word for word in words if word not in self._known]
        learned = dict(zip(new, self._learn(new), strict=True)) if new else {}
        found = [learned[word] if word in learned else self._known[word] for word in words]
        if len(self._known) < self._limit:
            self._known.update(learned)
        return spread(found, code, np.dtype("<u4"))


SPACE, LETTER, NUMBER, OTHER = range(4)


@lru_cache(maxsize=1)
def _kind_table() -> np.ndarray:
    names = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((names.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)), np.uint8)
    out[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return out


def kinds(points: np.ndarray) -> np.ndarray:
    """Kind of each code point: white space, letter, number or other."""
    return _kind_table()[points]


def code_points(texts: pa.Array, lower: bool = False) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts joined, their code points, and where each text starts and the last one ends. Null is empty.

    lower: turn ASCII capitals into small letters."""
    data = flat(texts)[0].tobytes()
    text = (data.lower() if lower else data).decode()
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def spread(values: list[bytes], code: np.ndarray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """values[code[0]], values[code[1]], ... in a row, and the length of each."""
    lengths = np.array([len(x) for x in values], np.int64) // kind.itemsize
    starts = np.cumsum(lengths) - lengths
    joined = np.frombuffer(b"".join(values), kind)
    return joined[ranges(starts[code], lengths[code])], lengths[code]
