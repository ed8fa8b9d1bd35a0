"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes other than the space and the control characters tab to
carriage return, with A-Z lower-cased. All work is on the UTF-8 bytes, where
those separators never occur inside a longer character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about `limit` bytes: (index of the first, bytes, text offsets).

    A text longer than the limit is a run of its own. Nulls come as empty texts.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x *= np.uint64(factor)
        x ^= x >> np.uint64(33)
    return x


#: Strings are hashed as polynomials over the whole numbers modulo this prime, with two bases.
_PRIME = 2**31 - 1
_BASES = (0x3C6EF372, 0x5BE0CD19)


def _folded(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2^63 as smaller ones, below 2^33, that are the same modulo the prime; changes `x`."""
    low = x & np.uint64(_PRIME)
    x >>= np.uint64(31)
    x += low
    return x


def _reduced(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2^63 modulo the prime; changes `x`."""
    x = _folded(_folded(x))
    return np.minimum(x, x - np.uint64(_PRIME), out=x)  # below zero wraps around to a large number


@cache
def _byte_values(lower: bool) -> np.ndarray:
    """A random value for each byte; with `lower`, A-Z have those of a-z."""
    values = np.random.default_rng(5).choice(_PRIME - 1, 256, replace=False).astype(np.uint64) + np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


#: Powers are kept for runs of bytes below these sizes; longer ones, of a single long text, are computed anew.
_LEAST_BITS, _USUAL_BITS = 20, 21


def _powers_of(base: int, size: int) -> np.ndarray:
    out = np.ones(size, dtype=np.uint64)
    n = 1
    while n < size:
        more = min(n, size - n)
        out[n : n + more] = _reduced(out[:more] * np.uint64(pow(base, n, _PRIME)))
        n += more
    return out


@cache
def _powers(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each base, its first powers and those of its inverse."""
    return [(_powers_of(base, size), _powers_of(pow(base, -1, _PRIME), size)) for base in _BASES]


class SubstringHashes:
    """Hashes of any substrings of a run of bytes; equal strings have equal hashes wherever they start."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        size = 1 << max(_LEAST_BITS, len(data).bit_length())
        powers = _powers(size) if size <= 1 << _USUAL_BITS else _powers.__wrapped__(size)
        values = _byte_values(lower)[data]
        self.sides = []
        for up, down in powers:
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(_folded(values * up[: len(data)]), out=sums[1:])
            self.sides.append((sums, down))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hash([_folded(sums[ends] - sums[starts]) * down[starts] for sums, down in self.sides], (ends - starts).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the string of this length at every place where one starts."""
        n = max(len(self.sides[0][0]) - length, 0)
        return self._hash([_folded(sums[length:] - sums[:n]) * down[:n] for sums, down in self.sides] if n else [np.zeros(0, np.uint64)] * 2, np.uint64(length))

    @staticmethod
    def _hash(products: list[np.ndarray], length: np.ndarray | np.uint64) -> np.ndarray:
        one, other = map(_reduced, products)
        other <<= np.uint64(31)
        other |= one
        other += length << np.uint64(32)
        return mixed(other)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word in order, and where each text's words begin and end among them."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    gap = _SEPARATOR[data]
    begins, ends = ~gap, ~gap
    begins[1:] &= gap[:-1]
    ends[:-1] &= gap[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # words end where texts do
    begins[inner] = ~gap[inner]
    ends[inner - 1] = ~gap[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return SubstringHashes(data, lower=True).of(first, last + 1), np.searchsorted(first, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `size` words, repeats included, and each text's bounds among them.

    A text with fewer words has its whole sequence as its one shingle, and a
    text without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    starts = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], n)
    length = np.repeat(np.minimum(counts, size), n)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = length.astype(np.uint64)
    for k in range(size):
        total = mixed(total) + np.where(length > k, padded[starts + k], np.uint64(0))
    return mixed(total), out_bounds
