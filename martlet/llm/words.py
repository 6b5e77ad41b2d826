"""Splitting and hashing the words of whole Arrow text columns at once.

Texts stay in Arrow's byte buffer.  A table gives each byte of a word a random
64-bit code and separators none; a word's hash is the polynomial of its codes,
taken from one running sum over the buffer.  All word characters outside ASCII
count as word bytes, so UTF-8 needs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANK_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


class Words(NamedTuple):
    """The words of rows ``first`` to ``first + rows - 1`` of a column, in order."""

    first: int
    rows: int
    hashes: np.ndarray  # uint64
    row: np.ndarray  # of each word, from 0
    start: np.ndarray  # its bytes in ``data``
    end: np.ndarray
    data: np.ndarray  # the column's bytes


def byte_codes(separators: bytes) -> np.ndarray:
    """Codes of word bytes, 0 for ``separators``; A to Z have those of a to z."""
    codes = np.random.default_rng(20_240_601).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_part(data: np.ndarray, cuts: np.ndarray, codes: np.ndarray):
    """Hashes, starts and ends of the words of ``data``; none crosses a cut."""
    n = 1 << max(20, int(len(data) - 1).bit_length()) if len(data) else 0
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    coded = codes[data]
    inside = coded != 0
    joined = inside[1:] & inside[:-1]
    joined[cuts[(cuts > 0) & (cuts < len(data))] - 1] = False
    first, last = inside.copy(), inside
    first[1:] &= ~joined
    last[:-1] &= ~joined
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(coded * _powers(_BASE, n)[:len(data)], out=total[1:])
    h = (total[end] - total[start]) * _powers(pow(_BASE, -1, 1 << 64), n)[start]
    return mixed(h), start, end


def column_words(column: pa.Array, codes: np.ndarray, block: int = _BLOCK) -> Iterator[Words]:
    """The words of a string column in slices of whole rows of about ``block`` bytes.

    A longer text is a slice by itself, hashed in parts that end between words.
    Null texts have no words.
    """
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block, "right")) - 1)
        stop = min(stop, len(column))
        lo, hi, found = int(bounds[row]), int(bounds[stop]), []
        while lo < hi or not found:
            cut = hi
            if hi - lo > 2 * block:  # end a part at the next separator
                rest = codes[data[lo + block:hi]] == 0
                cut = lo + block + int(rest.argmax()) if rest.any() else hi
            h, s, e = _hash_part(data[lo:cut], bounds[row:stop] - lo, codes)
            found.append((h, s + lo, e + lo))
            lo = cut
        h, s, e = (np.concatenate(x) for x in zip(*found)) if len(found) > 1 else found[0]
        yield Words(row, stop - row, h, np.searchsorted(bounds[row:stop + 1], s, "right") - 1, s, e, data)
        row = stop


def run_starts(ids: np.ndarray) -> np.ndarray:
    """Where each run of equal values of a sorted array begins."""
    return np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.empty(0, np.int64)
