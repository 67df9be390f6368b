"""Words and word sequences of Arrow text columns as NumPy arrays.

Texts are handled as one run of UTF-8 bytes for a few thousand rows at a time, so
splitting and hashing cost a few array passes instead of Python steps for each word.
Hashes have 64 bits and do not depend on the row, task or machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, unless a single text is longer.
PIECE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
ORDER_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Everything but ASCII letters, digits and the bytes of other scripts.
PUNCTUATION = ~np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


class Words(NamedTuple):
    """Byte positions within the piece, row within the piece, and hash, for each word."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each row begins; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array, size: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and row bounds of pieces of about ``size`` bytes."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = WHITE_SPACE) -> Words:
    """Runs of bytes that are no ``gap``, with hashes that ignore the case of A-Z."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gap[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    starts[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * powers(BASE, len(data)), out=sums[1:])
    inverse = powers(np.uint64(pow(int(BASE), -1, 2**64)), len(data) + 1)
    code = mixed((sums[end] - sums[start]) * inverse[start])
    return Words(start, end, np.searchsorted(bounds, start, "right") - 1, code)


def grams(code: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words within a row, and the index of its first word."""
    last = len(code) - n + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(last, np.uint64)
    for k in range(n):
        total += code[k : k + last] * ORDER_VALUES[k]
    at = np.flatnonzero(row[:last] == row[n - 1 :])
    return mixed(total[at]), at


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)
