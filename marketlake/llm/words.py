"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a maximal run of bytes that a byte table keeps. The hash of a word
is a sum of byte codes times powers of an odd number, so the hashes of all
words of a block come from one running sum over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
BLOCK_BYTES = 1 << 21


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A code per byte, 0 for ``separators``; A-Z share the codes of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


class Block(NamedTuple):
    """Words of consecutive rows; row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    data: np.ndarray  # the rows' UTF-8 bytes
    offsets: np.ndarray  # where each row begins in data
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row within the block of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers_of(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers_of(_BASE), powers_of(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and the offset of each row; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_blocks(texts: pa.Array, table: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The words of every whole text, in blocks of whole rows.

    A block holds about ``block_bytes``, or one row if that is longer.
    """
    data, offsets = text_buffers(texts)
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield _block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], table)
        row = end


def _block(row: int, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Block:
    size = len(data)
    codes = table[data]
    inside = codes != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    stops[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1

    powers, inverses = _powers(1 << max(21, size.bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(codes * powers[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return Block(row, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64).astype(np.uint64) | np.uint64(1)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, ignoring row bounds."""
    count = max(0, len(hashes) - width + 1)
    out = np.full(count, seed + width, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(29))) * _FACTORS[seed % 32] + hashes[i : i + count]
    return mix(out)


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each row's slice."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
