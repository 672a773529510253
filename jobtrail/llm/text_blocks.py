"""Vectorised word scanning over Arrow string columns.

Texts are read as the UTF-8 bytes that Arrow already holds, so words are found and
hashed with array operations instead of one Python call per word. Every helper takes
whole texts; a block only bounds how many texts are held in working arrays at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true inside the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# A word is a run of bytes that are not blanks (space, tab, and the line breaks up to CR).
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# A term is a run of ASCII letters and digits and of any non-ASCII characters.
TERM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_powers: list[np.ndarray] = []


@dataclass
class TextBlock:
    """Texts of some rows: their bytes end to end, and where each text starts."""

    first: int
    rows: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return self.starts[1:]


@dataclass
class Words:
    """Word positions in a block; ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``limit`` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield TextBlock(low, high - low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high
    # Workers are kept for later tasks; what Arrow has freed goes back to the machine.
    pa.default_memory_pool().release_unused()


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all other characters stay."""
    return _LOWER[data]


def find_words(block: TextBlock, inside: np.ndarray) -> Words:
    """Runs of bytes of the class ``inside``; a run never spans two texts."""
    n = len(block.data)
    mask = np.zeros(n + 1, bool)
    mask[:n] = inside[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.starts] = True
    starts, stops = mask.copy(), mask.copy()
    starts[1:] &= ~mask[:-1] | edge[1:]
    stops[:-1] &= ~mask[1:] | edge[1:]
    begin, end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    return Words(begin, end, np.searchsorted(begin, block.starts))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from one running sum over the block."""
    n = len(data)
    if not _powers or len(_powers[0]) <= n:
        size = max(n, BLOCK_BYTES) + 1
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base)]), dtype=np.uint64)
                      for base in (_BASE, _INVERSE)]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[0][:n], out=total[1:])
    return scramble((total[end] - total[begin]) * _powers[1][begin] + (end - begin).astype(np.uint64))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` values in a row, one per possible first value."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, np.uint64(size), np.uint64)
    for i in range(size):
        out = scramble(out * _BASE + hashes[i:i + n])
    return out
