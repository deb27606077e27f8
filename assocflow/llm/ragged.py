"""Texts of an Arrow column as flat byte arrays, with vectorised splitting and hashing of words.

Word patterns that name only ASCII bytes can be decided byte by byte, because every byte of a
longer UTF-8 character is 0x80 or more.  All helpers take whole texts in blocks of about a
megabyte, so the temporary arrays stay small however many rows an Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: Words end at space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
NOT_ALPHANUMERIC = np.array(
    [not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)]
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(2 * BLOCK_BYTES, n + 1)
    if size == 2 * BLOCK_BYTES:
        if size not in _tables:
            _tables[size] = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
        return _tables[size]
    return _powers(_MULTIPLIER, size), _powers(_INVERSE, size)


@dataclass
class Block:
    """Consecutive texts of one batch: rows ``first`` up to ``first + len(bounds) - 1``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts, about ``max_bytes`` at a time; null counts as an empty text."""
    if len(column) == 0:
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        hi = min(hi, len(column))
        yield Block(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def split_words(block: Block, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row (within the block) of every word, in text order."""
    n = len(block.data)
    if n == 0:
        none = np.empty(0, np.int64)
        return none, none, none
    inside = ~separator[block.data]
    before = np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, inside[1:]
    edges = block.bounds
    before[edges[edges < n]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(edges, starts, "right") - 1


class ByteHashes:
    """Hashes of any stretch of a block's bytes, each from two look-ups in a running sum."""

    def __init__(self, block: Block, fold_case: bool) -> None:
        n = len(block.data)
        powers, self._inverse = _power_tables(n)
        self._sum = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTE)[block.data] * powers[:n], out=self._sum[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes from each start up to its end."""
        value = (self._sum[ends] - self._sum[starts]) * self._inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of a start and a length, one after the other."""
    total = int(lengths.sum())
    if total == 0:
        return np.empty(0, np.int64)
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift


#: Sentences end at a full stop, exclamation mark, question mark or line feed.
SENTENCE_END = np.isin(np.arange(256), [0x2E, 0x21, 0x3F, 0x0A])


def sentence_starts(block: Block, starts: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Positions, among the words of a block, of the first word of every sentence."""
    closed = np.cumsum(SENTENCE_END[block.data])[starts] if len(starts) else starts
    return np.flatnonzero(np.r_[True, (closed[1:] != closed[:-1]) | (row[1:] != row[:-1])][: len(starts)])
