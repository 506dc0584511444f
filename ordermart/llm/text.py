"""Vectorised work on the texts of an Arrow batch: byte blocks, substring digests, words."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def kept(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in a Python process, although each task brings its own copy of this code."""
    store = vars(sys.modules.setdefault("ordermart.llm.kept", types.ModuleType("ordermart.llm.kept")))
    if name not in store:
        store[name] = make()
    return store[name]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse modulo 2**64."""

    def powers(size: int) -> np.ndarray:
        factors = np.ones((2, size), np.uint64)
        factors[0, 1:], factors[1, 1:] = np.uint64(_MULTIPLIER), np.uint64(_INVERSE)
        return np.cumprod(factors, axis=1, dtype=np.uint64)

    # Only a text longer than a block needs more.
    both = kept("powers", lambda: powers(BLOCK_BYTES + 1)) if n <= BLOCK_BYTES + 1 else powers(n)
    return both[0, :n], both[1, :n]


class Block:
    """Some whole texts as one byte array; ``starts`` has one more entry than there are texts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, first: int):
        self.data, self.starts, self.first = data, starts, first
        self._sums = None

    def __len__(self) -> int:
        return len(self.starts) - 1

    def digests(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit digest of each byte range: equal bytes have equal digests wherever they lie."""
        if self._sums is None:
            powers, _ = _scales(len(self.data) + 1)
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * powers[:-1], out=self._sums[1:])
        _, inverses = _scales(len(self.data) + 1)
        return mix((self._sums[end] - self._sums[begin]) * inverses[begin] + (end - begin).astype(np.uint64))

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        """The index in this block of the text that holds each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every maximal run of bytes other than space and 0x09 to 0x0D.

        ``lower`` maps A-Z to a-z first, for the digests taken afterwards.
        """
        if lower:
            self.data = self.data + ((self.data >= 65) & (self.data <= 90)).astype(np.uint8) * np.uint8(32)
            self._sums = None
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        cut = np.zeros_like(inside)
        cut[self.starts] = True  # a word never runs on into the next text
        begin = np.flatnonzero(inside & (~before | cut))
        end = np.flatnonzero(before & (~inside | cut))
        return begin, end


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without copying, and the offsets of its texts (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), starts.astype(np.int64)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in order, as blocks of about ``size`` bytes; a longer text makes a block of its own."""
    if not len(column):
        return
    data, starts = texts(column)
    at = 0
    while at < len(starts) - 1:
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + size, side="right")) - 1)
        yield Block(data[starts[at] : starts[to]], starts[at : to + 1] - starts[at], at)
        at = to


def slices(batches: Iterator[pa.RecordBatch], size: int = 8 * BLOCK_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in order, cut so that each holds about ``size`` bytes of text, to bound what a task keeps in memory."""
    for batch in batches:
        _, starts = texts(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
