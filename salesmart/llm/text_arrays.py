"""Whole Arrow text columns as flat byte arrays: words, lines and their hashes.

Words are runs of anything but ASCII white space, as in
``[^\\x20\\x09-\\x0D]+``; those bytes never occur inside a longer UTF-8
character, so the search works on bytes.  Everything is vectorised over many
rows at once, and memory stays near a fixed multiple of ``SLICE_BYTES``
unless one text alone is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time, and bytes hashed at a time.
SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every other."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_UP, _DOWN = _powers(_FACTOR, HASH_BYTES * 2), _powers(_INVERSE, HASH_BYTES * 2)


@dataclass(frozen=True)
class Texts:
    """Some consecutive rows: their bytes end to end, and where each row starts and ends."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> Spans:
        """Every word, in text order."""
        return self._runs(~_SPACE[self.data])

    def lines(self) -> Spans:
        """Every ``\\n``-separated line that is not empty."""
        return self._runs(self.data != 10)

    def _runs(self, inside: np.ndarray) -> Spans:
        """Longest runs of marked bytes that stay within one row."""
        if not len(inside):
            return Spans(self, *(np.zeros(0, np.int64),) * 3)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        start = np.flatnonzero(starts)
        return Spans(self, start, np.flatnonzero(ends) + 1,
                     np.searchsorted(self.offsets, start, side="right") - 1)

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each row."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass(frozen=True)
class Spans:
    """Pieces of some texts: first byte, end byte and row of each, in order."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes, equal for equal bytes anywhere.

        A polynomial over the bytes, read off one running sum, so the cost
        doesn't depend on how the bytes are cut into spans.
        """
        out = np.empty(len(self), np.uint64)
        at = 0
        while at < len(self):
            low = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, low + HASH_BYTES, side="right")))
            length = int(self.end[to - 1] - low)
            up, down = (_UP, _DOWN) if length < len(_UP) else (
                _powers(_FACTOR, length + 1), _powers(_INVERSE, length + 1))
            sums = np.zeros(length + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.texts.data[low:low + length]] * up[:length], out=sums[1:])
            first, last = self.start[at:to] - low, self.end[at:to] - low
            out[at:to] = (sums[last] - sums[first]) * down[first]
            at = to
        return mixed(out)

    def counts(self) -> np.ndarray:
        """Number of spans in each row."""
        return np.bincount(self.row, minlength=len(self.texts))


def text_slices(column: pa.Array) -> Iterator[Texts]:
    """A text column as byte arrays of about ``SLICE_BYTES``; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield Texts(data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row], row)
        row = to


def window_hashes(spans: Spans, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` consecutive spans of one row, and its first span."""
    if len(spans) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(spans) - size + 1
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total = total * np.uint64(_FACTOR) + hashes[step:step + count]
    first = np.flatnonzero(spans.row[:count] == spans.row[size - 1:])
    return mixed(total[first]), first


def repeats(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its row holds an equal one earlier, and whether anywhere else."""
    order = np.lexsort((hashes, row))
    same = (row[order][1:] == row[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    earlier, anywhere = np.zeros(len(row), bool), np.zeros(len(row), bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return earlier, anywhere
