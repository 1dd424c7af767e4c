"""Vectorised views of whole texts inside a task: words, lines and their hashes.

A column of texts arrives as one Arrow array: a byte buffer with offsets.  The
helpers work on that buffer directly, so a task handles millions of words
without a Python object for each.  Texts are processed in pieces of about
``PIECE_BYTES``; only a single longer text makes a larger piece.

Words are runs of bytes other than the six ASCII white-space characters.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

_SPACE_BYTE = re.compile(rb"[\x20\x09-\x0D]")
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def word_blocks(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text in blocks of about ``size`` bytes that end before white space, so long texts need little memory."""
    start = 0
    while start < len(text):
        space = _SPACE_BYTE.search(text, start + size)
        stop = space.start() if space else len(text)
        yield text[start:stop]
        start = stop


def byte_flags(characters: str) -> np.ndarray:
    """A lookup table that is True at the bytes of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def _power_table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        grown = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        grown[0] = 1
        known = _powers[base] = np.multiply.accumulate(grown)
        if size > 4 * PIECE_BYTES:
            del _powers[base]  # one very long text: do not keep its table
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """Texts of one piece: their bytes, and where each text starts and ends."""

    data: np.ndarray
    bounds: np.ndarray
    first_row: int

    def __post_init__(self) -> None:
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many bytes have a True flag."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; equal bytes give equal hashes anywhere."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * _power_table(_BASE, len(self.data) + 1)[: len(self.data)], out=self._sums[1:])
        shifted = (self._sums[ends] - self._sums[starts]) * _power_table(_BASE_INVERSE, len(self.data) + 1)[starts]
        return mix(shifted + (ends - starts).astype(np.uint64))

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of True bytes, cut at text ends: text number, start and end of each."""
        if not len(inside):
            empty = np.zeros(0, np.int64)
            return empty, empty, empty
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(begins)
        return np.searchsorted(self.bounds, starts, "right") - 1, starts, np.flatnonzero(ends) + 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        upper = (self.data >= 65) & (self.data <= 90)
        return Texts(self.data + 32 * upper.astype(np.uint8), self.bounds, self.first_row)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and end of every word."""
        return self.spans(~_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, start and end of every non-empty line between line feeds."""
        return self.spans(self.data != 10)


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column, whole and in order; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + piece_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield Texts(data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row], row)
        row = stop


def blocks(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """Like ``pieces``, but a text that is much longer than a piece comes in several blocks, cut before white space."""
    for piece in pieces(column, piece_bytes):
        if len(piece.data) <= 4 * piece_bytes:
            yield piece
        else:
            for block in word_blocks(piece.data.tobytes(), piece_bytes):
                yield Texts(np.frombuffer(block, np.uint8), np.array([0, len(block)]), piece.first_row)


def window_hashes(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive items of one owner, and the run's first index."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mix(total[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """True at each key that occurs twice or more."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
