"""Word hashes of whole Arrow columns of text, without a Python loop over rows or words.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  Its hash is a polynomial over its
bytes, taken as a difference of prefix sums, so that the cost of a column is a
few passes over its bytes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_ORDER = np.random.default_rng(21).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, length: int) -> np.ndarray:
    known = _tables.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, PIECE_BYTES + 1), base, np.uint64)
        known[0] = 1
        _tables[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Piece(NamedTuple):
    """Consecutive rows of a text column: bytes, and where each row starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of a piece in order: hash, row within the piece, first byte, byte after the last."""

    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def pieces(column: pa.Array) -> Iterator[Piece]:
    """Cut a text column into runs of whole rows of about ``PIECE_BYTES`` (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Piece(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(piece: Piece) -> Words:
    """The words of each row of ``piece``."""
    data, offsets = piece.data, piece.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = inside[borders]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start])
    return Words(hashes, np.searchsorted(offsets, start, side="right") - 1, start, end)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive values from each position that has as many."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count] * _ORDER[0]
    for k in range(1, length):
        total += hashes[k : k + count] * _ORDER[k]
    return mixed(total)


def shingles(found: Words, length: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``length`` words and their rows, in row order.

    A row with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.bincount(found.row, minlength=rows)
    hashes = sequences(found.hashes, length)
    row = found.row[: len(hashes)]
    whole = row == found.row[length - 1 :] if len(hashes) else np.zeros(0, bool)
    hashes, row = hashes[whole], row[whole]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        firsts = np.concatenate([[0], np.cumsum(counts)])[short]
        extra = np.array([sequences(found.hashes[f : f + n], int(n))[0] + np.uint64(n) for f, n in zip(firsts, counts[short], strict=True)], np.uint64)
        hashes, row = np.concatenate([hashes, extra]), np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        hashes, row = hashes[order], row[order]
    return hashes, row
