"""Word and n-gram hashes of whole Arrow text columns, without a Python loop over words.

A word is a maximal run of characters other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Every byte has a random 64-bit code, white
space has code 0, and a word's hash is the sum of its codes times powers of an odd base,
divided by the power at its first byte. That makes the hash depend on the bytes alone,
not on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_OTHER_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def byte_codes(separators: bytes, lower: bool = False) -> np.ndarray:
    """A code for each byte value, 0 for separators; ``lower`` gives A-Z the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


WORD_CODES = byte_codes(WHITE_SPACE)
LOWER_CODES = byte_codes(WHITE_SPACE, lower=True)
LINE_CODES = byte_codes(b"\n")


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, made as far as they are needed."""

    def __init__(self, base: int):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self._tables[0]) < n:
            size = max(n, SLICE_BYTES + 1)
            self._tables = []
            for base in self._bases:
                table = np.full(size, base, np.uint64)
                table[0] = 1
                self._tables.append(np.cumprod(table, dtype=np.uint64))
        return self._tables


_POWERS = {False: _Powers(_BASE), True: _Powers(_OTHER_BASE)}


def text_slices(column: pa.Array | pa.ChunkedArray,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields (first row, row after the last, UTF-8 bytes, byte offset of each row and of the
    end). A row is never cut, so one longer than the limit makes a slice of its own. Null
    texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    array = column.cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(array):
        after = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        after = min(max(after, first + 1), len(array))
        yield first, after, data[offsets[first]:offsets[after]], offsets[first:after + 1] - offsets[first]
        first = after


def part_hashes(data: np.ndarray, bounds: np.ndarray,
                codes: np.ndarray = WORD_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and the index of each row's first word (and the end).

    With other ``codes`` the parts are the runs between the bytes of code 0.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    values = codes[data]
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    powers, inverses = _POWERS[False].upto(len(data))
    values *= powers[:len(data)]
    sums = np.add.reduceat(values, starts) * inverses[starts]
    return mix(sums), np.searchsorted(starts, bounds)


def gram_hashes(words: np.ndarray, k: int, other: bool = False) -> np.ndarray:
    """Hash of the k consecutive words from each word on; ``other`` picks a second function.

    Runs across row borders too; ``inside`` tells which windows lie in one row.
    """
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverses = _POWERS[other].upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:len(words)], out=sums[1:])
    return mix((sums[k:] - sums[:n]) * inverses[:n])


def rows_of(firsts: np.ndarray) -> np.ndarray:
    """The row of every word, from the rows' first word indexes."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def inside(rows: np.ndarray, k: int) -> np.ndarray:
    """Whether the k words from each word on belong to one row."""
    return rows[:max(0, len(rows) - k + 1)] == rows[k - 1:]


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds (rows may be empty)."""
    sums = np.concatenate([np.zeros(1, np.float64 if values.dtype.kind == "f" else np.int64),
                           np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
