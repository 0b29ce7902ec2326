"""Vectorised word and word-window hashing over Arrow text columns.

Texts are handled as UTF-8 bytes, many documents at a time, so the cost per
word is a few numpy operations and no Python object.  A word's hash is a
polynomial over its bytes modulo 2**64, taken from a running sum; a window's
hash is the same polynomial over its words' hashes.  Equal words and equal
windows therefore get equal 64-bit names in every task, with no dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document is handled on its own.
SLICE_BYTES = 1 << 18

_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    return values


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


class _Powers:
    """Powers of an odd base and of its inverse, grown when a longer text comes."""

    def __init__(self, base: np.uint64):
        self.base, self.back = base, _inverse(base)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            with np.errstate(over="ignore"):
                size = max(n, 1 << 16)
                self.up = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, self.base))])
                self.down = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, self.back))])
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


@dataclass(frozen=True)
class WordRule:
    """Which bytes make up words, and whether A-Z counts as a-z."""

    is_word: np.ndarray
    values: np.ndarray


def _rule(word_bytes: np.ndarray, lower: bool) -> WordRule:
    return WordRule(word_bytes, _byte_values(lower))


def _not_space() -> np.ndarray:
    keep = np.ones(256, bool)
    keep[list(_SPACES)] = False
    return keep


def _letters_digits() -> np.ndarray:
    keep = np.zeros(256, bool)
    keep[0x30:0x3A] = keep[0x41:0x5B] = keep[0x61:0x7B] = keep[0x80:] = True
    return keep


#: Runs of bytes other than ASCII white space, as they are.
EXACT = _rule(_not_space(), lower=False)
#: The same runs with A-Z lower-cased.
FOLDED = _rule(_not_space(), lower=True)
#: Runs of ASCII letters (lower-cased), digits and anything beyond ASCII.
PLAIN = _rule(_letters_digits(), lower=True)


@dataclass
class Words:
    """The words of consecutive rows: ``first[i]:first[i+1]`` are those of row ``row + i``."""

    row: int
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)), offsets


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, rule: WordRule) -> np.ndarray:
    """Hash of each word.  A long text is hashed in slices that end between words, which leaves the hashes as they are."""
    if len(data) <= 2 * SLICE_BYTES or len(start) < 2:
        return _hash_slice(data, start, end, rule)
    found, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, "right")))
        first = start[at]
        found[at:stop] = _hash_slice(data[first:end[stop - 1]], start[at:stop] - first, end[at:stop] - first, rule)
        at = stop
    return found


def _hash_slice(data: np.ndarray, start: np.ndarray, end: np.ndarray, rule: WordRule) -> np.ndarray:
    up, down = _BYTES.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(rule.values[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def split_words(column: pa.Array, rule: WordRule) -> Iterator[Words]:
    """Words of every row, a slice of rows at a time.  Null and empty texts have none."""
    data, offsets = text_bytes(column)
    row, n = 0, len(column)
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        edge = offsets[row:stop + 1] - offsets[row]
        part = data[offsets[row]:offsets[stop]]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = rule.is_word[part]
        before = np.zeros(len(part) + 1, bool)
        before[1:] = inside[:-1]
        cut = before & inside
        starts = inside & ~before
        ends = before & ~inside
        joined = edge[cut[edge]]  # a word runs on from one document into the next
        starts[joined] = ends[joined] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        yield Words(row, np.searchsorted(start, edge), start, end, _hash_words(part, start, end, rule), part)
        row = stop


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive entries; runs may cross document borders."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    up, down = _WORDS.upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[width:] - total[:-width]) * down[:len(hashes) - width + 1] + np.uint64(width))


def range_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the entries from each ``start`` up to its ``end``."""
    up, down = _WORDS.upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def ranges(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers ``start[i] .. start[i]+length[i]-1``, and the ``i`` of each."""
    owner = np.repeat(np.arange(len(start)), length)
    first = np.cumsum(length) - length
    return start[owner] + np.arange(len(owner)) - first[owner], owner
