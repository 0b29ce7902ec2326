"""Byte-level BPE encoding and decoding with vectorised splitting.

A text is cut into slices (words, numbers, runs of symbols, white space) before
pairs are merged within each.  The cuts come from a small automaton that reads
one class per code point.  Running an automaton looks sequential, but its steps
are functions from state to state, and composing functions is associative: the
states at all places are a prefix scan.  Every composition that can occur has a
number, so the scan is one table lookup per code point, in many lanes at once.

Slices are merged with the ranks of a vocabulary and remembered, since most
recur; those not seen before are merged many at a time.  Each token keeps the
offset of its last byte in the text.
"""

from __future__ import annotations

import base64
import heapq
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_texts
from .words import ranges, text_bytes

#: Slices whose tokens a task remembers, and bytes of the longest that are merged many at a time and remembered.
REMEMBERED, SHORT = 1 << 19, 32
#: Bytes of consecutive texts that are handled at once; a longer text is handled on its own.
GROUP = 1 << 22
#: Bytes that are split, and slices that are looked up, at once.
CHUNK, PIECES = 1 << 20, 1 << 20
_NO_PAIR = np.int32(1 << 30)

# Classes of code points.  Apostrophes start English endings ('s 't 'm 'd 're 've 'll), so their letters stand apart.
_LETTER, _STMD, _RV, _E, _L, _NUMBER, _SPACE, _WHITE, _QUOTE, _OTHER, _END = range(11)
# What the slice at hand is.  FRESH: the next code point starts one.  The last three may become an ending.
_FRESH, _WORD, _DIGITS, _SYMBOLS, _BLANK_SPACE, _BLANK, _AFTER_QUOTE, _AFTER_RV, _AFTER_L = range(9)
# Where a slice starts: at this code point, or at the one before.
_HERE, _BACK = 1, 2


def _step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and which slices start with this code point in view."""
    if kind == _END:  # all white space before the end of a text is one slice
        return _FRESH, _BACK if state in (_AFTER_RV, _AFTER_L) else 0
    if state == _AFTER_QUOTE and kind == _STMD or state == _AFTER_RV and kind == _E or state == _AFTER_L and kind == _L:
        return _FRESH, 0
    if state == _AFTER_QUOTE and kind in (_RV, _L):
        return _AFTER_RV if kind == _RV else _AFTER_L, 0
    back = 0
    if state in (_AFTER_RV, _AFTER_L):  # no ending after all: the letter before starts a word
        state, back = _WORD, _BACK
    elif state == _AFTER_QUOTE:
        state = _SYMBOLS
    if kind in (_SPACE, _WHITE):
        following = _BLANK_SPACE if kind == _SPACE else _BLANK
        return following, back | (0 if state in (_BLANK_SPACE, _BLANK) else _HERE)
    own = _DIGITS if kind == _NUMBER else _SYMBOLS if kind in (_QUOTE, _OTHER) else _WORD
    if state == _BLANK_SPACE:  # one space goes with what follows it
        return own, _BACK
    if state == own:
        return own, back
    if state == _BLANK:  # the last white space before other text stands alone
        back = _BACK
    return _AFTER_QUOTE if kind == _QUOTE else own, back | _HERE


@cache
def _scan_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of steps, numbered: a class's number, the table of products, where each leads, and the starts."""
    states, kinds = range(9), range(11)
    found = {tuple(states): 0}
    steps = [tuple(_step(s, k)[0] for s in states) for k in kinds]
    queue = list(found)
    for f in queue:
        for g in steps:
            if (h := tuple(g[x] for x in f)) not in found:
                found[h] = len(found)
                queue.append(h)
    leads = np.array(queue, np.uint8)
    product = np.array([[found[tuple(g[x] for x in f)] for g in queue] for f in queue], np.uint16)
    starts = np.array([[_step(s, k)[1] for k in kinds] for s in states], np.uint8)
    return np.array([found[g] for g in steps], np.uint16), product, leads, starts


def _states(kinds: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """The state before each code point, from the ``state`` before the first, and the one after the last."""
    number, product, leads, _ = _scan_tables()
    width = math.isqrt(len(kinds)) + 1
    lanes = -(-len(kinds) // width)
    steps = np.zeros(width * lanes, np.uint16)  # number 0 changes nothing
    steps[:len(kinds)] = number[kinds]
    steps = np.ascontiguousarray(steps.reshape(lanes, width).T)
    before = np.empty_like(steps)
    reached = np.zeros(lanes, np.uint16)
    for i in range(width):
        before[i] = reached
        reached = product[reached, steps[i]]
    first = np.empty(lanes, np.uint8)
    for lane, f in enumerate(reached.tolist()):
        first[lane] = state
        state = int(leads[f, state])
    return leads[before, first].T.reshape(-1)[:len(kinds)], state


@cache
def _classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables of the library whose tokens these are."""
    import tiktoken

    bytes_only = {bytes([i]): i for i in range(256)}
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, _OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER), (r"\s", _WHITE)):
        members = tiktoken.Encoding(kind, pat_str=pattern, mergeable_ranks=bytes_only, special_tokens={}).encode_ordinary(points)
        classes[np.frombuffer(bytes(members).decode().encode("utf-32-le"), np.uint32)] = kind
    for letters, kind in (("stmd", _STMD), ("rv", _RV), ("e", _E), ("l", _L), (" ", _SPACE), ("'", _QUOTE)):
        classes[[ord(x) for x in letters]] = kind
    return classes


def slice_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes at which slices start, in consecutive UTF-8 texts that end before the bytes ``ends``."""
    starts, classes, ends = _scan_tables()[3], _classes(), np.unique(ends)
    found, state, at, last = np.zeros(len(data), bool), _FRESH, 0, 0
    while at < len(data):
        stop = min(at + CHUNK, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop -= 1
        part = data[at:stop]
        first = np.flatnonzero(part & 0xC0 != 0x80)
        kinds = classes[np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)]
        edges = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, stop, "right")]
        kinds = np.insert(kinds, np.searchsorted(first, edges - at), _END)
        before, state = _states(kinds, state)
        marks = starts[before, kinds]
        real = kinds != _END
        own = np.cumsum(real) - real
        place = np.concatenate([[last], first + at])
        found[place[own[marks & _HERE != 0] + 1]] = True
        found[place[own[marks & _BACK != 0]]] = True
        at, last = stop, place[-1]
    return np.flatnonzero(found)


class Vocabulary:
    """Byte-level BPE by a file of ranks: lines of a token in base 64 and its number."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self._starts, self._letters = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(self.tokens), np.uint8)
        pairs = {(a << 32) + b: rank for token, rank in self.ranks.items() for i in range(1, len(token))
                 if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[p] for p in self._pairs.tolist()], np.int32)
        self._bytes = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self._byte_pairs = self._rank(np.repeat(self._bytes, 256), np.tile(self._bytes, 256))
        self._known: dict[bytes, bytes] = {}

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that joins two neighbours; a number below 0 is no token."""
        key = (a.astype(np.int64) << 32) + b
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where((self._pairs[at] == key) & (a >= 0) & (b >= 0), self._pair_ranks[at], _NO_PAIR)

    def _merge_short(self, pieces: list[bytes]) -> None:
        """Merge pieces of about the same length side by side: each turn joins the best pair of every one."""
        size = np.array([len(p) for p in pieces])
        width = int(size.max()) + 1
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < size[:, None], self._bytes[data], np.int32(-1))
        ranks = np.where(np.arange(1, width) < size[:, None], self._byte_pairs[data[:, :-1].astype(np.int32) * 256 + data[:, 1:]], _NO_PAIR)
        rows, done = np.arange(len(pieces)), ids.copy()
        while len(rows):
            at = ranks.argmin(1)
            here = np.arange(len(rows))
            best = ranks[here, at]
            go = best < _NO_PAIR
            if not go.all():
                done[rows[~go]] = ids[~go]
                rows, ids, ranks, at, best, here = rows[go], ids[go], ranks[go], at[go], best[go], here[:go.sum()]
            after = np.arange(width - 1) > at[:, None]
            ids[:, :-1] = np.where(after, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(after[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NO_PAIR
            ids[here, at] = best
            ranks[here, at] = self._rank(ids[here, at], ids[here, at + 1])
            left = at > 0
            ranks[here[left], at[left] - 1] = self._rank(ids[here[left], at[left] - 1], ids[here[left], at[left]])
        counts = 4 * (done >= 0).sum(1)
        for piece, row, n in zip(pieces, done.astype("<u4"), counts.tolist(), strict=True):
            self._known[piece] = row.tobytes()[:n]

    def merged(self, piece: bytes) -> bytes:
        """Join the neighbours of lowest rank, the leftmost first, until none has a rank."""
        rank, n = self.ranks.get, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, at, stop = heapq.heappop(pairs)
            middle = end[at]
            if middle <= at or middle >= n or end[middle] != stop:
                continue  # one of the two has been joined to another since
            end[at], end[middle] = stop, 0
            if stop < n:
                before[stop] = at
                if (r := rank(piece[at:end[stop]])) is not None:
                    heapq.heappush(pairs, (r, at, end[stop]))
            if at and (r := rank(piece[before[at]:stop])) is not None:
                heapq.heappush(pairs, (r, before[at], stop))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at:end[at]]])
            at = end[at]
        return np.array(ids, "<u4").tobytes()

    def _learn(self, pieces: set[bytes]) -> None:
        whole = {p: self.ranks[p] for p in pieces if p in self.ranks}
        self._known |= {p: rank.to_bytes(4, "little") for p, rank in whole.items()}
        rest = sorted(pieces - whole.keys(), key=len)
        for a in range(0, len(rest), 4096):
            if len(rest[min(a + 4096, len(rest)) - 1]) <= SHORT:
                self._merge_short(rest[a:a + 4096])
            else:
                self._known |= {p: self.merged(p) for p in rest[a:a + 4096]}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of consecutive UTF-8 texts, ``data[offsets[i]:offsets[i + 1]]``, and where each text's begin.

        No part of a text counts as a special token.
        """
        base = int(offsets[0])
        data, offsets = data[base:offsets[-1]], offsets - base
        starts, raw = slice_starts(data, offsets), data.tobytes()
        cuts = np.append(starts, len(raw))
        found, counts = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)]
        for a in range(0, len(starts), PIECES):
            edges = cuts[a:a + PIECES + 1]
            here = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(raw)])
            distinct = here.dictionary_encode()
            pieces, each = distinct.dictionary.to_pylist(), distinct.indices.to_numpy()
            if len(self._known) > REMEMBERED:
                self._known.clear()
            self._learn({p for p in pieces if p not in self._known})
            tokens = [self._known[p] for p in pieces]
            size = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
            places, _ = ranges((np.cumsum(size) - size)[each], size[each])
            found.append(np.frombuffer(b"".join(tokens), "<u4")[places])
            counts.append(size[each])
        return np.concatenate(found), np.cumsum(np.concatenate(counts))[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that tokens stand for."""
        return self._letters[ranges(self._starts[ids], self.sizes[ids])[0]].tobytes()


@cache
def vocabulary(ranks_file: str) -> Vocabulary:
    """The vocabulary of a file, read once in each Python process."""
    return Vocabulary(ranks_file)


def _groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive rows of about ``GROUP`` bytes; a longer text is a group of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP, "right")) - 1)
        yield row, stop
        row = stop


def encoded(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokens of every document: ``doc_id, ids, ends``; a null text counts as empty.

    ``ends[i]`` is the number of UTF-8 bytes up to the end of token ``i``, so a run of
    tokens can be traced to its place in the text.  Each row gets a result, also where
    ``doc_id`` is null or repeated; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks_file)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for row, stop in _groups(offsets):
                ids, first = words.encode(data, offsets[row:stop + 1])
                ends = np.cumsum(words.sizes[ids]) - np.repeat(offsets[row:stop] - offsets[row], np.diff(first))
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x)) for x in (ids.view(np.int32), ends)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, stop - row), *lists], ["doc_id", "ids", "ends"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(docs, run, "doc_id long, ids array<int>, ends array<long>")


def decoded(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """The bytes of every row's ``ids``: ``doc_id, n_tokens, ids`` (as little-endian unsigned 32-bit numbers) and ``data``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks_file)
        for batch in batches:
            ids = [np.asarray(row.values, "<u4") for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
                 pa.array([words.decode(i) for i in ids], pa.binary())], ["doc_id", "n_tokens", "ids", "data"])

    return map_texts(tokens.select("doc_id", "ids"), run, "doc_id long, n_tokens long, ids binary, data binary")
