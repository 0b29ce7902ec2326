"""Repeated passages across a corpus, found by recompression.

Rounds of renaming shorten every text alike: a run of one symbol gets one
name, then neighbouring pairs do, where a symbol of the "left" half meets one
of the "right" half.  A name is a hash of what it stands for, so it is the same
in every document and task.  Which half a symbol belongs to changes from
round to round.  The names inside a passage depend on the passage alone; for
each symbol the span of words that settles it is carried along.

A window of words is represented by the smallest of the top symbols that it
settles, together with the words that settle it.  Neighbouring windows with the
same representative form a region.  Only representatives that occur more than once matter; regions whose whole content
repeats are settled by that, and the windows of the others are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import ROW_KEY, add_from, map_texts, maybe_in, row_key, saved
from .words import EXACT, Words, mix, range_hashes, ranges, split_words, window_hashes

#: Rounds of pair naming; symbols then stand for about 1.33 ** ROUNDS words.
ROUNDS = 4

_REGIONS = "array<struct<anchor: long, content: long, start: int, windows: int>>"


def _name_runs(sym, low, high, first):
    """One name for each run of equal symbols.  A run is settled by its neighbours too."""
    new = first.copy()
    new[1:] |= sym[1:] != sym[:-1]
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(sym)))
    end = at + length - 1
    name = np.where(length > 1, mix(sym[at] + mix(length.astype(np.uint64))), sym[at])
    opens, closes = first[at], np.append(first[at][1:], True)
    before, after = np.maximum(at - 1, 0), np.minimum(end + 1, len(sym) - 1)
    return (name, np.where(opens, low[at] - 1, low[before]), np.where(closes, high[end] + 1, high[after]), opens)


def _name_pairs(sym, low, high, first, turn: int):
    """One name for each left symbol with the right symbol after it; others stay as they are."""
    right = (mix(sym + np.uint64(turn)) & np.uint64(1)).astype(bool)
    last = np.append(first[1:], True)
    paired = np.zeros(len(sym), bool)
    paired[:-1] = ~right[:-1] & right[1:] & ~last[:-1]
    taken = np.zeros(len(sym), bool)
    taken[1:] = paired[:-1]
    low_before = np.where(first, low - 1, np.append(low[:1], low[:-1]))
    high_after = np.where(last, high + 1, np.append(high[1:], high[-1:]))
    after = np.append(sym[1:], sym[-1:])
    name = np.where(paired, mix(sym * np.uint64(3) + mix(after + np.uint64(turn))), sym)
    low, high = np.where(right, low_before, low), np.where(right, high, high_after)
    keep = ~taken
    return name[keep], low[keep], high[keep], first[keep]


def _least(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Index of the first smallest value in each ``start:end``, none of them empty."""
    step = np.frexp((end - start).astype(np.float64))[1] - 1
    best, out = np.arange(len(values)), np.zeros(len(start), np.int64)
    for k in range(int(step.max(initial=0)) + 1):
        here = step == k
        a, b = best[start[here]], best[end[here] - (1 << k)]
        out[here] = np.where(values[b] < values[a], b, a)
        far = np.minimum(np.arange(len(values)) + (1 << k), len(values) - 1)
        best = np.where(values[best[far]] < values[best], best[far], best)
    return out


def _regions(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Row, representative, content hash, first word and number of windows of each region."""
    count = np.diff(words.first)
    begin, owner = ranges(words.first[:-1], np.maximum(count - width + 1, 0))
    if not len(begin):
        return (np.zeros(0, np.int64),) * 5
    gap = width + 2  # places between documents, so that nothing is settled across them
    place = np.arange(len(words.hash)) + gap * np.repeat(np.arange(len(count)), count)
    first = np.zeros(len(place), bool)
    first[words.first[:-1][count > 0]] = True
    level = _name_runs(words.hash, place, place + 1, first)
    for turn in range(1, ROUNDS + 1):
        level = _name_pairs(*level, turn)
    sym, low, high, _ = level
    value = mix(sym)
    a = np.searchsorted(low, place[begin], "left")
    b = np.searchsorted(high, place[begin] + width, "right")
    settled = b > a
    anchor = window_hashes(words.hash, width)[begin]  # where one run fills the window, the window stands for itself
    at = -1 - np.arange(len(begin))
    at[settled] = _least(value, a[settled], b[settled])
    best, shift = at[settled], gap * owner[settled]
    anchor[settled] = range_hashes(words.hash, low[best] - shift, high[best] - shift)
    new = np.ones(len(begin), bool)
    new[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    windows = np.diff(np.append(start, len(begin)))
    row, start = owner[start], begin[start]
    content = range_hashes(words.hash, start, start + windows + width - 1)
    return row, anchor[new], content, start - words.first[row], windows


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), EXACT):
                row, anchor, content, start, windows = _regions(words, width)
                fields = [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                          pa.array(start, pa.int32()), pa.array(windows, pa.int32())]
                items = pa.StructArray.from_arrays(fields, ["anchor", "content", "start", "windows"])
                offsets = pa.array(np.searchsorted(row, np.arange(len(words) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(words.row, len(words)), pa.array(np.diff(words.first), pa.int64()),
                     pa.ListArray.from_arrays(offsets, items)], ["key", "n_words", "regions"])

    return run


def _windows(width: int):
    """Hash of every window of the regions listed with a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("open")
            offsets, items = listed.offsets.to_numpy(), listed.values
            first, length = (items.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            for words in split_words(batch.column("text"), EXACT):
                here = slice(offsets[words.row], offsets[words.row + len(words)])
                row = np.repeat(np.arange(len(words)), np.diff(offsets[words.row:words.row + len(words) + 1]))
                start, owner = ranges(first[here], length[here])
                row = row[owner]
                hashes = window_hashes(words.hash, width)[start + words.first[row]] if len(row) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("key").slice(words.row, len(words)).take(pa.array(row)),
                     pa.array(start, pa.int32())], ["window", "key", "start"])

    return run


def repeated_spans(docs: DataFrame, width: int = 35) -> DataFrame:
    """Words covered by any run of ``width`` words that also starts somewhere else.

    ``docs`` has ``key`` (see ``row_key``) and ``text``; other columns are ignored.  Returns
    ``key, spans`` for the documents that have such words, ``spans`` being
    an array of ``start, windows``: ``windows`` repeated runs start at the
    words ``start, start + 1, ...``.  Every occurrence counts, the first one
    too, and so do repeats within one document.  Null, empty and shorter texts have none.
    """
    docs = docs.select("key", "text")
    about = saved(map_texts(docs, _describe(width), f"key {ROW_KEY}, n_words long, regions {_REGIONS}"), "regions")
    regions = about.select("key", F.inline("regions"))
    contents = saved(regions.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.xxhash64("key")).alias("first_doc")), "contents")
    anchors = (contents.groupBy("anchor").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
               .where("total > 1").drop("total"))
    shared = saved(contents.join(anchors, "anchor").drop("anchor"), "shared")
    hits = saved(maybe_in(regions, F.col("content"), shared.select("content")).drop("anchor").join(shared, "content"), "hits")
    whole = hits.where("n > 1").select("key", "start", "windows")
    unsettled = (hits.where("kinds > 1 and (n = 1 or xxhash64(key) = first_doc)").groupBy("key")
                 .agg(F.collect_list(F.struct("start", "windows")).alias("open")))
    texts = maybe_in(docs, F.col("key"), unsettled.select("key")).join(unsettled, "key")
    windows = saved(map_texts(texts, _windows(width), f"window long, key {ROW_KEY}, start int"), "windows")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    single = windows.join(again, "window", "left_semi").select("key", "start", F.lit(1).alias("windows"))
    return whole.union(single).groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                text, spans = text.as_py(), spans.as_py()
                words = (text or "").encode().split()
                n_words.append(len(words))
                gone = np.zeros(len(words) + 1, np.int64)
                for span in spans or ():
                    gone[span["start"]] += 1
                    gone[span["start"] + span["windows"] + width - 1] -= 1
                keep = np.cumsum(gone)[:-1] == 0
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k).decode()
                             if removed[-1] else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").field("id"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return run


def without_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Texts without the words that ``repeated_spans`` finds.

    Returns ``doc_id, n_words, n_removed, text`` for every document.  What is
    left of a changed text is its words joined by single spaces; a text that
    loses nothing stays as it is, null included.  Each row is a document of
    its own, also where its ``doc_id`` is null or repeated.
    """
    docs = docs.select(row_key("doc_id", "text").alias("key"), F.col("text").cast("string").alias("text"))
    spans = saved(repeated_spans(docs, width), "spans")
    return map_texts(add_from(docs, "key", spans), _cut(width), "doc_id long, n_words long, n_removed long, text string")
