"""Benchmark passages in training documents, found by winnowing.

Of the k-word runs in each window of words, only the one with the smallest
hash is a fingerprint.  Equal windows have equal fingerprints, so every shared
window is found; neighbouring windows mostly share theirs.  Fingerprints of
the two sides are joined, and a hit is extended to the window it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import FILTER_BITS, ROW_KEY, add_from, map_texts, row_key, saved
from .words import PLAIN, Words, mix, split_words, window_hashes

#: Words of a fingerprinted run, for windows of ten words.
GRAM = 7


def _fingerprints(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and fingerprint of each run of ``width`` words."""
    gram = min(GRAM, width)
    grams = window_hashes(words.hash, gram)
    n = len(words.hash) - width + 1
    least = grams[:n].copy()
    for i in range(1, width - gram + 1):
        np.minimum(least, grams[i:n + i], out=least)
    return window_hashes(words.hash, width), least


def _inside(words: Words, width: int) -> np.ndarray:
    """Which runs of ``width`` words lie within one row."""
    row = np.repeat(np.arange(len(words)), np.diff(words.first))
    return row[width - 1:] == row[:len(row) - width + 1]


def _item_windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column("text"), PLAIN):
                count = np.diff(words.first)
                row_of = np.repeat(np.arange(len(words)), count)
                for size in np.unique(np.minimum(count[count > 0], width)).tolist():
                    window, print_ = _fingerprints(words, size)
                    row = row_of[:len(window)]
                    take = np.flatnonzero(_inside(words, size) & (np.minimum(count, width)[row] == size))
                    items = batch.column("item_id").slice(words.row, len(words)).take(pa.array(row[take]))
                    yield pa.RecordBatch.from_arrays(
                        [items, pa.array(np.full(len(take), size, np.int32)), pa.array(print_[take].view(np.int64)),
                         pa.array(window[take].view(np.int64))], ["item", "size", "print", "window"])

    return run


def _slots(prints: np.ndarray) -> np.ndarray:
    return (mix(prints) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _filter_bytes():
    """Bytes of the membership filter that the fingerprints of the items set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            slot = _slots(batch.column("print").to_numpy().view(np.uint64))
            np.bitwise_or.at(bits, slot >> 3, np.uint8(1) << (slot & 7).astype(np.uint8))
        at = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits[at].astype(np.int32))], ["at", "bits"])

    return run


def _document_windows(sizes: list[int], known):
    """Per document its word count, and the windows whose fingerprint an item may have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, np.uint8)
        for batch in batches:
            for words in split_words(batch.column("text"), PLAIN):
                found = [np.zeros((5, 0), np.int64)]
                row_of = np.repeat(np.arange(len(words)), np.diff(words.first))
                for size in sizes:
                    if len(words.hash) < size:
                        continue
                    window, print_ = _fingerprints(words, size)
                    slot = _slots(print_)
                    at = np.flatnonzero((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
                    at = at[_inside(words, size)[at]]
                    found.append(np.stack([row_of[at], np.full(len(at), size), print_[at].view(np.int64),
                                           window[at].view(np.int64), at - words.first[row_of[at]]]))
                row, size, print_, window, start = np.concatenate(found, axis=1)
                order = np.argsort(row, kind="stable")
                fields = [pa.array(x[order], t) for x, t in ((size, pa.int32()), (print_, pa.int64()), (window, pa.int64()), (start, pa.int32()))]
                hits = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row[order], np.arange(len(words) + 1)), pa.int32()),
                    pa.StructArray.from_arrays(fields, ["size", "print", "window", "start"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(words.row, len(words)), pa.array(np.diff(words.first), pa.int64()), hits],
                    ["key", "n_words", "hits"])

    return run


def contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is any ``width`` consecutive words of an item; an item of fewer
    words is one passage.  Words are runs of letters, digits and anything
    beyond ASCII, with A-Z lower-cased.  ``docs`` has ``doc_id`` and
    ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.  Each row of ``docs`` is a
    document of its own, also where its id is null or repeated; an item without an id is named by the empty string.

    Returns ``doc_id, n_words, n_hit, items, spans`` for every document:
    ``items`` holds the distinct ids as strings, sorted; ``spans`` the found
    passages as ``start, size`` in words.  Null and empty texts have no words and no hits; so have items.
    """
    docs = docs.select(row_key("doc_id", "text").alias("key"), F.col("text").cast("string").alias("text"))
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    passages = saved(map_texts(items, _item_windows(width), "item string, size int, print long, window long").distinct(), "passages")
    sizes = sorted(r[0] for r in passages.select("size").distinct().collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in (map_texts(passages.select("print").distinct(), _filter_bytes(), "at long, bits int")
                .groupBy("at").agg(F.bit_or("bits").alias("bits")).toLocalIterator()):
        bits[row["at"]] = row["bits"]
    known = docs.sparkSession.sparkContext.broadcast(bits.tobytes())
    about = saved(map_texts(docs, _document_windows(sizes, known),
                                  f"key {ROW_KEY}, n_words long, hits array<struct<size: int, print: long, window: long, start: int>>"),
                  "fingerprints")
    hits = about.select("key", F.inline("hits"))
    found = saved(hits.join(passages, ["print", "window", "size"]).select("key", "item", "size", "start"), "passages")
    by_doc = found.groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items"),
                                         F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans"))
    end = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, s: F.struct(
        F.greatest(done["end"], s["start"] + s["size"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(done["end"], s["start"]))).alias("n")))
    by_doc = by_doc.select("key", end["n"].cast("long").alias("n_hit"), "items", "spans")
    return add_from(about.select("key", "n_words"), "key", by_doc).select(
        F.col("key.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,size:int>>")).alias("spans"))
