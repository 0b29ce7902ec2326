"""Packing of tokenized documents into sequences of fixed length.

Documents are dealt at random to partitions that each pack their own by best
fit, longest first.  A lower bound from dual-feasible functions then certifies
partitions that can't do with fewer sequences.  In the others, sequences with
gaps give up their documents, which are dealt anew to fewer partitions and packed again.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bytepairs import vocabulary
from .tables import in_groups, map_texts, saved, whole_groups

#: Pieces packed together, times that documents are dealt anew.
PARTITION_PIECES, EXCHANGES = 25_000, 2
#: How the vocabulary's text was split before pairs were merged, and its special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@cache
def encoding(ranks_file: str):
    """A byte-level BPE encoding from a file of ranks; its special token counts as one where a text spells it out."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """Tokens of a text.  The library gives up on very long runs of white space; such texts are split without patterns."""
    try:
        return encoding(ranks_file).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        words, end = vocabulary(ranks_file), np.array([encoding(ranks_file).eot_token], "<u4")
        parts = [np.frombuffer(part.encode(), np.uint8) for part in text.split(END_OF_TEXT)]
        found = [words.encode(part, np.array([0, len(part)]))[0] for part in parts]
        return np.concatenate([found[0], *[x for part in found[1:] for x in (end, part)]])


def _tokenize(path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = token_ids(text.as_py() or "", path).tobytes() + end
                n = len(ids) // 4
                start, stop = 0, n % length or length
                for piece in range(-(-n // length)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + length
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def pieces(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of each document: ``doc_id, piece, start, length, ids_crc32``.

    A document is the ids of its text followed by ``end_id``; null counts as
    empty.  Only documents over ``length`` are cut, so that all pieces but the first are full.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(docs, _tokenize(ranks_file, length, end_id),
                           "doc_id long, piece int, start long, length long, ids_crc32 long")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold pieces of these lengths.

    Each dual-feasible function maps lengths so that no full sequence's sum
    exceeds the capacity; the mapped total therefore bounds the count.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    pieces_from, total_to = np.cumsum(count[::-1])[::-1], np.cumsum(count * size)
    for small in range(1, capacity // 2 + 1):  # pieces over capacity - small stand alone, those under small don't count
        alone = pieces_from[capacity - small + 1] if small else 0
        middle = total_to[capacity - small] - total_to[small - 1]
        best = max(best, int(alone) - (-int(middle) // capacity))
    for k in range(1, 21):  # rounding of (k + 1) * size / capacity
        scaled = (k + 1) * size
        mapped = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int(count @ mapped) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the gap left in each sequence; longest pieces first."""
    sequence, offset, gaps = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit g is set if a sequence has a gap of g
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = some >> size
        if fits:
            gap = size + (fits & -fits).bit_length() - 1
            at = with_gap[gap].pop()
            if not with_gap[gap]:
                some &= ~(1 << gap)
        else:
            gap, at = capacity, len(gaps)
            gaps.append(capacity)
        sequence[i], offset[i] = at, capacity - gap
        gaps[at] = gap - size
        if gap > size:
            with_gap[gap - size].append(at)
            some |= 1 << (gap - size)
    return sequence, offset, np.array(gaps, np.int64)


def _pack(capacity: int, last: bool):
    """Place the pieces of each partition; with ``open`` set, a piece is to be dealt anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["part"]):
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                part = table.slice(a, b - a).sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending")])
                lengths = part.column("length").to_numpy()
                sequence, offset, gaps = best_fit(lengths, capacity)
                certain = last or len(gaps) == fewest_sequences(lengths, capacity)
                loose = np.zeros(len(lengths), bool) if certain else gaps[sequence] > 0
                number = (part.column("part").to_numpy() << 32) + sequence
                out = part.drop_columns(["part"])
                for name, column in (("sequence_id", number), ("offset", offset), ("open", loose)):
                    out = out.append_column(name, pa.array(column))
                yield from out.combine_chunks().to_batches()

    return run


def packed(parts: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset``; sequences hold at most ``capacity`` tokens.

    ``parts`` has ``doc_id, piece, length``, with lengths from 1 to ``capacity``.  All other columns are kept.
    Each row is placed once, also where its ``doc_id`` is null or repeated.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    rest, done = parts, []
    for turn in range(EXCHANGES + 1):
        count = max(1, round(rest.count() / PARTITION_PIECES))
        dealt = rest.withColumn("part", F.pmod(F.xxhash64(*parts.columns, F.lit(turn)), F.lit(count)))
        placed = saved(map_texts(in_groups(dealt, ["part"]), _pack(capacity, turn == EXCHANGES),
                                 f"{schema}, sequence_id long, offset long, open boolean"), "placed")
        done.append(placed.where("not open").drop("open").withColumn("sequence_id", F.col("sequence_id") + (turn << 60)))
        rest = placed.where("open").select(*parts.columns)
    places = done[0]
    for more in done[1:]:
        places = places.union(more)
    return places


def packed_documents(docs: DataFrame, ranks_file: str, length: int = 2048) -> DataFrame:
    """Tokenize and pack documents: the columns of ``pieces``, ``sequence_id`` and ``offset``."""
    return packed(saved(pieces(docs, ranks_file, length), "pieces"), length)
