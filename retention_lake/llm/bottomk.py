"""Near-duplicate documents by bottom-k sketches from one hash function.

Every document is the set of its distinct word shingles, each named by one
64-bit hash.  The sketch keeps the smallest hashes.

1. Equal sets are folded into one, whatever their number.
2. Inverted lists of retained values generate overlaps.  A list belongs to a
   run of consecutive retained values: two sets that share 85 % of their union
   share such a run almost surely (always, when the sketches hold the whole
   sets), while sets that only share a common passage seldom do.  From 80 %
   down, sets of 4 and 5 also share runs of two: 4 common values of 5 can lie
   two and two.
   A large group of near copies has many long lists with nearly the same
   members; those are compared once, as one list.
3. The sketch of the union, read off the two sketches, estimates the overlap
   and drops pairs that are far from the threshold.
4. The documents that remain are compared by their full sets, in groups that
   the estimates connect, and links are made by exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, spanning_links
from .tables import block_pairs, in_groups, map_texts, maybe_in, saved, whole_groups
from .words import FOLDED, range_hashes, split_words, window_hashes

#: Retained values of a sketch, and how many consecutive ones name an inverted list.
SKETCH, RUN = 32, 3
#: Standard errors below the threshold at which an estimate still leads to a comparison.
MARGIN = 4.5
#: Sketches, and full sets, that are compared in one go.
SKETCH_BLOCK, SET_BLOCK = 2048, 512
#: Numbers in the table that counts common members.
_TABLE = 1 << 21


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, ascending."""
    for words in split_words(column, FOLDED):
        shingles = window_hashes(words.hash, width)
        first = words.first
        short = range_hashes(words.hash, first[:-1], first[1:])
        for i in range(len(words)):
            n = first[i + 1] - first[i]
            if n >= width:
                yield np.unique(shingles[first[i]:first[i + 1] - width + 1])
            else:
                yield short[i:i + 1] if n else short[:0]


def _describe(width: int):
    import hashlib

    def run(batches):
        for batch in batches:
            n, names, sketches = [], [], []
            for s in _sets(batch.column("text"), width):
                n.append(len(s))
                names.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                sketches.append(s[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_name", "sketch"])

    return run


def _full_sets(width: int):
    def run(batches):
        for batch in batches:
            sets = [s.view(np.int64) for s in _sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["member", "shingles"])

    return run


def _common(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many values each two of the sets have in common; set i is ``values[first[i]:first[i+1]]``."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    many = np.bincount(column, minlength=1)[column] > 1 if len(column) else new
    column, owner = np.unique(column[many], return_inverse=True)[1], owner[many]
    common = np.zeros((n, n), np.float32)
    width = max(1, _TABLE // n)
    for at in range(0, int(column.max(initial=-1)) + 1, width):
        here = slice(*np.searchsorted(column, [at, at + width]))
        table = np.zeros((n, min(width, int(column.max()) + 1 - at)), np.float32)
        table[owner[here], column[here] - at] = 1
        common += table @ table.T
    return common


def _across(table: pa.Table, start: int, end: int) -> np.ndarray | None:
    """Which pairs a group has to compare; None for all of them."""
    if table.column("block_a")[start].as_py() == table.column("block_b")[start].as_py():
        return None
    own = table.column("own_block").to_numpy()[start:end]
    return own[:, None] != own[None, :]


def _links(table: pa.Table, starts: np.ndarray, column: str, test) -> pa.RecordBatch:
    """Links that connect what the pairs passing ``test`` connect, for each group of the table."""
    lists = table.column(column).combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0)
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy().view(np.uint64)
    member = table.column("member").to_numpy()
    out_a, out_b = [], []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if end - start < 2:
            continue
        first = offsets[start:end + 1]
        linked = test(values[first[0]:first[-1]], first - first[0], table, start, end)
        np.fill_diagonal(linked, False)
        if (across := _across(table, start, end)) is not None:
            linked &= across
        for a, b in spanning_links(linked):
            out_a.append(member[start + a])
            out_b.append(member[start + b])
    return pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())], ["a", "b"])


def _estimated(share: float):
    """Pairs whose estimated overlap is within ``MARGIN`` standard errors of ``share``.

    The smallest values of the union that either sketch still covers are a
    fair sample of the union; the share of them in both sketches estimates the
    overlap.  Sets that fit into their sketches are counted exactly.
    """

    def test(values, first, table, start, end):
        common = _common(values, first)
        size = np.diff(first).astype(np.float64)
        union = np.minimum(size[:, None] + size[None, :] - common, SKETCH)
        return common >= union * (share - MARGIN * np.sqrt(share * (1 - share) / union))

    return test


def _exact(percent: int):
    def test(values, first, table, start, end):
        common = _common(values, first).astype(np.int64)
        size = np.diff(first)
        return 100 * common >= percent * (size[:, None] + size[None, :] - common)

    return test


def _linked(groups: DataFrame, keys: list[str], column: str, test) -> DataFrame:
    keys = [*keys, "block_a", "block_b"]
    return map_texts(in_groups(groups, keys), lambda batches: (_links(t, s, column, test) for t, s in whole_groups(batches, keys)), "a long, b long")


def _runs(length: int) -> str:
    return f"transform(sequence(1, size(sketch) - {length - 1}), i -> xxhash64(slice(sketch, i, {length})))"


def _joined_lists(runs: DataFrame) -> DataFrame:
    """``list, member`` with long lists joined where that leaves fewer pairs to compare.

    The hub of a long list is the member that most long lists hold.  Lists
    with the same hub become one list of all their members, unless they have
    too little in common for it to pay.
    """
    long = runs.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SKETCH_BLOCK)
    held = saved(runs.join(long, "list"), "long_lists")
    if held.isEmpty():
        return runs
    known = held.groupBy("member").agg(F.count(F.lit(1)).alias("lists"))
    hubs = held.join(known, "member").groupBy("list", "n").agg(F.max(F.struct("lists", (-F.col("member")).alias("minus_member")))["minus_member"].alias("hub"))
    hubs = saved(hubs, "hubs")
    members = saved(held.join(hubs.select("list", "hub"), "list").select("hub", "member").distinct(), "hub_members")
    apart = hubs.groupBy("hub").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs"))
    together = members.groupBy("hub").agg(F.count(F.lit(1)).cast("double").alias("n"))
    worth = apart.join(together, "hub").where(F.col("n") * F.col("n") <= F.col("pairs")).select("hub")
    joined = members.join(worth, "hub").select(F.xxhash64("hub", F.lit("hub")).alias("list"), "member")
    return runs.join(hubs.join(worth, "hub").select("list"), "list", "left_anti").select("list", "member").union(joined)


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored.  Returns ``doc_id, n_shingles, component_id, kept``: the size of the set, the smallest
    doc_id that links reach, and whether that is the document itself.  Words
    are runs of anything but ASCII white space, with A-Z lower-cased; a text of
    fewer than ``width`` words is one shingle.  Null texts and texts without
    words have an empty set, are linked with nothing and are kept; so are rows without a ``doc_id``.
    Rows that repeat a ``doc_id`` each get a result, and what one of them is linked with may count for the others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    about = saved(map_texts(docs, _describe(width), "doc_id long, n_shingles long, set_name binary, sketch array<long>"),
                  "sketches")
    filled = about.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("set_name").agg(F.min("doc_id").alias("member"))
    single = filled.join(first.select(F.col("member").alias("doc_id")), "doc_id", "left_semi").where(f"n_shingles >= {RUN}")
    names = F.expr(_runs(RUN))
    if percent <= 80:
        names = F.when(F.col("n_shingles").isin(4, 5), F.concat(names, F.expr(_runs(2)))).otherwise(names)
    runs = single.select(F.col("doc_id").alias("member"), F.explode(names).alias("list"))
    member = F.xxhash64("member")
    lists = runs.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.min("member").alias("low"), F.max("member").alias("high"),
                                     F.bit_xor(member).alias("x"), F.sum(F.shiftright(member, 32)).alias("s")).where("n > 1")
    lists = lists.groupBy("n", "low", "high", "x", "s").agg(F.min("list").alias("list"))  # lists with the same members
    runs = saved(maybe_in(runs, F.col("list"), lists.select("list")).join(lists.select("list"), "list", "left_semi"), "lists")
    runs = saved(_joined_lists(runs), "lists")
    sketches = single.select(F.col("doc_id").alias("member"), "sketch")
    near = _linked(block_pairs(runs, ["list"], "member", SKETCH_BLOCK).join(sketches, "member"),
                   ["list"], "sketch", _estimated(percent / 100))
    near = saved(components(near), "near").toDF("member", "near")
    texts = maybe_in(docs, F.col("doc_id"), near.select("member")).join(near.select(F.col("member").alias("doc_id")), "doc_id", "left_semi")
    sets = map_texts(texts, _full_sets(width), "member long, shingles array<long>")
    links = _linked(block_pairs(near, ["near"], "member", SET_BLOCK).join(sets, "member"), ["near"], "shingles", _exact(percent))
    joined = components(links).toDF("member", "component")
    groups = first.join(joined, "member", "left").select("set_name", F.coalesce("component", "member").alias("component_id"))
    return (about.join(groups, "set_name", "left")
            .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
