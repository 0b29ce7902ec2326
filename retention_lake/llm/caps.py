"""Near-duplicate vectors by spherical-cap filters from a random product code.

The rotated vector is cut into parts, each with a small book of random
directions.  Every combination of one direction per part is a filter, so a few
short books span many of them.  A vector passes the filters that it leans to
most; they are decoded part by part from its products with the books, without
trying all combinations.  How many it passes follows from the share of links to
be found, tried on random pairs at the least cosine, so that larger tables, which
have more filters, lose no more links.  Vectors that pass a common filter are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bottomk import _across, _common
from .components import components, spanning_links
from .tables import block_pairs, in_groups, map_texts, saved, whole_groups

#: Filters that each vector passes at least, parts of a vector, and vectors that are compared in one go.
PASSED, PARTS, BLOCK = 24, 2, 1024
#: Share of the pairs at the least cosine that have to pass a common filter, and random pairs to try it on.
RECALL, TRIED = 0.999, 4000
#: Filters that a vector may pass; where more are needed, the books are shortened instead.
MOST = 256
#: Vectors per filter that the books are sized for.
PER_FILTER = 8


def _decode(unit: np.ndarray, books: list[np.ndarray], passed: int) -> np.ndarray:
    """Numbers of the ``passed`` best filters of each vector, best first.

    The i-th best of the parts so far and the j-th best direction of the next make a filter that
    i * j - 1 others surpass, so only those with i * j up to ``passed`` are tried.
    """
    number, lean, at = np.zeros((len(unit), 1), np.int64), np.zeros((len(unit), 1)), 0
    for book in books:
        products = unit[:, at:at + book.shape[1]] @ book.T
        at += book.shape[1]
        best = np.argsort(-products, axis=1, kind="stable")[:, :passed]
        i, j = np.nonzero(np.outer(np.arange(lean.shape[1]) + 1, np.arange(best.shape[1]) + 1) <= passed)
        lean = lean[:, i] + np.take_along_axis(products, best, 1)[:, j]
        number = number[:, i] * len(book) + best[:, j]
        keep = np.argsort(-lean, axis=1, kind="stable")[:, :passed]
        lean, number = np.take_along_axis(lean, keep, 1), np.take_along_axis(number, keep, 1)
    return number


def _books(size: int, count: int, seed: int = 1) -> tuple[np.ndarray, list[np.ndarray]]:
    """A random rotation, and for each part ``count`` random directions."""
    draw = np.random.default_rng(seed)
    rotation = np.linalg.qr(draw.standard_normal((size, size)))[0]
    parts = [len(p) for p in np.array_split(np.arange(size), min(PARTS, size))]
    books = [draw.standard_normal((count, p)) for p in parts]
    return rotation, [b / np.linalg.norm(b, axis=1, keepdims=True) for b in books]


def _pairs(size: int, cosine: float, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` random pairs of unit vectors with the given cosine."""
    x, z = np.random.default_rng(seed).standard_normal((2, n, size))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    return x, cosine * x + np.sqrt(1 - cosine ** 2) * z / np.linalg.norm(z, axis=1, keepdims=True)


def _needed(size: int, count: int, least: float) -> int | None:
    """How many filters vectors must pass for ``RECALL`` of the pairs at ``least`` to share one; None if more than ``MOST``."""
    rotation, books = _books(size, count)
    x, y = _pairs(size, least, TRIED, seed=2)
    ranks = []
    for at in range(0, TRIED, 250):
        for a, b in zip(*(_decode(v[at:at + 250] @ rotation, books, MOST) for v in (x, y)), strict=True):
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            ranks.append(np.maximum(i, j).min(initial=MOST) + 1)
    needed = int(np.sort(ranks)[int(np.ceil(RECALL * TRIED)) - 1])
    return needed if needed <= MOST else None


def filter_plan(size: int, n: int, least: float) -> tuple[int, int]:
    """Length of the books, and filters to pass, for ``n`` vectors of ``size`` numbers.  Few vectors share one filter."""
    if n <= BLOCK or size < 2:
        return 1, 1
    count = max(8, int(np.ceil((n * PASSED / PER_FILTER) ** (1 / PARTS))))
    while (needed := _needed(size, count, least)) is None:
        count //= 2
    return count, max(PASSED, needed)


def _filters(plans: dict[int, tuple[int, int]]):
    """Unit vectors and the filters they pass, by the plan for their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict[int, tuple] = {}
        for batch in batches:
            vectors = batch.column("vector")
            offsets, values = vectors.offsets.to_numpy(), vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
            length = np.diff(offsets)
            for size in np.unique(length).tolist():
                rows = np.flatnonzero(length == size)
                unit = values[offsets[rows][:, None] + np.arange(size)]
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                count, most = plans[size]
                if size not in ready:
                    ready[size] = _books(size, count)
                rotation, books = ready[size]
                passed = np.sort(_decode(unit @ rotation, books, most), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("member").take(pa.array(rows)), pa.array(np.full(len(rows), size, np.int32)),
                     pa.array(list(unit), pa.list_(pa.float64())), pa.array(list(passed), pa.list_(pa.int64()))],
                    ["member", "size", "unit", "filters"])

    return run


def _compare(least: float):
    """Links of each group, counted under the first filter that both vectors pass.

    Yields one row per vector with its number of links, and the links that
    suffice to connect what all of them connect.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["filter", "size", "block_a", "block_b"]):
            unit, passed = (table.column(c).combine_chunks() for c in ("unit", "filters"))
            unit, passed = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (unit, passed))
            member, copies = table.column("member").to_numpy(), table.column("copies").to_numpy()
            filters, size = table.column("filter").to_numpy(), table.column("size").to_numpy()
            at, values = unit.offsets.to_numpy(), unit.values.to_numpy()
            first, numbers = passed.offsets.to_numpy(), passed.values.to_numpy()
            found = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                x = values[at[a]:at[b]].reshape(b - a, size[a])
                linked = x @ x.T >= least
                np.fill_diagonal(linked, False)
                if (across := _across(table, a, b)) is not None:
                    linked &= across
                if not linked.any():
                    continue
                earlier = numbers[first[a]:first[b]].reshape(b - a, -1)
                low = earlier < filters[a]
                edge = np.concatenate([[0], np.cumsum(low.sum(axis=1))])
                new = linked & (_common(earlier[low], edge) == 0)
                found += [(int(m), int(n), None) for m, n in zip(member[a:b], new @ copies[a:b], strict=True) if n]
                found += [(int(member[a + i]), 0, int(member[a + j])) for i, j in spanning_links(linked)]
            m, n, other = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(m, pa.int64()), pa.array(n, pa.int64()), pa.array(other, pa.int64())],
                                             ["member", "n_links", "other"])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of
    numbers.  Returns ``vec_id, n_links, component_id, kept``: how many other vectors are linked
    directly, the smallest vec_id that links reach, and whether that is the
    vector itself.  Equal vectors are compared once and counted as often as they occur.  Null, empty and zero
    vectors, and those with null or non-finite parts, are linked with nothing;
    nor are vectors of different length.  Each row is a vector of its own, also where its id is null or repeated.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    named = saved(rows.where(usable).withColumn("row", F.monotonically_increasing_id()).withColumn("name", F.sha2(F.array_join(F.transform("vector", lambda v: (v + 0.0).cast("string")), ","), 256)), "vectors")
    same = saved(named.groupBy("name").agg(F.min("row").alias("member"), F.min("vec_id").alias("least_id"), F.min(F.size("vector")).alias("size"), F.count(F.lit(1)).alias("copies")), "copies")
    single = named.join(same.select(F.col("member").alias("row")), "row").select(F.col("row").alias("member"), "vector")
    plans = {r["size"]: filter_plan(r["size"], r["n"], least) for r in same.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    passed = saved(map_texts(single, _filters(plans), "member long, size int, unit array<double>, filters array<long>"), "filters")
    lists = passed.select("member", "size", F.explode("filters").alias("filter"))
    shared = lists.groupBy("filter", "size").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    dealt = block_pairs(lists.join(shared, ["filter", "size"]), ["filter", "size"], "member", BLOCK)
    groups = dealt.join(passed.drop("size"), "member").join(same.select("member", "copies"), "member")
    found = saved(map_texts(in_groups(groups, ["filter", "size", "block_a", "block_b"]), _compare(least), "member long, n_links long, other long"), "links")
    joined = components(found.where("other is not null").select("member", "other")).toDF("member", "component")
    least_ids = joined.join(same, "member").groupBy("component").agg(F.min("least_id").alias("component_id"))
    joined = joined.join(least_ids, "component").drop("component")
    counts = found.groupBy("member").agg(F.sum("n_links").alias("links"))
    about = (same.drop("size").join(counts, "member", "left").join(joined, "member", "left")
             .select("name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "least_id").alias("component_id")))
    linked = named.select("vec_id", "name").join(about, "name").drop("name")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
