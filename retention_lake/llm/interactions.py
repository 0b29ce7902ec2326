"""How text filters overlap: what each one removes in every order, and its fair share of all removals.

A document's failures are one bit mask.  Counting documents by mask tabulates
what any coalition of filters removes together; the figures of a step are
differences between two coalitions.  A filter's Shapley value is the solution
of a least-squares fit to all coalitions, weighted by the Shapley kernel and
constrained to share out the total.  The fit is solved once, in rationals, and
gives whole-number weights by which Spark sums the coalitions of every part.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MEASURES = ("documents", "good", "toxic")


def _solved(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve ``matrix @ x = right`` exactly, for several right-hand sides at once."""
    rows = [[*m, *r] for m, r in zip(matrix, right, strict=True)]
    n = len(rows)
    for k in range(n):
        pivot = next(i for i in range(k, n) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n):
            if i != k and (factor := rows[i][k]):
                rows[i] = [x - factor * y for x, y in zip(rows[i], rows[k], strict=True)]
    return [r[n:] for r in rows]


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` players, the weight of every coalition's value in ``n!`` times the player's Shapley value.

    Coalitions are bit masks.  The weights solve the normal equations of the
    kernel-weighted fit, with a multiplier for the constraint that the shares
    add up to the value of all players together.
    """
    everyone = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, everyone)}
    inside = lambda i, s: s >> i & 1
    matrix = [[sum(w for s, w in kernel.items() if inside(i, s) and inside(j, s)) + Fraction(0) for j in range(n)] + [Fraction(1)]
              for i in range(n)] + [[Fraction(1)] * n + [Fraction(0)]]
    right = [[kernel.get(s, Fraction(0)) * inside(i, s) for s in range(everyone + 1)] for i in range(n)]
    right.append([Fraction(int(s == everyone)) for s in range(everyone + 1)])
    return [[int(x * factorial(n)) for x in row] for row in _solved(matrix, right)[:n]]


def text_checks(text: Column) -> dict[str, Column]:
    """Rules that a text fails: too short, too repetitive, too many capitals, symbols of code or tables.

    Words are runs of anything but ASCII white space, compared exactly.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, _UPPER, ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, checks: Mapping[str, Column], part: str = "source") -> DataFrame:
    """Documents by ``part`` and ``fails``, a bit per check in order and a last bit for copies.

    ``checks`` read the column ``text``, where null counts as empty.  A copy has the text of a document with a
    smaller ``doc_id``, in whatever part; of rows that share both id and text, and of rows without an id, one counts
    as the first (rows with an id come before those without).  ``documents``, ``good`` and ``toxic`` count rows, those with
    ``quality`` 1 and those with ``toxic`` 1 in ``labels``; labels repeated for an id count if any of them says so.

    No group of copies is gathered: its first document is found by an
    aggregate, counted as if it were a copy with the others, and moved.
    """
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(checks.values())), F.lit(0))
    copy = 1 << len(checks)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    judged = docs.select("doc_id", "part", F.sha2("text", 256).alias("name"), bits.alias("fails"))
    no = F.lit(False)
    judged = saved(judged.join(known, "doc_id", "left").withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)}), "judged")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "part", "fails", "good", "toxic")
    first = judged.groupBy("name").agg(F.min(row).alias("first")).select("first.part", "first.fails", "first.good", "first.toxic")
    counted = lambda rows, fails, n: rows.groupBy("part", fails.alias("fails"), "good", "toxic").agg((n * F.count(F.lit(1))).alias("n"))
    fails = F.col("fails")
    rows = counted(judged, fails + copy, 1).union(counted(first, fails + copy, -1)).union(counted(first, fails, 1))
    return rows.groupBy("part", "fails").agg(F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                                             F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")).where("documents > 0")


def filter_steps(counts: DataFrame, names: str) -> DataFrame:
    """What each step removes, for every order of the filters ``names`` (a letter each) and every part.

    ``counts`` is the table of ``failure_counts``.  Returns ``part, filter_order, step`` and the counts ``kept``,
    ``removed``, ``redundant`` (failing, but removed before), ``unique_fails`` (failing this filter alone),
    ``good_lost``, ``toxic_lost`` and ``shapley``: what the filter removes, summed over all orders.
    """
    n, everyone = len(names), (1 << len(names)) - 1
    removals = counts.groupBy("part").agg(F.sum("documents").alias("total"), *[
        F.expr(f"array({', '.join(f'sum(if(fails & {s} != 0, {m}, 0))' for s in range(everyone + 1))})").alias(m) for m in _MEASURES])
    shares = [" + ".join(f"{w} * documents[{s}]" for s, w in enumerate(row) if w) for row in shapley_weights(n)]
    orders = F.explode(F.lit(["".join(p) for p in permutations(names)]))
    steps = (removals.withColumn("shares", F.expr(f"array({', '.join(shares)})")).withColumn("filter_order", orders)
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))
    masked = lambda test: F.expr(" + ".join(f"if(locate('{name}', filter_order) {test} step, {1 << i}, 0)" for i, name in enumerate(names)))
    steps = steps.withColumns({"before": masked("<"), "own": masked("=")})
    after = F.col("before") + F.col("own")
    gain = lambda m: F.get(m, after) - F.get(m, F.col("before"))
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("documents", after)).alias("kept"), gain("documents").alias("removed"),
        (F.get("documents", F.col("own")) - gain("documents")).alias("redundant"),
        (F.get("documents", F.lit(everyone)) - F.get("documents", everyone - F.col("own"))).alias("unique_fails"),
        gain("good").alias("good_lost"), gain("toxic").alias("toxic_lost"), F.get("shares", F.log2("own").cast("int")).alias("shapley"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The steps of the four text checks and the removal of copies (``E``), in all orders, per ``source``."""
    checks = text_checks(F.col("text"))
    return filter_steps(failure_counts(docs, labels, checks), "".join(checks) + "E")
