"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved


def _shuffled(c: Column) -> Column:
    """A one-to-one rearrangement of 64-bit ids that breaks up runs of neighbouring ids."""
    c = c.bitwiseXOR(F.shiftleft(c, 13))
    c = c.bitwiseXOR(F.shiftrightunsigned(c, 7))
    return c.bitwiseXOR(F.shiftleft(c, 17))


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the two id columns of ``links``.

    The component is the smallest id that links reach.  Each step merges every
    node into its first neighbour in a shuffled order and keeps only the links
    between different merged nodes, so long chains shrink as fast as stars.
    Steps aggregate and join; no component is ever gathered in one task.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = saved(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "links")
    ids = links.select("a").union(links.select("b")).distinct().toDF("id")
    pairs = links.where("a != b").select(_shuffled(F.col("a")).alias("a"), _shuffled(F.col("b")).alias("b"))
    pairs = saved(pairs.union(pairs.select("b", "a")), "links")
    steps = []
    while not pairs.isEmpty():
        into = saved(pairs.groupBy("a").agg(F.min("b").alias("b"))
                     .select(F.col("a").alias("node"), F.least("a", "b").alias("into")), "merged")
        steps.append(into)
        pairs = saved(pairs.join(into.toDF("a", "a2"), "a").join(into.toDF("b", "b2"), "b").where("a2 != b2")
                      .select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "links")
    found = None
    for into in reversed(steps):
        if found is None:
            found = into
        else:
            further = found.toDF("into", "__root")
            found = into.join(further, "into", "left").select("node", F.coalesce("__root", "into").alias("into"))
    named = ids.withColumn("node", _shuffled(F.col("id")))
    if found is None:
        return named.select("id", F.col("id").alias("component"))
    named = saved(named.join(found, "node", "left").select("id", F.coalesce("into", "node").alias("root")), "roots")
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    return named.join(smallest, "root").select("id", "component")


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of a square true/false table that suffice to connect what all of them connect."""
    left, kept = linked.any(axis=1), []
    while left.any():
        first = int(np.argmax(left))
        left[first] = False
        wave = [first]
        while wave:
            node = wave.pop()
            new = np.flatnonzero(linked[node] & left)
            left[new] = False
            kept += [(node, int(x)) for x in new]
            wave += new.tolist()
    return kept
