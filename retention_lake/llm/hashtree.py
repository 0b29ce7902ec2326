"""Placement of documents on shards by a weighted hash tree.

Shards hang below racks, racks below regions.  At every level each child draws
a number from the document's key, weighted by the capacity below it, and the best
draw wins.  Draws are exponential, so the best draw of a group's children is itself
a draw by the group's whole capacity.  Taking it as the group's draw confines every
move to what changed: a shard that joins or gains weight only takes documents, one
that leaves or loses weight only gives them, and no other shards exchange any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import ordered_row_numbers


@dataclass(frozen=True)
class Node:
    """A shard (with its number) or a group of nodes.  Names must be unique among sisters and stay the same."""

    name: str
    weight: float = 1.0
    shard: int | None = None
    children: tuple[Node, ...] = ()

    @property
    def total(self) -> float:
        return sum(c.total for c in self.children) if self.children else self.weight


def shard_tree(shards: int, regions: int = 2, racks: int = 4) -> Node:
    """Equal shards dealt in turn to regions, and within these to racks.  A shard's place depends on its number alone."""
    place = lambda s: (s % regions, s // regions % racks)
    tree = []
    for region in range(regions):
        below = []
        for rack in range(racks):
            own = tuple(Node(f"shard-{s}", shard=s) for s in range(shards) if place(s) == (region, rack))
            if own:
                below.append(Node(f"rack-{rack}", children=own))
        if below:
            tree.append(Node(f"region-{region}", children=tuple(below)))
    return Node("root", children=tuple(tree))


def _best(key: Column, node: Node, path: str) -> Column:
    """The best draw below a node, and the shard that it leads to."""
    path = f"{path}/{node.name}"
    if node.children:
        return F.array_min(F.array(*[_best(key, c, path) for c in node.children if c.total > 0]))
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + 0.5) / float(1 << 53)
    return F.struct((-F.log(draw) / node.weight).alias("draw"), F.lit(node.shard).alias("shard"))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard of a key: the smallest ``-log(draw) / weight`` wins at each level."""
    return _best(key, tree, "")["shard"]


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document on a shard by its ``doc_id`` alone, and number the documents of each shard.

    ``docs`` has ``doc_id`` and ``text``.  Rows without an id share a shard, as do rows with the same id.  Returns ``doc_id, size,
    text_crc32, shard, slot, grown_shard``: ``size`` is the text's UTF-8 bytes
    plus 16, a null text counting as empty; ``slot`` runs from 0 without gaps in
    order of doc_id; ``grown_shard`` is the place with one more shard, the same that
    a run with that number of shards gives.
    """
    key = F.col("doc_id").cast("long")
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    placed = docs.select(key.alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), shard_of(key, shard_tree(shards)).alias("shard"),
                         shard_of(key, shard_tree(shards + 1)).alias("grown_shard"))
    numbered = ordered_row_numbers(placed, ["shard", "doc_id"], "row", start=0)
    first = numbered.groupBy("shard").agg(F.min("row").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"), "grown_shard")
