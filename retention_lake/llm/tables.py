"""Helpers shared by the text and vector operators: written intermediate tables,
bounded membership filters, and groups that are split so that none outgrows a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir

#: Bits of a membership filter; its size (4 MB) doesn't depend on the data.
FILTER_BITS = 1 << 25
_BUCKET_BITS = 1 << 15
#: Rows that pass between Spark and Python at once.
BATCH_ROWS = 1000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which ends its lineage there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: What ``row_key`` gives.
ROW_KEY = "struct<id: bigint, text: bigint>"


def row_key(key: str, text: str) -> Column:
    """Names a row by its id and its text, for tables where an id may be null or repeated."""
    return F.struct(F.col(key).cast("long").alias("id"), F.xxhash64(F.col(text).cast("string")).alias("text"))


def map_texts(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with small batches, so that a task holds few texts at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.mapInArrow(function, schema)


def _flagged(df: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """Add ``__maybe``: false only where the key isn't in the one-column table ``members``.

    The members become a bitmap of fixed size, so it can be broadcast whatever
    the size of the table.
    """
    slot = lambda c: F.pmod(F.xxhash64(c.cast(members.schema[0].dataType)), F.lit(FILTER_BITS))
    member = slot(F.col(members.columns[0]))
    bits = (members.select(F.floor(member / _BUCKET_BITS).alias("__bucket"), (member % _BUCKET_BITS).alias("__bit"))
            .groupBy("__bucket").agg(F.bitmap_construct_agg("__bit").alias("__bits")))
    position = F.col("__slot") % _BUCKET_BITS
    byte = F.conv(F.hex(F.substring("__bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (position % 8).cast("int")).bitwiseAND(1) == 1
    return (df.withColumn("__slot", slot(key)).withColumn("__bucket", F.floor(F.col("__slot") / _BUCKET_BITS))
            .join(F.broadcast(bits), "__bucket", "left").withColumn("__maybe", F.coalesce(bit, F.lit(False)))
            .select(*df.columns, "__maybe"))


def maybe_in(df: DataFrame, key: Column, members: DataFrame) -> DataFrame:
    """Rows whose key may be in the one-column table ``members``; no row that is in it is lost.

    Use it before an exact join, to keep rows without a partner out of the shuffle.
    """
    return _flagged(df, key, members).where("__maybe").drop("__maybe")


def add_from(df: DataFrame, key: str, few: DataFrame) -> DataFrame:
    """Left join with ``few``, unique in ``key``; only rows that may have a partner are shuffled."""
    flagged = _flagged(df, F.col(key), few.select(key))
    rest = flagged.where("not __maybe").select(*df.columns, *[F.lit(None).cast(few.schema[c].dataType).alias(c)
                                                              for c in few.columns if c != key])
    return flagged.where("__maybe").drop("__maybe").join(few, key, "left").select(*rest.columns).union(rest)


def without(df: DataFrame, key: str, few: DataFrame) -> DataFrame:
    """Rows whose key isn't in the one-column table ``few``."""
    gone = few.toDF(key).distinct().withColumn("__gone", F.lit(True))
    return add_from(df, key, gone).where("__gone is null").drop("__gone")


def block_pairs(members: DataFrame, keys: Sequence[str], member: str, block: int) -> DataFrame:
    """Deal the members of every group to tasks that together compare all pairs.

    A group of up to ``block`` members stays whole.  A larger one is cut into
    blocks, and each pair of blocks becomes a group of its own, named by the
    added columns ``block_a <= block_b``; ``own_block`` tells a member's block.
    In a group with ``block_a < block_b`` only pairs across the two need to be
    compared.  No group has more than about twice ``block`` members.
    """
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    large = (sizes.where(F.col("__n") > block)
             .select(*keys, F.ceil(F.col("__n") / block).cast("int").alias("__blocks")))
    dealt = (members.join(large, list(keys), "left")
             .withColumn("__blocks", F.coalesce("__blocks", F.lit(1)))
             .withColumn("own_block", F.pmod(F.xxhash64(member, F.lit(7)), F.col("__blocks")).cast("int"))
             .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))))
    return (dealt.withColumn("block_a", F.least("own_block", "__other"))
            .withColumn("block_b", F.greatest("own_block", "__other"))
            .drop("__blocks", "__other"))


def in_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring the rows of each group together, next to each other, for ``whole_groups``."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted batches, with the row at which each group starts, and the end."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _group_starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks(), starts
            table = table.slice(starts[-1])
        rest = table
    if rest is not None and len(rest):
        yield rest.combine_chunks(), np.array([0, len(rest)])


def _group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    if not len(table):
        return np.zeros(1, np.int64)
    new = np.zeros(len(table), bool)
    new[0] = True
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
