"""Snapshot comparison and candidate generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def net_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Net insert, update or delete per key between two snapshots.

    Each side is the set of distinct rows of a key (all columns, NULL equal
    to NULL).  A key whose set differs is an insert when absent before, a
    delete when absent after, else an update.  The set differences are
    Spark's null-safe EXCEPT, so unchanged rows cancel out exactly.
    """
    cols = before.columns
    b = before.select(*cols).where(F.col(key).isNotNull()).distinct()
    a = after.select(*cols).where(F.col(key).isNotNull()).distinct()
    differing = b.subtract(a).select(key).union(a.subtract(b).select(key)).distinct()
    had = b.select(key).distinct().withColumn("__before", F.lit(True))
    has = a.select(key).distinct().withColumn("__after", F.lit(True))
    j = differing.join(had, key, "left").join(has, key, "left")
    kind = (F.when(F.col("__before").isNull(), F.lit("insert"))
            .when(F.col("__after").isNull(), F.lit("delete")).otherwise(F.lit("update")))
    return j.select(key, kind.alias("change_type"))


def course_pairs(languages: DataFrame, base_ids: Iterable[int], n: int = 100) -> DataFrame:
    """The first ``n`` (target, base) pairs of different languages, bases limited to ``base_ids``.

    The bases are a fixed, short list of ids, so pairing every target with
    them is a join with a small, bounded side.
    """
    ids = languages.select(F.col("language_id")).where(F.col("language_id").isNotNull()).distinct()
    bases = ids.where(F.col("language_id").isin(list(base_ids))).select(F.col("language_id").alias("base_language_id"))
    targets = ids.select(F.col("language_id").alias("target_language_id"))
    pairs = (targets.join(F.broadcast(bases), F.col("target_language_id") != F.col("base_language_id"))
             .orderBy("target_language_id", "base_language_id").limit(n))
    # At most n rows remain after the limit, so numbering them in one window is bounded.
    number = F.row_number().over(Window.orderBy("target_language_id", "base_language_id"))
    return pairs.select(number.cast("long").alias("course_id"), "target_language_id", "base_language_id")
