"""Order-dependent numbering without funnelling a table through one task.

A window with an ORDER BY but no PARTITION BY sorts the whole table in a
single task.  The helpers here range-partition the rows instead, compute
small per-partition totals, and turn them into offsets, so that row
numbers, running totals and exact quantiles stay spread over the cluster.
The per-partition totals table has at most (partitions x groups) rows,
which is what gets broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions, work_root

_PID = "__range_pid"
_OFF = "__range_offset"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` treating NULL as equal, keeping the left's key columns."""
    if not keys:
        left, right, keys = left.withColumn("__k", F.lit(0)), right.withColumn("__k", F.lit(0)), ["__k"]
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(F.broadcast(renamed), cond, "inner").drop(*[f"__r_{k}" for k in keys])
    return out.drop("__k") if "__k" in out.columns else out


def _range_partitioned(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """Range-partition ``df`` and pin each row's partition id.

    The result is checkpointed: the range boundaries come from a sample, and
    the ids must not change if a stage is recomputed or planned twice.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or shuffle_partitions(spark)
    return df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def running_totals(df: DataFrame, order_cols: Sequence[str], weight: str | Column | None = None,
                   group_cols: Sequence[str] = (), partitions: int | None = None,
                   before_col: str = "cum_before") -> DataFrame:
    """Add ``before_col``: the sum of ``weight`` over rows that sort before each row.

    Rows are ordered by ``order_cols`` within each ``group_cols`` group; rows
    with equal order keys are numbered in an arbitrary but fixed order.
    ``weight`` defaults to 1 per row, which makes ``before_col`` a 0-based row
    number.
    """
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    x = _range_partitioned(df.withColumn("__w", w), [*group_cols, *order_cols], partitions)
    part = x.groupBy(_PID, *group_cols).agg(F.sum("__w").alias("__pw"))
    prior = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    part = part.withColumn(_OFF, F.coalesce(F.sum("__pw").over(prior), F.lit(0))).drop("__pw")
    joined = _null_safe_join(x, part, [_PID, *group_cols])
    within = (Window.partitionBy(_PID, *group_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (joined
            .withColumn(before_col, F.col(_OFF) + F.coalesce(F.sum("__w").over(within), F.lit(0)))
            .drop(_PID, _OFF, "__w"))


def ordered_row_numbers(df: DataFrame, order_cols: Sequence[str], name: str,
                        start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order, as a long column ``name``."""
    base = F.lit(start) if isinstance(start, int) else start
    numbered = running_totals(df, order_cols, partitions=partitions, before_col="__rn")
    return numbered.withColumn(name, (F.col("__rn") + base).cast("long")).drop("__rn")


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    NULL values are dropped.  The values are first reduced to value counts
    (so a value repeated on a third of all rows is one row), then ranks come
    from ``running_totals``.  Returns one row per group and probability:
    ``group_cols..., prob, n, quantile``.
    """
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("__v"))
    vc = vals.groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__c"))
    ranked = running_totals(vc, ["__v"], "__c", group_cols, partitions, "__before")
    totals = vc.groupBy(*group_cols).agg(F.sum("__c").alias("n"))
    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob")
    targets = (totals.select(*group_cols, "n", prob_rows)
               .withColumn("__h", (F.col("n") - 1) * F.col("prob"))
               .withColumn("__lo", F.floor("__h"))
               .withColumn("__hi", F.ceil("__h"))
               .withColumn("__frac", F.col("__h") - F.col("__lo")))
    hit_lo = (F.col("__before") <= F.col("__lo")) & (F.col("__lo") < F.col("__before") + F.col("__c"))
    hit_hi = (F.col("__before") <= F.col("__hi")) & (F.col("__hi") < F.col("__before") + F.col("__c"))
    joined = _null_safe_join(ranked, targets, list(group_cols)).where(hit_lo | hit_hi)
    agg = joined.groupBy(*group_cols, "prob", "n", "__frac").agg(
        F.max(F.when(hit_lo, F.col("__v"))).alias("__vlo"),
        F.max(F.when(hit_hi, F.col("__v"))).alias("__vhi"))
    return agg.select(*group_cols, "prob", "n",
                      (F.col("__vlo") + F.col("__frac") * (F.col("__vhi") - F.col("__vlo"))).alias("quantile"))


def quantile_columns(df: DataFrame, value_col: str, probs: dict[str, float],
                     group_cols: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per named probability."""
    q = exact_quantiles(df, value_col, list(probs.values()), group_cols, partitions)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(name)
            for name, p in probs.items()]
    return q.groupBy(*group_cols).agg(F.max("n").alias("n"), *aggs)
