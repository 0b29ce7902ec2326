"""Churn analytics over user demographics and stored churn labels."""

from __future__ import annotations

from collections.abc import Sequence

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import flag_as_int

DEMOGRAPHIC_COLUMNS = ("user_id", "signup_date", "age", "gender", "country", "device_type",
                       "learning_motivation", "is_premium")
SEGMENT_DIMENSIONS = ("gender", "learning_motivation", "country")
Z95 = 1.959964


def churn_demographics(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Each distinct user row joined to its churn label (inner equi-join on user_id)."""
    return (users.distinct().join(labels, "user_id", "inner")
            .select(*DEMOGRAPHIC_COLUMNS, "churn_flag", "retention_days"))


def churn_distribution(labels: DataFrame) -> DataFrame:
    """Label rows per churn flag (NULL included) and each flag's share of all rows."""
    counts = labels.groupBy("churn_flag").agg(F.count(F.lit(1)).alias("users"))
    # At most three rows (true, false, NULL): a window over them is trivially small.
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("churn_flag", "users", (F.col("users") / total).alias("share"))


def segment_pairs(demographics: DataFrame, dims: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Distinct (dimension, value, user_id, churn_flag) rows with value and flag non-NULL."""
    stacked = demographics.where(F.col("churn_flag").isNotNull()).select(
        "user_id", "churn_flag",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                            for d in dims])).alias("s"))
    return (stacked.select(F.col("s.dimension").alias("dimension"), F.col("s.value").alias("value"),
                           "user_id", "churn_flag")
            .where(F.col("value").isNotNull()).distinct())


def churn_rate_by_segment(demographics: DataFrame,
                          dims: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Churn rate by each dimension separately: users and mean churn flag per value."""
    return (segment_pairs(demographics, dims).groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("users"), F.avg(flag_as_int("churn_flag")).alias("churn_rate")))


def churn_rate_interval(demographics: DataFrame, dim: str = "learning_motivation",
                        z: float = Z95) -> DataFrame:
    """Normal-approximation interval on each group's churn rate: mean +/- z * s / sqrt(n)."""
    pairs = segment_pairs(demographics, [dim])
    stats = pairs.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(flag_as_int("churn_flag")).alias("churn_rate"),
        F.stddev_samp(flag_as_int("churn_flag")).alias("s"))
    half = F.lit(z) * F.col("s") / F.sqrt("n")
    ok = F.col("n") >= 2
    return stats.select(F.col("value").alias(dim), "n", "churn_rate",
                        F.when(ok, F.col("churn_rate") - half).alias("lower"),
                        F.when(ok, F.col("churn_rate") + half).alias("upper"))


def _bootstrap_bounds(resamples: int, level: float, seed: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for value, n, k in zip(pdf["value"], pdf["n"], pdf["k"]):
            n, k = int(n), int(k)
            # Resampling n Bernoulli pairs with replacement: the resampled count of
            # churners is Binomial(n, k/n), so each resample is one binomial draw.
            rng = np.random.default_rng([seed, zlib.crc32(str(value).encode())])
            rates = rng.binomial(n, k / n, size=resamples) / n
            lo, hi = np.percentile(rates, [100 * (1 - level) / 2, 100 * (1 + level) / 2])
            rows.append((value, k / n, float(lo), float(hi)))
        return pd.DataFrame(rows, columns=["value", "churn_rate", "lower", "upper"])
    return fn


def churn_rate_bootstrap_interval(demographics: DataFrame, dim: str = "learning_motivation",
                                  resamples: int = 10_000, level: float = 0.95,
                                  seed: int = 20250831) -> DataFrame:
    """Percentile bootstrap interval of each group's churn rate.

    Spark reduces every group to (n, churners); the resampling then runs on
    that one row per group, where it is exact for a mean of 0/1 values.
    """
    stats = (segment_pairs(demographics, [dim]).groupBy("value")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(flag_as_int("churn_flag")).alias("k")))
    out = stats.groupBy("value").applyInPandas(
        _bootstrap_bounds(resamples, level, seed),
        "value string, churn_rate double, lower double, upper double")
    return out.withColumnRenamed("value", dim)


def top_churn_countries(demographics: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` countries with the highest churn rate, ties by name in binary order."""
    rates = churn_rate_by_segment(demographics, ["country"])
    top = rates.orderBy(F.desc("churn_rate"), F.asc("value")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("churn_rate"), F.asc("value")))
    return top.select(rank.cast("int").alias("rank"), F.col("value").alias("country"), "users", "churn_rate")


def rows_in_top_countries(demographics: DataFrame, k: int = 15) -> DataFrame:
    """Demographic rows whose country is among the ``k`` highest-churn countries."""
    top = top_churn_countries(demographics, k).select("country")
    # The top list holds at most k rows, so broadcasting it is bounded.
    return (demographics.join(F.broadcast(top), "country", "left_semi")
            .select("user_id", "country", "learning_motivation", "churn_flag"))


def premium_retention_lift(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean retention of premium users over that of other users, minus 1."""
    rows = (users.select("user_id", "is_premium").join(labels.select("user_id", "retention_days"), "user_id")
            .where(F.col("is_premium").isNotNull() & F.col("retention_days").isNotNull())
            .distinct())
    agg = rows.agg(
        F.count(F.when(F.col("is_premium"), 1)).alias("premium_users"),
        F.count(F.when(~F.col("is_premium"), 1)).alias("other_users"),
        F.avg(F.when(F.col("is_premium"), F.col("retention_days"))).alias("premium_mean"),
        F.avg(F.when(~F.col("is_premium"), F.col("retention_days"))).alias("other_mean"))
    lift = F.when(F.col("other_mean") != 0, F.col("premium_mean") / F.col("other_mean") - 1)
    return agg.select("premium_users", "other_users", "premium_mean", "other_mean", lift.alias("lift"))


def gender_churn_contingency(demographics: DataFrame) -> DataFrame:
    """Gender by churn-flag user counts, empty cells zero."""
    rows = (demographics.where(F.col("gender").isNotNull() & F.col("churn_flag").isNotNull())
            .select("user_id", "gender", "churn_flag").distinct())
    return rows.groupBy("gender").agg(
        F.count(F.when(~F.col("churn_flag"), 1)).alias("retained"),
        F.count(F.when(F.col("churn_flag"), 1)).alias("churned"))
