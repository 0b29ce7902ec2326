"""Behavioural user segments: k-means over how often, how recently and how long users have been learning."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .activity import _date, active_days

#: Compared features and how each follows from a user's habits.
FEATURES = {"active_share": "active_share", "recency": "ln(1 + days_since_active)", "tenure": "ln(1 + days_since_first)"}


def learning_habits(activity: DataFrame, as_of: str | dt.date = "2025-08-31") -> DataFrame:
    """Per user with an active day: share of days active since the first, and days since the last and the first."""
    days = active_days(activity).where(F.col("activity_date") <= _date(as_of))
    since = lambda day: F.datediff(_date(as_of), day).alias
    habits = days.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), since(F.max("activity_date"))("days_since_active"),
                                         since(F.min("activity_date"))("days_since_first"))
    return habits.select("user_id", (F.col("n") / (F.col("days_since_first") + 1)).alias("active_share"), "days_since_active", "days_since_first")


@dataclass(frozen=True)
class Segments:
    """Scaling of each feature (mean, standard deviation) and the scaled mean of each segment, from segment 1 on."""
    scaling: tuple[tuple[float, float], ...]
    means: tuple[tuple[float, ...], ...]

    def features(self) -> list[Column]:
        return [(F.expr(e) - mean) / std if std > 0 else F.lit(0.0) for e, (mean, std) in zip(FEATURES.values(), self.scaling, strict=True)]

    def assign(self, habits: DataFrame) -> DataFrame:
        """Add ``segment``, the one whose mean is nearest; for new users as for those it was fitted on."""
        if not self.means:
            return habits.withColumn("segment", F.lit(None).cast("int"))
        distances = [F.struct(sum(((f - m) * (f - m) for f, m in zip(self.features(), means, strict=True)), F.lit(0.0)).alias("distance"),
                              F.lit(i).alias("segment")) for i, means in enumerate(self.means, 1)]
        return habits.withColumn("segment", F.array_min(F.array(*distances))["segment"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``scaling`` and ``means`` as tables under ``path``."""
        names = ", ".join(f"{n} double" for n in FEATURES)
        spark.createDataFrame([(n, *s) for n, s in zip(FEATURES, self.scaling)], "feature string, mean double, std double").write.parquet(f"{path}/scaling")
        spark.createDataFrame([(i, *m) for i, m in enumerate(self.means, 1)], f"segment int, {names}").write.parquet(f"{path}/means")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segments:
        scaling = {r["feature"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{path}/scaling").collect()}
        means = sorted(tuple(r) for r in spark.read.parquet(f"{path}/means").select("segment", *FEATURES).collect())
        return cls(tuple(scaling[n] for n in FEATURES), tuple(m[1:] for m in means))


def fit_segments(habits: DataFrame, k: int = 4, starts: int = 6) -> Segments:
    """Split users into ``k`` segments of small squared distance, the best of several starts.

    ``habits`` is read many times and should be a written table.  Segments are
    numbered by their users' mean days since the last active day.  There are
    fewer than ``k`` only if users show fewer different habits.
    """
    stats = habits.agg(*[f(F.expr(e)) for e in FEATURES.values() for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    if stats[0] is None:
        return Segments(tuple((0.0, 0.0) for _ in FEATURES), ())
    by_feature = [stats[i:i + 4] for i in range(0, len(stats), 4)]
    scaling = tuple((mean, std if low < high else 0.0) for mean, std, low, high in by_feature)
    scaled = habits.select("days_since_active", *[f.alias(n) for n, f in zip(FEATURES, Segments(scaling, ()).features(), strict=True)])
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(scaled)
    best = (0, math.inf, ())
    for seed in range(starts):
        fitted = KMeans(k=k, seed=seed, maxIter=50, tol=1e-4).fit(vectors)
        used = sum(size > 0 for size in fitted.summary.clusterSizes)
        if (-used, fitted.summary.trainingCost) < (-best[0], best[1]):
            best = (used, fitted.summary.trainingCost, tuple(tuple(map(float, c)) for c in fitted.clusterCenters()))
    found = Segments(scaling, best[2])
    recency = found.assign(habits).groupBy("segment").agg(F.avg("days_since_active").alias("days")).orderBy("days", "segment").collect()
    return Segments(scaling, tuple(found.means[r["segment"] - 1] for r in recency))
