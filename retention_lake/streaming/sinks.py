"""Exactly-once Parquet sinks for Structured Streaming micro-batches.

Each micro-batch is written to its own folder ``<sink>/batch_id=<n>`` with
overwrite mode, so a batch replayed after a failure replaces its own output
instead of adding to it.  Together with the stream checkpoint this makes
the sinks exactly-once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from ..sources.tables import read_if_exists


def read_log(spark: SparkSession, sink: str) -> DataFrame | None:
    return read_if_exists(spark, sink)


class InsertIfAbsentSink:
    """foreachBatch writer appending rows whose key is not stored yet (first arrival wins).

    ``build`` turns a batch of source rows into output rows; it must keep
    ``key`` and a ``month`` column (yyyyMM).  Stored keys are looked up only
    in the months the batch touches, so a batch reads a bounded slice of
    the sink rather than all of it.
    """

    def __init__(self, sink: str, key: Sequence[str], build: Callable[[DataFrame], DataFrame]):
        self.sink = sink.rstrip("/")
        self.key = list(key)
        self.build = build

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        built = self.build(batch.dropDuplicates(self.key)).persist()
        rows = built
        months = rows.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
        if months is None or months["lo"] is None:
            built.unpersist()
            return
        stored = read_log(spark, self.sink)
        if stored is not None:
            earlier = stored.where((F.col("batch_id") != batch_id) & F.col("month").between(months["lo"], months["hi"]))
            rows = rows.join(earlier.select(*self.key).distinct(), self.key, "left_anti")
        rows.write.mode("overwrite").partitionBy("month").parquet(f"{self.sink}/batch_id={batch_id}")
        built.unpersist()

    def result(self, spark: SparkSession) -> DataFrame | None:
        stored = read_log(spark, self.sink)
        return None if stored is None else stored.drop("batch_id")


class KeepLowestSink:
    """foreachBatch writer for a keyed table keeping, per key, the row with the lowest ``order`` value.

    ``date`` is the key column that tells a row's month.  A batch is merged
    with the stored rows of the months it touches, and those months are
    written anew in the batch's folder; a month's current rows are those of
    the last batch that wrote it.  A replayed batch merges with what came
    before it and replaces its own folder.  Former versions of a month stay
    on disk.
    """

    def __init__(self, sink: str, key: Sequence[str], order: str, date: str):
        self.sink = sink.rstrip("/")
        self.key = list(key)
        self.order = order
        self.date = date

    def _best(self, df: DataFrame) -> DataFrame:
        """The row to keep of each key; a task gets a range of dates, so it writes few months."""
        df = df.repartitionByRange(shuffle_partitions(df.sparkSession), self.date, *[k for k in self.key if k != self.date])
        w = Window.partitionBy(*self.key).orderBy(F.col(self.order).asc())
        return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")

    def _current(self, stored: DataFrame) -> DataFrame:
        latest = stored.groupBy("month").agg(F.max("batch_id").alias("batch_id"))  # one row per month
        return stored.join(F.broadcast(latest), ["month", "batch_id"], "left_semi").drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(F.year(self.date) * 100 + F.month(self.date), F.lit(0)).cast("int")
        rows = batch.withColumn("month", month)
        months = [r["month"] for r in rows.select("month").distinct().collect()]  # bounded by the calendar
        if not months:
            return
        stored = read_log(batch.sparkSession, self.sink)
        if stored is not None:
            earlier = stored.where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
            rows = rows.unionByName(self._current(earlier))
        self._best(rows).write.mode("overwrite").partitionBy("month").parquet(f"{self.sink}/batch_id={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame | None:
        stored = read_log(spark, self.sink)
        return None if stored is None else self._current(stored).drop("month")
