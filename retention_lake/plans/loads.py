"""Warehouse runs: the full (gold) load, the simplified load, key-based top-ups, fact layout.

Each step writes its target before the next step reads it, so every step
starts from a short lineage and a failed run can simply be rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_key
from ..session import shuffle_partitions
from .dimensions import (current_user_keys, dim_date, load_dim_course, load_dim_device,
                         load_dim_language, load_dim_notification_type, prepare_user_source,
                         scd1_hashed_merge, scd2_merge)
from .facts import (FLOOR, STATE_TABLE, FactLoad, daily_activity_fact, incremental_slice, load_fact,
                    notification_fact, session_fact)
from .store import Warehouse

AS_OF = dt.datetime(2025, 8, 31)
NEXT_EXTRACT = dt.datetime(2025, 9, 1)


@dataclass
class UserExtract:
    """A full users extract and the time it was taken."""
    rows: DataFrame
    taken_at: dt.datetime


@dataclass
class Sources:
    """The source tables a warehouse run reads."""
    languages: DataFrame
    courses: DataFrame
    user_extracts: Sequence[UserExtract]
    user_courses: DataFrame
    daily_activity: DataFrame
    sessions: DataFrame
    notifications: DataFrame
    churn_labels: DataFrame
    rejected: dict[str, DataFrame] = field(default_factory=dict)


def ensure_dim_date(wh: Warehouse, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    """Create the calendar once; a rerun leaves it unchanged."""
    current = wh.read("dim_date")
    return current if current is not None else wh.write_version("dim_date", dim_date(wh.spark, start, end))


def refresh_lookups(wh: Warehouse, src: Sources) -> None:
    """Languages and courses (type 1), then device and notification types (insert-only)."""
    lang = wh.write_version("dim_language", load_dim_language(wh.read("dim_language"), src.languages))
    wh.write_version("dim_course", load_dim_course(wh.read("dim_course"), src.courses, lang))
    for extract in src.user_extracts:
        wh.write_version("dim_device", load_dim_device(wh.read("dim_device"), extract.rows))
    refresh_notification_types(wh, src.notifications)


def refresh_notification_types(wh: Warehouse, notifications: DataFrame) -> None:
    wh.write_version("dim_notification_type",
                     load_dim_notification_type(wh.read("dim_notification_type"), notifications))


def refresh_dim_user_scd2(wh: Warehouse, extracts: Sequence[UserExtract]) -> dict[dt.datetime, DataFrame]:
    """Apply user extracts in the order they were taken to the versioned user dimension.

    An extract not newer than the latest version already opened has been
    applied and is skipped, so rerunning a run changes nothing.  Returns the
    rejected conflicting user ids of each applied extract.
    """
    rejected = {}
    for extract in sorted(extracts, key=lambda e: e.taken_at):
        dim = wh.read("dim_user")
        if dim is not None:
            latest = dim.agg(F.max("effective_from")).first()[0]
            if latest is not None and extract.taken_at <= latest:
                continue
        source = prepare_user_source(extract.rows)
        rejected[extract.taken_at] = source.rejected
        wh.write_version("dim_user", scd2_merge(dim, source.accepted, extract.taken_at))
    return rejected


def fact_loads(wh: Warehouse, src: Sources, run_ts: dt.datetime) -> list[tuple[FactLoad, DataFrame]]:
    """The three incremental fact loads, keyed against the current dimensions."""
    user_keys = current_user_keys(wh.read("dim_user"))
    types = wh.read("dim_notification_type")
    return [
        (FactLoad("fact_daily_activity", "activity_id", "fact_sk", "activity_date",
                  lambda: F.col("activity_date").cast("timestamp_ntz"),
                  lambda rows: daily_activity_fact(rows, user_keys, src.churn_labels, run_ts)),
         src.daily_activity),
        (FactLoad("fact_session", "session_id", "fact_session_sk", "session_start",
                  lambda: F.coalesce("session_start", "session_end"),
                  lambda rows: session_fact(rows, user_keys, src.user_courses, run_ts), "session_end"),
         src.sessions),
        (FactLoad("fact_notification", "notification_id", "fact_notification_sk", "sent_date",
                  lambda: F.col("sent_date"),
                  lambda rows: notification_fact(rows, user_keys, types, run_ts)),
         src.notifications),
    ]


def gold_load(wh: Warehouse, src: Sources, run_ts: dt.datetime, job: str = "gold_load",
              lookback_days: int | None = 31, only: str | None = None) -> DataFrame:
    """The full warehouse run: calendar and dimensions, three facts, one state row per fact.

    Each fact's state row is written after the fact itself.  ``only`` limits
    the run to one fact and the dimensions it is keyed by.  Rows that arrive
    more than ``lookback_days`` behind the high-water mark are left to a
    reconciling run, which looks at all rows: ``lookback_days=None``
    (``late_rows`` lists them).  Returns the load-state table.
    """
    if only is None:
        ensure_dim_date(wh)
        refresh_lookups(wh, src)
    elif only == "fact_notification":
        refresh_notification_types(wh, src.notifications)
    src.rejected.update({str(k): v for k, v in refresh_dim_user_scd2(wh, src.user_extracts).items()})
    for spec, source in fact_loads(wh, src, run_ts):
        if only and spec.table != only:
            continue
        load_fact(wh, spec, source, job, run_ts, lookback_days)
    return wh.read(STATE_TABLE).where(F.col("job_name") == job)


def late_rows(wh: Warehouse, src: Sources) -> DataFrame:
    """Source rows that no fact load has stored, as ``table_name, source_key``.

    After a load these are the rows that came in behind its lookback.  All
    keys are compared, so run this as an audit rather than with every load.
    """
    missing = []
    for spec, source in fact_loads(wh, src, FLOOR):
        keys = incremental_slice(source, spec.event_date, FLOOR, spec.fallback).select(
            F.lit(spec.table).alias("table_name"), F.col(spec.source_key).alias("source_key")).distinct()
        stored = wh.read_fact(spec.table)
        missing.append(keys if stored is None else keys.join(
            stored.select(F.col(spec.fact_key).alias("source_key")), "source_key", "left_anti").select(keys.columns))
    return missing[0].unionByName(missing[1]).unionByName(missing[2])


FACT_KEYS = {
    "fact_daily_activity": ("daily_activity", ("activity_date", "user_id"), "activity_date"),
    "fact_session": ("sessions", ("session_id",), "session_start"),
    "fact_notification": ("notifications", ("notification_id",), "sent_date"),
}


def missing_rows(source: DataFrame, stored: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Distinct source rows whose key is not stored; rows with a NULL key part are never inserted.

    For a composite key every distinct row of an absent key is returned.
    Rows are dealt by key once, for the look-up and the search for repeats alike.
    """
    rows, tasks = source, shuffle_partitions(source.sparkSession)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if stored is None:
        return rows.repartition(tasks, *keys).distinct()
    return rows.join(stored.select(*keys).repartition(tasks, *keys), list(keys), "left_anti").distinct()


def append_missing_facts(wh: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Key-based top-up of the three facts: insert only rows whose fact key is not yet stored.

    Facts that hold dimension keys get them for the new rows too, and so do
    new facts of a warehouse that has its dimensions; their sources then include ``user_courses``.
    Returns rows before, inserted and after per fact.
    """
    spark = wh.spark
    report = []
    for table, (source_name, keys, _) in FACT_KEYS.items():
        stored = wh.read_fact(table)
        before = 0 if stored is None else stored.count()
        rows = missing_rows(sources[source_name], stored, keys)
        keyed = wh.current_version("dim_user") is not None if stored is None else "date_id" in stored.columns
        if keyed:
            rows = with_dimension_keys(wh, table, rows, sources["user_courses"])
        wh.append_fact(table, rows)
        after = wh.read_fact(table).count()
        report.append((table, before, after - before, after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_inserted bigint, "
                                         "rows_after bigint")


def with_dimension_keys(wh: Warehouse, table: str, rows: DataFrame, user_courses: DataFrame) -> DataFrame:
    """Add the date and user keys to a fact's source rows, the type key to notifications, the enrolment key to sessions.

    A session's day is that of its start, else of its end.  A key is NULL
    when the dimension lacks the value.
    """
    day = F.coalesce("session_start", "session_end") if table == "fact_session" else F.col(FACT_KEYS[table][2])
    keyed = (rows.join(wh.read("dim_user").select("user_id", "user_sk"), "user_id", "left")
             .withColumn("date_id", date_key(F.to_date(day))))
    if table == "fact_notification":
        keyed = keyed.join(wh.read("dim_notification_type"), "notification_type", "left")
    if table == "fact_session":
        known = user_courses.select("user_course_id", F.col("user_course_id").alias("user_course_sk")).distinct()
        keyed = keyed.join(known, "user_course_id", "left")
    return keyed


def key_coverage(wh: Warehouse, user_courses: DataFrame) -> DataFrame:
    """Rows per fact and month, and how many of their stored keys find a row in each dimension.

    Each key is counted by itself, per month and value, before it meets its dimension:
    there are far fewer values of one key than combinations of all.
    ``with_enrolment`` is NULL except for sessions, ``with_type`` except for notifications.
    """
    dimensions = {"with_date": ("date_id", wh.read("dim_date"), "date_id"), "with_user": ("user_sk", wh.read("dim_user"), "user_sk"),
                  "with_enrolment": ("user_course_sk", user_courses, "user_course_id"),
                  "with_type": ("notification_type_sk", wh.read("dim_notification_type"), "notification_type_sk")}
    out = wh.spark.createDataFrame([], "table_name string, month date, rows bigint, " + ", ".join(f"{c} bigint" for c in dimensions))
    for table, (_, _, event) in FACT_KEYS.items():
        fact = wh.read_fact(table)
        if fact is None:
            continue
        held = {c: d for c, d in dimensions.items() if d[0] in fact.columns}
        month, n = F.trunc(F.to_date(event), "month").alias("month"), F.count(F.lit(1))
        counts = fact.groupBy(month).agg(n.alias("rows"))
        for column, (key, dimension, dimension_key) in held.items():
            known = dimension.select(F.col(dimension_key).alias(key)).distinct()
            found = fact.groupBy(month, key).agg(n.alias("n")).join(known, key, "left_semi")
            counts = counts.unionByName(found.groupBy("month").agg(F.sum("n").alias(column)), allowMissingColumns=True)
        found = [F.coalesce(F.sum(c), F.lit(0)).alias(c) if c in held else F.lit(None).cast("long").alias(c) for c in dimensions]
        out = out.unionByName(counts.groupBy("month").agg(F.sum("rows").alias("rows"), *found).withColumn("table_name", F.lit(table)))
    return out


def catch_up(wh: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Top up the three facts and prove it: the rows added per fact and month, and how many of them hold each key.

    Facts are only appended to, so what a run added is the difference of the
    coverage after and before it.  A further run over the same rows adds nothing.
    """
    before = key_coverage(wh, sources["user_courses"]).checkpoint()
    append_missing_facts(wh, sources)
    after = key_coverage(wh, sources["user_courses"])
    same = (F.col("a.table_name") == F.col("b.table_name")) & F.col("a.month").eqNullSafe(F.col("b.month"))
    added = [(F.col(f"a.{c}") - F.coalesce(f"b.{c}", F.lit(0))).alias(name) for c, name in (
        ("rows", "rows_added"), ("with_date", "with_date"), ("with_user", "with_user"), ("with_enrolment", "with_enrolment"), ("with_type", "with_type"))]
    return after.alias("a").join(before.alias("b"), same, "left").select("a.table_name", "a.month", *added).where("rows_added > 0").checkpoint()


def refresh_simplified_dimensions(wh: Warehouse, src: Sources, run_dates: Sequence[dt.date], seed: str | None = None) -> None:
    """Load the dimensions of the simplified warehouse: calendar, type-1 lookups and hashed users."""
    ensure_dim_date(wh)
    refresh_lookups(wh, src)
    for extract, run_date in zip(src.user_extracts, run_dates):
        source = prepare_user_source(extract.rows)
        src.rejected[str(run_date)] = source.rejected
        wh.write_version("dim_user", scd1_hashed_merge(wh.read("dim_user"), source.accepted, run_date,
                                                       seed=seed or run_date.isoformat()))


def fill_simplified(wh: Warehouse, src: Sources, run_dates: Sequence[dt.date], seed: str | None = None) -> None:
    """Load the simplified warehouse: its dimensions, then key-based fact top-ups."""
    refresh_simplified_dimensions(wh, src, run_dates, seed)
    append_missing_facts(wh, {"daily_activity": src.daily_activity, "sessions": src.sessions,
                              "notifications": src.notifications, "user_courses": src.user_courses})


def simplified_load(wh: Warehouse, src: Sources, run_dates: Sequence[dt.date],
                    seed: str | None = None) -> DataFrame:
    """The alternative run: type-1 dimensions, hashed user dimension, key-based fact top-ups.

    Facts hold the source columns and the keys of the dimensions.  Returns
    each target table's row count after the run.
    """
    fill_simplified(wh, src, run_dates, seed)
    counts = []
    for table in ("dim_date", "dim_language", "dim_course", "dim_device", "dim_notification_type", "dim_user"):
        counts.append(wh.read(table).select(F.lit(table).alias("table_name"), F.lit(1).alias("__one")))
    for table in FACT_KEYS:
        fact = wh.read_fact(table)
        counts.append(fact.select(F.lit(table).alias("table_name"), F.lit(1).alias("__one")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("table_name").agg(F.count("__one").cast("long").alias("row_count"))


def fact_layout_report(wh: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Rows per (fact, month partition) as stored; month folders are read as a partition column."""
    parts = [wh.read_fact(t).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), F.col("month").cast("int"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
