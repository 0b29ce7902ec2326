"""Dimension loads: calendar, type-1 merges, insert-only lookups and versioned (type-2) users.

Every load is a pure function from the stored dimension (None when empty)
and a source to the new dimension.  Surrogate keys of stored rows never
change; new rows are numbered above the current maximum in natural-key
order by ``ordered_row_numbers``, which never sorts the table in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import USER_HASH_COLUMNS, date_key, date_parts, null_safe_differs, user_row_hash
from ..operators.ordering import ordered_row_numbers
from ..operators.quality import impute_signup_date
from ..sources.schemas import USER_COLUMNS


def ntz_literal(value: dt.datetime):
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _day(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def dim_date(spark: SparkSession, start: str | dt.date = "2020-01-01",
             end: str | dt.date = "2030-12-31") -> DataFrame:
    """Calendar, one row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(_day(start)), F.lit(_day(end)))).alias("full_date"))
    return days.select(date_key("full_date").alias("date_id"), "full_date", *date_parts("full_date"))


def dates_outside(calendar: DataFrame, sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Dates that the calendar lacks, as ``table_name, full_date, rows``; sources are (rows, date column)."""
    days = [df.groupBy(F.to_date(col).alias("full_date")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "full_date", "rows") for name, (df, col) in sources.items()]
    found = reduce(DataFrame.unionByName, days).where(F.col("full_date").isNotNull())
    return found.join(calendar.select("full_date"), "full_date", "left_anti").select("table_name", "full_date", "rows")


def max_key(dim: DataFrame | None, sk: str):
    """The largest surrogate key of ``dim`` as a scalar column (0 when empty)."""
    if dim is None:
        return F.lit(0).cast("long")
    return F.coalesce(dim.agg(F.max(sk)).scalar(), F.lit(0)).cast("long")


def number_new_rows(new: DataFrame, dim: DataFrame | None, sk: str, order: Sequence[str]) -> DataFrame:
    """Give ``new`` surrogate keys max+1, max+2, ... in ``order``."""
    return ordered_row_numbers(new, order, sk, start=max_key(dim, sk) + 1)


def scd1_merge(dim: DataFrame | None, src: DataFrame, key: str, sk: str,
               attrs: Sequence[str]) -> DataFrame:
    """Type-1 merge: insert new keys, overwrite changed attributes in place, keep surrogate keys.

    A stored row whose attributes equal the source (NULL equal to NULL) is
    carried unchanged; stored keys absent from the source stay.
    """
    cols = [key, *attrs]
    src = src.select(*cols)
    if dim is None:
        return number_new_rows(src, None, sk, [key]).select(sk, *cols)
    new = src.join(dim.select(key), key, "left_anti")
    s = src.alias("s")
    d = dim.alias("d")
    matched = d.join(s, F.col(f"d.{key}") == F.col(f"s.{key}"), "left")
    changed = F.col(f"s.{key}").isNotNull() & null_safe_differs(
        [F.col(f"d.{a}") for a in attrs], [F.col(f"s.{a}") for a in attrs])
    kept = matched.select(F.col(f"d.{sk}").alias(sk), F.col(f"d.{key}").alias(key), *[
        F.when(changed, F.col(f"s.{a}")).otherwise(F.col(f"d.{a}")).alias(a) for a in attrs])
    inserted = number_new_rows(new, dim, sk, [key]).select(sk, *cols)
    return kept.unionByName(inserted)


LANGUAGE_ATTRS = ("language_name", "popularity_score", "script_type", "native_speakers_millions")
COURSE_ATTRS = ("target_language_sk", "base_language_sk", "difficulty_level", "total_lessons",
                "avg_completion_time_days", "created_date")


def load_dim_language(dim: DataFrame | None, languages: DataFrame) -> DataFrame:
    return scd1_merge(dim, languages.distinct(), "language_id", "language_sk", LANGUAGE_ATTRS)


def course_source(courses: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Courses with both language ids resolved to language surrogate keys (NULL when unmatched)."""
    lang = dim_language.select("language_id", "language_sk")
    target = lang.select(F.col("language_id").alias("target_language_id"),
                         F.col("language_sk").alias("target_language_sk"))
    base = lang.select(F.col("language_id").alias("base_language_id"),
                       F.col("language_sk").alias("base_language_sk"))
    return (courses.join(target, "target_language_id", "left").join(base, "base_language_id", "left")
            .select("course_id", *COURSE_ATTRS))


def load_dim_course(dim: DataFrame | None, courses: DataFrame, dim_language: DataFrame) -> DataFrame:
    return scd1_merge(dim, course_source(courses.distinct(), dim_language), "course_id", "course_sk", COURSE_ATTRS)


def insert_unseen(dim: DataFrame | None, values: DataFrame, col: str, sk: str) -> DataFrame:
    """Insert-only lookup: add distinct non-NULL ``col`` values not yet stored; stored rows never change."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    new = distinct if dim is None else distinct.join(dim.select(col), col, "left_anti")
    inserted = number_new_rows(new, dim, sk, [col]).select(sk, col)
    return inserted if dim is None else dim.select(sk, col).unionByName(inserted)


def load_dim_device(dim: DataFrame | None, users: DataFrame) -> DataFrame:
    """Device types upper-cased (white space kept) and inserted when unseen."""
    return insert_unseen(dim, users.select(F.upper("device_type").alias("device_type")), "device_type", "device_sk")


def load_dim_notification_type(dim: DataFrame | None, notifications: DataFrame) -> DataFrame:
    """Notification types exactly as stored, inserted when unseen."""
    return insert_unseen(dim, notifications, "notification_type", "notification_type_sk")


@dataclass
class UserSource:
    """One run's user rows: accepted (one row per user_id, hashed) and rejected conflicting ids."""
    accepted: DataFrame
    rejected: DataFrame


def prepare_user_source(users: DataFrame) -> UserSource:
    """Deduplicate exact repeats, reject ids with several different rows, add the row hash."""
    distinct = users.select(*USER_COLUMNS).where(F.col("user_id").isNotNull()).distinct()
    per_id = distinct.groupBy("user_id").agg(F.count(F.lit(1)).alias("versions"))
    rejected = per_id.where(F.col("versions") > 1)
    accepted = (distinct.join(rejected.select("user_id"), "user_id", "left_anti")
                .withColumn("record_hash", user_row_hash()))
    return UserSource(accepted, rejected)


SCD2_COLUMNS = ("user_sk", *USER_COLUMNS, "effective_from", "effective_to", "is_current", "record_hash")


def scd2_merge(dim: DataFrame | None, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Versioned user dimension: close a user's current version when its hash changes, open a new one.

    New users open a version; a changed (or NULL) stored hash closes the
    current version at ``run_ts`` and opens another; equal hashes and users
    absent from the source are left alone.  Opened versions get keys above
    the current maximum in user_id order.
    """
    ts = ntz_literal(run_ts)

    def opened(rows: DataFrame) -> DataFrame:
        return number_new_rows(rows.select(*USER_COLUMNS, "record_hash"), dim, "user_sk", ["user_id"]).select(
            "user_sk", *USER_COLUMNS, ts.alias("effective_from"),
            F.lit(None).cast("timestamp_ntz").alias("effective_to"), F.lit(True).alias("is_current"),
            "record_hash")

    if dim is None:
        return opened(source)
    current = dim.where("is_current").select("user_id", F.col("record_hash").alias("__old"))
    # A NULL stored hash never equals the source hash, so it counts as changed.
    changed = (source.join(current, "user_id", "inner")
               .where(~F.col("__old").eqNullSafe(F.col("record_hash"))).select("user_id"))
    new_rows = source.join(current.select("user_id"), "user_id", "left_anti")
    changed_flag = changed.withColumn("__chg", F.lit(True))
    stored = dim.join(changed_flag, "user_id", "left")
    close = F.col("is_current") & F.col("__chg").isNotNull()
    kept = stored.select("user_sk", *USER_COLUMNS, "effective_from",
                         F.when(close, ts).otherwise(F.col("effective_to")).alias("effective_to"),
                         F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
                         "record_hash")
    reopened = source.join(changed, "user_id", "left_semi")
    return kept.unionByName(opened(new_rows.unionByName(reopened)))


SCD1_USER_COLUMNS = ("user_sk", *USER_COLUMNS, "record_hash")


def scd1_hashed_merge(dim: DataFrame | None, source: DataFrame, run_date: dt.date,
                      seed: str | None = None) -> DataFrame:
    """Simplified user dimension: insert new users, overwrite a user when its hash differs.

    The hash is taken before a missing signup date is imputed (one date per
    run, drawn from [2024-01-01, run date)).  A stored NULL hash counts as
    changed.  Users absent from the source stay.
    """
    src = impute_signup_date(source, run_date, seed).drop("imputed")
    if dim is None:
        return number_new_rows(src, None, "user_sk", ["user_id"]).select(*SCD1_USER_COLUMNS)
    s, d = src.alias("s"), dim.alias("d")
    j = d.join(s, F.col("d.user_id") == F.col("s.user_id"), "left")
    overwrite = F.col("s.user_id").isNotNull() & ~F.col("d.record_hash").eqNullSafe(F.col("s.record_hash"))
    kept = j.select(F.col("d.user_sk").alias("user_sk"), *[
        F.when(overwrite, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c)
        for c in (*USER_COLUMNS, "record_hash")])
    new = src.join(dim.select("user_id"), "user_id", "left_anti")
    inserted = number_new_rows(new, dim, "user_sk", ["user_id"]).select(*SCD1_USER_COLUMNS)
    return kept.unionByName(inserted)


def current_user_keys(dim_user: DataFrame) -> DataFrame:
    """user_id -> user_sk of the current version."""
    return dim_user.where("is_current").select("user_id", "user_sk")


__all__ = ["dim_date", "scd1_merge", "load_dim_language", "load_dim_course", "load_dim_device",
           "load_dim_notification_type", "prepare_user_source", "scd2_merge", "scd1_hashed_merge",
           "current_user_keys", "insert_unseen", "USER_HASH_COLUMNS"]
