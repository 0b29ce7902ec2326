"""Declared schemas of the app's source extracts, with column defaults and rules.

These mirror the source model: every id is a 64-bit integer, flags are
booleans, timestamps carry no time zone.  ``DEFAULTS`` are the values a
column gets when a file does not carry that column at all; a NULL that is
present in a file stays NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USER_COLUMNS = ("user_id", "signup_date", "age", "gender", "country", "device_type",
                "referral_source", "learning_motivation", "email_verified", "is_premium")

_USERS = _schema(("user_id", L), ("signup_date", DATE), ("age", I), ("gender", S),
                 ("country", S), ("device_type", S), ("referral_source", S),
                 ("learning_motivation", S), ("email_verified", B), ("is_premium", B))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "languages": _schema(("language_id", L), ("language_name", S), ("popularity_score", D),
                         ("script_type", S), ("native_speakers_millions", D)),
    "courses": _schema(("course_id", L), ("target_language_id", L), ("base_language_id", L),
                       ("difficulty_level", I), ("total_lessons", I),
                       ("avg_completion_time_days", D), ("created_date", DATE)),
    "users": _USERS,
    "users_next": _USERS,
    "user_courses": _schema(("user_course_id", L), ("user_id", L), ("course_id", L),
                            ("start_date", DATE), ("current_level", I), ("total_xp", I),
                            ("crown_count", I), ("lingot_count", I)),
    "daily_activity": _schema(("activity_id", L), ("user_id", L), ("activity_date", DATE),
                              ("lessons_completed", I), ("xp_gained", I),
                              ("time_spent_minutes", D), ("streak_days", I),
                              ("daily_goal_met", B), ("leaderboard_rank", I),
                              ("premium_active", B)),
    "sessions": _schema(("session_id", L), ("user_id", L), ("user_course_id", L),
                        ("session_start", TS), ("session_end", TS),
                        ("exercises_completed", I), ("accuracy_percentage", D),
                        ("skill_practiced", S), ("hearts_lost", I), ("gems_earned", I)),
    "notifications": _schema(("notification_id", L), ("user_id", L), ("sent_date", TS),
                             ("notification_type", S), ("opened", B), ("clicked", B),
                             ("response_time_seconds", I), ("channel", S)),
    "churn_labels": _schema(("user_id", L), ("churn_flag", B), ("churn_date", DATE),
                            ("last_active_date", DATE), ("churn_reason_category", S),
                            ("retention_days", I), ("reactivation_attempts", I)),
}

SOURCE_TABLES = ("languages", "courses", "users", "users_next", "user_courses",
                 "daily_activity", "sessions", "notifications", "churn_labels")

# Declared defaults of the source schema: false for flags, 0 for counters, 1 for current_level.
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"is_premium": False},
    "users_next": {"is_premium": False},
    "user_courses": {"current_level": 1, "total_xp": 0, "crown_count": 0, "lingot_count": 0},
    "daily_activity": {"lessons_completed": 0, "xp_gained": 0, "time_spent_minutes": 0.0,
                       "streak_days": 0, "daily_goal_met": False, "premium_active": False},
    "sessions": {"exercises_completed": 0, "hearts_lost": 0, "gems_earned": 0},
    "notifications": {"opened": False, "clicked": False},
    "churn_labels": {"churn_flag": False, "reactivation_attempts": 0},
}

# Required (NOT NULL) columns beyond the primary key, as (table, column).
NOT_NULL_RULES = (
    ("languages", "language_name"),
    ("users", "signup_date"),
    ("user_courses", "start_date"),
    ("daily_activity", "activity_date"),
    ("sessions", "session_start"),
    ("notifications", "sent_date"),
)

# Maximum text lengths in characters, as (table, column, length).
MAX_LENGTH_RULES = (
    ("languages", "language_name", 50),
    ("languages", "script_type", 20),
    ("users", "gender", 20),
    ("users", "country", 50),
    ("users", "device_type", 20),
    ("users", "referral_source", 50),
    ("users", "learning_motivation", 50),
    ("sessions", "skill_practiced", 50),
    ("notifications", "notification_type", 50),
    ("notifications", "channel", 20),
    ("churn_labels", "churn_reason_category", 50),
)

# Inclusive value ranges, as (table, column, low, high).
RANGE_RULES = (("users", "age", 18, 100),)

# The source model's foreign keys, as (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("courses", "target_language_id", "languages", "language_id"),
    ("courses", "base_language_id", "languages", "language_id"),
    ("user_courses", "course_id", "courses", "course_id"),
    ("sessions", "user_course_id", "user_courses", "user_course_id"),
    ("user_courses", "user_id", "users", "user_id"),
    ("daily_activity", "user_id", "users", "user_id"),
    ("sessions", "user_id", "users", "user_id"),
    ("notifications", "user_id", "users", "user_id"),
    ("churn_labels", "user_id", "users", "user_id"),
)

# Tables profiled by the descriptive jobs.
PROFILED_TABLES = ("users", "daily_activity", "churn_labels", "notifications", "sessions",
                   "courses", "user_courses")
