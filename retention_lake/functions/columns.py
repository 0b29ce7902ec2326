"""Column expressions shared by the jobs: date keys, row hashes, clamps, lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: ColumnOrName) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(c: ColumnOrName) -> list[Column]:
    """Calendar attributes of a date; day_of_week counts Sunday as 1."""
    d = _col(c)
    dow = F.dayofweek(d)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def flag_as_int(c: ColumnOrName) -> Column:
    """A boolean as 1/0, NULL kept (averages of booleans need numbers)."""
    return _col(c).cast("int")


def row_hash(*cols: tuple[str, str]) -> Column:
    """Lower-case hex SHA-256 of the '|'-joined canonical text of the given columns.

    ``cols`` are (column name, Spark type name) pairs.  NULL becomes the empty
    string (so NULL and '' hash alike), booleans become 1/0 and dates
    ``yyyy-MM-dd``.
    """
    parts = []
    for name, dtype in cols:
        c = F.col(name)
        if dtype == "boolean":
            text = c.cast("int").cast("string")
        elif dtype == "date":
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.sha2(F.concat_ws("|", *parts), 256)


USER_HASH_COLUMNS = (
    ("user_id", "bigint"), ("signup_date", "date"), ("age", "int"), ("gender", "string"),
    ("country", "string"), ("device_type", "string"), ("referral_source", "string"),
    ("learning_motivation", "string"), ("email_verified", "boolean"), ("is_premium", "boolean"),
)


def user_row_hash() -> Column:
    """Row hash of the ten user attributes, in their declared order."""
    return row_hash(*USER_HASH_COLUMNS)


def clamp(c: ColumnOrName, lo: float, hi: float, digits: int | None = None) -> Column:
    """Bound a value to [lo, hi]; NULL stays NULL (least/greatest alone would skip it).

    With ``digits`` the value is first rounded to so many decimals, halves to the even neighbour.
    """
    col = _col(c) if digits is None else F.bround(_col(c), digits)
    return F.when(col.isNull(), F.lit(None)).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def session_minutes(start: ColumnOrName = "session_start", end: ColumnOrName = "session_end") -> Column:
    """Session length in minutes, to the microsecond; negative when the end precedes the start."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(60_000_000.0)


def text_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)], F.lit(False))


def normalised_key(c: ColumnOrName) -> Column:
    """Upper-cased text, white space kept."""
    return F.upper(_col(c))
