"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("languages", "courses", "users", "users_next", "user_courses", "daily_activity", "sessions",
          "notifications", "churn_labels")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _is_number(v) -> bool:
    return isinstance(v, (float, decimal.Decimal))


def _order(row: tuple) -> tuple:
    """Sorts rows by their exact values first; fractions only order rows that agree in all others."""
    exact = tuple(str(v) for v in row if not _is_number(v))
    return exact, tuple(-math.inf if math.isnan(v) else float(v) for v in row if _is_number(v)), str(row)


def _same(a, b) -> bool:
    if not _is_number(a) and not _is_number(b):
        return a == b
    if a is None or b is None:
        return False
    a, b = float(a), float(b)
    return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12) or math.isnan(a) and math.isnan(b)


def assert_same(spark_df, folder: str, sql: str) -> None:
    """The same rows in any order; fractions may differ by how they were summed."""
    cols, expected = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    fractions = [any(_is_number(r[i]) for r in (*got, *expected)) for i in range(len(cols))]
    as_floats = lambda rows: sorted((tuple(float(v) if f and v is not None else v for v, f in zip(r, fractions, strict=True)) for r in rows), key=_order)
    got, want = as_floats(got), as_floats(expected)
    assert len(got) == len(want), f"{len(got)} rows, not {len(want)}"
    wrong = [(a, b) for a, b in zip(got, want, strict=True) if not all(map(_same, a, b))]
    assert not wrong, f"{len(wrong)} rows differ (got, want): {wrong[:5]}"
