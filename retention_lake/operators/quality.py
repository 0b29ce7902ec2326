"""Data-quality checks of the source extracts: counts, constraints, keys, orphans, quarantine."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clamp, text_length
from ..sources.schemas import FOREIGN_KEYS, MAX_LENGTH_RULES, NOT_NULL_RULES, RANGE_RULES


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, repeats included."""
    return _union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"), "row_count")
                       for name, df in tables.items()])


def _rules_by_table(tables: Mapping[str, DataFrame]) -> dict[str, list[tuple[str, str, Column]]]:
    """Per table, (column, rule, violated) for every not-null, length and range rule."""
    rules: dict[str, list[tuple[str, str, Column]]] = {}
    for t, c in NOT_NULL_RULES:
        rules.setdefault(t, []).append((c, "not_null", F.col(c).isNull()))
    for t, c, n in MAX_LENGTH_RULES:
        rules.setdefault(t, []).append((c, "max_length", F.coalesce(text_length(c) > n, F.lit(False))))
    for t, c, lo, hi in RANGE_RULES:
        rules.setdefault(t, []).append((c, "range", F.coalesce(~F.col(c).between(lo, hi), F.lit(False))))
    return {t: r for t, r in rules.items() if t in tables}


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking each not-null, length and range rule; one aggregation per table."""
    parts = []
    for t, rules in _rules_by_table(tables).items():
        counts = tables[t].agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"r{i}").alias("violations"))
            for i, (c, rule, _) in enumerate(rules)])).alias("s")).select("s.*"))
    return _union_all(parts)


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key values (first column) on two or more rows, with the number of distinct rows."""
    parts = []
    for t, df in tables.items():
        key = df.columns[0]
        rows = (df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c")))
        keyed = rows.groupBy(key).agg(F.sum("c").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(keyed.where(F.col("row_count") > 1).select(
            F.lit(t).alias("table_name"), F.col(key).cast("long").alias("key_value"),
            F.col("row_count").cast("long").alias("row_count"),
            F.col("distinct_rows").cast("long").alias("distinct_rows")))
    return _union_all(parts)


def _orphan_marks(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def orphan_rows(tables: Mapping[str, DataFrame],
                foreign_keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Orphaned child rows and distinct orphan key values per foreign key; NULL keys never orphan."""
    parts = []
    for child, col, parent, pcol in foreign_keys:
        orphans = _orphan_marks(tables[child].select(col), col, tables[parent], pcol)
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                                 F.count_distinct(col).alias("orphan_values"))
                     .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_values"))
    return _union_all(parts)


def flag_rule_breaks(tables: Mapping[str, DataFrame],
                     foreign_keys: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> dict[str, DataFrame]:
    """Each table's rows as stored, with ``__breaks``: an array of (column_name, rule) broken.

    Orphan checks join each foreign key against the distinct parent keys,
    a left join that keeps every child row.
    """
    rules = _rules_by_table(tables)
    out = {}
    for t, df in tables.items():
        marked = df
        checks: list[Column] = [F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
                                for c, rule, cond in rules.get(t, [])]
        for i, (child, col, parent, pcol) in enumerate(fk for fk in foreign_keys if fk[0] == t):
            flag = f"__parent{i}"
            keys = (tables[parent].select(F.col(pcol).alias(f"__pk{i}")).where(F.col(f"__pk{i}").isNotNull())
                    .distinct().withColumn(flag, F.lit(True)))
            marked = marked.join(keys, marked[col] == keys[f"__pk{i}"], "left").drop(f"__pk{i}")
            checks.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(),
                                 F.struct(F.lit(col).alias("column_name"), F.lit("orphan").alias("rule"))))
        breaks = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array()
        out[t] = marked.withColumn("__breaks", breaks).drop(*[c for c in marked.columns if c.startswith("__parent")])
    return out


def quarantine_reasons(flagged: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, column, rule) broken; repeated rows collapse."""
    parts = []
    for t, df in flagged.items():
        key = df.columns[0]
        parts.append(df.select(F.lit(t).alias("table_name"), F.col(key).cast("long").alias("row_id"),
                               F.explode("__breaks").alias("b"))
                     .select("table_name", "row_id", "b.column_name", "b.rule"))
    return _union_all(parts).distinct()


def split_accepted(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with their reasons) of one flagged table."""
    accepted = flagged.where(F.size("__breaks") == 0).drop("__breaks")
    quarantined = flagged.where(F.size("__breaks") > 0).withColumnRenamed("__breaks", "reasons")
    return accepted, quarantined


def impute_signup_date(users: DataFrame, run_date: str | dt.date | None = None,
                       seed: str | None = None, start: str | dt.date = "2024-01-01") -> DataFrame:
    """Fill NULL signup dates with one pseudo-random date D per run, start <= D < run date.

    D comes from the MD5 of ``seed`` (by default the run date), so every NULL
    of a run gets the same date and a run can be repeated exactly.
    """
    run = run_date if isinstance(run_date, dt.date) else (
        dt.date.fromisoformat(run_date) if run_date else dt.date.today())
    lo = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    span = max((run - lo).days, 1)
    token = seed if seed is not None else run.isoformat()
    offset = F.pmod(F.conv(F.substring(F.md5(F.lit(token)), 1, 12), 16, 10).cast("long"), F.lit(span))
    filled = F.date_add(F.lit(lo), offset.cast("int"))
    return users.select(
        "user_id", F.coalesce(F.col("signup_date"), filled).alias("signup_date"),
        *[c for c in users.columns if c not in ("user_id", "signup_date")],
        F.col("signup_date").isNull().alias("imputed"))


def clean_user_attributes(users: DataFrame) -> DataFrame:
    """Upper-cased device type (spaces kept), country cut to 49 characters, age bounded to 18-100."""
    return users.select("user_id", clamp("age", 18, 100).cast("int").alias("age"),
                        F.substring("country", 1, 49).alias("country"),
                        F.upper("device_type").alias("device_type"))
