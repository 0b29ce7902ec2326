"""Erasure of users from source tables and the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .loads import Sources
from .store import Warehouse


@dataclass
class Owned:
    """A table whose rows belong to users: by ``user_id``, or by a ``key`` that ``owners`` gives with ``user_id``."""

    rows: DataFrame
    key: str = "user_id"
    owners: DataFrame | None = None


def closed_accounts(users: DataFrame, users_next: DataFrame) -> DataFrame:
    """Users of the former extract whom the later one lacks."""
    return users.select("user_id").where("user_id is not null").distinct().join(users_next.select("user_id"), "user_id", "left_anti")


def owned_tables(wh: Warehouse, src: Sources) -> dict[str, Owned]:
    """The user dimension and the facts of a warehouse; facts without a user id are traced by their source rows."""
    return {"dim_user": Owned(wh.read("dim_user")), "fact_daily_activity": Owned(wh.read_fact("fact_daily_activity")),
            "fact_session": Owned(wh.read_fact("fact_session"), "session_id", src.sessions),
            "fact_notification": Owned(wh.read_fact("fact_notification"), "notification_id", src.notifications)}


def erase_accounts(tables: Mapping[str, Owned], accounts: DataFrame, folder: str) -> DataFrame:
    """Write each table without the rows of ``accounts`` to ``folder/<name>``, and report what went.

    Rows without an owner stay, and the given tables aren't touched.  Returns
    ``table_name, rows_before, rows_erased, rows_after, users_erased``; fails
    if a written table still holds a row of one of the accounts.
    """
    spark = accounts.sparkSession
    accounts.write.parquet(f"{folder}/_accounts")
    accounts = spark.read.parquet(f"{folder}/_accounts")
    counts, left = [], []
    for name, table in tables.items():
        gone = accounts
        if table.owners is not None:  # looked up once, then read by each step below
            table.owners.select(table.key, "user_id").join(accounts, "user_id").distinct().write.parquet(f"{folder}/_owned/{name}")
            gone = spark.read.parquet(f"{folder}/_owned/{name}")
        kept = table.rows.join(gone, table.key, "left_anti").select(*table.rows.columns)
        writer = kept.write.partitionBy("month") if "month" in kept.columns else kept.write
        writer.parquet(f"{folder}/{name}")
        named = F.lit(name).alias("table_name")
        left.append(spark.read.schema(kept.schema).parquet(f"{folder}/{name}").join(gone, table.key, "left_semi").select(named))
        none = F.lit(0).cast("long")
        counts.append(table.rows.agg(F.count(F.lit(1)).alias("rows_before")).select(named, "rows_before", none.alias("rows_erased"), none.alias("users_erased")))
        counts.append(table.rows.join(gone, table.key).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                      .agg(F.coalesce(F.sum("n"), none).alias("rows_erased"), F.count(F.lit(1)).alias("users_erased"))
                      .select(named, none.alias("rows_before"), "rows_erased", "users_erased"))
    if missed := [r[0] for r in reduce(DataFrame.unionByName, left).distinct().collect()]:
        raise ValueError(f"rows of closed accounts are left in {missed}")
    totals = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("rows_before", "rows_erased", "users_erased")])
    totals.select("table_name", "rows_before", "rows_erased", (F.col("rows_before") - F.col("rows_erased")).alias("rows_after"),
                  "users_erased").write.parquet(f"{folder}/_report")
    return spark.read.parquet(f"{folder}/_report")
