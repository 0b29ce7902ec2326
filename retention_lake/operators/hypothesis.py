"""Hypothesis tests: one-way ANOVA, Welch's t, Mann-Whitney U and chi-square.

Spark reduces the data to sufficient statistics (counts, sums, variances,
tie sizes, rank sums); only the p-value of the final one-row result is
computed in Python, by vectorised pandas UDFs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import probability as P
from .ordering import running_totals


def _nullable(fn):
    def apply(*cols: pd.Series) -> pd.Series:
        out = []
        for args in zip(*cols):
            out.append(None if any(a is None or pd.isna(a) for a in args) else fn(*(float(a) for a in args)))
        return pd.Series(out, dtype="float64")
    return apply


@F.pandas_udf(T.DoubleType())
def f_upper_tail(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _nullable(P.f_sf)(f, d1, d2)


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable(P.t_two_sided)(t, df)


@F.pandas_udf(T.DoubleType())
def chi2_upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _nullable(P.chi2_sf)(stat, dof)


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    return _nullable(P.normal_two_sided)(z)


def anova_oneway(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA of ``value`` across ``group``: F, degrees of freedom and p-value."""
    vals = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(
        group, F.col(value).cast("double").alias("v"))
    groups = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"),
                                     F.var_pop("v").alias("vp"))
    grand = vals.agg(F.avg("v")).scalar()
    total = groups.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
                       F.sum(F.col("n") * F.col("vp")).alias("ssw"),
                       F.sum(F.col("n") * F.pow(F.col("m") - grand, 2)).alias("ssb"))
    ssb = F.col("ssb")
    dfb, dfw = F.col("k") - 1, F.col("N") - F.col("k")
    ok = (F.col("k") >= 2) & (F.col("N") > F.col("k")) & (F.col("ssw") > 0)
    fstat = F.when(ok, (ssb / dfb) / (F.col("ssw") / dfw))
    out = total.select(fstat.alias("f_statistic"), dfb.cast("int").alias("df_between"),
                       dfw.cast("long").alias("df_within"))
    return out.withColumn("p_value", f_upper_tail("f_statistic", "df_between", "df_within"))


def welch_t_test(df: DataFrame, value: str, group: str, first: str, second: str) -> DataFrame:
    """Welch's two-sample t-test of ``value``, sample 1 = ``group == first``."""
    v = F.col(value).cast("double")
    g1, g2 = F.col(group) == first, F.col(group) == second
    s = df.where(F.col(value).isNotNull()).agg(
        F.count(F.when(g1, 1)).alias("n1"), F.count(F.when(g2, 1)).alias("n2"),
        F.avg(F.when(g1, v)).alias("m1"), F.avg(F.when(g2, v)).alias("m2"),
        F.var_samp(F.when(g1, v)).alias("v1"), F.var_samp(F.when(g2, v)).alias("v2"))
    a, b = F.col("v1") / F.col("n1"), F.col("v2") / F.col("n2")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(a + b))
    dof = F.when(ok, F.pow(a + b, 2) / (F.pow(a, 2) / (F.col("n1") - 1) + F.pow(b, 2) / (F.col("n2") - 1)))
    out = s.select("n1", "n2", t.alias("t_statistic"), dof.alias("df"))
    return out.withColumn("p_value", t_two_sided_p("t_statistic", "df"))


def mann_whitney_u(df: DataFrame, value: str, group: str, first: str, second: str) -> DataFrame:
    """Mann-Whitney U test with mid-ranks, tie correction and continuity correction.

    Values become counts per (value, sample); a distributed running total
    over distinct values gives each value's mid-rank, so no task ever holds
    more than a slice of the distinct values.
    """
    vals = df.where(F.col(value).isNotNull() & F.col(group).isin(first, second))
    vc = vals.groupBy(F.col(value).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("t"), F.count(F.when(F.col(group) == first, 1)).alias("c1"))
    ranked = running_totals(vc, ["v"], "t", before_col="before")
    mid = F.col("before") + (F.col("t") + 1) / 2.0
    s = ranked.agg(F.sum("c1").cast("double").alias("n1"),
                   (F.sum("t") - F.sum("c1")).cast("double").alias("n2"),
                   F.sum(F.col("c1") * mid).alias("r1"),
                   F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"))
    n1, n2 = F.col("n1"), F.col("n2")
    big_n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12.0 * (big_n + 1 - F.col("ties") / (big_n * (big_n - 1)))
    ok = (n1 > 0) & (n2 > 0) & (var > 0)
    z = F.when(ok, (F.abs(u - n1 * n2 / 2) - 0.5) / F.sqrt(var))
    out = s.select(n1.cast("long").alias("n1"), n2.cast("long").alias("n2"),
                   F.when(ok, u).alias("u_statistic"), z.alias("z"))
    return (out.withColumn("p_value", F.least(F.lit(1.0), normal_two_sided_p(F.greatest(F.col("z"), F.lit(0.0)))))
            .withColumn("p_value", F.when(F.col("z").isNotNull(), F.col("p_value")))
            .drop("z"))


def chi_square_test(table: DataFrame, row_key: str, count_cols: list[str]) -> DataFrame:
    """Chi-square test of independence on a contingency table with one row per category.

    Expected counts cover every cell, empty ones included; with one degree of
    freedom Yates' correction reduces |O - E| by up to 0.5.  Where a whole row
    or column is empty the test has no meaning, and its results are NULL.
    """
    cells = table.select(row_key, F.explode(F.array(*[
        F.struct(F.lit(i).alias("j"), F.col(c).cast("double").alias("o")) for i, c in enumerate(count_cols)])).alias("x"))
    cells = cells.select(row_key, "x.j", "x.o")
    row_tot = cells.groupBy(row_key).agg(F.sum("o").alias("rt"))
    col_tot = cells.groupBy("j").agg(F.sum("o").alias("ct"))
    grand = cells.agg(F.sum("o")).scalar()
    n_rows = table.agg(F.count(F.lit(1))).scalar()
    dof = (n_rows - 1) * (len(count_cols) - 1)
    e = (cells.join(row_tot, row_key).join(col_tot, "j")
         .withColumn("e", F.col("rt") * F.col("ct") / grand))
    diff = F.abs(F.col("o") - F.col("e"))
    corr = F.when(dof == 1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
    stat = e.agg(F.when(F.min("e") > 0, F.sum(F.pow(diff - corr, 2) / F.nullif("e", F.lit(0.0)))).alias("statistic"))
    out = stat.select("statistic", dof.cast("int").alias("dof"))
    p_value = chi2_upper_tail(F.coalesce("statistic", F.lit(0.0)), "dof")
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(), p_value))


def median_split(df: DataFrame, col: str, median_df: DataFrame,
                 high: str = "high", low: str = "low") -> DataFrame:
    """Label rows ``high`` when ``col`` exceeds the median, else ``low``."""
    m = median_df.select("median").scalar()
    return df.select("*", m.alias("median"),
                     F.when(F.col(col) > m, F.lit(high)).otherwise(F.lit(low)).alias("exposure_group"))
