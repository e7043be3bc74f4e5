"""Descriptive statistics as single-pass aggregates.

All but the quartiles are one ``agg`` (partial aggregation per task, tiny shuffle);
wide one-row results are turned into rows with ``explode`` of an array of
structs rather than by a second pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import running_sums


def rows_from_wide(wide: DataFrame, entries: list[tuple[str, dict[str, str]]], key: str) -> DataFrame:
    """Turn a one-row aggregate into one row per entry: (key value, named fields)."""
    structs = [F.struct(F.lit(name).alias(key), *[F.col(src).alias(dst) for dst, src in fields.items()])
               for name, fields in entries]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null count, mean, sample stddev, min, max (doubles) and null count."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.count_if(x.isNull()).alias(f"{c}__nulls")]
    entries = [(c, {"n": f"{c}__n", "mean": f"{c}__mean", "stddev": f"{c}__sd", "min": f"{c}__min",
                    "max": f"{c}__max", "nulls": f"{c}__nulls"}) for c in cols]
    return rows_from_wide(df.agg(*aggs), entries, "column_name")


def five_number_summary(df: DataFrame, col: str, by: str) -> DataFrame:
    """Min, quartiles (linear interpolation at 1 + p(n - 1)) and max per group.

    Exact in bounded memory. Rows are first counted per value, then the values
    are sorted over many tasks and their counts summed up, which tells the places
    in the order that each value takes. No task holds all values of a group.
    """
    counts = df.groupBy(F.col(by).alias("group"), F.col(col).cast("double").alias("x")).agg(F.count(col).alias("n"))
    placed = running_sums(counts, ["group", "x"], {"upto": "n"})
    groups = placed.groupBy(F.col("group").alias("_group")).agg(
        F.min("x").alias("min"), F.max("x").alias("max"), F.sum("n").alias("size"), F.min(F.col("upto") - F.col("n")).alias("start"))
    found = placed.join(groups, F.col("group").eqNullSafe(F.col("_group")))
    first, end = F.col("upto") - F.col("n") - F.col("start"), F.col("upto") - F.col("start")

    def quantile(p: float) -> Column:
        at = (F.col("size") - 1) * F.lit(p)
        value = lambda place: F.max(F.when((first <= place) & (place < end), F.col("x")))
        low, high, part = value(F.floor(at)), value(F.ceil(at)), F.max(at - F.floor(at))
        return F.when(low == high, low).otherwise(low * (1 - part) + high * part)

    return found.groupBy("group").agg(
        F.max("min").alias("min"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"),
        F.max("max").alias("max")).withColumnRenamed("group", by)


def mean_standard_error(df: DataFrame, col: str, by: str) -> DataFrame:
    x = F.col(col).cast("double")
    out = df.groupBy(by).agg(F.count(x).alias("n"), F.min(x).alias("min"), F.avg(x).alias("mean"),
                             F.stddev_samp(x).alias("_sd"), F.max(x).alias("max"))
    se = F.when(F.col("n") >= 2, F.col("_sd") / F.sqrt("n"))
    return out.withColumn("se", se).select(
        by, "n", "min", (F.col("mean") - F.col("se")).alias("lower"), "mean",
        (F.col("mean") + F.col("se")).alias("upper"), "max", "se")


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance and Pearson correlation of every ordered pair, over rows where both are present."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            aggs += [F.covar_samp(xa, xb).alias(f"{a}__{b}__cov"), F.var_samp(xa).alias(f"{a}__{b}__va"),
                     F.var_samp(xb).alias(f"{a}__{b}__vb")]
    wide = df.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            p, q = (a, b) if i <= j else (b, a)
            cov, va, vb = F.col(f"{p}__{q}__cov"), F.col(f"{p}__{q}__va"), F.col(f"{p}__{q}__vb")
            corr = F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))
            structs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), cov.alias("covariance"),
                                    corr.alias("correlation")))
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def moments(df: DataFrame, cols: Sequence[str]) -> dict:
    """Mean and sample standard deviation of each column, returned to the driver (two numbers each)."""
    row = df.agg(*[F.avg(c).alias(f"{c}__mean") for c in cols], *[F.stddev_samp(c).alias(f"{c}__sd") for c in cols]).first()
    return row.asDict()


def zscores(df: DataFrame, cols: Sequence[str], keep: Sequence[str], prefix: str = "z_") -> DataFrame:
    m = moments(df, cols)
    return df.select(*keep, *[((F.col(c) - F.lit(m[f"{c}__mean"])) / F.lit(m[f"{c}__sd"])).alias(prefix + c)
                              for c in cols])


def simple_ols(df: DataFrame, y: str, x: str) -> DataFrame:
    """Slope, intercept, R squared and standard errors of y = a + b x."""
    fit = df.agg(F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("slope"),
                 F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"),
                 F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_avgx(y, x).alias("mx"))
    sse = F.col("syy") - F.col("slope") * F.col("slope") * F.col("sxx")
    s2 = sse / (F.col("n") - 2)
    return fit.select("n", "slope", "intercept", "r2", F.sqrt(s2 / F.col("sxx")).alias("se_slope"),
                      F.sqrt(s2 * (F.lit(1.0) / F.col("n") + F.col("mx") * F.col("mx") / F.col("sxx"))).alias("se_intercept"))


def symmetric_2x2_eigen(a: float, b: float, d: float) -> list[tuple[float, float, float]]:
    """Eigenvalues (descending) and unit eigenvectors of [[a, b], [b, d]], first non-zero component positive."""
    mean, diff = (a + d) / 2, (a - d) / 2
    r = math.hypot(diff, b)
    out = []
    for lam in (mean + r, mean - r):
        if b != 0:
            v = (lam - d, b)
        elif (a >= d) == (lam == mean + r):
            v = (1.0, 0.0)
        else:
            v = (0.0, 1.0)
        norm = math.hypot(*v)
        v = (v[0] / norm, v[1] / norm)
        if v[0] < 0 or (v[0] == 0 and v[1] < 0):
            v = (-v[0], -v[1])
        out.append((lam, v[0], v[1]))
    return out
