"""Distribution summaries behind the exploratory charts, computed as tables.

All of them work from value counts per (group, value), so repeated values
are combined map-side and a hot group never ships its raw rows to one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.operators.quantiles import grouped_quantiles, value_counts_by

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Box-plot figures per group: n, quartiles, whiskers at 1.5 IQR, outlier count.

    Quartiles interpolate linearly at position (n - 1) * p.  ``whisker_low``
    is the smallest value >= q1 - 1.5 IQR, ``whisker_high`` the largest
    value <= q3 + 1.5 IQR.  A value lies outside the whiskers exactly when it
    lies outside those fences, so outliers are counted against the fences.

    Plan: value counts per (group, value) once; weighted quartiles from the
    counts; one join of counts to quartiles and one aggregation.  The input
    is read once.
    """
    keys = list(keys)
    counts = value_counts_by(df, keys, value)
    q = grouped_quantiles(counts, keys, value, QUARTILES, weight="__cnt")
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("__lo", F.col("q1") - 1.5 * iqr).withColumn("__hi", F.col("q3") + 1.5 * iqr)
    v = F.col(value)
    j = counts.join(q, keys, "inner") if keys else counts.crossJoin(F.broadcast(q))  # one row
    out = j.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("__lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("__lo")) | (v > F.col("__hi")), F.col("__cnt")).otherwise(0))
        .alias("n_outliers"))
    return out.select(*keys, F.col("n").cast("bigint"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", F.col("n_outliers").cast("bigint"))


def describe(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per group, in one aggregation."""
    keys = list(keys)
    x = df.where(F.col(value).isNotNull())
    return x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
        *[F.percentile(F.col(value), p).alias(name) for name, p in QUARTILES.items()],
        F.max(value).alias("max")).select(*keys, "n", "mean", "std", "min", "q1", "median", "q3", "max")


def histogram(df: DataFrame, keys: Sequence[str], x: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram per group over the group's own [min, max].

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds max.  When
    min = max every row is in bin 1.  Density is n_bin / (n * w), NULL when w = 0.
    Empty bins are included.
    """
    keys = list(keys)
    counts = value_counts_by(df, keys, x)
    rng = counts.groupBy(*keys).agg(F.min(x).alias("lo"), F.max(x).alias("hi"),
                                    F.sum("__cnt").alias("n"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    j = counts.join(rng, keys, "inner") if keys else counts.crossJoin(F.broadcast(rng))
    b = F.when(F.col("w") == 0, 1).otherwise(
        F.least(F.floor((F.col(x) - F.col("lo")) / F.col("w")) + 1, F.lit(bins)))
    per_bin = j.groupBy(*keys, b.cast("int").alias("bin")).agg(F.sum("__cnt").alias("n_bin"))
    grid = rng.select(*keys, "lo", "w", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(per_bin, keys + ["bin"], "left")
    n_bin = F.coalesce(F.col("n_bin"), F.lit(0)).cast("bigint")
    return out.select(
        *keys, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        n_bin.alias("n_bin"),
        F.when(F.col("w") > 0, n_bin / (F.col("n") * F.col("w"))).alias("density"))


def density_curve(df: DataFrame, keys: Sequence[str], x: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (s the sample std); the grid runs from
    min - 3h to max + 3h.  Groups with n < 2 or s = 0 give no rows.  Each
    distinct x contributes count-weighted kernels to the fixed grid, so the
    work is (distinct values) x (grid points), never pairs of rows.
    """
    keys = list(keys)
    counts = value_counts_by(df, keys, x)
    stats = df.where(F.col(x).isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)) \
        .withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    stats = stats.withColumn("g0", F.col("lo") - 3 * F.col("h")) \
        .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1))
    j = counts.join(stats, keys, "inner") if keys else counts.crossJoin(F.broadcast(stats))
    j = j.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    g = F.col("g0") + (F.col("point") - 1) * F.col("step")
    k = F.col("__cnt") * F.exp(-F.pow(g - F.col(x), 2) / (2 * F.pow(F.col("h"), 2)))
    agg = j.groupBy(*keys, "point").agg(
        F.sum(k).alias("__k"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("g0").alias("g0"), F.first("step").alias("step"))
    return agg.select(
        *keys, F.col("point").cast("int"),
        (F.col("g0") + (F.col("point") - 1) * F.col("step")).alias("x_value"),
        (F.col("__k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def top_k(df: DataFrame, order, k: int):
    """The first k rows in ``order`` (a top-k report; Spark plans TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
