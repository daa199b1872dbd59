"""Exact grouped quantiles, medians and modes that survive skewed groups.

Two exact strategies:

``aggregate`` (default) uses Spark's ``percentile`` aggregate: map-side
partial aggregation keeps one (value -> count) map per group and task, so a
hot group never ships its rows, only its distinct values; the final merge
holds one group's distinct values.  For the columns these jobs summarise
(whole-peso prices, kilometres, years, catalog specs) the distinct values per
group are bounded by the value domain, not by the row count, so this is the
fast path at any scale.

``ranked`` never holds a group's values in memory, for continuous values
whose distinct count grows with the data:

1. count rows per ``(group, value)``, combined map-side, so repeated values
   cost nothing;
2. split each group's distinct values into up to ``buckets`` ranges with an
   approximate sketch (``percentile_approx``), so a hot group spreads over
   many tasks;
3. prefix sums: bucket totals (a small table, one row per group and bucket)
   give each bucket's starting rank; a window inside each (group, bucket)
   range adds the local running count;
4. the values at the needed ranks are picked with one grouped aggregation.

The result is exact; the sketch only decides how the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_N = "__n"


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as a value (a NULL group is still a group)."""
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
_CNT = "__cnt"
_BKT = "__bucket"
_LO = "__rank_lo"
_HI = "__rank_hi"


def value_counts_by(df: DataFrame, keys: Sequence[str], value: str,
                    weight: str | None = None) -> DataFrame:
    """Rows per (keys, value) for non-NULL values: columns keys, value, __cnt.

    With ``weight`` each row counts as that many rows (for pre-aggregated input).
    """
    w = F.sum(weight) if weight else F.count(F.lit(1))
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(w.cast("bigint").alias(_CNT)))


def ranked_values(counts: DataFrame, keys: Sequence[str], value: str,
                  buckets: int = 32) -> DataFrame:
    """Add each distinct value's 0-based rank span ``[__rank_lo, __rank_hi)`` and ``__n``.

    ``counts`` has keys, value and ``__cnt`` (see :func:`value_counts_by`).
    """
    keys = list(keys)
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        splits = counts.groupBy(*keys).agg(
            F.percentile_approx(value, probs, 1000).alias("__splits"))
        c = _join_null_safe(counts, splits, keys, "left")
        c = c.withColumn(_BKT, F.size(F.filter("__splits", lambda s: s < F.col(value)))).drop("__splits")
    else:
        c = counts.withColumn(_BKT, F.lit(0))
    totals = c.groupBy(*keys, _BKT).agg(F.sum(_CNT).alias("__btot"))
    wk = Window.partitionBy(*keys).orderBy(_BKT) if keys else Window.orderBy(_BKT)
    wall = Window.partitionBy(*keys) if keys else Window.partitionBy()
    offsets = totals.select(
        *keys, _BKT,
        (F.sum("__btot").over(wk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__btot")).alias("__boff"),
        F.sum("__btot").over(wall).alias(_N))
    c = _join_null_safe(c, offsets, keys + [_BKT], "inner")
    wl = (Window.partitionBy(*keys, _BKT).orderBy(value)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hi = F.col("__boff") + F.sum(_CNT).over(wl)
    return (c.withColumn(_HI, hi).withColumn(_LO, F.col(_HI) - F.col(_CNT))
            .drop("__boff", _BKT))


def _value_at(rank_col, value: str):
    """Aggregate: the value whose rank span holds the given 0-based rank."""
    return F.max(F.when((F.col(_LO) <= rank_col) & (rank_col < F.col(_HI)), F.col(value)))


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: dict[str, float], buckets: int = 32,
                      counts: DataFrame | None = None, weight: str | None = None,
                      strategy: str = "aggregate") -> DataFrame:
    """Exact linear-interpolation quantiles per group.

    The quantile at ``p`` is the value at 0-based position ``(n - 1) * p`` of
    the ascending values, interpolated between neighbours, so ``p = 0.5`` is
    the median (mean of the middle two for an even count).  NULL values are
    ignored; a group with no values is absent.  Output: keys, ``n`` and one
    double column per entry of ``probs``.
    """
    keys = list(keys)
    if strategy == "aggregate":
        v = df.where(F.col(value).isNotNull())
        freq = F.col(weight) if weight else F.lit(1)
        n = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
        aggs = [n.alias("n")] + [F.percentile(F.col(value), float(p), freq).alias(name)
                                 for name, p in probs.items()]
        return v.groupBy(*keys).agg(*aggs)
    counts = counts if counts is not None else value_counts_by(df, keys, value, weight)
    r = ranked_values(counts, keys, value, buckets)
    aggs = [F.max(_N).alias("n")]
    for name, p in probs.items():
        pos = (F.col(_N) - 1) * F.lit(float(p))
        aggs.append(_value_at(F.floor(pos), value).cast("double").alias(f"__{name}_lo"))
        aggs.append(_value_at(F.ceil(pos), value).cast("double").alias(f"__{name}_hi"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"__{name}_frac"))
    out = r.groupBy(*keys).agg(*aggs)
    sel = [F.col(k) for k in keys] + [F.col("n")]
    for name in probs:
        lo, hi, fr = F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_frac")
        sel.append(F.when(fr == 0, lo).otherwise(lo + (hi - lo) * fr).alias(name))
    return out.select(*sel)


def grouped_median(df: DataFrame, keys: Sequence[str], value: str,
                   name: str = "median", buckets: int = 32, weight: str | None = None,
                   strategy: str = "aggregate") -> DataFrame:
    """Exact median per group (mean of the middle two for even counts)."""
    return grouped_quantiles(df, keys, value, {name: 0.5}, buckets, weight=weight,
                             strategy=strategy).drop("n")


def grouped_mode(df: DataFrame, keys: Sequence[str], value: str,
                 name: str | None = None, weight: str | None = None) -> DataFrame:
    """Most frequent non-NULL value per group, ties to the smallest value.

    Counting is map-side combined per (group, value); the arg-max is an
    ordinary partial aggregation, so hot groups stay cheap.
    """
    keys = list(keys)
    counts = value_counts_by(df, keys, value, weight)
    best = F.min_by(F.col(value), F.struct(-F.col(_CNT), F.col(value)))
    return counts.groupBy(*keys).agg(best.alias(name or value))
