"""Column profiles and frequency tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_form(df: DataFrame, columns: Sequence[str], name: str = "column_name",
              value: str = "value") -> DataFrame:
    """(column name, value as text) pairs for the given columns, NULLs kept."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], list(columns), name, value)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and share of each non-NULL value of each column.

    Shares divide by the column's non-NULL row count (a table with one row
    per profiled column, so its broadcast is bounded by the column list).
    """
    lf = long_form(df, columns).where(F.col("value").isNotNull())
    counts = lf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("__tot"))
    return counts.join(F.broadcast(totals), "column_name") \
        .select("column_name", "value", "n", (F.col("n") / F.col("__tot")).alias("share"))


def ranked_top(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
               rank_col: str = "rank") -> DataFrame:
    """The first k rows per partition in ``order``, numbered from 1.

    Filtering on ``row_number`` lets Spark insert a per-partition group limit
    before the shuffle, so only k rows per group and task move.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent non-NULL values, ties to the smaller value: rank, value, n."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(col).asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())  # k rows only
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, "n")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type, NULL count and share, coverage, distinct non-NULL values."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.count_distinct(F.col(c)).alias(f"{c}__distinct")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(f"{c}__null").alias("n_null"),
                     F.col(f"{c}__distinct").alias("n_distinct")) for c in df.columns]
    x = wide.select("__rows", F.inline(F.array(*rows)))
    pct = F.when(F.col("__rows") > 0, 100.0 * F.col("n_null") / F.col("__rows"))
    return x.select("column_name", "data_type", "n_null", pct.alias("pct_null"),
                    (100.0 - pct).alias("pct_coverage"), "n_distinct")


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows and NULLs, HyperLogLog++ distinct count of non-NULL values.

    The table is unpivoted to (column, value as text) so each column gets one
    sketch in a grouped aggregation (partial sketches merge map-side), instead
    of one wide aggregate holding a sketch per column in every task.
    """
    lf = long_form(df, df.columns)
    return lf.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))


def named_counts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One row per named condition with the number of rows meeting it (one pass)."""
    wide = df.agg(*[F.count_if(c).alias(n) for n, c in conditions.items()])
    rows = [F.struct(F.lit(n).alias("name"), F.col(n).alias("n")) for n in conditions]
    return wide.select(F.inline(F.array(*rows)))
