"""Keyed upserts of a staged batch into a stored table, on plain Parquet.

``MERGE INTO`` needs a table format; here a merge is a join whose result is
written to a new snapshot folder, never over its input, so a failed or
retried run leaves the previous snapshot intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.operators.dedup import first_by_order


def latest_per_key(source: DataFrame, key: str, order: str) -> DataFrame:
    """The source reduced to one row per key: the one with the highest ``order``."""
    return first_by_order(source, [key], [F.col(order)], last=True)


def upsert_rows(target: DataFrame | None, source: DataFrame, key: str, order: str,
                columns: Sequence[str], full_reload: bool = False) -> DataFrame:
    """New keys inserted, matched keys overwritten in every column (NULLs too),
    target-only keys kept.  With ``full_reload`` or no target: the reduced source."""
    src = latest_per_key(source, key, order).select(*columns)
    if full_reload or target is None:
        return src
    kept = target.select(*columns).join(src.select(key), key, "left_anti")
    return kept.unionByName(src)


def merge_columns(target: DataFrame | None, source: DataFrame, key: str, order: str,
                  columns: Sequence[str], update: Sequence[str]) -> DataFrame:
    """Known keys get only ``update`` columns from the source (NULL overwrites);
    new keys are inserted whole; nothing is deleted.

    One full outer join on the key: ``coalesce`` is not used for the updated
    columns, because a NULL in the source must overwrite the stored value.
    """
    src = latest_per_key(source, key, order).select(*columns)
    if target is None:
        return src
    t = target.select(*columns).withColumn("__in_t", F.lit(True))
    s = src.select(*[F.col(c).alias(f"__s_{c}") for c in columns]).withColumn("__in_s", F.lit(True))
    j = t.join(s, t[key] == s[f"__s_{key}"], "full_outer")
    out = []
    for c in columns:
        sc = F.col(f"__s_{c}")
        if c == key:
            e = F.coalesce(F.col(c), sc)
        elif c in update:
            e = F.when(F.col("__in_s").isNotNull(), sc).otherwise(F.col(c))
        else:
            e = F.when(F.col("__in_t").isNotNull(), F.col(c)).otherwise(sc)
        out.append(e.alias(c))
    return j.select(*out)


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise when a key occurs more than once (one small aggregation)."""
    dup = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {dup[0][key]!r} occurs {dup[0]['count']} times")
