"""Lookups: small tables joined to wide rows, and ids looked up in several layers at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.sources import write_snapshot

#: A lookup table of up to this many narrow rows is sent to every executor.
SMALL_TABLE = 1_000_000


def join_lookup(df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join a narrow table to wide rows, which stay where they are as long as the table is small.

    The table is stored first and its rows are counted.  Up to ``SMALL_TABLE`` of
    them it is broadcast; beyond that both sides are shuffled as usual.
    """
    table = write_snapshot(df.sparkSession, table, "lookup")
    return df.join(F.broadcast(table) if table.count() <= SMALL_TABLE else table, list(on), how)


def _wanted(rows: DataFrame, ids: DataFrame | None, id_col: str) -> DataFrame:
    """Rows of the wanted ids only; Spark filters the scan by a Bloom filter of them if they are many."""
    rows = rows.where(F.col(id_col).isNotNull())
    return rows if ids is None else rows.join(ids.select(id_col).distinct(), id_col, "left_semi")


def presence(layers: Mapping[str, DataFrame], ids: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    """One row per id with a flag ``in_<layer>`` for each layer.

    With ``ids``, exactly these are reported, also those that no layer holds.
    The layers are stacked and grouped once, with repeated ids reduced inside
    each task.
    """
    def flagged(rows: DataFrame, name: str | None) -> DataFrame:
        return rows.select(id_col, *(F.lit(layer == name).alias(f"in_{layer}") for layer in layers))

    parts = [flagged(_wanted(rows, ids, id_col), name) for name, rows in layers.items()]
    if ids is not None:
        parts.append(flagged(ids.where(F.col(id_col).isNotNull()), None))
    return reduce(DataFrame.unionByName, parts).groupBy(id_col).agg(*(F.max(f"in_{layer}").alias(f"in_{layer}") for layer in layers))


def rows_of(layers: Mapping[str, DataFrame], ids: DataFrame, columns: list[str], id_col: str = "id") -> DataFrame:
    """All distinct rows that the layers hold of the wanted ids, as text, with the ``source`` layer.

    Columns that a layer lacks are NULL.  An id that no layer holds gives one row
    with the source 'none'.
    """
    ids = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    found = [_wanted(rows, ids, id_col).select(id_col, F.lit(name).alias("source"), *(F.col(c).cast("string").alias(c) for c in columns if c in rows.columns))
             for name, rows in layers.items()]
    missing = reduce(lambda left, rows: left.join(rows.select(id_col), id_col, "left_anti"), layers.values(), ids)
    found.append(missing.select(id_col, F.lit("none").alias("source")))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return stacked.select(id_col, "source", *columns).distinct()
