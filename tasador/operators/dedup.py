"""Keyed deduplication with an explicit order.

``first_by_order`` keeps, per key, the row that comes first in a given order.
It is a grouped ``min_by`` rather than a ``row_number`` window: the
aggregation combines map-side, so a key repeated in millions of rows (a
sponsored advert on every result page) is reduced inside each task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None, last: bool = False) -> DataFrame:
    """One row per key: the first (or last) row in ``order``.

    ``order`` must make the choice unique (ties give an arbitrary row).
    Output: keys then ``columns`` (default: every other column), in order.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    pick = F.max_by(payload, ordering) if last else F.min_by(payload, ordering)
    return (df.groupBy(*keys).agg(pick.alias("__row"))
            .select(*keys, *[F.col("__row")[c].alias(c) for c in columns]))


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows equal in ``keys`` are known to be copies."""
    return df.dropDuplicates(list(keys))
