"""Places of rows in an order, without gathering the rows of a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.sources.tables import write_snapshot


def placed(rows: DataFrame, groups: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add each row's ``place`` from 0 in the order of its group, and the group's number of rows ``n``.

    Rows are dealt out by ranges of (group, order), so a group may span any
    number of tasks; ranges are numbered on their own and shifted by what the
    ranges before them hold.  ``rows`` is read twice: pass stored ones.  Group
    columns must not be null; rows that are equal in the order get any of
    their places.
    """
    dealt = write_snapshot(rows.sparkSession, rows.repartitionByRange(*map(F.col, groups), *order).withColumn("part", F.spark_partition_id()), "places")
    counts = dealt.groupBy(*groups, "part").agg(F.count("*").alias("size"))
    group = Window.partitionBy(*groups)
    shifts = counts.select(*groups, "part", F.sum("size").over(group).alias("n"),
                           (F.sum("size").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("shift"))
    within = dealt.withColumn("place", F.row_number().over(Window.partitionBy(*groups, "part").orderBy(*order)) - 1)
    return within.join(shifts, [*groups, "part"]).withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")
