"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.sources.tables import write_snapshot


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node of ``edges`` (a, b), as (node, root).

    Alternates large-star and small-star steps: neighbours are hung on the
    smallest node around, first those above a node, then those below it, until
    every component is a star.  No step gathers a node's neighbours, and each
    round is stored in the shared folder.  Edges with a null end and loops are
    ignored.
    """
    spark = edges.sparkSession
    size = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = write_snapshot(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = size(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = write_snapshot(spark, small.select("e.*").where("a != b").distinct(), "edges")
        after = size(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select(F.col("b"), F.col("b")).distinct())
        before = after
