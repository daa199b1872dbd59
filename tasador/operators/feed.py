"""How far to read each crawl feed: stop after a run of already-known adverts.

A feed (batch, shard, region) is read page by page, newest adverts first.
A counter adds 1 for each known advert and resets to 0 on a new one (which
becomes known); after each page with tiles, the feed stops when the
counter reaches ``run`` or the page number reaches ``max_pages``.  Adverts
walked in one feed are known in every later feed.

That cross-feed knowledge makes the walk sequential in principle.  It is
computed here as a fixpoint: given the pages each feed walks, every feed's
counter and stop page are recomputed in parallel (windows inside a feed,
aggregations per advert).  Feed k depends only on feeds before it, so the
fixpoint is unique and equals the sequential walk; it is reached in at
most (number of feeds) rounds and in practice in two or three.  Each round
works on a checkpointed table of one row per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.session import shared_dir

FEED = ["batch", "shard", "region"]


def known_run_cutoff(tiles: DataFrame, known_ids: DataFrame, run: int = 15, max_pages: int = 60) -> DataFrame:
    """Per feed with tiles: last_page kept, n_new, stopped_by_run.

    ``tiles``: batch, shard, region, region_rank, page, slot, id.
    ``known_ids``: one column ``id``, the adverts known before the walk.
    """
    shared_dir(tiles.sparkSession)  # checkpoints go there
    known = known_ids.select("id").distinct().withColumn("__k0", F.lit(True))
    t = tiles.select(*FEED, "region_rank", "page", "slot", "id").join(known, "id", "left") \
        .withColumn("__k0", F.coalesce("__k0", F.lit(False)))
    feeds = t.select(*FEED, "region_rank").distinct()
    feeds = feeds.withColumn("__feed", F.row_number().over(
        Window.orderBy("batch", "shard", "region_rank", "region")))  # one row per feed
    t = t.join(feeds.select(*FEED, "__feed"), FEED)
    first_in_feed = t.groupBy("__feed", "id").agg(F.min(F.struct("page", "slot")).alias("__first"))
    t = t.join(first_in_feed, ["__feed", "id"]) \
        .withColumn("__repeat", F.struct("page", "slot") != F.col("__first")).drop("__first")
    t = t.checkpoint()

    w = Window.partitionBy("__feed").orderBy("page", "slot")  # one feed: at most max_pages pages
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def walk(cut: DataFrame) -> DataFrame:
        walked = t.join(cut, "__feed").where(F.col("page") <= F.col("__cut"))
        first_feed = walked.groupBy("id").agg(F.min("__feed").alias("__ff"))
        x = t.join(first_feed, "id", "left")
        new = ~(F.col("__k0") | F.col("__repeat") | (F.col("__ff") < F.col("__feed")))
        x = x.withColumn("__new", new).withColumn("__rn", F.row_number().over(w))
        x = x.withColumn("__counter", F.col("__rn") - F.coalesce(
            F.max(F.when(F.col("__new"), F.col("__rn"))).over(upto), F.lit(0)))
        pages = x.groupBy("__feed", "page").agg(
            F.max_by("__counter", "slot").alias("__end"),
            F.count_if("__new").alias("__n_new"))
        stop = (F.col("__end") >= run) | (F.col("page") >= max_pages)
        per_feed = pages.groupBy("__feed").agg(
            F.min(F.when(stop, F.col("page"))).alias("__stop"), F.max("page").alias("__last"))
        res = per_feed.select("__feed", F.coalesce("__stop", "__last").alias("__cut"))
        return res, pages

    cut = t.groupBy("__feed").agg(F.max("page").alias("__cut")).checkpoint()
    while True:  # ends after as many rounds as there are feeds at most
        nxt, pages = walk(cut)
        nxt = nxt.checkpoint()
        changed = nxt.join(cut.withColumnRenamed("__cut", "__old"), "__feed", "full_outer") \
            .where(~F.col("__cut").eqNullSafe(F.col("__old"))).limit(1).count()
        cut = nxt
        if not changed:
            break
    _, pages = walk(cut)
    kept = pages.join(cut, "__feed").where(F.col("page") <= F.col("__cut"))
    out = kept.groupBy("__feed").agg(
        F.max("__cut").alias("last_page"),
        F.sum("__n_new").cast("bigint").alias("n_new"),
        F.max_by(F.col("__end") >= run, "page").alias("stopped_by_run"))
    return out.join(feeds, "__feed").select(*FEED, F.col("last_page").cast("int"), "n_new",
                                            "stopped_by_run")
