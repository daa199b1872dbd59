"""The scheduled daily run over the landed pages of new crawls."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import schemas
from tasador.operators import cleaning as C
from tasador.operators.dedup import first_by_order
from tasador.operators.extract import earliest_details
from tasador.operators.feed import known_run_cutoff
from tasador.operators.lookup import join_lookup
from tasador.plans.extract import listing_tiles
from tasador.plans.load import load_autos
from tasador.sources import read_table, write_snapshot

log = logging.getLogger(__name__)


def daily_refresh(spark: SparkSession, data_dir: str, run: int = 15, max_pages: int = 60) -> DataFrame:
    """Extract new tiles, stop each feed at a run of known ids, extract pending details,
    join, clean the whole history and merge price/mileage/featured into the stored table.

    Returns the new stored-table snapshot.  Cleaning always covers the whole
    history, because medians and brand counts are global.
    """
    listing_raw = read_table(spark, data_dir, "listing_raw")
    detail_raw = read_table(spark, data_dir, "detail_raw")
    autos = read_table(spark, data_dir, "autos")

    # 1-2. tiles of the landed result pages, kept up to each feed's cutoff page
    tiles = write_snapshot(spark, listing_tiles(spark, data_dir), "refresh_tiles")
    known = listing_raw.select("id").unionByName(autos.select("id"))
    cut = known_run_cutoff(tiles, known, run, max_pages)
    kept = tiles.join(cut.select("batch", "shard", "region", "last_page"), ["batch", "shard", "region"]) \
        .where(F.col("page") <= F.col("last_page"))
    history = listing_raw.unionByName(kept.select(*schemas.LISTING_RAW.fieldNames()))

    # 3. details of adverts that have none yet, earliest landed page per id
    pending = history.select("id").distinct().join(detail_raw.select("id"), "id", "left_anti")
    landed = read_table(spark, data_dir, "landed_pages").where(F.col("kind") == "detail")
    pages = join_lookup(landed, landed.select("id").distinct().join(pending, "id", "left_semi"), ["id"], "left_semi")
    new_details = earliest_details(pages).select(*schemas.DETAIL_COLUMNS)
    details = write_snapshot(spark, detail_raw.unionByName(new_details), "refresh_details")

    # 4-5. join and clean the whole history
    full = write_snapshot(spark, C.join_listing_detail(C.first_seen_listings(history), details),
                          "refresh_full_raw")
    clean = write_snapshot(spark, C.clean_listings(full), "refresh_clean")

    # 6. merge the cleaned rows into the stored table (price, mileage, featured flag)
    # an advert with two different detail rows loads once: the smallest row, deterministically
    cols = [c for c in schemas.AUTOS_COLUMNS if c != "id"]
    staged = first_by_order(clean, ["id"], [F.struct(*[F.col(c) for c in cols])], cols) \
        .withColumn("load_seq", F.lit(0).cast("long"))
    return load_autos(spark, autos, staged, "partial")
