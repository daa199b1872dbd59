"""Jobs over the raw listing and detail layers: parsing, dedup, joins, cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import cleaning as C
from tasador.sources import read_table, write_snapshot

log = logging.getLogger(__name__)


def parse_listing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price, mileage, model year and crawl date of every listing slot."""
    return C.parse_listing_values(read_table(spark, data_dir, "listing_raw"))


def first_seen_listings(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The listing layer: one row per advert id, its earliest tile in feed order.

    Stored rows (earlier crawls) always beat newer sightings, whatever the
    physical order of the files.  The layer is written as a new snapshot.
    """
    layer = C.first_seen_listings(read_table(spark, data_dir, "listing_raw"))
    return write_snapshot(spark, layer, "listing_layer") if write else layer


def listing_detail_join(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """The full raw table cleaning reads: listing layer left-joined to details."""
    listing = C.first_seen_listings(read_table(spark, data_dir, "listing_raw"))
    full = C.join_listing_detail(listing, read_table(spark, data_dir, "detail_raw"))
    return write_snapshot(spark, full, "full_raw") if write else full


def _full_raw(spark, data_dir):
    listing = C.first_seen_listings(read_table(spark, data_dir, "listing_raw"))
    return C.join_listing_detail(listing, read_table(spark, data_dir, "detail_raw"))


def filter_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning filter, each row charged to its first failure."""
    return C.filter_funnel(C.prepared_for_filters(_full_raw(spark, data_dir)))


def clean_listings(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Clean the whole history into typed advert rows and write the clean layer.

    The table just before the filters (parsed, normalised, mileage filled) is
    stored once; the per-filter removal counts are computed and logged from
    it, and the clean layer is derived from it and written as a new snapshot.
    """
    full = _full_raw(spark, data_dir)
    if not write:
        return C.clean_listings(full)
    prepared = write_snapshot(spark, C.prepared_for_filters(full), "prepared")
    funnel = C.filter_funnel(prepared).collect()  # five rows
    log.info("clean_listings funnel: %s", {r["rule"]: r["n_removed"] for r in funnel})
    return write_snapshot(spark, C.clean_from_prepared(prepared), "clean_layer")


def impute_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored adverts' mileage filled by (brand, year) median, then overall median."""
    autos = read_table(spark, data_dir, "autos").select("id", "marca", "anio", "kilometraje")
    filled = C.impute_group_median(autos, "kilometraje", ["marca", "anio"], fill_col="fill")
    return filled.select("id", C.round_half_even("kilometraje").alias("kilometraje"), "fill")


def lump_rare_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored adverts with brands of fewer than 30 adverts relabelled 'Otra'."""
    autos = read_table(spark, data_dir, "autos").select("id", "marca")
    return C.lump_rare(autos, "marca", 30, "Otra").select("id", "marca")


def rare_brands(spark: SparkSession, data_dir: str, min_count: int = 30) -> DataFrame:
    """Brands with fewer than ``min_count`` adverts, and how many such brands exist."""
    autos = read_table(spark, data_dir, "autos")
    counts = autos.where(F.col("marca").isNotNull()).groupBy("marca") \
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < min_count)
    total = counts.agg(F.count(F.lit(1)).alias("n_rare_brands"))
    return counts.crossJoin(F.broadcast(total)).select("marca", "n", "n_rare_brands")


def pending_detail_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed advert ids with no detail row yet (errors and expiries count as done)."""
    listing = read_table(spark, data_dir, "listing_raw").select("id")
    done = read_table(spark, data_dir, "detail_raw").select("id")
    return listing.join(done, "id", "left_anti").distinct()


def listing_detail_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation of advert ids between the listing history and the details."""
    lids = read_table(spark, data_dir, "listing_raw").select("id").distinct() \
        .withColumn("in_l", F.lit(True))
    det = read_table(spark, data_dir, "detail_raw").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_and(F.col("error").isNotNull()).alias("all_error"))
    j = lids.join(det, "id", "full_outer")
    in_l = F.col("in_l").isNotNull()
    in_d = F.col("n_rows").isNotNull()
    return j.agg(
        F.count_if(in_l).alias("n_listing_ids"),
        F.count_if(in_d).alias("n_detail_ids"),
        F.count_if(in_l & in_d).alias("n_shared"),
        F.count_if(in_l & ~in_d).alias("n_listing_only"),
        F.count_if(in_d & ~in_l).alias("n_detail_only"),
        F.count_if(in_l & in_d & F.col("all_error")).alias("n_error_only"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated_detail"))


# Reference SQL (DuckDB, over views named after the tables) stating what some
# of the jobs above return; the tests compare each job with its statement.

RARE_BRANDS_SQL = """
WITH c AS (SELECT marca, count(*) AS n FROM autos WHERE marca IS NOT NULL GROUP BY marca HAVING count(*) < 30)
SELECT marca, n, (SELECT count(*) FROM c) AS n_rare_brands FROM c
"""

LUMP_RARE_BRANDS_SQL = """
SELECT id, CASE WHEN count(*) OVER (PARTITION BY marca) < 30 AND marca IS NOT NULL THEN 'Otra' ELSE marca END AS marca
FROM autos
"""

PENDING_DETAIL_IDS_SQL = """
SELECT DISTINCT id FROM listing_raw WHERE id NOT IN (SELECT id FROM detail_raw)
"""

LISTING_DETAIL_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT id FROM listing_raw),
d AS (SELECT id, count(*) AS n, bool_and(error IS NOT NULL) AS all_err FROM detail_raw GROUP BY id)
SELECT (SELECT count(*) FROM l) AS n_listing_ids, (SELECT count(*) FROM d) AS n_detail_ids,
       (SELECT count(*) FROM l JOIN d USING (id)) AS n_shared,
       (SELECT count(*) FROM l ANTI JOIN d USING (id)) AS n_listing_only,
       (SELECT count(*) FROM d ANTI JOIN l USING (id)) AS n_detail_only,
       (SELECT count(*) FROM l JOIN d USING (id) WHERE all_err) AS n_error_only,
       (SELECT count(*) FROM d WHERE n > 1) AS n_repeated_detail
"""

FIRST_SEEN_LISTINGS_SQL = """
SELECT id, titulo, precio_clp, anio, combustible, transmision, kilometraje, vendedor, region, destacado, url,
       fecha_scraping
FROM listing_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch, shard,
  CASE region WHEN 'region-central' THEN 1 WHEN 'puerto-alto' THEN 2 WHEN 'bahia-sur' THEN 3
              WHEN 'desierto-norte' THEN 4 WHEN 'los-canales' THEN 5 ELSE 6 END, region, page, slot) = 1
"""

IMPUTE_MILEAGE_SQL = """
WITH g AS (SELECT marca, anio, median(kilometraje) AS gmed FROM autos
           WHERE marca IS NOT NULL AND anio IS NOT NULL GROUP BY ALL),
a AS (SELECT a.id, a.marca, a.anio, a.kilometraje,
             coalesce(a.kilometraje, CASE WHEN a.marca IS NOT NULL AND a.anio IS NOT NULL THEN g.gmed END) AS k1
      FROM autos a LEFT JOIN g ON a.marca = g.marca AND a.anio = g.anio),
overall AS (SELECT median(k1) AS m FROM a WHERE marca IS NOT NULL AND anio IS NOT NULL)
SELECT id, CAST(round_even(coalesce(k1, (SELECT m FROM overall)), 0) AS BIGINT) AS kilometraje,
       CASE WHEN kilometraje IS NOT NULL THEN 'observed' WHEN k1 IS NOT NULL THEN 'group'
            WHEN (SELECT m FROM overall) IS NOT NULL THEN 'global' ELSE 'none' END AS fill
FROM a
"""

PARSE_LISTING_VALUES_SQL = """
WITH t AS (SELECT DISTINCT ON (batch, shard, region, page, slot) * FROM listing_raw),
k AS (SELECT *, regexp_replace(kilometraje, '[''.,\\s\\p{Z}kKmM]', '', 'g') AS km,
             regexp_replace(anio, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS yr FROM t)
SELECT batch, shard, region, page, slot, id,
  TRY_CAST(NULLIF(regexp_replace(regexp_replace(regexp_replace(precio_clp, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'),
    '(?s)[\\s\\p{Z}]*-[0-9,.]+%.*$', ''), '[^0-9]', '', 'g'), '') AS BIGINT) AS precio_clp,
  CASE WHEN regexp_full_match(km, '-?[0-9]+') THEN TRY_CAST(km AS BIGINT) END AS kilometraje,
  CASE WHEN regexp_full_match(yr, '[+-]?[0-9]+(\\.0*)?') THEN TRY_CAST(regexp_extract(yr, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS anio,
  CASE WHEN regexp_full_match(fecha_scraping, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_scraping AS DATE) END
    AS fecha_scraping
FROM k
"""
