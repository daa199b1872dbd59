"""Loading staged adverts into the stored advert table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tasador import schemas
from tasador.operators.upsert import latest_per_key, merge_columns, upsert_rows
from tasador.sources import read_table, scan_or_empty, table_path, write_snapshot
from tasador.sources.buckets import bucket_of, buckets_in, read_buckets, replace_buckets

log = logging.getLogger(__name__)

PARTIAL_UPDATE = ["precio_clp", "kilometraje", "destacado"]


def _target(spark, data_dir):
    t = scan_or_empty(spark, table_path(data_dir, "autos"), schemas.AUTOS)
    return t if t.take(1) else None


def load_autos(spark: SparkSession, target: DataFrame | None, staging: DataFrame,
               mode: str = "upsert", full_reload: bool = False) -> DataFrame:
    """Merge a staged batch into the stored table and write a new snapshot.

    ``mode='upsert'`` overwrites every column of matched ids;
    ``mode='partial'`` updates only price, mileage and featured flag.  A
    missing target creates the table; ``full_reload`` replaces it.  The
    reduced source must hold one row per id.  Returns the stored snapshot and
    logs its row count.
    """
    cols = schemas.AUTOS_COLUMNS
    if mode == "upsert":
        out = upsert_rows(target, staging, "id", "load_seq", cols, full_reload)
    elif mode == "partial":
        src = latest_per_key(staging, "id", "load_seq")
        from tasador.operators.upsert import assert_unique
        assert_unique(src, "id", "reduced staging batch")
        out = merge_columns(None if full_reload else target, staging, "id", "load_seq", cols,
                            PARTIAL_UPDATE)
    else:
        raise ValueError(f"unknown load mode {mode!r}")
    stored = write_snapshot(spark, out, "autos")
    log.info("autos %s load: %d rows", mode, stored.count())
    return stored


def upsert_in_place(spark: SparkSession, table: str, staging: DataFrame) -> None:
    """Upsert a staged batch into a bucketed table, rewriting only the buckets that hold its ids.

    The table lives under ``table`` (see ``tasador.sources.buckets``) and is
    created by the first load.  A failed load leaves it as it was.
    """
    staging = write_snapshot(spark, latest_per_key(staging, "id", "load_seq").withColumn("bucket", bucket_of("id")), "staged")
    touched = buckets_in(staging)
    merged = upsert_rows(read_buckets(spark, table, schemas.AUTOS, touched), staging, "id", "load_seq", schemas.AUTOS_COLUMNS)
    replace_buckets(spark, table, merged.withColumn("bucket", bucket_of("id")), touched)


def upsert_autos(spark: SparkSession, data_dir: str, full_reload: bool = False) -> DataFrame:
    """Staged adverts upserted into the stored table (every column overwritten)."""
    return load_autos(spark, _target(spark, data_dir), read_table(spark, data_dir, "autos_staging"),
                      "upsert", full_reload)


def merge_autos_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged adverts merged updating only price, mileage and featured flag of known ids."""
    return load_autos(spark, _target(spark, data_dir), read_table(spark, data_dir, "autos_staging"),
                      "partial")


# Reference SQL (DuckDB, over views named after the tables) stating what the
# loads return; the tests compare each job with its statement.

_AUTOS_COLS = ", ".join(schemas.AUTOS_COLUMNS)

UPSERT_AUTOS_SQL = f"""
WITH src AS (SELECT {_AUTOS_COLS} FROM autos_staging
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_seq DESC) = 1)
SELECT {_AUTOS_COLS} FROM autos WHERE id NOT IN (SELECT id FROM src)
UNION ALL SELECT * FROM src
"""

MERGE_AUTOS_PARTIAL_SQL = f"""
WITH src AS (SELECT {_AUTOS_COLS} FROM autos_staging
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_seq DESC) = 1)
SELECT {_AUTOS_COLS} FROM autos WHERE id NOT IN (SELECT id FROM src)
UNION ALL
SELECT t.* REPLACE (s.precio_clp AS precio_clp, s.kilometraje AS kilometraje, s.destacado AS destacado)
FROM autos t JOIN src s USING (id)
UNION ALL
SELECT * FROM src WHERE id NOT IN (SELECT id FROM autos)
"""
