"""Append adverts never seen before to the listing layer, reading tiles as a stream."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import schemas
from tasador.operators.cleaning import first_seen_listings
from tasador.sources import scan_or_empty

log = logging.getLogger(__name__)

LAYER_SCHEMA_COLUMNS = ["id", "first_batch"] + schemas.LISTING_COLUMNS[1:]
STATS_COLUMNS = ["batch", "n_tiles", "n_ids", "n_new", "n_known"]


def _layer_schema():
    from pyspark.sql import types as T
    fields = [T.StructField("id", T.LongType()), T.StructField("first_batch", T.IntegerType())]
    fields += [schemas.LISTING_RAW[c] for c in schemas.LISTING_COLUMNS[1:]]
    return T.StructType(fields + [T.StructField("run", T.StringType()), T.StructField("epoch", T.LongType())])


def _stats_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("batch", T.IntegerType())] +
                        [T.StructField(c, T.LongType()) for c in STATS_COLUMNS[1:]] +
                        [T.StructField("run", T.StringType()), T.StructField("epoch", T.LongType())])


def query_id(batch: DataFrame) -> str:
    """Id of the stream that hands over a micro-batch.  It lives as long as its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def stored_elsewhere(spark: SparkSession, folder: str, schema, run: str, epoch: int) -> DataFrame:
    """Rows of a layer but for those that an earlier try of this micro-batch wrote."""
    return scan_or_empty(spark, folder, schema).where((F.col("run") != run) | (F.col("epoch") != epoch))


def process_tiles(spark: SparkSession, tiles: DataFrame, known_ids: DataFrame, layer_dir: str,
                  stats_dir: str, run: str, epoch: int) -> int:
    """One micro-batch of whole crawl batches: append new ids, record per-crawl counts.

    Known ids are the given ones plus everything stored.  The output goes to
    ``<dir>/run=<run>/epoch=<epoch>``, so a retry replaces its own rows and a
    new checkpoint over the same input adds none.  Returns the number of new ids.
    """
    stored = stored_elsewhere(spark, layer_dir, _layer_schema(), run, epoch).select("id")
    known = known_ids.select("id").unionByName(stored)
    slots = tiles.dropDuplicates(schemas.SLOT_KEY)
    first = first_seen_listings(slots)
    first_batch = slots.groupBy("id").agg(F.min("batch").alias("first_batch"))
    new = first.join(known, "id", "left_anti").join(first_batch, "id") \
        .select(*LAYER_SCHEMA_COLUMNS)
    new.write.mode("overwrite").parquet(f"{layer_dir}/run={run}/epoch={epoch}")
    stored_new = spark.read.parquet(f"{layer_dir}/run={run}/epoch={epoch}")
    per_batch_new = stored_new.groupBy(F.col("first_batch").alias("batch")).agg(
        F.count(F.lit(1)).alias("n_new"))
    stats = slots.groupBy("batch").agg(F.count(F.lit(1)).alias("n_tiles"),
                                       F.count_distinct("id").alias("n_ids")) \
        .join(per_batch_new, "batch", "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)))
    stats = stats.select("batch", "n_tiles", "n_ids", F.col("n_new").cast("bigint"),
                         (F.col("n_ids") - F.col("n_new")).alias("n_known"))
    recorded = stored_elsewhere(spark, stats_dir, _stats_schema(), run, epoch).select("batch")
    stats = stats.join(recorded, "batch", "left_anti")
    stats.write.mode("overwrite").parquet(f"{stats_dir}/run={run}/epoch={epoch}")
    n = stored_new.count()
    log.info("listing stream epoch %d: %d new advert ids", epoch, n)
    return n


def append_new_listings(spark: SparkSession, source_dir: str, known_ids: DataFrame,
                        layer_dir: str, stats_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Run the tile stream over ``source_dir`` until all available input is processed.

    ``source_dir`` receives listing tiles (parquet, schema of listing_raw)
    in crawl-batch order, each file holding whole batches.
    """
    reader = spark.readStream.schema(schemas.LISTING_RAW).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    q = (stream.writeStream
         .foreachBatch(lambda df, epoch: process_tiles(spark, df, known_ids, layer_dir, stats_dir, query_id(df), epoch))
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def read_layer(spark: SparkSession, layer_dir: str) -> DataFrame:
    """The appended listing layer (one row per new advert id)."""
    return scan_or_empty(spark, layer_dir, _layer_schema()).select(*LAYER_SCHEMA_COLUMNS)


def read_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """Per-crawl tile, advert and new-advert counts recorded by the stream."""
    return scan_or_empty(spark, stats_dir, _stats_schema()).select(*STATS_COLUMNS)
