"""Extract advert-page fields for ids without a stored detail, reading pages as a stream."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador import schemas
from tasador.operators.extract import earliest_details
from tasador.operators.lookup import join_lookup
from tasador.sources import scan_or_empty
from tasador.streaming.listings import query_id, stored_elsewhere

log = logging.getLogger(__name__)


def _layer_schema():
    return T.StructType(schemas.DETAIL_RAW.fields + [T.StructField("run", T.StringType()), T.StructField("epoch", T.LongType())])


def process_pages(spark: SparkSession, pages: DataFrame, done_ids: DataFrame, layer_dir: str,
                  run: str, epoch: int) -> int:
    """One micro-batch: earliest page per pending id, extracted; errors become rows."""
    stored = stored_elsewhere(spark, layer_dir, _layer_schema(), run, epoch).select("id")
    done = done_ids.select("id").unionByName(stored)
    detail = pages.where((F.col("kind") == "detail") & F.col("id").isNotNull())
    pending = detail.select("id").distinct().join(done, "id", "left_anti")
    rows = earliest_details(join_lookup(detail, pending, ["id"], "left_semi")).select(*schemas.DETAIL_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{layer_dir}/run={run}/epoch={epoch}")
    n = spark.read.parquet(f"{layer_dir}/run={run}/epoch={epoch}").count()
    log.info("detail stream epoch %d: %d pages extracted", epoch, n)
    return n


def resume_detail_extraction(spark: SparkSession, source_dir: str, done_ids: DataFrame,
                             layer_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Run the landed-page stream over ``source_dir`` until all available input is processed.

    Pages must arrive in fetch order (each file holding whole crawl days),
    so the first page seen for an id is its earliest.
    """
    reader = spark.readStream.schema(schemas.LANDED_PAGES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source_dir).writeStream
         .foreachBatch(lambda df, epoch: process_pages(spark, df, done_ids, layer_dir, query_id(df), epoch))
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def read_layer(spark: SparkSession, layer_dir: str) -> DataFrame:
    return scan_or_empty(spark, layer_dir, _layer_schema()).select(*schemas.DETAIL_COLUMNS)
