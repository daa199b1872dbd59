"""A price guide by brand, model and year that follows the stream of tiles.

The stream's state holds the last valid tile of each advert, so a micro-batch
costs what its own tiles cost.  Adverts whose tile changed move to their new price
in a table bucketed by model, and only the buckets they touch are summed up anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador import schemas
from tasador.functions.parse import parse_price, parse_year
from tasador.functions.text import normalize_text
from tasador.operators.cleaning import PRICE_RANGE, feed_order
from tasador.session import new_output_dir
from tasador.sources import read_table, table_path, write_snapshot
from tasador.sources.buckets import bucket_of, buckets_in, read_buckets, replace_buckets

I, L, D, S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
PRICES = T.StructType([T.StructField(n, t) for n, t in [("marca", S), ("modelo", S), ("id", L), ("anio", L), ("precio_clp", L), ("batch", I)]])
GUIDE = T.StructType([T.StructField(n, t) for n, t in [("marca", S), ("modelo", S), ("anio", L), ("n_adverts", L), ("q1", D), ("median", D), ("q3", D), ("last_batch", I)]])


def last_valid_tiles(tiles: DataFrame) -> DataFrame:
    """Price and year of each advert's last tile in feed order that has both; works on streams too."""
    typed = tiles.withColumns({"precio_clp": parse_price("precio_clp"), "anio": parse_year("anio")})
    valid = typed.where(F.col("anio").isNotNull() & F.col("precio_clp").between(*PRICE_RANGE))
    last = valid.groupBy("id").agg(F.max_by(F.struct("anio", "precio_clp", "batch"), F.struct(*feed_order())).alias("tile"))
    return last.select("id", "tile.*")


def model_names(details: DataFrame) -> DataFrame:
    """Every pair of normalised brand and model that details give an advert, with its bucket."""
    names = details.select("id", normalize_text("marca").alias("marca"), normalize_text("modelo").alias("modelo"))
    return names.where("marca != '' and modelo != ''").distinct().withColumn("bucket", bucket_of("marca", "modelo"))


def update_guide(spark: SparkSession, changed: DataFrame, names: DataFrame, prices_dir: str, guide_dir: str) -> None:
    """Move changed adverts (id, anio, precio_clp, batch) to their new price and renew the models they belong to.

    Doing it again changes nothing, so a retried micro-batch is safe.
    """
    changed = write_snapshot(spark, changed.join(names, "id").select("bucket", *PRICES.names), "changed_prices")
    touched = buckets_in(changed)
    if not touched:
        return
    stored = read_buckets(spark, prices_dir, PRICES, touched).join(changed.select("id").distinct(), "id", "left_anti")
    current = stored.withColumn("bucket", bucket_of("marca", "modelo")).unionByName(changed)
    replace_buckets(spark, prices_dir, current, touched)
    q1, median, q3 = (F.percentile("precio_clp", p) for p in (0.25, 0.5, 0.75))
    guide = read_buckets(spark, prices_dir, PRICES, touched).groupBy("marca", "modelo", "anio").agg(
        F.count("*").alias("n_adverts"), q1.alias("q1"), median.alias("median"), q3.alias("q3"), F.max("batch").alias("last_batch"))
    replace_buckets(spark, guide_dir, guide.withColumn("bucket", bucket_of("marca", "modelo")), touched)


def follow_prices(spark: SparkSession, source: str, details: DataFrame, prices_dir: str, guide_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Read all tiles available under ``source`` as a stream and keep the guide up to date.

    The checkpoint keeps the progress and the adverts' last tiles, so the next
    call goes on where this one ended.
    """
    reader = spark.readStream.schema(schemas.LISTING_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    names = write_snapshot(spark, model_names(details), "model_names")
    query = (last_valid_tiles(reader.parquet(source)).writeStream.outputMode("update")
             .foreachBatch(lambda changed, _: update_guide(spark, changed, names, prices_dir, guide_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def read_guide(spark: SparkSession, guide_dir: str) -> DataFrame:
    return read_buckets(spark, guide_dir, GUIDE)


def live_price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price guide after the stored tile history has run through the stream."""
    prices, guide, checkpoint = (new_output_dir(spark, f"guide_{part}") for part in ("prices", "table", "checkpoint"))
    # A stream's path must be a folder, but as a pattern it may also be a table in one file.
    follow_prices(spark, table_path(data_dir, "{listing_raw}"), read_table(spark, data_dir, "detail_raw"), prices, guide, checkpoint)
    return read_guide(spark, guide)


