"""Bucketed tables keep what a load doesn't touch; the price guide doesn't depend on how tiles arrive."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tasador import schemas
from tasador.operators.cleaning import REGION_ORDER
from tasador.plans import ingest, load
from tasador.sources import read_table
from tasador.sources.buckets import bucket_of, read_buckets, replace_buckets
from tasador.streaming import guide


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_load_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = str(tmp_path / "table")
    schema = "k long, v string"
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    old = spark.range(40).select(F.col("id").alias("k"), F.lit("old").alias("v")).withColumn("bucket", bucket_of("k", buckets=8))
    assert read_buckets(spark, table, schema).count() == 0
    replace_buckets(spark, table, old, range(8))
    files = set(read_buckets(spark, table, schema).inputFiles())
    new = old.where("bucket = 3 and k < 20").withColumn("v", F.lit("new"))
    replace_buckets(spark, table, new, [3, 5])
    want = old.where("bucket not in (3, 5)").drop("bucket").unionByName(new.drop("bucket"))
    assert rows(read_buckets(spark, table, schema)) == rows(want) and 0 < new.count() < old.where("bucket = 3").count()
    assert len(files & set(read_buckets(spark, table, schema).inputFiles())) == len(files) - 2
    with pytest.raises(Exception, match="broken"):
        replace_buckets(spark, table, old.withColumn("v", F.when(F.col("k") == 39, F.raise_error(F.lit("broken"))).otherwise("x")), range(8))
    assert rows(read_buckets(spark, table, schema)) == rows(want)


def test_upserts_in_place_equal_one_upsert(spark, sf0001, tmp_path):
    table, staging = str(tmp_path / "autos"), read_table(spark, sf0001, "autos_staging")
    load.upsert_in_place(spark, table, read_table(spark, sf0001, "autos").withColumn("load_seq", F.lit(0)))
    middle = staging.agg(F.percentile("load_seq", 0.5)).first()[0]
    for part in (staging.where(F.col("load_seq") <= middle), staging.where(F.col("load_seq") > middle)):
        load.upsert_in_place(spark, table, part)
    assert rows(read_buckets(spark, table, schemas.AUTOS)) == rows(load.upsert_autos(spark, sf0001))


def expected_guide(spark, folder):
    """The guide in plain Python."""
    last = {}
    for t in ingest.parse_listing_values(spark, folder).collect():
        order = (t.batch, t.shard, REGION_ORDER.index(t.region) if t.region in REGION_ORDER else 9, t.region, t.page, t.slot)
        if t.anio is not None and 1_000_000 <= (t.precio_clp or 0) <= 250_000_000 and order > last.get(t.id, ((0,),))[0]:
            last[t.id] = order, t
    groups = {}
    for n in guide.model_names(read_table(spark, folder, "detail_raw")).collect():
        if n.id in last:
            tile = last[n.id][1]
            groups.setdefault((n.marca, n.modelo, tile.anio), []).append((tile.precio_clp, tile.batch))
    out = []
    for key, found in groups.items():
        prices = sorted(p for p, _ in found)
        quartiles = statistics.quantiles(prices, n=4, method="inclusive") if len(prices) > 1 else prices * 3
        out.append((*key, len(prices), *map(float, quartiles), max(b for _, b in found)))
    return sorted(out, key=repr)


def test_live_price_guide(spark, sf0001):
    assert rows(guide.live_price_guide(spark, sf0001)) == expected_guide(spark, sf0001)


def test_guide_with_late_repeated_and_interrupted_tiles(spark, sf0001, tmp_path):
    source, prices, table, checkpoint = (str(tmp_path / x) for x in ("tiles", "prices", "guide", "checkpoint"))
    tiles, details = read_table(spark, sf0001, "listing_raw"), read_table(spark, sf0001, "detail_raw")
    parts = [tiles.where(F.pmod(F.xxhash64("id", "batch"), F.lit(3)) == k) for k in range(3)]
    random.Random(1).shuffle(parts)
    for part in (parts[0], parts[1], parts[2], parts[0]):  # the last one is landed twice
        part.coalesce(1).write.mode("append").parquet(source)
        guide.follow_prices(spark, source, details, prices, table, checkpoint, max_files_per_trigger=1)
    want = expected_guide(spark, sf0001)
    assert rows(guide.read_guide(spark, table)) == want
    guide.follow_prices(spark, source, details, prices, table, checkpoint + "-new", max_files_per_trigger=2)
    assert rows(guide.read_guide(spark, table)) == want
