"""Stream jobs: a stopped and restarted stream equals one run, and replays add nothing."""

import tempfile

from pyspark.sql import functions as F

from tasador import schemas
from tasador.operators.cleaning import first_seen_listings
from tasador.streaming import listings as L


def tile_row(i, batch, page, slot, price):
    # made-up tiles for the test
    return (i, batch, 0, "bahia-sur", page, slot, f"t{i}", price, "2020", None, None, None, None, False,
            f"u{i}", "2026-01-05")


def land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.LISTING_RAW).coalesce(1).write.parquet(folder)


def test_listing_stream_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    b1 = [tile_row(1, 1, 1, 1, "$1"), tile_row(2, 1, 1, 2, "$2"), tile_row(1, 1, 2, 1, "$9")]
    b2 = [tile_row(2, 2, 1, 1, "$3"), tile_row(3, 2, 1, 2, "$4"), tile_row(9, 2, 1, 3, "$5")]
    b3 = [tile_row(4, 3, 1, 1, "$6"), tile_row(3, 3, 1, 2, "$7")]
    known = spark.createDataFrame([(9,)], "id long")
    land(spark, b1, f"{root}/landing/c0")
    L.append_new_listings(spark, f"{root}/landing", known, f"{root}/layer", f"{root}/stats", f"{root}/ck", 1)
    land(spark, b2, f"{root}/landing/c1")
    land(spark, b3, f"{root}/landing/c2")
    # restart from the checkpoint; then replay with nothing new
    L.append_new_listings(spark, f"{root}/landing", known, f"{root}/layer", f"{root}/stats", f"{root}/ck", 1)
    L.append_new_listings(spark, f"{root}/landing", known, f"{root}/layer", f"{root}/stats", f"{root}/ck", 1)
    got = {r["id"]: (r["first_batch"], r["precio_clp"]) for r in L.read_layer(spark, f"{root}/layer").collect()}
    allrows = spark.createDataFrame(b1 + b2 + b3, schemas.LISTING_RAW)
    want = {r["id"]: r["precio_clp"] for r in first_seen_listings(allrows).collect() if r["id"] != 9}
    assert {k: v[1] for k, v in got.items()} == want
    assert got[1][0] == 1 and got[3][0] == 2 and got[4][0] == 3
    stats = {r["batch"]: (r["n_tiles"], r["n_ids"], r["n_new"], r["n_known"])
             for r in L.read_stats(spark, f"{root}/stats").collect()}
    assert stats == {1: (3, 2, 2, 0), 2: (3, 3, 1, 2), 3: (2, 2, 1, 1)}
    assert sum(v[2] for v in stats.values()) == len(got)
    # the same input again, with a new checkpoint and all batches at once, changes nothing
    L.append_new_listings(spark, f"{root}/landing", known, f"{root}/layer", f"{root}/stats", f"{root}/ck2")
    assert L.read_layer(spark, f"{root}/layer").count() == len(got)
    assert L.read_stats(spark, f"{root}/stats").count() == len(stats)
