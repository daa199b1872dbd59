"""Operators against brute force on small, hand-made inputs."""

import random

from pyspark.sql import functions as F

from tasador.operators.feed import known_run_cutoff
from tasador.operators.quantiles import grouped_median, grouped_mode, grouped_quantiles
from tasador.operators.stats import box_stats, histogram
from tasador.operators.upsert import merge_columns, upsert_rows


def _random_keys(rng, n):
    brands = ["kia", "kessel", "torvana", "velkor", "land orca"]
    models = ["rio", "riva", "sorano", "corvia", "riva sport", "x ridge", "qx5", "d220"]
    return sorted({f"{rng.choice(brands)} {rng.choice(models)} {rng.randint(2005, 2024)}" for _ in range(n)})


def test_quantile_strategies_agree(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]), float(rng.randint(0, 20))) for _ in range(400)]
    rows += [("d", None), ("e", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    a = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", probs).collect()}
    b = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", probs, buckets=4, strategy="ranked").collect()}
    assert set(a) == set(b) == {"a", "b", "c", None, "e"}
    for g in a:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        for name, p in probs.items():
            pos = (len(vals) - 1) * p
            lo, hi = int(pos), min(int(pos) + 1, len(vals) - 1)
            want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
            assert abs(a[g][name] - want) < 1e-9 and abs(b[g][name] - want) < 1e-9


def test_median_and_mode_golden(spark):
    df = spark.createDataFrame([("A", 10.0, "Suv"), ("A", 20.0, "Sedan"), ("A", None, None),
                                ("B", 4.0, "Sedan"), ("B", 5.0, "Suv")], "g string, v double, t string")
    med = {r["g"]: r["median"] for r in grouped_median(df, ["g"], "v").collect()}
    assert med == {"A": 15.0, "B": 4.5}
    mode = {r["g"]: r["t"] for r in grouped_mode(df, ["g"], "t").collect()}
    assert mode == {"A": "Sedan", "B": "Sedan"}  # ties go to the smallest value


def test_box_stats_and_histogram(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v long")
    b = box_stats(df, ["g"], "v").first()
    assert (b["q1"], b["median"], b["q3"]) == (3.0, 5.0, 7.0)
    assert (b["whisker_low"], b["whisker_high"], b["n_outliers"]) == (1, 8, 1)
    h = histogram(df.withColumn("x", F.col("v").cast("double")), ["g"], "x", 4).orderBy("bin").collect()
    assert [r["n_bin"] for r in h] == [8, 0, 0, 1]
    assert abs(sum(r["density"] * (99 / 4) for r in h) - 1) < 1e-9


def sequential_walk(feeds, known, run, max_pages):
    """Reference: walk feeds in order exactly as a crawler would."""
    known = set(known)
    out = {}
    for feed, pages in feeds:
        counter, n_new, last, by_run = 0, 0, None, False
        for page in sorted(pages):
            for i in pages[page]:
                if i in known:
                    counter += 1
                else:
                    counter = 0
                    known.add(i)
                    n_new += 1
            last = page
            if counter >= run or page >= max_pages:
                by_run = counter >= run
                break
        out[feed] = (last, n_new, by_run)
    return out


def test_known_run_cutoff_equals_sequential_walk(spark):
    rng = random.Random(11)
    feeds, rows = [], []
    for batch in (1, 2):
        for shard in (0, 1):
            for rank, region in enumerate(["r1", "r2", "r3"], 1):
                pages = {}
                for page in range(1, rng.randint(2, 6)):
                    pages[page] = [rng.randint(1, 60) for _ in range(rng.randint(1, 5))]
                    for slot, i in enumerate(pages[page], 1):
                        rows.append((batch, shard, region, rank, page, slot, i))
                feeds.append(((batch, shard, region), pages))
    known = list(range(1, 25))
    tiles = spark.createDataFrame(rows, "batch int, shard int, region string, region_rank int, page int, slot int, id long")
    known_df = spark.createDataFrame([(i,) for i in known], "id long")
    got = {(r["batch"], r["shard"], r["region"]): (r["last_page"], r["n_new"], r["stopped_by_run"])
           for r in known_run_cutoff(tiles, known_df, run=3, max_pages=4).collect()}
    assert got == sequential_walk(feeds, known, 3, 4)


def test_known_run_golden(spark):
    # run=3; K known, N new; pages KKKN, NKK, K, N -> pages 1-3 kept, two new ids
    rows = [(1, 0, "r", 1, 1, 1, 1), (1, 0, "r", 1, 1, 2, 2), (1, 0, "r", 1, 1, 3, 3), (1, 0, "r", 1, 1, 4, 10),
            (1, 0, "r", 1, 2, 1, 11), (1, 0, "r", 1, 2, 2, 1), (1, 0, "r", 1, 2, 3, 2),
            (1, 0, "r", 1, 3, 1, 3), (1, 0, "r", 1, 4, 1, 12)]
    tiles = spark.createDataFrame(rows, "batch int, shard int, region string, region_rank int, page int, slot int, id long")
    known = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    r = known_run_cutoff(tiles, known, run=3, max_pages=60).first()
    assert (r["last_page"], r["n_new"], r["stopped_by_run"]) == (3, 2, True)


def test_upsert_and_merge_semantics(spark):
    cols = ["id", "price", "brand"]
    target = spark.createDataFrame([(1, 10, "A"), (2, 20, "B")], "id long, price long, brand string")
    source = spark.createDataFrame([(1, None, "Z", 1), (1, 11, "Y", 0), (3, 30, "C", 0)],
                                   "id long, price long, brand string, seq long")
    up = {r["id"]: tuple(r) for r in upsert_rows(target, source, "id", "seq", cols).collect()}
    assert up == {1: (1, None, "Z"), 2: (2, 20, "B"), 3: (3, 30, "C")}
    mg = {r["id"]: tuple(r) for r in merge_columns(target, source, "id", "seq", cols, ["price"]).collect()}
    assert mg == {1: (1, None, "A"), 2: (2, 20, "B"), 3: (3, 30, "C")}
    # applying the same batch again changes nothing
    again = merge_columns(merge_columns(target, source, "id", "seq", cols, ["price"]),
                          source, "id", "seq", cols, ["price"])
    assert {r["id"]: tuple(r) for r in again.collect()} == mg
