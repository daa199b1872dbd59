"""Profiles, samples, page searches, text diagnostics and reports against plain Python over the same tables."""

import math
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tasador.plans import ingest, load, matching, profiling, reports, text


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_column_profiles(spark, sf0001):
    rows = table(sf0001, "vehicle_catalog")
    got = {r.column_name: r for r in profiling.profile_columns(spark, sf0001).collect()}
    assert set(got) == set(rows[0])
    for name, r in got.items():
        values = [x[name] for x in rows if x[name] is not None]
        assert (r.n_null, r.n_distinct) == (len(rows) - len(values), len(set(values)))
        assert r.pct_null == pytest.approx(100 * r.n_null / len(rows)) and r.pct_coverage == pytest.approx(100 - r.pct_null)
    assert (got["marca"].data_type, got["anio"].data_type, got["puertas"].data_type) == ("string", "int", "double")
    tiles = table(sf0001, "listing_raw")
    for r in profiling.approx_distinct_profile(spark, sf0001).collect():
        values = [x[r.column_name] for x in tiles if x[r.column_name] is not None]
        assert (r.n_rows, r.n_null) == (len(tiles), len(tiles) - len(values))
        assert abs(r.approx_distinct - len(set(values))) <= 0.05 * len(set(values))


def test_approximate_quartiles_and_density(spark, sf0001):
    prices, logs = defaultdict(list), defaultdict(list)
    for r in table(sf0001, "autos"):
        if r["precio_clp"] is not None:
            prices[r["marca"]].append(r["precio_clp"])
            if r["precio_clp"] > 0:
                logs[int((r["tipo_vendedor"] or "").strip().lower() != "particular")].append(math.log(r["precio_clp"]))
    got = profiling.approx_price_quantiles(spark, sf0001).collect()
    assert {r.marca for r in got} == set(prices) - {None}
    for r in got:
        ordered = sorted(prices[r.marca])
        assert r.n == len(ordered)
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            first = ordered.index(value) + 1
            assert first - 0.01 * r.n - 1 <= p * r.n <= first + ordered.count(value) + 0.01 * r.n
    curves = defaultdict(list)
    for r in profiling.price_density_curves(spark, sf0001).collect():
        curves[r.es_automotora].append((r.point, r.x_value, r.density))
    assert set(curves) == set(logs)
    for group, x in logs.items():
        h, curve = statistics.stdev(x) * len(x) ** -0.2, sorted(curves[group])
        assert [p for p, _, _ in curve] == list(range(1, 201)) and curve[0][1] == pytest.approx(min(x) - 3 * h) and curve[-1][1] == pytest.approx(max(x) + 3 * h)
        for _, g, d in curve[::20]:
            assert d == pytest.approx(sum(math.exp(-(g - v) ** 2 / (2 * h * h)) for v in x) / (len(x) * h * math.sqrt(2 * math.pi)))


def test_samples_depend_on_ids_and_seed_alone(spark, sf0001, tmp_path):
    ids = {r["id"] for r in table(sf0001, "autos")}
    sample = {r.id for r in profiling.sample_rows(spark, sf0001).collect()}
    split = {r.id: r.split for r in text.train_test_split(spark, sf0001).collect()}
    spark.read.parquet(f"{sf0001}/autos.parquet").repartition(7).write.parquet(f"{tmp_path}/autos.parquet")
    assert len(sample) == 30 and sample < ids and split.keys() == ids and set(split.values()) == {"train", "test"}
    assert {r.id for r in profiling.sample_rows(spark, str(tmp_path)).collect()} == sample
    assert {r.id for r in profiling.sample_rows(spark, sf0001, seed=43).collect()} != sample
    assert {r.id: r.split for r in text.train_test_split(spark, str(tmp_path)).collect()} == split


def test_text_audit_follows_its_scores(spark, sf0001):
    scores = text.text_propensity_scores(spark, sf0001).collect()
    dealers, others = ([s.score for s in scores if s.es_automotora == k] for k in (1, 0))
    auc = statistics.fmean((a > b) + (a == b) / 2 for a in dealers for b in others)
    first, second = sorted(text.text_overlap_audit(spark, sf0001).collect())
    assert first.auc == pytest.approx(auc, abs=0.05) and (first.n_train, first.n_test) == (second.n_train, second.n_test) and first.n_test == len(scores)
    for r in (first, second):
        assert r.verdict == ("alert" if r.auc > 0.9 else "healthy" if r.auc < 0.85 else "none") and len(set(r.top_terms)) == 20
    assert not set(second.top_terms) & {r["word"] for r in table(sf0001, "stop_words")}
    terms = text.top_text_terms(spark, sf0001).collect()
    assert [r.rank for r in terms] == list(range(1, 21)) and all(a.importance >= b.importance >= 0 for a, b in zip(terms, terms[1:]))


def test_reports_over_the_analysis_table(spark, sf0001):
    model = matching.build_model_table(spark, sf0001).collect()
    r = reports.model_summary(spark, sf0001).first()
    assert r.n_obs == len(model) and r.dealer_share == pytest.approx(statistics.fmean(x.es_automotora for x in model))
    assert r.match_rate == pytest.approx(statistics.fmean(x.match_confirmado for x in model)) and r.null_puertas == 0 <= r.n_rescued
    assert (r.min_anio, r.max_anio) == (min(x.anio for x in model), max(x.anio for x in model))
    eda = reports.post_fusion_eda(spark, sf0001).collect()
    boxes = {(x.group, x.name): x.value for x in eda if x.section == "price_box"}
    for kind in {x.es_automotora for x in model}:
        prices = [x.precio_clp for x in model if x.es_automotora == kind]
        assert boxes[str(kind), "n"] == len(prices) and boxes[str(kind), "median"] == statistics.median(prices)
    assert {x.section for x in eda} == {"completeness", "price_box", "log_price_density"}


def test_raw_listing_eda(spark, sf0001):
    rows = {(r.section, r.group, r.name): r.value for r in reports.raw_listing_eda(spark, sf0001).collect()}
    tiles = {(t["batch"], t["shard"], t["region"], t["page"], t["slot"]): t for t in table(sf0001, "listing_raw")}.values()
    prices = [r.precio_clp for r in ingest.parse_listing_values(spark, sf0001).collect()]
    assert rows["conditions", "tiles", "price_on_request"] == sum((t["precio_clp"] or "").strip() == "Consultar" for t in tiles) > 0
    assert rows["conditions", "tiles", "price_missing"] == prices.count(None)
    assert rows["summary", "precio", "median"] == statistics.median(p for p in prices if p is not None)
    assert rows["value_counts", "region", "bahia-sur"] == sum(t["region"] == "bahia-sur" for t in tiles)


def test_broken_invariants_fail_the_job(spark, sf0001, monkeypatch):
    assert {r.rule: r.n_violations for r in reports.check_invariants(spark, sf0001).collect()} == dict.fromkeys(
        ["autos_id_unique", "treatment_binary", "catalog_key_unique", "enrich_row_count", "upsert_row_count"], 0)
    broken = spark.createDataFrame([("autos_id_unique", 2), ("treatment_binary", 0)], "rule string, n_violations bigint")
    monkeypatch.setattr(reports, "invariant_counts", lambda *_: broken)
    with pytest.raises(ValueError, match="autos_id_unique"):
        reports.check_invariants(spark, sf0001)


def test_daily_refresh_keeps_stored_adverts_and_adds_new_ones(spark, sf0001):
    from tasador.plans.refresh import daily_refresh

    stored, fresh = {r["id"]: r for r in table(sf0001, "autos")}, daily_refresh(spark, sf0001).collect()
    assert len({r.id for r in fresh}) == len(fresh) and stored.keys() <= {r.id for r in fresh}
    assert any(r.id not in stored for r in fresh)
    for r in fresh:
        if r.id in stored:
            assert all(r[c] == stored[r.id][c] for c in stored[r.id] if c not in load.PARTIAL_UPDATE)
