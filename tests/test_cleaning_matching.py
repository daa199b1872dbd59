"""Cleaning and the catalog match, from raw tables to the analysis table, against plain Python."""

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tasador.operators.cleaning import REGION_NAMES, REGION_ORDER
from tasador.plans import ingest, matching
from test_catalog_bruteforce import key, median, mode, norm, strip_words

SPECS = ["tipo_carroceria", "cilindrada_cc", "potencia_hp", "traccion", "combustible_sii", "transmision_sii", "puertas", "n_versiones"]


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def price(s):
    digits = re.sub("[^0-9]", "", re.sub(r"(?s)\s*-[0-9,.]+%.*$", "", (s or "").strip()))
    return int(digits) if digits else None


def mileage(s):
    s = re.sub(r"['.,\skKmM]", "", s or "")
    return int(s) if re.fullmatch("-?[0-9]+", s) else None


def year(s):
    found = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", (s or "").strip())
    return int(found[1]) if found else None


def date(s, pattern, order):
    found = re.fullmatch(pattern, s or "")
    try:
        return found and dt.date(*(int(found[k]) for k in order))
    except ValueError:
        return None


def name(s):
    return s if s is None else re.sub(r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), s.strip())


@pytest.fixture(scope="module")
def prepared(sf0001):
    """What cleaning holds before it drops rows."""
    order = {r: k for k, r in enumerate(REGION_ORDER)}
    first = {}
    for t in sorted(table(sf0001, "listing_raw"), key=lambda t: (t["batch"], t["shard"], order.get(t["region"], 9), t["region"], t["page"], t["slot"])):
        first.setdefault(t["id"], t)
    details = defaultdict(list)
    for d in table(sf0001, "detail_raw"):
        if d not in details[d["id"]]:
            details[d["id"]].append(d)
    none = dict.fromkeys(["fecha_publicacion", "comuna", "marca", "modelo", "empresa", "direccion", "tipo_vendedor", "descripcion"])
    rows = []
    for t in first.values():
        for d in details[t["id"]] or [none]:
            r = {c: t[c] for c in ("id", "titulo", "combustible", "transmision", "vendedor", "region", "destacado", "url")}
            r |= {c: d[c] for c in ("direccion", "tipo_vendedor")} | {c: name(d[c]) for c in ("comuna", "marca", "modelo")}
            r |= {"precio_clp": price(t["precio_clp"]), "anio": year(t["anio"]), "kilometraje": mileage(t["kilometraje"]),
                  "fecha_scraping": date(t["fecha_scraping"], "(....)-(..)-(..)", (1, 2, 3)), "fecha_publicacion": date(d["fecha_publicacion"], "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", (3, 2, 1)),
                  "empresa": "Particular" if d["empresa"] is None else d["empresa"], "descripcion": d["descripcion"] or ""}
            rows.append(r | {"edad_auto": None if r["anio"] is None else 2026 - r["anio"]})
    by_group = defaultdict(list)
    keyed = [r for r in rows if r["marca"] is not None and r["anio"] is not None]
    for r in keyed:
        by_group[r["marca"], r["anio"]].append(r["kilometraje"])
    for r in keyed:
        if r["kilometraje"] is None:
            r["kilometraje"] = median(by_group[r["marca"], r["anio"]])
    overall = median([r["kilometraje"] for r in keyed])
    for r in rows:
        r["kilometraje"] = round(overall if r["kilometraje"] is None else r["kilometraje"])
    return rows


def rule(r):
    if r["precio_clp"] is None or r["marca"] is None:
        return "missing_price_or_brand"
    for column, low, high, failed in (("precio_clp", 10 ** 6, 250 * 10 ** 6, "price_range"), ("kilometraje", 0, 500_000, "mileage_range"), ("anio", 1990, 2026, "year_range")):
        if r[column] is None or not low <= r[column] <= high:
            return failed
    return "kept"


def test_filter_funnel(spark, sf0001, prepared):
    got = {r.rule: r.n_removed for r in ingest.filter_funnel_counts(spark, sf0001).collect()}
    want = Counter(map(rule, prepared))
    assert got == {r: want[r] for r in ("missing_price_or_brand", "price_range", "mileage_range", "year_range", "kept")}
    assert ingest.listing_detail_join(spark, sf0001).count() == len(prepared)


def test_clean_listings(spark, sf0001, prepared):
    kept = [r for r in prepared if rule(r) == "kept"]
    brands = Counter(r["marca"] for r in kept)
    want = [r | {"marca": r["marca"] if brands[r["marca"]] >= 30 else "Otra", "region": REGION_NAMES.get(r["region"], r["region"]),
                 "transmision": "Otros" if r["transmision"] == "5+" else r["transmision"]} for r in kept]
    got = ingest.clean_listings(spark, sf0001)
    assert Counter(map(repr, map(tuple, got.collect()))) == Counter(repr(tuple(r[c] for c in got.columns)) for r in want)
    assert {"Otra"} < {r["marca"] for r in want}


def test_no_exchange_carries_descriptions_but_the_join_by_id(spark, sf0001):
    plan = ingest.clean_listings(spark, sf0001, write=False)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert shuffles and all(s.startswith("id#") for s in shuffles)


def likeness(a, b):
    """Share of the longest common character subsequence of two keys with sorted words."""
    a, b = (" ".join(sorted(x.split(" "))) for x in (a, b))
    before = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for k, y in enumerate(b):
            row.append(before[k] + 1 if x == y else max(before[k + 1], row[k]))
        before = row
    return 200 * before[-1] / (len(a) + len(b))


def best(left, rights):
    """The best catalog key from 82 on; keys that can't reach it by their letters are passed over."""
    found = None, None
    letters = Counter(left)
    for right in sorted(rights):
        if 200 * (letters & Counter(right)).total() >= max(82, found[1] or 0) * (len(left) + len(right)):
            score = likeness(left, right)
            if score >= 82 and score > (found[1] or 0):
                found = right, score
    return found


@pytest.fixture(scope="module")
def chain(spark, sf0001):
    """Matched and enriched adverts in plain Python, from the advert keys on."""
    catalog = table(sf0001, "vehicle_catalog")
    specs = {r.llave_sii: r.asDict() for r in matching.collapse_catalog(spark, sf0001).collect()}
    adverts = [r.asDict() for r in matching.advert_match_keys(spark, sf0001).collect()]
    matches = {k: best(k, specs) for k in {r["llave_aviso"] for r in adverts}}
    for r in adverts:
        r["llave_sii_match"], r["score_match"] = matches[r["llave_aviso"]]
        r["tiene_match"] = r["match_confirmado"] = int(r["llave_sii_match"] is not None)
    return adverts, specs, catalog


def rows(df, columns):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in columns)) for r in df)


def test_matches_and_specs(spark, sf0001, chain):
    adverts, specs, _ = chain
    got = matching.match_adverts_to_catalog(spark, sf0001)
    assert rows(got.collect(), got.columns) == rows(adverts, got.columns)
    assert {0, 1} == {r["tiene_match"] for r in adverts} and min(r["anio"] for r in adverts) >= 2005
    enriched = matching.enrich_from_catalog(spark, sf0001)
    want = [r | {c: specs.get(r["llave_sii_match"], {}).get(c) for c in SPECS} for r in adverts]
    assert rows(enriched.collect(), enriched.columns) == rows(want, enriched.columns)

    def fill(column, by, choose, default=None):
        groups = defaultdict(list)
        for r in want:
            groups[tuple(r[c] for c in by)].append(r[column])
        chosen = {k: choose(v) for k, v in groups.items() if None not in k}
        for r in want:
            if r[column] is None:
                r[column] = chosen.get(tuple(r[c] for c in by))
                r[column] = default if r[column] is None else r[column]

    for by in (["marca", "tipo_carroceria", "cilindrada_cc"], ["marca", "tipo_carroceria"], []):
        fill("potencia_hp", by, median)
    fill("traccion", ["marca", "modelo"], mode, "4x2 (2WD)")
    fill("tipo_carroceria", ["marca"], mode, "Sedan")
    fill("puertas", ["tipo_carroceria"], median, 4.0)
    for by in (["marca", "modelo"], []):
        fill("cilindrada_cc", by, median)
    filled = matching.impute_catalog_specs(spark, sf0001)
    assert rows(filled.collect(), filled.columns) == rows(want, filled.columns)


def test_unmatched_report_and_bias(spark, sf0001, chain):
    adverts, _, catalog = chain
    words = [r["pattern"] for r in table(sf0001, "name_rules") if r["kind"] == "corporate_word"]
    missed = [(norm(r["marca"]), norm(r["modelo"])) for r in adverts if not r["tiene_match"]]
    listed = [(strip_words(norm(r["marca"]), words), norm(r["modelo"])) for r in catalog]

    def top(values):
        return [(k, v, n) for k, (v, n) in enumerate(sorted(Counter(v for v in values if v is not None).items(), key=lambda x: (-x[1], x[0]))[:10], 1)]

    want = set()
    for rank, brand, n in top(b for b, _ in missed):
        want.add(("brand", brand, rank, brand, n))
        for section, pairs in (("advert_model", missed), ("catalog_model", listed)):
            want |= {(section, brand, *x) for x in top(m for b, m in pairs if b == brand)}
    assert set(map(tuple, matching.unmatched_report(spark, sf0001).collect())) == want
    for r in matching.match_bias_by_status(spark, sf0001).collect():
        group = [x for x in adverts if x["match_confirmado"] == r.match_confirmado]
        dealers = [(x["tipo_vendedor"] or "particular").strip().lower() != "particular" for x in group]
        assert (r.n, r.dealer_share) == (len(group), pytest.approx(sum(dealers) / len(group)))
        assert r.mean_log_price == pytest.approx(statistics.fmean(math.log(x["precio_clp"]) for x in group))


def test_rescue_and_model_table(spark, sf0001, chain):
    adverts, _, catalog = chain
    rules = sorted((r for r in table(sf0001, "name_rules") if r["kind"] == "alias_prefix"), key=lambda r: (r["priority"], r["rule_id"]))
    words = [r["pattern"] for r in table(sf0001, "name_rules") if r["kind"] == "corporate_word"]
    known = {key(strip_words(norm(r["marca"]), words), norm(r["modelo"]), r["anio"]) for r in catalog}
    second = {}
    for r in adverts:
        r["rescued"] = 0
        if not r["tiene_match"]:
            b, m = norm(r["marca"]), re.sub("(?<=[a-z]) +(?=[0-9])", "", norm(r["modelo"]) or "")
            m = next((x["replacement"] for x in rules if x["brand"] == b and f"{m} ".startswith(x["pattern"] + " ")), m)
            again = key(b, m, r["anio"])
            second[again] = second.get(again) or best(again, known)
            if second[again][0]:
                r |= {"llave_aviso": again, "llave_sii_match": second[again][0], "score_match": second[again][1], "tiene_match": 1, "match_confirmado": 1, "rescued": 1}
    got = matching.rescue_unmatched(spark, sf0001)
    assert rows(got.collect(), got.columns) == rows(adverts, got.columns)
    model = matching.build_model_table(spark, sf0001)
    shared = ["id", "precio_clp", "marca", "modelo", "anio", "llave_aviso", "llave_sii_match", "score_match", "match_confirmado"]
    assert len(model.columns) == 29 and rows(model.collect(), shared) == rows(adverts, shared)
    clean = {r.id: r for r in ingest.clean_listings(spark, sf0001).collect()}
    for r in model.collect():
        assert r.log_precio == pytest.approx(math.log(r.precio_clp)) and None not in (r.potencia_hp, r.traccion, r.tipo_carroceria, r.puertas, r.cilindrada_cc)
        assert (r.combustible, r.transmision, r.region) == (clean[r.id].combustible, clean[r.id].transmision, clean[r.id].region)
