"""Catalog keys and collapse against a plain-Python version (unicodedata NFKD, pandas)."""

import os
import re
import statistics
import unicodedata
from collections import Counter

import pandas as pd

from tasador.plans import matching
from conftest import data_root


def norm(s):
    if s is None or (isinstance(s, float) and pd.isna(s)):
        return None
    s = unicodedata.normalize("NFKD", s.lower())
    s = "".join(c for c in s if ord(c) < 128)
    return re.sub(r"[^a-z0-9]+", " ", s).strip()


def key(*parts):
    return " ".join(str(p) for p in parts if p is not None and str(p) != "")


def strip_words(b, words):
    for w in sorted(set(words), key=lambda x: (-len(x), x)):
        b = re.sub(r"(?<![^ ])" + re.escape(w) + r"(?![^ ])", "", b)
    return re.sub(" +", " ", b).strip()


def mode(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and pd.isna(v))]
    if not vals:
        return None
    c = Counter(vals)
    top = max(c.values())
    return min(v for v, n in c.items() if n == top)


def median(values):
    vals = [v for v in values if v is not None and not pd.isna(v)]
    return statistics.median(vals) if vals else None


def test_collapse_catalog_and_keys(spark):
    d = os.path.join(data_root(), "sf0.01")
    cat = pd.read_parquet(os.path.join(d, "vehicle_catalog.parquet"))
    rules = pd.read_parquet(os.path.join(d, "name_rules.parquet"))
    words = list(rules.loc[rules.kind == "corporate_word", "pattern"])
    cat = cat.astype(object).where(cat.notna(), None)
    cat["k"] = [key(norm(m), norm(o), a) for m, o, a in zip(cat.marca, cat.modelo, cat.anio)]
    want = {}
    for k, g in cat.groupby("k"):
        want[k] = (mode(g.tipo), median(g.cilindrada_cc), median(g.potencia_hp), mode(g.traccion),
                   mode(g.combustible), mode(g.transmision), median(g.puertas),
                   g.codigo_sii.dropna().nunique())
    got = {r["llave_sii"]: (r["tipo_carroceria"], r["cilindrada_cc"], r["potencia_hp"], r["traccion"],
                            r["combustible_sii"], r["transmision_sii"], r["puertas"], r["n_versiones"])
           for r in matching.collapse_catalog(spark, d).collect()}
    assert got == want

    keys = {(r["marca"], r["modelo"], r["anio"]): (r["llave_sii"], r["llave_sii_clean"])
            for r in matching.catalog_match_keys(spark, d).collect()}
    for (m, o, a), (k1, k2) in keys.items():
        assert k1 == key(norm(m), norm(o), a)
        assert k2 == key(strip_words(norm(m), words), norm(o), a)
