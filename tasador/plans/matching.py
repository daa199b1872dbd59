"""Catalog matching jobs: keys, fuzzy match, enrichment, rescue, imputation, model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.flags import dealer_flag, keyword_flags
from tasador.functions.text import normalize_text, strip_whole_words
from tasador.operators import catalog as CAT
from tasador.operators import cleaning as C
from tasador.operators import keys as K
from tasador.operators.fuzzy import fuzzy_best_match as _fuzzy
from tasador.operators.profile import ranked_top, top_values
from tasador.sources import read_table, write_snapshot

CUTOFF = 82.0
MIN_YEAR = 2005


# -- building blocks over DataFrames -----------------------------------------------

def clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean advert layer, built from the raw tables and stored as a snapshot."""
    listing = C.first_seen_listings(read_table(spark, data_dir, "listing_raw"))
    full = C.join_listing_detail(listing, read_table(spark, data_dir, "detail_raw"))
    return write_snapshot(spark, C.clean_listings(full), "clean_layer")


def catalog_with_keys(catalog: DataFrame, words: list[str]) -> DataFrame:
    return catalog.withColumn("llave_sii", K.catalog_key()) \
        .withColumn("llave_sii_clean", K.catalog_clean_key(words))


MATCH_COLUMNS = ["id", "marca", "modelo", "anio", "precio_clp", "tipo_vendedor", "llave_aviso",
                 "llave_sii_match", "score_match", "tiene_match", "match_confirmado"]


def advert_keys_of(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Clean adverts from model year 2005 with their match key (all columns kept)."""
    return K.advert_keys(clean.where(F.col("anio") >= MIN_YEAR), rules)


def matches_of(keys: DataFrame, collapsed: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Adverts with best catalog key, score and flags; one output row per input row.

    The fuzzy join works on distinct keys and joins back on the key, so
    repeated advert rows never multiply.
    """
    best = _fuzzy(keys, collapsed, "llave_aviso", "llave_sii", cutoff,
                  "llave_sii_match", "score_match")
    j = keys.join(best, "llave_aviso", "left")
    return j.withColumn("tiene_match", F.col("llave_sii_match").isNotNull().cast("int")) \
        .withColumn("match_confirmado",
                    F.coalesce((F.col("score_match") >= cutoff).cast("int"), F.lit(0)))


_NAME = ["marca", "modelo", "anio"]


def rescue_of(matches: DataFrame, clean_keys: DataFrame, rules: DataFrame,
              cutoff: float = CUTOFF) -> DataFrame:
    """Rematch unmatched rows with prefix aliases against corporate-word-free catalog keys.

    The rescue key depends only on (brand, model, year), so it is computed
    and matched per distinct triple and joined back with NULL-safe equality:
    earlier matches never change and rows never multiply.
    """
    triples = matches.where(F.col("tiene_match") == 0).select(*_NAME).distinct()
    miss = K.rescue_keys(triples, rules)
    best = _fuzzy(miss, clean_keys, "llave_rescate", "llave_sii_clean", cutoff, "__m", "__s")
    found = miss.join(best, "llave_rescate").where(F.col("__m").isNotNull()) \
        .select(*[F.col(c).alias(f"__r_{c}") for c in _NAME], "llave_rescate", "__m", "__s")
    cond = F.col("tiene_match") == 0
    for c in _NAME:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__r_{c}"))
    m = matches.join(found, cond, "left")
    hit = F.col("__m").isNotNull()
    return m.withColumn("llave_aviso", F.when(hit, F.col("llave_rescate")).otherwise(F.col("llave_aviso"))) \
        .withColumn("llave_sii_match", F.when(hit, F.col("__m")).otherwise(F.col("llave_sii_match"))) \
        .withColumn("score_match", F.when(hit, F.col("__s")).otherwise(F.col("score_match"))) \
        .withColumn("tiene_match", F.when(hit, 1).otherwise(F.col("tiene_match"))) \
        .withColumn("match_confirmado", F.when(hit, 1).otherwise(F.col("match_confirmado"))) \
        .withColumn("rescued", hit.cast("int")) \
        .drop("llave_rescate", "__m", "__s", *[f"__r_{c}" for c in _NAME])


def _inputs(spark, data_dir):
    clean = clean_layer(spark, data_dir)
    rules = read_table(spark, data_dir, "name_rules")
    catalog = read_table(spark, data_dir, "vehicle_catalog")
    words = K.corporate_words(rules)
    return clean, rules, catalog_with_keys(catalog, words), words


def _matches(spark, data_dir):
    clean, rules, catalog, words = _inputs(spark, data_dir)
    collapsed = CAT.collapse_catalog(catalog, "llave_sii")
    keys = advert_keys_of(clean, rules)
    return matches_of(keys, collapsed), collapsed, catalog, rules, clean


def _match_rows(matches: DataFrame) -> DataFrame:
    return matches.select(*MATCH_COLUMNS)


def _enriched(matches: DataFrame, collapsed: DataFrame) -> DataFrame:
    j = matches.join(collapsed.withColumnRenamed("llave_sii", "llave_sii_match"),
                     "llave_sii_match", "left")
    return j.select("id", "marca", "modelo", "anio", "llave_sii_match", "score_match",
                    "match_confirmado", *CAT.COLLAPSED_COLUMNS)


# -- registered jobs ---------------------------------------------------------------

def collapse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog collapsed to one row per normalised brand-model-year key."""
    cat = read_table(spark, data_dir, "vehicle_catalog").withColumn("llave_sii", K.catalog_key())
    return CAT.collapse_catalog(cat, "llave_sii")


def catalog_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and corporate-word-free catalog keys of each raw brand-model-year."""
    rules = read_table(spark, data_dir, "name_rules")
    words = K.corporate_words(rules)
    cat = read_table(spark, data_dir, "vehicle_catalog").select("marca", "modelo", "anio").distinct()
    return catalog_with_keys(cat, words)


def advert_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned advert (model year >= 2005) with its brand-model-year match key."""
    clean = clean_layer(spark, data_dir)
    return advert_keys_of(clean, read_table(spark, data_dir, "name_rules")).select(
        "id", "marca", "modelo", "anio", "precio_clp", "tipo_vendedor", "llave_aviso")


def split_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand, model and year of every advert and catalog key, read from the key alone."""
    adverts = write_snapshot(spark, advert_match_keys(spark, data_dir).select("marca", F.col("llave_aviso").alias("llave")).distinct(), "advert_keys")
    catalog = read_table(spark, data_dir, "vehicle_catalog").select("marca", K.catalog_key().alias("llave"))
    keys = adverts.unionByName(catalog)
    return K.split_keys(keys.select("llave").where("llave is not null").distinct(), keys.select("marca").distinct().select(normalize_text("marca").alias("marca")))


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best catalog key (score >= 82) for each distinct advert key."""
    clean, rules, catalog, _ = _inputs(spark, data_dir)
    keys = advert_keys_of(clean, rules)
    right = catalog.select("llave_sii").distinct()
    return _fuzzy(keys, right, "llave_aviso", "llave_sii", CUTOFF, "llave_sii_match", "score_match")


def match_adverts_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each advert with its best catalog key, score and match flags."""
    return _match_rows(_matches(spark, data_dir)[0])


def enrich_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched adverts joined to their collapsed catalog specs (row count unchanged).

    The collapsed catalog is one row per key by construction; the key's
    uniqueness is checked before the join so the join can never fan out.
    """
    matches, collapsed, *_ = _matches(spark, data_dir)
    collapsed = write_snapshot(spark, collapsed, "catalog_collapsed")
    from tasador.operators.upsert import assert_unique
    assert_unique(collapsed, "llave_sii", "collapsed catalog")
    return _enriched(matches, collapsed)


def impute_catalog_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts' missing specs filled by the median/mode cascade with defaults."""
    matches, collapsed, *_ = _matches(spark, data_dir)
    e = write_snapshot(spark, _enriched(matches, collapsed), "enriched")
    return CAT.impute_specs(e).select("id", "marca", "modelo", "potencia_hp", "traccion",
                                      "tipo_carroceria", "puertas", "cilindrada_cc")


def rescue_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched adverts rematched with prefix aliases and clean catalog brands."""
    matches, collapsed, catalog, rules, _ = _matches(spark, data_dir)
    matches = write_snapshot(spark, matches, "matches")
    clean_keys = catalog.select("llave_sii_clean").distinct()
    return rescue_of(matches, clean_keys, rules).select(
        "id", "llave_aviso", "llave_sii_match", "score_match", "tiene_match",
        "match_confirmado", "rescued")


def unmatched_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top unmatched brands, their top unmatched models and their top catalog models."""
    matches, collapsed, catalog, rules, _ = _matches(spark, data_dir)
    words = K.corporate_words(rules)
    miss = matches.where(F.col("tiene_match") == 0) \
        .select(normalize_text("marca").alias("b"), normalize_text("modelo").alias("m")) \
        .where(F.col("b").isNotNull())
    brands = top_values(miss, "b", k)  # at most k rows
    top_b = F.broadcast(brands.select("b"))
    brand_rows = brands.select(F.lit("brand").alias("section"), F.col("b").alias("brand"),
                               "rank", F.col("b").alias("value"), "n")

    def per_brand(df, section):
        c = df.join(top_b, "b", "left_semi").where(F.col("m").isNotNull()) \
            .groupBy("b", "m").agg(F.count(F.lit(1)).alias("n"))
        t = ranked_top(c, ["b"], [F.col("n").desc(), F.col("m").asc()], k)
        return t.select(F.lit(section).alias("section"), F.col("b").alias("brand"),
                        F.col("rank").cast("int"), F.col("m").alias("value"), "n")

    cat = catalog.select(strip_whole_words(normalize_text("marca"), words).alias("b"),
                         normalize_text("modelo").alias("m"))
    return brand_rows.unionByName(per_brand(miss, "advert_model")) \
        .unionByName(per_brand(cat, "catalog_model"))


def match_bias_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer share and mean log price of confirmed-match versus unmatched adverts."""
    matches = _matches(spark, data_dir)[0]
    return matches.groupBy("match_confirmado").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(dealer_flag("tipo_vendedor", "b")).alias("dealer_share"),
        F.avg(F.ln("precio_clp")).alias("mean_log_price"))


# What the price comparison needs: the advert and its treatment, the car's specs
# and whether each was filled in, how the catalog row was found, and the flags.
FILLED = [f"{c}_imputado" for c in CAT.SPEC_OUTPUTS]
MODEL_COLUMNS = [
    "id", "es_automotora", "log_precio", "precio_clp", "marca", "modelo", "anio", "kilometraje", "combustible", "transmision", "region",
    *CAT.SPEC_OUTPUTS, *FILLED,
    "llave_aviso", "llave_sii_match", "score_match", "match_confirmado",
    "al_dia", "flag_impecable", "tiene_garantia", "unico_dueno"]


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table as a plan over stored intermediate snapshots."""
    clean, rules, catalog, words = _inputs(spark, data_dir)
    collapsed = CAT.collapse_catalog(catalog, "llave_sii")
    collapsed_clean = CAT.collapse_catalog(catalog, "llave_sii_clean")
    matches = write_snapshot(spark, matches_of(advert_keys_of(clean, rules), collapsed), "matches")
    x = rescue_of(matches, catalog.select("llave_sii_clean").distinct(), rules)
    spec_cols = CAT.COLLAPSED_COLUMNS
    prim = collapsed.select(F.col("llave_sii").alias("__k1"), *[F.col(c).alias(f"__p_{c}") for c in spec_cols])
    resc = collapsed_clean.select(F.col("llave_sii_clean").alias("__k2"),
                                  *[F.col(c).alias(f"__r_{c}") for c in spec_cols])
    # both catalog sides are one row per key, so these left joins keep the row count
    x = x.join(prim, (F.col("rescued") == 0) & (F.col("llave_sii_match") == F.col("__k1")), "left") \
        .join(resc, (F.col("rescued") == 1) & (F.col("llave_sii_match") == F.col("__k2")), "left")
    for c in spec_cols:
        x = x.withColumn(c, F.when(F.col("rescued") == 1, F.col(f"__r_{c}")).otherwise(F.col(f"__p_{c}")))
    x = x.drop("__k1", "__k2", *[f"__p_{c}" for c in spec_cols], *[f"__r_{c}" for c in spec_cols])
    for c, filled in zip(CAT.SPEC_OUTPUTS, FILLED):
        x = x.withColumn(filled, F.col(c).isNull())
    x = write_snapshot(spark, x, "fused")
    j = CAT.impute_specs(x)
    j = j.select("*", *keyword_flags("descripcion"))
    return j.withColumn("log_precio", F.ln("precio_clp")) \
        .withColumn("es_automotora", dealer_flag("tipo_vendedor", "b"))


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-advert analysis table (29 columns), written as a snapshot.

    Treatment (rule b), log price, catalog match (one pass at 82), rescue of
    misses before imputation, collapsed catalog specs, spec imputation
    cascade and description flags.
    """
    return write_snapshot(spark, model_table(spark, data_dir).select(*MODEL_COLUMNS), "model_table")
