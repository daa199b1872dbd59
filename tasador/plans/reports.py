"""Summary reports and invariant checks over the advert tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import schemas
from tasador.functions.flags import dealer_flag
from tasador.functions.parse import parse_mileage, parse_price, parse_year
from tasador.operators import catalog as CAT
from tasador.operators import profile as P
from tasador.operators import stats as S
from tasador.operators.upsert import upsert_rows
from tasador.plans import matching as MT
from tasador.sources import read_table, write_snapshot


def invariant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per invariant rule (a table; see :func:`check_invariants`)."""
    autos = read_table(spark, data_dir, "autos")
    staging = read_table(spark, data_dir, "autos_staging")
    ids = autos.groupBy("id").agg(F.count(F.lit(1)).alias("c"))
    r1 = ids.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("n"))
    flag = dealer_flag("tipo_vendedor", "b")
    r2 = autos.agg(F.count_if(~flag.isin(0, 1) | flag.isNull()).alias("n"))
    matches, collapsed, *_ = MT._matches(spark, data_dir)
    matches = write_snapshot(spark, matches, "matches")
    collapsed = write_snapshot(spark, collapsed, "catalog_collapsed")
    keys = collapsed.groupBy("llave_sii").agg(F.count(F.lit(1)).alias("c"))
    r3 = keys.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("n"))
    enriched = MT._enriched(matches, collapsed)
    r4 = enriched.agg(F.count(F.lit(1)).alias("a")).crossJoin(matches.agg(F.count(F.lit(1)).alias("b"))) \
        .select(F.abs(F.col("a") - F.col("b")).alias("n"))
    up = upsert_rows(autos, staging, "id", "load_seq", schemas.AUTOS_COLUMNS)
    all_ids = autos.select("id").unionByName(staging.select("id")).distinct()
    r5 = up.agg(F.count(F.lit(1)).alias("a")).crossJoin(all_ids.agg(F.count(F.lit(1)).alias("b"))) \
        .select(F.abs(F.col("a") - F.col("b")).alias("n"))
    parts = [("autos_id_unique", r1), ("treatment_binary", r2), ("catalog_key_unique", r3),
             ("enrich_row_count", r4), ("upsert_row_count", r5)]
    out = None
    for name, df in parts:
        d = df.select(F.lit(name).alias("rule"), F.col("n").cast("bigint").alias("n_violations"))
        out = d if out is None else out.unionByName(d)
    return out


def check_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the invariants the analysis relies on; fail when any is broken."""
    rows = invariant_counts(spark, data_dir).collect()  # five rows
    broken = {r["rule"]: r["n_violations"] for r in rows if r["n_violations"]}
    if broken:
        raise ValueError(f"invariants broken: {broken}")
    return spark.createDataFrame(rows, "rule string, n_violations bigint")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the analysis table: size, matching, treatment, flags, NULLs."""
    t = write_snapshot(spark, MT.model_table(spark, data_dir).select(*MT.MODEL_COLUMNS, "rescued"),
                       "model_table")
    r = t.agg(F.sum("rescued").alias("n_rescued"))
    spec_nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CAT.SPEC_OUTPUTS]
    s = t.agg(F.count(F.lit(1)).alias("n_obs"),
              F.avg("match_confirmado").alias("match_rate"),
              F.avg("es_automotora").alias("dealer_share"),
              F.avg("tiene_garantia").alias("rate_garantia"),
              F.avg("unico_dueno").alias("rate_unico_dueno"),
              F.avg("al_dia").alias("rate_al_dia"),
              F.avg("flag_impecable").alias("rate_impecable"),
              F.avg("log_precio").alias("mean_log_precio"),
              F.min("anio").alias("min_anio"), F.max("anio").alias("max_anio"),
              *spec_nulls)
    return s.crossJoin(r)


def post_fusion_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-table profile: column completeness, price boxes and log-price densities
    by seller kind, as one long table (section, group, name, value)."""
    t = MT.build_model_table(spark, data_dir)
    prof = P.profile_columns(t).select(
        F.lit("completeness").alias("section"), F.col("column_name").alias("group"),
        F.lit("pct_coverage").alias("name"), F.col("pct_coverage").alias("value"))
    box = S.box_stats(t.select("es_automotora", "precio_clp"), ["es_automotora"], "precio_clp")
    box_long = box.select(F.col("es_automotora").cast("string").alias("group"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
        for c in ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]])))
    box_long = box_long.select(F.lit("price_box").alias("section"), "group", "name", "value")
    dens = S.density_curve(t.select("es_automotora", "log_precio"), ["es_automotora"], "log_precio")
    dens_long = dens.select(F.lit("log_price_density").alias("section"),
                            F.col("es_automotora").cast("string").alias("group"),
                            F.format_string("%.6f", "x_value").alias("name"), F.col("density").alias("value"))
    return prof.unionByName(box_long).unionByName(dens_long)


def raw_listing_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory pass over raw tiles as one long table (section, group, name, value):
    value counts, price and mileage summaries, condition counts, extremes, rare brands."""
    tiles = read_table(spark, data_dir, "listing_raw").dropDuplicates(schemas.SLOT_KEY)
    typed = tiles.select("id", "region", "combustible", "transmision", "vendedor", F.trim("precio_clp").alias("price_text"),
                         parse_price("precio_clp").alias("precio"),
                         parse_mileage("kilometraje").alias("km"), parse_year("anio").alias("anio"))
    vc = P.value_counts(typed, ["region", "combustible", "transmision"]).select(
        F.lit("value_counts").alias("section"), F.col("column_name").alias("group"),
        F.col("value").alias("name"), F.col("n").cast("double").alias("value"))

    def summary(col):
        d = S.describe(typed.withColumn("__all", F.lit("all")), ["__all"], col)
        return d.select(F.lit("summary").alias("section"), F.lit(col).alias("group"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
            for c in ["n", "mean", "std", "min", "q1", "median", "q3", "max"]])))

    cond = P.named_counts(typed, {
        "price_missing": F.col("precio").isNull(), "price_on_request": F.col("price_text") == "Consultar", "km_missing": F.col("km").isNull(),
        "km_negative": F.col("km") < 0, "km_over_300k": F.col("km") > 300_000,
        "year_before_2000": F.col("anio") < 2000,
        "seller_private": F.col("vendedor") == "Particular",
        "seller_company": F.col("vendedor").isNotNull() & (F.col("vendedor") != "Particular")})
    cond = cond.select(F.lit("conditions").alias("section"), F.lit("tiles").alias("group"), "name",
                       F.col("n").cast("double").alias("value"))
    dear = typed.where(F.col("precio") > 50_000_000).orderBy(F.col("precio").desc(), "id").limit(10) \
        .select(F.lit("extremes").alias("section"), F.lit("dearest").alias("group"),
                F.col("id").cast("string").alias("name"), F.col("precio").cast("double").alias("value"))
    highest = typed.where(F.col("km").isNotNull()).orderBy(F.col("km").desc(), "id").limit(10) \
        .select(F.lit("extremes").alias("section"), F.lit("highest_mileage").alias("group"),
                F.col("id").cast("string").alias("name"), F.col("km").cast("double").alias("value"))
    oldest = typed.where(F.col("anio").isNotNull()).orderBy("anio", "id").limit(10) \
        .select(F.lit("extremes").alias("section"), F.lit("oldest").alias("group"),
                F.col("id").cast("string").alias("name"), F.col("anio").cast("double").alias("value"))
    brands = read_table(spark, data_dir, "detail_raw").where(F.col("marca").isNotNull()) \
        .groupBy("id").agg(F.min("marca").alias("marca"))  # the same brand on every run
    rare = brands.groupBy("marca").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < 30) \
        .select(F.lit("rare_brands").alias("section"), F.lit("marca").alias("group"),
                F.col("marca").alias("name"), F.col("n").cast("double").alias("value"))
    return vc.unionByName(summary("precio")).unionByName(summary("km")).unionByName(cond) \
        .unionByName(dear).unionByName(highest).unionByName(oldest).unionByName(rare)
