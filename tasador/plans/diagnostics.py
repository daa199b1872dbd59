"""Treatment diagnostics: can dealer and private prices be compared fairly?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.functions.flags import dealer_flag, keyword_flags as _keyword_cols
from tasador.sources import read_table

# Back-door confounders of the dealer -> price effect.
CONFOUNDERS = ["marca", "modelo", "anio", "combustible", "transmision", "region", "km_band"]
KM_BAND_WIDTH = 25_000


def dealer_flag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three 0/1 dealer flags for each distinct (id, seller type)."""
    d = read_table(spark, data_dir, "detail_raw").select("id", "tipo_vendedor").distinct()
    return d.select("id", "tipo_vendedor",
                    dealer_flag("tipo_vendedor", "a").alias("es_automotora_a"),
                    dealer_flag("tipo_vendedor", "b").alias("es_automotora_b"),
                    dealer_flag("tipo_vendedor", "c").alias("es_automotora_c"))


def treatment_balance(spark: SparkSession, data_dir: str, extreme: float = 0.05) -> DataFrame:
    """Dealer and private counts and shares, flagging an extreme imbalance."""
    d = dealer_flag("tipo_vendedor", "a")
    a = read_table(spark, data_dir, "autos")
    r = a.agg(F.count(F.lit(1)).alias("n"), F.count_if(d == 1).alias("n_treated"),
              F.count_if(d == 0).alias("n_control"))
    st = F.try_divide("n_treated", "n")
    return r.select("n", "n_treated", "n_control", st.alias("share_treated"),
                    F.try_divide("n_control", "n").alias("share_control"),
                    ((st < extreme) | (st > 1 - extreme)).alias("extreme"))


def raw_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted dealer-minus-private mean log price, and as a percentage."""
    a = read_table(spark, data_dir, "autos").where(F.col("precio_clp") > 0)
    d, y = dealer_flag("tipo_vendedor", "a"), F.ln("precio_clp")
    r = a.agg(F.avg(F.when(d == 1, y)).alias("mean_log_treated"),
              F.avg(F.when(d == 0, y)).alias("mean_log_control"))
    diff = F.col("mean_log_treated") - F.col("mean_log_control")
    return r.select("mean_log_treated", "mean_log_control", diff.alias("diff"),
                    (100 * F.expm1(diff)).alias("pct"))


def positivity_by_year_cutoff(spark: SparkSession, data_dir: str, cutoff: int = 2005,
                              min_share: float = 0.05) -> DataFrame:
    """Rows and dealer share before and from a model-year cutoff, with a verdict."""
    a = read_table(spark, data_dir, "autos").where(F.col("anio").isNotNull())
    side = F.when(F.col("anio") < cutoff, "before").otherwise("from")
    g = a.groupBy(side.alias("side")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(dealer_flag("tipo_vendedor", "a")).alias("treated_share"))
    tot = g.agg(F.sum("n").alias("__tot"),
                F.max(F.when(F.col("side") == "before", F.col("treated_share"))).alias("__before"))
    j = g.crossJoin(F.broadcast(tot))  # one row
    verdict = F.when(F.col("__before").isNotNull() & (F.col("__before") < min_share),
                     "exclude_before").otherwise("keep")
    return j.select("side", "n", (F.col("n") / F.col("__tot")).alias("share_of_rows"),
                    "treated_share", verdict.alias("verdict"))


def adjusted_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer-minus-private log-price gap by exact stratification on the confounders.

    One aggregation builds per-stratum counts and log-price sums for both
    groups (map-side combined); a second one-row aggregation weights the
    within-stratum gaps of strata that hold both groups.
    """
    a = read_table(spark, data_dir, "autos").where(F.col("precio_clp") > 0) \
        .withColumn("km_band", F.floor(F.col("kilometraje") / KM_BAND_WIDTH))
    usable = a.dropna(subset=CONFOUNDERS)
    d, y = dealer_flag("tipo_vendedor", "a"), F.ln("precio_clp")
    s = usable.groupBy(*CONFOUNDERS).agg(
        F.count(F.lit(1)).alias("n_s"),
        F.count_if(d == 1).alias("n1"), F.sum(F.when(d == 1, y)).alias("y1"),
        F.count_if(d == 0).alias("n0"), F.sum(F.when(d == 0, y)).alias("y0"))
    bal = (F.col("n1") > 0) & (F.col("n0") > 0)
    gap = F.col("y1") / F.col("n1") - F.col("y0") / F.col("n0")
    r = s.agg(F.sum("n_s").alias("n_usable"), F.count(F.lit(1)).alias("n_strata"),
              F.count_if(bal).alias("n_balanced"),
              F.sum(F.when(bal, F.col("n_s"))).alias("n_bal_rows"),
              F.sum(F.when(bal, F.col("n_s") * gap)).alias("wgap"))
    adj = F.col("wgap") / F.col("n_bal_rows")
    return r.select(F.coalesce(F.col("n_usable"), F.lit(0)).cast("bigint").alias("n_usable"),
                    "n_strata", "n_balanced",
                    (F.coalesce(F.col("n_bal_rows"), F.lit(0)) / F.col("n_usable")).alias("coverage"),
                    adj.alias("adjusted_gap"), (100 * F.expm1(adj)).alias("adjusted_pct"))


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warranty, single-owner, papers-up-to-date and mint-condition flags per advert."""
    a = read_table(spark, data_dir, "autos")
    return a.select("id", *_keyword_cols("descripcion"))


# Reference SQL (DuckDB, over views named after the tables) stating what some
# of the jobs above return; the tests compare each job with its statement.

_FLAG_A = "CASE WHEN lower(trim(tipo_vendedor)) = 'particular' THEN 0 ELSE 1 END"

DEALER_FLAG_RULES_SQL = """
SELECT DISTINCT id, tipo_vendedor,
  CAST(CASE WHEN lower(trim(tipo_vendedor)) = 'particular' THEN 0 ELSE 1 END AS INTEGER) AS es_automotora_a,
  CAST(CASE WHEN tipo_vendedor IS NULL OR lower(trim(tipo_vendedor)) = 'particular' THEN 0 ELSE 1 END AS INTEGER) AS es_automotora_b,
  CAST(CASE WHEN lower(trim(tipo_vendedor)) = 'profesional' THEN 1 ELSE 0 END AS INTEGER) AS es_automotora_c
FROM detail_raw
"""

TREATMENT_BALANCE_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (d = 1) AS n_treated, count(*) FILTER (d = 0) AS n_control,
       count(*) FILTER (d = 1) / count(*) AS share_treated, count(*) FILTER (d = 0) / count(*) AS share_control,
       (count(*) FILTER (d = 1) / count(*) < 0.05 OR count(*) FILTER (d = 1) / count(*) > 0.95) AS extreme
FROM (SELECT {_FLAG_A} AS d FROM autos)
"""

RAW_PRICE_GAP_SQL = f"""
WITH m AS (SELECT avg(ln(precio_clp)) FILTER (d = 1) AS mean_log_treated,
                  avg(ln(precio_clp)) FILTER (d = 0) AS mean_log_control
           FROM (SELECT {_FLAG_A} AS d, precio_clp FROM autos WHERE precio_clp > 0))
SELECT mean_log_treated, mean_log_control, mean_log_treated - mean_log_control AS diff,
       100 * (exp(mean_log_treated - mean_log_control) - 1) AS pct FROM m
"""

POSITIVITY_BY_YEAR_CUTOFF_SQL = f"""
WITH s AS (SELECT CASE WHEN anio < 2005 THEN 'before' ELSE 'from' END AS side, count(*) AS n,
                  avg({_FLAG_A}) AS treated_share
           FROM autos WHERE anio IS NOT NULL GROUP BY 1)
SELECT side, n, n / sum(n) OVER () AS share_of_rows, treated_share,
       CASE WHEN max(CASE WHEN side = 'before' THEN treated_share END) OVER () < 0.05
            THEN 'exclude_before' ELSE 'keep' END AS verdict
FROM s
"""

ADJUSTED_PRICE_GAP_SQL = f"""
WITH u AS (SELECT marca, modelo, anio, combustible, transmision, region, floor(kilometraje / 25000) AS km_band,
                  {_FLAG_A} AS d, ln(precio_clp) AS y
           FROM autos WHERE precio_clp > 0 AND marca IS NOT NULL AND modelo IS NOT NULL AND anio IS NOT NULL
             AND combustible IS NOT NULL AND transmision IS NOT NULL AND region IS NOT NULL AND kilometraje IS NOT NULL),
s AS (SELECT count(*) AS n_s, count(*) FILTER (d = 1) AS n1, count(*) FILTER (d = 0) AS n0,
             avg(y) FILTER (d = 1) - avg(y) FILTER (d = 0) AS gap FROM u
      GROUP BY marca, modelo, anio, combustible, transmision, region, km_band)
SELECT CAST(sum(n_s) AS BIGINT) AS n_usable, count(*) AS n_strata, count(*) FILTER (n1 > 0 AND n0 > 0) AS n_balanced,
       coalesce(sum(n_s) FILTER (n1 > 0 AND n0 > 0), 0) / sum(n_s) AS coverage,
       sum(n_s * gap) FILTER (n1 > 0 AND n0 > 0) / sum(n_s) FILTER (n1 > 0 AND n0 > 0) AS adjusted_gap,
       100 * (exp(sum(n_s * gap) FILTER (n1 > 0 AND n0 > 0) / sum(n_s) FILTER (n1 > 0 AND n0 > 0)) - 1) AS adjusted_pct
FROM s
"""

KEYWORD_FLAGS_SQL = """
SELECT id,
  CAST(contains(d, 'garant') OR contains(d, 'certificad') AS INTEGER) AS tiene_garantia,
  CAST(contains(d, 'unico dueño') OR contains(d, 'unico dueno') OR contains(d, 'primer dueño')
       OR contains(d, 'primer dueno') AS INTEGER) AS unico_dueno,
  CAST(contains(d, 'al día') OR contains(d, 'al dia') AS INTEGER) AS al_dia,
  CAST(contains(d, 'impecable') OR contains(d, 'como nuevo') OR contains(d, 'sin rayones')
       OR contains(d, 'sin choque') AS INTEGER) AS flag_impecable
FROM (SELECT id, lower(coalesce(descripcion, '')) AS d FROM autos)
"""
