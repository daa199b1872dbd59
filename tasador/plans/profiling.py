"""Profiling jobs: frequency tables, summaries and chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador import schemas
from tasador.functions.flags import dealer_flag
from tasador.functions.parse import parse_mileage, parse_price, parse_year, unicode_trim
from tasador.operators import profile as P
from tasador.operators import stats as S
from tasador.operators.cleaning import PRICE_RANGE
from tasador.sources import read_table

CATEGORICAL = ["region", "combustible", "transmision", "tipo_vendedor", "marca"]


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each value of the main categorical advert columns."""
    return P.value_counts(read_table(spark, data_dir, "autos"), CATEGORICAL)


def top_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent brands of the stored advert table."""
    return P.top_values(read_table(spark, data_dir, "autos"), "marca", k)


def describe_price_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary statistics per seller type."""
    a = read_table(spark, data_dir, "autos").where(F.col("tipo_vendedor").isNotNull())
    return S.describe(a, ["tipo_vendedor"], "precio_clp")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and cardinality of every vehicle catalog column."""
    return P.profile_columns(read_table(spark, data_dir, "vehicle_catalog"))


def duplicate_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows that exactly repeat another row (NULLs compare equal)."""
    cat = read_table(spark, data_dir, "vehicle_catalog")
    groups = cat.groupBy(*cat.columns).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(F.sum("c").cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct_rows")) \
        .withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct_rows"))


def catalog_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog versions per exact (brand, model, year), NULL keys left out."""
    cat = read_table(spark, data_dir, "vehicle_catalog").dropna(subset=["marca", "modelo", "anio"])
    return cat.groupBy("marca", "modelo", "anio").agg(F.count(F.lit(1)).alias("n"))


def price_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named counts of raw tile conditions (prices, mileage, years, sellers)."""
    tiles = read_table(spark, data_dir, "listing_raw").dropDuplicates(schemas.SLOT_KEY)
    raw = F.col("precio_clp")
    price, km, year = parse_price(raw), parse_mileage("kilometraje"), parse_year("anio")
    v = F.col("vendedor")
    return P.named_counts(tiles, {
        "price_missing": raw.isNull() | (unicode_trim(raw) == ""),
        "price_consultar": F.lower(unicode_trim(raw)) == "consultar",
        "price_numeric": price.isNotNull(),
        "km_missing": km.isNull(),
        "km_negative": km < 0,
        "km_over_300k": km > 300_000,
        "year_missing": year.isNull(),
        "year_before_2000": year < 2000,
        "seller_private": v == "Particular",
        "seller_company": v.isNotNull() & (v != "Particular"),
        "seller_missing": v.isNull(),
    })


def price_format_audit(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most frequent raw price strings overall and per suspicious class."""
    raw = read_table(spark, data_dir, "listing_raw").where(F.col("precio_clp").isNotNull())
    counts = raw.groupBy("precio_clp").agg(F.count(F.lit(1)).alias("n"))
    p = parse_price("precio_clp")
    lo, hi = PRICE_RANGE
    classes = F.filter(F.array(
        F.lit("all"),
        F.when(~F.col("precio_clp").rlike(r"^\$[0-9.]+\z"), F.lit("nonstandard")),
        F.when(F.col("precio_clp").contains("%"), F.lit("discount")),
        F.when(p.isNull(), F.lit("unparsed")),
        F.when((p < lo) | (p > hi), F.lit("out_of_range"))), lambda c: c.isNotNull())
    per_class = counts.select(F.explode(classes).alias("class"), "precio_clp", "n")
    top = P.ranked_top(per_class, ["class"], [F.col("n").desc(), F.col("precio_clp").asc()], k)
    names = spark.createDataFrame([(c,) for c in ("all", "nonstandard", "discount", "unparsed", "out_of_range")], "class string")
    totals = names.join(per_class.groupBy("class").agg(F.sum("n").alias("n")), "class", "left") \
        .select("class", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("raw_value"), F.coalesce("n", F.lit(0)).alias("n"))
    return totals.unionByName(
        top.select("class", F.col("rank").cast("int"), F.col("precio_clp").alias("raw_value"), "n"))


def brand_treatment_crosstab(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Private and dealer advert counts of the k brands with most adverts."""
    a = read_table(spark, data_dir, "autos").where(F.col("marca").isNotNull())
    d = dealer_flag("tipo_vendedor", "a")
    per = a.groupBy("marca").agg(F.count_if(d == 0).alias("n_private"),
                                 F.count_if(d == 1).alias("n_dealer"),
                                 F.count(F.lit(1)).alias("total"))
    top = per.orderBy(F.col("total").desc(), F.col("marca").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("marca").asc())  # k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "marca", "n_private", "n_dealer", "total")


def _priced_with_flag(spark, data_dir):
    a = read_table(spark, data_dir, "autos").where(F.col("precio_clp") > 0)
    return a.select(dealer_flag("tipo_vendedor", "a").alias("es_automotora"),
                    F.ln("precio_clp").alias("x"), "precio_clp")


def log_price_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Forty-bin histogram of log price per dealer flag, over each group's own range."""
    return S.histogram(_priced_with_flag(spark, data_dir), ["es_automotora"], "x", bins)


def price_density_curves(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian density of log price per dealer flag on a 200-point grid."""
    return S.density_curve(_priced_with_flag(spark, data_dir), ["es_automotora"], "x", points)


def price_box_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of price for private and dealer adverts."""
    a = read_table(spark, data_dir, "autos").where(F.col("precio_clp").isNotNull()) \
        .select(dealer_flag("tipo_vendedor", "a").alias("es_automotora"), "precio_clp")
    return S.box_stats(a, ["es_automotora"], "precio_clp")


def top_brand_price_report(spark: SparkSession, data_dir: str, k: int = 5,
                           min_year: int = 2010) -> DataFrame:
    """Price box figures of the k most advertised brands, model year >= min_year.

    The brand list has at most k rows, so it is broadcast to a semi-join.
    """
    a = read_table(spark, data_dir, "autos") \
        .where(F.col("precio_clp").isNotNull() & (F.col("anio") >= min_year)) \
        .select("marca", "precio_clp")
    top = P.top_values(a, "marca", k).select("marca")
    sel = a.join(F.broadcast(top), "marca", "left_semi")
    return S.box_stats(sel, ["marca"], "precio_clp")


def top_rows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The dearest cars above 50M, the highest-mileage and the oldest, k each."""
    a = read_table(spark, data_dir, "autos").select("id", "precio_clp", "kilometraje", "anio")

    def ranked(name, df, order, value):
        top = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)  # k rows
        return top.select(F.lit(name).alias("list_name"),
                          F.row_number().over(w).cast("int").alias("rank"), "id",
                          F.col(value).cast("bigint").alias("value"))

    return ranked("dearest", a.where(F.col("precio_clp") > 50_000_000),
                  [F.col("precio_clp").desc(), F.col("id")], "precio_clp") \
        .unionByName(ranked("highest_mileage", a.where(F.col("kilometraje").isNotNull()),
                            [F.col("kilometraje").desc(), F.col("id")], "kilometraje")) \
        .unionByName(ranked("oldest", a.where(F.col("anio").isNotNull()),
                            [F.col("anio").asc(), F.col("id")], "anio"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per brand (mergeable sketches, rank error <= n/accuracy)."""
    a = read_table(spark, data_dir, "autos") \
        .where(F.col("precio_clp").isNotNull() & F.col("marca").isNotNull())
    q = F.percentile_approx("precio_clp", [0.25, 0.5, 0.75], accuracy)
    return a.groupBy("marca").agg(F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("marca", "n", F.col("q")[0].cast("bigint").alias("q1"),
                F.col("q")[1].cast("bigint").alias("median"), F.col("q")[2].cast("bigint").alias("q3"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) of every listing column."""
    return P.approx_distinct_profile(read_table(spark, data_dir, "listing_raw"), rsd=0.01)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 30, seed: int = 42) -> DataFrame:
    """A reproducible sample of n stored advert ids.

    Ids are ranked by a seeded hash of the id, so the sample depends only on
    the ids and the seed, never on partitioning; the top n is a distributed
    top-k.
    """
    a = read_table(spark, data_dir, "autos").select("id").distinct()
    return a.orderBy(F.xxhash64(F.lit(seed), F.col("id")), F.col("id")).limit(n)


# Reference SQL (DuckDB, over views named after the tables) stating what some
# of the jobs above return; the tests compare each job with its statement.

TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, marca) AS INTEGER) AS rank, marca, n
FROM (SELECT marca, count(*) AS n FROM autos WHERE marca IS NOT NULL GROUP BY marca)
QUALIFY rank <= 5
"""

VALUE_COUNTS_SQL = """
WITH l AS (
  UNPIVOT (SELECT region, combustible, transmision, tipo_vendedor, marca FROM autos)
  ON region, combustible, transmision, tipo_vendedor, marca INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c
"""

CATALOG_GROUP_SIZES_SQL = """
SELECT marca, modelo, anio, count(*) AS n FROM vehicle_catalog
WHERE marca IS NOT NULL AND modelo IS NOT NULL AND anio IS NOT NULL GROUP BY ALL
"""

DUPLICATE_CATALOG_ROWS_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicle_catalog)) AS n_distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicle_catalog)) AS n_duplicates
FROM vehicle_catalog
"""

BRAND_TREATMENT_CROSSTAB_SQL = """
WITH f AS (SELECT marca, CASE WHEN lower(trim(tipo_vendedor)) = 'particular' THEN 0 ELSE 1 END AS d
           FROM autos WHERE marca IS NOT NULL),
g AS (SELECT marca, count(*) FILTER (d = 0) AS n_private, count(*) FILTER (d = 1) AS n_dealer,
             count(*) AS total FROM f GROUP BY marca)
SELECT CAST(row_number() OVER (ORDER BY total DESC, marca) AS INTEGER) AS rank, marca, n_private, n_dealer, total
FROM g QUALIFY rank <= 15
"""

TOP_ROWS_SQL = """
SELECT * FROM (
  SELECT 'dearest' AS list_name, CAST(row_number() OVER (ORDER BY precio_clp DESC, id) AS INTEGER) AS rank,
         id, precio_clp AS value FROM autos WHERE precio_clp > 50000000 QUALIFY rank <= 10)
UNION ALL SELECT * FROM (
  SELECT 'highest_mileage', CAST(row_number() OVER (ORDER BY kilometraje DESC, id) AS INTEGER) AS rank,
         id, kilometraje FROM autos WHERE kilometraje IS NOT NULL QUALIFY rank <= 10)
UNION ALL SELECT * FROM (
  SELECT 'oldest', CAST(row_number() OVER (ORDER BY anio, id) AS INTEGER) AS rank,
         id, anio FROM autos WHERE anio IS NOT NULL QUALIFY rank <= 10)
"""

DESCRIBE_PRICE_BY_SELLER_SQL = """
SELECT tipo_vendedor, count(*) AS n, avg(precio_clp) AS mean, stddev_samp(precio_clp) AS std,
       min(precio_clp) AS min, quantile_cont(precio_clp, 0.25) AS q1, quantile_cont(precio_clp, 0.5) AS median,
       quantile_cont(precio_clp, 0.75) AS q3, max(precio_clp) AS max
FROM autos WHERE precio_clp IS NOT NULL AND tipo_vendedor IS NOT NULL GROUP BY tipo_vendedor
"""

_BOX_SQL = """
WITH q AS (SELECT {g} AS g, count(*) AS n, quantile_cont(precio_clp, 0.25) AS q1,
                  quantile_cont(precio_clp, 0.5) AS median, quantile_cont(precio_clp, 0.75) AS q3
           FROM src GROUP BY 1),
w AS (SELECT q.*, (SELECT min(precio_clp) FROM src s WHERE s.{g} = q.g AND precio_clp >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             (SELECT max(precio_clp) FROM src s WHERE s.{g} = q.g AND precio_clp <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q)
SELECT g AS {g}, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM src s WHERE s.{g} = w.g AND (precio_clp < whisker_low OR precio_clp > whisker_high)) AS n_outliers
FROM w
"""

PRICE_BOX_BY_SELLER_SQL = """
WITH src AS (SELECT CASE WHEN lower(trim(tipo_vendedor)) = 'particular' THEN 0 ELSE 1 END AS es_automotora,
                    precio_clp FROM autos WHERE precio_clp IS NOT NULL)
""" + _BOX_SQL.format(g="es_automotora").replace("WITH q AS", ", q AS", 1)

TOP_BRAND_PRICE_REPORT_SQL = """
WITH base AS (SELECT marca, precio_clp FROM autos WHERE precio_clp IS NOT NULL AND anio >= 2010),
top AS (SELECT marca FROM base WHERE marca IS NOT NULL GROUP BY marca ORDER BY count(*) DESC, marca LIMIT 5),
src AS (SELECT * FROM base WHERE marca IN (SELECT marca FROM top))
""" + _BOX_SQL.format(g="marca").replace("WITH q AS", ", q AS", 1)

PRICE_CONDITION_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT ON (batch, shard, region, page, slot) * FROM listing_raw),
p AS (SELECT precio_clp AS raw, vendedor,
        TRY_CAST(NULLIF(regexp_replace(regexp_replace(regexp_replace(precio_clp, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'),
              '[\\s\\p{Z}]*-[0-9,.]+%.*$', ''), '[^0-9]', '', 'g'), '') AS BIGINT) AS price,
        CASE WHEN regexp_matches(regexp_replace(kilometraje, '[''.,\\s\\p{Z}kKmM]', '', 'g'), '^-?[0-9]+$')
             THEN TRY_CAST(regexp_replace(kilometraje, '[''.,\\s\\p{Z}kKmM]', '', 'g') AS BIGINT) END AS km,
        CASE WHEN regexp_matches(regexp_replace(anio, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+(\\.0*)?$')
             THEN TRY_CAST(regexp_extract(regexp_replace(anio, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS yr
      FROM t)
SELECT name, n FROM (SELECT
  count(*) FILTER (raw IS NULL OR regexp_replace(raw, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') = '') AS price_missing,
  count(*) FILTER (lower(regexp_replace(raw, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) = 'consultar') AS price_consultar,
  count(*) FILTER (price IS NOT NULL) AS price_numeric,
  count(*) FILTER (km IS NULL) AS km_missing, count(*) FILTER (km < 0) AS km_negative,
  count(*) FILTER (km > 300000) AS km_over_300k, count(*) FILTER (yr IS NULL) AS year_missing,
  count(*) FILTER (yr < 2000) AS year_before_2000,
  count(*) FILTER (vendedor = 'Particular') AS seller_private,
  count(*) FILTER (vendedor IS NOT NULL AND vendedor <> 'Particular') AS seller_company,
  count(*) FILTER (vendedor IS NULL) AS seller_missing FROM p)
UNPIVOT (n FOR name IN (price_missing, price_consultar, price_numeric, km_missing, km_negative,
  km_over_300k, year_missing, year_before_2000, seller_private, seller_company, seller_missing))
"""

_PRICE_SQL = """TRY_CAST(NULLIF(regexp_replace(regexp_replace(regexp_replace(precio_clp,
  '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'), '(?s)[\\s\\p{Z}]*-[0-9,.]+%.*$', ''), '[^0-9]', '', 'g'), '') AS BIGINT)"""

PRICE_FORMAT_AUDIT_SQL = f"""
WITH r AS (SELECT precio_clp AS raw, {_PRICE_SQL} AS p FROM listing_raw WHERE precio_clp IS NOT NULL),
c AS (SELECT 'all' AS class, raw FROM r
      UNION ALL SELECT 'nonstandard', raw FROM r WHERE NOT regexp_full_match(raw, '\\$[0-9.]+')
      UNION ALL SELECT 'discount', raw FROM r WHERE contains(raw, '%')
      UNION ALL SELECT 'unparsed', raw FROM r WHERE p IS NULL
      UNION ALL SELECT 'out_of_range', raw FROM r WHERE p < 1000000 OR p > 250000000),
g AS (SELECT class, raw, count(*) AS n FROM c GROUP BY ALL)
SELECT class, 0 AS rank, CAST(NULL AS VARCHAR) AS raw_value, CAST(sum(n) AS BIGINT) AS n FROM g GROUP BY class
UNION ALL
SELECT class, CAST(row_number() OVER (PARTITION BY class ORDER BY n DESC, raw) AS INTEGER) AS rank, raw, n
FROM g QUALIFY rank <= 10
"""
