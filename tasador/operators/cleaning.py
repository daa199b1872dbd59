"""Cleaning of the raw advert table: parse, normalise, impute, filter, recode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador import schemas
from tasador.functions.parse import (parse_day_first_date, parse_iso_date, parse_mileage,
                                     parse_price, parse_year, round_half_even, title_case)
from tasador.operators.dedup import first_by_order
from tasador.operators.lookup import join_lookup
from tasador.operators.quantiles import grouped_median

# Result-feed regions in crawl order; other slugs sort after these by name.
REGION_ORDER = ["region-central", "puerto-alto", "bahia-sur", "desierto-norte", "los-canales"]

# Display names of the region slugs.
REGION_NAMES = {
    "region-central": "Región Central",
    "puerto-alto": "Puerto Alto",
    "bahia-sur": "Bahía Sur",
    "desierto-norte": "Desierto Norte",
    "los-canales": "Los Canales",
}

# Gearbox labels recoded before analysis.
GEARBOX_RECODE = {"5+": "Otros"}

# Inclusive bounds of the cleaning filters, in the order they are applied.
PRICE_RANGE = (1_000_000, 250_000_000)
MILEAGE_RANGE = (0, 500_000)
YEAR_RANGE = (1990, 2026)
AS_OF_YEAR = 2026


def region_rank(col="region", order: Sequence[str] = REGION_ORDER) -> Column:
    """Crawl rank of a region slug; unknown slugs rank after the known ones."""
    m = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r), F.lit(i + 1))])
    return F.coalesce(F.try_element_at(m, F.col(col)), F.lit(len(order) + 1))


def feed_order(region_col: str = "region") -> list[Column]:
    """Feed order of listing tiles: batch, shard, region rank, page, slot."""
    return [F.col("batch"), F.col("shard"), region_rank(region_col), F.col(region_col),
            F.col("page"), F.col("slot")]


def recode(col, mapping: dict[str, str]) -> Column:
    """Exact-match recode; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c)


def parse_listing_values(listing: DataFrame) -> DataFrame:
    """Typed price, mileage, year and crawl date of each distinct listing slot."""
    slots = listing.dropDuplicates(schemas.SLOT_KEY)
    return slots.select(
        *schemas.SLOT_KEY, "id",
        parse_price("precio_clp").alias("precio_clp"),
        parse_mileage("kilometraje").alias("kilometraje"),
        parse_year("anio").alias("anio"),
        parse_iso_date("fecha_scraping").alias("fecha_scraping"))


def first_seen_listings(listing: DataFrame) -> DataFrame:
    """One row per advert id: its first tile in feed order, text unchanged."""
    return first_by_order(listing, ["id"], feed_order(), schemas.LISTING_COLUMNS[1:])


def join_listing_detail(listing_layer: DataFrame, detail: DataFrame) -> DataFrame:
    """Left join of the listing layer (one row per id) to distinct detail rows.

    Both sides are hash-partitioned on ``id`` once: the de-duplication of the
    detail rows and the join reuse that partitioning.
    """
    d = detail.select(*schemas.DETAIL_COLUMNS).repartition("id").dropDuplicates()
    cols = schemas.LISTING_COLUMNS + schemas.DETAIL_COLUMNS[1:]
    return listing_layer.join(d, "id", "left").select(*cols)


def typed_advert_fields(full_raw: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Parse, normalise names and fill constants, before any row is dropped."""
    return full_raw.select(
        "id", "titulo",
        parse_price("precio_clp").alias("precio_clp"),
        parse_year("anio").alias("anio"),
        "combustible", "transmision",
        parse_mileage("kilometraje").alias("kilometraje"),
        "vendedor", "region", "destacado", "url",
        parse_iso_date("fecha_scraping").alias("fecha_scraping"),
        parse_day_first_date("fecha_publicacion").alias("fecha_publicacion"),
        title_case("comuna").alias("comuna"),
        title_case("marca").alias("marca"),
        title_case("modelo").alias("modelo"),
        F.coalesce(F.col("empresa"), F.lit("Particular")).alias("empresa"),
        "direccion", "tipo_vendedor",
        F.coalesce(F.col("descripcion"), F.lit("")).alias("descripcion"),
        (F.lit(as_of_year) - parse_year("anio")).alias("edad_auto"))


def impute_group_median(df: DataFrame, value: str, by: Sequence[str],
                        fill_col: str | None = None) -> DataFrame:
    """Fill NULL ``value`` with its group's median, then with the overall median.

    The group median uses rows whose group keys are all non-NULL; the overall
    median is taken over the column after the group step, among those same
    rows.  Observed values never change.  The filled column is a double, so
    callers round once at the end.  With ``fill_col`` the source of each
    value ('observed', 'group', 'global', 'none') is added.
    """
    by = list(by)
    keyed = F.lit(True)
    for k in by:
        keyed = keyed & F.col(k).isNotNull()
    med = grouped_median(df.where(keyed), by, value, name="__gmed")
    x = join_lookup(df, med, by)
    grp = F.when(F.col(value).isNull() & keyed, F.col("__gmed"))
    x = x.withColumn("__after_group", F.coalesce(F.col(value).cast("double"), grp))
    glob = grouped_median(x.where(keyed), [], "__after_group", name="__global")
    x = x.crossJoin(F.broadcast(glob))  # exactly one row
    filled = F.coalesce(F.col("__after_group"), F.col("__global"))
    if fill_col:
        x = x.withColumn(fill_col, F.when(F.col(value).isNotNull(), "observed")
                         .when(grp.isNotNull(), "group")
                         .when(F.col("__global").isNotNull(), "global")
                         .otherwise("none"))
    return x.withColumn(value, filled).drop("__gmed", "__after_group", "__global")


def funnel_rule(price="precio_clp", brand="marca", mileage="kilometraje", year="anio") -> Column:
    """Step number of the first cleaning rule a row fails (5 when it passes all)."""
    def outside(c, lo, hi):
        return F.col(c).isNull() | (F.col(c) < lo) | (F.col(c) > hi)
    return (F.when(F.col(price).isNull() | F.col(brand).isNull(), 1)
            .when(outside(price, *PRICE_RANGE), 2)
            .when(outside(mileage, *MILEAGE_RANGE), 3)
            .when(outside(year, *YEAR_RANGE), 4)
            .otherwise(5))


FUNNEL_RULES = [(1, "missing_price_or_brand"), (2, "price_range"), (3, "mileage_range"),
                (4, "year_range"), (5, "kept")]


def prepared_for_filters(full_raw: DataFrame) -> DataFrame:
    """Everything clean_listings does before it drops rows."""
    t = typed_advert_fields(full_raw)
    return impute_group_median(t, "kilometraje", ["marca", "anio"]).withColumn("kilometraje", round_half_even("kilometraje"))


def filter_funnel(prepared: DataFrame) -> DataFrame:
    """Rows removed by each rule in order, each row charged to its first failure."""
    counts = prepared.groupBy(funnel_rule().alias("step")).agg(F.count(F.lit(1)).alias("n"))
    spark = prepared.sparkSession
    rules = spark.createDataFrame(FUNNEL_RULES, "step int, rule string")
    return (rules.join(F.broadcast(counts), "step", "left")
            .select("step", "rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_removed")))


def lump_rare(df: DataFrame, col: str, min_count: int = 30, label: str = "Otra") -> DataFrame:
    """Relabel values occurring in fewer than ``min_count`` rows; NULL stays NULL."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    x = join_lookup(df, counts, [col])
    return x.withColumn(col, F.when(F.col("__n") < min_count, F.lit(label)).otherwise(F.col(col))) \
            .drop("__n")


def clean_listings(full_raw: DataFrame, min_brand_count: int = 30) -> DataFrame:
    """Typed advert rows from the full raw table.

    In order: drop ``error``; parse price, mileage, year and dates; title-case
    brand, model and municipality; fill company and description; vehicle
    age; fill mileage by (brand, year) median then overall median; drop
    rows failing the funnel rules; recode gearbox and region; lump brands
    with fewer than ``min_brand_count`` rows into 'Otra'.
    """
    return clean_from_prepared(prepared_for_filters(full_raw), min_brand_count)


def clean_from_prepared(p: DataFrame, min_brand_count: int = 30) -> DataFrame:
    """The filtering and recoding half of :func:`clean_listings`."""
    kept = p.where(funnel_rule() == 5)
    kept = kept.withColumn("transmision", recode("transmision", GEARBOX_RECODE)) \
               .withColumn("region", recode("region", REGION_NAMES))
    kept = lump_rare(kept, "marca", min_brand_count, "Otra")
    return kept.select(*schemas.AUTOS_COLUMNS)
