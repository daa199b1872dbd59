"""Declared schemas of the advert tables.

Raw value columns are strings (prices, years and mileage arrive as text);
``id`` is a long everywhere.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTING_RAW = _struct(
    ("id", L), ("batch", I), ("shard", I), ("region", S), ("page", I), ("slot", I),
    ("titulo", S), ("precio_clp", S), ("anio", S), ("combustible", S), ("transmision", S),
    ("kilometraje", S), ("vendedor", S), ("destacado", B), ("url", S), ("fecha_scraping", S))

# The listing layer: one row per advert id, text unchanged.
LISTING_COLUMNS = ["id", "titulo", "precio_clp", "anio", "combustible", "transmision",
                   "kilometraje", "vendedor", "region", "destacado", "url", "fecha_scraping"]

# Feed order of listing tiles; rows equal in these columns are copies.
SLOT_KEY = ["batch", "shard", "region", "page", "slot"]

DETAIL_RAW = _struct(
    ("id", L), ("fecha_publicacion", S), ("comuna", S), ("marca", S), ("modelo", S),
    ("empresa", S), ("direccion", S), ("tipo_vendedor", S), ("descripcion", S), ("error", S))

DETAIL_COLUMNS = [f.name for f in DETAIL_RAW.fields]

LANDED_PAGES = _struct(
    ("kind", S), ("batch", I), ("shard", I), ("region", S), ("region_rank", I), ("page", I),
    ("id", L), ("url", S), ("status", I), ("body", S), ("fetched_at", T.TimestampNTZType()))

VEHICLE_CATALOG = _struct(
    ("codigo_sii", S), ("marca", S), ("modelo", S), ("anio", I), ("tipo", S),
    ("cilindrada_cc", D), ("potencia_hp", D), ("traccion", S), ("combustible", S),
    ("transmision", S), ("puertas", D))

AUTOS = _struct(
    ("id", L), ("titulo", S), ("precio_clp", L), ("anio", L), ("combustible", S),
    ("transmision", S), ("kilometraje", L), ("vendedor", S), ("region", S), ("destacado", B),
    ("url", S), ("fecha_scraping", T.DateType()), ("fecha_publicacion", T.DateType()),
    ("comuna", S), ("marca", S), ("modelo", S), ("empresa", S), ("direccion", S),
    ("tipo_vendedor", S), ("descripcion", S), ("edad_auto", L))

AUTOS_COLUMNS = [f.name for f in AUTOS.fields]

AUTOS_STAGING = T.StructType(AUTOS.fields + [T.StructField("load_seq", L, True)])

NAME_RULES = _struct(
    ("rule_id", L), ("kind", S), ("brand", S), ("pattern", S), ("replacement", S), ("priority", I))

STOP_WORDS = _struct(("word", S), ("word_set", S))

TABLES = {
    "listing_raw": LISTING_RAW,
    "detail_raw": DETAIL_RAW,
    "landed_pages": LANDED_PAGES,
    "vehicle_catalog": VEHICLE_CATALOG,
    "autos": AUTOS,
    "autos_staging": AUTOS_STAGING,
    "name_rules": NAME_RULES,
    "stop_words": STOP_WORDS,
}
