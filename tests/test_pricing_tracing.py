"""Price histories, expected prices, the dealer effect and the tracing of adverts, against plain Python and their laws."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tasador import schemas
from tasador.operators import  lookup
from tasador.sources import export_csv, read_table


def write_tables(spark, folder, **tables):
    """Tables in which columns that a row leaves out are NULL; tables not named are empty."""
    for name, schema in schemas.TABLES.items():
        rows = [tuple(row.get(f.name) for f in schema) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def spells(prices):
    """Plain runs of equal prices over sorted (batch, price)."""
    out = []
    for batch, price in sorted(prices):
        if out and out[-1][3] == price:
            out[-1][2] = batch
        else:
            out.append([len(out) + 1, batch, batch, price, price - out[-1][3] if out else None])
    return out


def advert(id_, **values):
    return {"id": id_, "batch": 1, "shard": 1, "region": "bahia-sur", "page": 1, "slot": id_, "precio_clp": "$5.000.000", "anio": "2015",
            "kilometraje": "10 km", "titulo": "t", "url": "u", "fecha_scraping": "2026-01-05"} | values


def test_presence_and_rows_of_a_list_of_ids(spark):
    a, b = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, "z")], "id int, v string"), spark.createDataFrame([(2, 5)], "id int, w int")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "id int")
    assert sorted(map(tuple, lookup.presence({"a": a, "b": b}, ids).collect())) == [(1, True, False), (2, True, True), (3, False, False)]
    assert sorted(map(tuple, lookup.presence({"a": a, "b": b}).collect())) == [(1, True, False), (2, True, True)]
    got = lookup.rows_of({"a": a, "b": b}, ids, ["v", "w"]).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "a", "x", None), (2, "a", "y", None), (2, "b", None, "5"), (3, "none", None, None)]


def test_exported_texts_come_back_unchanged(spark):
    texts = ['say "hi", then\nleave', "  padded\t", "back\\slash\\", "a\r\nb\rc", "ñandú 🚗", '"', "#x", "\\\"", "'", "NAN", ",", " ", None, "", "NA", "N/A", "nan"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    back = export_csv(spark, df, "texts_csv")
    got = {r.id: r.text for r in back.collect()}
    assert got == {k: t if t not in ("", "NA", "N/A", "nan") else None for k, t in enumerate(texts)}
    for path in back.inputFiles():
        with open(path.removeprefix("file://"), "rb") as file:
            assert file.read().startswith(b"\xef\xbb\xbf")
    assert {r.id: r.text for r in export_csv(spark, back, "texts_csv").collect()} == got
    assert export_csv(spark, df.limit(0), "texts_csv").count() == 0
