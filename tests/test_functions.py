"""Golden cases for the column expressions (small rows built here, odd ones included)."""

from pyspark.sql import functions as F

from tasador.functions import text
from tasador.functions.flags import dealer_flag, keyword_flags
from tasador.functions.parse import (parse_day_first_date, parse_iso_date, parse_mileage,
                                     parse_price, parse_year, round_half_even, title_case)
from tasador.functions.text import glue_alphanumerics, normalize_text, sort_tokens, strip_whole_words


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_price(spark):
    vals = ["$3.250.000", " $7.100.000 ", "$11,400,000", "$5.000.000-12%", "$8.990.000 -2,5% dcto", "$0",
            "Consultar", "", None, "$123456789012345678901234"]
    assert one_col(spark, vals, parse_price) == [3250000, 7100000, 11400000, 5000000, 8990000, 0, None, None, None, None]


def test_names_fold_all_of_unicode(spark):
    vals = ["a\u2026b", "1300\u33c4", "\u2469", "\U0001d41alto", "Citr\u00f6va C-Lum\u00e9e", None, ""]
    assert one_col(spark, vals, normalize_text) == ["a b", "1300cc", "10", "alto", "citrova c lumee", None, ""]


def test_parse_mileage(spark):
    vals = ["45.000 km", "120'000 KM", "45.000 kms", "-5 km", "s/i", None, "0 Km", "12 000"]
    assert one_col(spark, vals, parse_mileage) == [45000, 120000, None, -5, None, None, 0, 12000]


def test_parse_year(spark):
    vals = ["2018.0", " 2018 ", "2018", "", None, "2018.5", "abc", "2027"]
    assert one_col(spark, vals, parse_year) == [2018, 2018, 2018, None, None, None, None, 2027]


def test_parse_dates(spark):
    import datetime as dt
    assert one_col(spark, ["5/3/2026", "05/03/2026", "31/02/2026", "ayer", "hace 3 días", None],
                   parse_day_first_date) == [dt.date(2026, 3, 5), dt.date(2026, 3, 5), None, None, None, None]
    assert one_col(spark, ["2026-01-05", "2026-02-31", "05/01/2026", None],
                   parse_iso_date) == [dt.date(2026, 1, 5), None, None, None]


def test_title_case_matches_python_title(spark):
    vals = ["mercedes-benz", "4x4", "o'higgins", "  villa ñandú ", "ASTRA-VELDE", "", "d 220 1.6 mt"]
    assert one_col(spark, vals, title_case) == [v.strip().title() for v in vals]


def test_round_half_even(spark):
    assert one_col(spark, [2.5, 3.5, 17.5, None], round_half_even, "double") == [2, 4, 18, None]


def test_normalize_text(spark):
    vals = ["Citroën C-Elysée", None, "KIA  MOTORS", "Villa Ñandú", "ﬁat", "  "]
    assert one_col(spark, vals, normalize_text) == [
        "citroen c elysee", None, "kia motors", "villa nandu", "fiat", ""]


def test_strip_corporate_words(spark):
    words = ["motors", "motor", "de chile", "chile", "s a", "ltda", "co"]
    vals = ["kia motors", "acme de chile s a", "marlo ltda", "co co kessel", "chilean motors"]
    got = one_col(spark, vals, lambda c: strip_whole_words(c, words))
    assert got == ["kia", "acme", "marlo", "kessel", "chilean"]


def test_glue_and_sort(spark):
    assert one_col(spark, ["vr 300", "mirra 2x1 1 6 at", "b4 c", "ol  7"], glue_alphanumerics) == [
        "vr300", "mirra2x1 1 6 at", "b4 c", "ol7"]
    assert one_col(spark, ["kia rio 2015", "rio kia 2015", ""], sort_tokens) == [
        "2015 kia rio", "2015 kia rio", ""]


def test_dealer_flags(spark):
    df = spark.createDataFrame([(v,) for v in ["particular", " Profesional", "PARTICULAR ", "sin_info",
                                               "expirado", None]], "t string")
    rows = df.select(dealer_flag("t", "a"), dealer_flag("t", "b"), dealer_flag("t", "c")).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0), (1, 1, 1), (0, 0, 0), (1, 1, 0), (1, 1, 0), (1, 0, 0)]


def test_keyword_flags_ignore_negation_and_accents(spark):
    df = spark.createDataFrame([("sin garantía",), ("UNICO DUEÑO",), ("único dueño",), (None,),
                                ("Papeles al día, como nuevo",)], "d string")
    rows = [tuple(r) for r in df.select(*keyword_flags("d")).collect()]
    assert rows == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 1, 1)]


def test_folding_needs_few_literals(spark, monkeypatch):
    made, lit = [], text.F.lit
    monkeypatch.setattr(text.F, "lit", lambda value: made.append(value) or lit(value))
    folded = text.fold_to_ascii("name")
    assert len(made) < 20
    row = spark.createDataFrame([("Ĳssel ½ Æon",)], "name string").select(folded).first()
    assert row[0] == "ijssel 12 on"
