"""Parsing of scraped text into typed values, all as native Spark expressions.

ANSI mode makes a bad cast throw, so every conversion is guarded by a regex
and done with ``try_cast`` / ``try_to_date``: bad input gives NULL, never a
failed task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Java's \s with UNICODE_CHARACTER_CLASS).
_EDGE_WS = r"(?U)^\s+|\s+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unicode_trim(col) -> Column:
    """Strip Unicode white space (NBSP included) from both ends."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def digits_to_long(col) -> Column:
    """Digit-only text to a long; empty, NULL or beyond bigint gives NULL."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))


def parse_price(col) -> Column:
    """Advert price text to whole pesos.

    Trim, cut a discount suffix (``-7%``, `` -7,5% dcto``), keep the ASCII
    digits.  ``'$18.480.000-7%'`` gives 18480000; ``'Consultar'`` gives NULL.
    """
    t = unicode_trim(col)
    t = F.regexp_replace(t, r"(?Us)\s*-[0-9,.]+%.*$", "")
    d = F.regexp_replace(t, "[^0-9]", "")
    return F.when(d != "", d.try_cast("bigint"))


def parse_mileage(col) -> Column:
    """Mileage text to kilometres.

    Apostrophes, dots, commas, white space and the letters k/m are removed;
    the rest must be an optional minus and digits (``'45.000 kms'`` is NULL,
    ``'-5 km'`` is -5).
    """
    t = F.regexp_replace(_c(col), r"(?U)['.,\skKmM]", "")
    return F.when(t.rlike("^-?[0-9]+$"), t.try_cast("bigint"))


def parse_year(col) -> Column:
    """Model-year text to an integer; ``' 2018 '`` and ``'2018.0'`` give 2018.

    The trimmed text must be a plain decimal number whose fraction is zero.
    """
    t = unicode_trim(col)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)(\.0*)?$", 1)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?$"), whole.try_cast("bigint"))


def parse_iso_date(col) -> Column:
    """``yyyy-MM-dd`` text that is a real calendar date, else NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def parse_day_first_date(col) -> Column:
    """Day-first ``d/M/yyyy`` text (one or two digit day and month), else NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                  F.try_to_date(c, "d/M/yyyy"))


def title_case(col) -> Column:
    """Trim, then capitalise the first letter of every run of letters.

    ``'mercedes-benz'`` gives ``'Mercedes-Benz'`` and ``'4x4'`` gives ``'4X4'``.
    ``initcap`` only starts words after a space, so a space is inserted after
    every non-letter, ``initcap`` runs, and each inserted space (always the
    character right after its non-letter) is removed again.  All three steps
    are code-generated expressions.
    """
    return capitalize_letter_runs(unicode_trim(col))


def capitalize_letter_runs(col) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest (no trim)."""
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def round_half_even(col) -> Column:
    """Round to a whole number, halves to even, as a nullable long."""
    return F.bround(_c(col), 0).cast("bigint")
