"""Treatment and description flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasador.functions.parse import unicode_trim


def seller_kind(col) -> Column:
    """Seller type trimmed of white space and lower-cased."""
    return F.lower(unicode_trim(F.col(col) if isinstance(col, str) else col))


def dealer_flag(col, rule: str = "a") -> Column:
    """0/1 dealer treatment from the seller type.

    * ``a``: 0 for ``particular``, else 1 (NULL counts as dealer)
    * ``b``: 0 for ``particular`` or NULL, else 1
    * ``c``: 1 only for ``profesional``, else 0

    ``sin_info`` and ``expirado`` are dealers under a and b, not under c.
    """
    t = seller_kind(col)
    if rule == "a":
        e = F.when(t.isNull(), 1).when(t == "particular", 0).otherwise(1)
    elif rule == "b":
        e = F.when(t.isNull(), 0).when(t == "particular", 0).otherwise(1)
    elif rule == "c":
        e = F.when(t == "profesional", 1).otherwise(0)
    else:
        raise ValueError(f"unknown dealer rule {rule!r}")
    return e.cast("int")


# Substrings that signal each description feature (no negation handling).
KEYWORD_PATTERNS = {
    "tiene_garantia": ["garant", "certificad"],
    "unico_dueno": ["unico dueño", "unico dueno", "primer dueño", "primer dueno"],
    "al_dia": ["al día", "al dia"],
    "flag_impecable": ["impecable", "como nuevo", "sin rayones", "sin choque"],
}


def keyword_flags(col, patterns: dict[str, list[str]] | None = None) -> list[Column]:
    """One 0/1 column per flag: the lower-cased text contains any of its substrings."""
    d = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    out = []
    for name, subs in (patterns or KEYWORD_PATTERNS).items():
        hit = F.lit(False)
        for s in subs:
            hit = hit | F.contains(d, F.lit(s))
        out.append(hit.cast("int").alias(name))
    return out
