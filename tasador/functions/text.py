"""Text keys for matching adverts to the vehicle catalog.

``normalize_text`` is lower-case, Unicode compatibility decomposition (NFKD),
non-ASCII removed, every run outside ``[a-z0-9]`` turned into one space,
trimmed.  Spark has no Unicode normalisation, so the per-character folding
table is generated here from :mod:`unicodedata` and applied with
``translate``; characters whose decomposition is several ASCII characters
(ligatures, fractions, units, circled numbers) are looked up one by one.  Everything stays inside the JVM.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

def _ascii_fold(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """(matching, replacement) for translate, and (character, expansion) for the rest."""
    src, dst, longer = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF or ch.lower() != ch:
            continue  # the input is lower-cased first
        if not unicodedata.decomposition(ch):
            continue  # stays as it is, or falls into letters that are not ASCII either
        folded = _ascii_fold(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif folded:
            longer.append((ch, folded))
    return "".join(src), "".join(dst), longer


def fold_to_ascii(col) -> Column:
    """Lower-case and fold to ASCII as NFKD would; other non-ASCII is dropped.

    One ``translate`` does the folds to a single character.  Only strings that
    still hold other characters are looked at one by one for the longer ones.
    """
    src, dst, longer = _fold_tables()
    c = F.translate(F.lower(F.col(col) if isinstance(col, str) else col), src, dst)
    # Two texts cut at line breaks; a literal for each of these thousands of strings would take seconds to plan.
    expansions = F.map_from_arrays(*(F.split(F.lit("\n".join(side)), "\n") for side in zip(*longer)))
    expanded = F.array_join(F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.coalesce(
        F.try_element_at(expansions, F.substring(c, i, F.lit(1))), F.substring(c, i, F.lit(1)))), "")
    return F.regexp_replace(F.when(c.rlike(r"[^\x00-\x7F]"), expanded).otherwise(c), r"[^\x00-\x7F]", "")


def normalize_text(col) -> Column:
    """Matching form of a name: ``'Citröva C-Lumée'`` gives ``'citrova c lumee'``.

    NULL stays NULL.
    """
    c = F.regexp_replace(fold_to_ascii(col), "[^a-z0-9]+", " ")
    return F.trim(c)


def glue_alphanumerics(col) -> Column:
    """Remove the spaces between a letter and a following digit: ``'cx 5'`` -> ``'cx5'``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?<=[a-z]) +(?=[0-9])", "")


def build_key(*parts) -> Column:
    """Join key parts with single spaces, leaving out NULL and empty parts."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    cols = [F.when(c.cast("string") != "", c.cast("string")) for c in cols]
    return F.concat_ws(" ", *cols)


def sort_tokens(col) -> Column:
    """Sort a key's space-separated tokens in code-point order and rejoin them."""
    c = F.col(col) if isinstance(col, str) else col
    toks = F.filter(F.split(c, " "), lambda t: t != "")
    return F.array_join(F.array_sort(toks), " ")


def strip_whole_words(col, phrases) -> Column:
    """Remove phrases where they stand as whole words, until none remains.

    Words are bounded by the text's ends or spaces; the remaining runs of
    spaces collapse to one and the result is trimmed.  At one place the longest
    phrase goes first.  ``phrases`` is a small list of normalised words (for
    example corporate suffixes).
    """
    c = F.col(col) if isinstance(col, str) else col
    if not phrases:
        return c
    found = "|".join(r"\Q" + p + r"\E" for p in sorted(set(phrases), key=lambda s: (-len(s), s)))

    def once(x):
        return F.trim(F.regexp_replace(F.regexp_replace(x, f"(?<=^| )(?:{found})(?= |$)", ""), " +", " "))

    # Each pass that changes something takes a word away, so as many passes as words always do.
    return F.aggregate(F.split(c, " "), once(c), lambda x, _: once(x))
