"""A ledger of quality rules: every rule is evaluated once, policies choose later.

``rule_ledger`` measures each text and stores one failure bit per rule beside
the measurements.  A policy is a named, versioned set of rules, so changing it
or asking what a rule costs reads the ledger's bits and never the texts.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
INSULTS = ("disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: Rules in bit order: bit k of ``failed`` is set when the k-th condition holds.
#: New rules go to the end, so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 2 * n_words",
    "shouting": "n_words >= 5 and 10 * n_upper > 3 * word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 20 * n_words",
    "insults": "n_insults >= 2",
    "toxic_words": "n_toxic_words >= 2",
}

#: Policies never change once used; a new choice of rules takes a new version.
#: Those with ``toxic_words`` also depend on the list that the ledger was made with (see ``list_version``).
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "prose-1": ("few_words", "repeated_words", "symbols", "shouting", "repeated_lines", "long_words"),
    "polite-1": ("few_words", "repeated_words", "symbols", "shouting", "repeated_lines", "long_words", "insults"),
    "polite-2": ("few_words", "repeated_words", "symbols", "shouting", "repeated_lines", "long_words", "insults", "toxic_words"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _count(text: str, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


#: Hash of the eight words from each place on, from hashes ``h`` of the words.
WINDOWS = f"""
    case when size(h) < {WINDOW} then array() else
    transform(sequence(0, size(h) - {WINDOW}), i -> xxhash64({", ".join(f"h[i + {k}]" for k in range(WINDOW))})) end"""

#: Windows ``w`` as (hash, place), sorted, so that equal windows lie side by side.
RANKED = "array_sort(transform(w, (x, i) -> struct(x as h, i as i)))"

#: Places of windows that occur twice or more, in order, from the ranked windows ``r``.
PLACES = """
    array_sort(transform(filter(transform(r, (x, k) -> struct(x.i as i,
        (k > 0 and r[greatest(k - 1, 0)].h = x.h) or (k < size(r) - 1 and r[least(k + 1, size(r) - 1)].h = x.h) as twice)),
        x -> x.twice), x -> x.i))"""

#: Words that the windows at the places ``p`` cover, overlaps once.
COVERED = f"""
    aggregate(p, struct(0L as n, 0 as stop), (a, i) -> struct(a.n + least({WINDOW}, i + {WINDOW} - a.stop) as n, i + {WINDOW} as stop), a -> a.n)"""


#: Runs of letters in lower case.
LETTERS = r"split(lower(text), '[^\\p{L}]+')"


def toxic_words(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                max_rows: int = 20_000, max_words: int = 1_000) -> list[str]:
    """Words that mark toxic texts, in any language that has labelled ones.

    These occur in five or more texts labelled toxic, and in more than nine
    such texts for each one labelled clean; of more than ``max_words`` of them,
    the most frequent are taken.  They are learned from all labelled texts, or
    from ``max_rows`` of them chosen by a hash of the id.  The sample of ids is
    small enough to broadcast, so texts are not shuffled.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("toxic")).where("toxic is not null and id is not null")
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(max_rows))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    words = known.select("toxic", F.explode(F.array_distinct(F.expr(LETTERS))).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("n_toxic"), F.count("*").alias("n"))
    marks = counts.where("n_toxic >= 5 and n_toxic > 9 * (n - n_toxic)").orderBy(F.col("n_toxic").desc(), "word").limit(max_words)
    return sorted(x.word for x in marks.select("word").collect())


def list_version(words: Sequence[str]) -> str:
    """A short checksum of a word list.

    A ledger that was made with the same list has the same version, so its
    ``n_toxic_words`` and that rule's bit mean the same.
    """
    return hashlib.sha256("\n".join(sorted(words)).encode()).hexdigest()[:12]


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic: Sequence[str] = ()) -> DataFrame:
    """Measurements and failure bits of every text.

    Words are runs without white space.  A null text counts as one without
    words.  ``toxic`` are the words that ``n_toxic_words`` counts, as
    ``toxic_words`` returns them; without any, that rule fails nothing.  Returns the id column, the measurements and ``failed``.  Columns
    of ``docs`` other than the two named are ignored.
    """
    text = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    listed = ", ".join(f"'{word}'" for word in toxic)
    split = text.select(
        id_col,
        F.expr(r"transform(array_remove(split(text, '[\\x09-\\x0D ]+'), ''), x -> xxhash64(x))").alias("h"),
        F.expr(r"filter(split(text, '\\n'), x -> x rlike '[^\\x09-\\x0D ]')").alias("lines"),
        F.length(F.regexp_replace("text", r"[\x09-\x0D ]+", "")).cast("long").alias("word_chars"),
        _count("text", r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        _count("text", r"\p{Lu}+").cast("long").alias("n_upper"),
        F.regexp_count("text", F.lit(rf"(?i)\b(?:{'|'.join(INSULTS)})\b")).cast("long").alias("n_insults"),
        F.expr(f"size(filter({LETTERS}, x -> x in ({listed})))" if listed else "0").cast("long").alias("n_toxic_words"))
    kept = [id_col, "word_chars", "n_symbols", "n_upper", "n_insults", "n_toxic_words"]
    windows = split.select(
        *kept, F.size("h").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.expr(WINDOWS).alias("w"))
    kept += ["n_words", "n_lines", "n_dup_lines"]
    # Most texts repeat nothing; only the others are sorted.
    ranked = windows.select(*kept, F.expr(f"case when size(w) > size(array_distinct(w)) then {RANKED} end").alias("r"))
    places = ranked.select(*kept, F.expr(f"case when r is not null then {PLACES} end").alias("p"))
    measured = places.select(*kept, F.expr(f"case when p is null then 0L else {COVERED} end").alias("n_repeat_words"))
    bits = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed", bits.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: texts it fails, and texts that only it fails.

    The ledger is first counted by bit pattern, so a few rows at most leave
    each task.  Returns rule, n_failed and n_only; rules that fail nothing have
    zeros, also over an empty ledger.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    counts = patterns.agg(*(F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias(f"{kind}_{rule}")
                            for rule in POLICIES[policy] for bit in [1 << list(RULES).index(rule)]
                            for kind, condition in (("all", F.col("bits").bitwiseAND(F.lit(bit)) != 0), ("only", F.col("bits") == bit))))
    rows = [F.struct(F.lit(rule).alias("rule"), F.col(f"all_{rule}").alias("n_failed"), F.col(f"only_{rule}").alias("n_only"))
            for rule in POLICIES[policy]]
    return counts.select(F.inline(F.array(*rows)))
