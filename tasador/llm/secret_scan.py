"""Find secrets: patterns for known shapes, and character Markov models for the rest.

Two first-order Markov models over the characters of keys and identifiers are
compared by log-likelihood ratio.  One is learned from random strings, which
are the values that the patterns find, the other from the ordinary text around
them.  A long run of key characters that the first model explains much better
is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.tokens import buffers, slices

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")
_RUN = re.compile("[A-Za-z0-9+/_=-]{16,}")

#: Texts that can hold a match; linear-time patterns that run on whole columns.
_MAYBE = {
    "assign": "(?i)(?:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]",
    "access": "AKIA[A-Z0-9]{16}",
    "hex": "[0-9a-f]{24}",
    "random": "[A-Za-z0-9+/_=-]{16}",
}

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1  # 0 stands for any other character
_CLASS = np.zeros(256, np.int64)
_CLASS[[ord(c) for c in ALPHABET]] = np.arange(1, SIZE)

SPANS = "array<struct<kind:string,start:int,stop:int>>"


def pattern_spans(text: str, kinds: tuple[str, ...] = KINDS[:3]) -> list[tuple[int, int, int, int]]:
    """(start, place in KINDS, end, start of the value) of each pattern match.

    Matches of one kind never overlap.  One that is too short is dropped, yet
    the text that it took is not searched again.
    """
    out = []
    if "assign" in kinds:
        out += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "access" in kinds:
        out += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if "hex" in kinds:
        out += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(out)


def _candidates(texts: pa.Array, kinds: tuple[str, ...]) -> dict[int, tuple[str, ...]]:
    """The kinds that each row may hold, for rows that may hold any."""
    found: dict[int, tuple[str, ...]] = {}
    for kind in kinds:
        mask = pc.fill_null(pc.match_substring_regex(texts, _MAYBE[kind]), False)
        for row in np.flatnonzero(mask.to_numpy(zero_copy_only=False)).tolist():
            found[row] = (*found.get(row, ()), kind)
    return found


def _transitions(raw: np.ndarray) -> np.ndarray:
    """How often each character class follows each other one."""
    kinds = _CLASS[raw]
    return np.bincount(kinds[:-1] * SIZE + kinds[1:], minlength=SIZE * SIZE) if len(raw) > 1 else np.zeros(SIZE * SIZE, np.int64)


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Samples of both kinds: the patterns' values, and all text outside long runs, whose kind is open."""
    random, ordinary = np.zeros(SIZE * SIZE, np.int64), np.zeros(SIZE * SIZE, np.int64)
    for batch in batches:
        for part in slices(batch, size=1 << 20):
            texts = part.column("text")
            data, offsets = buffers(texts)
            for a in range(int(offsets[0]), int(offsets[-1]), 1 << 20):
                ordinary += _transitions(data[a:min(a + (1 << 20) + 1, int(offsets[-1]))])
            for row, kinds in _candidates(texts, KINDS).items():
                text = texts[row].as_py()
                for run in _RUN.findall(text) if "random" in kinds else ():
                    ordinary -= _transitions(np.frombuffer(run.encode(), np.uint8))
                for _, _, end, value in pattern_spans(text, kinds):
                    random += _transitions(np.frombuffer(text[value:end].encode(), np.uint8))
    for label, counts in ((True, random), (False, ordinary)):
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([label] * len(at), pa.bool_()), pa.array(at), pa.array(counts[at])], names=["random", "pair", "n"])


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each transition, random strings over ordinary text.

    Transitions from rare characters lean on how frequent the next one is
    overall.  Without samples both models are uniform and nothing stands out.
    Half of the random model is uniform at any rate, as the samples show only
    some of the alphabets that keys use.
    """
    def chance(counts: np.ndarray) -> np.ndarray:
        pairs = counts.reshape(SIZE, SIZE)[:, 1:]
        overall = (pairs.sum(0) + 1) / (pairs.sum() + SIZE - 1)
        return (pairs + 10 * overall) / (pairs.sum(1, keepdims=True) + 10)

    return np.log((chance(random) + 1 / (SIZE - 1)) / 2) - np.log(chance(ordinary))


def train(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Learn both models from all texts; what comes back is bounded by the alphabet."""
    counts = (docs.select(F.col(text_col).alias("text")).mapInArrow(_count_transitions, "random boolean, pair long, n long")
              .groupBy("random", "pair").agg(F.sum("n")).collect())
    table = np.zeros((2, SIZE * SIZE))
    for random, pair, n in counts:
        table[int(random), pair] = n
    return log_ratios(table[1], table[0])


def _random_spans(text: str, ratios: np.ndarray, threshold: float, taken: list) -> list[tuple[int, int, int, int]]:
    out = []
    for m in _RUN.finditer(text):
        a, b = m.span()
        run = m.group()
        if run.isdigit() or len(set(run)) < 8 or any(s < b and e > a for s, _, e, _ in taken):
            continue
        kinds = _CLASS[np.frombuffer(run.encode(), np.uint8)]
        if ratios[kinds[:-1], kinds[1:] - 1].sum() >= threshold:
            out.append((a, 3, b, a))
    return out


def find_spans(text: str, kinds: tuple[str, ...], ratios: np.ndarray, threshold: float) -> list[dict]:
    """All spans of one text by start, then kind; offsets are code points, ends exclusive."""
    found = pattern_spans(text, kinds)
    if "random" in kinds:
        found = sorted(found + _random_spans(text, ratios, threshold, found))
    return [{"kind": KINDS[k], "start": a, "stop": b} for a, k, b, _ in found]


def scan(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text", threshold: float = 20.0) -> DataFrame:
    """The spans of secrets in every text, as (id, spans); a null text has none.

    ``threshold`` is the log-likelihood ratio from which a run of 16 or more
    key characters counts as random.  Runs of digits alone, or of fewer than
    eight different characters, never do.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            for part in slices(batch):
                texts, out = part.column("text"), [[]] * part.num_rows
                for row, kinds in _candidates(texts, KINDS).items():
                    out[row] = find_spans(texts[row].as_py(), kinds, ratios, threshold)
                yield pa.record_batch([part.column("id"), pa.array(out, kind)], names=["id", "spans"])

    return docs.mapInArrow(spans, f"id {docs.schema['id'].dataType.simpleString()}, spans {SPANS}")


def written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')")


def redact(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", mask: str = "<secret>", threshold: float = 20.0) -> DataFrame:
    """The same rows with every secret replaced by ``mask``; other columns stay."""
    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                texts = part.column(text_col)
                rows = _candidates(texts, KINDS)
                if rows:
                    out = texts.to_pylist()
                    for row, kinds in rows.items():
                        text, at, pieces = out[row], 0, []
                        for span in find_spans(text, kinds, ratios, threshold):
                            if span["stop"] > at:  # spans of different kinds may overlap
                                pieces += [text[at:span["start"]], mask] if span["start"] >= at else []
                                at = span["stop"]
                        out[row] = "".join(pieces) + text[at:]
                    part = part.set_column(part.schema.get_field_index(text_col), part.schema.field(text_col), pa.array(out, texts.type))
                yield part

    return docs.mapInArrow(masked, docs.schema)
