"""Quality classifier: histogram gradient-boosted trees over document statistics.

The trees are complete and flattened into arrays, so a whole batch of documents
walks down each of them with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.tokens import buffers, shingles, slices, word_hashes

DEPTH, BINS = 4, 64
#: Characters counted per text, by what they say about it.
CHARACTERS = {"symbols": b"#*$%&|<>{}[]\\^~=+@_", "shouts": b"!?", "marks": b".,;:", "capitals": bytes(range(65, 91)),
              "digits": b"0123456789", "lines": b"\n"}
FEATURES = ("words", "word_length", *CHARACTERS, "distinct", "stutter", "repeats")
_MEMBER = {name: np.isin(np.arange(256), list(chars)) for name, chars in CHARACTERS.items()}


def _distinct(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Number of distinct hashes in each row."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(42)) | (hashes >> np.uint64(22)))
    new = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
    return np.bincount((keys[new] >> np.uint64(42)).astype(np.int64), minlength=rows)


def features(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros."""
    rows = len(texts)
    data, offsets = buffers(texts)
    words = word_hashes(texts)
    n = np.diff(words.first)
    size, row = np.maximum(n, 1), np.repeat(np.arange(rows), n)
    used = data[offsets[0]:offsets[-1]]
    counts = []
    for member in _MEMBER.values():
        at = np.flatnonzero(member[used]) + offsets[0]
        counts.append(np.diff(np.searchsorted(at, offsets)) / size)
    same = (words.hash[1:] == words.hash[:-1]) & (row[1:] == row[:-1])
    runs, first = shingles(words, 3)
    n_runs = np.bincount(row[first], minlength=rows)
    return np.column_stack([
        np.log1p(n), np.bincount(row, words.end - words.start, rows) / size, *counts,
        _distinct(row, words.hash, rows) / size, np.bincount(row[1:][same], minlength=rows) / size,
        1 - _distinct(row[first], runs, rows) / np.maximum(n_runs, 1)]).astype(np.float32)


class Trees(NamedTuple):
    """Inner nodes by level, leaves by path; a row goes right above the threshold."""

    start: float
    feature: np.ndarray    # trees x (2**DEPTH - 1)
    threshold: np.ndarray  # likewise
    leaf: np.ndarray       # trees x 2**DEPTH

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.2, ridge: float = 1.0) -> Trees:
    """Boost logistic trees on binned features.

    Without rows every score is one half; with one label only, all scores lean
    to it.
    """
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    inner = 2 ** DEPTH - 1
    feature, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1))
    if not len(y) or y.min() == y.max():
        return Trees(start, feature[:0], threshold[:0], leaf[:0])
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1]).astype(np.float32)) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    total, width = np.full(len(y), start), x.shape[1]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            shape = (count, width, BINS)
            g, h = (np.bincount(cell.ravel(), np.repeat(v, width), count * width * BINS).reshape(shape).cumsum(2) for v in (gradient, weight))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (whole_g - g) ** 2 / (whole_h - h + ridge) - whole_g ** 2 / (whole_h + ridge)
            gain[(h < 0.1) | (whole_h - h < 0.1)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k, b in enumerate(best):
                if gain.reshape(count, -1)[k, b] > 1e-6 and b % BINS < len(edges[b // BINS]):
                    feature[t, first + k], threshold[t, first + k] = b // BINS, edges[b // BINS][b % BINS]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t][node]] > threshold[t][node])
        path = node - inner
        leaf[t] = rate * np.bincount(path, gradient, inner + 1) / (np.bincount(path, weight, inner + 1) + ridge)
        total += leaf[t][path]
    return Trees(start, feature, threshold, leaf)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            x = features(part.column("text"))
            yield pa.record_batch([part.column("label"), pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))],
                                  names=["label", "x"])


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          max_rows: int = 20_000) -> Trees:
    """Fit on the labelled documents, or on ``max_rows`` of them chosen by a hash of the id.

    Only 0 and 1 count as labels.  The sample of ids is small enough to
    broadcast, so texts are not shuffled.
    """
    sample = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("key"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(sample), "key")
            .select("label", "text").mapInArrow(_measured, "label double, x array<float>").collect())
    return fit(np.array([r.x for r in rows], np.float32).reshape(-1, len(FEATURES)), np.array([r.label for r in rows]))


def score(docs: DataFrame, trees: Trees, text_col: str = "text", to: str = "quality_score") -> DataFrame:
    """All rows and columns of ``docs`` with the probability of label 1 in column ``to``.

    A column that already has this name is replaced.
    """
    docs = docs.drop(to)
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.append_column(to, pa.array(trees.score(features(part.column(text_col)))))

    return docs.mapInArrow(scored, docs.withColumn(to, F.lit(0.0)).schema)
