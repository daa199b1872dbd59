"""Importance resampling towards a target distribution of word n-grams.

Texts and target texts are compared by how often their runs of one to three words
fall into each of a fixed number of hash buckets.  A text's weight is its
log-likelihood ratio between the two, and noise from a Gumbel distribution turns
the highest sums into a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.places import placed
from tasador.llm.tokens import slices
from tasador.llm.word_automaton import WordScanner, run_checksums
from tasador.sources.tables import write_snapshot

BUCKETS, LONGEST = 10_000, 3


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of the batches: the text of each word, and bucket and text of each run."""
    scanner = WordScanner()
    for batch in batches:
        for part in slices(batch, size=1 << 20):
            crc, size, text = scanner.scan([t or "" for t in part.column("text").to_pylist()])
            runs, owners = run_checksums(crc, size, text, LONGEST)
            yield part, text, (runs % np.uint32(BUCKETS)).astype(np.int64), owners


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket.

    Tasks send one number per bucket, so what reaches the driver has a fixed size.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for _, _, buckets, _ in _runs(batches):
            total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select(F.col(text_col).alias("text")).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log-likelihood ratio that a run in each bucket adds, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * float(s) / ((a + 1) * float(t)))) for a, b in zip(corpus.tolist(), target.tolist())])


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words, runs and weight of every text (id, n_words, n_features, weight); null and empty texts have zeros."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, buckets, owners in _runs(batches):
            rows = part.num_rows
            yield pa.record_batch([part.column("id"), *(pa.array(x.astype(np.int64)) for x in (
                np.bincount(words, minlength=rows), np.bincount(owners, minlength=rows), np.bincount(owners, gain[buckets], rows)))],
                names=["id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    zero = F.lit(0).cast("long")
    return texts.mapInArrow(weighed, texts.select("id", zero.alias("n_words"), zero.alias("n_features"), zero.alias("weight")).schema)


def noise(id_: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by seed and id; a null id counts as an empty one."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh all documents and draw ``percent`` of those with at least ``min_words`` words.

    The draw follows the score, weight plus noise, and ties go to the smaller
    id.  Every row gives one row, also repeated ones, which count and are drawn
    as often as they occur.  An empty target or an empty table is fine.  Columns
    other than the two named are ignored.

    Returns the id column, n_features, weight, score and rank (from 1; null if not drawn).
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    scored = weigh(docs, gain, id_col, text_col).withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    scored = write_snapshot(docs.sparkSession, scored, "importance_scores")
    eligible, result = F.col("n_words") >= min_words, [F.col("id").alias(id_col), "n_features", "weight", "score"]
    ranks = placed(scored.where(eligible).withColumn("all", F.lit(0)), ["all"], [F.col("score").desc(), F.col("id")])
    drawn = F.when(F.col("place") < F.floor(percent * F.col("n") / 100), F.col("place") + 1)
    return ranks.select(*result, drawn.cast("long").alias("rank")).unionAll(scored.where(~eligible).select(*result, F.lit(None).cast("long").alias("rank")))
