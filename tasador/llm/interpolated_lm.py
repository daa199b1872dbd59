"""Bigram language model with deleted interpolation, trained and applied at corpus size.

The probability of a token after a context mixes three estimates: the bigram
maximum-likelihood estimate, the unigram one and a uniform one.  The mixture
weights depend on how often the context was seen, in buckets that double, and
are learned by expectation-maximisation on documents whose counts were deleted
from the estimates.

Neither the model nor its counts ever sit in one place.  Documents are dealt
into blocks by a hash of their row.  Each block sends its distinct n-grams, as
sorted hashes packed into binary cells, to the slices of the hash range; each
slice sums the counts over all blocks and answers every block with the totals
of the n-grams it asked for.  A frequent word is one key per block, so no word
can make a slice hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.tokens import Words, _BASE, counted, mix, word_hashes
from tasador.sources.tables import write_snapshot

#: The token that ends a text and is the context of the next text's first word.
END = np.uint64(0x5EED0F7E27A11ED5)
DELETED_EVERY = 10
GRID = 4  # steps an octave in which the held-out statistics are kept

REQUEST = "slice int, block int, n int, keys binary, counts binary"
ANSWER = "block int, slice int, n int, total binary, kept binary, tokens long, kept_tokens long, types long"


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's rows by block; packed together, texts take half the room in a shuffle."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        order = np.argsort(blocks, kind="stable")
        batch, blocks = batch.take(pa.array(order)), blocks[order]
        starts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else []
        for a, b in zip(starts, [*starts[1:], len(blocks)]):
            cell = pa.BufferOutputStream()
            with pa.ipc.new_stream(cell, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch.slice(a, b - a))
            yield pa.record_batch([pa.array([blocks[a]], pa.int32()), pa.array([cell.getvalue().to_pybytes()])], names=["block", "cell"])


def _rows(cells: pa.Table) -> pa.Table:
    """The rows of one block."""
    return pa.concat_tables([pa.ipc.open_stream(cell.as_buffer()).read_all() for cell in cells.column("cell")])


def _sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all rows, each row closed by END, and the row of each token."""
    rows = len(words.first) - 1
    tokens = np.insert(words.hash, words.first[1:], END)
    return tokens, np.repeat(np.arange(rows), np.diff(words.first) + 1)


def _ngrams(tokens: np.ndarray) -> list[np.ndarray]:
    """Keys of the unigram and of the bigram that end at each token; 56 bits tell bigrams apart."""
    before = np.r_[END, tokens[:-1]] if len(tokens) else tokens
    return [tokens, mix(before * np.uint64(_BASE) + tokens) & ~np.uint64(255)]


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte plane by byte plane, which compresses well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(cell: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(cell, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _cuts(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where each of the equal slices of the hash range starts in sorted keys."""
    edges = [(k << 64) // slices for k in range(1, slices)]
    return np.r_[0, np.searchsorted(keys, np.array(edges, np.uint64)), len(keys)].astype(np.int64)


def _requests(slices: int):
    def requests(cells: pa.Table) -> pa.Table:
        table = _rows(cells)
        tokens, row = _sequence(word_hashes(table.column("text")))
        learn = table.column("learn").to_numpy(zero_copy_only=False).astype(bool)[row]
        block, out = table.column("block")[0].as_py(), []
        for n, keys in enumerate(_ngrams(tokens), 1):
            distinct, times = counted(keys, learn.astype(np.int64))
            at = _cuts(distinct, slices)
            out += [(k, block, n, _packed(np.diff(distinct[a:b], prepend=np.uint64(0))), _packed(times[a:b]))
                    for k, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
        return pa.table([list(c) for c in zip(*out)], schema=pa.schema(
            [("slice", pa.int32()), ("block", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))
    return requests


def _answers(table: pa.Table) -> pa.Table:
    """Sum one slice's counts over the blocks; one row per block, one for the slice."""
    k, n = table.column("slice")[0].as_py(), table.column("n")[0].as_py()
    blocks = table.column("block").to_pylist()
    keys = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
    counts = np.concatenate([_unpacked(x.as_py()) for x in table.column("counts")])
    ends = np.cumsum([len(x) for x in keys])
    deleted = np.repeat(np.array(blocks) % DELETED_EVERY == 0, [len(x) for x in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    total = np.bincount(group, counts).astype(np.int64)
    kept = np.bincount(group, counts * ~deleted).astype(np.int64)
    out = [(-1, k, n, None, None, int(total.sum()), int(kept.sum()), int((total > 0).sum()))]
    for block, a, b in zip(blocks, np.r_[0, ends[:-1]], ends):
        ask = group[a:b]
        out.append((block, k, n, _packed(total[ask]), _packed(kept[ask]) if block % DELETED_EVERY == 0 else None, 0, 0, 0))
    return pa.table([list(c) for c in zip(*out)], schema=pa.schema(
        [("block", pa.int32()), ("slice", pa.int32()), ("n", pa.int32()), ("total", pa.binary()), ("kept", pa.binary()),
         ("tokens", pa.int64()), ("kept_tokens", pa.int64()), ("types", pa.int64())]))


def _looked_up(tokens: np.ndarray, answers: pa.Table, which: str) -> list[np.ndarray]:
    """The corpus count of each token and of the bigram that ends at it."""
    found = answers.select(["n", "slice", which]).sort_by([("n", "ascending"), ("slice", "ascending")]).to_pylist()
    out = []
    for n, keys in enumerate(_ngrams(tokens), 1):
        distinct, _ = counted(keys)
        counts = np.concatenate([_unpacked(x[which]) for x in found if x["n"] == n])
        out.append(counts[np.searchsorted(distinct, keys)])
    return out


def _contexts(tokens: np.ndarray, one: np.ndarray) -> np.ndarray:
    end = one[-1] if len(one) else 0  # every block closes with END
    return np.r_[end, one[:-1]] if len(one) else one


def _statistics(tokens_kept: int, types: int):
    """Held-out tokens by context bucket and by both estimates, on a log grid."""
    def statistics(key, docs: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["bucket", "two", "one", "times"]
        docs = _rows(docs)
        learn = docs.column("learn").to_numpy(zero_copy_only=False).astype(bool)
        tokens, row = _sequence(word_hashes(docs.column("text")))
        one, two = _looked_up(tokens, answers, "kept")
        context = _contexts(tokens, one)
        bucket = np.frexp(context.astype(float))[1]
        grid = lambda r: np.where(r > 0, np.round(GRID * np.log2(np.maximum(r, 1e-300))) + 1000, 0).astype(np.int64)
        cell = (bucket * 4096 + grid(two / np.maximum(context, 1) * (types + 1))) * 4096 + grid(one / max(tokens_kept, 1) * (types + 1))
        cell, times = counted(cell[learn[row]])
        return pa.table([cell >> 24, cell >> 12 & 4095, cell & 4095, times], names=names)
    return statistics


def mixture_weights(rows: list, rounds: int = 50) -> np.ndarray:
    """Weights of (uniform, unigram, bigram) for each context bucket, by EM.

    ``rows`` hold (bucket, bigram cell, unigram cell, times).  A bucket without
    held-out tokens takes the weights of the nearest smaller one.
    """
    weights = np.tile([1 / 3, 1 / 3, 1 / 3], (64, 1))
    weights[0] = [0.5, 0.5, 0]
    if rows:
        data = np.array([tuple(r) for r in rows], float)
        ratio = np.where(data[:, [2, 1]] > 0, 2 ** ((data[:, [2, 1]] - 1000) / GRID), 0)
        ratio = np.c_[np.ones(len(data)), ratio]
        for bucket in range(64):
            mine = data[:, 0] == bucket
            if not mine.any():
                weights[bucket] = weights[max(bucket - 1, 0)]
                continue
            r, times, w = ratio[mine], data[mine, 3], weights[bucket]
            for _ in range(rounds):
                share = r * w
                w = times @ (share / share.sum(1, keepdims=True)) / times.sum()
            w = w + [1e-6, 0, 0]  # an unknown word must stay possible
            weights[bucket] = w / w.sum()
    weights[0] = [*(weights[0, :2] / weights[0, :2].sum()), 0]
    return weights


SCORES = ("id {id}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _scores(tokens_all: int, types: int, weights: np.ndarray):
    def scores(key, docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _rows(docs)
        tokens, row = _sequence(word_hashes(docs.column("text")))
        rows = docs.num_rows
        one, two = _looked_up(tokens, answers, "total")
        context = _contexts(tokens, one)
        w = weights[np.frexp(context.astype(float))[1]]
        p = w[:, 0] / (types + 1) + w[:, 1] * one / max(tokens_all, 1) + w[:, 2] * two / np.maximum(context, 1)
        add = lambda x: np.bincount(row, x, rows)
        return pa.table({
            "id": docs.column("id"), "learned": docs.column("learn"),
            "n_tokens": np.bincount(row, minlength=rows).astype(np.int64), "n_known": add(one > 0).astype(np.int64),
            "train_tokens": np.full(rows, tokens_all), "base_score": add(np.log10((one + 1) / (tokens_all + types + 1))),
            "score": add(np.log10(p))})
    return scores


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = 8 << 20) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``learn`` holds.

    Words are runs without white space, A-Z lower-cased, and every text ends
    with one end token.  A null text is an empty one: its only token is the
    end.  Rows with a null id are scored like others.  With nothing to learn
    from, all probability is uniform.  ``block_bytes`` bounds the text that one
    task holds; raise it with the executors' memory, as the number of messages
    grows with the square of the number of blocks.

    Returns id, learned, n_tokens, n_known, train_tokens, base_score (add-one
    unigram) and score.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = max(math.ceil(size / block_bytes), DELETED_EVERY)
    placed = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).mapInArrow(_dealt, "block int, cell binary")
    answers = write_snapshot(spark, (
        placed.groupBy("block").applyInArrow(_requests(blocks), REQUEST)
        .groupBy("slice", "n").applyInArrow(_answers, ANSWER)), "ngram_counts")
    tokens, kept, types = answers.where("block = -1 and n = 1").agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kept_tokens", "types"))).first()
    deleted = placed.where(F.col("block") % DELETED_EVERY == 0)
    held_out = (deleted.groupBy("block").cogroup(answers.where(f"block >= 0 and block % {DELETED_EVERY} = 0").groupBy("block"))
                .applyInArrow(_statistics(kept, types), "bucket long, two long, one long, times long")
                .groupBy("bucket", "two", "one").agg(F.sum("times")))
    weights = mixture_weights(held_out.collect())  # at most one row per cell of the grid
    return (placed.groupBy("block").cogroup(answers.where("block >= 0").groupBy("block"))
            .applyInArrow(_scores(tokens, types, weights), SCORES.format(id=docs.schema["id"].dataType.simpleString())))
