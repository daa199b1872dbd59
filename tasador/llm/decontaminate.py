"""Find benchmark passages in documents by greedy string tiling.

A document and a benchmark item that share a run of five words are tiled: the
longest run of words that both have and that no tile covers yet is marked as a
tile, again and again, with Karp-Rabin hashes finding the runs.  The share of
the item that tiles cover does not depend on their order, so an item whose
sentences were moved around is found as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.tokens import PLAIN, Words, _Powers, mix, shingles, slices, word_hashes

LEAST = 5  # words of the shortest tile
_TABLE = 1 << 22


def _windows(words: np.ndarray, taken: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of windows without marked words, and their Karp-Rabin hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _Powers.get(len(words) + 1)
    total = np.r_[np.uint64(0), np.cumsum(words * up[:len(words)])]
    marks = np.r_[0, np.cumsum(taken)]
    at = np.flatnonzero(marks[size:] == marks[:n])
    return at, (total[at + size] - total[at]) * down[at]


def _matches(item: np.ndarray, doc: np.ndarray, in_item: np.ndarray, in_doc: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Longest common unmarked runs of ``size`` words or more: (words, place in item, place in doc)."""
    at, key = _windows(item, in_item, size)
    where, found = _windows(doc, in_doc, size)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    low, high = np.searchsorted(key, found, "left"), np.searchsorted(key, found, "right")
    hits, out, reached = np.flatnonzero(high > low), [], {}
    for k in hits.tolist():
        d = int(where[k])
        for i in at[low[k]:high[k]].tolist():
            if reached.get(d - i, -1) > d:  # inside the run that this diagonal just gave
                continue
            n = 0
            while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and not in_item[i + n] and not in_doc[d + n]:
                n += 1
            reached[d - i] = d + n
            if n >= size:
                out.append((n, i, d))
    return out


def tile(item: np.ndarray, doc: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """Tiles (words, place in item, place in doc), longest first; none overlap.

    Runs of one length range are found together and wait in a heap.  One that a
    longer tile cut short goes back with what is left of it, so the longest free
    run is always next; ties go to the first place in the item, then in the doc.
    """
    in_item, in_doc = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    size, tiles = max(least, min(len(item), len(doc)) // 2), []
    while True:
        heap = [(-n, i, d) for n, i, d in _matches(item, doc, in_item, in_doc, size)]
        heapq.heapify(heap)
        while heap:
            n, i, d = heapq.heappop(heap)
            free = ~(in_item[i:i - n] | in_doc[d:d - n])
            if free.all():
                in_item[i:i - n] = in_doc[d:d - n] = True
                tiles.append((-n, i, d))
                continue
            ends = np.flatnonzero(np.diff(np.r_[False, free, False]))
            for start, stop in zip(ends[::2].tolist(), ends[1::2].tolist()):
                if stop - start >= size:  # shorter ones are found again below
                    heapq.heappush(heap, (start - stop, i + start, d + start))
        if size <= least:
            return tiles
        size = max(least, size // 2)


def _keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and of shorter texts as a whole, with the row of each."""
    keys, at = shingles(words, LEAST)
    keys, rows, sizes = [keys], [np.searchsorted(words.first, at, "right") - 1], np.diff(words.first)
    for n in range(1, LEAST):
        row = np.flatnonzero(sizes == n)
        whole = words.hash[words.first[row][:, None] + np.arange(n)] if len(row) else np.zeros((0, n), np.uint64)
        key = np.full(len(row), n, np.uint64)
        for k in range(n):
            key = mix(key + whole[:, k])
        keys.append(key)
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


class Items:
    """Benchmark items as word hashes, with an index of their runs of words."""

    def __init__(self, ids: list, texts: pa.Array):
        words = word_hashes(texts, PLAIN)
        self.ids, self.words = ids, [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        keys, item = _keys(words)
        order = np.argsort(keys, kind="stable")
        self.keys, self.item = keys[order], item[order]
        self.table = np.zeros(_TABLE, bool)
        self.table[(self.keys % np.uint64(_TABLE)).astype(np.int64)] = True

    def candidates(self, keys: np.ndarray, row: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs that share a run of words."""
        near = np.flatnonzero(self.table[(keys % np.uint64(_TABLE)).astype(np.int64)])
        low, high = np.searchsorted(self.keys, keys[near], "left"), np.searchsorted(self.keys, keys[near], "right")
        hit = high > low
        return {(r, int(i)) for r, a, b in set(zip(row[near][hit].tolist(), low[hit].tolist(), high[hit].tolist())) for i in self.item[a:b]}


FOUND = "coverage double, words long, tiles array<struct<words:int,item_word:int,doc_word:int>>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text: str = "text", coverage: float = 0.8, block_bytes: int = 16 << 20) -> DataFrame:
    """Documents that hold benchmark items, one row for each pair.

    ``coverage`` is the share of the item's words that tiles must cover.  Words
    are compared without case and ASCII punctuation.  An item of fewer than five
    words is found only in a document that consists of it; empty and null ones
    are never found.  A repeated document or item gives a row for each copy.  The
    benchmark is taken in blocks of about ``block_bytes`` of text, each sent to
    all tasks, so it may be of any size; documents are never shuffled.

    Returns id, item_id, coverage, words (of the item) and the tiles.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    schema = f"id {docs.schema['id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, {FOUND}"
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(Items([r.item_id for r in rows], pa.array([r.text for r in rows], pa.string())))
        found = docs.mapInArrow(_search(index, coverage, items.schema["item_id"].dataType), schema)
        out = found if out is None else out.unionAll(found)
    return out


def _search(index, coverage: float, item_type):
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(item_type)
    tiles_type = pa.list_(pa.struct([("words", pa.int32()), ("item_word", pa.int32()), ("doc_word", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            for part in slices(batch):
                words = word_hashes(part.column("text"), PLAIN)
                out = []
                for row, item in sorted(items.candidates(*_keys(words))):
                    own = items.words[item]
                    tiles = tile(own, words.hash[words.first[row]:words.first[row + 1]], min(LEAST, len(own)))
                    share = sum(t[0] for t in tiles) / len(own)
                    if share >= coverage:
                        out.append((row, items.ids[item], share, len(own), [dict(zip(("words", "item_word", "doc_word"), t)) for t in tiles]))
                if out:
                    rows, ids, shares, sizes, tiles = map(list, zip(*out))
                    yield pa.record_batch([part.column("id").take(pa.array(rows)), pa.array(ids, kind), pa.array(shares), pa.array(sizes),
                                           pa.array(tiles, tiles_type)], names=["id", "item_id", "coverage", "words", "tiles"])
    return search
