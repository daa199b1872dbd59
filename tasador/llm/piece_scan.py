"""SentencePiece encoding and decoding of texts of any length.

The token sequence of a byte-pair vocabulary is the one path through the
lattice of vocabulary pieces on which every two neighbours would stay apart if
they were merged alone.  Path scores are thus sums of 0 and minus infinity, and
the best path can be found as a max-plus scan.

A giant text is cut into chunks at fixed places, inside words or not.  For each
chunk a transfer matrix says which pieces across its left edge can be followed
up to which pieces across its right edge.  The matrices of a text are combined
associatively from both ends, which leaves one piece across every edge, and
each chunk is then traced between its two pieces by itself.  Word starts are
always piece starts, so the lattice is only laid out around chunk edges and in
words that fill a chunk.  Texts of one chunk have no edges to settle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.tokens import slices
from tasador.sources.tables import write_snapshot

_SPACES = re.compile(" +[^ ]*")
_MEMO = 300_000  # words that a worker remembers
Matrix = list[int]  # for each piece across the right edge, the bits of those across the left one


class Vocabulary:
    """Pieces of a SentencePiece byte-pair model.  Text keeps its spaces; the marks for them stay in here."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in ids if self.model.is_byte(i)}
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.ids = {self.model.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.longest = max(map(len, self.ids))
        written = [b""] * len(ids)
        for piece, i in self.ids.items():
            written[i] = piece.encode()
        for value, i in self.bytes.items():
            written[i] = bytes([value])
        self.written = pa.array(written, pa.large_binary())
        self.memo: dict[str, bytes] = {}
        self.apart = lru_cache(1 << 18)(self._apart)

    def merged(self, text: str) -> list[str]:
        """Merge a few characters: always the best-scored pair, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(-self.model.get_score(i), k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _apart(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when they are neighbours."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def piece_ids(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.bytes[b] for b in piece.encode()]

    def pieces_from(self, text: str, at: int) -> Iterator[int]:
        """Ends of the pieces that start at a place; a character without a piece is one by itself."""
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            if end == at + 1 or text[at:end] in self.ids:
                yield end

    def across(self, text: str, edge: int) -> list[tuple[int, int]]:
        """Pieces that start before an edge and reach or cross it."""
        return [(a, b) for a in range(max(0, edge - self.longest), edge) for b in self.pieces_from(text, a)
                if b >= edge and self.apart("", text[a:b])]

    def spread(self, text: str, ends: dict[int, dict[int, int]], start: int, stop: int) -> None:
        """Follow pieces that start in [start, stop).  ``ends`` maps end, then start, of a piece to its bits."""
        for at in range(start, stop):
            before = ends.get(at)
            if not before:
                continue
            for end in self.pieces_from(text, at):
                piece, bits = text[at:end], 0
                for a, b in before.items():
                    if self.apart(text[a:at] if a >= 0 else "", piece):
                        bits |= b
                if bits:
                    ends.setdefault(end, {})[at] = bits

    def fragment(self, text: str) -> list[int]:
        """Ids of a text that starts and ends at piece ends, which need not be word ends."""
        ends: dict[int, dict[int, int]] = {0: {-1: 1}}
        self.spread(text, ends, 0, len(text))
        at, after, out = len(text), None, []
        while at > 0:
            start = next(a for a in sorted(ends[at]) if after is None or self.apart(text[a:at], after))
            after, at = text[start:at], start
            out.append(after)
        return [i for piece in reversed(out) for i in self.piece_ids(piece)]

    def words(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as 32-bit numbers, word by word; repeated words are looked up."""
        split = [t.split(" ") if t else [] for t in texts]
        split = [[w[1:] for w in _SPACES.findall(" " + t)] if "" in s else s for t, s in zip(texts, split)]
        if len(self.memo) > _MEMO:
            self.memo.clear()
        new = list({w for s in split for w in s if w not in self.memo})
        for word, ids in zip(new, self.model.encode([w.replace("▁", "") if "▁" in w else w for w in new], num_threads=1)):
            if not word or "▁" in word:  # the library drops a lone space, and reads a written space mark as a space
                ids = self.fragment(" " + word)
            self.memo[word] = np.array(ids, np.int32).tobytes()
        return [b"".join(map(self.memo.__getitem__, s)) for s in split]

    def stretch(self, text: str) -> bytes:
        """Ids of a stretch between two piece ends, which may start inside a word."""
        head, space, rest = text.partition(" ")
        rest = self.words([rest])[0] if rest else np.array(self.fragment(space), np.int32).tobytes()
        return np.array(self.fragment(head), np.int32).tobytes() + rest


def combine(left: Matrix, right: Matrix) -> Matrix:
    """Max-plus product of two transfer matrices with scores 0 (a set bit) and minus infinity."""
    return [reduce(int.__or__, (left[k] for k in range(bits.bit_length()) if bits >> k & 1), 0) for bits in right]


def transfer(words: Vocabulary, text: str, left: int, right: int, first: bool, last: bool) -> Matrix:
    """Which pieces across the left edge lead to which pieces across the right one."""
    ins = [(-1, 0)] if first else words.across(text, left)
    ends: dict[int, dict[int, int]] = {}
    for k, (a, b) in enumerate(ins):
        ends.setdefault(b, {})[a] = 1 << k
    starts = [m.end() for m in re.finditer("[^ ](?= )", text[left:right])]
    if starts and left + starts[0] + words.longest < left + starts[-1]:
        head, tail = left + starts[0], left + starts[-1]
        words.spread(text, ends, left, head)
        through = reduce(int.__or__, ends.get(head, {}).values(), 0)
        ends = {tail: {-1: through}} if through else {}
        words.spread(text, ends, tail, right)
    else:
        words.spread(text, ends, left, right)
    if last:
        return [reduce(int.__or__, ends.get(right, {}).values(), 0)]
    return [ends.get(b, {}).get(a, 0) for a, b in words.across(text, right)]


def settle(matrices: list[Matrix]) -> list[int]:
    """The piece across each inner edge, as its place among those across it."""
    ahead = list(accumulate(matrices, combine))[:-1]
    behind = list(accumulate(reversed(matrices), lambda right, left: combine(left, right)))[:-1][::-1]
    return [next(k for k, bits in enumerate(a) if bits and b[0] >> k & 1) for a, b in zip(ahead, behind)]


def decode(words: Vocabulary, ids: pa.Array) -> pa.Array:
    """Texts of id lists, as binary; the space before the first word goes."""
    pieces = words.written.take(ids.flatten())
    starts = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:][:len(pieces) + 1] if len(pieces) else np.zeros(1, np.int64)
    at = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))].astype(np.int64)
    texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts[at].astype(np.int32).tobytes()), pieces.buffers()[2] or pa.py_buffer(b"")])
    return pc.binary_replace_slice(texts, 0, 1, b"")


def _lists(cells: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(c) // 4 for c in cells)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(cells), np.int32)))


_vocabularies: dict[int, Vocabulary] = {}


def _vocabulary(model) -> Vocabulary:
    """The worker's vocabulary of a broadcast model, built once."""
    if hash(model.value) not in _vocabularies:
        _vocabularies[hash(model.value)] = Vocabulary(model.value)
    return _vocabularies[hash(model.value)]


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 1 << 15) -> DataFrame:
    """Token ids of every text, as (id, ids, restored).

    The ids are those of the SentencePiece library, but for written U+2581
    characters, which are spelled in bytes so that they come back.  A null or
    empty text has no ids.  ``restored`` says whether decoding the ids gives
    the text again.  ``chunk_chars`` is the length from which a text is cut.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(shared)
        for batch in batches:
            for part in slices(batch, size=2 << 20):
                ids = _lists(words.words(part.column("text").to_pylist()))
                same = pc.equal(decode(words, ids), part.column("text").cast(pa.binary()))
                yield pa.record_batch([part.column("id"), ids, same], names=["id", "ids", "restored"])

    short = docs.where(F.length("text") <= chunk_chars).mapInArrow(whole, f"id {kind}, ids array<int>, restored boolean")
    return short.unionByName(_scanned(docs.where(F.length("text") > chunk_chars), shared, kind, chunk_chars))


def _scanned(docs: DataFrame, shared, kind: str, size: int) -> DataFrame:
    """Encode giant texts chunk by chunk."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = _vocabulary(shared).longest
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = " " + text.as_py()
                for k, a in enumerate(range(0, len(text), size)):
                    b, low = min(a + size, len(text)), max(0, a - margin)
                    part = text[low:b + margin]
                    yield pa.record_batch([[row], [k], [a - low], [b - low], [b == len(text)], [part]], names=["row", "k", "left", "right", "last", "text"])

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(shared)
        for batch in batches:
            for x in batch.to_pylist():
                cells = [bits.to_bytes(32, "little") for bits in transfer(words, x["text"], x["left"], x["right"], x["k"] == 0, x["last"])]
                yield pa.record_batch([[x["row"]], [x["k"]], pa.array([cells], pa.list_(pa.binary()))], names=["row", "k", "cells"])

    def settled(table: pa.Table) -> pa.Table:
        rows = table.sort_by("k")
        pieces = settle([[int.from_bytes(c, "little") for c in cells] for cells in rows.column("cells").to_pylist()])
        return pa.table([rows.column("row"), rows.column("k"), pa.array([None, *pieces], pa.int32()), pa.array([*pieces, None], pa.int32())],
                        names=["row", "k", "enters", "leaves"])

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(shared)
        for batch in batches:
            for x in batch.to_pylist():
                text = x["text"]
                a = x["left"] if x["enters"] is None else words.across(text, x["left"])[x["enters"]][1]
                b = x["right"] if x["leaves"] is None else words.across(text, x["right"])[x["leaves"]][1]
                part = text[a:b]
                cell = words.stretch(part)
                back = b"".join(words.written.take(pa.array(np.frombuffer(cell, np.int32))).to_pylist())
                yield pa.record_batch([[x["row"]], [x["k"]], _lists([cell]), [back == part.encode()]], names=["row", "k", "ids", "same"])

    spark = docs.sparkSession
    # Stored once, so that the row numbers and the chunks stay the same whatever is computed again.
    rows = write_snapshot(spark, docs.withColumn("row", F.monotonically_increasing_id()), "giant_texts")
    chunks = rows.select("row", "text").mapInArrow(cut, "row long, k long, left long, right long, last boolean, text string")
    edges = chunks.mapInArrow(matrices, "row long, k long, cells array<binary>").groupBy("row").applyInArrow(settled, "row long, k long, enters int, leaves int")
    ids = (chunks.join(edges, ["row", "k"]).mapInArrow(traced, "row long, k long, ids array<int>, same boolean")
           .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("k", "ids"))).alias("parts"), F.every("same").alias("restored")))
    return rows.select("row", "id").join(ids, "row").select("id", F.flatten("parts.ids").alias("ids"), "restored")
