"""SimHash fingerprints linked through BK-trees.

A fingerprint has 64 bits, so two that differ in two bits agree in one of three
bands of them.  Fingerprints that agree in a band form a shard.  Each shard has a
BK-tree, whose children are keyed by their distance from the parent, and a search
follows only the edges that can lead to a match.  All trees of a batch are grown
and searched together, one level at a time, on numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.components import components
from tasador.llm.places import placed
from tasador.llm.tokens import slices
from tasador.sources.tables import write_snapshot

SHINGLE, SEED, RADIUS = 3, 42, 2
#: Bits of each band; one more than the radius, so that one band is left untouched.
BANDS = (0x3FFFFF, 0x1FFFFF << 22, 0x1FFFFF << 43)
#: Most fingerprints of a tree, and searches that go down together.
TREE, TOGETHER = 4096, 512
#: More than any distance, so that (parent, distance) fits one number.
FAR = 65


def fingerprint(text: str | None) -> int:
    """Majority of the hash bits of all runs of three words, A-Z in lower case.

    Fewer words make one run; a null or empty text has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = max(len(words) - SHINGLE + 1, 1)
    starts, ends = starts[:last].tolist(), ends[-last:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


class Forest(NamedTuple):
    """BK-trees over ``value``; ``edge`` holds parent * FAR + distance in order, ``child`` the node there."""

    value: np.ndarray
    edge: np.ndarray
    child: np.ndarray

    @classmethod
    def grow(cls, value: np.ndarray, root: np.ndarray) -> Forest:
        """``root`` names the first value of each value's tree.  No tree holds a value twice."""
        parent, waiting = root.copy(), np.flatnonzero(root != np.arange(len(root)))
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(waiting):
            above = parent[waiting]
            edge = above * FAR + np.bitwise_count(value[waiting] ^ value[above])
            taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(waiting[first])
            parent[waiting] = waiting[first][which]
            waiting = np.delete(waiting, first)
        edge, child = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edge)
        return cls(value, edge[order], child[order])

    def search(self, sought: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``sought`` and the nodes within the radius of them, below each one's ``root``."""
        for at in range(0, len(sought), TOGETHER):
            seeker = np.arange(at, min(at + TOGETHER, len(sought)))
            node = root[seeker]
            while len(node):
                distance = np.bitwise_count(sought[seeker] ^ self.value[node]).astype(np.int64)
                near = distance <= radius
                yield seeker[near], node[near]
                low = np.searchsorted(self.edge, node * FAR + np.maximum(distance - radius, 0))
                many = np.searchsorted(self.edge, node * FAR + np.minimum(distance + radius, FAR - 1), "right") - low
                seeker = np.repeat(seeker, many)
                node = self.child[np.arange(len(seeker)) + np.repeat(low - np.cumsum(many) + many, many)]


def stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes is connected to by the links a-b."""
    root = np.arange(n)
    while True:
        before, low = root.copy(), np.minimum(root[a], root[b])
        for ends in (a, b, before[a], before[b]):
            np.minimum.at(root, ends, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _links(radius: int):
    """Links within and between shards, thinned to one for each fingerprint that has any."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, at = np.cumsum(pc.add(pc.list_value_length(batch.column("tree")), pc.list_value_length(batch.column("others"))).to_numpy()), 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(sizes, TOGETHER * 128 + (sizes[at - 1] if at else 0))))
                trees, others = (batch.column(c).slice(at, to - at) for c in ("tree", "others"))
                at = to
                value, sought = (c.flatten().to_numpy(zero_copy_only=False).view(np.uint64) for c in (trees, others))
                in_tree, in_others = (np.diff(c.offsets.to_numpy()) for c in (trees, others))
                first = np.cumsum(in_tree) - in_tree
                forest = Forest.grow(value, np.repeat(first, in_tree))
                found = list(forest.search(sought, np.repeat(first, in_others), radius))
                a, b = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
                known, place = np.unique(np.r_[value, sought], return_inverse=True)
                root = stars(place[len(value) + a], place[b], len(known))
                moved = root != np.arange(len(known))
                yield pa.record_batch([pa.array(known[moved].view(np.int64)), pa.array(known[root[moved]].view(np.int64))], names=["a", "b"])

    return linked


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``print`` within the radius, at most 2.

    A shard of any size is cut into trees of 4096 fingerprints.  Each of these
    is searched for the fingerprints of its own and of every other tree of the
    shard.  Two fingerprints may be connected over others instead of directly.
    """
    if not 0 <= radius < len(BANDS):
        raise ValueError(f"radius must lie between 0 and {len(BANDS) - 1}")
    banded = prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(band - (1 << 64) if band >> 63 else band)) for band in BANDS))).alias("band", "part"))
    shards = placed(banded.withColumnRenamed("part", "key"), ["band", "key"], [F.col("print")]).where("n > 1")
    trees = write_snapshot(prints.sparkSession, shards.groupBy("band", "key", "n", F.expr(f"place div {TREE}").alias("block")).agg(F.collect_list("print").alias("tree")), "shards")
    large = trees.where(f"n > {TREE}")
    others = large.select("band", "key", F.col("block").alias("other"), F.col("tree").alias("others"))
    pairs = trees.where(f"n <= {TREE}").select("tree", F.col("tree").alias("others")).unionAll(
        large.join(others, ["band", "key"]).where("block <= other").select("tree", "others"))
    return pairs.mapInArrow(_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every document.

    Texts whose fingerprints differ in ``radius`` bits or fewer are linked, and a
    component is named after the smallest id in it.  Null and empty texts share
    the fingerprint 0 and are linked like any others.  Every row gives one row,
    also repeated ones; a component without any id has a null name.  Columns of
    ``docs`` other than the two named are ignored.

    Returns the id column, ``print`` (the fingerprint as a signed number) and
    ``component``.
    """
    spark = docs.sparkSession

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                marks = np.array([fingerprint(t) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.record_batch([part.column("id"), pa.array(marks.view(np.int64))], names=["id", "print"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = write_snapshot(spark, texts.mapInArrow(printed, texts.select("id", F.lit(0).cast("long").alias("print")).schema), "fingerprints")
    distinct = write_snapshot(spark, prints.groupBy("print").agg(F.min("id").alias("least")), "distinct_prints")
    roots = components(links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root").select("print", "component")
    return prints.join(names, "print").select(F.col("id").alias(id_col), "print", "component")
