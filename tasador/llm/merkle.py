"""A Merkle tree over a whole dataset, with a proof for every row.

Each group of rows has a tree of its own, and the groups' roots have one above
them.  A tree is cut into aligned blocks of 256 nodes.  Every block is grown in
one task and hands its top to the blocks above, so no task sees more than a
block, and as many layers of blocks follow as the largest group needs.

Trees are persistent.  A row that reads differently elsewhere starts a new
version, which copies the row's ancestors and shares all other nodes.  Versions
go on above their block from the siblings that each block gets from the layers
over it, so that they never meet in one task either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tasador.llm.places import placed
from tasador.sources.tables import write_snapshot

FANOUT, LEVELS = 16, 2
BLOCK = FANOUT ** LEVELS


def digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for a null, else its length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


class Node(NamedTuple):
    """A node of a persistent tree; nodes never change."""

    digest: str
    children: tuple[Node, ...] = ()

    @classmethod
    def over(cls, children: Sequence[Node]) -> Node:
        return cls(sha256(*(child.digest for child in children)), tuple(children))

    def replaced(self, path: Sequence[int], leaf: str) -> Node:
        """A version with another leaf at the end of ``path``, which shares all nodes off the path."""
        if not path:
            return Node(leaf)
        at = path[0]
        return Node.over((*self.children[:at], self.children[at].replaced(path[1:], leaf), *self.children[at + 1:]))

    def siblings(self, path: Sequence[int]) -> list[str]:
        """Digests before and after the path on each level, from the leaf upwards."""
        if not path:
            return []
        at, digests = path[0], [child.digest for child in self.children]
        return [*self.children[at].siblings(path[1:]), "".join(digests[:at]), "".join(digests[at + 1:])]


class Block(NamedTuple):
    """The tree over up to 256 neighbouring nodes of a layer."""

    top: Node
    height: int

    @classmethod
    def grow(cls, digests: Sequence[str], n: int) -> Block:
        """``n`` is the size of the whole layer, which says how many levels lie over its nodes."""
        nodes, height = [Node(d) for d in digests], 0
        while n > 1 and height < LEVELS:
            nodes = [Node.over(nodes[k:k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
            n, height = -(-n // FANOUT), height + 1
        return cls(nodes[0], height)

    def path(self, place: int) -> list[int]:
        return [place // FANOUT ** level % FANOUT for level in reversed(range(self.height))]


def _blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """Pack nodes (tree, n, place, digest) into one stored row per block, at most 256 nodes each."""
    packed = nodes.groupBy("tree", "n", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", *carried))).alias("nodes"))
    return write_snapshot(nodes.sparkSession, packed, "merkle_blocks")


def _rows(make: Callable[[dict], Iterator[dict]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn each block into rows, with as many blocks in memory as make some thousand rows."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 16):
                yield pa.RecordBatch.from_pylist([row for block in batch.slice(at, 16).to_pylist() for row in make(block)], schema)

    return made


def _tops(blocks: DataFrame) -> DataFrame:
    """The layer of nodes over a layer of blocks."""
    def top(block: dict) -> Iterator[dict]:
        grown = Block.grow([x["digest"] for x in block["nodes"]], block["n"])
        yield {"tree": block["tree"], "n": -(-block["n"] // BLOCK), "place": block["block"], "digest": grown.top.digest}

    schema = pa.schema([("tree", pa.string()), ("n", pa.int64()), ("place", pa.int64()), ("digest", pa.string())])
    return blocks.select("tree", "n", "block", "nodes").mapInArrow(_rows(top, schema), "tree string, n long, place long, digest string")


def climb(nodes: DataFrame) -> DataFrame:
    """The root over each node (tree, n, place, digest) and the siblings on the way there.

    Returns tree, place, root and ``above``, the digests before and after the
    way on each level.
    """
    if (nodes.agg(F.max("n")).first()[0] or 1) == 1:
        return nodes.select("tree", "place", F.col("digest").alias("root"), F.array().cast("array<string>").alias("above"))
    blocks = _blocks(nodes)
    higher = climb(write_snapshot(nodes.sparkSession, _tops(blocks), "merkle_tops")).withColumnRenamed("place", "block")

    def ways(block: dict) -> Iterator[dict]:
        grown = Block.grow([x["digest"] for x in block["nodes"]], block["n"])
        for x in block["nodes"]:
            yield {"tree": block["tree"], "place": x["place"], "root": block["root"],
                   "above": [*grown.top.siblings(grown.path(x["place"])), *block["above"]]}

    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("root", pa.string()), ("above", pa.list_(pa.string()))])
    return blocks.join(higher, ["tree", "block"]).mapInArrow(_rows(ways, schema), "tree string, place long, root string, above array<string>")


def manifest(rows: DataFrame, id_col: str, group_col: str, leaf: Column, found: Column | None = None) -> DataFrame:
    """Leaf, roots and proof of every row, and whether what was ``found`` in its place still proves the root.

    ``leaf`` is the row's digest and ``found`` the digest of the same row as read
    elsewhere; null, or no ``found`` at all, stands for an unchanged row.  Leaves
    of a group follow the order of ids, groups the order of their UTF-8 bytes;
    null comes first in both, and repeated ids are ordered by their digests.
    Every row of ``rows`` gives one row, also repeated ones; an empty table gives
    none.  Columns of ``rows`` that are not named are ignored.

    Returns the id, leaf, subroot (of the group), root, proof_sha256 (of the
    siblings from the leaf to the root), folded_root and verified.
    """
    spark, id_type = rows.sparkSession, rows.schema[id_col].dataType
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(F.col(id_col).alias("id"), group.alias("tree"), leaf.alias("digest"), (F.lit(None).cast("string") if found is None else found).alias("found"))
    leaves = write_snapshot(spark, leaves, "leaves")
    blocks = _blocks(placed(leaves, ["tree"], [F.col("id"), F.col("digest"), F.col("found")]), "id", "found")
    groups = write_snapshot(spark, climb(write_snapshot(spark, _tops(blocks), "merkle_tops")), "merkle_groups")
    order = placed(groups.where("place = 0").select(F.lit("").alias("all"), "tree", F.col("root").alias("digest")), ["all"], [F.col("tree")])
    order = write_snapshot(spark, order, "merkle_order")
    whole = climb(order.select(F.col("all").alias("tree"), "n", "place", "digest")).select("place", F.col("root").alias("whole"), F.col("above").alias("beyond"))
    roots = order.select("tree", "place").join(whole, "place").drop("place")
    higher = groups.join(roots, "tree").select("tree", F.col("place").alias("block"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
                                               F.concat("above", "beyond").alias("above"))

    def proved(block: dict) -> Iterator[dict]:
        above = block["above"]

        def folded(top: str) -> str:
            for before, after in zip(above[::2], above[1::2]):
                top = sha256(before, top, after)
            return top

        first = Block.grow([x["digest"] for x in block["nodes"]], block["n"])
        unchanged, shared = folded(first.top.digest), "".join(above)
        for x in block["nodes"]:
            path = first.path(x["place"])
            root = unchanged if x["found"] in (None, x["digest"]) else folded(first.top.replaced(path, x["found"]).digest)
            yield {id_col: x["id"], "leaf": x["digest"], "subroot": block["subroot"], "root": block["root"],
                   "proof_sha256": sha256(*first.top.siblings(path), shared), "folded_root": root, "verified": root == block["root"]}

    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = T.StructType([T.StructField(id_col, id_type), *(T.StructField(name, T.StringType()) for name in texts), T.StructField("verified", T.BooleanType())])
    return blocks.join(higher, ["tree", "block"]).mapInArrow(_rows(proved, to_arrow_schema(schema)), schema)
