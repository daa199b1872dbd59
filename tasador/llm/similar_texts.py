"""Near-duplicate texts by the Jaccard similarity of their word 5-grams.

Texts are summarised by MinHash signatures, and an LSH forest keeps each part
of the signature as a trie.  Texts below one node of a trie share a prefix; how
short prefixes may get follows from the recall that is asked for.  All texts
that share a prefix are compared with each other, on their whole texts, and
those that similar pairs connect form a class.  Links are then counted over all
pairs of a class, so none inside it is missed.

Groups are cut into blocks of bounded size, and each pair of blocks meets in one
task.  There matrix products give the similarities, and what leaves the task is
a row per text, never a row per pair.  Texts with equal 5-grams are merged before
anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.components import components
from tasador.llm.tokens import Words, mix, shingles, slices, word_hashes
from tasador.sources.tables import write_snapshot

N, TREES, DEPTH = 5, 12, 8
BLOCK_TEXTS, BLOCK_GRAMS = 1000, 500_000  # about as many of each in a block; they never change the result
MEETING = ["part", "lo", "hi"]  # texts to compare with each other, and two of their blocks
_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word 5-grams and where those of each row start.

    A text of one to four words has one gram, all of it.
    """
    keys, at = shingles(words, N)
    n = np.diff(words.first)
    row = np.searchsorted(words.first, at, "right") - 1
    short = np.flatnonzero((n > 0) & (n < N))
    if len(short):
        whole = np.array([mix(np.cumsum(words.hash[a:a + k] * np.arange(3, 3 + 2 * k, 2, dtype=np.uint64))[-1:])[0]
                          for a, k in zip(words.first[short], n[short])], np.uint64)
        order = np.argsort(np.r_[row, short], kind="stable")
        keys, row = np.r_[keys, whole][order], np.r_[row, short][order]
    return keys, np.searchsorted(row, np.arange(len(n) + 1))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a fingerprint of its grams, their number and 16 bits of a hash of each minimum."""
    for batch in batches:
        for part in slices(batch, size=1 << 20):
            keys, first = grams(word_hashes(part.column("text")))
            rows = np.flatnonzero(np.diff(first))
            least = np.full((part.num_rows, TREES * DEPTH), 0xFFFF, ">u2")
            total = np.zeros((part.num_rows, 3), np.uint64)
            total[:, 0] = np.diff(first)
            if len(rows):
                starts = first[rows]
                total[rows, 1], total[rows, 2] = np.add.reduceat(keys, starts), np.add.reduceat(mix(keys), starts)
                for k, factor in enumerate(_FACTORS):
                    least[rows, k] = mix(np.minimum.reduceat(keys * factor, starts)) & np.uint64(0xFFFF)
            yield pa.record_batch([part.column("id"), pa.array([x.tobytes() for x in total]), pa.array(np.diff(first).astype(np.int64)), pa.array([x.tobytes() for x in least])],
                                  names=["id", "print", "grams", "minima"])


def shortest_prefix(threshold: float, recall: float) -> int:
    """The longest prefix that a pair at the threshold shares in some tree as often as asked."""
    return next((d for d in range(DEPTH, 1, -1) if 1 - (1 - threshold ** d) ** TREES >= recall), 1)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each pair of blocks, wherever batches part them."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        key = np.stack([table.column(c).to_numpy() for c in MEETING])
        cuts = np.r_[0, np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1]
        for at, to in zip(cuts[:-1], cuts[1:]):
            yield table.slice(at, to - at)
        rest = table.slice(cuts[-1]).combine_chunks()
    if rest:
        yield rest


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Rows of either block, and whether both are the same."""
    lo, hi, block = table.column("lo")[0].as_py(), table.column("hi")[0].as_py(), table.column("block").to_numpy()
    return np.flatnonzero(block == lo), np.flatnonzero(block == hi), lo == hi


def _candidates(table: pa.Table, prefix: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of either block, and which pairs of them to check here.

    Of all trees in which a pair shares its prefix the first one checks it.
    Pairs whose signatures put them more than five deviations below the
    threshold are left out.
    """
    (left, right, within), tree = _sides(table), table.column("tree")[0].as_py()
    minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint16).reshape(-1, TREES, DEPTH)
    least = (threshold - 5 * (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5) * TREES * DEPTH
    pairs = np.zeros((len(left), len(right)), bool)
    step = max(1, (1 << 22) // (TREES * DEPTH * max(len(right), 1)))
    for at in range(0, len(left), step):
        same = minima[left[at:at + step], None] == minima[None, right]
        shared = same[:, :, :tree + 1, :prefix].all(3)
        pairs[at:at + step] = shared[:, :, tree] & ~shared[:, :, :tree].any(2) & (np.count_nonzero(same, axis=(2, 3)) >= least)
    return left, right, np.triu(pairs, 1) if within else pairs


def _promising(prefix: int, threshold: float):
    """Keep the texts that have a pair to check."""
    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _meetings(batches):
            left, right, pairs = _candidates(table, prefix, threshold)
            if pairs.any():
                yield from table.take(np.union1d(left[pairs.any(1)], right[pairs.any(0)])).combine_chunks().to_batches()
    return promising


def similarities(texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each text in ``left`` with each in ``right``."""
    keys, first = grams(word_hashes(texts))
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((row, keys))
    keys, row = keys[order], row[order]
    once = np.r_[True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])][:len(keys)]
    keys, row = keys[once], row[once]
    size = np.bincount(row, minlength=len(texts))
    # Grams of a single text add nothing to what texts share.
    again = keys[1:] == keys[:-1]
    common = np.r_[again, False][:len(keys)] | np.r_[False, again][:len(keys)]
    keys, row = keys[common], row[common]
    code = np.cumsum(np.r_[False, keys[1:] != keys[:-1]][:len(keys)])
    both = np.zeros((len(left), len(right)))
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        a, b = np.searchsorted(code, [at, at + 4096])
        has = np.zeros((len(texts), int(code[b - 1]) - at + 1), np.float32)
        has[row[a:b], code[a:b] - at] = 1
        both += has[left] @ has[right].T
    return both / np.maximum(size[left][:, None] + size[right] - both, 1)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the places 0 to n - 1 that edges connect each one with."""
    root = np.arange(n)
    while True:
        new, least = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(prefix: int, threshold: float):
    """Tie every text that has a link between two blocks to one text of its class."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _meetings(batches):
            left, right, pairs = _candidates(table, prefix, threshold)
            a, b = np.nonzero(pairs & (similarities(table.column("text"), left, right) >= threshold))
            root = _roots(len(table), left[a], right[b])
            rows = np.flatnonzero(root != np.arange(len(table)))
            ids = table.column("id").combine_chunks()
            yield pa.record_batch([ids.take(pa.array(rows)), ids.take(pa.array(root[rows]))], names=["a", "b"])
    return linked


def _counted(threshold: float):
    """Number of links between two blocks for every text in them."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _meetings(batches):
            left, right, within = _sides(table)
            alike = similarities(table.column("text"), left, right) >= threshold
            links = np.zeros(len(table), np.int64)
            links[left] = alike.sum(1) - within  # a text is no link of its own
            if not within:
                links[right] = alike.sum(0)
            yield pa.record_batch([table.column("id").combine_chunks(), pa.array(links)], names=["rep", "n"])
    return counted


def _in_blocks(members: DataFrame, layer: str) -> DataFrame:
    """Each member of a part once for every block of the part, its own too."""
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("grams") / BLOCK_GRAMS)).cast("int")
    # Stored, so that the join below reads plain shuffles and Spark can split a large part.
    parts = write_snapshot(members.sparkSession, members.groupBy("part").agg(F.count("*").alias("n"), blocks.alias("blocks")).where("n > 1").drop("n"), layer)
    return (members.drop("grams").join(parts, "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")}).drop("blocks", "other"))


def similar_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every text, as (id, class_id, n_copies, n_links).

    Texts with a Jaccard similarity of ``threshold`` or more share a class, and
    so do texts that others connect; ``class_id`` is the smallest id in it.
    ``n_copies`` counts the other texts with the same grams, ``n_links`` the
    different texts, copies once, that reach the threshold with this one.
    ``recall`` is the least share of the pairs at the threshold that classes
    follow from; of more similar ones fewer are missed.  Case and white space do
    not matter.  Empty and null texts form one class.  Rows with a null id keep
    their class, but never name one.  Rows with the same id count as one text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    prefix = shortest_prefix(threshold, recall)
    sketches = write_snapshot(spark, docs.mapInArrow(_sketches, f"id {kind}, print binary, grams long, minima binary"), "sketches")
    copies = sketches.groupBy("print").agg(F.min("id").alias("rep"), F.count("*").alias("n"))
    reps = sketches.join(copies.select(F.col("rep").alias("id")), "id", "left_semi").select("id", "grams", "minima")
    if sketches.where("id is not null").groupBy("id").count().where("count > 1").limit(1).count():
        reps, docs = reps.dropDuplicates(["id"]), docs.dropDuplicates(["id"])
    reps = write_snapshot(spark, reps, "different_texts")
    nodes = F.array(*(F.xxhash64(F.lit(t), F.substring("minima", 2 * DEPTH * t + 1, 2 * prefix)) for t in range(TREES)))
    trees = reps.select("id", "grams", F.posexplode(nodes).alias("tree", "part"))
    meet = lambda df: df.repartition(*MEETING).sortWithinPartitions(*MEETING)
    met = _in_blocks(trees, "shared_prefixes").join(reps.select("id", "minima"), "id")
    near = write_snapshot(spark, meet(met).mapInArrow(_promising(prefix, threshold), met.schema), "near_texts")
    links = meet(near.join(docs, "id")).mapInArrow(_linked(prefix, threshold), f"a {kind}, b {kind}")
    roots = write_snapshot(spark, components(links).withColumnRenamed("node", "rep"), "classes")
    members = roots.select(F.col("rep").alias("id"), F.xxhash64("root").alias("part")).join(reps.select("id", "grams"), "id")
    degree = (meet(_in_blocks(members, "class_sizes").join(docs, "id")).mapInArrow(_counted(threshold), f"rep {kind}, n long")
              .groupBy("rep").agg(F.sum("n").alias("n_links")))
    classes = copies.join(degree, "rep", "left").join(roots, "rep", "left").select(
        "print", F.coalesce("root", "rep").alias("class_id"), (F.col("n") - 1).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sketches.select("id", "print").join(classes, "print").drop("print")
