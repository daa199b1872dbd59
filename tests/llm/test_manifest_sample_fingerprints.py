"""Merkle proofs, importance samples and fingerprint components against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tasador.llm import bk_forest, importance, jobs, merkle, places, word_automaton

TEXTS = [None, "", " \n", "a", "É É", "Ab aB", "x" * 70_000, "One two, three " * 3_000, "one two three four " * 6, "ONE two three four " * 6]


def write(spark, folder, texts, sources=("s", "t", None, "é"), target=("one two three", "two three four five", None)):
    """Tables of documents (with a column that clashes with names used inside) and benchmark texts."""
    rows = [(k, t, "es", sources[k % 5 % len(sources)], None if k % 7 == 3 else k, "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, place string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, t) for k, t in enumerate(target)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, leaves first."""
    all_ = [nodes]
    while len(all_[-1]) > 1:
        all_.append([sha(*all_[-1][k:k + 16]) for k in range(0, len(all_[-1]), 16)])
    return all_


def leaf_of(row, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)))


@pytest.mark.parametrize("n", [1, 17, 700])
def test_manifest(spark, tmp_path, n):
    rows = write(spark, tmp_path, [TEXTS[k % 3 * 4 + 1] or f"Text {k}" for k in range(n)])
    got = {r.doc_id: r for r in jobs.dataset_manifest(spark, str(tmp_path)).collect()}
    groups = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {g: levels([leaf_of(r, r[1]) for r in rows if r[3] == g]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    assert len(got) == n
    for row in rows:
        members = [r[0] for r in rows if r[3] == row[3]]
        changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
        digest = leaf_of(row, re.sub("[A-Z]", lambda m: m[0].lower(), row[1]) if changed else row[1])
        proof = ""
        for tree, at in ((trees[row[3]], members.index(row[0])), (top, groups.index(row[3]))):
            for level in tree[:-1]:
                first = at // 16 * 16
                before, after = "".join(level[first:at]), "".join(level[at + 1:first + 16])
                proof, digest, at = proof + before + after, sha(before, digest, after), at // 16
        r = got[row[0]]
        assert (r.leaf, r.subroot, r.root) == (leaf_of(row, row[1]), trees[row[3]][-1][0], top[-1][0])
        assert (r.proof_sha256, r.folded_root, r.verified) == (sha(proof), digest, digest == r.root)


def test_versions_share_what_they_do_not_change():
    block = merkle.Block.grow([str(k) for k in range(200)], 1000)
    version = block.top.replaced(block.path(37), "new")
    assert version.digest == merkle.Block.grow([*map(str, range(37)), "new", *map(str, range(38, 200))], 1000).top.digest
    assert [a is b for a, b in zip(version.children, block.top.children)] == [k != 2 for k in range(13)]
    assert sum(a is b for a, b in zip(version.children[2].children, block.top.children[2].children)) == 15


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (1, "b")], "k int, g string")
    rows = merkle.manifest(docs, "k", "g", merkle.digest(F.col("k"), F.col("g"))).collect()
    assert len(rows) == 4 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    assert merkle.manifest(docs.limit(0), "k", "g", merkle.digest(F.col("k"))).count() == 0


def test_places(spark):
    rows = [(g, random.Random(k).randrange(50)) for k, g in enumerate("aaaaaaaaab" * 40)]
    got = places.placed(spark.createDataFrame(rows, "g string, v int").repartition(5), ["g"], [F.col("v").desc()]).collect()
    for group in "ab":
        order = sorted((r for r in got if r.g == group), key=lambda r: r.place)
        assert [r.place for r in order] == list(range(len(order))) and {r.n for r in order} == {len(order)}
        assert [r.v for r in order] == sorted((v for g, v in rows if g == group), reverse=True)


WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_automaton_payloads_compose_to_checksums_of_runs():
    r = random.Random(3)
    scanner = word_automaton.WordScanner(limit=40)
    for _ in range(6):
        texts = ["", *(r.choice([" ", ", ", "\t\t "]).join(r.choice(["Ab", "ab", "ñu", "x" * 300, "7", f"w{r.randrange(90)}"]) for _ in range(r.randrange(40))) for _ in range(30)), "!?"]
        crc, owner = word_automaton.run_checksums(*scanner.scan(texts), 3)
        want = Counter((k, zlib.crc32(run.encode())) for k, t in enumerate(texts) for run in runs(t)[1])
        assert Counter(zip(owner.tolist(), crc.tolist())) == want
    assert scanner.held == 40


def test_importance_sample(spark, tmp_path):
    r = random.Random(1)
    texts = TEXTS + [" ".join(f"w{r.randrange(30)}" for _ in range(r.choice([19, 20, 45]))) for _ in range(300)]
    write(spark, tmp_path, texts, target=["w1 w2 w3", "w1 w2, W5!", None])
    counts = [Counter(zlib.crc32(f.encode()) % 10000 for t in side for f in runs(t)[1]) for side in (texts, ["w1 w2 w3", "w1 w2, W5!"])]
    s, t = (sum(c.values()) for c in counts)
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * (s + 10000) / ((counts[0][b] + 1) * (t + 10000))))
    want = {}
    for k, text in enumerate(texts):
        weight = sum(gain(zlib.crc32(f.encode()) % 10000) for f in runs(text)[1])
        h = int(sha(f"42:{k}")[:8], 16)
        want[k] = [len(runs(text)[1]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = [k for k in want if len(runs(texts[k])[0]) >= 20]
    for rank, k in enumerate(sorted(long, key=lambda k: (-want[k][2], k))[:5 * len(long) // 100], 1):
        want[k][3] = rank
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in jobs.importance_sample(spark, str(tmp_path)).collect()}
    assert got == want
    docs = spark.createDataFrame([(None, "a b " * 20)] * 40, "doc_id long, text string")
    assert importance.resample(docs, docs.limit(0)).where("rank is not null").count() == 2
    assert importance.resample(docs.limit(0), docs).count() == 0


def simhash(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_components(spark, tmp_path):
    r = random.Random(5)
    texts = TEXTS + [" ".join(f"w{r.randrange(900)}" for _ in range(300)) for _ in range(20)]
    texts += [" ".join("changed" if r.random() < 0.01 else w for w in t.split(" ")) for t in texts[-15:] for _ in range(6)]
    write(spark, tmp_path, texts)
    prints = [simhash(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[k] ^ prints[j]).bit_count() <= 2) for k in range(len(texts))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.fingerprint_components(spark, str(tmp_path)).collect()}
    assert got == {k: (f"{p:016x}", root[k]) for k, p in enumerate(prints)}
    assert 10 < len(set(root)) < len(set(prints))
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (4, None), (3, "")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component or 0) for r in bk_forest.near_duplicates(docs).collect()) == [(0, 0), (0, 0), (3, 3), (4, 3)]
    assert bk_forest.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tree", [7, 4096])
def test_trees_find_all_links_of_crowded_shards(spark, monkeypatch, tree):
    monkeypatch.setattr(bk_forest, "TREE", tree)
    r = random.Random(9)
    values = {r.getrandbits(64) for _ in range(20)}
    for _ in range(3):  # clouds of fingerprints around some centres
        values |= {v ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for v in values for _ in range(3)}
    values = sorted(values)[::3]
    root = dict(zip(values, values))
    while True:
        new = {a: min(root[b] for b in values if (a ^ b).bit_count() <= 2) for a in values}
        if new == root:
            break
        root = new
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "print long")
    found = {v: v for v in values}
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in bk_forest.links(prints).collect()]
    while any(found[a] != found[b] for a, b in links):
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    assert found == root
    assert np.unique(list(root.values())).size < len(values)
