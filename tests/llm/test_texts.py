"""Each operator on small made-up rows, against plain Python, a round trip or the rows' construction."""

import collections
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tasador.llm import (components, decontaminate, html_content, interpolated_lm, jobs, piece_scan, pseudonyms, quality_rules,
                         quality_trees, secret_scan, similar_texts, tokens)

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "a", "É É", "x" * 70_000, "one two three " * 9_000]


def prose(seed: int, n: int) -> str:
    """Made-up words, so that texts with other seeds share nothing."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("bdklmnrst") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(n))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(text.split()))


def frame(spark, texts):
    """Documents with columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(k, t, "s", "w") for k, t in enumerate(texts)], "doc_id long, text string, seed string, block string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_word_hashes_follow_the_words():
    texts = ODD + ["Ab aB\tcd", "y" * 300_000 + " ab"]
    words = tokens.word_hashes(pa.array(texts))
    want = [WORD.findall((t or "").lower()) for t in texts]
    assert np.diff(words.first).tolist() == [len(w) for w in want]
    by_word = collections.defaultdict(set)
    for word, h in zip((w for ws in want for w in ws), words.hash.tolist()):
        by_word[word].add(h)
    assert all(len(h) == 1 for h in by_word.values()) and len({h for s in by_word.values() for h in s}) == len(by_word)


def test_language_model(spark, empty):
    texts = ODD[:5] + [prose(k % 7, 60) for k in range(60)]
    rows = interpolated_lm.score_texts(frame(spark, texts), F.col("doc_id") % 5 != 0).collect()
    seqs = [WORD.findall((t or "").lower()) + [None] for t in texts]
    counts = collections.Counter(w for k, s in enumerate(seqs) if k % 5 for w in s)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        s = seqs[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(s), sum(counts[w] > 0 for w in s), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in s))
    held_out = [r for r in rows if not r.learned and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)  # repeated phrases are known
    assert interpolated_lm.score_texts(empty, F.lit(True)).count() == 0


def test_secrets(spark, empty):
    # Keys made up for the test.
    odd = "token: abc secret=abcdef PASSWORD = 'hunter22' AKIA" + "A1" * 9 + " " + "0a" * 13 + " xQ9zK2mV7pL4wT8rB3nY6cJ1 1234567890123456 dinalomirekatosebu"
    texts = ODD + [odd] + [f"password={random.Random(k).getrandbits(128):032x}" for k in range(200)] + [prose(k, 50) for k in range(40)]
    docs = frame(spark, texts)
    found = {r.id: [(s.kind, texts[r.id][s.start:s.stop]) for s in r.spans] for r in secret_scan.scan(docs, secret_scan.train(docs)).collect()}
    assert found[len(ODD)] == [("assign", "secret=abcdef"), ("assign", "PASSWORD = 'hunter22"), ("access", "AKIA" + "A1" * 9), ("hex", "0a" * 13),
                               ("random", "xQ9zK2mV7pL4wT8rB3nY6cJ1")]
    assert not any(found[k] for k in [*range(len(ODD)), *range(len(texts) - 40, len(texts))])
    masked = {r.doc_id: r.text for r in secret_scan.redact(docs, secret_scan.train(docs)).collect()}
    assert masked[len(ODD) + 1] == "<secret>" and masked[0] is None and masked[3] == "a"
    assert secret_scan.scan(empty, secret_scan.train(empty)).count() == 0


def test_benchmark_leaks_in_any_order(spark, empty):
    item = prose(1, 40).split()
    texts = ODD + [prose(2, 30) + " " + " ".join(item).upper() + " " + prose(3, 30), " ".join([*item[20:], "and", *item[:20]]), " ".join(item[:25]), prose(4, 90),
                    "Not long, at all!", "not long at all or so"]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, prose(5, 50)), (11, "not long at all")], "item_id int, text string")
    for block_bytes in (300, 1 << 24):
        got = {(r.id - len(ODD), r.item_id) for r in decontaminate.find_leaks(frame(spark, texts), benchmark, block_bytes=block_bytes).collect()}
        assert got == {(0, 7), (1, 7), (4, 11)}
    assert decontaminate.find_leaks(empty, benchmark).count() == 0 == decontaminate.find_leaks(frame(spark, texts), benchmark.limit(0)).count()


def test_tiles_are_the_longest_free_runs():
    r = random.Random(8)
    for _ in range(300):
        item = [r.randrange(4) for _ in range(r.randrange(40))]
        doc = [x for _ in range(3) for a in [r.randrange(len(item) + 1)] for x in item[a:a + r.randrange(20)] + [9] * r.randrange(2)]
        want, used, there = [], set(), set()
        while True:
            runs = []
            for i in range(len(item)):
                for d in range(len(doc)):
                    n = 0
                    while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and i + n not in used and d + n not in there:
                        n += 1
                    runs.append((-n, i, d))
            n, i, d = min(runs, default=(0, 0, 0))
            if -n < 3:
                break
            want.append((-n, i, d))
            used |= set(range(i, i - n))
            there |= set(range(d, d - n))
        assert decontaminate.tile(np.array(item, np.uint64), np.array(doc, np.uint64), 3) == want


def test_rule_ledger(spark, empty):
    texts = ODD + ["a b c d e f g h " * 3 + "a b", "x\ny\nx\n\n \n", "# * a|b", prose(1, 100)]
    ledger = quality_rules.rule_ledger(frame(spark, texts)).cache()
    for r in ledger.collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered), len(re.findall("[#*$%&|<>]", text)))
    kept = {r.doc_id for r in ledger.where(quality_rules.passes("prose-1")).collect()}
    assert kept == {len(texts) - 1}
    effect = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(ledger, "base-1").collect()}
    failed = [r.failed & 3 for r in ledger.collect()]
    assert effect == {"few_words": (sum(f & 1 for f in failed), failed.count(1)), "repeated_words": (sum(f >> 1 for f in failed), failed.count(2))}
    assert quality_rules.rule_ledger(empty).count() == 0


def test_toxic_texts_of_any_language_are_not_kept(spark, tmp_path):
    # Texts and insults made up for the test; the last four texts have no label.
    texts = [prose(k, 60) + (" Zörkblat, ñurfa!" if k % 2 else "") for k in range(24)]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id: r.kept for r in jobs.quality_rule_ledger(spark, str(tmp_path)).collect()}
    assert kept == {k: k % 2 == 0 for k in range(24)}


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_piece_ids_equal_the_library_in_chunks_of_any_size(spark, model, empty):
    texts = ODD + ["  a  b ", "日本語 テキスト\0" * 9, "a" * 500, "x▁y ▁", prose(1, 200), prose(2, 300).replace(" ", "")]
    vocabulary = piece_scan.Vocabulary(model)
    for size in (41, 1000, 1 << 15):
        some = [t for t in texts if len(t or "") < 1000 * size]
        for r in piece_scan.encode(frame(spark, some), model, chunk_chars=size).collect():
            assert r.restored
            if "▁" not in (some[r.id] or ""):
                assert r.ids == vocabulary.model.encode(some[r.id] or "")
    assert piece_scan.encode(empty, model).count() == 0


def test_main_text_of_pages(spark):
    # Pages made up for the test.
    page = ("<html><head><title>t</title><script>'</p>'</script></head><body><nav><a href=x>Home</a></nav><{0}><h1>Big &amp; small</h1><p>" + prose(1, 30)
            + ".<p>Two <b>b</b>old<br>words.</p><div class='comments'><p>I liked this text a lot.</p></div></{0}><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(k, page.format("article"), "x") for k in range(12)] + [(20, None, "x"), (21, "", "x"), (22, "<p", "x"), (23, page.format("div"), "x")],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_content.extract(pages, html_content.train(pages)).collect()}
    assert got[0] == got[23] == "Big & small " + prose(1, 30) + ". Two bold words." and got[20] == got[21] == ""
    none = pages.limit(0)
    assert html_content.extract(none, html_content.train(none)).count() == 0


def test_inline_adverts_and_broken_markup():
    # Pages made up for the test.
    text = lambda page: [(b.text, b.place.around) for b in html_content.blocks(page)]
    assert text("<p>One <span class='ad'>buy <span>now</span> or</span> two <span>three</span>.</p>") == [
        ("One", False), ("buy now", True), ("or", True), ("two three.", False)]
    assert text("a</span> b<div class=menu>c</p>d</div>e") == [("a b", False), ("c", True), ("d", True), ("e", False)]
    begun = time.monotonic()
    for part in ("<a x ", "<div>a", "<p title='", "</b>", "<!-", "<span class=ad>", "<", '<i class="', "<script>", "<li>x</ul>"):
        html_content.features(html_content.blocks(part * (1_000_000 // len(part)) + '"'))
    assert time.monotonic() - begun < 60


def test_field_equals_brute_force_on_short_pages():
    r = np.random.default_rng(4)
    for n in range(1, 7):
        x, weight, step = r.random((n, len(html_content.FEATURES))), r.normal(size=len(html_content.FEATURES)), r.normal(size=(2, 2))
        paths = list(itertools.product((0, 1), repeat=n))
        value = [sum(x[k] @ weight * y for k, y in enumerate(p)) + sum(step[a, b] for a, b in itertools.pairwise(p)) for p in paths]
        assert html_content.Field(weight, step).labels(x).tolist() == list(map(bool, paths[int(np.argmax(value))]))


def test_quality_trees_on_held_out_texts(spark, empty):
    texts = ODD + [prose(k, 60) if k % 2 else prose(k, 3).upper() * 20 + "!!" for k in range(200)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(k + len(ODD), k % 2, "t") for k in range(120)] + [(0, None, "t"), (9_999, 1, "t")], "doc_id long, good int, text string")
    scores = {r.doc_id: r.quality_score for r in quality_trees.score(docs, quality_trees.train(docs, labels, "good")).collect()}
    held_out = range(len(ODD) + 120, len(texts))
    assert len(scores) == len(texts) and all((scores[k] > 0.5) == bool((k - len(ODD)) % 2) for k in held_out)
    untrained = quality_trees.train(empty, labels.limit(0), "good")
    assert {r.quality_score for r in quality_trees.score(docs, untrained).collect()} == {0.5}


def test_pseudonyms_keep_format_and_links_and_come_back(spark, empty):
    # Numbers made up for the test.
    texts = ODD + ["card 4111-1111-1111-1111, 1984-02-29 and 078-05-1120", "4111111111111111 at 10.0.0.1, +1 (536) 555-0362", "999.1.1.1 1234567890123456 31/02/2026"]
    docs = frame(spark, texts)
    hidden = pseudonyms.pseudonymise(docs, "it's a key").cache()
    got = {r.doc_id - len(ODD): r for r in hidden.collect()}
    assert got[0].found == ["card", "date", "ssn"] and got[1].found == ["card", "ip", "phone"] and got[2].found == []
    card = re.search(r"\d{4}-\d{4}-\d{4}-\d{4}", got[0].text)[0].replace("-", "")
    assert card in got[1].text and card != "4" + "1" * 15
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(card))) % 10 == 0
    assert {r.doc_id: r.text for r in pseudonyms.restore(hidden, "it's a key").collect()} == dict(enumerate(texts))
    assert pseudonyms.pseudonymise(empty, "k").count() == 0


def test_social_security_and_phone_numbers_stay_possible(spark):
    # Numbers made up for the test.
    valid = [f"{a:03}-{b:02}-{c:04}" for a, b, c in [(1, 1, 1), (665, 99, 9999), (667, 50, 5000), (899, 1, 9999), *((k, 7, k) for k in range(100, 600, 9))]]
    texts = valid + ["000-12-3456", "666-45-6789", "900-10-1000", "123-00-1234", "123-45-0000"] + [f"(2{k:02}) 555-0{k:03}" for k in range(99)]
    docs = frame(spark, texts)
    hidden = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "k").collect()}
    for k, text in enumerate(valid):
        area, group, serial = map(int, hidden[k].split("-"))
        assert 0 < area < 900 and area != 666 and group and serial and hidden[k] != text and len(hidden[k]) == 11
    assert [hidden[k] for k in range(len(valid), len(valid) + 5)] == texts[len(valid):len(valid) + 5]
    assert all(hidden[k][1] >= "2" for k in range(len(valid) + 5, len(texts))) and len(set(hidden.values())) == len(texts)
    assert {r.doc_id: r.text for r in pseudonyms.restore(pseudonyms.pseudonymise(docs, "k"), "k").collect()} == dict(enumerate(texts))


def test_similar_texts(spark, empty):
    texts = ODD + ["a", prose(1, 300), prose(1, 300).upper(), edited(prose(1, 300), 60), edited(prose(1, 300), 5), prose(2, 300)] + [prose(3, 50)] * 40
    got = {r.id: r for r in similar_texts.similar_classes(frame(spark, texts)).collect()}
    n = len(ODD)
    assert [got[k].class_id for k in range(n + 1)] == [0, 0, 0, 3, 4, 5, 6, 3]
    assert [got[n + k].class_id - n for k in range(1, 7)] == [1, 1, 1, 4, 5, 6]
    assert {got[k].class_id for k in range(n + 6, len(texts))} == {n + 6} and got[n + 6].n_copies == 39 and got[n + 1].n_links == 1
    assert similar_texts.similar_classes(empty).count() == 0


def test_repeated_rows_are_one_text(spark, tmp_path):
    import corpus_pipeline

    text = prose(1, 200)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text.replace("a", "e", 1)), (3, prose(2, 90)), (3, prose(2, 90)), (None, None), (None, None)], "doc_id long, text string")
    got = sorted((r.id or 0, r.class_id or 0, r.n_links) for r in similar_texts.similar_classes(docs).collect())
    assert got == [(0, 0, 0), (0, 0, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 3, 0), (3, 3, 0)]
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 3]


@pytest.mark.parametrize("block_texts", [1000, 60])
def test_links_in_a_large_group_of_near_copies(spark, monkeypatch, block_texts):
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", block_texts)
    base, r = prose(1, 200).split(), random.Random(1)
    texts = []
    for k in range(240):  # half of them close copies, half on either side of the threshold
        words = list(base)
        for n in r.sample(range(200), 1 + 3 * (k % 2)):
            words[n] = f"new{k}"
        texts.append(" ".join(words))
    grams = [{tuple(t.split()[k:k + 5]) for k in range(196)} for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in grams) - 1 for a in grams]
    got = {x.id: x for x in similar_texts.similar_classes(frame(spark, texts)).collect()}
    assert max(links) > 150 > min(links) and [got[k].n_links for k in range(len(texts))] == links
    assert {x.class_id for x in got.values()} == {0}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}
