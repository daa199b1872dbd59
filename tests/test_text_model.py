"""Text positivity pieces: exact AUC, TF-IDF weights, and held-out separation on planted text."""

import math
import random

from pyspark.sql import functions as F

from tasador.operators import text_model as M


def test_auc_golden(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "score double, label int")
    r = M.roc_auc(df).first()
    assert (r["n_pos"], r["n_neg"], r["auc"]) == (2, 2, 0.875)
    empty = spark.createDataFrame([(0.3, 1)], "score double, label int")
    assert M.roc_auc(empty).first()["auc"] is None


def test_tfidf_weights(spark):
    docs = spark.createDataFrame([(1, "Auto auto rojo"), (2, "auto azul y"), (3, None)], "id long, d string")
    stop = spark.createDataFrame([("y", "base")], "word string, word_set string")
    w, vocab = M.tfidf(docs, "id", "d", "sin_descripcion", stop, max_features=300)
    got = {(r["id"], r["term"]): r["weight"] for r in w.collect()}
    n = 3
    idf = {t: math.log((1 + n) / (1 + df)) + 1 for t, df in
           {"auto": 2, "rojo": 1, "azul": 1, "sin_descripcion": 1}.items()}
    raw1 = {"auto": 2 * idf["auto"], "rojo": idf["rojo"]}
    norm1 = math.sqrt(sum(v * v for v in raw1.values()))
    assert abs(got[(1, "auto")] - raw1["auto"] / norm1) < 1e-12
    assert abs(got[(3, "sin_descripcion")] - 1.0) < 1e-12
    assert (2, "y") not in got
    assert {r["term"] for r in vocab.collect()} == {"auto", "rojo", "azul", "sin_descripcion"}


def test_planted_signal_separates_and_shuffled_labels_do_not(spark):
    # made-up descriptions: dealers favour some phrases, private sellers others
    rng = random.Random(5)
    common = ["motor", "rojo", "llantas", "bluetooth", "aire", "papeles"]
    rows = []
    for i in range(600):
        dealer = i % 2
        words = rng.sample(common, 3) + [rng.choice(["financiamiento", "garantia"] if dealer else ["vendo", "urgente"])]
        rows.append((i, " ".join(words), dealer))
    docs = spark.createDataFrame(rows, "id long, d string, label int")
    stop = spark.createDataFrame([], "word string, word_set string")
    w, vocab = M.tfidf(docs, "id", "d", "sin_descripcion", stop)
    size = vocab.count()
    split = M.split_assignment(docs.select("id"))

    def auc(labels):
        feats = M.feature_vectors(labels.join(split, "id"), w, vocab, size)
        model = M.fit_forest(feats.where(F.col("split") == "train"))
        return M.roc_auc(M.score(model, feats.where(F.col("split") == "test"))).first()["auc"]

    assert auc(docs.select("id", "label")) > 0.95
    shuffled = spark.createDataFrame([(i, rng.randint(0, 1)) for i in range(600)], "id long, label int")
    assert 0.3 < auc(shuffled) < 0.7


def test_vectors_join_texts_of_a_repeated_id(spark):
    docs = spark.createDataFrame([(1, "auto rojo"), (1, "Auto azul"), (2, "y"), (None, "rojo"), (3, None)], "id long, d string")
    stop = spark.createDataFrame([("y", "base"), ("sin_texto", "base")], "word string, word_set string")
    vectors, vocab = M.tfidf_vectors(docs, "id", "d", "sin_texto", stop)
    assert [r["term"] for r in vocab.orderBy("index").collect()] == ["auto", "rojo", "azul"]
    got = {r["id"]: r["weights"].toArray().tolist() for r in vectors.collect()}
    raw = [2 * (math.log(6 / 2) + 1), math.log(6 / 3) + 1, math.log(6 / 2) + 1]
    norm = math.sqrt(sum(v * v for v in raw))
    assert set(got) == {1, 2, 3} and got[2] == got[3] == [0, 0, 0]
    assert all(abs(a - b / norm) < 1e-12 for a, b in zip(got[1], raw))
