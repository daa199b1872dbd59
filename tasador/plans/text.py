"""Text positivity diagnostics over advert descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.functions.flags import dealer_flag
from tasador.operators import stats as S
from tasador.operators import text_model as M
from tasador.sources import read_table, write_snapshot

PASSES = {1: (["base"], "sin_descripcion"), 2: (["base", "sales"], "")}


def _stop(spark, data_dir, sets):
    return read_table(spark, data_dir, "stop_words").where(F.col("word_set").isin(sets))


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of the 300 most frequent description terms per advert."""
    autos = read_table(spark, data_dir, "autos")
    w, _ = M.tfidf(autos, "id", "descripcion", "sin_descripcion", _stop(spark, data_dir, ["base"]))
    return w


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the stored advert ids."""
    return M.split_assignment(read_table(spark, data_dir, "autos").select("id").distinct())


def text_model_run(spark: SparkSession, data_dir: str, stop_sets, null_text: str):
    """Features, split, fitted forest and held-out scores of one pass."""
    autos = read_table(spark, data_dir, "autos").select("id", "descripcion", "tipo_vendedor")
    weights, vocab = M.tfidf_vectors(autos, "id", "descripcion", null_text, _stop(spark, data_dir, stop_sets))
    vocab = write_snapshot(spark, vocab, "text_vocabulary")
    size = max(vocab.count(), 1)
    labels = autos.select("id", dealer_flag("tipo_vendedor", "c").alias("label"))
    split = M.split_assignment(labels.select("id"))
    feats = M.feature_vectors(labels.join(split, "id"), weights, vocab, size)
    feats = write_snapshot(spark, feats.select("id", "label", "split", "features"), "text_features")
    train, test = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test")
    labels = [r["label"] for r in train.select("label").distinct().collect()]  # 0, 1 or both
    model = M.fit_forest(train) if len(labels) > 1 else None
    scored = M.score(model, test) if model else test.withColumn("score", F.lit(float(sum(labels))))
    scores = scored.select("id", F.col("label").alias("es_automotora"), "score")
    return feats, vocab, model, scores


def top_terms_of(spark, model, vocab: DataFrame, k: int = 20) -> DataFrame:
    """The terms with the highest importance; without a model (one label) all have none."""
    imp = model.featureImportances.toArray().tolist() if model else []  # one number per vocabulary term
    imps = spark.createDataFrame([(i, float(v)) for i, v in enumerate(imp)], "index int, importance double")
    j = vocab.join(imps, "index", "left").withColumn("importance", F.coalesce("importance", F.lit(0.0)))
    top = j.orderBy(F.col("importance").desc(), F.col("term").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("term").asc()))
                      .cast("int").alias("rank"), "term", "importance")


def text_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probability that an advert is a dealer's, from its description alone."""
    return text_model_run(spark, data_dir, ["base"], "sin_descripcion")[3]


def roc_auc_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the text propensity scores with the overlap verdict."""
    scores = text_propensity_scores(spark, data_dir)
    a = M.roc_auc(scores, "score", "es_automotora")
    return a.select("n_pos", "n_neg", "auc", M.auc_verdict(F.col("auc")).alias("verdict"))


def top_text_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The description terms the text forest relies on most."""
    _, vocab, model, _ = text_model_run(spark, data_dir, ["base"], "sin_descripcion")
    return top_terms_of(spark, model, vocab, k)


def text_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text positivity check with basic and with extended stop words.

    Each pass also stores its score histograms and density curves per label
    as chart tables next to the results.
    """
    rows = []
    for p, (sets, null_text) in PASSES.items():
        feats, vocab, model, scores = text_model_run(spark, data_dir, sets, null_text)
        scores = write_snapshot(spark, scores, f"text_scores_pass{p}")
        write_snapshot(spark, S.histogram(scores, ["es_automotora"], "score", 30), f"text_hist_pass{p}")
        write_snapshot(spark, S.density_curve(scores, ["es_automotora"], "score", 200),
                       f"text_density_pass{p}")
        a = M.roc_auc(scores, "score", "es_automotora").first()
        n = feats.groupBy("split").count().collect()
        counts = {r["split"]: r["count"] for r in n}
        terms = [r["term"] for r in top_terms_of(spark, model, vocab).orderBy("rank").collect()]
        auc = a["auc"]
        verdict = None if auc is None else ("alert" if auc > 0.90 else "healthy" if auc < 0.85 else "none")
        rows.append((p, counts.get("train", 0), counts.get("test", 0), auc, verdict, terms))
    return spark.createDataFrame(rows, "pass int, n_train bigint, n_test bigint, auc double, "
                                       "verdict string, top_terms array<string>")
