"""Text positivity check: TF-IDF features, seeded split, forest, AUC, importances.

Can the advert text alone tell dealers from private sellers?  If a model
separates them almost perfectly, the two groups barely overlap and price
comparisons between them rest on extrapolation.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.operators.forests import dealt_by_id
from tasador.operators.quantiles import ranked_values
from tasador.sources import write_snapshot

TOKEN_RE = r"[\p{L}\p{N}_]{2,}"


def terms_of(text: Column) -> Column:
    """Lower-cased runs of 2+ word characters of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_RE), 0)


def _one_text_per_id(texts: DataFrame) -> DataFrame:
    """Texts (id, text) with those of a repeated id joined; otherwise they stay where they are."""
    if not texts.groupBy("id").count().where("count > 1").limit(1).count():
        return texts
    return texts.groupBy("id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))


def tfidf_vectors(df: DataFrame, id_col: str, text_col: str, null_text: str, stop_words: DataFrame,
                  max_features: int = 300) -> tuple[DataFrame, DataFrame]:
    """TF-IDF of the ``max_features`` most frequent terms as one sparse vector per id, of length 1.

    weight = tf * (ln((1 + N) / (1 + df)) + 1).  Returns (id, weights) and the
    vocabulary (term, index), ordered by corpus count then term.  Terms are
    counted inside each text, so no (id, term) pairs are shuffled.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit(null_text)).alias("text"))
    terms = texts.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    terms = terms.join(stop_words.select(F.col("word").alias("term")).distinct(), "term", "left_anti")
    top = [r["term"] for r in terms.orderBy(F.col("n").desc(), F.col("term").asc()).limit(max_features).collect()]
    vocab = spark.createDataFrame(list(zip(top, range(len(top)))), "term string, index int")

    counter = CountVectorizerModel.from_vocabulary(top or [""], inputCol="terms", outputCol="counts")  # no term is empty
    counts = counter.transform(_one_text_per_id(texts).select("id", terms_of(F.col("text")).alias("terms"))).select("id", "counts")
    # stored, as both the document frequencies and the weights come from these counts
    counts = write_snapshot(spark, counts, "term_counts")
    n, found = texts.count(), IDF(inputCol="counts").fit(counts).docFreq
    idf = Vectors.dense([math.log((1 + n) / (1 + d)) + 1 for d in found])
    raw = ElementwiseProduct(scalingVec=idf, inputCol="counts", outputCol="raw").transform(counts)
    return Normalizer(inputCol="raw", outputCol="weights").transform(raw).where("id is not null").select("id", "weights"), vocab


def tfidf(df: DataFrame, id_col: str, text_col: str, null_text: str, stop_words: DataFrame,
          max_features: int = 300) -> tuple[DataFrame, DataFrame]:
    """The weights of :func:`tfidf_vectors` as rows (id, term, weight), and its vocabulary."""
    vectors, vocab = tfidf_vectors(df, id_col, text_col, null_text, stop_words, max_features)
    w = vectors.select("id", F.posexplode(vector_to_array("weights")).alias("index", "weight")).where("weight != 0")
    return w.join(F.broadcast(vocab), "index").select("id", "term", "weight"), vocab  # max_features rows at most


def split_assignment(ids: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """'train'/'test' per id from a seeded hash of the id (independent of partitioning)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1_000_000))
    return ids.select("id", F.when(bucket < int(test_share * 1_000_000), "test")
                      .otherwise("train").alias("split"))


def feature_vectors(ids: DataFrame, weights: DataFrame, vocab: DataFrame, size: int) -> DataFrame:
    """Feature vector per id (absent terms 0); ids without terms get zeros.

    ``weights`` holds one vector per id (id, weights) or one row per id and term (id, term, weight).
    """
    if "weights" not in weights.columns:
        per = weights.join(F.broadcast(vocab), "term").groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct(
            F.col("index").cast("int"), "weight"))).alias("__m"))
        dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                            lambda i: F.coalesce(F.try_element_at(F.col("__m"), i), F.lit(0.0)))
        weights = per.select("id", array_to_vector(dense).alias("weights"))
    x = ids.join(weights, "id", "left")
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), size))
    return x.withColumn("features", F.coalesce("weights", zeros)).drop("weights")


def fit_forest(train: DataFrame, num_trees: int = 100, max_depth: int = 10, seed: int = 42):
    """A forest for ``label`` from ``features``.

    Stored features may lie in a few small files, which one task would read, so the rows are dealt anew.
    """
    train = dealt_by_id(train, "id")
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                maxDepth=max_depth, seed=seed)
    return rf.fit(train)


def score(model, test: DataFrame) -> DataFrame:
    p = model.transform(test)
    return p.withColumn("score", vector_to_array("probability")[1])


def roc_auc(scores: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Exact AUC with ties counted half; one row n_pos, n_neg, auc.

    Negatives per distinct score get a distributed prefix sum (no
    single-partition window), so the number of negatives below each score
    is exact for any number of distinct scores.
    """
    s = scores.select(F.col(score_col).alias("s"), F.col(label_col).cast("int").alias("y"))
    per = s.groupBy("s").agg(F.count_if(F.col("y") == 1).alias("__pos"),
                             F.count_if(F.col("y") == 0).alias("__cnt"))
    ranked = ranked_values(per, [], "s", buckets=16)
    part = ranked.select((F.col("__pos") * (F.col("__rank_lo") + 0.5 * F.col("__cnt"))).alias("__a"),
                         "__pos", "__cnt")
    tot = part.agg(F.sum("__pos").alias("n_pos"), F.sum("__cnt").alias("n_neg"), F.sum("__a").alias("__a"))
    return tot.select(F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("__a") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def auc_verdict(auc) -> F.Column:
    """'alert' above 0.90 (groups barely overlap), 'healthy' below 0.85, else 'none'."""
    return F.when(auc > 0.90, "alert").when(auc < 0.85, "healthy").when(auc.isNotNull(), "none")
