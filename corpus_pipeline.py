"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept and returns a
DataFrame; ``run`` writes every result as Parquet in the shared folder and
reads it again, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import decontaminate, jobs, piece_scan, quality_trees, secret_scan, similar_texts
from tasador.sources.tables import table_path, write_snapshot


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that trees learned from the labels reject."""
    trees = quality_trees.train(docs, spark.read.parquet(table_path(sf_dir, "labels")), "quality")
    return quality_trees.score(docs, trees, to="__quality").where("__quality >= 0.5").drop("__quality")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates.

    Rows without an id can't be told apart from others and stay.
    """
    classes = write_snapshot(spark, similar_texts.similar_classes(docs), "text_classes")
    if classes.where("id is not null").groupBy("id").count().where("count > 1").limit(1).count():
        docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).unionAll(docs.where("doc_id is null"))
    return docs.join(classes.where("id != class_id").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret and count the characters anew."""
    masked = secret_scan.redact(docs, secret_scan.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_scan.encode(docs, jobs.tokenizer_model()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_snapshot(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
