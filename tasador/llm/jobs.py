"""The operators of this package applied to the whole ``documents`` and ``pages`` tables."""

from __future__ import annotations

import os
import secrets
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import bk_forest, decontaminate, html_content, importance, interpolated_lm, merkle, passages, piece_scan, pseudonyms, quality_rules, quality_trees, secret_scan, similar_texts
from tasador.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a bigram model learned from six of seven folds."""
    scores = interpolated_lm.score_texts(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, mark the rules it breaks and say whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    toxic = quality_rules.toxic_words(docs, _table(spark, data_dir, "labels"))
    ledger = quality_rules.rule_ledger(docs, toxic=toxic)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("polite-2").alias("kept"),
                         "n_upper", "n_lines", "n_insults", "failed",
                         F.lit(quality_rules.list_version(toxic)).alias("toxic_list"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document, with a checksum of what the patterns alone find."""
    docs = _table(spark, data_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs)).withColumn("known", F.expr("filter(spans, x -> x.kind != 'random')"))
    return found.select(F.col("id").alias("doc_id"),
                        *(F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]),
                        F.sha2(secret_scan.written("known"), 256).alias("base_sha256"), secret_scan.written("spans").alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with trees learned from two of three folds."""
    docs = _table(spark, data_dir, "documents")
    trees = quality_trees.train(docs, _table(spark, data_dir, "labels").where(_fold(3) != 1), "quality")
    scores = quality_trees.score(docs.select("doc_id", "text"), trees, to="score")
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold passages of the benchmark."""
    leaks = decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = _table(spark, data_dir, "pages")
    texts = html_content.extract(pages.select("page_id", "url", "html"), html_content.train(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def tokenizer_model(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document with SentencePiece and check that decoding restores it."""
    ids = piece_scan.encode(_table(spark, data_dir, "documents"), tokenizer_model(model_path))
    return ids.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "restored", "ids")


def pseudonymous_texts(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Replace the personal data of every document by pseudonyms of the same format.

    Without a key, in the argument or in PSEUDONYM_KEY, a new one is drawn, and
    the pseudonyms can neither be taken back nor compared with another run's.
    """
    key = key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)
    texts = pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)
    return texts.select("doc_id", *(F.expr(f"cast(size(filter(found, x -> x = '{kind}')) as long)").alias(f"n_{kind}") for kind in pseudonyms.PATTERNS), "text")


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return similar_texts.similar_classes(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def shared_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that each document shares with an earlier one."""
    found = passages.shared_passages(_table(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "source_id": "source_doc_id"})


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark and draw a twentieth of them."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against one root, and show that the proofs notice texts that lost their capitals."""
    def leaf(text: Column) -> Column:
        return merkle.digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)

    plain = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return merkle.manifest(_table(spark, data_dir, "documents"), "doc_id", "source", leaf(F.col("text")), F.when(_fold(5) == 0, leaf(plain)))


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near-duplicates that it belongs to."""
    found = bk_forest.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
