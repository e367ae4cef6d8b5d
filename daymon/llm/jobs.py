"""Ready-made corpus jobs over a folder of tables.

Each job takes (spark, tables_dir), reads ``documents``, ``labels`` or
``embeddings`` from the folder and returns a DataFrame.  Tokenizer jobs use the
model ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import encoding, filter_audit, jaccard_groups, languages, mixing, near_duplicates, neighbours, quality, repeated_passages, toxicity
from . import token_counts as counting
from .common import fold

#: Score from which on a document counts as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, to plan budgets without storing encodings."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return counting.token_counts(docs, tokenizer_model()).select("doc_id", "n_tokens")


def toxicity_grammar(spark: SparkSession, tables_dir: str) -> toxicity.Grammar:
    """The grammar learned on two of three folds of the labelled documents."""
    labels = _table(spark, tables_dir, "labels").filter(fold(F.col("doc_id"), 3) != 1).select("doc_id", "toxic")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return toxicity.fit(docs.join(labels, "doc_id"), key_col="text_key")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, with a fold held out to measure how well it works."""
    docs = _table(spark, tables_dir, "documents")
    score = toxicity.toxicity(F.col("text"), toxicity_grammar(spark, tables_dir))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of sources takes from each document."""
    plan = mixing.mixing_plan(_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that occurred before, each with the document that has them first."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents")).drop("text_key")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = encoding.encode(docs, tokenizer_model(), same_col="round_trip")
    return ids.select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "round_trip")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether it is fit to train on."""
    return quality.judge(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, with a fold held out to measure how well it works."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = languages.fit(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def shingle_set_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return jaccard_groups.jaccard_groups(_table(spark, tables_dir, "documents"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source under every order of them."""
    return filter_audit.audit_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
