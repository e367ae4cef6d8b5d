"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes every stage's result as Parquet to the session's shared checkpoint
folder and reads it again for the next one, so a lost executor costs no more
than the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymon.llm import encoding, jobs, mixing, near_duplicates, repeated_passages, toxicity
from daymon.sources.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    grammar = jobs.toxicity_grammar(spark, tables_dir)
    return docs.filter(toxicity.toxicity(F.col("text"), grammar) < jobs.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passages that repeat across them kept once."""
    return repeated_passages.remove_repeated_passages(docs, length_col="n_chars" if "n_chars" in docs.columns else None)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source reaches its target share."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the mixed documents."""
    return encoding.encode(docs, jobs.tokenizer_model()).select("doc_id", "source", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{new_run_dir(spark, name.replace(' ', '-'))}/documents"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
