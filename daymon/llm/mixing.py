"""Mixing document sources to target weights.

Every source has a weight and gets its share of a word budget, up to a limit
of repetitions.  What a source cannot use goes to the others by weight.  The
rate of a source is its target divided by its size; a document is taken
``floor(rate)`` times, plus once more with a probability equal to the rest,
decided by a hash of its id, so that a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, broadcast_if_few, saved, uniform

WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has a row per source.  Sources in code-point order, null last,
    take the weights in turn.  Targets sum to ``share`` times all words, and
    none is above ``most`` times its source's size.

    A source is at its limit if that limit is below its weight's share of what
    the sources with lower limits (per weight) leave over.  Running sums find
    them all in one pass.  The windows hold one row per source, not documents.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (order - 1) % len(weights) + 1)
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = tightest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (
        F.sum("source_size").over(everything) * share
        - F.sum("limit").over(tightest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        + F.col("limit")
    )
    level = left / F.sum("weight").over(tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = limits.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * common)
    return levelled.withColumn("target", target).select("source", "source_size", "target")


def mixing_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every document with the number of times the mix takes it.

    Returns ``doc`` (the whole input row), ``size`` (its words), its source's
    ``source_size`` and ``target``, and ``copies``.  Documents without words
    are taken by the same rule and add nothing to the mix; sources without
    words have target 0.  Null sources form one source.  Rows that repeat an
    id and its text are decided alike.
    """
    sized = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_key"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rated = saved(targets).select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )
    more = uniform(F.col("id"), F.col("text_key"), seed=seed) < F.col("rate") - F.floor("rate")
    return sized.join(broadcast_if_few(rated), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "size", "source_size", "target", (F.floor("rate") + more.cast("long")).alias("copies")
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents: each row as often as the plan takes it, columns unchanged."""
    plan = mixing_plan(docs, **settings).filter("copies > 0")
    return plan.select("doc", F.explode(F.expr("array_repeat(0, int(copies))"))).select("doc.*")
