"""What each filter of a chain removes, under every order of the filters.

A document that fails some of the filters is removed by whichever of them comes
first.  Documents are therefore counted by the set of filters that they fail,
and only these counts meet the orders.  In the lexicographic list of all
orders, those that begin alike are neighbours: the orders in which a given
beginning removes a document are one interval of ranks.  Each count is added at
the start of its intervals and taken off at their ends, and a running sum over
the ranks gives the removals of every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most filters whose orders are listed; each further one multiplies the result.
MOST_FILTERS = 7
COUNTS = ("removed", "good_lost", "toxic_lost")


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, first, end) for all sets of failed filters of ``n`` filters.

    In the orders of rank ``first`` to ``end - 1`` a document that fails the
    filters of ``mask`` (bit i: filter i) is removed at ``step``.
    """
    found = []
    for step in range(1, n + 1):
        width = factorial(n - step)
        for at, beginning in enumerate(permutations(range(n), step)):
            passed = sum(1 << i for i in beginning[:-1])
            last = 1 << beginning[-1]
            found += [(mask, step, at * width, (at + 1) * width) for mask in range(1, 1 << n) if mask & last and not mask & passed]
    return found


def audit_filters(docs: DataFrame, fails: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, zeros included.

    ``fails`` gives each filter's one-letter name and the condition under which
    a document fails it; ``part`` splits the documents, and ``good`` and
    ``toxic`` mark those whose loss is counted.  A null condition counts as
    false and a null part as the empty text.  Within the part, at its step of
    the order, a filter's row has these counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing it, but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, its removals summed over
    all orders.  No documents give no rows.
    """
    names = sorted(fails)
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters, not {len(names)}")
    spark = docs.sparkSession
    yes = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    mask = sum((yes(fails[name]) * (1 << i) for i, name in enumerate(names)), F.lit(0))
    masks = (
        docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"), yes(good).alias("good"), yes(toxic).alias("toxic"))
        .groupBy("part", "mask").agg(F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))
    )
    intervals = spark.createDataFrame(removal_intervals(len(names)), "mask long, step int, first int, end int")
    ends = F.inline(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = (
        masks.join(F.broadcast(intervals), "mask").select("part", "step", *COUNTS, ends)
        .groupBy("part", "step", "rank").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTS))
    )

    orders = ["".join(order) for order in permutations(names)]
    steps = [(rank, order, step, name) for rank, order in enumerate(orders) for step, name in enumerate(order, 1)]
    grid = spark.createDataFrame(steps, "rank int, filter_order string, step int, filter string")
    parts = masks.groupBy("part").agg(
        F.sum("removed").alias("documents"),
        *(F.sum(F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col("removed")).otherwise(0)).alias(f"fails_{i}") for i in range(len(names))),
        *(F.sum(F.when(F.col("mask") == 1 << i, F.col("removed")).otherwise(0)).alias(f"only_{i}") for i in range(len(names))),
    )
    each = F.inline(F.array(*(F.struct(F.lit(n).alias("filter"), F.col(f"fails_{i}").alias("failing"), F.col(f"only_{i}").alias("unique_fails")) for i, n in enumerate(names))))
    rows = parts.select("part", "documents", each).join(F.broadcast(grid), "filter").join(changes, ["part", "step", "rank"], "left")

    over_ranks = Window.partitionBy("part", "step").orderBy("rank")
    summed = rows.select(
        "part", "filter_order", "step", "filter", "documents", "failing", "unique_fails",
        *(F.coalesce(F.sum(c).over(over_ranks), F.lit(0)).alias(c) for c in COUNTS),
    )
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return summed.select(
        "part", "filter_order", "step",
        (F.col("documents") - so_far).alias("kept"), "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def text_filters(text: Column) -> dict[str, Column]:
    """Four usual filters of texts: short, repetitive, in capitals, with signs of markup; null is the empty text."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` per source for the four text filters and E, a copy of a smaller id's text.

    ``docs`` has doc_id, text and source, ``labels`` has doc_id, quality and
    toxic.  A document without an id is no copy, and rows that repeat one are
    none of each other.  Texts are told apart by two 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select(
        "doc_id", "source", F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"),
        *(fails.alias(f"fails_{name}") for name, fails in text_filters(F.col("text")).items()),
    )
    texts = docs.select("doc_id", F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"))
    first = texts.groupBy("key", "key2").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    joined = marked.join(first, ["key", "key2", "doc_id"], "left").join(known, "doc_id", "left")
    fails = {name: F.col(f"fails_{name}") for name in "ABCD"} | {"E": F.col("doc_id").isNotNull() & F.col("first").isNull()}
    return audit_filters(joined, fails, F.col("source"), F.col("quality") == 1, F.col("toxic") == 1)
