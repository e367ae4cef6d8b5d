"""Connected components of a link table, as distributed joins.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) shorten every path until each node
hangs directly below the smallest id it can reach.  No step gathers a node's
neighbours in one place, so a node with very many links is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest of its neighbourhood."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return (
        both.filter("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    tied = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return tied.filter("high > low").union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id that has a link to another id.

    ``component`` is the smallest id reachable.  Links to itself and links
    with a null end are ignored; no links give no rows.
    """
    current = saved(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("high", "low")))
    before = None
    while (now := current.agg(state).head()[0]) != before:
        before = now
        if now[0] == 0:
            break
        current = saved(_small_star(_large_star(current)))
    roots = current.select(F.col("low").alias("id")).distinct()
    return current.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        roots.select("id", F.col("id").alias("component"))
    )
