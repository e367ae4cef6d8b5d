"""Groups of documents whose sets of word shingles are alike.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold, and linked documents form groups.  The links are found by
prefix filtering: with all shingles of the corpus in one order, two sets that
are alike must share a shingle among the first few of each.  The work falls
into steps that each leave less for the next:

1. Copies are told by a hash of their set and count as one from there on.
2. A set whose shingles mostly occur nowhere else can be like no other.  Such
   sets are left out, first by a quarter of all shingles, then by all of those
   that remain.
3. What is left is put in several orders, all rarest first.  A pair is a
   candidate if it shares a shingle in the prefixes of every order.
4. Sets are first compared with the most ordinary one that they share a prefix
   shingle with, which joins a large group of near copies by one comparison
   each.  Then only pairs across different groups are left to compare.

Every pair that could still join two groups is compared, so no group is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_few, saved
from .components import connected_components
from .shingles import mixed, shingle_set

#: Orders of the shingles whose prefixes a pair must share.
ORDERS = 3
#: Shares of all shingles that the two rounds of leaving out lonely sets look at.
SHARES = (0.25, 1.0)
#: Rows of two numbers at most that are broadcast: 16 MB.
FEW = 1_000_000
#: Shingles that a worker hands over at once.
ROWS_AT_ONCE = 1 << 18


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set, from its sorted hashes."""
    places = np.arange(1, 2 * shingles.size, 2, dtype=np.uint64)
    return int(mixed((mixed(shingles) * places).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _sets(text: Column, words: int) -> Column:
    """Struct of a text's set ``key`` (null without words) and the set's size ``n``."""

    @F.pandas_udf("key long, n long")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, words) for t in texts]
            keys = pd.array([set_key(s) if s.size else None for s in sets], dtype="Int64")
            yield pd.DataFrame({"key": keys, "n": [s.size for s in sets]})

    return measured(text)


def _shingles(texts: DataFrame, words: int, share: float) -> DataFrame:
    """(key, token) for a share of all shingles, the same ones in every text."""
    limit = np.uint64(min(int(share * (1 << 64)), (1 << 64) - 1))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, tokens, rows = [], [], 0
        for batch in batches:
            for text in batch["text"]:
                found = shingle_set(text, words)
                if found.size:
                    keys.append(set_key(found))
                    tokens.append(found[: np.searchsorted(found, limit, "right")])
                    rows += tokens[-1].size
                if rows >= ROWS_AT_ONCE:
                    yield _frame(keys, tokens)
                    keys, tokens, rows = [], [], 0
        if keys:
            yield _frame(keys, tokens)

    return texts.select("text").mapInPandas(listed, "key long, token long")


def _frame(keys: list[int], tokens: list[np.ndarray]) -> pd.DataFrame:
    sizes = [t.size for t in tokens]
    return pd.DataFrame({"key": np.repeat(np.array(keys, np.int64), sizes), "token": np.concatenate(tokens).view(np.int64)})


def _most_absent(n: Column, percent: int) -> Column:
    """How many of a set's ``n`` shingles a similar set may lack at most."""
    return n - F.ceil(n * percent / 100).cast("long")


def _sociable(sets: DataFrame, texts: DataFrame, words: int, share: float, percent: int) -> DataFrame:
    """The sets that have few enough shingles of their own to be like another."""
    owners = _shingles(texts, words, share).groupBy("token").agg(F.min("key").alias("key"), F.max("key").alias("last"))
    lonely = owners.filter("key = last").groupBy("key").agg(F.count("*").alias("own"))
    return sets.join(lonely, "key", "left").filter(F.coalesce("own", F.lit(0)) <= _most_absent(F.col("n"), percent)).drop("own")


def _ranked(order: int) -> Column:
    """The shared shingles with their rank in one of the orders: rare ones first, equally rare ones by a hash."""
    return F.transform("shared", lambda s: F.struct(s.often, F.xxhash64(s.token, F.lit(order)), s.token.alias("token")))


def _ordered(shared: DataFrame, percent: int) -> DataFrame:
    """One row per set with its ``tokens``, its ``prefixes`` in each order and how ``ordinary`` it is.

    Shingles that no other set has come first in every order and are not listed.
    """
    listed = shared.groupBy("key", "n").agg(
        F.collect_list(F.struct("often", "token")).alias("shared"), (F.sum("often") / F.first("n")).alias("ordinary")
    )
    own = F.col("n") - F.size("shared")
    room = F.greatest(F.lit(0), _most_absent(F.col("n"), percent) + 1 - own).cast("int")
    prefixes = [F.slice(F.array_sort(_ranked(order)), F.lit(1), room).getField("token") for order in range(ORDERS)]
    return listed.select("key", "n", "ordinary", own.alias("own"), F.col("shared.token").alias("tokens"), F.array(*prefixes).alias("prefixes"))


def _can_match(a: str, b: str, percent: int) -> Column:
    """Whether sizes and places of a common prefix shingle allow two sets to be alike."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    common = F.ceil((na + nb) * percent / (100 + percent))
    return (
        (na * 100 >= nb * percent) & (nb * 100 >= na * percent)
        & (F.col(f"{a}.place") <= na - common) & (F.col(f"{b}.place") <= nb - common)
    )


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share a prefix shingle in every order and reach the similarity."""
    side = sets.select("key", "n", "tokens", "prefixes")
    met = (
        pairs.join(side.select(F.col("key").alias("a"), F.struct("n", "tokens", "prefixes").alias("left")), "a")
        .join(side.select(F.col("key").alias("b"), F.struct("n", "tokens", "prefixes").alias("right")), "b")
    )
    for order in range(ORDERS):
        met = met.filter(F.arrays_overlap(F.col("left.prefixes")[order], F.col("right.prefixes")[order]))
    common = F.size(F.array_intersect("left.tokens", "right.tokens"))
    return met.filter(common * 100 >= (F.col("left.n") + F.col("right.n") - common) * percent).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the same groups as all pairs of similar sets would."""
    first = F.posexplode(F.col("prefixes")[0]).alias("at", "token")
    filed = saved(sets.select("key", "n", "ordinary", "own", first).withColumn("place", F.col("own") + F.col("at")).drop("own", "at"))
    member = F.struct("key", "n", "place")
    leaders = filed.groupBy("token").agg(F.max_by(member, F.struct("ordinary", "key")).alias("lead"), F.max(F.struct("ordinary", "key")).alias("rank"))
    led = filed.alias("m").join(leaders, "token").filter("m.key != lead.key").filter(_can_match("m", "lead", percent))
    near = saved(_alike(led.groupBy(F.col("m.key").alias("a")).agg(F.max_by("lead.key", "rank").alias("b")), sets, percent))

    joined = saved(connected_components(near).toDF("key", "part"))
    placed = filed.join(joined, "key", "left").withColumn("part", F.coalesce("part", "key")).drop("ordinary")
    parts = placed.groupBy("token", "part").count().groupBy("token").agg(F.max_by("part", "count").alias("main"), F.count("*").alias("parts"))
    open_ones = saved(placed.join(parts.filter("parts > 1"), "token").drop("parts"))
    across = (
        open_ones.filter("part != main").alias("x").join(open_ones.alias("y"), "token")
        .filter("x.part != y.part").filter(_can_match("x", "y", percent))
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
    )
    return near.union(_alike(across, sets, percent))


def jaccard_groups(docs: DataFrame, percent: int = 85, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    A document's set holds its different shingles of ``words`` words, with A-Z
    read as a-z; a text with fewer words is one shingle.  Two documents are
    linked when their sets have at least ``percent`` percent of their union in
    common.  ``component_id`` is the smallest id reachable over links, the
    document's own included.  A text without words, null included, has no
    shingles and is linked with nothing.  Rows that repeat an id give repeated
    rows.  A document with a null id links others like any other and gets the
    smallest id of its group, null if the group has none.  Shingles and sets
    are told apart by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    marked = saved(texts.select("id", "text_key", _sets(F.col("text"), words).alias("set")).select("id", "text_key", "set.*"))
    different = saved(marked.filter("key is not null").groupBy("key", "n").agg(F.min("id").alias("id"), F.min("text_key").alias("text_key")))
    left = different.select("key", "n", "text_key")
    for share in SHARES:
        left = saved(_sociable(left, texts, words, share, percent))
        texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
        texts = texts.join(broadcast_if_few(left.select("text_key"), FEW), "text_key", "left_semi")

    tokens = _shingles(texts.dropDuplicates(["text_key"]), words, 1.0)
    often = tokens.groupBy("token").agg(F.count("*").alias("often")).filter("often > 1")
    sets = saved(_ordered(tokens.join(often, "token").join(left.select("key", "n"), "key"), percent))
    groups = saved(connected_components(_links(sets, percent)).toDF("key", "part"))
    named = different.join(groups, "key", "left").withColumn("part", F.coalesce("part", "key"))
    least = named.groupBy("part").agg(F.min("id").alias("component_id"))
    labels = named.join(least, "part").select("key", "component_id")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return marked.join(labels, "key", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
