"""Nearest neighbours by inner product, with vectors dropped early.

Vectors are divided into lists around centroids, and a query visits the lists
whose centroids are closest to it.  How many it must visit depends on the data,
so it is measured: a few queries are compared with all rows, and the number of
lists is the least that holds enough of their true neighbours.

Within a list, vectors are compared column block by column block.  All vectors
are first turned by one random rotation, after which the columns read so far
behave like a random sample of all: the cosine over the columns still unread is
close to the cosine over those read, with a spread known from their numbers.  A
vector is dropped as soon as reaching the query's bar would need an improbable
cosine.  Survivors are measured exactly.  The bar comes from a sample of all
rows: a score that some more than k rows of the visited lists reach.

Large lists are split into cells of bounded numbers of rows and queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved, uniform

#: Vectors that centroids are fitted on and queries that the number of visits is measured with, at most about.
SAMPLE, MEASURED = 20_000, 200
#: Rows aimed at in a list, lists at most, and rows and queries of a cell on average at most.
LIST_ROWS, LISTS, CELL_ROWS, CELL_QUERIES = 4_000, 4_096, 10_000, 2_000
#: Share of true neighbours that the visited lists must hold.
RECALL = 0.97
#: Standard deviations above which a cosine counts as improbable.
DEVIATIONS = 2.5
COLUMNS = 16
#: Sampled rows beyond k that reach the bar, since a few rows may be dropped by mistake.
SPARE = 5


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _closest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The closest centroid of each vector, some vectors at a time."""
    half = (centroids**2).sum(axis=1) / 2
    return np.concatenate([(vectors[at : at + 1024] @ centroids.T - half).argmax(axis=1) for at in range(0, len(vectors), 1024)])


def _centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """K-means from evenly spaced rows of the sample."""
    found = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(8):
        own = _closest(sample, found)
        sizes = np.bincount(own, minlength=count)
        sums = np.zeros_like(found)
        np.add.at(sums, own, sample)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products in double precision, each row summed in the same order."""
    return (rows * query).sum(axis=1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_cell(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, rotation: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, ids, scores) of each query's k best rows that reach its bar, its own excluded."""
    size = rows.shape[1]
    turned, asked = rows @ rotation, queries @ rotation
    ends = [*range(COLUMNS, size, COLUMNS), size]
    lengths = lambda x: [(np.sqrt((x[:, :end] ** 2).sum(axis=1)) + 1e-300, np.sqrt((x[:, end:] ** 2).sum(axis=1))) for end in ends]
    by_row, by_query = lengths(turned), lengths(asked)
    for first in range(0, len(queries), 256):
        opening = asked[first : first + 256, : ends[0]] @ turned[:, : ends[0]].T
        for n, partial in enumerate(opening, first):
            alive = np.arange(len(rows))
            for block, (end, (read, unread), (asked_read, asked_unread)) in enumerate(zip(ends, by_row, by_query, strict=True)):
                if block:
                    start = ends[block - 1]
                    partial = partial + turned[alive, start:end] @ asked[n, start:end]
                spread = DEVIATIONS * np.sqrt(1 / end + 1 / max(size - end, 1))
                likeness = np.minimum(partial / (read[alive] * asked_read[n]) + spread, 1)
                hope = partial + likeness * unread[alive] * asked_unread[n] >= bars[n] - 1e-9
                alive, partial = alive[hope], partial[hope]
            alive = alive[ids[alive] != query_ids[n]]
            scores = exact_scores(rows[alive], queries[n])
            top = _best(ids[alive], scores, k)
            yield query_ids[n], ids[alive][top], scores[top]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest rows of each query row: (query_id, rank, id, score).

    ``is_query`` selects the query rows by a condition on ``id``.  Nearness is
    the inner product, summed in double precision; ties go to the smaller id.
    A query's own row is no candidate.  If there are fewer than k candidates,
    all are returned.  Vectors that are null, zero, not finite, or of another
    length than most take no part, nor do rows without an id.  Rows that repeat
    an id with its vector count once.  No usable vectors give no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    total, size = rows.agg(F.count("*"), F.mode(F.size("vector"), deterministic=True)).head()
    empty = "query_id long, id long, score double"
    if not total:
        return _ranked(vectors.sparkSession.createDataFrame([], empty), k).select("query_id", "rank", "id", "score")
    rows = rows.filter(F.size("vector") == size)
    lists = max(1, min(LISTS, total // LIST_ROWS))
    picked = rows.filter(uniform(F.col("id"), seed=5) < min(1.0, SAMPLE / total)).orderBy("id").limit(2 * SAMPLE).toPandas().drop_duplicates("id")
    if not len(picked):
        picked = rows.orderBy("id").limit(SAMPLE).toPandas().drop_duplicates("id")
    sample_ids, sample = picked["id"].to_numpy(), _stack(picked["vector"])
    centroids = _centroids(sample, lists)
    sample_lists = _closest(sample, centroids)
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            yield batch.assign(list=_closest(_stack(batch["vector"]), centroids).astype("int32"))

    kind = vectors.schema[vector_col].dataType.simpleString()
    located = saved(rows.mapInPandas(placed, f"id long, vector {kind}, list int"))
    queries = located.filter(is_query).select("id", "vector")
    visits = _visits_needed(located, queries, centroids, k)
    if not visits:
        return _ranked(vectors.sparkSession.createDataFrame([], empty), k).select("query_id", "rank", "id", "score")

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            for first in range(0, len(batch), 256):
                some = batch.iloc[first : first + 256]
                vectors = _stack(some["vector"])
                order = np.argsort(-(vectors @ centroids.T), axis=1, kind="stable")[:, :visits]
                bars = []
                for own, vector, close, seen in zip(some["id"], vectors, vectors @ sample.T, order, strict=True):
                    visited = np.zeros(lists, bool)
                    visited[seen] = True
                    close[(sample_ids == own) | ~visited[sample_lists]] = -np.inf
                    leading = np.argpartition(-close, min(k + SPARE, len(close)) - 1)[: k + SPARE]
                    leading = leading[close[leading] > -np.inf]
                    bars.append(exact_scores(sample[leading], vector).min() if len(leading) == k + SPARE else -np.inf)
                yield some.assign(lists=list(order.astype("int32")), bar=bars)

    wanted = saved(queries.mapInPandas(visiting, f"id long, vector {kind}, lists array<int>, bar double"))
    asked = wanted.select("id", "vector", "bar", F.explode("lists").alias("list"))
    # One row per list, of which there are at most LISTS.
    cells = (
        located.groupBy("list").agg(F.ceil(F.count("*") / CELL_ROWS).alias("down"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("across")), "list")
    )
    part = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = located.join(F.broadcast(cells), "list").withColumn("x", part("down")).withColumn("y", every("across"))
    right = asked.join(F.broadcast(cells), "list").withColumn("y", part("across")).withColumn("x", every("down"))

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        candidates, wanted = candidates.drop_duplicates("id"), wanted.drop_duplicates("id")
        if not len(candidates) or not len(wanted):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        found = search_cell(candidates["id"].to_numpy(), _stack(candidates["vector"]), wanted["id"].to_numpy(), _stack(wanted["vector"]), wanted["bar"].to_numpy(), rotation, k)
        return pd.concat([pd.DataFrame({"query_id": q, "id": i, "score": s}) for q, i, s in found])

    key = ["list", "x", "y"]
    candidates, asking = left.select(*key, "id", "vector"), right.select(*key, "id", "vector", "bar")
    found = candidates.groupBy(key).cogroup(asking.groupBy(key)).applyInPandas(search, empty)
    return _ranked(found, k).select("query_id", "rank", "id", "score")


def _visits_needed(located: DataFrame, queries: DataFrame, centroids: np.ndarray, k: int) -> int:
    """How many lists a query must visit, measured by comparing some queries with all rows; 0 without queries."""
    total = queries.count()
    some = queries.filter(uniform(F.col("id"), seed=6) < min(1.0, MEASURED / max(total, 1))).limit(2 * MEASURED).toPandas()
    if not len(some):
        some = queries.limit(MEASURED).toPandas()
    if not len(some):
        return 0
    asked, asked_ids = _stack(some["vector"]), some["id"].to_numpy()

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            ids, lists = batch["id"].to_numpy(), batch["list"].to_numpy()
            scores = np.where(ids[:, None] == asked_ids, -np.inf, _stack(batch["vector"]) @ asked.T)
            for n, query_id in enumerate(asked_ids):
                top = _best(ids, scores[:, n], k)
                yield pd.DataFrame({"query_id": query_id, "id": ids[top], "score": scores[top, n], "list": lists[top]})

    true = _ranked(located.mapInPandas(compared, "query_id long, id long, score double, list int").filter("score > double('-infinity')"), k).toPandas()
    if not len(true):
        return len(centroids)
    places = np.argsort(np.argsort(-(asked @ centroids.T), axis=1, kind="stable"), axis=1)
    row = {query_id: n for n, query_id in enumerate(asked_ids)}
    needed = np.sort([places[row[q], at] for q, at in zip(true["query_id"], true["list"], strict=True)])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1
