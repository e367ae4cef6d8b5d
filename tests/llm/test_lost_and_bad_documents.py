"""Documents that share or lack an id, bad texts under a label of their own, and neighbours beyond the sample."""

import numpy as np
from pyspark.sql import functions as F

from daymon.llm import languages, mixing, near_duplicates, neighbours, quality

from .test_corpus import prose


def test_different_texts_that_share_an_id_all_stay(spark):
    rows = [(1, prose(1)), (1, prose(2)), (2, prose(3)), (2, prose(3))]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))


def test_documents_without_an_id_join_groups(spark, monkeypatch):
    # Fingerprints 1, 7 and 31 are two bits apart in turn; the middle document has no id.
    prints = {"a": 1, "b": 7, "c": 31, "d": 7 << 40}
    monkeypatch.setattr(near_duplicates, "fingerprints", lambda text, words: F.create_map(*(F.lit(x) for kv in prints.items() for x in kv))[text].cast("long"))
    docs = spark.createDataFrame([(5, "a"), (None, "b"), (3, "c"), (None, "d"), (None, "d")], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(((r["fingerprint"], r["component_id"]) for r in got), key=str) == sorted([(1, 3), (7, 3), (31, 3), (7 << 40, None), (7 << 40, None)], key=str)
    assert sorted(map(str, (r["doc_id"] for r in near_duplicates.keep_one_per_group(docs).collect()))) == ["3", "None"]


def test_a_bad_text_cannot_approve_itself(spark):
    words = "the river of stone and a cloud in that garden is on it for was market to people".split()
    rng = np.random.default_rng(3)
    good = [(i, " ".join(rng.choice(words, 200)) + ".", "en") for i in range(40)]
    bad = " ".join(f"{n}#{n * 7}|" for n in range(1000, 1200))
    docs = spark.createDataFrame([*good, (100, bad, "en"), (101, bad, "xx"), (102, bad, "xx"), (103, bad, None)], "doc_id long, text string, lang string")
    verdicts = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.judge(docs).collect()}
    # Ordinary texts of few different words repeat no window, so only the distance decides.
    assert [verdicts[i] for i in range(40)] == [(False, True)] * 40
    assert [verdicts[i] for i in range(100, 104)] == [(False, False)] * 4


def test_recall_on_more_rows_than_the_sample(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(24_000, 32)) + 2 * rng.normal(size=(60, 32))[rng.integers(0, 60, 24_000)]).round(3)
    assert len(vectors) > neighbours.SAMPLE
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("id") % 100 == 0).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(rows["id"]))
        assert len(rows) == 20
    assert found["query_id"].nunique() == 240 and hits / (240 * 20) >= 0.9


def test_more_languages_than_texts_to_learn_from(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE", 10)
    rows = [(prose(n, 5), f"l{n % 12}") for n in range(48)]
    assert len(languages.fit(spark.createDataFrame(rows, "text string, lang string")).languages) == 12


def test_sources_without_ids_reach_their_targets(spark):
    docs = spark.createDataFrame([(None, prose(n, 50), "ab"[n % 2]) for n in range(2000)], "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).groupBy("doc.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) < 0.06 * r["target"] for r in plan.collect())
