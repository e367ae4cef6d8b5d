"""Identifying the language of documents by their nearest centroid.

A text becomes a vector of character n-grams, hashed to a fixed number of
places, weighted by TF-IDF and normalised.  Every language is described by
several centroids, clustered from labelled texts, so that different kinds of
text in one language need not share a mean.  A text takes the language of the
centroid with the highest cosine; one that is far from all is marked rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import uniform

PLACES = 1 << 13
CENTROIDS = 4
#: Labelled texts at most that centroids are fitted on, per language and in all.
PER_LANGUAGE, SAMPLE = 600, 3_000
#: Texts of each language in any case, if it has them, however many languages there are.
FEWEST = 3
#: A text is rejected below this share of the cosine that its language's texts commonly have.
NEAR = 0.5
#: Bytes turned into n-grams at once, which bounds memory for very long texts.
BLOCK = 1 << 22
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    usual: np.ndarray


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte pairs and triples of the lower-cased text, other characters than letters as blanks."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(PLACES)
    for at in range(0, raw.size, BLOCK):
        part = raw[max(0, at - 2) : at + BLOCK].astype(np.uint32)
        part = np.where((part >= 97) & (part <= 122) | (part >= 128), part, 32)
        pairs = part[:-1] * 256 + part[1:]
        for grams, prime in ((pairs, 40503), (pairs[:-1] * 256 + part[2:], 2654435761)):
            counts += np.bincount((grams * np.uint32(prime) >> np.uint32(19)) % PLACES, minlength=PLACES)
    return counts


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors, term frequencies damped by a square root."""
    found = np.sqrt(np.stack([ngram_counts(t) for t in texts])) * idf
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means; starts from spread-out rows, so it gives the same centroids each time."""
    centres = [vectors.mean(axis=0)]
    for _ in range(min(count, len(vectors)) - 1):
        centres.append(vectors[np.argmin(np.max(vectors @ np.stack(centres).T, axis=1))])
    found = np.stack(centres)
    for _ in range(10):
        own = np.argmax(vectors @ found.T, axis=1)
        found = np.stack([vectors[own == k].mean(axis=0) if (own == k).any() else found[k] for k in range(len(found))])
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)
    return found


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit centroids on documents with a known language.

    Uses at most ``PER_LANGUAGE`` different texts of each language and
    ``SAMPLE`` in all, chosen by hash, but never under ``FEWEST`` of a language
    that has them; copies of a text count once.  Rows with a
    null language, or a text without letters, are left out.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(r"lang is not null and text rlike '\\p{L}'")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros(PLACES), np.zeros((0, PLACES)), np.zeros(0, int), np.zeros(0))
    each = max(FEWEST, min(PER_LANGUAGE, SAMPLE // len(sizes)))
    # The hash chooses some texts more, so that a language is hardly ever left with too few.
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, (each + 4 * each**0.5) / n))))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [np.minimum(ngram_counts(t), 1 << 24).astype(np.float32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "chance": batch["chance"], "counts": packed})

    chance = uniform(F.col("text"), seed=3)
    texts = known.filter(chance < share[F.col("lang")]).dropDuplicates(["lang", "text"]).withColumn("chance", chance)
    found = sorted(texts.mapInPandas(counted, "lang string, chance double, counts binary").collect(), key=lambda r: (r["lang"], r["chance"]))
    rows = [r for _, some in groupby(found, key=lambda r: r["lang"]) for r in islice(some, each)]
    langs = np.array([r["lang"] for r in rows])
    counts = np.sqrt(np.stack([np.frombuffer(r["counts"], np.float32) for r in rows]))
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = counts * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    languages = sorted(set(langs.tolist()))
    clusters = [_cluster(vectors[langs == lang], CENTROIDS) for lang in languages]
    usual = [np.median((vectors[langs == lang] @ c.T).max(axis=1)) for lang, c in zip(languages, clusters, strict=True)]
    return LanguageModel(languages, idf, np.concatenate(clusters), np.repeat(np.arange(len(languages)), [len(c) for c in clusters]), np.array(usual))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for a text column.

    ``lang`` is the language of the nearest centroid even if the text is too
    far from it, which ``rejected`` then says.  The score is the cosine to that
    centroid as a share of the cosines to the two nearest languages.  Texts
    that are null or have no letter, and all texts if no language was learned,
    are undetermined, with score 0.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [(UNDETERMINED, 0.0, True)] * len(texts)
            usable = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
            for at in range(0, len(usable), 256):
                some = usable[at : at + 256]
                cosines = _vectors([texts.iloc[i] for i in some], model.idf) @ model.centroids.T
                by_language = np.stack([cosines[:, model.owner == k].max(axis=1) for k in range(len(model.languages))], axis=1)
                best = by_language.argmax(axis=1)
                top = by_language[np.arange(len(some)), best]
                by_language[np.arange(len(some)), best] = 0
                second = by_language.max(axis=1)
                for i, k, a, b in zip(some, best, top, second, strict=True):
                    found[i] = (model.languages[k], float(a / max(a + b, 1e-12)), bool(a < NEAR * model.usual[k]))
            yield pd.DataFrame(found, columns=["lang", "score", "rejected"])

    return nearest(text)
