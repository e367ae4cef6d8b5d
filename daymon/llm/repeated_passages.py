"""Removing passages that repeat across documents.

Texts are cut into chunks where their content says so: a gear rolling hash
runs over the bytes, and a chunk ends after a word whose hash is the lowest of
its neighbourhood.  As only nearby text decides, an insertion moves the cuts
next to it and no others, and two copies of a passage are cut alike wherever
they stand.  Chunks are compared by digest.  A run of chunks that all occurred
before, and together hold enough words, is a repeated passage; the first
occurrence of every chunk always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD

#: Words on either side that a word's hash must undercut to end a chunk; chunks average twice as many.
REACH = 3
#: Least words in a run of repeated chunks. A copied passage loses part of a chunk at either end,
#: so this finds passages from about 50 words on.
MIN_WORDS = 24
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes hashed at once, which bounds memory for very long texts.
BLOCK = 1 << 22
WINDOW = 16

CHUNKS = "doc_id long, text_key long, from_word int, to_word int, digest long"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte, the gear hash of the last 16 bytes: the sum of GEAR[b] << age."""
    hashes, span = GEAR[data], 1
    while span < WINDOW:
        older = hashes[:-span] << np.uint32(span)
        hashes = hashes.copy()
        hashes[span:] += older
        span *= 2
    return hashes


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash at the last byte of every word."""
    inside = np.zeros(data.size + 2, np.int8)
    inside[1:-1] = ~SPACES[data]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    hashes = np.empty(ends.size, np.uint32)
    for at in range(0, data.size, BLOCK):
        lead = min(at, WINDOW - 1)
        found = slice(*np.searchsorted(ends, [at + 1, at + BLOCK + 1]))
        hashes[found] = gear_hashes(data[at - lead : at + BLOCK])[ends[found] - 1 - at + lead]
    return starts, ends, hashes


def chunk_ends(hashes: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Indexes of the words that end a chunk: lower than `reach` words before, not above as many after."""
    lowest = np.ones(hashes.size, bool)
    for step in range(1, reach + 1):
        lowest[step:] &= hashes[step:] < hashes[:-step]
        lowest[:-step] &= hashes[:-step] <= hashes[step:]
    if hashes.size:
        lowest[-1] = True
    return np.flatnonzero(lowest)


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chunks of every text as word ranges with a digest; none for texts without words."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                columns: list[list[np.ndarray]] = [[], [], [], [], []]
                for doc_id, key, text in batch.iloc[first : first + 500].itertuples(index=False):
                    raw = text.encode("utf-8", "replace")
                    starts, ends, hashes = word_hashes(np.frombuffer(raw, np.uint8))
                    if not ends.size:
                        continue
                    last = chunk_ends(hashes)
                    begin = np.concatenate(([0], last[:-1] + 1))
                    digests = [xxhash.xxh64_intdigest(raw[s:e]) for s, e in zip(starts[begin].tolist(), ends[last].tolist(), strict=True)]
                    parts = (np.full(last.size, doc_id), np.full(last.size, key), begin, last + 1, np.array(digests, np.uint64).view(np.int64))
                    for column, part in zip(columns, parts, strict=True):
                        column.append(part)
                if columns[0]:
                    names = ("doc_id", "text_key", "from_word", "to_word", "digest")
                    yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, columns, strict=True)})

    text = F.col(text_col)
    rows = docs.filter(F.col(id_col).isNotNull() & text.isNotNull())
    return rows.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text")).mapInPandas(cut, CHUNKS)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that occurred before, by document id and position.

    Returns (doc_id, text_key, from_word, to_word, first_doc_id): the words
    from ``from_word`` up to ``to_word`` of the document repeat earlier text,
    which begins in ``first_doc_id``.  Occurrences are ordered by document id,
    then position, and may lie in one document.  ``text_key`` hashes the text,
    to tell apart documents that share an id.  Rows repeated with id and text
    count as one document.  Documents with a null id or text take no part.
    """
    pieces = chunks(docs, id_col, text_col)
    here = F.struct("doc_id", "text_key", "from_word")
    first = pieces.groupBy("digest").agg(F.min(here).alias("first"), F.max(here).alias("last")).filter("first < last")
    again = (
        pieces.join(first.select("digest", "first"), "digest")
        .filter(here > F.col("first"))
        .select("doc_id", "text_key", "from_word", "to_word", F.col("first.doc_id").alias("first_doc_id"))
        .distinct()
    )
    by_text = Window.partitionBy("doc_id", "text_key").orderBy("from_word")
    starts = F.coalesce(F.lag("to_word").over(by_text) != F.col("from_word"), F.lit(True)).cast("int")
    runs = again.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_text))
    return (
        runs.groupBy("doc_id", "text_key", "run")
        .agg(F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word"), F.min_by("first_doc_id", "from_word").alias("first_doc_id"))
        .filter(F.col("to_word") - F.col("from_word") >= min_words)
        .drop("run")
    )


def _without(text: Column, spans: Column) -> Column:
    """The text without the given ranges of words, and without the white space before them."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, sorted((r["from_word"], r["to_word"]) for r in rs)) for t, rs in zip(texts, ranges, strict=True)], dtype=object)

    return cut(text, spans)


def _cut(text: str, ranges: list[tuple[int, int]]) -> str:
    ends = [0, *(m.end() for m in re.finditer(WORD, text))]
    kept, at = [], 0
    for first, last in ranges:
        kept.append(text[at : ends[first]])
        at = ends[last]
    return "".join([*kept, text[at:]])


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = None
) -> DataFrame:
    """The documents with each repeated passage kept at its first occurrence only.

    All documents stay, with their columns; only ``text_col`` changes, and
    ``length_col`` if named gets the new number of characters of texts that
    were cut.  A text that repeats as a whole becomes empty.  Nulls stay null.
    """
    spans = repeated_passages(docs, min_words, id_col, text_col).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("from_word", "to_word")).alias("spans")
    )
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"))
    matched = keyed.join(spans, ["doc_id", "text_key"], "left")
    whole = matched.filter("spans is null").select("doc.*")
    shorter = _without(F.col(f"doc.`{text_col}`"), F.col("spans"))
    cut = matched.filter("spans is not null").select("doc.*", shorter.alias("_shorter")).withColumn(text_col, F.col("_shorter")).drop("_shorter")
    if length_col:
        cut = cut.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return whole.union(cut)
