"""Counting the tokens of texts without producing them.

An Aho-Corasick automaton of the vocabulary lists every piece that occurs in a
word, and a Viterbi pass over the word's boundaries carries two numbers: the
best score and the number of pieces on the best path.  No backpointers are
kept.  Words recur, so each worker process remembers the counts of recent ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import read_file
from .pieces import Memory, Pieces, load


def count_pieces(pieces: Pieces, word: str) -> int:
    """Number of pieces on the best path through a word."""
    if (outside := pieces.outside(word)) is not None:
        return len(outside)
    size = len(word) + 1
    count = [0] * size
    if pieces.merges:
        last = [None] * size
        compatible = pieces.compatible
        for end, (length, piece) in pieces.matches.iter(word):
            end += 1
            start = end - length
            if last[end] is None and (not start or compatible[last[start], piece]):
                last[end], count[end] = piece, count[start] + 1
    else:
        best = [0.0, *[-math.inf] * len(word)]
        for end, (length, piece) in pieces.matches.iter(word):
            end += 1
            score = best[end - length] + pieces.scores[piece]
            if score > best[end]:
                best[end], count[end] = score, count[end - length] + 1
    return count[-1]


@lru_cache(maxsize=2)
def _counts(model: bytes) -> tuple[Pieces, Memory]:
    pieces = load(model)
    return pieces, Memory(lambda word: count_pieces(pieces, word))


def token_counts(docs: DataFrame, model_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """The documents with their number of tokens under a SentencePiece model.

    The counts equal the length of the tokenizer's own encoding, without
    begin and end marks.  Null and empty texts have 0.  A column already
    named ``count_col`` is replaced.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_file(spark, model_path))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, counts = _counts(model.value)
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, pieces.words(t))) for t in texts], dtype="int64")

    return docs.withColumn(count_col, counted(F.col(text_col)))
