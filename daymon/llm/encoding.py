"""Encoding texts into SentencePiece ids and back.

The encoder reads a text once and keeps only a window of it.  Every path that
can still win ends within one longest piece of the current character.  Once
their backpointers meet in a common boundary, everything before it is decided:
its ids are committed and the window moves up.  Memory thus depends on the
longest piece and not on the text.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import read_file
from .pieces import SHORT, SPACE, Memory, Pieces, load


def stream_ids(pieces: Pieces, blocks: Iterable[str]) -> Iterator[list[int]]:
    """Ids of a normalised text that arrives in blocks, committed in lists.

    All characters must be in the vocabulary.
    """
    merges, compatible, scores, sizes = pieces.merges, pieces.compatible, pieces.scores, pieces.sizes
    # By boundary since the last commit: score of the best path to it, and that path's last piece.
    best, last = [0.0], [None]
    before = ""

    def commit(boundary: int) -> list[int]:
        ids, at = [], boundary
        while at:
            ids.append(last[at])
            at -= sizes[last[at]]
        del best[:boundary], last[:boundary]
        return ids[::-1]

    for block in blocks:
        if before:
            # Every path that can still win passes one of the last boundaries; follow them back to where they meet.
            alive = set(range(max(0, len(last) - pieces.longest), len(last)))
            while len(alive) > 1:
                latest = max(alive)
                alive.remove(latest)
                alive.add(latest - sizes[last[latest]])
            if boundary := alive.pop():
                yield commit(boundary)
            # Pieces may begin in the characters before the block, but not before what is committed.
            before = before[max(0, len(before) - len(last) + 1) :]
        shift = len(last) - len(before)
        last += [None] * len(block)
        if merges:
            for end, (length, piece) in pieces.matches.iter(before + block):
                end += shift
                if last[end] is None and ((left := last[end - length]) is None or compatible[left, piece]):
                    last[end] = piece
        else:
            best += [-math.inf] * len(block)
            for end, (length, piece) in pieces.matches.iter(before + block):
                end += shift
                if (score := best[end - length] + scores[piece]) > best[end]:
                    best[end], last[end] = score, piece
        before = (before + block)[1 - pieces.longest :]
    if len(last) > 1:
        yield commit(len(last) - 1)


def word_ids(pieces: Pieces, word: str) -> bytes:
    """Ids of one word, or of any stretch of text that ends where a piece must end, as 32-bit numbers."""
    ids = pieces.outside(word)
    if ids is None:
        blocks = [word] if len(word) <= SHORT else (word[i : i + SHORT] for i in range(0, len(word), SHORT))
        ids = chain.from_iterable(stream_ids(pieces, blocks))
    return array("i", ids).tobytes()


@lru_cache(maxsize=2)
def _ids(model: bytes) -> tuple[Pieces, Memory]:
    pieces = load(model)
    return pieces, Memory(lambda word: word_ids(pieces, word))


def _spelled(pieces: Pieces) -> list[bytes]:
    """The bytes that each id stands for."""
    spelled = [t.encode() for t in pieces.texts]
    for value, piece in enumerate(pieces.bytes):
        spelled[piece] = bytes([value])
    return spelled


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids", same_col: str | None = None) -> DataFrame:
    """The documents with the token ids of their texts, without begin and end marks.

    The ids equal the tokenizer's own.  Null texts give null, empty texts an
    empty list.  ``same_col`` names a column that says whether the ids decode
    to the text again (see ``decode``), null for null texts.  Columns already
    named so are replaced.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_file(spark, model_path))

    # Arrow arrays are read and filled text by text, so that a batch of long texts is never held as Python objects.
    @F.arrow_udf("ids array<int>, same boolean")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, ids = _ids(model.value)
        spelled = _spelled(pieces)
        for texts in batches:
            found, ends, same = array("i"), array("i", [0]), []
            for value in texts:
                text, begin = value.as_py(), len(found)
                found.frombytes(b"".join(map(ids.__getitem__, pieces.words(text))))
                ends.append(len(found))
                same.append(decode_ids(pieces, spelled, found[begin:]) == text.replace(SPACE, " ") if same_col and text is not None else None)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, np.int32)), mask=texts.is_null())
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], names=["ids", "same"])

    found = docs.withColumn("_encoded", encoded(F.col(text_col))).withColumn(ids_col, F.col("_encoded.ids"))
    return (found.withColumn(same_col, F.col("_encoded.same")) if same_col else found).drop("_encoded")


def decode_ids(pieces: Pieces, spelled: list[bytes], ids: Iterable[int]) -> str:
    """Text of a list of ids; ``spelled`` has the bytes of every id."""
    text = b"".join([spelled[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")
    return text[1:] if pieces.prefixed and text.startswith(" ") else text


def decoded(ids: Column, model: object) -> Column:
    """Texts of a column of id lists. ``model`` is a broadcast model file."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = load(model.value)
        spelled = _spelled(pieces)
        for batch in batches:
            yield pd.Series([None if ids is None else decode_ids(pieces, spelled, ids) for ids in batch], dtype=object)

    return texts(ids)


def decode(docs: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """The documents with the texts of their token ids; null ids give null.

    For models that leave texts as they are when normalising and can spell
    bytes, decoding an encoded text gives it back, except that the mark which
    stands for a blank in pieces (U+2581) becomes a blank.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_file(spark, model_path))
    return docs.withColumn(text_col, decoded(F.col(ids_col), model))
