"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import shared_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Later reads survive lost executors, and Spark deletes the files once the
    DataFrame is no longer referenced.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_few(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """A saved DataFrame of short rows, marked for broadcast if it has few of them.

    Joining a large table with it then moves none of the large one's rows.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def read_file(spark: SparkSession, path: str) -> bytes:
    """A model or vocabulary file of bounded size, from any store Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def fold(id_col: Column, parts: int) -> Column:
    """Stable fold of a row: crc32 of its id as text, modulo the number of parts."""
    return F.pmod(F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def uniform(*cols: Column, seed: int = 0) -> Column:
    """A number in [0, 1) fixed by the given columns and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / F.lit(float(1 << 53))
