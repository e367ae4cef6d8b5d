"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

Links are found with an inverted index over byte positions.  Two fingerprints
that differ in at most two bits agree in at least six of their eight bytes,
and six choices of four byte positions are enough for every such pair to agree
on all bytes of one choice (``POSITIONS``).  Fingerprints that meet in a
posting are compared by the number of bytes they share, and those with the
guaranteed six are verified bit by bit.

A posting with very many fingerprints would make very many pairs.  Its members
are linked by an equivalent exact route whose cost is linear: fingerprints
within two bits of each other both lie within one bit of a common value, so
each member is filed under itself and its 64 one-bit neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved
from .components import connected_components

#: Byte positions whose values form a key. Any two positions are absent together from one choice.
POSITIONS = ((0, 1, 2, 3), (0, 1, 4, 5), (0, 1, 6, 7), (2, 3, 4, 5), (2, 3, 6, 7), (4, 5, 6, 7))
MAX_BITS = 2
MIN_BYTES = 8 - MAX_BITS
#: From this many members on, pairs outnumber the 65 rows a member takes on the linear route.
POSTING_LIMIT = 130
#: Hashes whose bits are counted at once, which bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False))
    votes, total = np.zeros(64, np.int64), 0
    while (hashes := np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, HASHES_AT_ONCE)), ">u8")).size:
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += hashes.size
    return int(np.packbits(votes * 2 > total).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column, as a bigint column."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight byte positions hold the same value."""
    return sum(((_byte(a, p) == _byte(b, p)).cast("int") for p in range(8)), F.lit(0))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints at most two bits apart.

    ``prints`` has one row per fingerprint: ``fp`` and an ``id``.  The links
    join the same groups as all pairs within two bits would.
    """
    keys = [
        F.struct(
            F.lit(n).alias("choice"),
            sum((F.shiftleft(_byte(F.col("fp"), p), 8 * i) for i, p in enumerate(chosen)), F.lit(0)).alias("bytes"),
        )
        for n, chosen in enumerate(POSITIONS)
    ]
    postings = prints.select("fp", "id", F.explode(F.array(*keys)).alias("key")).select("fp", "id", "key.*")
    sizes = postings.groupBy("choice", "bytes").count()
    shared = postings.join(sizes.filter(F.col("count").between(2, POSTING_LIMIT)), ["choice", "bytes"])
    left, right = shared.select("choice", "bytes", "fp", "id"), shared.toDF("choice", "bytes", "fp2", "id2", "n").drop("n")
    pairs = (
        left.join(right, ["choice", "bytes"])
        .filter(F.col("fp") < F.col("fp2"))
        .filter(_shared_bytes(F.col("fp"), F.col("fp2")) >= MIN_BYTES)
        .filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= MAX_BITS)
        .select(F.col("id").alias("a"), F.col("id2").alias("b"))
    )
    crowded = postings.join(sizes.filter(F.col("count") > POSTING_LIMIT), ["choice", "bytes"], "left_semi")
    near = F.expr("transform(sequence(-1, 63), i -> if(i < 0, fp, fp ^ shiftleft(1L, i)))")
    # At most 65 different fingerprints lie within one bit of a value, so these lists are short.
    meeting = (
        crowded.select("fp", "id").distinct()
        .select("id", F.explode(near).alias("value"))
        .groupBy("value").agg(F.collect_list("id").alias("ids"))
        .filter(F.size("ids") > 1)
    )
    return pairs.union(meeting.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).filter("a != b"))


def _groups(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(id, text_key, fp) of every document, and (fp, part, component_id) of every fingerprint."""
    text = F.col(text_col)
    marked = saved(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), fingerprints(text, shingle_words).alias("fp")))
    prints = saved(marked.groupBy("fp").agg(F.min("id").alias("id")))
    linked = connected_components(fingerprint_links(prints.select("fp", F.col("fp").alias("id")))).toDF("fp", "part")
    parts = saved(prints.join(linked, "fp", "left").withColumn("part", F.coalesce("part", "fp")))
    least = parts.groupBy("part").agg(F.min("id").alias("component_id"))
    return marked, parts.join(least, "part").select("fp", "part", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most two
    bits, the document's own included.  Texts without words, nulls included,
    have fingerprint 0 and are grouped like any other.  Rows that repeat an id
    give repeated rows.  A document with a null id links others like any other
    and gets the smallest id of its group, null if the group has none.  No
    documents give no rows.
    """
    marked, labels = _groups(docs, shingle_words, id_col, text_col)
    return marked.join(labels, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near-duplicates, with their columns unchanged.

    Of each group the document with the smallest id stays, once if its row is
    repeated; documents without an id come last.  Different texts that share an
    id are different documents.
    """
    marked, labels = _groups(docs, shingle_words, id_col, text_col)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("first")
    leaders = marked.join(labels, "fp").groupBy("part").agg(first).select(F.col("first.id").alias("_id"), F.col("first.text_key").alias("_text_key"))
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    led = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text_key"))
    return packed.join(leaders, led, "left_semi").dropDuplicates(["id", "text_key"]).select("doc.*")
