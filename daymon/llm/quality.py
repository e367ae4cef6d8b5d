"""Quality rules for documents, by how their text is distributed.

Two histograms describe a text: its characters by class, and its common words
(the function words that fill a third of ordinary prose).  Each is compared
with language references, the usual histograms of all ordinary documents of a
language, by Jensen-Shannon distance.  Tables, shouting, symbol noise and word
lists lie far from every reference.  Short texts scatter widely by chance, so
each comparison counts only from a minimum length on.

Everything is built of DataFrame functions.  Texts are read once; references
and verdicts work on the histograms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, saved

# The most common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to a in is that it for was on "
    "der die und den von zu das mit sich des auf für "
    "de la le et les en un du une que est dans "
    "el y los se del las por con no su al lo"
).split()

# Classes of characters, as regular expressions; the rest of the text is a class of its own.
CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{N}", r"\s", r"[.,;:'\x22()!?-]")
SYMBOLS = "[#*$%&|<>]"
SPACES = r"[\x20\x09-\x0D]+"
#: Largest Jensen-Shannon distance of a very long text to the nearest reference, from 0 to 1,
#: and the allowance for chance, which is divided by the square root of the text's length.
FAR_CHARACTERS, CHANCE_CHARACTERS = 0.12, 1.5
FAR_WORDS, CHANCE_WORDS = 0.2, 1.0
#: Characters and words from which on a text is compared.
LEAST_CHARACTERS, LEAST_WORDS = 300, 50
#: Different texts that a language needs for a reference, so that none speaks for itself.
LEAST_TEXTS = 20


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, size: int = 5) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    # The last windows are cut short and so equal no other.
    windows = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, size)))),
    )

    def covered(ordered: Column) -> Column:
        same = lambda w, i: F.get(ordered, i)["hash"].eqNullSafe(w["hash"])
        again = F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1))
        # Each window adds the words up to the next one that repeats, the last all of its own.
        step = lambda starts: lambda s, i: F.least(F.lit(size), F.coalesce(F.get(starts, i + 1) - s, F.lit(size)))
        return _let(F.array_sort(F.transform(again, lambda w: w["at"])), lambda starts: _total(F.transform(starts, step(starts))))

    located = lambda found: F.array_sort(F.transform(found, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at"))))
    counted = lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(located(found), covered))
    return F.when(F.size(words) <= size, 0).otherwise(_let(windows, counted))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _class_counts(text: Column) -> Column:
    """Characters of each class. The first class takes most of a text, the others are counted in the rest."""
    held = lambda left, kind: F.length(left) - F.length(F.regexp_replace(left, f"{kind}+", ""))
    rest = F.regexp_replace(text, f"{CLASSES[0]}+", "")
    return _let(rest, lambda left: F.array(F.length(text) - F.length(left), *(held(left, kind) for kind in CLASSES[1:])))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts and histograms.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in repeated windows of five words), and the
    counts ``characters`` by class and ``common`` by common word.  A null text
    has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    frequent = F.transform(F.filter("words", lambda w: F.lower(w).isin(COMMON_WORDS)), F.lower)
    tally = lambda found: F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda word: F.size(F.filter(found, lambda w: w == word)))
    return rows.select(
        "id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length("text").alias("length"),
        _class_counts(F.col("text")).alias("characters"),
        _let(frequent, tally).alias("common"),
    )


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of the total, with what no class holds as the last share."""
    return F.transform(F.concat(counts, F.array(F.greatest(total - _total(counts), F.lit(0)).cast("int"))), lambda n: n / F.greatest(total, F.lit(1)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 for equal ones, 1 for disjoint ones."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, t: total + t), F.lit(0.0)))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every document's counts, base rule, distances and verdict.

    ``base_failed`` says that a text has under 10 words or over 20% repeated
    ones.  ``far_characters`` and ``far_words`` are the distances to the
    nearest language reference, null for texts too short to compare.  ``kept``
    is false if the base rule failed or a distance is too large.  References
    are learned from all documents that pass the base rule and name their
    language, if it has at least ``LEAST_TEXTS`` different texts; without any,
    no text is far.  No documents give no rows.
    """
    counted = saved(measures(docs, id_col, text_col, lang_col))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = counted.select(
        "*", failed.alias("base_failed"), _shares(F.col("characters"), F.col("length")).alias("by_class"), _shares(F.col("common"), F.col("n_words")).alias("by_word")
    )
    long_enough = rows.filter((F.col("length") >= LEAST_CHARACTERS) & (F.col("n_words") >= LEAST_WORDS) & ~F.col("base_failed") & F.col("lang").isNotNull())
    # Copies of a text count once. The middle share of a class does not follow a few odd texts.
    texts = long_enough.dropDuplicates(["lang", "length", "n_words", "word_chars", "characters", "common"])
    middle = F.array(*(F.percentile_approx(F.col("by_class")[i], 0.5, F.lit(1000)) for i in range(len(CLASSES) + 1))).alias("by_class")
    mean = F.array(*(F.avg(F.col("by_word")[i]) for i in range(len(COMMON_WORDS) + 1))).alias("by_word")
    references = texts.groupBy("lang").agg(middle, mean, F.count("*").alias("texts")).filter(F.col("texts") >= LEAST_TEXTS)
    known = references.agg(F.collect_list(F.struct("by_class", "by_word")).alias("references"))
    nearest = lambda name: F.array_min(F.transform("references", lambda r: js_distance(F.col(name), r[name])))
    # One row that holds a few numbers for each language.
    compared = rows.join(F.broadcast(known)).select(
        "*",
        F.when(F.col("length") >= LEAST_CHARACTERS, nearest("by_class")).alias("far_characters"),
        F.when(F.col("n_words") >= LEAST_WORDS, nearest("by_word")).alias("far_words"),
    )
    beyond = lambda distance, most, chance, length: F.coalesce(F.col(distance) > most + chance / F.sqrt(length), F.lit(False))
    far = beyond("far_characters", FAR_CHARACTERS, CHANCE_CHARACTERS, "length") | beyond("far_words", FAR_WORDS, CHANCE_WORDS, "n_words")
    return compared.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~far).alias("kept"), "far_characters", "far_words",
    )
