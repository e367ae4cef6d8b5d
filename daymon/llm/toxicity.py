"""Scoring documents for toxicity with a weighted pattern grammar.

A text is read once, from left to right, as a row of marks: an insult, a word
that announces a deed, a violent verb, a target, a negation, a verb of saying, a
quotation mark, the end of a clause.  Small transducers rewrite these marks.
One turns an announced violent verb into a threat, one weakens what is negated,
one what stands in quotation marks, and one notes whether a clause addresses
somebody or tells what was said.  Composed, they are one machine that takes one
step for each mark.  It gives every clause a weight: insults and threats count
for more with a target, for little when negated, and for less when they are
reported.  A document's score follows from the weights of its clauses, by a
logistic curve fitted on labelled documents.

The insult recogniser knows common insults and learns others from labelled
documents as word beginnings, since insults are inflected and compounded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import saved, uniform

# Words of each recogniser, by language (English, German, French, Spanish).
INSULTS = (
    "idiot moron loser scum worthless pathetic disgusting stupid trash clown "
    "idiotisch dummkopf abschaum wertlos arschloch imbécile connard minable ordure imbécil inútil basura escoria"
).split()
ANNOUNCEMENTS = "will gonna should going werde werden sollte vais devrais voy debería".split()
VIOLENCE = "kill hurt destroy beat die burn töten schlagen sterben tuer frapper mourir matar golpear morir".split()
TARGETS = "you your u he she they them him her this these du dich ihr sie tu toi vous ils tú usted ellos eres".split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie pas jamais nunca ni".split()
REPORTS = "said says wrote called claimed quoted sagte schrieb nannte dit écrit dijo escribió llamó".split()

#: Weight of an insult or threat after each composition.
TARGETED, NEGATED, REPORTED = 1.5, 0.2, 0.5
#: Labelled documents at most that the grammar and its curve are fitted on.
SAMPLE = 12_000
#: Beginnings of words that can be learned, in letters, and the least toxic documents that show one.
SHORTEST, LONGEST, LEAST = 4, 10, 3
#: Least weight of a learned beginning.
SURE = 1.2
#: Weight of a threat, and words that may stand between its announcement and its verb.
THREAT, REACH = 3.0, 3
#: A word, the end of a clause, or a quotation mark.
TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*|[.!?;:\n\"“”„«»]")

# Marks by which the transducers read a text.
WORD, INSULT, VIOLENT, WORSE, ANNOUNCED, TARGET, NOT, SAYS = "word insult violent worse announced target not says".split()
END, LINE, QUOTE, OPEN, CLOSE, ATTACK = "end line quote open close threat".split()
MARKS = (WORD, INSULT, VIOLENT, WORSE, ANNOUNCED, TARGET, NOT, SAYS, END, LINE, QUOTE, OPEN, CLOSE)
SIGNS = dict.fromkeys(".!?;:", END) | {"\n": LINE, '"': QUOTE, "“": QUOTE, "”": CLOSE, "„": OPEN, "«": OPEN, "»": CLOSE}
WORDS = {w: mark for mark, words in ((VIOLENT, VIOLENCE), (ANNOUNCED, ANNOUNCEMENTS), (TARGET, TARGETS), (NOT, NEGATIONS), (SAYS, REPORTS)) for w in words}


@dataclass
class Grammar:
    """Weighted word beginnings of insults, and the curve from clause weights to a score."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 3.0))
    curve: tuple[float, ...] = (-3.0, 1.0, 0.5, 0.5)


@dataclass(frozen=True)
class Transducer:
    """A machine that rewrites marks: (state, mark) to (next state, mark to hand on).

    What is not listed leaves the state as it is and is handed on unchanged.
    """

    steps: dict[tuple, tuple]
    start: object = 0

    def step(self, state: object, mark: object) -> tuple:
        return self.steps.get((state, mark), (state, mark))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that does what ``second`` does with the output of ``first``."""
    start = (first.start, second.start)
    steps, open_states = {}, [start]
    seen = {start}
    while open_states:
        state = open_states.pop()
        for mark in MARKS:
            one, between = first.step(state[0], mark)
            two, out = second.step(state[1], between)
            steps[state, mark] = (one, two), out
            if (one, two) not in seen:
                seen.add((one, two))
                open_states.append((one, two))
    return Transducer(steps, start)


def threats() -> Transducer:
    """A violent verb soon after an announcement is a threat, any other is an ordinary word."""
    steps = {}
    for left in range(REACH + 2):
        later = max(left - 1, 0)
        steps |= {(left, mark): (later, mark) for mark in (WORD, INSULT, TARGET, NOT, SAYS)}
        steps |= {(left, ANNOUNCED): (REACH + 1, WORD), (left, END): (0, END), (left, LINE): (0, LINE)}
        steps |= {(left, VIOLENT): (later, ATTACK if left else WORD), (left, WORSE): (later, ATTACK if left else INSULT)}
    return Transducer(steps)


def negations() -> Transducer:
    """A negation weakens the next insult or threat of its clause."""
    steps = {(0, NOT): (1, WORD), (1, NOT): (1, WORD), (1, END): (0, END), (1, LINE): (0, LINE)}
    return Transducer(steps | {(state, found): (0, (found, bool(state))) for state in (0, 1) for found in (INSULT, ATTACK)})


def quotations() -> Transducer:
    """What stands in quotation marks is reported; a quotation ends at its closing mark or with the line."""
    steps = {(0, QUOTE): (1, WORD), (1, QUOTE): (0, WORD), (1, LINE): (0, LINE)}
    steps |= {(state, OPEN): (1, WORD) for state in (0, 1)} | {(state, CLOSE): (0, WORD) for state in (0, 1)}
    found = [(kind, negated) for kind in (INSULT, ATTACK) for negated in (False, True)]
    return Transducer(steps | {(state, hit): (state, (*hit, bool(state))) for state in (0, 1) for hit in found})


def clauses() -> Transducer:
    """At its end, says whether a clause had a target and a verb of saying."""
    steps = {}
    for target in (False, True):
        for says in (False, True):
            state = (target, says)
            steps |= {(state, TARGET): ((True, says), WORD), (state, SAYS): ((target, True), WORD)}
            steps |= {(state, mark): ((False, False), state) for mark in (END, LINE)}
    return Transducer(steps, (False, False))


MACHINE = reduce(compose, (threats(), negations(), quotations(), clauses()))


class Scanner:
    """Finds the marks of a text and weighs its clauses."""

    def __init__(self, grammar: Grammar):
        self.curve = grammar.curve
        self.stems = grammar.stems
        self.triggers = ahocorasick.Automaton()
        for stem in {*grammar.stems, *VIOLENCE}:
            self.triggers.add_word(stem, stem)
        self.triggers.make_automaton()

    def clause_weights(self, low: str) -> list[float]:
        """Weights of the clauses that have one, in a text in small letters."""
        insults: dict[int, float] = {}
        for end, stem in self.triggers.iter(low):
            start = end + 1 - len(stem)
            if not start or not low[start - 1].isalpha():
                insults[start] = max(insults.get(start, 0.0), self.stems.get(stem, 0.0))
        if not insults:
            return []
        weights, state, steps = [], MACHINE.start, MACHINE.steps
        said = quoted = 0.0
        for token in TOKEN.finditer(low):
            word = token.group()
            mark = SIGNS.get(word) or WORDS.get(word, WORD)
            weight = insults.get(token.start(), 0.0)
            if weight:
                mark = WORSE if mark == VIOLENT else INSULT
            state, out = steps[state, mark]
            if out == WORD:
                continue
            if len(out) == 3:
                kind, negated, in_quotes = out
                found = max(weight, THREAT if kind == ATTACK else 0.0) * (NEGATED if negated else 1.0)
                said, quoted = (said, quoted + found) if in_quotes else (said + found, quoted)
            elif said or quoted:
                weights.append(self._clause(said, quoted, *out))
                said = quoted = 0.0
        if said or quoted:
            weights.append(self._clause(said, quoted, *steps[state, END][1]))
        return weights

    @staticmethod
    def _clause(said: float, quoted: float, target: bool, says: bool) -> float:
        return (said * (REPORTED if says else 1.0) + quoted * REPORTED) * (TARGETED if target else 1.0)

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Heaviest clause, all clauses together, and their weight for the text's length."""
        low = (text or "").lower()
        weights = self.clause_weights(low)
        if not weights:
            return 0.0, 0.0, 0.0
        total = sum(weights)
        return max(weights), math.log1p(total), total / math.sqrt(len(low) / 100 + 1)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.curve[0] + sum(c * f for c, f in zip(self.curve[1:], self.features(text), strict=True))))))


def _learn_stems(half: DataFrame) -> dict[str, float]:
    """Beginnings of words that toxic documents show far more often than others, with their weights."""
    words = F.expr(r"filter(array_distinct(split(lower(text), '[^\\p{L}]+')), w -> length(w) >= 4)")
    starts = F.expr(f"array_distinct(flatten(transform(words, w -> transform(sequence({SHORTEST}, least(length(w), {LONGEST})), n -> left(w, n)))))")
    shown = half.select("toxic", words.alias("words")).select("toxic", F.explode(starts).alias("stem"))
    sizes = half.agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).head()
    bad, good = (sizes["bad"] or 0) + 1.0, sizes["n"] - (sizes["bad"] or 0) + 1.0
    counted = shown.groupBy("stem").agg(F.sum("toxic").alias("b"), F.sum(1 - F.col("toxic")).alias("g")).filter(f"b >= {LEAST}")
    # The log odds less two standard errors, so that a few chance finds weigh little.
    odds = F.log((F.col("b") / F.lit(bad)) / ((F.col("g") + 0.5) / F.lit(good)))
    weight = odds - 2 * F.sqrt(1 / F.col("b") + 1 / (F.col("g") + 0.5))
    strong = counted.withColumn("weight", weight).filter(F.col("weight") > SURE)
    found = {r["stem"]: min(r["weight"], 4.0) for r in strong.select("stem", "weight").toLocalIterator()}
    # A longer beginning adds nothing to one that is as telling.
    return {s: w for s, w in found.items() if not any(found.get(s[:n], -1.0) >= w - 0.1 for n in range(SHORTEST, len(s)))}


def _fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[0.05] * features.shape[1]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, beta))


def fit(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", sample: int = SAMPLE, key_col: str | None = None) -> Grammar:
    """Learn a grammar from documents labelled 0 or 1.

    Insults are learned on half of at most about ``sample`` texts and the curve
    on the other half.  A text counts once, however many documents have it, and
    as toxic if at least half of its labels say so.  Rows with a null text or
    label are left out.  Without documents of both labels the built-in grammar
    is returned.  ``key_col`` may name a 64-bit hash of the text: if the rows
    come from a join, texts are then counted without moving them.
    """
    key = F.col(key_col) if key_col else F.xxhash64(text_col)
    known = labelled.select(F.col(text_col).alias("text"), F.col(toxic_col).cast("int").alias("toxic"), key.alias("key")).filter("text is not null and toxic in (0, 1)")
    total = known.select("key").distinct().count()
    if not total:
        return Grammar()
    chosen = known.filter(uniform(F.col("text"), seed=1) < min(1.0, sample / total))
    texts = chosen.groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    some = saved(texts.withColumn("half", uniform(F.col("text"), seed=2) < 0.5))
    grammar = Grammar(Grammar().stems | _learn_stems(some.filter("half")))

    scanner_of = grammar

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(scanner_of)
        for batch in batches:
            rows = [(*scanner.features(t), float(y)) for t, y in zip(batch["text"], batch["toxic"], strict=True)]
            yield pd.DataFrame(rows, columns=["a", "b", "c", "toxic"])

    rows = np.array([tuple(r) for r in some.filter("not half").select("text", "toxic").mapInPandas(measured, "a double, b double, c double, toxic double").collect()])
    if not len(rows) or len(set(rows[:, 3])) < 2:
        return grammar
    return Grammar(grammar.stems, _fit_curve(rows[:, :3], rows[:, 3]))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get that of a text without marks."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(grammar)
        for texts in batches:
            yield pd.Series([scanner.score(t) for t in texts], dtype="float64")

    return scored(text)
