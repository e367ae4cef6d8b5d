"""Repairing the structure of conversations with the fewest changes.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn.  Turns may be kept, given the other role, deleted
or inserted, each at a cost.  The cheapest list of edits is found backwards
from the last turn.  One whole number stands for each list: its high digits are
the cost, and its low digits the edits' letters, the first letter highest and
zeros after the last.  The smallest number is thus the cheapest list, and of
equally cheap ones the first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: Letters by their digit: no letter, then in alphabetical order.
LETTERS = "\0DIKR"
BITS = 3
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Additional cost of leaving a truncated turn in.
TRUNCATED = 1
WHITE = " \t\n\v\f\r"

#: Which part of a conversation follows which, by the role's first letter.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The turn that can be inserted, or that a role can be changed to, after each part.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
LEGAL = {"su", "ua", "au"}

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated, or none."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(roles: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, from each turn's role and fault."""
    # Between two turns no more than two insertions can help.
    width = BITS * (3 * len(roles) + 2)
    letters = (1 << width) - 1

    def before(letter: str, cost: int, rest: int | None) -> int | None:
        """The number of the list that does one edit first."""
        if rest is None:
            return None
        return ((rest >> width) + cost << width) + (LETTERS.index(letter) << width - BITS) + ((rest & letters) >> BITS)

    def least(*numbers: int | None) -> int | None:
        return min((n for n in numbers if n is not None), default=None)

    def with_insertions(best: list[int | None]) -> list[int | None]:
        for _ in range(2):
            best = [least(best[at], before(INSERT, COST[INSERT], best[NEXT[at, WANTED[at][0]]])) for at in range(4)]
        return best

    best = with_insertions([0, None, None, 0])
    for role, fault in zip(reversed(roles), reversed(found), strict=True):
        row = [before(DELETE, COST[DELETE], best[at]) for at in range(4)]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault else 0
            for at in range(4):
                kept = NEXT.get((at, role[:1]))
                row[at] = least(
                    row[at],
                    None if kept is None else before(KEEP, COST[KEEP] + more, best[kept]),
                    before(REROLE, COST[REROLE] + more, best[NEXT[at, WANTED[at][0]]]),
                )
        best = with_insertions(row)
    number = best[START]
    digits = (number >> shift & 7 for shift in range(width - BITS, -1, -BITS))
    return number >> width, "".join(LETTERS[d] for d in digits if d)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits."""
    rows, at, repaired = iter(turns), START, []
    for letter in audit:
        role, text = (WANTED[at], "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        repaired.append((WANTED[at] if letter == REROLE else role, text))
        at = NEXT[at, repaired[-1][0][0]]
    return repaired


def _repair(turns: list[dict]) -> tuple:
    said = [(t["role"], t["text"]) for t in turns]
    numbers = {t["turn"] for t in turns if t["turn"] is not None}
    found = faults(said)
    cost, audit = cheapest_edits([role for role, _ in said], found)
    illegal = sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(said, said[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    repaired = [{"role": role, "text": text} for role, text in apply_edits(said, audit)]
    return gaps, found.count("blank"), found.count("duplicate"), found.count("truncated"), illegal, cost, audit, repaired


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults and its repaired turns.

    ``turns`` has conv_id, turn, role and text; further columns are ignored and
    a null role or text is read as a blank.  Turns are taken by number, those
    without one first, equal numbers by role and text.  ``gaps`` counts missing
    numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that
    fault first, ``illegal`` the neighbours whose roles cannot follow each
    other.  ``cost`` and ``audit`` describe the cheapest edits (K keep, R
    change the role, D delete, I insert an empty turn), and ``repaired`` lists
    the turns after them.  Rows without a conv_id form one conversation.

    A conversation is repaired whole, so each must fit a worker's memory.
    """
    blank = F.lit(" ")
    row = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))

    @F.pandas_udf(RESULT)
    def repaired(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RESULT.split(", repaired")[0].split(", ")] + ["repaired"]
        for conversations in batches:
            yield pd.DataFrame([_repair(list(c)) for c in conversations], columns=names)

    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return gathered.select("conv_id", repaired("turns").alias("r")).select("conv_id", "r.*")
