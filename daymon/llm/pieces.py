"""Segmenting text into the pieces of a SentencePiece vocabulary.

A text's segmentation is a path over its character boundaries whose steps are
pieces.  Two kinds of models are read:

* unigram: the path with the highest sum of piece scores wins; of equal ones,
  the one whose last piece is longer.  (The tokenizer adds scores in 32 bits,
  so its rounding may decide between paths that are equal here.)
* bpe: neighbouring pieces must be compatible, meaning that merging their
  joined text gives back exactly these two.  One path to each boundary has
  only compatible neighbours, and it is the one that the merges lead to.

Characters outside the vocabulary are spelled in bytes if the model can, or
else a run of them is one unknown token.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "\u2581"
#: Results kept in a memory before it starts anew, and the longest text that is remembered.
REMEMBERED = 200_000
SHORT = 64
NORMAL, UNKNOWN, USER, BYTE = 1, 2, 4, 6


def one_of(chars: set[str]) -> str:
    """Pattern of one of the characters."""
    return f"[{''.join(map(re.escape, sorted(chars)))}]" if chars else "(?!)"


class Memory(dict):
    """Results by argument; forgets all when full, so that it stays bounded."""

    def __init__(self, solve):
        self.solve = solve

    def __missing__(self, key):
        found = self.solve(key)
        if len(key) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class Pieces:
    """A vocabulary and the rules for joining its pieces."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        self.merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.texts = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER)}
        self.sizes = [len(text) for text in self.texts]
        self.scores = [p.score for p in proto.pieces]
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        self.longest = max(map(len, self.ids))
        self.compatible = Memory(lambda pair: self.merged(self.texts[pair[0]] + self.texts[pair[1]]) == [self.texts[i] for i in pair])
        self.matches = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.matches.add_word(text, (len(text), i))
        self.matches.make_automaton()
        known = set("".join(self.ids))
        if not known <= self.ids.keys():
            raise ValueError("the vocabulary lacks pieces for single characters of its longer pieces")
        # Texts are solved in parts that no piece spans: a part may start at a blank mark, or at a sign after letters.
        signs = {c for c in known if c != SPACE and not c.isalpha()}
        neighbours = {pair for text in self.ids for pair in zip(text, text[1:])}
        while joined := {b for a, b in neighbours if b in signs and a not in signs and a != SPACE}:
            signs -= joined
        sign, letter, inside = map(one_of, (signs, known - signs - {SPACE}, known | {SPACE}))
        part = f"{SPACE}*(?:{sign}*{letter}+|{sign}+)|{SPACE}+"
        if any(b == SPACE != a for a, b in neighbours):
            part = f"{inside}+"
        self.word = re.compile(f"{part}|(?:(?!{inside}).)+", re.DOTALL)

    def words(self, text: str | None) -> list[str]:
        """Parts of the normalised text that no piece spans, each wholly in or outside the vocabulary."""
        return self.word.findall(self.normalize(text)) if text else []

    def outside(self, word: str) -> list[int] | None:
        """Ids of characters outside the vocabulary; None if the word is in it."""
        if word[0] in self.ids:
            return None
        return [self.bytes[b] for b in word.encode()] if self.bytes else [self.unknown]

    def merged(self, text: str) -> list[str]:
        """Best-scored neighbours merged first, the leftmost of equal ones, until none are in the vocabulary."""
        parts = list(text)
        while True:
            joined = [(self.scores[i], -at) for at in range(len(parts) - 1) if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not joined:
                return parts
            at = -max(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(maxsize=2)
def load(model: bytes) -> Pieces:
    """The vocabulary of a model file, kept for later tasks of the same process."""
    return Pieces(model)
