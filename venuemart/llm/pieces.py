"""Token counts by a unigram vocabulary: the pieces of the best-scoring way to cut a text.

Pieces and scores come from a SentencePiece model file. Of all ways to cut a text into pieces, the
one with the highest sum of scores counts; where two are equal, the one whose last piece is longer,
as SentencePiece's own unigram encoder has it. Characters without a piece become byte pieces.
Sums are kept as exact integers where the scores are whole numbers.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from venuemart.llm.shared import worker_copy

SPACE = "▁"  # stands for a space in the pieces
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHE = 300_000  # units remembered by a worker
UNKNOWN_PENALTY = 10  # below the lowest score of the vocabulary


class Vocabulary:
    """The pieces of a model file, found in a text by an Aho-Corasick automaton.

    No piece goes on from a letter to the space after it, so a text falls apart into units, each a
    word with the spaces before it, that can be cut alone. A vocabulary that breaks this is refused.
    """

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]):
        if any(SPACE in p.lstrip(SPACE) for p in pieces if p):
            raise ValueError("the vocabulary has pieces that cross from one word to the next")
        self.pieces, self.byte_ids = pieces, byte_ids  # "" for ids that no text matches
        self.scores = [int(s) if float(s).is_integer() else s for s in scores]
        self.unknown = min((s for s, p in zip(self.scores, pieces, strict=True) if p), default=0) - UNKNOWN_PENALTY
        self.longest = max(map(len, pieces), default=1) or 1
        self.letters = frozenset(p for p in pieces if len(p) == 1)
        self.neighbours = frozenset(pair for p in pieces for pair in zip(p, p[1:], strict=False))
        self._automaton = None

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)) for i in ids]
        return cls(
            [model.id_to_piece(i) if ok else "" for i, ok in zip(ids, plain, strict=True)],
            [model.get_score(i) for i in ids],
            [i for i in ids if model.is_byte(i)],
        )

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and (self.pieces, self.scores) == (other.pieces, other.scores)

    @property
    def automaton(self) -> ahocorasick.Automaton:
        """Gives (last position, (length, id, score)) of all pieces in a text, by position and longest first."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for i, piece in enumerate(self.pieces):
                if piece:
                    self._automaton.add_word(piece, (len(piece), i, self.scores[i]))
            self._automaton.make_automaton()
        return self._automaton

    def matches(self, text: str) -> list[list[tuple[int, int]]]:
        """For each end position, 0 to the text's length, (start, id) of the pieces, longest first."""
        found: list[list[tuple[int, int]]] = [[] for _ in range(len(text) + 1)]
        for last, (length, i, _) in self.automaton.iter(text):
            found[last + 1].append((last + 1 - length, i))
        for own in found:
            own.sort()
        return found

    def parts(self, unit: str) -> list[str]:
        """The unit, cut between characters that stand side by side in no piece."""
        if self.neighbours.issuperset(zip(unit, unit[1:], strict=False)):
            return [unit]
        cuts = [at for at, pair in enumerate(zip(unit, unit[1:], strict=False), 1) if pair not in self.neighbours]
        return [unit[a:b] for a, b in zip([0, *cuts], [*cuts, len(unit)], strict=True)]

    def bytes_of(self, character: str) -> list[int]:
        """The byte pieces of a character that has no piece."""
        return [self.byte_ids[b] for b in character.encode("utf-8", "replace")]


def units(text: str) -> list[str]:
    """The text, with a space put before it, cut before each space that follows another character."""
    if text and "  " not in text and text[0] != " " and text[-1] != " " and SPACE not in text:
        return [SPACE + word for word in text.split(" ")]
    return UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else []


class PieceCounter(dict):
    """The number of pieces of each unit, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __reduce__(self):
        return worker_copy, (PieceCounter, self.vocabulary)

    def __missing__(self, unit: str) -> int:
        if len(self) > CACHE:
            self.clear()
        parts = self.vocabulary.parts(unit)
        count = self._count(unit) if len(parts) == 1 else sum(map(self.__getitem__, parts))
        if len(unit) <= 64:
            self[unit] = count
        return count

    def _count(self, unit: str) -> int:
        """Carries the best score and its number of pieces from position to position."""
        v, size = self.vocabulary, len(unit)
        best, count = [-math.inf] * (size + 1), [0] * (size + 1)
        best[0], done = 0, 0
        lone = [] if v.letters.issuperset(unit) else [at for at, c in enumerate(unit) if c not in v.letters]

        def pass_lone(upto: int) -> int:
            """Characters before ``upto`` without a piece of their own may stand as bytes."""
            n = 0
            while n < len(lone) and lone[n] < upto:
                at = lone[n]
                if best[at] + v.unknown > best[at + 1]:
                    best[at + 1], count[at + 1] = best[at] + v.unknown, count[at] + len(v.bytes_of(unit[at]))
                n += 1
            del lone[:n]
            return upto

        for last, (length, _, score) in v.automaton.iter(unit):
            if lone and last > done:
                done = pass_lone(last)
            start = last + 1 - length
            score += best[start]
            if score > best[last + 1]:
                best[last + 1], count[last + 1] = score, count[start] + 1
        pass_lone(size)
        return count[size]

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, units(text))) if text else 0


def piece_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """The number of pieces of each text; 0 for NULL and empty texts."""
    counter = PieceCounter(vocabulary)

    @F.arrow_udf("bigint")
    def count(batch: pa.Array) -> pa.Array:
        return pa.array([counter.count(t) for t in batch.to_pylist()], pa.int64())

    return count.asNondeterministic()(text)
