"""SentencePiece encoding and decoding, with very long texts encoded in parallel chunks.

The cut is the best-scoring one, as ``pieces`` defines it. A text of more than ``chunk`` characters
is split into chunks that are encoded by different tasks. What a chunk needs from its neighbour is
how far the last piece reaches over the border, its state. Each chunk first yields a matrix: the
best score from every state at its start to every state at its end. Such matrices combine
associatively (sums, then the largest), which gives every chunk the scores of the states it may
start from. It then traces its pieces back alone, once for each state at its end, and a last step
picks, from the right, the trace that the next chunk begins with.
"""

from __future__ import annotations

import math
import re
import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as messages

from venuemart.llm.pieces import SPACE, UNITS, Vocabulary
from venuemart.llm.shared import worker_copy

NEVER = -math.inf  # the score of a state that cannot be reached
CHUNK = 32768
CACHE = 50_000  # units remembered by a worker
SHORT = 16  # characters that are not worth a call of the library
SPACED = re.compile(f"({SPACE}{{2,}}[^{SPACE}]*)")  # a unit with several spaces
EXACT = 2**24  # up to here the library's short floats hold all whole numbers
SHUNNED = -(2.0**22)  # the library's score of pieces that would make sums inexact


def _characters(some: Iterable[str]) -> str:
    """The characters as they stand between the brackets of a pattern."""
    return re.escape("".join(sorted(some)))


class UnigramLibrary:
    """SentencePiece's own unigram encoder over the pieces of a vocabulary with whole scores up to 0.

    It adds scores as short floats, so it takes ``room`` characters at most, whose sums are exact. What
    stands alone in every cut adds the same to all of them and counts 0 here: characters of one byte
    that no piece has, and spaces that begin no longer piece, for which ``mark`` is put in. Scores below
    ``SHUNNED`` are raised to it; a cut without such pieces is the best one all the same.
    """

    def __init__(self, vocabulary: Vocabulary):
        size, letters = len(vocabulary.pieces), vocabulary.letters
        scores = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True) if p}
        alone = {vocabulary.byte_ids[b]: chr(b) for b in range(1, 128) if chr(b) not in letters} if vocabulary.byte_ids else {}
        self.mark = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in letters)
        alone[vocabulary.pieces.index(SPACE)] = self.mark
        self.room = (EXACT - 1) // max(1, *(-s for s in scores.values() if s > SHUNNED))
        self.refused = {i for i, p in enumerate(vocabulary.pieces) if p and scores[p] <= SHUNNED and i not in alone}
        self.refused |= {size, size + 1}  # the two that are added below
        known = letters.union(alone.values()) - {self.mark}
        self.foreign = re.compile(f"([^{_characters(known)}]+)")
        after = {p[1:] for p in scores if p[0] == SPACE and len(p) > 1}
        single = {p for p in after if len(p) == 1} | {SPACE}
        longer = sorted(re.escape(p) for p in after if p[0] not in single)
        self._lone = re.compile(f"{SPACE}(?!{'|'.join([f'[{_characters(single)}]', *longer])})")

        model = messages.ModelProto()
        model.trainer_spec.model_type = messages.TrainerSpec.UNIGRAM
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        model.normalizer_spec.escape_whitespaces = False
        kinds = messages.ModelProto.SentencePiece
        for i, piece in enumerate(vocabulary.pieces):
            if i in alone:
                model.pieces.add(piece=alone[i], score=0, type=kinds.NORMAL)
            elif piece:
                model.pieces.add(piece=piece, score=max(scores[piece], SHUNNED), type=kinds.NORMAL)
            else:
                model.pieces.add(piece=f"<id {i}>", type=kinds.CONTROL)
        model.pieces.add(piece="<no piece>", type=kinds.UNKNOWN)
        model.pieces.add(piece=SPACE, score=max(scores[SPACE], SHUNNED), type=kinds.NORMAL)
        model.trainer_spec.unk_piece = "<no piece>"
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()).encode

    @staticmethod
    def fits(vocabulary: Vocabulary) -> bool:
        """Whether scores are whole, and each character of a piece, the space among them, is a piece too."""
        scored = [(p, s) for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True) if p]
        whole = all(isinstance(s, int) and s <= 0 for _, s in scored)
        return whole and SPACE in vocabulary.letters and vocabulary.letters.issuperset("".join(p for p, _ in scored))

    def cut(self, text: str) -> bytes | None:
        """The packed ids of a text of known characters; None if its best cut needs a piece that makes sums inexact."""
        ids = self._encode(self._lone.sub(self.mark, text))
        return array("i", ids).tobytes() if self.refused.isdisjoint(ids) else None


class PieceEncoder(dict):
    """The piece ids of each unit as packed 32-bit integers, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._library = None

    def __reduce__(self):
        return worker_copy, (PieceEncoder, self.vocabulary)

    def __missing__(self, unit: str) -> bytes:
        if len(self) > CACHE:
            self.clear()
        parts = self.vocabulary.parts(unit)
        if len(parts) > 1:
            found = b"".join(map(self.__getitem__, parts))
        else:
            quick = self.vocabulary.letters.issuperset(unit)
            ids = self._quick(unit) if quick else self.trace(unit, *self.scores(unit, np.zeros(1)), len(unit))[1]
            found = struct.pack(f"<{len(ids)}i", *ids)
        if len(unit) <= 64:
            self[unit] = found
        return found

    def _quick(self, unit: str) -> list[int]:
        """As ``scores`` and ``trace``, for a unit whose characters all have pieces of their own."""
        end = len(unit)
        best, came = [NEVER] * (end + 1), [None] * (end + 1)
        best[0] = 0
        for last, piece in self.vocabulary.automaton.iter(unit):
            score = best[last + 1 - piece[0]] + piece[2]
            if score > best[last + 1]:
                best[last + 1], came[last + 1] = score, piece
        ids = []
        while end:
            length, i, _ = came[end]
            ids.append(i)
            end -= length
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a text."""
        return self.cut(SPACE + text.replace(" ", SPACE)) if text else b""

    def cut(self, text: str) -> bytes:
        """The packed ids of whole units. SentencePiece itself cuts all but rare ones, many in one call."""
        if self._library is None:
            self._library = UnigramLibrary.fits(self.vocabulary) and UnigramLibrary(self.vocabulary)
        if not self._library:
            return self._by_unit(text)
        parts: list[bytes] = []
        for i, stretch in enumerate(SPACED.split(text) if SPACE * 2 in text else [text]):
            if i % 2:
                parts.append(self[stretch])
                continue
            for j, known in enumerate(self._library.foreign.split(stretch)):
                parts += [self._by_unit(known)] if j % 2 or len(known) < SHORT else self._by_library(known)
        return b"".join(parts)

    def _by_unit(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, UNITS.findall(text)))

    def _by_library(self, text: str) -> Iterator[bytes]:
        """The packed ids of a text of known characters, which is cut before spaces to fit the library."""
        at, room = 0, self._library.room
        while at < len(text):
            end = len(text) if len(text) - at <= room else text.rfind(SPACE, at + 1, at + room + 1)
            if end > 0:
                found = self._library.cut(text[at:end])
            else:  # a word that is too long
                end, found = text.find(SPACE, at + 1), None
                end = len(text) if end < 0 else end
            yield self._by_unit(text[at:end]) if found is None else found
            at = end

    def scores(self, text: str, first: np.ndarray, starts: int | None = None) -> tuple[list, list]:
        """Best score at each position, and the (start, id) that reached it; id -1 is a lone character.

        ``first`` has the scores of the first positions as the text before left them, which is
        reached from outside. No piece starts at ``starts`` or later.
        """
        v = self.vocabulary
        starts = len(text) if starts is None else starts
        best, came = [], []
        for end, found in enumerate(v.matches(text)):
            top, by = (float(first[end]) if end < len(first) else NEVER), None
            for start, i in found:
                if start < starts and best[start] + v.scores[i] > top:
                    top, by = best[start] + v.scores[i], (start, i)
            if end and end - 1 < starts and (not found or found[-1][0] < end - 1):
                if best[end - 1] + v.unknown > top:
                    top, by = best[end - 1] + v.unknown, (end - 1, -1)
            best.append(top)
            came.append(by)
        return best, came

    def trace(self, text: str, best: list, came: list, end: int) -> tuple[int, list[int]]:
        """The position where the path to ``end`` enters the text, and its ids from there on."""
        parts: list[list[int]] = []
        while came[end] is not None:
            start, i = came[end]
            parts.append([i] if i >= 0 else self.vocabulary.bytes_of(text[start]))
            end = start
        return end, [i for part in reversed(parts) for i in part]

    def _parts(self, text: str, size: int) -> tuple[int, int]:
        """The first and last position, up to ``size``, that no piece crosses; -1 if there is none."""
        inner = [m.start() for m in UNITS.finditer(text) if 0 < m.start() <= size]
        return (inner[0], inner[-1]) if inner else (-1, -1)

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best scores from each state before a chunk of ``size`` characters to each state after it.

        What lies between the first and the last word border adds the same to all of them, so it is
        left out.
        """
        states = self.vocabulary.longest
        first, last = self._parts(text, size)
        out = np.full((states, states), NEVER)
        if first < 0:
            for i in range(min(states, size + 1)):
                start = np.full(i + 1, NEVER)
                start[i] = 0
                ends = self.scores(text, start, size)[0][size : size + states]
                out[i, : len(ends)] = ends
            return out
        tail = self.scores(text[last:], np.zeros(1), size - last)[0][size - last :][:states]
        for i in range(min(states, first + 1)):
            start = np.full(i + 1, NEVER)
            start[i] = 0
            head = self.scores(text[:first], start)[0][first]
            out[i, : len(tail)] = [head + t for t in tail]
        return out

    def traces(self, text: str, size: int, first: np.ndarray) -> tuple[bytes, list[tuple[int, bytes]]]:
        """The ids that all paths through the chunk share, and what each state after it adds.

        For each such state that is the state before the chunk (-1 if it cannot be reached) and the
        ids that follow the shared ones.
        """
        cut, last = self._parts(text, size)
        shared, entry = b"", None
        if cut >= 0:
            entry, head = self.trace(text[:cut], *self.scores(text[:cut], first[: cut + 1]), cut)
            shared = np.array(head, np.int32).tobytes() + self.cut(text[cut:last])
            text, size, first = text[last:], size - last, np.zeros(1)
        best, came = self.scores(text, first, size)
        ends = []
        for end in range(size, min(len(text), size + self.vocabulary.longest - 1) + 1):
            if best[end] > NEVER:
                start, ids = self.trace(text, best, came, end)
                ends.append((start if entry is None else entry, np.array(ids, np.int32).tobytes()))
            else:
                ends.append((-1, b""))
        return shared, ends


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrices of best scores over two neighbours, from those of each; associative."""
    out = np.full(a.shape, NEVER)
    for k in range(a.shape[1]):
        np.maximum(out, a[:, :, k, None] + b[:, k, None, :], out=out)
    return out


def prefixes(matrices: np.ndarray) -> np.ndarray:
    """Each matrix combined with all before it, by a scan that first joins pairs."""
    if len(matrices) == 1:
        return matrices
    pairs = prefixes(combine(matrices[:-1:2], matrices[1::2]))
    out = matrices.copy()
    out[1::2] = pairs
    out[2::2] = combine(pairs[: len(out[2::2])], matrices[2::2])
    return out


def _entries(group: pd.DataFrame) -> pd.DataFrame:
    """The score of each state before each chunk of one text."""
    group = group.sort_values("at")
    size = math.isqrt(len(group["matrix"].iloc[0]) // 8)
    matrices = np.stack([np.frombuffer(m).reshape(size, size) for m in group["matrix"]])
    matrices = matrices - matrices.max(axis=(1, 2), keepdims=True)
    start = np.where(np.arange(size) == 0, 0.0, NEVER)
    first = [start, *prefixes(matrices)[:-1, 0]]
    return pd.DataFrame({"key": group["key"], "at": group["at"], "first": [f.tobytes() for f in first]})


def _joined(group: pd.DataFrame) -> pd.DataFrame:
    """The ids of one text: from the last chunk on, each picks the trace that its follower enters by."""
    state, parts = 0, []
    for shared, ends in group.sort_values("at", ascending=False)[["shared", "ends"]].itertuples(index=False):
        parts += [ends[state]["ids"], shared]
        state = ends[state]["entry"]
    ids = np.frombuffer(b"".join(reversed(parts)), np.int32)
    return pd.DataFrame({"key": [group["key"].iloc[0]], "pieces": [ids]})


def _id_lists(packed: Iterable[bytes]) -> pa.Array:
    """An array of the packed ids, which are taken one by one, so that they are held once."""
    ids, ends = bytearray(), [0]
    for p in packed:
        ids += p
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """The id and the ``pieces`` (array of ids) of every row of ``docs``, repeated rows included.

    NULL and empty texts have no pieces. Texts of up to ``chunk`` characters are encoded as they are
    read. Longer ones go the way through chunks, each different text once.
    """
    chunk = max(chunk, vocabulary.longest)
    encoder = PieceEncoder(vocabulary)
    text, long = F.col(text_column), F.coalesce(F.length(text_column) > chunk, F.lit(False))

    @F.arrow_udf("array<int>")
    def whole(batch: pa.Array) -> pa.Array:
        return _id_lists(encoder.encode(t.as_py()) for t in batch)

    @F.arrow_udf("binary")
    def matrix(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), sizes.to_pylist(), strict=True)
        return pa.array([encoder.matrix(t, n).tobytes() for t, n in pairs], pa.binary())

    traces_type = pa.struct(
        [("shared", pa.binary()), ("ends", pa.list_(pa.struct([("entry", pa.int32()), ("ids", pa.binary())])))]
    )

    @F.arrow_udf("shared binary, ends array<struct<entry: int, ids: binary>>")
    def traces(texts: pa.Array, sizes: pa.Array, firsts: pa.Array) -> pa.Array:
        out = []
        for t, n, first in zip(texts.to_pylist(), sizes.to_pylist(), firsts.to_pylist(), strict=True):
            shared, ends = encoder.traces(t, n, np.frombuffer(first))
            out.append({"shared": shared, "ends": [{"entry": e, "ids": i} for e, i in ends]})
        return pa.array(out, traces_type)

    key = F.sha2(text, 256).alias("key")
    spaced = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    chunks = (
        docs.where(long)
        .select(key, text.alias("text"))
        .dropDuplicates(["key"])
        .select("key", spaced.alias("text"), F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(chunk))).alias("at"))
        .select(
            "key",
            "at",
            F.least(F.lit(chunk), F.length("text") - F.col("at")).alias("size"),
            F.substring("text", F.col("at") + 1, F.lit(chunk + vocabulary.longest - 1)).alias("part"),
        )
        .repartition("key", "at")  # the chunks of one text go to many tasks
    )
    entries = (
        chunks.select("key", "at", matrix("part", "size").alias("matrix"))
        .groupBy("key")
        .applyInPandas(_entries, "key string, at int, first binary")
    )
    found = (
        chunks.join(entries, ["key", "at"])
        .select("key", "at", traces("part", "size", "first").alias("found"))
        .select("key", "at", "found.shared", "found.ends")
        .groupBy("key")
        .applyInPandas(_joined, "key string, pieces array<int>")
    )
    short = docs.where(~long).select(F.col(id_column), whole(text).alias("pieces"))
    return short.unionByName(docs.where(long).select(F.col(id_column), key).join(found, "key").drop("key"))


def decode(pieces: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of each array of piece ids; NULL stays NULL. Undoes ``encode``."""
    table = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
    for value, i in enumerate(vocabulary.byte_ids):
        table[i] = bytes([value])

    @F.arrow_udf("string")
    def text(batch: pa.Array) -> pa.Array:
        ids = batch.flatten().to_numpy()

        def texts() -> Iterable[str | None]:  # text by text, which bounds the memory
            at = 0
            for n in batch.value_lengths().to_pylist():
                parts = map(table.__getitem__, ids[at : at + (n or 0)].tolist())
                yield None if n is None else b"".join(parts)[1:].decode("utf-8", "replace")
                at += n or 0

        return pa.array(texts(), pa.string(), size=len(batch))

    return text(pieces)
