"""Packs tokenized documents into as few fixed-length training sequences as possible.

Only the number of documents of each length matters for a good packing, and there are no more
lengths than a sequence has tokens. So the plan is made from that small table: large lengths are
sorted into groups of equal size, each rounded up to its longest member, and the best ways to fill a
sequence with the few rounded lengths are found; then the actual lengths take the places, and small
ones go where they fit best. The plan gives each length ranges of places, and every document finds
its own place by its number among the documents of its length.
"""

from __future__ import annotations

import bisect
import json
import os
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuemart.llm.shared import stored, worker_copy

CACHE = 300_000  # words remembered by a worker
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BEFORE_SPACE = re.compile(r" (?=\s|$)")
SEPARATOR = bytes(4)  # id 0 ends a document


class ByteTokenizer(dict):
    """Packed ids of each word with the space before it, for a byte-level BPE tokenizer file.

    The tokenizer never joins a space to the word before it, so words can be looked up one by one.
    Texts that hold a special token's string are left to the tokenizer itself.
    """

    def __init__(self, source: str):
        self.source = source
        model = json.loads(source)
        self.special = [t["content"] for t in model["added_tokens"]]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        self.ranks = {
            bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in self.special
        }
        self._tokenizers = None

    @classmethod
    def from_file(cls, path: str) -> ByteTokenizer:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def __reduce__(self):
        return worker_copy, (ByteTokenizer, self.source)

    def _load(self) -> tuple:
        if self._tokenizers is None:
            import tiktoken
            from tokenizers import Tokenizer

            fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
            self._tokenizers = fast, Tokenizer.from_str(self.source)
        return self._tokenizers

    def _ids(self, text: str) -> bytes:
        return np.array(self._load()[0].encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(word) <= 64:
            if len(self) > CACHE:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return np.array(self._load()[1].encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if BEFORE_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def token_pieces(text: Column | str, tokenizer: ByteTokenizer, size: int) -> Column:
    """An array of (start, length, ids_crc32) for each text, its ids followed by one id 0.

    Only what is longer than ``size`` is cut, into pieces of ``size`` ids of which the first may be
    shorter. A NULL text counts as an empty one.
    """

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(batch: pa.Array) -> pa.Array:
        starts, lengths, sums, ends = [], [], [], [0]
        for text in batch.to_pylist():
            ids = tokenizer.encode(text) + SEPARATOR
            at, total = 0, len(ids) // 4
            while at < total:
                n = (total - at) % size or size
                starts.append(at)
                lengths.append(n)
                sums.append(zlib.crc32(ids[4 * at : 4 * (at + n)]))
                at += n
            ends.append(len(starts))
        columns = [pa.array(c, pa.int64()) for c in (starts, lengths, sums)]
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "ids_crc32"])
        )

    return cut.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


@dataclass
class Bins:
    """Sequences that are filled alike: how many, the room left, and (length, times) in order."""

    count: int
    room: int
    items: tuple[tuple[int, int], ...]


def _patterns(sizes: list[int], left: list[int], size: int) -> list[tuple[list[int], int]]:
    """How to fill sequences with the rounded lengths: (how many of each, how often), until none is left.

    Each pattern holds the longest length that is left and, of all ways to add others, one that
    fills the sequence most.
    """
    out = []
    while any(left):
        top = next(g for g, n in enumerate(left) if n)
        room = size - sizes[top]
        sums = [1]  # bit n of the g-th number: n can be filled with the first g lengths
        full = 1 << room
        for g, length in enumerate(sizes):
            reached = sums[-1]
            for k in range(1, min(left[g] - (g == top), room // length) + 1):
                reached |= sums[-1] << k * length
            sums.append(reached & (2 * full - 1))
            if reached & full:
                break
        used = [0] * len(sizes)
        used[top] = 1
        at = sums[-1].bit_length() - 1
        for g in range(len(sums) - 2, -1, -1):
            while not sums[g] >> at & 1:
                used[g] += 1
                at -= sizes[g]
        times = min(left[g] // n for g, n in enumerate(used) if n)
        for g, n in enumerate(used):
            left[g] -= n * times
        out.append((used, times))
    return out


def plan_bins(counts: dict[int, int], size: int, groups: int = 2048) -> list[Bins]:
    """A packing of ``counts[length]`` documents of each length into sequences of ``size``."""
    large = sorted((n for n in counts if size // 8 < n <= size and counts[n]), reverse=True)
    share = sum(counts[n] for n in large) / groups
    queues: list[list[list[int]]] = []  # of each group: [length, documents left], longest first
    done = 0
    for n in large:
        if not queues or done >= share * len(queues):
            queues.append([])
        queues[-1].append([n, counts[n]])
        done += counts[n]
    bins: list[Bins] = []
    for used, times in _patterns([q[0][0] for q in queues], [sum(c for _, c in q) for q in queues], size):
        slots = []
        for g, n in enumerate(used):
            for _ in range(n):
                slots.append(_take(queues[g], times))
        while times:
            count = min(slot[-1][1] for slot in slots)
            lengths = [slot[-1][0] for slot in slots]
            bins.append(Bins(count, size - sum(lengths), tuple((n, 1) for n in lengths)))
            for slot in slots:
                slot[-1][1] -= count
                if not slot[-1][1]:
                    slot.pop()
            times -= count
    _fit_small(bins, {n: counts[n] for n in sorted(counts, reverse=True) if 0 < n <= size // 8}, size)
    return bins


def _take(queue: list[list[int]], many: int) -> list[list[int]]:
    """The next ``many`` documents of a group as [length, number], the last ones first."""
    out = []
    while many:
        n = min(many, queue[0][1])
        out.append([queue[0][0], n])
        many -= n
        queue[0][1] -= n
        if not queue[0][1]:
            queue.pop(0)
    return out[::-1]


def _fit_small(bins: list[Bins], small: dict[int, int], size: int) -> None:
    """Puts each length, longest first, where it leaves the least room; opens new sequences for the rest."""
    by_room: dict[int, list[Bins]] = {}
    for b in bins:
        by_room.setdefault(b.room, []).append(b)
    rooms = sorted(by_room)

    def place(b: Bins) -> None:
        if b.room not in by_room:
            bisect.insort(rooms, b.room)
        by_room.setdefault(b.room, []).append(b)

    for length, left in small.items():
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fresh = Bins(max(1, left // (size // length)), size, ())
                bins.append(fresh)
                place(fresh)
                continue
            room = rooms[at]
            b = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
                rooms.pop(at)
            times = min(room // length, max(1, left // b.count))
            if b.count * times > left:  # one each, in as many of the sequences as there are documents
                rest = Bins(b.count - left, b.room, b.items)
                bins.append(rest)
                place(rest)
                b.count = left
            left -= b.count * times
            b.room -= length * times
            b.items += ((length, times),)
            place(b)


def _places(bins: list[Bins]) -> dict[str, np.ndarray]:
    """For each length, by the number of its document: the first sequence, their count, and the offset."""
    rows, sequence, number = [], 0, {}
    for b in bins:
        offset = 0
        for length, times in b.items:
            first = number.get(length, 0)
            rows.append((length, first, sequence, b.count, offset))
            number[length] = first + b.count * times
            offset += length * times
        sequence += b.count
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "sequence", "count", "offset"), table.T.copy(), strict=True))


def pack(
    docs: DataFrame, tokenizer: ByteTokenizer, size: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The place of every piece of every document, repeated documents included.

    Columns: the id, ``piece`` (from 0), ``start`` and ``length`` in the document's ids, ``ids_crc32``,
    ``sequence_id``, and ``offset`` in that sequence, which has no gaps.

    The pieces are written to the cluster's shared folder with the number of the task that cut them.
    A task's pieces of one length are numbered alone, so no length gathers in one task, and numbers
    go on from task to task. What the driver sees is one count for each length.
    """
    pieces = stored(
        docs.select(F.col(id_column), F.posexplode(token_pieces(F.col(text_column), tokenizer, size)).alias("piece", "p"))
        .select(id_column, "piece", "p.*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")),
        "pieces",
    )
    counts = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("many")), "piece-counts")
    total = {r["length"]: r["many"] for r in counts.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    places = _places(plan_bins(total, size))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "task").orderBy("row")) - 1

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, n = lengths.to_numpy(), numbers.to_numpy()
        low, high = np.searchsorted(places["length"], length), np.searchsorted(places["length"], length, "right")
        while (open_ := high - low > 1).any():  # halves the range of places that holds the number
            middle = (low + high) // 2
            right = open_ & (places["first"][np.minimum(middle, len(places["first"]) - 1)] <= n)
            low, high = np.where(right, middle, low), np.where(open_ & ~right, middle, high)
        n = n - places["first"][low]
        sequence = places["sequence"][low] + n % places["count"][low]
        offset = places["offset"][low] + n // places["count"][low] * length
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return (
        pieces.withColumn("number", number)
        .join(before, ["length", "task"])
        .withColumn("place", place("length", F.col("number") + F.col("before")))
        .select(id_column, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )
