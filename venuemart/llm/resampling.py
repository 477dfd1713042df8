"""Importance resampling: draws documents so that their word n-grams follow those of a target.

Every text is a bag of features, its runs of one to three words, hashed into buckets. A bucket's gain
is the logarithm of how much more frequent it is in the target; a document weighs the sum of its gains,
and the draw adds Gumbel noise to the weights and takes the highest.

Texts are cut into lines, since corpora repeat lines far more than texts. The features inside a line
are counted once for each different line and multiplied by its occurrences. The runs of words that
cross from one line to the next are added for each document from the words at the borders.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuemart.llm.shared import placed, stored, worker_copy

LONGEST = 3  # words in a feature
CACHE = 300_000  # words remembered by a worker
SLAB = 1 << 18  # words looked at together
# Small letters, digits and all bytes of letters beyond ASCII stay, capitals become small, the rest parts words.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
LINES = WORDS[:10] + b"\n" + WORDS[11:]


class Hasher(dict):
    """crc32 of runs of words joined by spaces, put together from the words' own.

    The crc32 of two strings in a row is that of the second, combined with a linear image of the
    first's that only depends on the length of the second. A word is kept as its crc32 and, above 32
    bits, the number of its length.
    """

    def __init__(self):
        self.lengths: dict[int, int] = {}
        self.images = np.zeros((0, 4, 256), np.uint32)  # by length, of each value of each byte
        self.spaces = np.zeros(0, np.uint32)  # crc32 of a space, followed by as many zero bytes

    def __reduce__(self):
        return worker_copy, (Hasher,)

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHE:
            self.clear()
        if len(word) not in self.lengths:
            self._learn(len(word))
        self[word] = number = self.lengths[len(word)] << 32 | zlib.crc32(word)
        return number

    def _learn(self, length: int) -> None:
        """The images of a crc32 that ``length`` bytes and a space before them follow."""
        zeros = bytes(length + 1)
        none = zlib.crc32(zeros)
        bits = np.array([zlib.crc32(zeros, 1 << bit) ^ none for bit in range(32)], np.uint32).reshape(4, 8, 1)
        image = np.bitwise_xor.reduce(bits * (np.arange(256, dtype=np.uint32) >> np.arange(8, dtype=np.uint32)[:, None] & 1), axis=1)
        self.lengths[length] = len(self.images)
        self.images = np.concatenate([self.images, image[None]])
        self.spaces = np.append(self.spaces, np.uint32(zlib.crc32(zeros[1:], zlib.crc32(b" ")) ^ zlib.crc32(zeros[1:])))

    def runs(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """crc32 of all runs of one word, of two, and so on, each by the place of its first word."""
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        kinds, own = (codes >> np.uint64(32)).astype(np.int64), codes.astype(np.uint32)
        after, run = own ^ self.spaces[kinds], own
        yield run
        for size in range(1, LONGEST):
            before, kind = run[:-1], kinds[size:]
            run = after[size:].copy()
            for byte in range(4):
                run ^= self.images[kind, byte, before >> np.uint32(8 * byte) & np.uint32(255)]
            yield run


def line_features(hasher: Hasher, lines: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the line, bucket) of each run of words inside a line, some at a time."""
    words, owners, held = [], [], 0
    for number, line in enumerate(lines):
        own = line.translate(WORDS).split()
        for at in range(0, max(len(own), 1), SLAB):  # a longer line goes in parts that overlap
            part = own[max(at - LONGEST + 1, 0) : at + SLAB]
            words.append(part)
            owners.append((number, len(part), min(at, LONGEST - 1)))
            held += len(part)
            if held >= SLAB:
                yield from _inside(hasher, words, owners, buckets)
                words, owners, held = [], [], 0
    yield from _inside(hasher, words, owners, buckets)


def _inside(hasher: Hasher, words: list[list[bytes]], owners: list[tuple], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not owners:
        return
    number, sizes, seen = np.array(owners).T
    part = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for size, run in enumerate(hasher.runs([w for own in words for w in own])):
        first, last = part[: len(run)], part[size:]
        new = (first == last) & (place[: len(run)] + size >= seen[first])  # ends beyond the part before
        yield number[first[new]], (run[new] % np.uint32(buckets)).astype(np.int64)


def border_features(hasher: Hasher, text: bytes, buckets: int) -> np.ndarray:
    """The buckets of the runs of words that cross from one line of the text to another."""
    if b"\n" not in text:
        return np.zeros(0, np.int64)
    near, words, lines = LONGEST - 1, [], []
    for number, line in enumerate(text.translate(LINES).split(b"\n")):
        own = line.split(None, near)
        if len(own) > near:  # the words between the first and the last ones are in no such run
            own[near:] = own[near].rsplit(None, near)[-near:]
        words += own
        lines += [number] * len(own)
    lines, found = np.array(lines, np.int64), []
    for size, run in enumerate(hasher.runs(words) if words else ()):
        crossing = lines[: len(run)] != lines[size:]
        found.append(run[crossing] % np.uint32(buckets))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def _different_lines(docs: DataFrame, text_column: str) -> DataFrame:
    """Each different ``line`` of the texts, and the ``times`` that it occurs."""
    lines = docs.select(F.explode(F.split(F.col(text_column), "\n")).alias("line")).where("line <> ''")
    return stored(lines.groupBy("line").agg(F.count(F.lit(1)).alias("times")), "lines")


def _border_buckets(text: Column, hasher: Hasher, buckets: int) -> Column:
    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([border_features(hasher, (t or "").encode(), buckets).astype(np.int32) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return found.asNondeterministic()(text)


def feature_counts(lines: DataFrame, borders: DataFrame, buckets: int) -> np.ndarray:
    """The features of a whole table in each bucket, from its different lines and its texts' borders."""
    hasher = Hasher()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            times = batch["times"].to_numpy()
            for line, bucket in line_features(hasher, [t.encode() for t in batch["line"].to_pylist()], buckets):
                np.add.at(total, bucket, times[line])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    inside = lines.mapInArrow(count, "bucket bigint, n bigint")
    crossing = borders.select(F.explode(F.col("borders").cast("array<bigint>")).alias("bucket"), F.lit(1).cast("bigint").alias("n"))
    sums = inside.unionByName(crossing).groupBy("bucket").agg(F.sum("n")).collect()  # a row for each bucket, at most
    counts = np.zeros(buckets, np.int64)
    for bucket, n in sums:
        counts[bucket] = n
    return counts


def gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target, as a logarithm in whole thousandths."""
    of_all, of_target, size = int(counts.sum()), int(target.sum()), len(counts)
    ratio = [(t + 1) * (of_all + size) / ((s + 1) * (of_target + size)) for s, t in zip(counts.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _line_weights(lines: DataFrame, gain: np.ndarray) -> DataFrame:
    """The ``key`` of each line, its ``weight`` and its number of ``words``."""
    hasher = Hasher()

    @F.arrow_udf("weight bigint, words bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        lines = [t.encode() for t in texts.to_pylist()]
        weight, features = np.zeros((2, len(lines)), np.int64)
        for line, bucket in line_features(hasher, lines, len(gain)):
            np.add.at(weight, line, gain[bucket])
            features += np.bincount(line, minlength=len(lines))
        words = np.where(features > 0, (features + LONGEST) // LONGEST, 0)  # each word but the last ones begins LONGEST runs
        return pa.StructArray.from_arrays([pa.array(weight), pa.array(words)], ["weight", "words"])

    return lines.select(_key(F.col("line")).alias("key"), weigh.asNondeterministic()("line").alias("w")).select("key", "w.*")


def _key(line: Column) -> Column:
    return F.unhex(F.md5(line))


def resampled(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    buckets: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with its weight, and the ``rank`` in which it is drawn (NULL if it isn't).

    ``percent`` of the rows that have ``least_words`` or more are drawn without replacement, those with
    the highest ``score``, ties to the smaller id. The noise in the score comes from ``seed`` and the id;
    so a repeated id has the same noise each time, and a NULL id has that of an empty one. A NULL text
    has no words. Columns: the id, ``n_features``, ``weight``, ``score``, ``rank`` (from 1).
    """
    hasher, text = Hasher(), F.col(text_column)
    lines = _different_lines(docs, text_column)
    keys = F.transform(F.filter(F.split(text, "\n"), lambda line: line != ""), _key)
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_column), keys.alias("keys"), _border_buckets(text, hasher, buckets).alias("borders"))
    rows = stored(rows, "borders")
    wanted = target.select(_border_buckets(text, hasher, buckets).alias("borders"))
    gain = gains(feature_counts(lines, rows, buckets), feature_counts(_different_lines(target, text_column), wanted, buckets))

    @F.arrow_udf("bigint")
    def weigh(found: pa.Array) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(gain[found.flatten().to_numpy()])])
        ends = np.cumsum([0, *found.value_lengths().to_pylist()])
        return pa.array(sums[ends[1:]] - sums[ends[:-1]])

    inside = (
        rows.select("_row", F.explode("keys").alias("key"))
        .join(_line_weights(lines, gain), "key")
        .groupBy("_row")
        .agg(F.sum("weight").alias("inside"), F.sum("words").alias("words"))
    )
    none = F.lit(0).cast("bigint")
    words, noise = F.coalesce("words", none), F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(noise, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 2**32
    weighed = stored(
        rows.select("_row", id_column, weigh("borders").alias("weight"))
        .join(inside, "_row", "left")
        .select(
            id_column,
            sum((F.greatest(words - n, none) for n in range(1, LONGEST)), words).alias("n_features"),
            (F.col("weight") + F.coalesce("inside", none)).alias("weight"),
            (words >= least_words).alias("_long"),
        )
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))),
        "weights",
    )
    drawn = weighed.where("_long").count() * percent // 100
    ordered = placed(weighed.where("_long").withColumns({"_one": F.lit(0), "_low": -F.col("score")}), ["_one"], ["_low", id_column], "_at", "_size")
    rank = F.when(F.col("_at") < drawn, F.col("_at") + 1)
    columns = [id_column, "n_features", "weight", "score"]
    return ordered.select(*columns, rank.alias("rank")).unionByName(weighed.where("NOT _long").select(*columns, F.lit(None).cast("bigint").alias("rank")))
