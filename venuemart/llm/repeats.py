"""Removes passages that an earlier document has already: every byte of a string of ``span`` bytes that
also stands in a document with a smaller id.

Texts are cut so that equal strings of ``span`` bytes meet in one bucket. Of the short strings inside
each of them the one with the least hash, its anchor, names the bucket; neighbours that share their
anchor travel as one piece of text. A piece that a smaller document has word for word is settled at
once, first among the documents that a task reads together and then in the bucket. Pieces that share
only their anchor are indexed: a Burrows-Wheeler transform of them is kept as runs of equal letters,
with the least document sampled at the end of each run. All pieces are then streamed through the runs,
and what agrees with a smaller document for ``span`` bytes or more is marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 16  # bytes of an anchor
CHUNK = 16 << 20  # bytes of text that a task cuts at once
BUCKET = 8 << 20  # bytes of text per bucket, before neighbours overlap
SLAB = 1 << 17  # bytes hashed at once, which fit in a processor's cache
LEVEL = 6  # of compression, for what is shuffled
DEPTH = 7  # letters that the first sorting key holds


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=LEVEL).compress(np.ascontiguousarray(values).tobytes())


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


def _anchor_hashes(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of strings of 16 bytes, given as two numbers each; the last 16 bits are left free."""
    mixed = low * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += high
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed &= np.uint64(0xFFFFFFFFFFFF0000)
    return mixed


def cut(data: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """The pieces of texts that stand one after the other in ``data`` and end at ``ends``.

    Returns the place, the length, the anchor's offset and the anchor's hash of each piece. Every
    string of ``span`` bytes inside a text lies in just one piece of those that have its anchor.
    """
    width, found = span - ANCHOR + 1, []
    begins = np.concatenate([[0], ends[:-1]])
    for at in range(0, len(data) - span + 1, SLAB):
        part = data[at : at + SLAB + span - 1]
        words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(part, 8)).view(np.uint64)[:, 0]
        count = len(part) - ANCHOR + 1
        hashes = _anchor_hashes(words[:count], words[8 : 8 + count])
        hashes |= np.arange(at, at + count, dtype=np.uint64) & np.uint64(0xFFFF)  # where the anchor stands
        least, step = hashes, 1
        while 2 * step <= width:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        windows = len(part) - span + 1
        least = np.minimum(least[:windows], least[width - step : width - step + windows])
        first = np.flatnonzero(least[1:] != least[:-1]) + 1
        inside = begins[np.searchsorted(begins, at, "right") : np.searchsorted(begins, at + windows)] - at
        starts = np.unique(np.concatenate([[0], first, inside]))
        found.append((starts + at, np.append(starts[1:], windows) + at, least[starts]))
    if not found:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    starts, stops, least = map(np.concatenate, zip(*found, strict=True))
    stops = np.minimum(stops, ends[np.searchsorted(ends, starts, "right")] - span + 1)
    held = stops > starts
    starts, stops, least = starts[held], stops[held], least[held]
    offset = (least - starts.astype(np.uint64)) & np.uint64(0xFFFF)
    return starts, stops - starts + span - 1, offset.astype(np.int64), least >> np.uint64(16)


def mixed_groups(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether another id than the row's own, or than its neighbours', comes with the same hash."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    own, out = ids[order], np.zeros(len(hashes), bool)
    mixed = np.minimum.reduceat(own, first) < np.maximum.reduceat(own, first)
    out[order] = np.repeat(mixed, np.diff(np.append(first, len(order))))
    return out


class Occurrences:
    """Where equal pieces of text stand: one entry for each different piece, and all its places."""

    def __init__(self, pieces: list[bytes], ids: np.ndarray):
        self.texts = list(dict.fromkeys(pieces))
        numbers = dict(zip(self.texts, range(len(self.texts)), strict=True))
        self.piece = np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces))
        self.least = np.full(len(self.texts), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.piece, ids)
        self.settled = ids > self.least[self.piece]  # a smaller document has the whole piece


class RunIndex:
    """The Burrows-Wheeler transform of short texts as runs, each with the least id that it stands for.

    The rows of the transform are the suffixes of all texts in their order. A run has the same letter
    before each of its suffixes, and all of them agree on their first ``span`` bytes or are shorter.
    """

    def __init__(self, texts: list[bytes], ids: np.ndarray, span: int):
        self.sizes = np.array([len(t) for t in texts])
        self.ids, self.span = ids, span
        ends = np.cumsum(self.sizes + 1) - 1  # where each text's end mark stands
        owner = np.repeat(np.arange(len(texts)), self.sizes + 1)
        letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        letters[ends] = 0
        left = ends[owner] - np.arange(len(letters))  # letters up to the end mark
        key = np.zeros(len(letters), np.int64)
        for k in range(DEPTH):
            key <<= 9
            key[: len(key) - k] += np.where(left[: len(key) - k] > k, letters[k:], 0)
        rank, depth = self._ranks(key), DEPTH

        def joined(by: int) -> np.ndarray:
            """Equal for suffixes that agree on ``by`` more letters than ``rank`` tells apart."""
            after = np.zeros(len(rank), np.int64)
            after[: len(rank) - by] = np.where(left[: len(rank) - by] > by, rank[by:] + 1, 0)
            return rank * (len(rank) + 1) + after

        same = None
        while depth <= self.sizes.max():
            if depth <= span <= 2 * depth:
                same = joined(span - depth)
            rank, depth = self._ranks(joined(depth)), 2 * depth
        order = np.argsort(rank * len(rank) + np.arange(len(rank)))  # suffixes equal to the end keep the texts' order
        before = letters[order - 1]
        own = same[order]
        border = np.concatenate([[True], own[1:] != own[:-1]])
        least = np.minimum.reduceat(ids[owner[order]], np.flatnonzero(border))
        self.starts = np.flatnonzero(border | np.concatenate([[True], before[1:] != before[:-1]]))
        self.letters = before[self.starts]
        self.samples = least[(np.cumsum(border) - 1)[self.starts]]
        follow = np.empty(len(order), np.int64)
        follow[np.argsort(before.astype(np.int16), kind="stable")] = np.arange(len(order))
        self.follow = follow[self.starts]

    @staticmethod
    def _ranks(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
        return ranks

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, place) of each string of ``span`` bytes that a text with a smaller id has, too.

        Streams all texts at once, from their ends: a step takes each one's row to the suffix that
        is one letter longer.
        """
        texts, rows = np.arange(len(self.sizes)), np.arange(len(self.sizes))
        run = np.searchsorted(self.starts, rows, "right") - 1
        found = []
        for size in range(1, self.sizes.max() + 1):
            goes_on = self.sizes[texts] >= size
            texts, rows, run = texts[goes_on], rows[goes_on], run[goes_on]
            rows = self.follow[run] + rows - self.starts[run]
            run = np.searchsorted(self.starts, rows, "right") - 1
            if size >= self.span:
                hit = texts[self.samples[run] < self.ids[texts]]
                found.append((hit, self.sizes[hit] - size))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


MARK = 1 << 20  # a mark is its start times this, plus its length
MARKS = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("mark", pa.int64())])
PIECES = ("texts", "lengths", "offsets", "ids", "keys", "places")


def _marks(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
    return pa.table([ids, keys, np.asarray(starts) * MARK + np.asarray(stops) - np.asarray(starts)], schema=MARKS)


def _sent(span: int, buckets: int):
    """Cuts texts, and gives the pieces for each bucket.

    What is settled among the texts of a chunk goes along as marks, in whichever bucket: so a passage
    that most documents have takes one place per chunk in its own bucket.
    """
    kind = pa.schema([("bucket", pa.int64()), *((name, pa.binary()) for name in (*PIECES, "marks"))])

    def row(bucket: int, **columns: np.ndarray) -> pa.RecordBatch:
        values = {name: _packed(column) for name, column in columns.items()} | {"bucket": int(bucket)}
        return pa.RecordBatch.from_pylist([values], schema=kind)

    def flush(texts: list[bytes], ids: list[int], keys: list[int]) -> Iterator[pa.RecordBatch]:
        data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
        places, lengths, offsets, hashes = cut(data, ends, span)
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        doc = np.searchsorted(ends, places, "right")
        own, key = np.array(ids, np.int64)[doc], np.array(keys, np.int64)[doc]
        starts, raw = places - (ends - [len(t) for t in texts])[doc], data.tobytes()
        pieces = lambda some: [raw[a:b] for a, b in zip(places[some].tolist(), (places + lengths)[some].tolist(), strict=True)]
        some = np.flatnonzero(mixed_groups(hashes, own))
        settled = some[Occurrences(pieces(some), own[some]).settled]
        bucket[settled] = buckets  # behind all others
        order = np.argsort(bucket, kind="stable")[: len(bucket) - len(settled)]
        for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
            columns = (
                np.frombuffer(b"".join(pieces(some)), np.uint8),
                lengths[some].astype(np.uint16),
                offsets[some].astype(np.uint8),
                np.diff(own[some], prepend=0),
                np.diff(key[some], prepend=0),
                np.diff(starts[some], prepend=0).astype(np.int64),
            )
            yield row(bucket[some[0]], **dict(zip(PIECES, columns, strict=True)))
        if len(settled):
            marks = np.stack([own, key, starts, starts + lengths])[:, settled]
            yield row(key[0] % buckets, marks=marks)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids, keys, held = [], [], [], 0
        for batch in batches:
            for text, i, key in zip(batch["text"], batch["id"].to_pylist(), batch["key"].to_pylist(), strict=True):
                text = text.as_py()
                texts.append(text)
                ids.append(i)
                keys.append(key)
                held += len(text)
                if held >= CHUNK:
                    yield from flush(texts, ids, keys)
                    texts, ids, keys, held = [], [], [], 0
        if texts:
            yield from flush(texts, ids, keys)

    return send


def _strings(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes, 16 at most, at each place."""
    parts = np.zeros((len(at), 16), np.uint8)
    parts[:, :size] = data[at[:, None] + np.arange(size)]
    parts = parts.view(np.uint64)
    return _anchor_hashes(parts[:, 0], parts[:, 1])


def _alike(texts: list[bytes], ids: np.ndarray, offsets: np.ndarray, span: int) -> np.ndarray:
    """Whether a text may agree with one of another id for ``span`` bytes.

    Such a string has the anchor and at least ``half`` bytes on one side of it, so the other text must
    have those, too.
    """
    data, half = np.frombuffer(b"".join(texts), np.uint8), min((span - ANCHOR + 1) // 2, 16)
    sizes, out = np.array([len(t) for t in texts]), np.zeros(len(texts), bool)
    anchors = np.cumsum(sizes) - sizes + offsets
    for side, room in ((-half, offsets >= half), (ANCHOR, sizes - offsets >= ANCHOR + half)):
        some = np.flatnonzero(room)
        both = _strings(data, anchors[some], ANCHOR) ^ (_strings(data, anchors[some] + side, half) >> np.uint64(13))
        out[some] |= mixed_groups(both, ids[some])
    return out


def _met(span: int):
    """Marks what is repeated among the pieces of one bucket."""

    def meet(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        out = [_marks(*_unpacked(r["marks"], np.int64).reshape(4, -1)) for r in rows if r["marks"] is not None]
        rows = [r for r in rows if r["marks"] is None]
        if not rows:
            return pa.concat_tables(out)
        read = lambda name, kind: [_unpacked(r[name], kind) for r in rows]
        data, lengths, offsets = map(np.concatenate, (read("texts", np.uint8), read("lengths", np.uint16), read("offsets", np.uint8)))
        lengths = lengths.astype(np.int64)
        ids, keys, places = (np.concatenate([np.cumsum(part) for part in read(name, np.int64)]) for name in ("ids", "keys", "places"))
        ends = np.cumsum(lengths)
        some = np.flatnonzero(mixed_groups(_strings(data, ends - lengths + offsets, ANCHOR), ids))
        if not len(some):
            return pa.concat_tables([*out, _marks(*np.zeros((4, 0), np.int64))])
        raw = data.tobytes()
        pieces = Occurrences([raw[a:b] for a, b in zip((ends - lengths)[some].tolist(), ends[some].tolist(), strict=True)], ids[some])
        done, open_ = some[pieces.settled], some[~pieces.settled]
        out.append(_marks(ids[done], keys[done], places[done], places[done] + lengths[done]))
        offset = np.zeros(len(pieces.texts), np.int64)
        offset[pieces.piece] = offsets[some]
        alike = np.flatnonzero(_alike(pieces.texts, pieces.least, offset, span))
        if len(alike):
            text, place = RunIndex([pieces.texts[a] for a in alike.tolist()], pieces.least[alike], span).marks()
            order = np.lexsort((place, text))
            text, place = alike[text[order]], place[order]
            first = np.concatenate([[True], (np.diff(text) != 0) | (np.diff(place) != 1)])[: len(text)]
            last = np.append(first[1:], True)[: len(text)]
            runs = pa.table({"piece": text[first], "from": place[first], "to": place[last] + span})
            where = pa.table({"piece": pieces.piece[~pieces.settled], "id": ids[open_], "key": keys[open_], "place": places[open_]})
            hit = where.join(runs, "piece", join_type="inner", use_threads=False)
            place = hit["place"].to_numpy()
            out.append(_marks(hit["id"], hit["key"], place + hit["from"].to_numpy(), place + hit["to"].to_numpy()))
        return pa.concat_tables(out)

    return meet


def _cleaned(kind: str):
    """The text without its marked bytes, with their number and the number of runs that they form."""

    @F.arrow_udf(kind)
    def clean(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, marks, strict=True):
            text, spans = zstandard.ZstdDecompressor().decompress(text.as_py()), spans.as_py()
            kept, at, runs, stop = [], 0, 0, -1
            for start, size in (divmod(mark, MARK) for mark in sorted(spans or ())):
                if start > stop:
                    runs += 1
                    kept.append(text[at:start])
                stop = at = max(stop, start + size)
            kept.append(text[at:])
            text, size = b"".join(kept), len(text)
            out.append({"n_bytes": size, "n_removed": size - len(text), "n_spans": runs, "text": text})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("text", pa.binary())]))

    return clean


def without_repeats(docs: DataFrame, span: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with the bytes of its text that no earlier document has.

    A byte goes if a string of ``span`` bytes that covers it also stands in a document with a smaller
    id, whole and before anything was removed. Texts are compared as UTF-8 bytes; a NULL text is empty.
    A NULL id is smaller than all others, and documents with equal ids don't affect each other.
    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``text``
    (binary, since a cut may fall inside a letter). ``span`` is from 24 to 200.
    """
    if not ANCHOR + 8 <= span <= 200:
        raise ValueError("span must be from 24 to 200 bytes")

    @F.arrow_udf("binary")
    def squeeze(texts: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor(level=LEVEL)
        return pa.array([press.compress(t.as_py()) for t in texts], pa.binary())

    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    number = F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(2**63)))
    keyed = docs.select(F.col(id_column), number.alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    buckets = (docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0) // BUCKET + 1
    fields = ", ".join(["bucket bigint", *(f"{name} binary" for name in (*PIECES, "marks"))])
    cuts = keyed.select("id", "key", "text").where(F.octet_length("text") >= span).mapInArrow(_sent(span, buckets), fields)
    met = cuts.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_met(span), "id bigint, key bigint, mark bigint")
    marks = met.groupBy("id", "key").agg(F.collect_set("mark").alias("marks"))
    clean = _cleaned("n_bytes bigint, n_removed bigint, n_spans bigint, text binary")
    joined = keyed.withColumn("text", squeeze("text")).join(marks, ["id", "key"], "left")
    return joined.select(F.col(id_column), clean("text", "marks").alias("found")).select(id_column, "found.*")
