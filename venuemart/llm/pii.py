"""Personal data in text: e-mail addresses, IP addresses, card numbers and phone numbers.

Exact patterns give the base spans. A bidirectional LSTM over characters with a conditional random
field on top, trained on those spans and on altered spellings of them, adds spans that the patterns
miss, such as a phone number without its plus sign. It reads overlapping windows around every digit
and at-sign: without one of these a stretch holds no span, so nothing is lost between the windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuemart.llm.recurrent import LSTM, Adam

Span = tuple[str, int, int]  # kind, start, end (exclusive), in characters
KINDS = ("email", "ip", "card", "phone")
#: The parts of each pattern are matched greedily, leftmost first.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
ANCHOR = re.compile("[0-9@]+")
REACH = 32  # characters read on either side of an anchor
WIDTH = 128  # characters in a window; neighbours share half of it
TOGETHER = 1024  # windows read at once


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            done = m.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[Span]:
    """The spans of the exact patterns, by kind and then start; a match that fails a check is dropped."""
    spans = list(_emails(text))
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text) if "." in text else ():
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _plausible(kind: str, found: str) -> bool:
    """What a span that only the network sees must hold at least."""
    digits = len(DIGIT.findall(found))
    if kind == "email":
        return "@" in found.strip("@ ") and len(found) >= 6
    if kind == "ip":
        return digits >= 4 and found.count(".") == 3
    return 12 <= digits <= 19 if kind == "card" else 7 <= digits <= 15


class SpanModel:
    """Forward and backward LSTM layers whose outputs and a transition table score tag sequences.

    Tag 0 is plain text, tag k is the k-th of ``KINDS``.
    """

    def __init__(self, size: int = 12, seed: int = 1):
        rng = np.random.default_rng(seed)
        tags = len(KINDS) + 1
        self.trained = False
        self.forward, self.backward = LSTM(128, size, rng), LSTM(128, size, rng)
        self.out = {
            "weights": (rng.normal(size=(tags, 2 * size)) * 0.1).astype(np.float32),
            "bias": np.zeros((tags, 1), np.float32),
            "moves": np.zeros((tags, tags), np.float32),  # from, to
        }

    def _scores(self, codes: np.ndarray, cells: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        ahead = self.forward.run(codes, None if cells is None else cells[0])
        back = self.backward.run(codes[::-1], None if cells is None else cells[1])[::-1]
        states = np.concatenate([ahead, back], axis=1)
        return self.out["weights"] @ states + self.out["bias"], states

    def fit(self, texts: list[str], spans: list[list[Span]], steps: int = 300, batch: int = 64) -> None:
        """Raises the likelihood of the labelled tag sequences, by backpropagation through time."""
        text = "\n" * WIDTH + ("\n" * REACH).join(texts) + "\n" * WIDTH
        tags = np.zeros(len(text), np.intp)
        at, middles = WIDTH, []
        for one, own in zip(texts, spans, strict=True):
            for kind, start, end in own:
                tags[at + start : at + end] = KINDS.index(kind) + 1
                middles.append(at + (start + end) // 2)
            at += len(one) + REACH
        if not middles:
            return
        self.trained = True
        codes, rng = _codes(text), np.random.default_rng(2)
        middles = np.array(middles)
        learn = [Adam(w, 0.02) for w in (self.forward.weights, self.backward.weights, self.out)]
        n = self.forward.size
        width = WIDTH // 2
        for step in range(steps):
            starts = rng.choice(middles, batch) - rng.integers(0, width, batch)
            starts[::4] = rng.integers(0, len(text) - width, len(starts[::4]))
            at = starts[None, :] + np.arange(width)[:, None]
            x, y = codes[at], tags[at]
            cells = np.empty((2, width, n, batch), np.float32)
            scores, states = self._scores(x, cells)
            d_scores, d_moves = self._errors(scores, y)
            errors = self.out["weights"].T @ d_scores
            gradients = (
                self.forward.gradients(x, states[:, :n], cells[0], errors[:, :n]),
                self.backward.gradients(x[::-1], states[::-1, n:], cells[1], errors[::-1, n:]),
                {"weights": np.einsum("tkb,tnb->kn", d_scores, states), "bias": d_scores.sum(axis=(0, 2))[:, None], "moves": d_moves},
            )
            for adam, g in zip(learn, gradients, strict=True):
                adam.rate = 0.02 * (1 - 0.9 * step / steps)
                adam.step(g)

    def _errors(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected less observed tags and moves, per tag sequence; by the forward-backward sums."""
        moves = self.out["moves"]
        steps, _, batch = scores.shape
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += _log_sum(ahead[t - 1][:, None] + moves[:, :, None], 0)
        for t in range(steps - 2, -1, -1):
            back[t] = _log_sum(moves[:, :, None] + (scores[t + 1] + back[t + 1])[None], 1)
        total = _log_sum(ahead[-1], 0)
        expected = np.exp(ahead + back - total)
        pairs = np.exp(ahead[:-1, :, None] + moves[:, :, None] + (scores[1:] + back[1:])[:, None] - total).sum(axis=(0, 3))
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        expected[np.arange(steps)[:, None], tags, np.arange(batch)[None, :]] -= 1
        return expected / batch / steps, (pairs / batch / steps).astype(np.float32)

    def _decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence (steps, windows) of each window."""
        scores, _ = self._scores(codes)
        moves = self.out["moves"][:, :, None]
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            options = best[:, None] + moves
            came[t] = options.argmax(axis=0)
            best = options.max(axis=0) + scores[t]
        tags = np.empty(codes.shape, np.int8)
        tags[-1] = best.argmax(axis=0)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(came[t], tags[t][None].astype(np.intp), axis=0)[0]
        return tags

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """The spans that the network sees in each text.

        Overlapping windows are decoded alone and then reconciled over the whole text: where spans
        disagree, the one that lies deeper inside its window stays.
        """
        found: list[list[tuple[int, Span]]] = [[] for _ in texts]
        if not self.trained:
            return [[] for _ in texts]
        where = [(i, at) for i, text in enumerate(texts) for at in _window_starts(text)]
        for first in range(0, len(where), TOGETHER):
            part = where[first : first + TOGETHER]
            rows = "".join(texts[i][at : at + WIDTH].ljust(WIDTH, "\n") for i, at in part)
            tags = self._decode(np.ascontiguousarray(_codes(rows).reshape(-1, WIDTH).T)).T
            edges = np.diff(np.pad(tags, ((0, 0), (1, 1))), axis=1) != 0
            for row in np.flatnonzero(tags.any(axis=1)):
                i, at = part[row]
                cuts = np.flatnonzero(edges[row])
                for start, end in zip(cuts, [*cuts[1:], WIDTH], strict=True):
                    if start < WIDTH and (tag := tags[row, start]):
                        depth = int(min(start, WIDTH - end)) if WIDTH < len(texts[i]) else WIDTH
                        found[i].append((-depth, (KINDS[tag - 1], at + int(start), at + int(end))))
        return [_apart([span for _, span in sorted(own)], []) for own in found]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def _codes(text: str) -> np.ndarray:
    """Characters as numbers below 128; 1 stands for all others."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < 128, codes, 1).astype(np.intp)


def _window_starts(text: str) -> Iterator[int]:
    """Windows that overlap by half and cover every anchor with its surroundings."""
    covered = 0
    for m in ANCHOR.finditer(text):
        at = max(m.start() - REACH, covered - WIDTH // 2, 0)
        while covered < min(m.end() + REACH, len(text)):
            yield at
            covered = at + WIDTH
            at += WIDTH // 2


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those spans, first ones first, that overlap none of the taken or earlier ones."""
    kept = np.zeros(1 + max((s[2] for s in [*spans, *taken]), default=0), bool)
    for _, start, end in taken:
        kept[start:end] = True
    out = []
    for span in spans:
        if not kept[span[1] : span[2]].any():
            kept[span[1] : span[2]] = True
            out.append(span)
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_spans(texts: list[str | None], model: SpanModel) -> list[tuple[list[Span], list[Span]]]:
    """For each text its base spans and those that the model adds; none for a NULL text."""
    texts = [t or "" for t in texts]
    base = [base_spans(t) for t in texts]
    out = []
    for text, own, seen in zip(texts, base, model.spans(texts), strict=True):
        more = []
        for kind, start, end in seen:
            found = text[start:end]
            start, end = start + len(found) - len(found.lstrip()), end - len(found) + len(found.rstrip())
            alone = not (text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum())
            if alone and _plausible(kind, text[start:end]):
                more.append((kind, start, end))
        out.append((own, _apart(more, own) if more else []))
    return out


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlaps go with the first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def altered(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with some spans spelled as people also write them, and where they are then.

    Phones lose the plus sign or get dots, cards are grouped by dots, addresses get spaces.
    """
    out, moved, done = "", [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < done:
            continue
        found = text[start:end]
        if rng.random() < 0.5:
            if kind == "phone":
                found = found[1:] if rng.random() < 0.5 else re.sub(r"[^0-9]+", ".", found[1:])
            elif kind == "card":
                found = ".".join(re.findall(".{1,4}", found))
            elif kind == "email":
                found = found.replace("@", " @ ")
        out += text[done:start]
        moved.append((kind, len(out), len(out) + len(found)))
        out, done = out + found, end
    return out + text[done:], moved


def fit_spans(docs: DataFrame, rows: int = 2000, passages: int = 4) -> SpanModel:
    """Trains on passages around digits and at-signs of at most ``rows`` texts of ``docs``.

    From each text at most ``passages`` passages of up to 121 characters are taken. Which texts is
    settled by a hash of the text, so the choice is the same on every run, and copies count once. Only
    hashes are compared to choose them; passages are cut from the chosen texts alone.
    """
    hashed = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("_order"), "text")
    chosen = hashed.select("_order").distinct().orderBy("_order").limit(rows)
    found = F.slice(F.regexp_extract_all("text", F.lit(r"(?s).{0,60}[0-9@].{0,60}"), F.lit(0)), 1, passages)
    sample = (
        hashed.join(F.broadcast(chosen), "_order")  # at most `rows` hashes
        .select("_order", found.alias("found"))
        .groupBy("_order")
        .agg(F.min("found").alias("found"))
        .orderBy("_order")
        .toPandas()
    )
    return fit_passages([p for found in sample["found"] for p in found])


def fit_passages(texts: list[str]) -> SpanModel:
    """Trains on the base spans of the texts, as they stand and altered."""
    rng = np.random.default_rng(3)
    pairs = [altered(t, _apart(base_spans(t), []), rng) for t in texts]
    model = SpanModel()
    model.fit([t for t, _ in pairs], [s for _, s in pairs])
    return model


def personal_data(text: Column | str, model: SpanModel) -> Column:
    """A struct of ``base`` and ``added`` spans (kind, start, end) and the ``redacted`` text."""
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"

    @F.pandas_udf(f"base {spans}, added {spans}, redacted string")
    def find(batch: pd.Series) -> pd.DataFrame:
        texts = [None if pd.isna(t) else t for t in batch]
        both = find_spans(texts, model)
        named = lambda own: [{"kind": k, "start": a, "end": b} for k, a, b in own]
        return pd.DataFrame(
            {
                "base": [named(base) for base, _ in both],
                "added": [named(added) for _, added in both],
                "redacted": [t and redact(t, [*base, *added]) for t, (base, added) in zip(texts, both, strict=True)],
            }
        )

    return find.asNondeterministic()(text)
