"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network gives every byte a probability for each learned language; a text's probabilities are
the means over its bytes. Texts are read in windows, so that a long one costs no more memory.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuemart.llm.recurrent import GRU, Adam
from venuemart.llm.samples import labelled_texts

LETTER = re.compile(r"[^\W\d_]")
WIDTH = 128  # bytes in a window
TOGETHER = 2048  # windows read at once
UNKNOWN = "und"


class LanguageModel:
    """Two GRU layers, one for each direction, under a softmax over the languages."""

    def __init__(self, languages: list[str], size: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = GRU(256, size, rng), GRU(256, size, rng)
        self.out = {
            "weights": (rng.normal(size=(len(languages), 2 * size)) * 0.1).astype(np.float32),
            "bias": np.zeros((len(languages), 1), np.float32),
        }

    def _read(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities (steps, languages, windows) and the states of both directions."""
        ahead = self.forward.run(codes)
        back = self.backward.run(codes[::-1])[::-1]
        n = self.forward.size
        p = self.out["weights"][:, :n] @ ahead
        p += self.out["weights"][:, n:] @ back
        p += self.out["bias"]
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p, ahead, back

    def fit(self, texts: list[str], labels: list[str], steps: int = 200, batch: int = 256, width: int = 64) -> None:
        """Backpropagation through time over random windows, each language drawn equally often."""
        rng = np.random.default_rng(2)
        parts = {y: [t.encode("utf-8", "replace") for t, z in zip(texts, labels, strict=True) if z == y] for y in self.languages}
        data = {y: np.frombuffer(b" ".join(p) + b" " * width, np.uint8).astype(np.intp) for y, p in parts.items()}
        layers = {"forward": self.forward.weights, "backward": self.backward.weights, "out": self.out}
        learn = {k: Adam(w, 0.02) for k, w in layers.items()}
        target = np.arange(batch) % len(self.languages)
        for step in range(steps):
            codes = np.empty((width, batch), np.intp)
            for k, y in enumerate(self.languages):
                starts = rng.integers(0, len(data[y]) - width + 1, (target == k).sum())
                codes[:, target == k] = data[y][starts[None, :] + np.arange(width)[:, None]]
            p, ahead, back = self._read(codes)
            p[:, target, np.arange(batch)] -= 1
            p /= width * batch
            n = self.forward.size
            both = np.concatenate([ahead, back], axis=1)
            for adam in learn.values():
                adam.rate = 0.02 * (1 - 0.9 * step / steps)
            errors = self.out["weights"].T @ p
            gradients = {
                "forward": self.forward.gradients(codes, ahead, errors[:, :n]),
                "backward": self.backward.gradients(codes[::-1], back[::-1], errors[::-1, n:]),
                "out": {"weights": np.einsum("tkb,tnb->kn", p, both), "bias": p.sum(axis=(0, 2))[:, None]},
            }
            for k, g in gradients.items():
                learn[k].step(g)

    def _windows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' bytes, each text filled up with zeros to whole windows; windows of each."""
        data = [(t or "").encode("utf-8", "replace").replace(b"\0", b" ") for t in texts]
        filled = b"".join(d.ljust(-(-len(d) // WIDTH) * WIDTH, b"\0") for d in data)
        counts = np.array([-(-len(d) // WIDTH) for d in data], np.int64)
        return np.frombuffer(filled, np.uint8).reshape(-1, WIDTH), counts

    def byte_labels(self, text: str) -> np.ndarray:
        """The position in ``languages`` of the likeliest language at each byte of the text."""
        rows, _ = self._windows([text])
        parts = [self._read(rows[at : at + TOGETHER].T.astype(np.intp))[0] for at in range(0, len(rows), TOGETHER)]
        best = [p.argmax(axis=1).T.ravel() for p in parts]
        return np.concatenate([*best, np.zeros(0, np.int64)])[: len(text.encode("utf-8", "replace"))]

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Mean probability of each language over each text's bytes; zeros for an empty text."""
        rows, counts = self._windows(texts)
        sums = np.zeros((len(rows) + 1, len(self.languages)))
        for at in range(0, len(rows), TOGETHER):
            codes = np.ascontiguousarray(rows[at : at + TOGETHER].T).astype(np.intp)
            p, _, _ = self._read(codes)
            p *= (codes > 0)[:, None, :]
            sums[at : at + codes.shape[1]] = p.sum(axis=0).T
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else np.zeros(0, np.int64)
        total = np.zeros((len(texts), len(self.languages)))
        if (some := counts > 0).any():
            total[some] = np.add.reduceat(sums[:-1], starts[some], axis=0)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        p = self.probabilities(texts)
        known = np.array([bool(t and LETTER.search(t)) for t in texts], bool)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(axis=1), known, strict=True)]
        return names, np.where(known, p.max(axis=1), 0.0).clip(0, 1)


def fit_language(docs: DataFrame, rows: int = 4000, chars: int = 1024) -> LanguageModel:
    """Trains on passages of at most ``rows`` texts of ``docs`` whose ``lang`` is known."""
    sample = labelled_texts(docs, docs, "lang", rows, chars)
    sample = sample[sample["text"].str.strip().astype(bool)] if len(sample) else sample
    model = LanguageModel(sorted(sample["label"].unique()))
    if model.languages:
        model.fit(list(sample["text"]), list(sample["label"]))
    return model


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for each text; see ``LanguageModel.predict``."""

    @F.arrow_udf("lang string, score double")
    def predict(batch: pa.Array) -> pa.Array:
        names, scores = model.predict(batch.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict.asNondeterministic()(text)
