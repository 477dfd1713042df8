"""Text quality from compression: which of two dictionaries makes a text smaller.

Two zstandard dictionaries are cut from labelled texts, one of good and one of bad ones. A text
is compressed in blocks with each of them; the difference of the two sizes, as a share of the text's
own size, says which kind it resembles (endless repetition, which either dictionary makes tiny, is
near 0), and a calibration learned on further labelled texts turns the difference into the
probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuemart.llm.samples import labelled_texts

BLOCK = 2048


@dataclass
class CompressionClassifier:
    """Two dictionaries and a monotone calibration from size difference to probability."""

    good: bytes
    bad: bytes
    cuts: np.ndarray  # size differences, ascending
    levels: np.ndarray  # probability at each of them, ascending

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """Of each text, (bad size - good size) / size; 0 for an empty one."""
        if self._compressors is None:
            self._compressors = [_compressor(d) for d in (self.good, self.bad)]
        good, bad = (c.compress for c in self._compressors)
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            g = b = 0
            for at in range(0, len(data), BLOCK):
                block = data[at : at + BLOCK]
                g += len(good(block))
                b += len(bad(block))
            out[i] = (b - g) / len(data) if data else 0.0
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return np.interp(self.differences(texts), self.cuts, self.levels)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(
        dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of the passages and letter frequencies that blocks of the texts share.

    With too little text to train one, the texts themselves are the dictionary.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    blocks = [d[at : at + BLOCK] for d in data for at in range(0, len(d), BLOCK)]
    try:
        return zstandard.train_dictionary(size, blocks, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[-size:] or b" "


def fit_classifier(texts: list[str], labels: list[int], size: int = 112640) -> CompressionClassifier:
    """Half of the texts fill the dictionaries, the other half calibrates the score.

    The calibration is the isotonic (never falling) fit of the label on the size difference.
    With no text of one kind, that kind's dictionary is a single space and the scores are flat.
    """
    kinds = [[t for t, y in zip(texts[::2], labels[::2], strict=True) if y == k] for k in (1, 0)]
    good, bad = (_dictionary(k, size) for k in kinds)
    model = CompressionClassifier(good, bad, np.zeros(1), np.full(1, 0.5))
    if rest := texts[1::2]:
        x = model.differences(rest)
        model.cuts, model.levels = _isotonic(x, np.asarray(labels[1::2], float))
    return model


def _isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pools neighbours, in the order of x, until their mean labels never fall."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []  # sum of x, sum of y, count
    for a, b in zip(x[order], y[order], strict=True):
        blocks.append([a, b, 1.0])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.5 * 0.01) / (sums[:, 2] + 0.01)


def quality_score(text: Column | str, model: CompressionClassifier) -> Column:
    """Probability (0 to 1) that the text is good; a NULL text scores as an empty one."""

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(model.score(batch.to_pylist()))

    return score.asNondeterministic()(text)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 6000, chars: int = 16384) -> CompressionClassifier:
    """Trains on at most ``rows`` labelled texts (column ``quality`` of ``labels``, 1 = good)."""
    sample = labelled_texts(docs, labels, "quality", rows, chars)
    return fit_classifier(list(sample["text"]), [int(y) for y in sample["label"]])
