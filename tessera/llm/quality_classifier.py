"""A quality classifier that compares how well dictionaries of good and of bad text compress a document.

Two zstandard dictionaries are trained on labelled texts. A text that is smaller with the good one is likelier good. The
difference, over the text's length, becomes a probability by a logistic curve that is fitted to other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = 3
SAMPLE_ROWS, SAMPLE_BYTES, DICTIONARY_BYTES = 2000, 16_384, 112_640


class QualityModel(NamedTuple):
    bad: bytes
    good: bytes
    slope: float
    level: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that a text is good, for each."""
        return 1 / (1 + np.exp(-np.clip(self.slope * differences(self.bad, self.good, texts) + self.level, -30, 30)))


@lru_cache(4)
def _compressor(dictionary: bytes):
    import zstandard

    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))


def differences(bad: bytes, good: bytes, texts: list[bytes]) -> np.ndarray:
    """How much smaller each text gets with the good dictionary than with the bad one, over its length."""
    worse, better = _compressor(bad), _compressor(good)
    return np.array([(len(worse.compress(t)) - len(better.compress(t))) / (len(t) + 20) for t in texts])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, longest: int = SAMPLE_BYTES,
                dictionary: int = DICTIONARY_BYTES) -> QualityModel:
    """Fits the model to ``labels`` (doc_id, label 0 or 1) of ``docs`` (doc_id, text).

    The fit uses a sample of at most ``rows`` texts of each label for the dictionaries and as many for the curve, none over ``longest``
    bytes. It is chosen by a hash of the id, so reruns agree. Null labels are ignored. Without texts of
    both labels there is nothing to compare, and every text gets the same score: the share of label 1, with one more label of each kind.
    """
    import zstandard

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.octet_length("text").between(1, longest))
    order = F.xxhash64("doc_id", F.lit(7))
    labels = labels.select("doc_id", "label").where("label in (0, 1)")
    counts = {0: 0, 1: 0, **dict(labels.groupBy("label").count().collect())}
    sample: dict[int, list[bytes]] = {}
    for label in (0, 1):
        chosen = labels.where(F.col("label") == label).select("doc_id").distinct().orderBy(order, "doc_id").limit(2 * rows)
        found = texts.join(F.broadcast(chosen), "doc_id").orderBy(order, "text").limit(2 * rows)  # at most 2 * rows ids
        sample[label] = [r[0].encode() for r in found.select("text").collect()]
    if not (sample[0] and sample[1]):
        return QualityModel(b"", b"", 0.0, float(np.log((counts[1] + 1) / (counts[0] + 1))))
    made = []
    for label in (0, 1):
        half = sample[label][::2]
        try:
            made.append(zstandard.train_dictionary(min(dictionary, max(1024, sum(map(len, half)) // 4)), half).as_bytes())
        except zstandard.ZstdError:  # too little text to train on: the text itself serves
            made.append(b"".join(half)[:dictionary])
    tests = [sample[label][1::2] or sample[label] for label in (0, 1)]
    x = np.concatenate([differences(*made, t) for t in tests])
    y = np.repeat([0.0, 1.0], [len(t) for t in tests])
    weight = np.where(y == 1, counts[1] / max(1, len(tests[1])), counts[0] / max(1, len(tests[0])))
    return QualityModel(*made, *_logistic(x, y, weight / weight.sum()))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-6) -> tuple[float, float]:
    """Slope and level of the logistic curve through weighted points, by Newton's method."""
    scale = x.std() or 1.0
    points, beta = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ beta, -30, 30)))
        gradient = points.T @ (weight * (y - p)) - ridge * beta
        step = np.linalg.solve((points * (weight * p * (1 - p))[:, None]).T @ points + ridge * np.eye(2), gradient)
        beta += np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, by its whole text; null counts as empty. Other columns are ignored."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores([(t.as_py() or "").encode() for t in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, "doc_id long, score double")
