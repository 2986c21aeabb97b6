"""Quality scores from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled texts.  A text
resembles the class whose dictionary compresses it better; the difference of the two compressed
sizes, relative to the text's own size, is calibrated to a probability.  How far the text
compresses without a dictionary is a second measure: text that repeats itself shrinks to almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.llm.labelled import fold, label_counts, labelled_texts

DICTIONARY_BYTES = 112 << 10
#: Texts of each class that training reads at most.
TEXTS_PER_CLASS = 3000
FOLDS = 3
LEVEL = 3


class CompressedSizes:
    """Measures of a text from its compressed sizes with the good and the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.compressors = [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False, write_content_size=False, write_dict_id=False)
            for d in (good, bad)
        ]
        self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, write_checksum=False, write_content_size=False))

    def measures(self, text: str) -> tuple[float, float, float]:
        data = text.encode()
        good, bad, plain = (len(c.compress(data)) for c in self.compressors)
        size = len(data) + 16  # keeps the ratios of very short texts near those of longer ones
        own = plain / size  # a dictionary would shrink the very texts that it was built from
        return (bad - good) / size, own, own * own


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scores(self, measures: np.ndarray) -> np.ndarray:
        z = (measures - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(z @ self.weights[1:] + self.weights[0], -50, 50)))


def dictionary(texts: list[str]) -> bytes:
    """A dictionary of what the texts have in common; few or short texts serve as they are."""
    pieces = [data[at : at + 4096] for data in (t.encode() for t in texts) for at in range(0, len(data), 4096)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little to train on
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b" " * 8


def train(texts: list[str], labels: list[int], rounds: int = 30, totals: tuple[int, int] | None = None) -> QualityModel:
    """Build the dictionaries from half of the texts and calibrate on the other half.

    A dictionary knows the texts that it was built from, so those can't serve for calibration.
    ``totals`` says how many bad and good texts the given ones stand for; by default, for themselves.
    Without texts of both classes, every text gets nearly the same score: that of the class seen.
    """
    build = {k: [t for t, y in zip(texts[::2], labels[::2]) if y == k] for k in (0, 1)}
    good, bad = dictionary(build[1]), dictionary(build[0])
    sizes = CompressedSizes(good, bad)
    x = np.array([sizes.measures(t) for t in texts[1::2]]).reshape(-1, 3)
    y = np.array(labels[1::2], float)
    weight = np.ones(len(y))
    if totals and 0 < y.sum() < len(y):
        share = np.array(totals) / sum(totals) * len(y) / np.bincount(y.astype(int), minlength=2)
        weight = share[y.astype(int)]
    centre, spread = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(3), np.ones(3))
    z = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    weights = np.zeros(4)
    for _ in range(rounds):  # Newton's method for logistic regression
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        bend = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag([1e-3, 0.1, 0.1, 0.1])
        weights -= np.linalg.solve(bend, z.T @ (weight * (p - y)) + np.array([1e-3, 0.1, 0.1, 0.1]) * weights)
    return QualityModel(good, bad, weights, centre, spread)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1, good, from 0.5 on) for every row of ``docs``.

    Only ``doc_id`` and the whole ``text`` are read.  A NULL text counts as empty; repeated rows get
    equal scores; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = CompressedSizes(shared.value.good, shared.value.bad)
        for batch in batches:
            measures = np.array([sizes.measures(t.as_py() or "") for t in batch["text"]]).reshape(-1, 3)
            score = shared.value.scores(measures)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double, predicted int")


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> QualityModel:
    """Train on at most ``texts_per_class`` labelled documents of each class.

    The classes count in the ratio of all labels, however many texts of each are read.  So a score of
    0.5 means that a text is as likely good as bad, for small and large tables alike.
    """
    return train(*labelled_texts(docs, labels, "quality", texts_per_class), totals=label_counts(labels, "quality"))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out_fold: int = 1, folds: int = FOLDS) -> DataFrame:
    """Train on the labelled documents outside the held-out fold, then score all documents."""
    model = fit_quality(docs, labels.where(fold(F.col("doc_id"), folds) != held_out_fold))
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == held_out_fold, F.lit(False))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores at least 0.5, with all their columns.  Texts don't leave their partition."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = CompressedSizes(shared.value.good, shared.value.bad)
        for batch in batches:
            measures = np.array([sizes.measures(t.as_py() or "") for t in batch["text"]]).reshape(-1, 3)
            yield batch.filter(pa.array(shared.value.scores(measures) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
