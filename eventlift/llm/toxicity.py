"""Toxicity scores from subword embeddings.

Every word is a bag of character n-grams, and every n-gram has a vector, found by hashing.  The
vectors of a passage are averaged into a linear softmax over the two classes; vectors and softmax
are trained together.  A misspelt or inflected word shares most n-grams with the word it comes
from, and so its score.

A long text is scored passage by passage, and its most toxic passage counts: a few insults are as
toxic in a long text as in a short one.  Training goes the same way, so a label of the whole text
is learnt from the passage that bears it.

The training texts stay on the executors.  In each round they get the model and send back its
slopes, both of a fixed size, and the driver takes the step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventlift.llm.labelled import fold, spread_texts
from eventlift.llm.word_hashes import chunks, mix, text_bytes

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3, 4, 5, 6)
PASSAGE_WORDS = 12
#: Texts of each class that training reads at most.
TEXTS_PER_CLASS = 4000
FOLDS = 5
#: First rounds of training, in which every passage of a text learns its label.
WARM_ROUNDS = 8
#: Characters of text that training handles at once, and bytes that scoring does; they keep the tasks' arrays small.
LESSON_SIZE = 1 << 20
SCORED_BYTES = 2 << 20
#: Numbers that are summed up at once, to keep temporary arrays small.
SLICE = 1 << 20

_U64 = np.uint64


def summed(groups: np.ndarray, values: np.ndarray, at: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum of ``values[at]`` for each group."""
    out = np.zeros(n_groups)
    for k in range(0, len(at), SLICE):
        out += np.bincount(groups[k : k + SLICE], values[at[k : k + SLICE]], n_groups)
    return out


@dataclass
class Grams:
    """The n-grams of distinct words: their buckets, and the word that each belongs to."""

    buckets: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def grams_of(words: pa.Array) -> Grams:
    """Character n-grams of lower-cased words, marked where a word begins and ends."""
    mark = [pa.scalar(x, pa.large_string()) for x in ("<", ">", "")]
    marked = pc.binary_join_element_wise(mark[0], pc.utf8_lower(words), *mark[1:])
    data, at = text_bytes(marked)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray(len(data), "<u8", padded, strides=(1,))
    sizes = np.diff(at)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    left = np.minimum(np.repeat(at[1:], sizes) - np.arange(len(data)), max(GRAMS)).astype(np.int8)
    found, owners = [], []
    for n in GRAMS:
        whole = np.flatnonzero(left >= n)
        gram = eights[whole] & _U64((1 << 8 * n) - 1)
        found.append((mix(gram + _U64(n)) >> _U64(46)).astype(np.int32))
        owners.append(owner[whole])
    owners_all = np.concatenate(owners)
    return Grams(np.concatenate(found), owners_all, np.maximum(np.bincount(owners_all, minlength=len(sizes)), 1))


@dataclass
class Passages:
    """Texts as runs of words: the distinct words, each token's word, each passage's first token and text."""

    grams: Grams
    tokens: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    n_texts: int

    def means(self, word_values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(word_values[self.tokens])])
        return (sums[self.starts + self.sizes] - sums[self.starts]) / self.sizes

    def word_shares(self, chosen: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Spread each chosen passage's share over its tokens, and sum them up by word."""
        starts, sizes, n = self.starts[chosen], self.sizes[chosen], len(self.tokens) + 1
        steps = np.bincount(starts, shares / sizes, n) - np.bincount(starts + sizes, shares / sizes, n)
        return np.bincount(self.tokens, np.cumsum(steps)[:-1], len(self.grams.counts))


def passages_of(texts: pa.Array, passage_words: int = PASSAGE_WORDS) -> Passages:
    """Cut whole texts into passages of equal length, at most ``passage_words`` each, half overlapping."""
    words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    flat = words.flatten()
    real = pc.not_equal(flat, "")
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    counts = np.diff(before[words.offsets.to_numpy() - words.offsets[0].as_py()])
    flat = flat.filter(real).dictionary_encode()
    first = np.cumsum(counts) - counts
    step = max(1, passage_words // 2)
    n = np.where(counts > passage_words, -(-(counts - passage_words) // step) + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = np.minimum(place * step, np.maximum(counts[text] - passage_words, 0))
    size = np.minimum(counts[text], passage_words)
    return Passages(grams_of(flat.dictionary), flat.indices.to_numpy(), first[text] + start, size, text, len(texts))


@dataclass
class ToxicityModel:
    """What scoring needs: each n-gram's share in the difference of the two logits, and their offset."""

    values: np.ndarray
    offset: float

    def logits(self, p: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logit, that of its most toxic passage, and that passage (-1 for texts without words)."""
        word = summed(p.grams.words, self.values, p.grams.buckets, len(p.grams.counts)) / p.grams.counts
        passage = p.means(word) if len(p.tokens) else np.zeros(0)
        out, best = np.zeros(p.n_texts), np.full(p.n_texts, -1)
        order = np.lexsort((passage, p.texts))
        last = order[np.flatnonzero(np.diff(p.texts[order], append=-1))]
        out[p.texts[last]], best[p.texts[last]] = passage[last], last
        return out + self.offset, best


@dataclass
class Lessons:
    """Passages of labelled texts, and the label of each text."""

    passages: Passages
    labels: np.ndarray

    def slopes(self, model: ToxicityModel, weights: np.ndarray, warm: bool) -> np.ndarray:
        """The loss's slope along each n-gram's value, and last along the offset.  ``weights``: of a text of each class.

        The error flows back through the chosen passages, their words and the words' n-grams.  In warm
        rounds all passages are chosen, else the most toxic one of each text.
        """
        p = self.passages
        logit, best = model.logits(p)
        error = weights[self.labels] * (1 / (1 + np.exp(-logit)) - self.labels)
        if warm:
            n_passages = np.bincount(p.texts, minlength=p.n_texts)
            chosen, share = np.arange(len(p.texts)), (error / np.maximum(n_passages, 1))[p.texts]
        else:
            chosen, share = best[best >= 0], error[best >= 0]
        word = p.word_shares(chosen, share) / p.grams.counts
        return np.append(summed(p.grams.buckets, word, p.grams.words, BUCKETS), error.sum())


def lessons_of(texts: list[str], labels: list[int]) -> Lessons:
    return Lessons(passages_of(pa.array(texts, pa.large_string())), np.array(labels, int))


def descend(slopes: Callable[[ToxicityModel, np.ndarray, bool], np.ndarray], counts: np.ndarray, rounds: int = 40, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Fit n-gram vectors and softmax weights together by full-batch Adam, both classes weighing the same.

    ``slopes`` gives the sum of ``Lessons.slopes`` over all texts, and ``counts`` says how many of them
    have label 0 and 1.  Without texts of both classes nothing can be learnt, and every text gets the
    same score: the class that was seen, or 0.5.
    """
    if not counts.all():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 * float(np.sign(counts[1] - counts[0])))
    rng = np.random.default_rng(7)
    params = [rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32), rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2)]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in params]
    for step in range(1, rounds + 1):
        vectors, softmax, bias = params
        direction = softmax[:, 1] - softmax[:, 0]
        # The warm rounds show which words the toxic texts share.
        found = slopes(ToxicityModel(vectors @ direction, bias[1] - bias[0]), 0.5 / counts, step <= WARM_ROUNDS)
        gram, error = found[:-1].astype(np.float32), found[-1]
        down = vectors.T @ gram
        for x, slope, (mean, square) in zip(params, [np.outer(gram, direction) + decay * vectors, np.stack([-down, down], 1), np.array([-error, error])], moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel((params[0] @ (params[1][:, 1] - params[1][:, 0])).astype(np.float32), float(params[2][1] - params[2][0]))


def train(texts: list[str], labels: list[int], rounds: int = 40, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """A model of a few texts at hand, fitted without Spark."""
    lessons = lessons_of(texts, labels)
    return descend(lessons.slopes, np.bincount(lessons.labels, minlength=2), rounds, rate, decay)


def train_spread(rows: RDD[Row]) -> ToxicityModel:
    """A model of the ``text`` and ``label`` of all rows, which stay where they are."""

    def prepared(part: Iterator[Row]) -> Iterator[Lessons]:
        texts, labels, size = [], [], 0
        for row in part:
            if texts and size + len(row.text) > LESSON_SIZE:
                yield lessons_of(texts, labels)
                texts, labels, size = [], [], 0
            texts.append(row.text)
            labels.append(row.label)
            size += len(row.text)
        if texts:
            yield lessons_of(texts, labels)

    lessons = rows.mapPartitions(prepared).persist(StorageLevel.MEMORY_AND_DISK)

    def slopes(model: ToxicityModel, weights: np.ndarray, warm: bool) -> np.ndarray:
        shared = rows.context.broadcast(model)
        try:  # each of the few partitions sends one array of fixed size
            return lessons.map(lambda x: x.slopes(shared.value, weights, warm)).reduce(np.add)
        finally:
            shared.destroy()

    try:
        counts = lessons.map(lambda x: np.bincount(x.labels, minlength=2)).collect()
        return descend(slopes, np.sum([np.zeros(2, int), *counts], axis=0))
    finally:
        lessons.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.

    Only ``doc_id`` and the whole ``text`` are read.  NULL, empty and blank texts get the model's
    score of no words; repeated rows get equal scores; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**18 numbers, whatever the data

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch["text"], SCORED_BYTES):
                part = batch.slice(start, stop - start)
                logit, _ = shared.value.logits(passages_of(part["text"]))
                score = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double, predicted int")


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = FOLDS, texts_per_class: int = TEXTS_PER_CLASS) -> DataFrame:
    """Train on the labelled documents outside the held-out fold, then score all documents."""
    learn = labels.where(fold(F.col("doc_id"), folds) != held_out_fold)
    model = train_spread(spread_texts(docs, learn, "toxic", texts_per_class))
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == held_out_fold, F.lit(False))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
