"""A quality classifier learnt from trusted good documents and unlabelled ones.

No document has to be labelled bad. The loss of calling unlabelled text bad,
less the share of it that good text accounts for, estimates the loss on bad
text; that estimate is kept from falling below zero, which would only fit noise
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.sampling import draw, held_out, sample_classes
from crease.llm.words import hash_spans, read_texts, slices, split_words
from crease.sources.tables import read_table

SAMPLE_ROWS = 10_000
THRESHOLD = 0.3
STEPS, RATE, DECAY = 1500, 0.05, 1e-4

# Letters, digits, white space and bytes beyond ASCII each share a class; every other ASCII character has its own.
CLASSES = np.zeros(256, np.int64)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[128:] = 1, 2, 3, 4
CLASSES[[9, 10, 11, 12, 13, 32]] = 5
_marks = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
CLASSES[_marks] = np.arange(6, 6 + len(_marks))
N_CLASSES = 6 + len(_marks)


def describe(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text: how often each class of character occurs, and follows itself; word lengths; repetition."""
    texts = read_texts(column)
    words = split_words(texts)
    rows, sizes = len(column), np.diff(texts.offsets)
    classes, text = CLASSES[texts.data[:-8]], np.repeat(np.arange(rows) * N_CLASSES, sizes)
    once = np.bincount(text + classes, minlength=rows * N_CLASSES).reshape(rows, -1)
    same = np.flatnonzero((classes[1:] == classes[:-1]) & (text[1:] == text[:-1]))
    twice = np.bincount(text[same] + classes[same], minlength=rows * N_CLASSES).reshape(rows, -1)
    counts = np.diff(words.offsets)
    owner = np.repeat(np.arange(rows), counts)
    hashes = np.unique(hash_spans(texts.data, words.starts, words.ends) & np.uint64(0xFFFFFFFFFF) | owner.astype(np.uint64) << np.uint64(40))
    distinct = np.bincount((hashes >> np.uint64(40)).astype(np.int64), minlength=rows)
    chars, n = np.maximum(sizes, 1)[:, None], np.maximum(counts, 1)
    return np.column_stack([np.sqrt(once / chars), np.sqrt(twice / chars), np.log1p(sizes / n), np.log1p(counts) / 10, distinct / n, np.sqrt(n / np.maximum(distinct, 1)) / 10])


def to_chance(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class Classifier:
    """A linear model whose output is the chance that a text is good."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> None:
        both = np.vstack([good, unlabelled])
        self.centre, self.scale = both.mean(axis=0), both.std(axis=0) + 1e-2
        good, unlabelled = self.prepare(good), self.prepare(unlabelled)
        weights, speed, size = np.zeros(good.shape[1]), 0.0, 0.0
        for step in range(1, STEPS + 1):
            p, u = to_chance(good @ weights), to_chance(unlabelled @ weights)
            as_good = prior * good.T @ (p - 1) / len(good)
            as_bad = unlabelled.T @ u / len(unlabelled) - prior * good.T @ p / len(good)
            bad_risk = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
            slope = (as_good + as_bad if bad_risk >= 0 else -as_bad) + DECAY * weights
            speed, size = 0.9 * speed + 0.1 * slope, 0.999 * size + 0.001 * slope**2
            weights = weights - RATE * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
        self.weights = weights

    def prepare(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((rows - self.centre) / self.scale, -8, 8), np.ones(len(rows))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return to_chance(self.prepare(rows) @ self.weights)


def read_rows(docs: DataFrame) -> np.ndarray:
    """The descriptions of a bounded sample of documents."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(describe(batch["text"])), pa.list_(pa.float64()))], ["doc_id", "row"])

    found = docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, row array<double>").toPandas().sort_values("doc_id")
    return np.array(found["row"].tolist())


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good text among unlabelled text, from the scores of both.

    Whatever the score asked for, unlabelled text reaches it at least as often as
    its good part alone does. So the least ratio of the two rates bounds the share
    from above, and comes close to it where hardly any bad text scores as high.
    """
    cuts = np.quantile(good, np.linspace(0.1, 0.9, 17))
    return float(np.clip(min((unlabelled >= cut).mean() / (good >= cut).mean() for cut in cuts), 0.01, 0.99))


def fit_classifier(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Classifier | None:
    """Learns from the good documents that ``labels`` (doc_id, quality) name; None without one.

    Takes about 10,000 good documents at most, and as many of all ``docs``, whose
    labels it never reads, as unlabelled text. ``prior``, the share of good text
    among all, is estimated unless it is given.
    """
    good = sample_classes(labels.where("quality = 1"), "quality", SAMPLE_ROWS).select("doc_id").distinct()
    trusted = read_rows(docs.join(F.broadcast(good), "doc_id"))
    if not len(trusted):
        return None
    unlabelled = read_rows(docs.where(F.col("doc_id").isNotNull() & draw(min(1.0, SAMPLE_ROWS / max(docs.count(), 1)))))
    if prior is None:
        first = Classifier(trusted, unlabelled, 0.5)
        prior = estimate_prior(first.score(trusted), first.score(unlabelled))
    return Classifier(trusted, unlabelled, prior)


def score_quality(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.3) for every row of ``docs`` (doc_id, text).

    A null text is scored as an empty one. Without a classifier every score is 1.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = classifier.score(describe(batch["text"])) if classifier else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, all columns as they are, in one pass over the texts."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(classifier.score(describe(batch["text"])) >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema) if classifier else docs


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of all ids is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    folds = held_out(5, 0)
    scored = score_quality(docs, fit_classifier(docs.where(~folds), labels.where(~folds)))
    return scored.select("doc_id", folds.alias("held_out"), "score", "predicted")
