"""Toxicity by a support vector machine on a gap-weighted string kernel.

The kernel compares two words by the sequences of five letters that they share,
wherever other letters stand between them: every letter put in lowers a sequence's
weight. Signs within a word, repeated letters and spaces between single letters
are taken out beforehand, so they change nothing.

Landmarks, the words that labelled documents tie most closely to toxic text and the
harmless words nearest to them, span the space the machine is trained in
(Nystroem's method). As the kernel is a sum over sequences, the trained machine
folds into one weight for each sequence, so scoring a word never compares it
with the landmarks. A document's score follows from its three worst words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.sampling import held_out, sample_classes
from crease.llm.words import MULTIPLIER, Texts, Words, distinct_words, gather_spans, read_texts, slices, split_words
from crease.sources.tables import read_table

SAMPLE_ROWS = 4000
THRESHOLD = 0.7
LANDMARKS = 256
CHUNK = 512
PENALTY = 100.0
LETTERS, SPAN, DECAY = 5, 8, 0.8
SHORT_WORD = 2  # Runs of words of so many letters are read as one word.
LONGEST_LANDMARK = 64
BEFORE = np.array([94], np.uint8)
# Where the letters of a sequence may lie within the span, and what the gaps leave of its weight.
SHAPES = [((0, *rest), DECAY ** (rest[-1] + 1 - LETTERS)) for rest in combinations(range(1, SPAN), LETTERS - 1)]
SLOTS = 1 << 20

# Letters and digits; of a letter beyond ASCII its last bytes, so that most are one letter long.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(48, 58), *range(97, 123), *range(128, 192)]] = True


def read_letters(column: pa.Array) -> tuple[Texts, Words]:
    """The words of some texts without signs and repeated letters; runs of very short words are one."""
    texts = read_texts(column, lower=True)
    words = split_words(texts)
    at = np.flatnonzero(IS_LETTER[texts.data[: int(texts.offsets[-1])]])
    word = np.searchsorted(words.starts, at, "right") - 1
    text = np.repeat(np.arange(len(column)), np.diff(words.offsets))
    short = np.bincount(word, minlength=len(text)) <= SHORT_WORD
    joins = np.append(False, short[1:] & short[:-1] & (text[1:] == text[:-1]))[: len(text)]
    unit = np.cumsum(~joins)[word]
    letters = texts.data[at]
    new = np.append(True, (letters[1:] != letters[:-1]) | (unit[1:] != unit[:-1]))[: len(at)]
    letters, unit, text = letters[new], unit[new], text[word[new]]
    starts = np.flatnonzero(np.diff(unit, prepend=-1))
    offsets = np.searchsorted(text, np.arange(len(column) + 1))
    return (Texts(np.append(letters, np.zeros(8, np.uint8)), offsets),
            Words(starts, np.append(starts[1:], len(letters))[: len(starts)], np.searchsorted(starts, offsets)))


def list_sequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, shapes: list = SHAPES) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape: the sequences of a list of words as numbers, the word each belongs to, and their weight.

    A mark before the first letter counts as a letter.
    """
    letters, offsets = gather_spans(data, starts, ends, BEFORE)
    word = np.repeat(np.arange(len(starts)), np.diff(offsets))
    letters = np.append(letters, np.zeros(SPAN, np.uint8)).astype(np.uint64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word))
    for places, weight in shapes:
        at = np.flatnonzero(left > places[-1])
        total = letters[at]
        for place in places[1:]:
            total = total << np.uint64(8) | letters[at + place]
        yield total, word[at], weight


class Machine:
    """Scores words by a weight for each letter sequence of the landmarks, and documents by their worst words."""

    def __init__(self, sequences: np.ndarray, weights: np.ndarray, bias: float) -> None:
        slots = self.place(sequences)
        self.sequences, self.weights = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS)
        order = np.argsort(np.abs(weights))
        self.sequences[slots[order]], self.weights[slots[order]] = sequences[order], weights[order]
        self.used = self.sequences > 0
        self.bias, self.worst_weights = bias, np.array([4.0, 0.0, 0.0, 0.0])

    @staticmethod
    def place(sequences: np.ndarray) -> np.ndarray:
        return (sequences * MULTIPLIER) >> np.uint64(44)

    def score_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scores = np.full(len(starts), self.bias)
        for sequences, word, weight in list_sequences(data, starts, ends):
            slots = self.place(sequences)
            hits = np.flatnonzero(self.used[slots])
            hits = hits[self.sequences[slots[hits]] == sequences[hits]]
            scores += weight * np.bincount(word[hits], self.weights[slots[hits]], minlength=len(starts))
        return scores

    def find_worst(self, column: pa.Array) -> np.ndarray:
        """The scores of the three worst words of each text, highest first; a missing or harmless word counts -1."""
        texts, words = read_letters(column)
        first, which = distinct_words(texts, words)
        scores = self.score_words(texts.data, words.starts[first], words.ends[first])[which]
        near = np.flatnonzero(scores > -1)
        text = np.searchsorted(words.offsets, near, "right") - 1
        order = np.lexsort((-scores[near], text))
        text, near = text[order], near[order]
        rank = np.arange(len(near)) - np.searchsorted(text, text)
        worst = np.full((len(column), 3), -1.0)
        worst[text[rank < 3], rank[rank < 3]] = np.minimum(scores[near[rank < 3]], 1.5)
        return worst

    def fit_worst(self, worst: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of documents' labels on their worst words, by Newton's method."""
        rows = np.column_stack([worst, np.ones(len(worst))])
        weights = np.zeros(4)
        for _ in range(20):
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (toxic - chance) - 0.1 * weights
            weights = weights + np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(4), slope)
        self.worst_weights = weights

    def score(self, column: pa.Array) -> np.ndarray:
        rows = self.find_worst(column)
        return 1 / (1 + np.exp(-np.clip(rows @ self.worst_weights[:3] + self.worst_weights[3], -30, 30)))


def place_words(words: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = read_texts(pa.array(words, pa.binary()).cast(pa.large_binary()).view(pa.large_string()))
    return texts.data, texts.offsets[:-1], texts.offsets[1:]


def compare_words(words: pd.Series, sequences: np.ndarray) -> np.ndarray:
    """How much each word has of each of these sequences, with gaps and without."""
    rows = np.zeros((len(words), len(sequences)), np.float32)
    for found, word, weight in list_sequences(*place_words(words)):
        at = np.minimum(np.searchsorted(sequences, found), len(sequences) - 1)
        hits = sequences[at] == found
        np.add.at(rows, (word[hits], at[hits]), weight)
    return rows


def in_chunks(words: pd.Series, size: int) -> Iterator[pd.Series]:
    """Parts of a list of words, so that what is computed for each word never takes much memory at once."""
    return (words[at : at + size] for at in range(0, len(words), size))


def train_machine(insults: pd.Series, harmless: pd.Series) -> Machine:
    """A squared-hinge support vector machine between two sets of words, in the space that the landmarks span."""
    landmarks = pd.concat([insults[: LANDMARKS // 2], harmless[: LANDMARKS // 2]])
    found = np.unique(next(list_sequences(*place_words(landmarks), SHAPES[:1]))[0])
    own = compare_words(landmarks, found)
    values, vectors = np.linalg.eigh((own @ own.T).astype(float))
    kept = values > 1e-6 * values[-1]
    project = own.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    rows = np.vstack([compare_words(part, found) @ project for words in (insults, harmless) for part in in_chunks(words, CHUNK)])
    rows = np.column_stack([rows, np.ones(len(rows))])
    sign = np.repeat([1.0, -1.0], [len(insults), len(harmless)])
    cost = np.where(sign > 0, PENALTY / len(insults), PENALTY / len(harmless))
    weights = np.zeros(rows.shape[1])
    ridge = np.diag([1e-2] * (len(weights) - 1) + [1e-6])
    for _ in range(30):
        active = sign * (rows @ weights) < 1
        weighed = rows[active] * cost[active, None]
        after = np.linalg.solve(weighed.T @ rows[active] + ridge, weighed.T @ sign[active])
        if np.allclose(after, weights, atol=1e-6):
            break
        weights = after
    return Machine(found, project @ weights[:-1], weights[-1])


def count_words(docs: DataFrame) -> pd.DataFrame:
    """How many toxic and other documents of a bounded labelled sample hold each word; words of a single document are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, words = read_letters(batch["text"])
            first, which = distinct_words(texts, words)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            held = np.unique(which * batch.num_rows + text)
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)[held % batch.num_rows]
            counts = [np.bincount(held // batch.num_rows, part, len(first)).astype(np.int64) for part in (toxic, 1 - toxic)]
            short = np.flatnonzero(words.ends[first] - words.starts[first] <= LONGEST_LANDMARK)
            found = [texts.data[words.starts[i] : words.ends[i]].tobytes() for i in first[short]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), *[pa.array(c[short]) for c in counts]], ["word", "toxic", "other"])

    return (docs.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "word binary, toxic long, other long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic + other > 1")
            .toArrow().to_pandas().sort_values("word", ignore_index=True))


def choose_insults(counts: pd.DataFrame, share: float) -> pd.Series:
    """Words that toxic documents hold more often than chance allows among so many words, the surest first."""
    total = counts["toxic"] + counts["other"]
    rate = counts["toxic"] / total
    surprise = total * (rate * np.log(np.maximum(rate, 1e-9) / share) + (1 - rate) * np.log(np.maximum(1 - rate, 1e-9) / (1 - share)))
    sure = (rate > max(0.9, share)) & (surprise > math.log(len(counts) + 1))
    return counts["word"][sure].loc[surprise[sure].sort_values(ascending=False, kind="stable").index]


def fit_machine(docs: DataFrame, labels: DataFrame) -> Machine | None:
    """Learns from ``labels`` (doc_id, toxic) and the texts they name; None where no word stands out.

    Takes about 4,000 toxic and 4,000 other documents at most.
    """
    chosen = sample_classes(labels.select("doc_id", "toxic"), "toxic", SAMPLE_ROWS)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts = count_words(known)
    sizes = {row[0]: row[1] for row in chosen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    insults = choose_insults(counts, sizes[1] / sum(sizes.values()))
    clean = counts["word"][counts["toxic"] * 20 <= counts["other"]]
    if insults.empty or clean.empty:
        return None
    near = clean.sample(min(3000, len(clean)), random_state=3)
    for _ in range(4):
        machine = train_machine(insults, near)
        scores = pd.Series(np.concatenate([machine.score_words(*place_words(part)) for part in in_chunks(clean, 64 * CHUNK)]), clean.index)
        near = clean.loc[scores.nlargest(2000).index.union(near.index[:6000], sort=False)]

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = pa.array(list(machine.find_worst(batch["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], rows, batch["toxic"].cast(pa.int32())], ["doc_id", "worst", "toxic"])

    found = known.select("doc_id", "text", "toxic").mapInArrow(worst, "doc_id long, worst array<double>, toxic int").toPandas().sort_values("doc_id")
    machine.fit_worst(np.array(found["worst"].tolist()), found["toxic"].to_numpy())
    return machine


def score_toxicity(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.7) for every row of ``docs`` (doc_id, text).

    A text without words, or null, has the low score of a harmless word; without
    a machine every score is 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = machine.score(batch["text"]) if machine else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a third of all ids is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    folds = held_out(3, 1)
    scored = score_toxicity(docs, fit_machine(docs.where(~folds), labels.where(~folds)))
    return scored.select("doc_id", folds.alias("held_out"), "score", "predicted")
