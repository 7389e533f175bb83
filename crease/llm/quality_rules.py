"""Rule statistics of documents, and an isolation forest that tells which documents stand out.

The statistics cover whole texts. Random trees split them; a document that few
splits separate from the rest is an anomaly. How few is calibrated on all
labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.sampling import draw
from crease.llm.words import IS_SPACE, hash_spans, hash_windows, mix, read_texts, slices, split_words
from crease.session import materialize
from crease.sources.tables import read_table

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
SPACES = " \t\n\v\f\r"
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), range(65, 91))
MARKS = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])

TREES, TREE_ROWS = 200, 256
SCORE_DIGITS = 5
ONE_KIND_KEPT = 0.99


def count_marked(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions are marked between each two offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), offsets))


def count_repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text in a window of three words that the text holds twice or more."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows = hash_windows(hashes, 3)
    inside = np.flatnonzero(text[: len(windows)] == text[2:]) if len(windows) else np.empty(0, int)
    _, which, counts = np.unique(windows[inside] ^ mix(text[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    first = inside[counts[which] > 1]
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[first + k] = True
    return count_marked(covered, offsets)


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = read_texts(batch["text"])
        words, data = split_words(texts), texts.data[:-8]
        columns = [
            np.diff(words.offsets), count_marked(~IS_SPACE[data] & ((data & 0xC0) != 0x80), texts.offsets), count_marked(SYMBOLS[data], texts.offsets),
            [count_repeated_lines(text) for text in batch["text"].to_pylist()],
            count_repeated_words(hash_spans(texts.data, words.starts, words.ends), words.offsets),
            count_marked(CAPITALS[data], texts.offsets), count_marked(MARKS[data], texts.offsets)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *STATISTICS])


def compare_by(statistics: pd.DataFrame) -> np.ndarray:
    """What the forest splits: shares that do not depend on a text's length.

    Most shares vary by chance in a short text. Those of symbols among marks and
    of both among letters do so little, and keep short clean texts apart from junk.
    """
    s, words = statistics, np.maximum(statistics["n_words"], 1)
    chars, marks = np.maximum(s["word_chars"], 1), np.maximum(s["n_marks"], 1)
    return np.column_stack([s["word_chars"] / words, s["n_symbols"] / words, s["n_marks"] / words, s["n_capitals"] / chars, s["n_repeat_words"] / words, s["n_dup_lines"] / words,
                            s["n_symbols"] / marks, s["n_symbols"] / chars, s["n_marks"] / chars])


def expected_path(rows: int) -> float:
    """The mean depth at which a search in a random tree of so many rows fails."""
    return 0.0 if rows < 2 else 1.0 if rows == 2 else 2 * (math.log(rows - 1) + np.euler_gamma - (rows - 1) / rows)


class Forest:
    """Random trees, each grown from a few rows; the score of a row is near 1 where it parts from the others early."""

    def __init__(self, rows: np.ndarray, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.columns, self.splits, self.children, self.depths = [], [], [], []
        self.roots = []
        self.rows_each = min(TREE_ROWS, len(rows))
        self.typical = expected_path(self.rows_each) or 1.0
        self.depth = math.ceil(math.log2(TREE_ROWS))
        for _ in range(TREES):
            self.roots.append(len(self.splits))
            self.grow(rows[random.choice(len(rows), self.rows_each, replace=False)], random)
        self.columns, self.splits, self.children, self.depths = map(np.array, (self.columns, self.splits, self.children, self.depths))
        self.paths = self.depths.astype(float)

    def add(self, depth: int) -> int:
        """A leaf, which leads to itself."""
        at = len(self.splits)
        self.columns.append(0)
        self.splits.append(np.inf)
        self.children.append([at, at])
        self.depths.append(depth)
        return at

    def grow(self, rows: np.ndarray, random: np.random.Generator) -> None:
        open_nodes = [(self.add(0), rows, 0)]
        while open_nodes:
            at, rows, depth = open_nodes.pop()
            varied = np.flatnonzero(rows.min(axis=0) < rows.max(axis=0)) if len(rows) > 1 else []
            if depth == self.depth or not len(varied):
                continue
            column = random.choice(varied)
            split = random.uniform(rows[:, column].min(), rows[:, column].max())
            left = rows[:, column] <= split
            parts = [rows[left], rows[~left]]
            self.columns[at], self.splits[at] = column, split
            self.children[at] = [self.add(depth + 1) for _ in parts]
            open_nodes += [(child, part, depth + 1) for child, part in zip(self.children[at], parts, strict=True)]

    def find_leaves(self, rows: np.ndarray, root: int) -> np.ndarray:
        at, each = np.full(len(rows), root), np.arange(len(rows))
        for _ in range(self.depth):
            at = self.children[at, (rows[each, self.columns[at]] > self.splits[at]).astype(int)]
        return at

    def weigh(self, leaves: np.ndarray, counts: np.ndarray) -> None:
        """Sets the leaves' path lengths from how many of all rows each holds: a search goes on in a leaf as in a tree of its share."""
        share = np.zeros(len(self.splits))
        share[leaves] = counts * len(self.roots) / counts.sum() * self.rows_each
        sizes = np.arange(self.rows_each + 1)
        self.paths = self.depths + np.interp(share, sizes, [expected_path(size) for size in sizes])

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for root in self.roots:
            total += self.paths[self.find_leaves(rows, root)]
        return 2 ** (-total / len(self.roots) / self.typical)


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The highest score to keep: of all cuts, the one with the largest shares of good kept and bad caught.

    ``good`` and ``bad`` count the documents of each of the ascending ``scores``. The cut lies
    halfway to the next score. With one kind of label only, 99 % stay.
    """
    if not good.any() or not bad.any():
        kept = np.cumsum(good + bad)
        return float(scores[np.searchsorted(kept, ONE_KIND_KEPT * kept[-1])])
    best = int(np.argmax(np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()))
    return float(scores[best : best + 2].mean())


def weigh_leaves(forest: Forest, known: DataFrame) -> None:
    """Counts all ``known`` documents in the leaves of the trees, and sets the leaves' path lengths by it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(forest.splits), np.int64)
        for batch in batches:
            rows = compare_by(batch.to_pandas())
            for root in forest.roots:
                total += np.bincount(forest.find_leaves(rows, root), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["leaf", "rows"])

    # One row per leaf, of which a tree has at most as many as it was grown from.
    counts = known.select(*STATISTICS).mapInArrow(count, "leaf long, rows long").groupBy("leaf").agg(F.sum("rows").alias("rows")).toPandas()
    forest.weigh(counts["leaf"].to_numpy(), counts["rows"].to_numpy())


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rule statistics of every row of ``docs`` (doc_id, text), base_failed, anomaly and kept.

    ``labels`` (doc_id, quality 0 or 1) tell what is normal and calibrate the verdict.
    Each tree is grown from a few documents, as isolation forests are; how common
    its leaves are, and which anomaly is too high, come from all labelled ones. A
    null text has no words. Texts with under 50 words, or with over half their
    words in repeated windows, fail the base rules and are not kept. Without
    labels every document that passes them is.
    """
    measured = materialize(docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS)), "statistics")
    ruled = measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    known = materialize(ruled.where("not base_failed").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id"), "labelled_statistics")
    total = known.count()
    if not total:
        return ruled.withColumns({"anomaly": F.lit(0.0), "kept": ~F.col("base_failed")})
    grown_from = known.where(draw(min(1.0, TREES * TREE_ROWS / total))).orderBy("doc_id", *STATISTICS).toPandas()
    forest = Forest(compare_by(grown_from))
    weigh_leaves(forest, known)

    @F.pandas_udf("double")
    def score(statistics: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(compare_by(statistics)).round(SCORE_DIGITS))

    anomaly = score(F.struct(*STATISTICS))
    # Rounded, there are at most 100,000 scores, however many documents are labelled.
    scores = known.groupBy(anomaly.alias("anomaly")).agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")).orderBy("anomaly").toPandas()
    most = calibrate(*(scores[c].to_numpy() for c in ("anomaly", "good", "bad")))
    return ruled.withColumn("anomaly", anomaly).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= most))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
