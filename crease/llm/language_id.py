"""Language identification by unigrams over pieces of words, summed over all ways to cut a word.

The pieces are those of a public tokenizer and stay as they are; each language
learns how likely it uses each piece. The chance of a word is the sum over every
way to spell it with pieces of the whole vocabulary, found by one pass from its
first to its last byte.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.sampling import held_out, sample_classes
from crease.llm.words import distinct_words, gather_spans, hash_spans, read_texts, slices, split_words
from crease.sources.tables import read_table

SAMPLE_ROWS = 500
GROUP_BYTES = 1 << 16
LEADING_BITS = 20
ROUNDS = 4
UNKNOWN = "und"
BEFORE = np.array([32], np.uint8)


def read_pieces(path: str) -> list[bytes]:
    """The pieces in a file of Base64 pieces and ranks."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class Lattice(NamedTuple):
    """Every place in the words where a piece fits, by its first byte, the byte after it and its number.

    ``free`` marks the places that no piece reaches across. Every way to cut a word
    passes through them, so the stretches between them can be summed apart.
    """

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    free: np.ndarray


def sum_ways(lattice: Lattice, chances: np.ndarray, backward: bool = False) -> np.ndarray:
    """For each place and language, the log of the summed chance of all ways there from the last free place before it.

    With ``backward``, the ways onward to the next free place. Logs keep words of any
    length from vanishing. ``chances`` holds the log chance of every fitting piece.
    """
    sources, targets = (lattice.ends, lattice.starts) if backward else (lattice.starts, lattice.ends)
    stops = np.flatnonzero(lattice.free)
    away = stops[np.searchsorted(stops, targets, "right")] - targets if backward else targets - stops[np.searchsorted(stops, targets) - 1]
    order = np.argsort(away.astype(np.int64) * len(lattice.free) + targets)
    # What lies before a free place is summed apart, so ways set out from it with the zeros of a spare last row.
    sources = np.where(lattice.free[sources], len(lattice.free), sources)[order]
    targets, away, chances = targets[order], away[order], chances[order]
    sums = np.zeros((len(lattice.free) + 1, chances.shape[1]))
    begins = np.flatnonzero(np.diff(targets, prepend=-1))
    steps = np.append(np.flatnonzero(np.diff(away[begins], prepend=-1)), len(begins))
    edges = np.append(begins, len(targets))
    for first, last in zip(steps[:-1], steps[1:], strict=True):
        low, high = edges[first], edges[last]
        ways = sums[sources[low:high]] + chances[low:high]
        sums[targets[begins[first:last]]] = np.logaddexp.reduceat(ways, begins[first:last] - low, axis=0)
    return sums[:-1]


class Speller:
    """How likely each language uses each piece, as logs. All single bytes are pieces, so every word can be spelt."""

    def __init__(self, pieces: list[bytes], languages: list[str]) -> None:
        pieces = sorted({*pieces, *(bytes([k]) for k in range(256))})
        ends = np.cumsum([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
        self.lengths = np.unique(np.diff(ends, prepend=0))
        self.hashes = np.sort(hash_spans(data, np.append(0, ends[:-1]), ends))
        self.leading = np.zeros(1 << LEADING_BITS, bool)
        self.leading[self.hashes >> np.uint64(64 - LEADING_BITS)] = True
        self.languages = languages
        self.chances = np.full((len(pieces), len(languages)), -np.log(len(pieces)))

    def fit_pieces(self, letters: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Where the pieces fit in words that lie in a row."""
        letters, size = np.append(letters, np.zeros(8, np.uint8)), int(offsets[-1])
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
        found = []
        for length in self.lengths:
            starts = np.flatnonzero(left >= length)
            hashes = hash_spans(letters, starts, starts + length)
            # Most spans are no piece, which the first bits of their hashes tell without a search.
            maybe = self.leading[hashes >> np.uint64(64 - LEADING_BITS)]
            starts, hashes = starts[maybe], hashes[maybe]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            fits = self.hashes[at] == hashes
            found.append([part[fits].astype(np.int32) for part in (starts, starts + length, at)])
        starts, ends, pieces = map(np.concatenate, zip(*found, strict=True))
        across = np.bincount(starts + 1, minlength=size + 2) - np.bincount(ends, minlength=size + 2)
        return Lattice(starts, ends, pieces, np.cumsum(across)[: size + 1] == 0)

    def fit_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Lattice]]:
        """Words in groups of bounded size, a longer one alone: which they are, their offsets and where pieces fit."""
        groups = np.cumsum(ends - starts) // GROUP_BYTES
        for some in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(groups)) + 1):
            if len(some):
                letters, offsets = gather_spans(data, starts[some], ends[some], BEFORE)
                yield some, offsets, self.fit_pieces(letters, offsets)

    def learn(self, words: pd.DataFrame) -> None:
        """Refines the chances on words with a count for each language, by expectation and maximisation."""
        texts = read_texts(pa.array(words["word"], pa.string()))
        counts = words[self.languages].to_numpy(float)
        groups = list(self.fit_words(texts.data, texts.offsets[:-1], texts.offsets[1:]))
        for _ in range(ROUNDS):
            used = np.full_like(self.chances, 0.01)
            for some, offsets, lattice in groups:
                chances = self.chances[lattice.pieces]
                before, after = sum_ways(lattice, chances), sum_ways(lattice, chances, backward=True)
                stops = np.flatnonzero(lattice.free)
                whole = before[stops[np.searchsorted(stops, lattice.starts, "right")]]
                before[lattice.free] = after[lattice.free] = 0
                shares = np.exp(before[lattice.starts] + chances + after[lattice.ends] - whole)
                shares *= counts[some[np.searchsorted(offsets, lattice.starts, "right") - 1]]
                used += np.column_stack([np.bincount(lattice.pieces, column, len(used)) for column in shares.T])
            self.chances = np.log(used / used.sum(axis=0))

    def score_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log chance of each word in each language."""
        scores = np.zeros((len(starts), len(self.languages)))
        for some, offsets, lattice in self.fit_words(data, starts, ends):
            sums = sum_ways(lattice, self.chances[lattice.pieces])
            scores[some] = np.add.reduceat(np.where(lattice.free[1:, None], sums[1:], 0), offsets[:-1], axis=0)
        return scores

    def identify(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, and its chance among all languages learnt."""
        texts = read_texts(column, lower=True)
        words = split_words(texts)
        first, which = distinct_words(texts, words)
        scores = self.score_words(texts.data, words.starts[first], words.ends[first])
        text = np.repeat(np.arange(len(column)), np.diff(words.offsets))
        total = np.column_stack([np.bincount(text, scores[which, k], len(column)) for k in range(len(self.languages))])
        best = total.argmax(axis=1)
        return best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def fit_speller(docs: DataFrame, vocabulary: str) -> Speller | None:
    """Learns from about 500 documents (doc_id, text, lang) of each language at most; None without any."""
    known = sample_classes(docs.select("doc_id", "text", "lang"), "lang", SAMPLE_ROWS)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = known.select("lang", F.explode(F.split(lowered, r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("lang", "word").count().toPandas()
    if counts.empty:
        return None
    table = counts.pivot(index="word", columns="lang", values="count").fillna(0).sort_index().reset_index()
    speller = Speller(read_pieces(vocabulary), sorted(counts["lang"].unique()))
    speller.learn(table)
    return speller


def identify_languages(docs: DataFrame, speller: Speller | None) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``docs`` (doc_id, text).

    A null text, one without a letter, and every text when nothing was learnt
    get ``und`` with a score of 0.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            best, score = speller.identify(batch["text"]) if speller else (np.zeros(batch.num_rows, int), np.zeros(batch.num_rows))
            known = batch["spelt"].to_numpy(zero_copy_only=False).astype(bool) & (speller is not None)
            names = np.array(speller.languages if speller else [UNKNOWN], object)[best]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(np.where(known, score, 0.0))],
                                             ["doc_id", "lang_pred", "score"])

    spelt = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spelt")
    return docs.select("doc_id", "text", spelt).mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The language of every document; a third of all ids is held out from learning.

    ``vocabulary`` is a file of Base64 pieces and ranks, by default
    byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    docs, folds = read_table(spark, data_dir, "documents"), held_out(3, 1)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = identify_languages(docs, fit_speller(docs.where(~folds), path))
    return found.select("doc_id", folds.alias("held_out"), "lang_pred", "score")
