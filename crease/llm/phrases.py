"""Phrases whose words keep company more often than chance, from counts in truncated suffix trees.

A suffix is a word with the two that follow it in the same piece of text. All
suffixes together form a tree three words deep, too large for one machine. So it
is partitioned by prefixes:

1. Words are counted, then pairs of frequent words. A prefix that occurs too
   seldom is left out, for nothing below it can be frequent.
2. The other prefixes are dealt to groups whose suffixes fit a memory budget. A
   prefix that exceeds the budget alone is extended by its third word.
3. Each group sorts its suffixes into a subtree, independently of all others. The
   totals of its leaves, added up level by level, are the counts of all phrases.

Words travel as 64-bit numbers that also tell their language apart. Their spelling
is looked up at the end, for phrases that may be returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.membership import Membership, collect_membership
from crease.llm.words import Texts, Words, find_runs, hash_spans, mix, read_texts, slices
from crease.session import materialize
from crease.sources.tables import read_table

UNKNOWN = "und"
GROUP_SUFFIXES = 1 << 20
MOST_EXTENDED = 1 << 20
ALL_WORDS = 0  # Stands for all words of a language in the table of words.

BREAKS = np.zeros(256, bool)
BREAKS[[ord(mark) for mark in ".,;:!?\n\v\f\r"]] = True
LETTERS = ~BREAKS
LETTERS[[32, 9]] = False


class Run(NamedTuple):
    """The words of some texts: where they lie, their numbers, their languages, and how many of the next two are in the same piece."""

    texts: Texts
    words: Words
    ids: np.ndarray
    languages: np.ndarray
    names: list[str]
    more: np.ndarray


def read_run(batch: pa.RecordBatch) -> Run:
    texts = read_texts(batch["text"], lower=True)
    words = find_runs(LETTERS[texts.data], texts.offsets)
    langs = pc.fill_null(batch["lang"].cast(pa.string()), UNKNOWN).dictionary_encode()
    names = langs.dictionary.to_pylist()
    text = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
    languages = langs.indices.to_numpy()[text]
    seeds = np.array([xxhash.xxh64_intdigest(name.encode()) for name in names], np.uint64)
    ids = mix(hash_spans(texts.data, words.starts, words.ends) ^ seeds[languages]).view(np.int64)
    piece = np.cumsum(BREAKS[texts.data], dtype=np.int32)[words.starts] + text
    more = np.zeros(len(ids), np.int8)
    for k in (1, 2):
        more[:-k] += piece[k:] == piece[:-k]
    return Run(texts, words, ids, languages, names, more)


def name_pairs(ids: np.ndarray) -> np.ndarray:
    """A number for each word with the next one."""
    return mix(ids[:-1].view(np.uint64) * np.uint64(3) + mix(ids[1:].view(np.uint64))).view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, count; a language's ALL_WORDS counts every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            run = read_run(batch)
            ids, first, counts = np.unique(run.ids, return_index=True, return_counts=True)
            totals = np.bincount(run.languages, minlength=len(run.names))
            langs = np.concatenate([run.languages[first], np.arange(len(run.names))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.names, pa.string()).take(pa.array(langs)), pa.array(np.append(ids, np.full(len(totals), ALL_WORDS))), pa.array(np.append(counts, totals))],
                ["lang", "word", "count"])

    return docs.mapInArrow(count, "lang string, word long, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))


def find_frequent(run: Run, words: Membership) -> np.ndarray:
    """Where a pair of frequent words of the same piece begins."""
    often = words.holds(run.ids)
    return (run.more[:-1] > 0) & often[:-1] & often[1:]


def count_pairs(docs: DataFrame, words: Membership) -> DataFrame:
    """pair, count for pairs of words that may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            run = read_run(batch)
            pairs, counts = np.unique(name_pairs(run.ids)[find_frequent(run, words)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])

    return docs.mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))


def deal_suffixes(docs: DataFrame, words: Membership, pairs: Membership, extended: np.ndarray, groups: int) -> DataFrame:
    """group and suffixes: of each group's prefixes, four numbers for each suffix: its three words (0: none) and their count.

    Suffixes whose first two words are too rare are left out, and a third word
    with which the second is too rare counts as none.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            run = read_run(batch)
            names = name_pairs(run.ids)
            often = find_frequent(run, words) & pairs.holds(names)
            at = np.flatnonzero(often)
            third = np.where(np.append(often[1:], False)[at] & (run.more[at] == 2), np.append(run.ids[2:], 0)[at], 0)
            suffix = mix(names[at].view(np.uint64) ^ mix(third.view(np.uint64)))
            group = np.where(np.isin(names[at], extended), suffix, mix(names[at].view(np.uint64))) % np.uint64(groups)
            order = np.lexsort((suffix, group))
            rows = np.column_stack([run.ids[at], run.ids[at + 1], third, np.ones(len(at), np.int64)])[order]
            rows = add_equal(rows, 3)
            group = group[order][np.cumsum(np.append(0, rows[:-1, 3]))] if len(rows) else group
            begins = np.flatnonzero(np.diff(group.astype(np.int64), prepend=-1))
            parts = [part.tobytes() for part in np.split(rows, begins[1:])] if len(rows) else []
            yield pa.RecordBatch.from_arrays([pa.array(group[begins].astype(np.int64)), pa.array(parts, pa.binary())], ["group", "suffixes"])

    return docs.mapInArrow(deal, "group long, suffixes binary")


def add_equal(rows: np.ndarray, depth: int) -> np.ndarray:
    """Adds up the counts of neighbouring rows that agree in their first ``depth`` words."""
    if not len(rows):
        return rows
    begins = np.flatnonzero(np.append(True, (rows[1:, :depth] != rows[:-1, :depth]).any(axis=1)))
    return np.column_stack([rows[begins, :3], np.add.reduceat(rows[:, 3], begins)])


def build_subtree(table: pa.Table, least: int, extended: np.ndarray) -> pa.Table:
    """first, second, third (0: none), count for the frequent phrases of one group.

    A pair that was extended has its leaves in several groups, so each returns
    its share however small it is.
    """
    rows = np.frombuffer(b"".join(table["suffixes"].to_pylist()), np.int64).reshape(-1, 4)
    leaves = add_equal(rows[np.lexsort(rows[:, 2::-1].T)], 3)
    pairs = add_equal(leaves, 2)
    pairs[:, 2] = 0
    names = mix(pairs[:, 0].copy().view(np.uint64) * np.uint64(3) + mix(pairs[:, 1].copy().view(np.uint64))).view(np.int64)
    found = np.vstack([leaves[(leaves[:, 2] != 0) & (leaves[:, 3] >= least)], pairs[(pairs[:, 3] >= least) | np.isin(names, extended)]])
    return pa.table(dict(zip(["first", "second", "third", "count"], found.T.copy(), strict=True)))


def count_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """first, second, third (0: none), count for every phrase of two or three words that occurs ``least`` times."""
    frequent = collect_membership(words.where(F.col("word") != ALL_WORDS).select("word"))
    pairs = materialize(count_pairs(docs, frequent).where(F.col("count") >= least), "pairs")
    total = pairs.agg(F.sum("count")).first()[0] or 0
    limit = max(GROUP_SUFFIXES, total // MOST_EXTENDED)
    extended = np.array([row[0] for row in pairs.where(F.col("count") > limit).select("pair").collect()], np.int64)
    dealt = deal_suffixes(docs, frequent, collect_membership(pairs.select("pair")), extended, total // GROUP_SUFFIXES + 1)
    nodes = dealt.groupBy("group").applyInArrow(lambda table: build_subtree(table, least, extended), "first long, second long, third long, count long")
    return materialize(nodes.groupBy("first", "second", "third").agg(F.sum("count").alias("count")).where(F.col("count") >= least), "phrases")


def rate(whole: str, left: str, right: str) -> Column:
    """floor(1000000 * whole^2 / (left * right)), exact for counts of up to fifteen digits."""
    whole, left, right = (f"cast({name} as decimal(15,0))" for name in (whole, left, right))
    return F.expr(f"cast(1000000 as decimal(7,0)) * {whole} * {whole} div ({left} * {right})")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """lang, first, second, third, a, l, r, score for phrases that no longer one accounts for half of."""
    counts = {name: words.select(F.col("word").alias(name), F.col("count").alias(f"n_{name}")) for name in ("second", "third")}
    first = words.select("lang", F.col("word").alias("first"), F.col("count").alias("n_first"))
    two = phrases.where("third = 0").select("first", "second", F.col("count").alias("a"))
    three = phrases.where("third <> 0").withColumnRenamed("count", "a")
    longer = (three.select("first", "second", "a").unionByName(three.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
              .groupBy("first", "second").agg(F.max("a").alias("longer")))
    pairs = (two.join(longer, ["first", "second"], "left").where("longer is null or 100 * longer < 50 * a").join(counts["second"], "second").join(first, "first")
             .select("lang", "first", "second", F.lit(0).cast("long").alias("third"), "a", F.col("n_first").alias("l"), F.col("n_second").alias("r"),
                     rate("a", "n_first", "n_second").alias("score")))
    early, late = rate("a", "n_first", "n_end"), rate("a", "n_start", "n_third")
    triples = (three.join(two.withColumnRenamed("a", "n_start"), ["first", "second"])
               .join(two.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("n_end")), ["second", "third"])
               .join(counts["third"], "third").join(first, "first")
               .select("lang", "first", "second", "third", "a", F.when(late < early, F.col("n_start")).otherwise(F.col("n_first")).alias("l"),
                       F.when(late < early, F.col("n_third")).otherwise(F.col("n_end")).alias("r"), F.least(early, late).alias("score")))
    return pairs.unionByName(triples)


def spell_words(docs: DataFrame, wanted: Membership) -> DataFrame:
    """word, spelling for every word whose number is wanted."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            run = read_run(batch)
            ids, first = np.unique(run.ids, return_index=True)
            held = wanted.holds(ids)
            spans = zip(run.words.starts[first[held]], run.words.ends[first[held]], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids[held]), pa.array([run.texts.data[a:b].tobytes().decode() for a, b in spans], pa.string())], ["word", "spelling"])

    return docs.mapInArrow(spell, "word long, spelling string").dropDuplicates(["word"])


def mine_phrases(docs: DataFrame, least: int = 10, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language of ``docs`` (text, lang), with the counts they are scored by.

    Returns lang, rank, phrase, a (how often it occurs), l and r (the same for
    the two parts of its weakest cut), n (all words of the language) and score.
    A null text counts as empty and a null language as ``und``; repeated rows count
    each; other columns are ignored. A language without a phrase that occurs
    ``least`` times gives no row.
    """
    docs = docs.select("text", "lang")
    words = materialize(count_words(docs).where((F.col("count") >= least) | (F.col("word") == ALL_WORDS)), "words")
    scored = score_phrases(count_phrases(docs, words, least), words.where(F.col("word") != ALL_WORDS))
    strongest = [F.desc("score"), F.desc("a")]
    best = materialize(scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*strongest))).where(F.col("rank") <= most).drop("rank"), "strongest")
    wanted = collect_membership(best.select(F.explode(F.array("first", "second", "third")).alias("word")).distinct())
    spelt = materialize(spell_words(docs, wanted), "spelt")
    for name in ("first", "second", "third"):
        best = best.join(spelt.select(F.col("word").alias(name), F.col("spelling").alias(f"{name}_word")), name, "left")
    ranked = (best.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*strongest, "phrase"))).where(F.col("rank") <= most))
    totals = words.where(F.col("word") == ALL_WORDS).select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
