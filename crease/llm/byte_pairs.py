"""Encoding texts as tokens of a public byte-level tokenizer, and decoding them again.

Most of a text is made of few words. The frequent words of the corpus and their
tokens are compiled into a minimal acyclic automaton, which Spark hands to every
executor as a file that its workers map into memory. A word that the automaton
lacks is merged pair by pair, in the tokenizer's order. Which words the automaton
holds changes how long encoding takes and never what comes out.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import uuid
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.automaton import Arrays, build_automaton, find_words, map_file, to_bytes
from crease.llm.words import Texts, Words, cut_batch, distinct_words, gather_spans, read_texts, slices
from crease.session import run_folder
from crease.sources.tables import read_table

# A word that makes up this share of all words also does so in some slice of the texts, so no such word is missed.
LEXICON_SHARE, LEXICON_WORDS = 4e-6, 100_000
SHORT_WORD = 64
NEVER = np.int32(2**31 - 1)
END = b"<|endoftext|>"
PARTS = ["ends", "keys", "targets", "before", "offsets", "ids"]
SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class Vocabulary(NamedTuple):
    """The id and the bytes of every token, and for each pair of ids its rank among the merges and the merged id."""

    ids: dict[bytes, int]
    tokens: dict[int, bytes]
    merges: dict[tuple[int, int], tuple[int, int]]


@cache
def read_vocabulary(path: str) -> Vocabulary:
    """Reads the tokenizer's JSON file, where bytes that don't print stand as characters from 256 on."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    names = found["model"]["vocab"]
    ids = {bytes(byte[c] for c in name): i for name, i in names.items() if name not in {t["content"] for t in found["added_tokens"]}}
    ids |= {token["content"].encode(): token["id"] for token in found["added_tokens"]}
    pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in found["model"]["merges"])
    merges = {(names[a], names[b]): (rank, names[a + b]) for rank, (a, b) in enumerate(pairs)}
    return Vocabulary(ids, {i: token for token, i in ids.items()}, merges)


@cache
def character_kinds() -> np.ndarray:
    """Whether each character is white space, a letter, a number or something else."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.int8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def read_characters(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that begin at these bytes."""
    points = data[at].astype(np.int32)
    wide = np.flatnonzero(points >= 0xC0)
    first, place = points[wide], at[wide]
    more = 1 + (first >= 0xE0).astype(np.int32) + (first >= 0xF0)
    found = first & (0x3F >> more)
    for k in range(1, 4):
        found = np.where(more >= k, found << 6 | data[np.minimum(place + k, len(data) - 1)] & 0x3F, found)
    points[wide] = found
    return points


def find_marks(data: np.ndarray) -> np.ndarray:
    """Where an end-of-text mark is written out."""
    found, whole, at = [], data.tobytes(), -1
    while (at := whole.find(END, at + 1)) >= 0:
        found.append(at)
    return np.array(found, np.int64)


def cut_words(texts: Texts) -> Words:
    """Texts cut as the tokenizer does before it merges: no token spans two of these words.

    A word is a run of letters, of numbers or of other characters, with one space
    before it if there is one; white space is a word of its own but for such a
    space; 's, 't, 'm, 'd, 're, 've and 'll are words. An end-of-text mark is one.
    """
    data = texts.data
    lead = np.flatnonzero((data[: int(texts.offsets[-1])] & 0xC0) != 0x80)
    if not len(lead):
        return Words(lead, lead, np.zeros(len(texts.offsets), np.int64))
    kinds = character_kinds()[read_characters(data, lead)]
    marks = np.searchsorted(lead, find_marks(data))
    opens = np.zeros(len(lead) + 3, bool)
    opens[np.searchsorted(lead, texts.offsets)] = True
    opens[marks] = opens[marks + len(END)] = True
    starts = opens[:-3].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    before = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~opens[1 : len(lead)])
    starts[before] = True
    starts[before[data[lead[before]] == 32] + 1] = False
    quote = np.flatnonzero((data[lead[:-1]] == 39) & starts[:-1] & (kinds[1:] == LETTER) & ~opens[1 : len(lead)])
    letter, after = data[lead[quote] + 1], data[lead[quote] + 2]
    one = np.isin(letter, list(b"stmd"))
    two = ((after == ord("e")) & np.isin(letter, list(b"rv")) | (after == ord("l")) & (letter == ord("l"))) & ~opens[quote + 2]
    starts[quote[one | two] + 1] = False
    rest = (quote + 2 + two)[one | two]
    starts[rest[rest < len(lead)]] = True
    for mark in marks:
        starts[mark + 1 : mark + len(END)] = False
    begins = lead[starts]
    return Words(begins, np.append(begins[1:], texts.offsets[-1]), np.searchsorted(begins, texts.offsets))


def merge_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """The tokens of a word: of all neighbours that may merge, those of the lowest rank do first, from left to right.

    A heap keeps the time near linear, however long the word is.
    """
    ids: list[int | None] = [vocabulary.ids[bytes([byte])] for byte in word]
    left, right = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
    merges = vocabulary.merges
    heap = [(*merges[pair], i, i + 1) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in merges]
    heapq.heapify(heap)
    while heap:
        rank, merged, i, j = heapq.heappop(heap)
        if ids[i] is None or right[i] != j or merges.get((ids[i], ids[j])) != (rank, merged):
            continue
        ids[i], ids[j], right[i] = merged, None, right[j]
        if right[i] < len(ids):
            left[right[i]] = i
            if found := merges.get((merged, ids[right[i]])):
                heapq.heappush(heap, (*found, i, right[i]))
        if left[i] >= 0 and (found := merges.get((ids[left[i]], merged))):
            heapq.heappush(heap, (*found, left[i], i))
    return [i for i in ids if i is not None]


class Merger:
    """Merges many words at once with a tokenizer's vocabulary."""

    def __init__(self, path: str) -> None:
        self.vocabulary = read_vocabulary(path)
        merges = self.vocabulary.merges
        keys = np.array([a << 32 | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array([rank for rank, _ in merges.values()], np.int32)[order]
        self.merged = np.array([merged for _, merged in merges.values()], np.int64)
        self.bytes = np.array([self.vocabulary.ids[bytes([byte])] for byte in range(256)], np.int64)

    def rank(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each of these tokens with the next one, or NEVER."""
        after = np.minimum(at + 1, len(ids) - 1)
        pairs = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where((self.keys[found] == pairs) & (word[at] == word[after]) & (after > at), self.ranks[found], NEVER)

    def merge_short(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of words given as single bytes' ids, each with its ``word``; every round does one merge in each word.

        Words come out in another order, the tokens of each in their own.
        """
        finished = []
        ranks = self.rank(ids, word, np.arange(len(ids)))
        while len(ids):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(ranks, begins), np.diff(begins, append=len(ids)))
            live = least < NEVER
            finished.append((ids[~live], word[~live]))
            ids, word, ranks, least = ids[live], word[live], ranks[live], least[live]
            at = np.flatnonzero(ranks == least)
            run = at - np.arange(len(at))  # Of overlapping equal pairs, every second merges.
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            ids[at] = self.merged[ranks[at]]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ids, word, ranks = ids[stays], word[stays], ranks[stays]
            at -= np.arange(len(at))
            changed = np.union1d(at, np.maximum(at - 1, 0))
            ranks[changed] = self.rank(ids, word, changed)
        ids, word = (np.concatenate(parts) for parts in zip(*finished, strict=True)) if finished else (ids, word)
        return ids, word

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row, and how many each has; very long words are merged one by one."""
        lengths = ends - starts
        marks = (lengths == len(END)) & (data[starts] == END[0]) & (data[np.minimum(starts + 2, len(data) - 1)] == END[2])
        alone = marks | (lengths > SHORT_WORD)
        short = np.flatnonzero(~alone)
        letters, _ = gather_spans(data, starts[short], ends[short], np.empty(0, np.uint8))
        ids, word = self.merge_short(self.bytes[letters], np.repeat(short, lengths[short]))
        parts = [(ids, word)]
        for i in np.flatnonzero(alone):
            found = [self.vocabulary.ids[END]] if marks[i] else merge_word(data[starts[i] : ends[i]].tobytes(), self.vocabulary)
            parts.append((np.array(found, np.int64), np.full(len(found), i)))
        ids, word = (np.concatenate(column) for column in zip(*parts, strict=True))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(starts))


@cache
def merger(path: str) -> Merger:
    return Merger(path)


def count_frequent(docs: DataFrame) -> DataFrame:
    """word, count for every word with a noticeable share of some slice of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = read_texts(batch["text"])
            words = cut_words(texts)
            first, which = distinct_words(texts, words)
            counts = np.bincount(which, minlength=len(first))
            often = np.flatnonzero(counts >= max(2, LEXICON_SHARE * len(which)))
            spans = zip(words.starts[first[often]], words.ends[first[often]], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([texts.data[a:b].tobytes() for a, b in spans], pa.binary()), pa.array(counts[often], pa.int64())],
                                             ["word", "count"])

    return docs.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(docs: DataFrame, tokenizer: str) -> Arrays:
    """The automaton of the corpus's most frequent words, at most 100,000, with the tokens of each."""
    frequent = count_frequent(docs).orderBy(F.desc("count"), "word").limit(LEXICON_WORDS).select("word")
    words = sorted(bytes(row[0]) for row in frequent.collect())
    ends = np.cumsum([0, *map(len, words)])
    ids, counts = merger(tokenizer).merge(np.frombuffer(b"".join(words), np.uint8), ends[:-1], ends[1:])
    return build_automaton(words) | {"offsets": np.concatenate([[0], np.cumsum(counts)]), "ids": ids}


def share_lexicon(spark: SparkSession, lexicon: Arrays) -> str:
    """Writes a lexicon to this run's shared folder and has Spark copy it to every executor; returns the file's name there."""
    folder = f"{run_folder(spark)}/lexicon-{uuid.uuid4().hex}"
    row = spark.createDataFrame([(to_bytes(lexicon),)], "content binary").coalesce(1)
    row.select(F.col("content").cast("string")).write.text(folder)
    path = spark.read.format("binaryFile").load(folder).where("length > 0").select("path").first()[0]
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def encode_words(texts: Texts, words: Words, lexicon: Arrays, merger: Merger) -> tuple[np.ndarray, np.ndarray]:
    """All texts' tokens in a row, and where each text's begin."""
    first, which = distinct_words(texts, words)
    starts, ends = words.starts[first], words.ends[first]
    found = find_words(lexicon, texts.data, starts, ends)
    unseen = np.flatnonzero(found < 0)
    merged, sizes = merger.merge(texts.data, starts[unseen], ends[unseen])
    table = np.concatenate([lexicon["ids"], merged])
    begins, counts = lexicon["offsets"][found], np.diff(lexicon["offsets"], append=0)[found]
    counts[unseen] = sizes
    begins[unseen] = len(lexicon["ids"]) + np.cumsum(sizes) - sizes
    counts = counts[which]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(offsets[-1]) + np.repeat(begins[which] - offsets[:-1], counts)
    return table[place].astype(np.int32), offsets[words.offsets]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ``ids``, the tokens of the whole text, for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the JSON file of a byte-level tokenizer that every executor
    can read. A null or empty text has no tokens; an end-of-text mark that a text
    spells out is that token. Repeated rows each keep a row, other columns are
    ignored, and without any row the result is empty.
    """
    docs = docs.select("doc_id", "text")
    name = share_lexicon(docs.sparkSession, compile_lexicon(docs, tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = map_file(SparkFiles.get(name), PARTS)
        for batch in slices(batches):
            texts = read_texts(batch["text"])
            ids, offsets = encode_words(texts, cut_words(texts), lexicon, merger(tokenizer))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    return docs.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, what the tokens spell; bytes that are no UTF-8 become U+FFFD."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_vocabulary(tokenizer).tokens
        for batch in batches:
            for part in cut_batch(batch, 4 * pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False)):
                found = (ids.values.to_numpy().tolist() if ids.values else [] for ids in part["ids"])
                texts = [b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace") for ids in found]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The number of tokens of every document, with digests of its tokens and of the text that they decode to.

    ``tokenizer`` is byte_bpe_50k.json in the folder that TOKENIZER_DIR names,
    unless it is given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
