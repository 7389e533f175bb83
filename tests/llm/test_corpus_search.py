"""Tokens, phrases and ranked search against a public library and plain Python, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm import phrases
from crease.llm.automaton import build_automaton, find_words
from crease.llm.byte_pairs import decode_documents, document_tokens, encode_documents
from crease.llm.lexical_search import search_documents
from crease.llm.phrases import mine_phrases
from crease.llm.treap import Treap, find_best
from crease.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, ids string, word string, count long, score string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def make_texts(count, seed=1):
    """Made-up texts of few words, so that phrases repeat, with marks, spaces and other scripts between them."""
    draw = random.Random(seed)
    words = ["red", "Fox", "fox", "jumps", "it's", "we'll", "über", "字字", "42", "a" * 70, "😀", "<|endoftext|>"]
    ends = [" ", " ", " ", " ", "  ", ". ", ", ", "\n", "\t", "\r\n", " \n ", "!?"]
    return ["".join(draw.choice(words[: draw.randint(2, 12)]) + draw.choice(ends) for _ in range(draw.randint(1, 60))) for _ in range(count)]


def make_documents(spark, texts):
    """Texts with odd rows: null and empty ones, repeated rows, a very long one, and columns whose names clash."""
    texts = [*texts, None, "", " ", texts[0], "red fox jumps " * 20_000, "x" * 100_000]
    rows = [(i, text, [None, "en", "de"][i % 3], "clash", "clash", -1, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA), [*rows, rows[1]]


def test_tokens_are_those_of_the_library(spark, tokenizer):
    docs, rows = make_documents(spark, make_texts(300))
    library = Tokenizer.from_file(tokenizer)
    found = decode_documents(encode_documents(docs, tokenizer), tokenizer).collect()
    want = [(i, library.encode(text or "", add_special_tokens=False).ids, text or "") for i, text, *_ in rows]
    assert sorted((r.doc_id, r.ids, r.text) for r in found) == sorted(want)
    assert decode_documents(encode_documents(docs.limit(0), tokenizer), tokenizer).collect() == []


def test_broken_bytes_decode_as_in_the_library(spark, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    ids = [library.encode(c).ids for c in "字😀é"]
    rows = [(1, ids[0][:1] + ids[1][:2]), (2, ids[1][-1:] + ids[2]), (3, []), (4, None)]
    got = {r.doc_id: r.text for r in decode_documents(spark.createDataFrame(rows, "doc_id long, ids array<int>"), tokenizer).collect()}
    assert got == {i: library.decode(found or [], skip_special_tokens=False) for i, found in rows}


def test_document_digests(spark, small_dir, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").collect()}
    rows = document_tokens(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_automaton_shares_endings():
    words = sorted({a + b for a in (b"re", b"un", b"a", b"") for b in (b"", b"do", b"doing", b"seen", b"being")})
    automaton = build_automaton(words)
    asked = [*words, b"redo!", b"d", b"und", b"ing"]
    ends = np.cumsum([0, *map(len, asked)])
    found = find_words(automaton, np.frombuffer(b"".join(asked), np.uint8), ends[:-1], ends[1:])
    assert found.tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert len(automaton["keys"]) < len({word[:i] for word in words for i in range(1, len(word) + 1)})
    assert (find_words(build_automaton([]), np.frombuffer(b"a", np.uint8), np.array([0]), np.array([1])) == -1).all()


def mine_plainly(rows, least, most):
    """The same phrases by counting all of them in Python."""
    counts, words, found = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(run)
            counts[lang or "und"].update(tuple(run[i : i + k]) for k in (1, 2, 3) for i in range(len(run) - k + 1))
    for lang, n in counts.items():
        often = {phrase: a for phrase, a in n.items() if len(phrase) > 1 and a >= least}
        held = {part for phrase, a in often.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * often[part]}
        ranked = []
        for phrase, a in often.items():
            if phrase not in held:
                score, k = min((1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        found += [(lang, i + 1, phrase.decode(), -a, l, r, words[lang], -score) for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most])]
    return sorted(found)


@pytest.mark.parametrize("suffixes", [1 << 20, 50])
def test_phrases_equal_a_plain_count(spark, monkeypatch, suffixes):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", suffixes)  # A small budget extends common pairs and makes many groups.
    docs, rows = make_documents(spark, make_texts(300))
    for least, most in ((10, 2000), (3, 7)):
        assert sorted(map(tuple, mine_phrases(docs, least, most).collect())) == mine_plainly(rows, least, most)


def test_no_phrases(spark):
    docs, _ = make_documents(spark, make_texts(3))
    assert mine_phrases(docs.limit(0)).collect() == [] and mine_phrases(docs.where("text = ''")).collect() == []


def rank_plainly(rows, items, most):
    """The same ranking by scoring every document for every item."""

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))

    docs = [(i, found) for i, found in ((row[0], terms(row[1])) for row in rows) if found]
    total, holders, found = sum(sum(held.values()) for _, held in docs), Counter(term for _, held in docs for term in held), []
    for item, text in items:
        ranked = []
        for i, held in docs:
            length = 75 + 25 * sum(held.values()) * len(docs) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[term] + 1))) * (10**9 * held[term] // (1000 * held[term] + 12 * length))
                        for term, times in terms(text).items() if term in held)
            ranked += [(-score, i)] if score > 0 else []
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(ranked)[:most])]
    return sorted(found)


def test_search_equals_scoring_everything(spark):
    docs, rows = make_documents(spark, make_texts(400))
    items = [(1, "Red fox, red FOX jumps"), (2, "字字 über 42"), (3, None), (4, "nowhere to be found"), (5, ""), (6, "s ll it " * 50)]
    asked = spark.createDataFrame([(i, text, 0) for i, text in items], "item_id long, text string, score int")
    for most in (20, 3):
        assert sorted(map(tuple, search_documents(docs.repartition(3), asked, most).collect())) == rank_plainly(rows, items, most)
    assert search_documents(docs.limit(0), asked).collect() == [] and search_documents(docs, asked.limit(0)).collect() == []
    named = spark.createDataFrame([(None, "red fox"), (2, "red fox"), (1, "red fox")], "doc_id long, text string")
    assert [r.doc_id for r in search_documents(named, asked.where("item_id = 1")).orderBy("rank").collect()] == [1, 2, None]


def test_treap_finds_the_greatest_sums():
    draw = np.random.default_rng(5)
    for _ in range(100):
        height = int(draw.integers(1, 7))
        grid = np.where(draw.random((1 << height, 1 << height)) < draw.random(), draw.integers(1, 30, (1 << height, 1 << height)), 0)
        rows, columns = np.nonzero(grid)
        asked, most = np.unique(draw.integers(0, 1 << height, 4)), int(draw.integers(1, 6))
        weights = draw.integers(0, 9, len(asked))
        found, sums = find_best(Treap(rows, columns, grid[rows, columns], height), asked, weights, most, stride=3)
        whole = weights @ grid[asked]
        least = max(1, sorted(whole)[-min(most, len(whole))])
        assert sorted(zip(found, sums, strict=True)) == [(i, total) for i, total in enumerate(whole) if total >= least]
