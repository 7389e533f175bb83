"""Learnt operators: held-out accuracy on the stored tables, rule statistics against plain Python, and odd inputs."""

from __future__ import annotations

import gzip
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crease.llm import toxicity
from crease.llm.archives import convert_archives, digest, parse_arc, parse_warc, read_warc, write_record
from crease.llm.language_id import Speller, document_languages, identify_languages
from crease.llm.quality_classifier import THRESHOLD, describe, document_quality, fit_classifier, score_quality
from crease.llm.quality_rules import STATISTICS, TREES, Forest, calibrate, compare_by, judge_documents, weigh_leaves
from crease.llm.sampling import held_out
from crease.llm.toxicity import document_toxicity, fit_machine, score_toxicity
from crease.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def held_out_rows(spark, sf_dir, scored, label):
    return scored.where("held_out").join(read_table(spark, sf_dir, "labels"), "doc_id").where(F.col(label).isNotNull()).toPandas()


def test_quality_on_held_out_documents(spark, sf_dir):
    rows = held_out_rows(spark, sf_dir, document_quality(spark, sf_dir), "quality")
    assert (rows["quality"] == rows["predicted"]).mean() > 0.95


def test_toxicity_on_held_out_documents(spark, sf_dir):
    rows = held_out_rows(spark, sf_dir, document_toxicity(spark, sf_dir), "toxic")
    assert (rows["toxic"] == rows["predicted"]).mean() > 0.9
    assert rows["predicted"][rows["toxic"] == 0].mean() < 0.02


@pytest.mark.parametrize("labels", ["good only", "every document"])
def test_quality_without_bad_labels_or_unlabelled_text(spark, sf_dir, labels):
    docs, known = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    learnt = known.where(~held_out(5, 0))
    if labels == "good only":
        classifier = fit_classifier(docs.where(~held_out(5, 0)), learnt.where("quality = 1"))
    else:
        classifier = fit_classifier(docs.join(learnt.select("doc_id"), "doc_id"), learnt)
    rows = docs.join(known.where(held_out(5, 0)), "doc_id").toPandas()
    kept = classifier.score(describe(pa.array(rows["text"], pa.string()))) >= THRESHOLD
    assert (~kept[rows["quality"] == 0]).mean() >= 0.9 and kept[rows["quality"] == 1].mean() > 0.95


def weigh_plainly(word, sequence):
    """A sequence's weight in a word from all ways to pick its letters within the span."""
    letters = "^" + word
    return sum(toxicity.DECAY ** (at[-1] - at[0] + 1 - len(sequence)) for at in combinations(range(len(letters)), len(sequence))
               if at[-1] - at[0] < toxicity.SPAN and "".join(letters[i] for i in at) == sequence)


def test_kernel_weighs_gaps():
    # Made-up words, with letters put in and left out.
    words = ["blockhead", "bloxckhead", "bxlxoxckhead", "blokhed", "head", "bl", "abcabcabc"]
    sequences = ["^bloc", "block", "lockh", "khead", "abcab"]
    numbers = np.array([int.from_bytes(s.encode(), "big") for s in sequences], np.uint64)
    order = np.argsort(numbers)
    found = toxicity.compare_words(pd.Series([w.encode() for w in words]), numbers[order])
    assert found == pytest.approx(np.array([[weigh_plainly(w, sequences[i]) for i in order] for w in words]), rel=1e-5)


def test_altered_insults_are_found(spark, sf_dir):
    docs, known = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    machine = fit_machine(docs.where(~held_out(3, 1)), known.where(~held_out(3, 1)))
    texts = docs.where(held_out(3, 1)).join(known.where("toxic = 1"), "doc_id").toPandas()["text"]

    def caught(alter):
        """How many documents are found when every word that the machine minds is written otherwise."""
        found = 0
        for text in texts:
            words = re.split(r"(\W+)", text)
            scores = machine.score_words(*toxicity.place_words(pd.Series([re.sub(r"(.)\1", r"\1", w.lower()).encode() for w in words])))
            changed = "".join(alter(w) if score > 0 else w for w, score in zip(words, scores, strict=True))
            found += machine.score(pa.array([changed]))[0] >= toxicity.THRESHOLD
        return found

    plain = caught(lambda w: w)
    assert plain > 0.7 * len(texts)
    for alter in (lambda w: w[:2] + "-" + w[2:], lambda w: w[:2] + "--" + w[2:4] + "*" + w[4:], " ".join, "-".join, lambda w: w[:3] + w[2] * 3 + w[3:],
                  lambda w: w[:3] + "x" + w[3:]):
        assert caught(alter) >= 0.8 * plain


def test_odd_texts_have_letters_of_their_own():
    texts, words = toxicity.read_letters(pa.array([None, "", " - ", "a b", "c", "x  -  y z long", "ÄÄ", "end"], pa.string()))
    found = [texts.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)]
    assert found[:5] == [b"ab", b"c", b"xyz", b"long", b"\x84"] and found[-1] == b"end"
    assert np.diff(words.offsets).tolist() == [0, 0, 0, 1, 1, 2, 1, 1]


def test_language_on_held_out_documents(spark, sf_dir):
    found = document_languages(spark, sf_dir).where("held_out").join(read_table(spark, sf_dir, "documents"), "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97


def all_cuts(word, pieces):
    """Every way to spell a word with pieces."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from ([word[:end], *rest] for rest in all_cuts(word[end:], pieces))


def test_spelling_sums_all_cuts():
    """Chances before and after learning equal sums over listed cuts, also for whole-word pieces and words of any length."""
    longer = [b" the", b"th", b"he", b"e", b"re", b"there", b" therefore", b"fore", b"aa", b"aaa", b"\xc3\xa9"]
    pieces = sorted({*longer, *(bytes([k]) for k in range(256))})
    words, counts = ["the", "there", "therefore", "aaaaaa", "x", "th\u00e9"], {"en": [5, 2, 1, 0, 1, 0], "fr": [0, 1, 0, 3, 0, 4]}
    speller = Speller(longer, ["en", "fr"])
    place = {piece: int(speller.fit_pieces(np.frombuffer(piece, np.uint8), np.array([0, len(piece)])).pieces[-1]) for piece in pieces}
    chances = {piece: np.full(2, 1 / len(pieces)) for piece in pieces}

    def chance(cut):
        return np.prod([chances[piece] for piece in cut], axis=0)

    def scores(texts):
        data = "".join(texts).encode()
        ends = np.cumsum([len(t.encode()) for t in texts])
        return speller.score_words(np.frombuffer(data + bytes(8), np.uint8), np.append(0, ends[:-1]), ends)

    assert np.allclose(np.exp(scores(words)), [sum(chance(cut) for cut in all_cuts(b" " + word.encode(), chances)) for word in words])
    speller.learn(pd.DataFrame({"word": words, **counts}))
    for _ in range(4):
        used = {piece: np.full(2, 0.01) for piece in pieces}
        for k, word in enumerate(words):
            cuts = list(all_cuts(b" " + word.encode(), chances))
            whole = sum(map(chance, cuts))
            for cut in cuts:
                for piece in cut:
                    used[piece] = used[piece] + np.array([counts["en"][k], counts["fr"][k]]) * chance(cut) / whole
        total = sum(used.values())
        chances = {piece: value / total for piece, value in used.items()}
    assert np.allclose(speller.chances[[place[piece] for piece in pieces]], np.log([chances[piece] for piece in pieces]))
    assert np.allclose(np.exp(scores(words)), [sum(chance(cut) for cut in all_cuts(b" " + word.encode(), chances)) for word in words])
    long = scores(["a" * 5000, "the" * 3000])
    assert np.isfinite(long).all() and (long < -700).all()


def test_without_anything_learnt(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 34"), (None, "word")], "doc_id long, text string")
    assert {row.lang_pred for row in identify_languages(docs, None).collect()} == {"und"}
    assert {row.predicted for row in score_quality(docs, None).collect()} == {1}
    assert {row.predicted for row in score_toxicity(docs, None).collect()} == {0}


def count_plainly(text):
    words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_statistics(spark):
    texts = [None, "", " \n\t", "a b c a b c d", "é *x* | y\né *x* | y\n\n\n", "a a a a", "x y   z", "w " * 70, " ".join(f"w{i}" for i in range(60)), "long" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in judge_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()}
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == count_plainly(text)
    assert [i for i in found if found[i].kept] == [8]


def test_rules_on_held_out_documents(spark, sf_dir):
    labels = read_table(spark, sf_dir, "labels").where("quality is not null").withColumn("held_out", held_out(3, 1))
    judged = judge_documents(read_table(spark, sf_dir, "documents"), labels.where("not held_out"))
    rows = judged.where("not base_failed").join(labels.where("held_out"), "doc_id").toPandas()
    assert rows["kept"][rows["quality"] == 1].mean() > 0.95
    assert rows["kept"][rows["quality"] == 0].mean() < 0.1


def test_archive_records_round_trip():
    block = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\nline\n\r\n\r\nWARC/1.0\r\n"
    for fields, extra in ((b"URL IP-address Archive-date Content-type Archive-length", b""),
                          (b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", b" 200 - - 0 a.arc")):
        opening = b"1 0 Test\n" + fields + b"\n"
        record = b"http://a.example/b 1.2.3.4 19990102030405 text/html%b %d\n%b\n" % (extra, len(block), block)
        arc = b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain %d\n%b\n%b%b%b" % (len(opening), opening, record, record, record[:-9])
        rows = list(parse_arc("a.arc", arc))
        assert len(rows) == 2 and rows[0][0] != rows[1][0]
        assert rows[0][1:4] == ("http://a.example/b", "1.2.3.4", "1999-01-02T03:04:05Z")
        names = ["record_id", "uri", "ip", "date", "http_header", "payload", "payload_digest"]
        first, second = (dict(zip(names, row, strict=True)) for row in rows)
        warc = write_record(first | {"refers_to": None}) + b"\r\n\r\n" + write_record(second | {"refers_to": first["record_id"]}) + b"\r\n\r\n"
        kept, revisit = parse_warc("a.warc", warc)
        assert kept[5] == b"line\n\r\n\r\nWARC/1.0\r\n" and kept[7:] == ("response", None)
        assert revisit[5] is None and revisit[6] == digest(kept[5]) and revisit[7:] == ("revisit", first["record_id"])


def test_archive_folder_is_converted(spark, tmp_path):
    opening = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    (tmp_path / "arc").mkdir()
    for name, pack, year in (("a.arc", bytes, 1999), ("b.arc.gz", gzip.compress, 2001)):
        bodies = [b"", b"same in both", b"only in %d" % year]
        records = b"".join(b"http://a.example/%d 1.2.3.4 %d0102030405 text/html %d\n%b\n" % (i, year, len(body), body) for i, body in enumerate(bodies))
        (tmp_path / "arc" / name).write_bytes(pack(b"filedesc://a.arc 0.0.0.0 19990101000000 text/plain %d\n%b\n%b" % (len(opening), opening, records)))
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = {(row.uri[-1], row.date[:4]): row for row in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {key for key, row in found.items() if row.record_type == "revisit"} == {("0", "1999"), ("1", "1999")}
    assert all(found[i, "1999"].refers_to == found[i, "2001"].record_id for i in "01")
    assert found["1", "2001"].payload == b"same in both" and found["2", "1999"].payload == b"only in 1999"


def test_every_labelled_document_counts(spark, monkeypatch):
    known = spark.range(3000).select(*[(F.col("id") * (k + 3) % 97 + 1).alias(name) for k, name in enumerate(STATISTICS)])
    forest, found = Forest(compare_by(known.limit(300).toPandas())), {}
    monkeypatch.setattr(forest, "weigh", lambda leaves, counts: found.update(rows=counts.sum()))
    weigh_leaves(forest, known)
    assert found["rows"] == 3000 * TREES
    scores = np.array([0.3, 0.4, 0.6, 0.7])
    assert calibrate(scores, np.array([90, 10, 0, 0]), np.array([0, 0, 4, 1])) == 0.5
