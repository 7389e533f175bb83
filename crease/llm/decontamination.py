"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into placeholders of their
kind. Runs of eight template words are joined by hash with those of the
benchmark. Runs copied with their values always count. Where the filled-in
values differ, they must do so consistently: one value of the question always
stands for the same value in the document. Runs of a question that are mostly
numbers, names and units are looked for word for word instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.membership import Membership, collect_membership
from crease.llm.words import LOWER, find_runs, hash_spans, hash_windows, read_texts, slices
from crease.sources.tables import read_table

WINDOW = 8
LEAST_LITERAL = 4
LEAST_WINDOWS = 6
EXACT = np.uint64(0x5851F42D4C957F2D)
NUMBER, NAME, UNIT = np.arange(1, 4, dtype=np.uint64)
UNITS = ("mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams ton tons lb pound pounds ml l litre litres liter liters "
         "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
         "dollar dollars euro euros cent cents percent degrees metre metres meter meters kilometres kilometers")

IS_DIGIT = np.isin(np.arange(256), range(48, 58))
IS_CAPITAL = np.isin(np.arange(256), range(65, 91))
IS_LETTER = IS_DIGIT | IS_CAPITAL | (np.arange(256) >= 128) | np.isin(np.arange(256), range(97, 123))
IS_POINT = np.isin(np.arange(256), list(b".,"))
IS_STOP = np.isin(np.arange(256), list(b".!?:;|\n\""))

MATCHES = "position int, template long, slots array<long>"


def lower(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and the accented letters of Western Europe, in UTF-8."""
    lowered = LOWER[data]
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    lowered[1:][accented] += 32
    return lowered


def hash_units() -> np.ndarray:
    texts = read_texts(pa.array(UNITS.split()))
    return hash_spans(texts.data, texts.offsets[:-1], texts.offsets[1:])


def find_templates(column: pa.Array, wanted: Membership | None) -> pa.RecordBatch:
    """The template windows of each text: its row, their first word, their hash, and the values in their slots (0: none).

    A name is a word within a sentence whose first letter alone is a capital. A template with under four
    literal words says too little, so such a window is hashed by its exact words, and has no slots. With
    ``wanted``, every window comes in both forms where they are wanted.
    """
    texts = read_texts(column)
    data = texts.data
    inside = IS_LETTER[data]
    inside[1:-1] |= IS_POINT[data[1:-1]] & IS_DIGIT[data[:-2]] & IS_DIGIT[data[2:]]
    starts, ends, offsets = find_runs(inside, texts.offsets)
    values = hash_spans(lower(data), starts, ends)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    kinds = np.zeros(len(values), np.uint64)
    if len(values):
        stops = np.cumsum(IS_STOP[data])
        follows = np.append(False, (text[1:] == text[:-1]) & (stops[starts[1:]] == stops[ends[:-1] - 1]))
        kinds[IS_CAPITAL[data[starts]] & ~IS_CAPITAL[data[starts + 1]] & follows & (ends - starts > 1)] = NAME
        kinds[IS_DIGIT[data[starts]]] = NUMBER
        kinds[1:][(kinds[:-1] == NUMBER) & follows[1:] & np.isin(values[1:], hash_units())] = UNIT
    windows = hash_windows(np.where(kinds > 0, kinds, values), WINDOW)
    literal = np.cumsum(np.append(0, kinds == 0))
    exact = hash_windows(values, WINDOW) ^ EXACT
    inside = text[: len(windows)] == text[WINDOW - 1 :] if len(windows) else np.empty(0, bool)
    general = literal[WINDOW:] - literal[:-WINDOW] >= LEAST_LITERAL if len(windows) else inside
    in_general, in_exact = (general, ~general) if wanted is None else (general & wanted.holds(windows), wanted.holds(exact))
    found, same = np.flatnonzero(inside & in_general), np.flatnonzero(inside & in_exact)
    slots = np.where(kinds > 0, values, 0).astype(np.int64)[found[:, None] + np.arange(WINDOW)]
    both = np.concatenate([found, same])
    return pa.RecordBatch.from_arrays(
        [pa.array(text[both]), pa.array(both - offsets[text[both]], pa.int32()), pa.array(np.concatenate([windows[found], exact[same]]).astype(np.int64)),
         pa.array([*slots, *[[]] * len(same)], pa.list_(pa.int64()))],
        ["row", "position", "template", "slots"])


def list_templates(texts: DataFrame, key: str, wanted: Membership | None = None) -> DataFrame:
    def templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = find_templates(batch["text"], wanted)
            yield pa.RecordBatch.from_arrays([batch[key].take(found["row"]), *found.columns[1:]], [key, *found.schema.names[1:]])

    return texts.select(key, "text").mapInArrow(templates, f"{key} long, {MATCHES}")


def is_consistent(pairs: Column) -> Column:
    """Whether each value of the question goes with one value of the document; several may share one."""
    return F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["asked"])))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each row's doc_id and benchmark item that it holds: doc_id, item_id, windows, coverage, reworded.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item counts
    as held from six windows on, 13 words in a row, or all its windows or all its
    templates if it has fewer. A window with its own values counts by itself, one with others only if
    all such windows of the passage agree on them. ``coverage`` is the share of the
    item's windows found; ``reworded`` tells that its values were changed. Items under eight words, null texts and
    rows without an id give nothing; repeated rows count once.
    """
    asked = list_templates(benchmark.where("item_id is not null"), "item_id").distinct()
    sizes = asked.groupBy("item_id").agg(F.countDistinct("position").alias("item_windows"), F.count_if(F.size("slots") > 0).alias("item_templates"))
    found = list_templates(docs.where("doc_id is not null"), "doc_id", collect_membership(asked.select("template")))
    pairs = F.filter(F.arrays_zip(F.col("asked_slots").alias("asked"), F.col("slots").alias("found")), lambda p: p["asked"] != 0)
    matches = (found.join(asked.select("item_id", "template", F.col("position").alias("asked_position"), F.col("slots").alias("asked_slots")), "template")
               .select("doc_id", "item_id", "asked_position", (F.col("position") - F.col("asked_position")).alias("shift"), pairs.alias("pairs"),
                       (F.size("slots") > 0).alias("template"))
               .withColumn("changed", F.exists("pairs", lambda p: p["asked"] != p["found"])))
    runs = (matches.groupBy("doc_id", "item_id", "shift", "changed")
            .agg(F.collect_set(F.struct("asked_position", "template")).alias("positions"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
            .where(~F.col("changed") | is_consistent(F.col("pairs"))))
    held = (runs.groupBy("doc_id", "item_id").agg(F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"), F.max("changed").alias("reworded"))
            .withColumns({"windows": F.size("positions"), "templates": F.size(F.filter("positions", lambda p: p["template"]))}))
    whole = (F.col("windows") == F.col("item_windows")) | ((F.col("templates") > 0) & (F.col("templates") == F.col("item_templates")))
    return (held.join(sizes, "item_id").where((F.col("windows") >= LEAST_WINDOWS) | whole)
            .select("doc_id", "item_id", "windows", (F.col("windows") / F.col("item_windows")).alias("coverage"), "reworded"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
