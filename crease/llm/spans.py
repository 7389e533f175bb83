"""Finding marked spans in texts with Spark's own regular expressions.

Positions count code points from 0; ends are exclusive. Spark returns what a
pattern matches and what lies between the matches, but no positions; the lengths
of both, added up in turn, give them. They are added up in chunks, because Spark
copies an array whenever one more value joins it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 128
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


class Rule(NamedTuple):
    """What to look for. ``hint`` is a string that every match contains, where there is one.

    ``version`` goes up whenever ``confirm`` changes what it accepts.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    hint: str | None = None
    version: int = 1


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The confirmed matches of one rule, leftmost first and without overlaps; ``rank`` orders kinds at the same start."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.regexp_extract_all(text, pattern, 0).alias("found"))

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"), part["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def place_chunk(matches: Column, k: Column) -> Column:
        return F.aggregate(F.slice(matches, k * CHUNK + 1, CHUNK), F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), place)

    def shift(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda span: span.withField("start", span["start"] + by).withField("end", span["end"] + by))

    def join_chunks(chunks: Column) -> Column:
        begins = F.aggregate(chunks, F.array(F.lit(0)), lambda done, chunk: F.concat(done, F.array(F.element_at(done, -1) + chunk["at"])))
        return F.flatten(F.zip_with(chunks, F.slice(begins, 1, F.size(chunks)), lambda chunk, begin: shift(chunk["spans"], begin)))

    # An array of one lets later steps use a value without computing it anew.
    chunks = F.transform(F.array(F.filter(parts, lambda p: p["found"].isNotNull())), lambda matches: F.transform(
        F.sequence(F.lit(0), (F.size(matches) / CHUNK).cast("int")), lambda k: place_chunk(matches, k)))
    placed = F.get(F.transform(chunks, join_chunks), 0)
    present = F.contains(text, F.lit(rule.hint)) if rule.hint else text.rlike(rule.pattern)
    return F.when(present, F.filter(placed, lambda span: rule.confirm(span["found"]))).otherwise(F.array().cast(SPANS))


def add_spans(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``spans``: what all rules find in ``text`` (null: empty), by start and then in the order of the rules."""
    found = docs.withColumns({f"spans_{i}": find_spans(F.coalesce("text", F.lit("")), rule, i) for i, rule in enumerate(rules)})
    names = [f"spans_{i}" for i in range(len(rules))]
    return found.withColumn("spans", F.array_sort(F.concat(*names))).drop(*names)


def write_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise_spans(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """doc_id, the number of spans of each of ``kinds``, a SHA-256 of those spans, and all spans as text."""
    own = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    named = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(named) - F.size(F.array_remove(named, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(write_spans(own), 256).alias("base_sha256"), write_spans(F.col("spans")).alias("spans"))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""

    def replace(done: Column, span: Column) -> Column:
        kept = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when((span["start"] < done["at"]) & (done["at"] > 0), done["text"]).otherwise(kept).alias("text"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
