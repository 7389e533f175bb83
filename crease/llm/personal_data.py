"""Personal data in documents: patterns propose spans, checksums confirm them, nearby words adjust a score.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.spans import Rule, add_spans, summarise_spans
from crease.sources.tables import read_table


def count_digits(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", ""))


def has_small_parts(found: Column) -> Column:
    """Every number of an address is at most 255."""
    return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")


def passes_luhn(found: Column) -> Column:
    """14 to 19 digits whose Luhn sum, with every second digit from the right doubled, ends in 0."""
    digits = F.reverse(F.regexp_replace(found, "[^0-9]", ""))
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + F.substring(
        F.when(i % 2 == 1, digits).otherwise(doubled), i, F.lit(1)).cast("int"))
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)


def passes_mod_97(found: Column) -> Column:
    """An account number whose first four characters, moved to its end, leave 1 modulo 97 with letters as 10 to 35."""
    plain = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    rest = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), lambda rest, i: F.when(
        F.substring(turned, i, F.lit(1)).between("0", "9"), (rest * 10 + F.ascii(F.substring(turned, i, F.lit(1))) - 48) % 97,
    ).otherwise((rest * 100 + F.ascii(F.substring(turned, i, F.lit(1))) - 55) % 97))
    return rest == 1


# A possessive quantifier or a look behind keeps the time linear on long runs; the matches stay the same.
BASE_RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda found: F.lit(True), "@"),
    Rule("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", has_small_parts),
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", passes_luhn),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: count_digits(found).between(10, 15), "+"),
)
ADDED_RULES = (
    Rule("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", passes_mod_97),
    Rule("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda found: ~found.rlike("^(000|666|9)|-00-|-0000$")),
)

# How sure a confirmed pattern is alone, and the words nearby that make it surer.
CONFIDENCE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT = {
    "email": "mail|contact|write", "ip": "address|host|server|login", "card": "card|visa|credit|payment|carte|karte|tarjeta",
    "phone": "phone|call|mobile|tel|fax", "iban": "iban|account|bank|konto|compte|cuenta", "ssn": "ssn|social security|tax",
}
CONTEXT_CHARS, CONTEXT_BONUS, LEAST_SCORE = 40, 0.3, 0.5
PIECE_CHARS = 1000


def read_piece(pieces: Column, start: Column, size: Column) -> Column:
    """Up to ``size`` characters of a text given in pieces, from ``start`` on; no more than a piece holds."""
    k = F.floor(start / PIECE_CHARS).cast("int")
    two = F.concat(*[F.coalesce(F.get(pieces, k + i), F.lit("")) for i in (0, 1)])
    return F.substring(two, start - k * PIECE_CHARS + 1, size)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` for every row of ``docs`` (doc_id, text): start, end, kind, what was found, and a score.

    Addresses, cards and phone numbers that pass their checks are always
    returned; the score tells how sure they are. Account and social security
    numbers are returned from a score of 0.5. A null text counts as empty, other
    columns are ignored, and repeated rows each keep a row.
    """
    base = [rule.kind for rule in BASE_RULES]

    def score(pieces: Column, span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.concat(read_piece(pieces, before, span["start"] - before), F.lit(" "), read_piece(pieces, span["end"], F.lit(CONTEXT_CHARS))))
        alone, bonus = F.lit(0.0), F.lit(0.0)
        for kind, words in CONTEXT.items():
            alone = F.when(span["kind"] == kind, F.lit(CONFIDENCE[kind])).otherwise(alone)
            bonus = F.when((span["kind"] == kind) & near.rlike(words), F.lit(CONTEXT_BONUS)).otherwise(bonus)
        return F.least(alone + bonus, F.lit(1.0))

    found = add_spans(docs.select("doc_id", "text"), BASE_RULES + ADDED_RULES)
    # Spark counts characters from a text's start to find a place in it; in short pieces that takes no time.
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    scored = found.withColumn("spans", F.get(F.transform(F.array(pieces), lambda pieces: F.transform("spans", lambda span: span.withField("score", score(pieces, span)))), 0))
    return scored.select("doc_id", F.filter("spans", lambda s: s["kind"].isin(*base) | (s["score"] >= LEAST_SCORE)).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document, with the score of each span."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return summarise_spans(found, [rule.kind for rule in BASE_RULES])
