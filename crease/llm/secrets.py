"""Secrets in documents, scanned once per distinct text.

A ledger keeps what was found under the SHA-256 of each text and the version of
the rules. A scan reads only texts that the ledger does not know under the
present rules, adds them, and joins the findings back to every document, path or
revision that holds the same text. Everything runs as Spark expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.spans import SPANS, Rule, add_spans, mask_spans, summarise_spans
from crease.session import job_folder
from crease.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGN, lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}+", lambda found: F.lit(True), "AKIA"),
    Rule("hex", r"[0-9a-f](?<![0-9a-f][0-9a-f])[0-9a-f]{31,}+", lambda found: F.lit(True)),
)
ADDED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----", lambda found: F.lit(True), "-----BEGIN "),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", lambda found: F.lit(True), "eyJ"),
)
RULES = BASE_RULES + ADDED_RULES
LEDGER = f"blob string, spans {SPANS}, rules string"


def version_rules() -> str:
    """Names the rules as they are now: their kinds, patterns and versions."""
    return hashlib.sha256("\n".join(f"{rule.kind} {rule.version} {rule.pattern}" for rule in RULES).encode()).hexdigest()[:16]


def address(text: str = "text") -> Column:
    """The content address of a text; a null one counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_blobs(docs: DataFrame, ledger: str) -> DataFrame:
    """blob, spans for each distinct text of ``docs`` with a secret, after scanning those new to the ledger.

    ``ledger`` is a folder that all executors reach; the first scan makes it and
    later ones add to it. It may hold texts of other tables as well.
    """
    spark, version = docs.sparkSession, version_rules()
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)
    unseen = docs.select(address().alias("blob"), "text").groupBy("blob").agg(F.first("text").alias("text")).join(known, "blob", "left_anti")
    add_spans(unseen, RULES).select("blob", "spans", F.lit(version).alias("rules")).write.mode("append").parquet(ledger)
    found = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
    return found.dropDuplicates(["blob"]).select("blob", "spans")


def scan_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """doc_id and ``spans``, the secrets in its text, for every row of ``docs`` (doc_id, text); repeated rows each keep a row."""
    paths = docs.select("doc_id", address().alias("blob"))
    return (paths.join(scan_blobs(docs, ledger), "blob", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def mask_secrets(docs: DataFrame, ledger: str, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, and ``masked``: whether there was one.

    Columns of ``docs`` called blob, spans or masked are replaced.
    """
    found = scan_blobs(docs, ledger)
    joined = docs.drop("spans").withColumn("blob", address()).join(found, "blob", "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(mask_spans(F.col("text"), F.col("spans"), mask))
    return joined.withColumns({"text": text, "masked": F.col("spans").isNotNull()}).drop("blob", "spans")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Counts, digest and positions of the secrets in every document.

    With the ``ledger`` of an earlier run, only texts that are new since, or
    that older rules scanned, are read through.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return summarise_spans(scan_secrets(docs, ledger or job_folder(spark, "secret_ledger")), [rule.kind for rule in BASE_RULES])
