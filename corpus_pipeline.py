"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the
documents table and ``sf_dir`` names the folder of tables, and works on all that
the stage before it kept. Columns that a stage adds for itself stay out of its
result, so extra columns of ``docs`` are dropped. Near duplicates and benchmark
leaks are told apart by row, so documents may share an id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.decontamination import find_leaks
from crease.llm.near_duplicates import group_near_duplicates
from crease.llm.packing import default_tokenizer, pack_documents
from crease.llm.quality_classifier import fit_classifier, keep_good
from crease.llm.secrets import mask_secrets
from crease.session import job_folder, materialize
from crease.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs.select(COLUMNS), fit_classifier(docs, read_table(spark, sf_dir, "labels")))


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, written once so that every later read sees the same keys."""
    return materialize(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered")


def by_row(numbered: DataFrame) -> DataFrame:
    """Texts under their row's key, for operators that tell documents apart by doc_id."""
    return numbered.select(F.col("row").alias("doc_id"), "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, or any of them where several have it."""
    numbered = number_rows(docs)
    groups = materialize(group_near_duplicates(by_row(numbered)).select(F.col("doc_id").alias("row"), "component_id"), "groups")
    shared = groups.groupBy("component_id").agg(F.count("*").alias("rows")).where("rows > 1").select("component_id")
    members = groups.join(shared, "component_id").join(numbered.select("row", "doc_id"), "row")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row"))
    others = members.select("row").join(kept, "row", "left_anti")
    return numbered.join(others, "row", "left_anti").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    numbered = number_rows(docs)
    leaks = find_leaks(by_row(numbered), read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("row")).distinct()
    return numbered.join(leaks, "row", "left_anti").select(COLUMNS)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced and n_chars counted anew where one was."""
    masked = mask_secrets(docs.select(COLUMNS), job_folder(spark, "secret_ledger"))
    return masked.select("doc_id", "text", "lang", "source", F.when(F.col("masked"), F.length("text").cast("long")).otherwise(F.col("n_chars")).alias("n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document and the training sequence each lies in."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
