"""Bounded samples of labelled rows for fitting models.

Rows are drawn by a hash of their id, so a sample is the same on every run and
in every partitioning. Its size is bounded in expectation, whatever the table's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000


def draw(share: float | Column) -> Column:
    """True for about this share of all doc_ids; never for a null one."""
    return F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(STEPS)) < F.lit(STEPS) * share


def sample_classes(rows: DataFrame, column: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``column``, or all where there are fewer; rows without a value go."""
    counts = {row[0]: row[1] for row in rows.where(F.col(column).isNotNull()).groupBy(column).count().collect()}
    shares = ((F.col(column) == value, min(1.0, most / count)) for value, count in counts.items())
    share = reduce(lambda rest, x: F.when(x[0], F.lit(x[1])).otherwise(rest), shares, F.lit(0.0))
    return rows.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull() & draw(share))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from learning, by the CRC-32 of its id as text; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
