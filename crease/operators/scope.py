"""Row filters."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The feature tables cover T20 matches after this day.
FEATURE_FORMAT = "T20"
FEATURE_AFTER = _dt.date(2015, 12, 31)


def t20_scope(deliveries: DataFrame, match_type: str = FEATURE_FORMAT,
              after: _dt.date = FEATURE_AFTER) -> DataFrame:
    """Balls of one format (exact, case-sensitive) played after a day.

    Both predicates reach the Parquet scan; on a ``dt``-partitioned table the
    date predicate prunes folders.
    """
    return deliveries.where((F.col("dt") > F.lit(after)) & (F.col("match_type") == F.lit(match_type)))


def format_filter(deliveries: DataFrame, match_type: str) -> DataFrame:
    """Balls whose format equals ``match_type`` ignoring case."""
    return deliveries.where(F.lower(F.col("match_type")) == F.lit(match_type.lower()))
