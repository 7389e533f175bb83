"""How many tasks rows are dealt to."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Sorting or summing so many rows takes a task some hundred MB.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """As many tasks as the rows of ``df`` need, and at least the session's number of shuffle partitions.

    With a fixed number each task would need more memory as the tables grow. ``df``
    is counted for it, so it should be cheap to read.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-df.count() // rows_per_task))
