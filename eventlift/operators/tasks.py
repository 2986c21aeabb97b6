"""Dealing out rows so that a task's share stays the same however large a table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
# Up to so many tasks, Spark writes shuffled rows at once, without first holding them in memory.
DIRECT_TASKS = 200
MOST_ROWS_PER_TASK = 5 * ROWS_PER_TASK


def tasks_for(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` need, and never fewer than the session's shuffle partitions."""
    rows = df.count()
    needed = max(min(-(-rows // ROWS_PER_TASK), DIRECT_TASKS), -(-rows // MOST_ROWS_PER_TASK))
    return max(needed, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one task; groupings and joins by these keys shuffle no more."""
    return df.repartition(tasks_for(df), *keys)
