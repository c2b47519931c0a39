"""Dealing out rows that are compared as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task compares at most, about; their number of tasks grows with the table.
ROWS_PER_TASK = 1_000_000


def equal_rows_together(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt out by all its columns, about ``rows_per_task`` rows to a task.

    Finding equal rows keeps every different row of a task in memory. Most rows
    of a table differ, so a task must not get more of them as the table grows,
    neither by larger pieces of its files nor by a fixed number of partitions.
    The rows are counted first, which for Parquet files reads only their footers.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, *df.columns)
