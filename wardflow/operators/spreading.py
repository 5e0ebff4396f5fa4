"""Rows dealt out by key to so many tasks that none holds much, however large the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one partition; there are as many partitions as `table`, which the rows come from, needs.

    Counting a stored table reads no column. Partitions chosen by Spark are joined by their
    compressed size, which says little about the memory that sorting or grouping them takes.
    """
    parts = math.ceil(table.count() / ROWS_PER_TASK)
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), *keys)
