"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` rows at most, chosen by a hash of `key` and so the same in every run; all rows if there are no more."""
    count = rows.count()
    if count <= size:
        return rows
    scale = 1 << 40
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(scale)) < int(scale * size / count))
