"""The difference between two states of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _differs(old: Column, new: Column, kind: str, tolerance: float) -> Column:
    """Whether two values of a column differ; floating-point numbers only beyond a relative tolerance."""
    if kind not in ("double", "float"):
        return ~old.eqNullSafe(new)
    apart = F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new))
    return ~old.eqNullSafe(new) & F.coalesce(apart, F.lit(True))


def table_changes(old: DataFrame, new: DataFrame, key: str, tolerance: float = 1e-9) -> DataFrame:
    """Rows that are added, changed or removed between two tables with the same columns and unique, non-null keys.

    Returns the key, `change`, `changed_columns` (alphabetical; null unless the row
    changed) and the new values, null for removed rows. Putting the added and changed
    rows into the old table by key and taking out the removed ones gives the new table.
    """
    values = [c for c in new.columns if c != key]
    kinds = dict(new.dtypes)
    before = old.select(F.col(key), F.struct(*values).alias("_old"))
    after = new.select(F.col(key), F.struct(*values).alias("_new"))
    both = before.join(after, key, "full")

    differing = [
        F.when(_differs(F.col("_old")[c], F.col("_new")[c], kinds[c], tolerance), F.lit(c)) for c in sorted(values)
    ]
    changed = F.array_compact(F.array(*differing))
    change = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    )
    found = both.withColumn("change", change).where(F.col("change").isNotNull())
    return found.select(
        key, "change", F.when(F.col("change") == "changed", changed).alias("changed_columns"), *[F.col("_new")[c].alias(c) for c in values]
    )
