"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `component` (its smallest node) for every node of links `a`, `b`.

    Alternates two steps: each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. The links end up as one star per
    component. A node with very many links costs one partial minimum per task
    and a join that adaptive execution splits; no task gathers its neighbours.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = _down(links.select("a", "b")).checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        seen = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = _down(both.where("b > a").join(least, "a").select("b", F.col("least").alias("a")).toDF("a", "b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        stars = _down(larger.join(least, "a").select("b", "least").toDF("a", "b").union(least)).checkpoint()


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
