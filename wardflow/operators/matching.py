"""Controls for case-control comparisons: survivors of like age, nearest in weight.

Neither all pairs of a case and a survivor are formed, nor all survivors of an age
looked at. Survivors are reduced to the few of each age and weight that can be chosen at
all, each age's weights are numbered in order, and a case looks up the numbers around
its own weight. The work between follows the number of different ages and weights, not
the number of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAMS = 1000


def nearest_controls(people: DataFrame, key: str, controls: int = 4, years: float = 2.0) -> DataFrame:
    """For each case, the `controls` survivors nearest in weight whose age differs by at most `years`.

    `people` has `key`, `is_case`, `age` (years) and `weight` (kg), none of them null.
    Weights count to the gram. Equal weight differences are ordered by age difference,
    then by key. A case with fewer candidates gets those it has.
    """
    people = people.withColumn("grams", F.round(F.col("weight") * GRAMS).cast("bigint"))
    cases, others = people.where("is_case"), people.where("not is_case")

    # Survivors of equal age and weight are told apart by key alone, so the first few are enough.
    alike = Window.partitionBy("age", "grams").orderBy(key)
    first = others.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= controls)
    levels = first.groupBy("age", "grams").agg(F.collect_list(key).alias("keys"))
    numbered = levels.withColumn("number", F.row_number().over(Window.partitionBy("age").orderBy("grams")))

    # Every different age and weight of the cases, with each age that is near enough.
    profiles = cases.select("age", "grams").distinct().toDF("case_age", "case_grams")
    reach = F.sequence(F.floor(F.col("case_age") - years), F.floor(F.col("case_age") + years))
    ages = levels.select("age").distinct().withColumn("year", F.floor("age"))
    near = profiles.withColumn("year", F.explode(reach)).join(ages, "year")
    near = near.where(F.abs(F.col("age") - F.col("case_age")) <= years)

    # How many of that age's weights are not above the case's.
    marks = levels.select("age", "grams", F.lit(1).alias("level"), F.lit(None).cast("double").alias("case_age"))
    marks = marks.unionAll(near.select("age", F.col("case_grams").alias("grams"), F.lit(0).alias("level"), "case_age"))
    upto = Window.partitionBy("age").orderBy("grams").rangeBetween(Window.unboundedPreceding, 0)
    placed = marks.withColumn("place", F.sum("level").over(upto)).where("level = 0")
    around = placed.select(
        "age",
        "case_age",
        F.col("grams").alias("case_grams"),
        F.explode(F.sequence(F.col("place") - controls + 1, F.col("place") + controls)).alias("number"),
    )

    found = around.join(numbered, ["age", "number"]).select(
        "case_age",
        "case_grams",
        F.explode("keys").alias("control"),
        (F.col("age") - F.col("case_age")).alias("age_difference"),
        (F.col("grams") - F.col("case_grams")).alias("difference"),
    )
    nearest = Window.partitionBy("case_age", "case_grams").orderBy(F.abs("difference"), F.abs("age_difference"), "control")
    chosen = found.withColumn("match_rank", F.row_number().over(nearest)).where(F.col("match_rank") <= controls)
    matched = cases.select(F.col(key).alias("case"), F.col("age").alias("case_age"), F.col("grams").alias("case_grams"))
    return matched.join(chosen, ["case_age", "case_grams"]).select(
        "case", "control", "match_rank", "age_difference", (F.col("difference") / GRAMS).alias("weight_difference")
    )
