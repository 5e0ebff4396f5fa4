"""Jobs that follow stays in time, compare loads and match stays with each other."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions import chart_number
from wardflow.operators import reshape, timeline
from wardflow.operators.changes import table_changes
from wardflow.operators.matching import nearest_controls
from wardflow.session import ensure_checkpoint_dir
from wardflow.sources import tables

K = presets.KEY

# Records loaded from here on are the new ones of `wide_table_changes`.
NEW_SINCE = datetime(2026, 4, 1, tzinfo=timezone.utc)


def labs_with_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lab result with the latest value of each vital charted in the hour before it."""
    return timeline.labs_with_latest_vitals(tables.observations(spark, data_dir))


def low_pressure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of a mean blood pressure below 65, with the mean of each vital during them."""
    return timeline.low_periods(tables.observations(spark, data_dir))


def monitoring_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's charted vitals cut into episodes wherever nothing was charted for over two hours."""
    return timeline.episodes(tables.observations(spark, data_dir))


def wide_table_changes(spark: SparkSession, data_dir: str, since: datetime = NEW_SINCE) -> DataFrame:
    """What the records loaded since `since` add to or change in the wide table."""
    obs = tables.observations(spark, data_dir)
    return table_changes(reshape.wide_table(obs.where(F.col("loaded_at") < F.lit(since))), reshape.wide_table(obs), K)


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stay that ended in death, the four survivors of like age that are nearest in weight."""
    ensure_checkpoint_dir(spark)
    summary = reshape.stay_summary(tables.observations(spark, data_dir), tables.outcomes(spark, data_dir))
    age = F.when(F.col("age") == presets.AGE_TOP_TEXT, F.lit(float(presets.AGE_TOP_VALUE))).otherwise(chart_number("age"))
    people = summary.select(
        K, (F.col(presets.LABEL) == 1).alias("is_case"), age.alias("age"), F.col("admissionweight").alias("weight")
    )
    usable = F.col("is_case").isNotNull() & F.col("age").isNotNull() & (F.abs("weight") < F.lit(float("inf")))
    # One row per stay, read several times below.
    found = nearest_controls(people.where(usable).checkpoint(), K)
    return found.withColumnsRenamed({"case": "case_stay", "control": "control_stay"})
