"""Readers of the stored input tables.

Each table is a Parquet dataset named `<name>.parquet` in a data folder.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the Parquet scan, so selecting two columns reads two columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# A folder that is missing, or in which no write has finished.
_NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in _NOTHING_YET:
            return None
        raise


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of charted facts for the labelled cohort."""
    return read_table(spark, data_dir, "observations")


def unlabelled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of charted facts for the cohort without outcomes."""
    return read_table(spark, data_dir, "unlabelled_observations")


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge status per labelled stay."""
    return read_table(spark, data_dir, "outcomes")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores of earlier model runs."""
    return read_table(spark, data_dir, "model_scores")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of observation CSV exports."""
    return read_table(spark, data_dir, "export_lines")
