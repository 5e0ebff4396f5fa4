"""Jobs that parse raw observation exports, CSV or JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from wardflow.plans.outputs import saved_table
from wardflow.session import job_dir
from wardflow.sources import export_csv, json_exports, tables


def ingest_observation_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every export file into typed rows; write the rows and, beside them, the quarantined lines.

    Lines are parsed once: the parsed lines are persisted and both outputs read from them.
    """
    parsed = export_csv.parse_lines(tables.export_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    folder = job_dir(spark, "export_ingest", out_dir)
    rows = saved_table(spark, export_csv.typed_rows(parsed), "export_ingest", f"{folder}/rows")
    saved_table(spark, export_csv.rejects(parsed), "export_ingest", f"{folder}/quarantine")
    parsed.unpersist()
    return rows


def export_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the ingest rejects, with the first reason each fails."""
    return export_csv.rejects(export_csv.parse_lines(tables.export_lines(spark, data_dir)))


def ingest_json_exports(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Parse the JSON lines of all files under `source` into typed rows with their unknown fields.

    Beside the rows, writes the bad lines (`quarantine`) and the number of lines per
    unknown field (`unknown_fields`). The files are read once for the rows and once for
    the bad lines, which costs less than keeping all parsed lines on the executors.
    """
    parsed = json_exports.parse_json_lines(spark.read.text(source))
    folder = job_dir(spark, "json_export_ingest", out_dir)
    rows = saved_table(spark, json_exports.json_rows(parsed), "json_export_ingest", f"{folder}/rows")
    saved_table(spark, json_exports.bad_lines(parsed), "json_export_ingest", f"{folder}/quarantine")
    saved_table(spark, json_exports.unknown_fields(rows), "json_export_ingest", f"{folder}/unknown_fields")
    return rows
