"""Continuous ingest of observation CSV exports as they land.

The source folder receives Parquet files of export lines; every export file (file_name)
arrives whole. The stream of lines is joined with the stream of header lines by file, and
every parsed line is appended once to one table: valid rows in the partition `valid=true`,
quarantined lines with their reason in `valid=false`. Lines and headers wait for each other
for an hour at most, so the state kept for the join stays small; lines of a file without
a header are quarantined after that hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow import presets
from wardflow.sources import export_csv
from wardflow.sources.csv_files import EXPORT_TYPES
from wardflow.streaming.landing import append_to, read_landing

_COLUMNS = [presets.KEY, *[c for c in presets.EXPORT_COLUMNS if c != presets.KEY]]
TABLE_SCHEMA = ", ".join(["file_name string, line_no long", *[f"{c} {EXPORT_TYPES[c]}" for c in _COLUMNS], "reason string, valid boolean"])


def start_export_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    def arriving(name: str) -> DataFrame:
        lines = read_landing(spark, source_dir, schema, max_files_per_trigger)
        return lines.withColumn(name, F.current_timestamp()).withWatermark(name, "1 hour")

    heads = arriving("head_at")
    names = export_csv.headers(heads, "head_at").withColumnRenamed("file_name", "head_file")
    same_file = F.expr("file_name = head_file and head_at between line_at - interval 1 hour and line_at + interval 1 hour")
    parsed = export_csv.parse_joined(export_csv.body_lines(arriving("line_at")).join(names, same_file, "left"))
    rows = parsed.select(*export_csv.typed_columns(), "reason", F.col("reason").isNull().alias("valid"))
    return append_to(rows, table_dir, checkpoint_dir, available_now, partition_by=("valid",))


def _lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir)


def ingested_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return _lines(spark, table_dir).where("valid").drop("reason", "valid")


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return _lines(spark, table_dir).where("not valid").select("file_name", "line_no", "reason")
