"""Running means and counts over observation records as they land.

The source is a folder that receives Parquet files of observation records,
in any order. Each record (obs_id) counts once, however late it or a copy of
it arrives: the ids seen are kept as state, on disk (RocksDB). What a record adds is
appended to a table that only grows, and the current means and counts are an
aggregation of that table, combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow import presets
from wardflow.functions import chart_number, utc_date
from wardflow.streaming.landing import append_to, read_landing

K = presets.KEY
VITAL_NAME = "nursingchartcelltypevalname"

VALUES_SCHEMA = f"{K} long, vital string, value double"
KINDS_SCHEMA = "load_date date, kind string"


def record_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct observation records from a landing folder, in arrival order."""
    return read_landing(spark, source_dir, schema, max_files_per_trigger).dropDuplicates([presets.RECORD_ID])


def start_vital_means(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every value of a listed vital that counts, once per record."""
    records = read_landing(spark, source_dir, schema, max_files_per_trigger)
    listed = F.col(K).isNotNull() & F.col(VITAL_NAME).isin(list(presets.VITALS))
    value = chart_number("nursingchartvalue")
    values = records.where(listed & value.isNotNull()).select(presets.RECORD_ID, K, F.col(VITAL_NAME).alias("vital"), value.alias("value"))
    return append_to(values.dropDuplicates([presets.RECORD_ID]).drop(presets.RECORD_ID), table_dir, checkpoint_dir, available_now)


def current_vital_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number and mean of the values of each listed vital per stay."""
    values = spark.read.schema(VALUES_SCHEMA).parquet(table_dir)
    return values.groupBy(K, "vital").agg(F.count("value").alias("n_values"), F.avg("value").alias("mean_value"))


def record_kind() -> F.Column:
    """admission, lab, vital, assessment or other: the first kind whose columns are filled."""
    admission = F.lit(False)
    for c in presets.ADMISSION_MARKERS:
        admission = admission | F.col(c).isNotNull()
    return (
        F.when(admission, "admission")
        .when(F.col("labname").isNotNull(), "lab")
        .when(F.col(VITAL_NAME).isNotNull(), "vital")
        .when(F.col("cellattributevalue").isNotNull() | F.col("celllabel").isNotNull(), "assessment")
        .otherwise("other")
    )


def start_load_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the UTC load date and kind of every record once."""
    records = read_landing(spark, source_dir, schema, max_files_per_trigger)
    kinds = records.select(presets.RECORD_ID, utc_date("loaded_at").alias("load_date"), record_kind().alias("kind"))
    return append_to(kinds.dropDuplicates([presets.RECORD_ID]).drop(presets.RECORD_ID), table_dir, checkpoint_dir, available_now)


def current_load_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per UTC load date and record kind."""
    kinds = spark.read.schema(KINDS_SCHEMA).parquet(table_dir)
    return kinds.groupBy("load_date", "kind").agg(F.count(F.lit(1)).alias("n_records"))
