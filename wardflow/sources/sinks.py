"""Writers of job outputs.

A job output is a folder. Each write adds a new version under it,
`version=<utc time>-<id>`, in append mode, so a rerun replaces what readers
see without deleting anything an earlier run wrote. After the data is
committed, the version name is appended to a one-row-per-version table in
`_versions` (ignored by readers of the data, as its name starts with '_').
Readers take the newest recorded version, so a failed or half-done write is
never read, and finding it never scans the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import new_version
from wardflow.sources.tables import read_written

VERSION_COL = "version"

# CSV settings of every CSV output: a header line, '' for null, and quoted fields where needed.
CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": '""', "escape": '"', "quoteAll": "false"}


def publish(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> str:
    """Write `df` as a new version of the table at `table_dir`; return the version's folder."""
    version = new_version()
    writer = df.withColumn(VERSION_COL, F.lit(version)).write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.partitionBy(VERSION_COL, *partition_by).save(table_dir)
    record_version(df.sparkSession, table_dir, version)
    return f"{table_dir.rstrip('/')}/{VERSION_COL}={version}"


def record_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Mark `table_dir/version=<version>` as committed; call after its contents are fully written."""
    spark.createDataFrame([(version,)], f"{VERSION_COL} string").write.mode("append").parquet(_log(table_dir))


def _log(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_versions"


def publish_csv(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Write `df` as CSV part files with a header, as a new version of `table_dir`."""
    return publish(df, table_dir, "csv", partition_by, CSV_OPTIONS)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version name of a table folder, or None when it has none."""
    log = read_written(spark, _log(table_dir))
    if log is None:
        return None
    row = log.agg(F.max(VERSION_COL).alias("v")).first()
    return row["v"] if row else None


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest version of a table written by publish()."""
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt).option("basePath", table_dir)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{table_dir.rstrip('/')}/{VERSION_COL}={version}").drop(VERSION_COL)
