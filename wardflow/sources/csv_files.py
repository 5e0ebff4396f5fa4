"""Read observation CSV files directly with Spark's CSV scan.

Files are read with a header, every field as text, quoted fields and ""
escapes handled by the scan. The null tokens of the exports are then
mapped to null, numbers are parsed behind the decimal pattern, and keys
written as '1234.0' are accepted. Columns a file lacks come back as typed
nulls, so every file yields the observation layout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions.parsing import DECIMAL_PATTERN, integer_key

# Spark types of the export columns once parsed.
EXPORT_TYPES = {c: ("bigint" if c == presets.KEY else "double" if c in presets.EXPORT_NUMERIC else "string")
                for c in presets.EXPORT_COLUMNS}


def conform(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select `columns` in order; a name the frame lacks becomes a null of the given type."""
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[(F.col(present[c.lower()]) if c.lower() in present else F.lit(None).cast(t)).alias(c) for c, t in columns.items()]
    )


def _clean(c: str) -> Column:
    text = F.col(c)
    return F.when(~text.isin(list(presets.NULL_TOKENS)), text)


# Fields may hold commas, quotes, outer spaces and line breaks.
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "inferSchema": "false", "mode": "PERMISSIVE"}


def files_by_form(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files under `path`, grouped by their first line and by whether a field may hold a line break.

    Such a field leaves an odd number of quotes on the line where it begins.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value", place.alias("place"))
    odd = F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1
    forms = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.max(odd).alias("breaks"))
    groups = forms.groupBy("header", "breaks").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return {(r["header"], r["breaks"]): r["files"] for r in groups.collect()}


def read_observation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Observation rows of the CSV files under `path`, typed as the observation tables.

    Fields are matched to columns by each file's own header: Spark names the columns of
    a scan after one file, so files with the same header are scanned together. Only files
    with line breaks inside fields are read whole by one task each; all others are split. A field
    that is not a valid number or key is null here; use the line parser
    (`sources.export_csv`) to quarantine such lines with a reason.
    """
    cols = {c: "string" for c in presets.EXPORT_COLUMNS}
    scans = [
        conform(spark.read.options(**READ_OPTIONS, multiLine=breaks).csv(files), cols)
        for (_, breaks), files in files_by_form(spark, path).items()
    ]
    text = reduce(DataFrame.unionByName, scans, spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols)))
    typed = []
    for c, t in EXPORT_TYPES.items():
        v = _clean(c)
        if t == "bigint":
            typed.append(integer_key(v).alias(c))
        elif t == "double":
            number = v.rlike(DECIMAL_PATTERN) | v.isin("Infinity", "-Infinity")
            typed.append(F.when(number, v.try_cast("double")).alias(c))
        else:
            typed.append(v.alias(c))
    return text.select(*typed)
