"""Observation exports that arrive as JSON lines with changing fields.

A line is read as a VARIANT: a value whose fields need not be known beforehand. The
known fields become typed columns, whether an export writes a number as such or as
text; all others, and known fields whose value is not of their type, are kept by name
as text. A line that is not a JSON object, or has no record id, is bad and set aside
with its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.sources.csv_files import EXPORT_TYPES

FIELDS = {presets.RECORD_ID: "bigint", presets.KEY: EXPORT_TYPES[presets.KEY]} | EXPORT_TYPES


def parse_json_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """`lines` with `_record`, the line's fields as a map of variants; null for a bad line."""
    parsed = F.try_parse_json(line)
    fields = F.expr(f"try_cast(try_parse_json(`{line}`) as map<string, variant>)")
    has_id = F.try_variant_get(parsed, f"$.{presets.RECORD_ID}", "bigint").isNotNull()
    return lines.withColumn("_record", F.when(has_id, fields))


def _typed(name: str, kind: str) -> Column:
    return F.try_variant_get(F.try_element_at("_record", F.lit(name)), "$", kind).alias(name)


def _no_number(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double").isNull() & F.try_variant_get(value, "$", "string").isNotNull()


def json_rows(parsed: DataFrame) -> DataFrame:
    """The good lines as observation rows, with `other_fields`: every unknown field's value as text."""
    numbers = [c for c, t in FIELDS.items() if t != "string"]
    unknown = F.map_filter("_record", lambda name, value: ~name.isin(list(FIELDS)) | (name.isin(numbers) & _no_number(value)))
    others = F.transform_values(unknown, lambda _, value: F.try_variant_get(value, "$", "string"))
    good = parsed.where(F.col("_record").isNotNull())
    return good.select(*[_typed(c, t) for c, t in FIELDS.items()], others.alias("other_fields"))


def bad_lines(parsed: DataFrame, line: str = "value") -> DataFrame:
    return parsed.where(F.col("_record").isNull()).select(line)


def unknown_fields(rows: DataFrame) -> DataFrame:
    """Each unknown field with the number of lines that have it."""
    names = rows.select(F.explode(F.map_keys("other_fields")).alias("field"))
    return names.groupBy("field").agg(F.count(F.lit(1)).alias("n_lines"))
