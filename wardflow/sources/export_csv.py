"""Parse raw observation CSV exports held as lines in a table.

Input rows are (file_name, line_no, line). Line 1 of each file is its
header, which maps field positions to column names, so files may order
their columns differently. Every other non-empty line is split into fields
with a quote-aware regular expression, validated, and either typed into an
observation row or set aside with the first reason it fails.

The work is two narrow passes and one join of each line to its file's
header (one row per file); everything runs in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions.parsing import DECIMAL_PATTERN, integer_key

# One CSV field: a quoted field ("" is a quote inside it), or an unquoted
# field that does not start with a quote. Possessive quantifiers keep the
# matcher linear on long free-text fields.
QUOTED = r'"(?:[^"]++|"")*+"'
UNQUOTED = r'(?:[^,"][^,]*+)?'
FIELD = f"(?:{QUOTED}|{UNQUOTED})"
WELL_FORMED_LINE = f"^{FIELD}(?:,{FIELD})*+\\z"
# With a comma put in front of the line, each match is one field.
NEXT_FIELD = f",({QUOTED}|{UNQUOTED})"

BOM = r"\uFEFF"  # byte-order mark, as a Java regex escape

# Output column types, as in the observation tables.
DOUBLE_COLUMNS = set(presets.EXPORT_NUMERIC)

# Reasons a line is set aside, in the order they are checked.
REJECT_REASONS = ("quote", "field_count", "key", "number")


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"\z', "")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _nullify(field: Column) -> Column:
    return F.when(~field.isin(list(presets.NULL_TOKENS)), field)


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(NEXT_FIELD), 1)


def headers(lines: DataFrame, *others: str) -> DataFrame:
    """Per file: its field count and the 1-based field position of each export column (0 if absent).

    Line 1 is the header; a byte-order mark, a trailing \\r and quotes around names are removed.
    """
    head = lines.filter(F.col("line_no") == 1)
    names = F.transform(_fields(F.regexp_replace(_strip_cr(F.col("line")), f"^{BOM}", "")), _unquote)
    return head.select(
        "file_name",
        *others,
        F.size(names).alias("_n_names"),
        *[F.array_position(names, F.lit(c)).cast("int").alias(f"_p_{c}") for c in presets.EXPORT_COLUMNS],
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every body line with its header-mapped raw columns and its reject reason (null if valid)."""
    return parse_joined(body_lines(lines).join(headers(lines), "file_name", "left"))


def body_lines(lines: DataFrame) -> DataFrame:
    """The non-empty lines below the header."""
    body = lines.filter(F.col("line_no") > 1).withColumn("_text", _strip_cr(F.col("line")))
    return body.filter(F.col("_text") != F.lit(""))


def parse_joined(joined: DataFrame) -> DataFrame:
    """Parse body lines joined with their file's header.

    Fields are split once per line, unquoted and null-token-cleaned with one
    array transform, then picked by the file's header positions.
    """
    well_formed = F.col("_text").rlike(WELL_FORMED_LINE)
    cleaned = F.transform(_fields(F.col("_text")), lambda f: _nullify(_unquote(f)))
    stage = joined.select(
        "file_name",
        "line_no",
        well_formed.alias("_well_formed"),
        "_n_names",
        *[f"_p_{c}" for c in presets.EXPORT_COLUMNS],
        F.when(well_formed, cleaned).alias("_fields"),
    )
    count_ok = F.coalesce(F.size("_fields") == F.col("_n_names"), F.lit(False))

    def raw(name: str) -> Column:
        pos = F.col(f"_p_{name}")
        return F.when(count_ok & (pos > 0), F.element_at(F.col("_fields"), pos))

    mapped = stage.select(
        "file_name", "line_no", "_well_formed", count_ok.alias("_count_ok"),
        *[raw(c).alias(c) for c in presets.EXPORT_COLUMNS],
    )
    key_ok = F.coalesce(integer_key(F.col(presets.KEY)).isNotNull(), F.lit(False))
    numbers_ok = F.lit(True)
    for c in presets.EXPORT_NUMERIC:
        numbers_ok = numbers_ok & (F.col(c).isNull() | F.col(c).rlike(DECIMAL_PATTERN))
    reason = (
        F.when(~F.col("_well_formed"), F.lit("quote"))
        .when(~F.col("_count_ok"), F.lit("field_count"))
        .when(~key_ok, F.lit("key"))
        .when(~numbers_ok, F.lit("number"))
    )
    return mapped.withColumn("reason", reason)


def typed_columns() -> list[Column]:
    """file_name, line_no, the key as bigint, then the other export columns: numbers as doubles, text as written."""
    cols = [integer_key(F.col(presets.KEY)).alias(presets.KEY)]
    for c in presets.EXPORT_COLUMNS:
        if c == presets.KEY:
            continue
        if c in DOUBLE_COLUMNS:
            cols.append(F.col(c).try_cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return [F.col("file_name"), F.col("line_no").cast("bigint"), *cols]


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as observation rows."""
    return parsed.filter(F.col("reason").isNull()).select(*typed_columns())


def rejects(parsed: DataFrame) -> DataFrame:
    """Invalid lines with the first reason each one fails."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", F.col("line_no").cast("bigint"), "reason")


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of export lines."""
    parsed = parse_lines(lines)
    return typed_rows(parsed), rejects(parsed)
