"""Exact duplicates: texts that are equal once white space is evened out.

Rows are grouped by a 128-bit content digest and, inside a digest, by the
bytes of the text, so a digest collision never merges different texts. Equal
texts collapse in the map tasks: a text with a million copies sends one row
per task. Members then find their class by the full SHA-256. Only built-in
functions are used.

Null text counts as empty. A null id is larger than any other. Of rows that
repeat both id and text exactly one is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def evened(text: Column) -> Column:
    """Text with every run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def digest128(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def named(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = digest128,
) -> DataFrame:
    """One row per input row: its id, the id kept for its text, the number of rows with
    that text, whether this row is the kept one, and the SHA-256 of the evened text.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = docs.select(named(id_column).alias("doc_id"), evened(named(text_column)).alias("text"))
    classes = (
        rows.groupBy(digest(F.col("text")).alias("digest"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")
    )
    members = rows.groupBy("doc_id", F.unhex(F.sha2("text", 256)).alias("sha")).agg(F.count(F.lit(1)).alias("times"))
    return (
        members.join(classes, "sha")
        .withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
    )


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input's rows and columns, with one row of each class of equal texts: the one with the smallest id."""
    text = evened(named(text_column))
    row_id = named(id_column)
    return (
        docs.groupBy(digest128(text).alias("digest"), text.alias("evened"))
        .agg(F.min_by(F.struct(*[named(c) for c in docs.columns]), F.struct(row_id.isNull(), row_id)).alias("row"))
        .select("row.*")
    )
