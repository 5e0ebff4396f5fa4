"""Number parsing of raw chart texts and export keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardflow.functions import chart_number, decimal_or_null, integer_key

CHART_CASES = [
    ("88", 88.0),
    (" 88", 88.0),
    ("88 ", 88.0),
    ("1e2", 100.0),
    ("-3.5", -3.5),
    ("+5", 5.0),
    ("7.", 7.0),
    ("NaN", None),
    ("inf", None),
    ("Infinity", None),
    ("1e999", None),
    ("", None),
    ("--", None),
    ("N/A", None),
    ("irregular", None),
    ("1d", None),
    ("1f", None),
    ("1_0", None),
    ("Unable to score due to medication", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CHART_CASES)
def test_chart_number(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(chart_number("t").alias("v")).first()
    assert row["v"] == expected


def test_whole_text_parse_does_not_trim(spark):
    rows = spark.createDataFrame([(" 88",), ("60.0, 61.0",), ("80.0",)], "t string")
    assert [r["v"] for r in rows.select(decimal_or_null("t").alias("v")).collect()] == [None, None, 80.0]


@pytest.mark.parametrize(
    "text,expected",
    [("1234567", 1234567), ("1234567.0", 1234567), ("1234567.00", None), ("+5", None), ("n/a", None), ("12.5", None), ("", None), (None, None)],
)
def test_integer_key(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(integer_key(F.col("t")).alias("k")).first()
    assert row["k"] == expected


def test_utc_date_ignores_session_time_zone(spark):
    import datetime as dt

    from wardflow.functions import utc_date

    ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t").alias("d")).first()["d"] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _python_chart_number(text):
    import math
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def test_chart_number_matches_plain_rule_on_generated_texts(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    texts = st.text(alphabet="0123456789.+-eE naNifI_d", max_size=10)

    @settings(max_examples=1, suppress_health_check=list(HealthCheck), deadline=None)
    @given(st.lists(texts, min_size=200, max_size=400))
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r["v"] for r in df.select(chart_number("t").alias("v")).collect()]
        assert got == [_python_chart_number(t) for t in batch]

    for _ in range(5):
        check()


def test_line_breaks_and_signs(spark):
    row = spark.createDataFrame([("88\n", "-5", "5\n", "-7.0")], "a string, b string, c string, d string").select(
        chart_number("a"), integer_key("b"), integer_key("c"), integer_key("d")
    ).first()
    assert tuple(row) == (None, -5, None, -7)
