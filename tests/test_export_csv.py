"""CSV export parsing: hand-made lines with every kind of fault, and a check against Python's csv module."""

from __future__ import annotations

import csv

import pytest

from wardflow import presets
from wardflow.sources import export_csv

HEADER = ",".join(presets.EXPORT_COLUMNS)
# Reordered header of a second file: parsing must follow each file's own header.
HEADER2 = ",".join(reversed(presets.EXPORT_COLUMNS))


def _line(**vals):
    return ",".join(vals.get(c, "") for c in presets.EXPORT_COLUMNS)


# Made up for the test: export lines with a BOM, carriage returns, quoted
# commas and quotes, null tokens and the faults the parser must catch.
LINES = [
    ("a.csv", 1, "﻿" + HEADER + "\r"),
    ("a.csv", 2, _line(patientunitstayid="1001", admissionheight="170.5", age="> 89") + "\r"),
    ("a.csv", 3, _line(patientunitstayid="1001.0", nursingchartcelltypevalname="Pain Score",
                       nursingchartvalue='"calm, ""resting"""', offset="12.0")),
    ("a.csv", 4, ""),
    ("a.csv", 5, _line(patientunitstayid="n/a", labname="pH", labresult="7.3")),
    ("a.csv", 6, _line(patientunitstayid="1002", labname="pH", labresult="high")),
    ("a.csv", 7, _line(patientunitstayid="1002", labname="pH", labresult="NA")),
    ("a.csv", 8, _line(patientunitstayid="1002") + ",extra"),
    ("a.csv", 9, ",,,,,,"),
    ("a.csv", 10, _line(patientunitstayid="1003", celllabel='"unclosed note, still')),
    ("a.csv", 11, "\r"),
    ("b.csv", 1, HEADER2),
    ("b.csv", 2, ",".join(reversed(_line(patientunitstayid="2001", gender="Male", unitvisitnumber="1.0").split(",")))),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    rows, rejects = export_csv.ingest(df)
    return {(r["file_name"], r["line_no"]): r.asDict() for r in rows.collect()}, {
        (r["file_name"], r["line_no"]): r["reason"] for r in rejects.collect()
    }


def test_rejects(parsed):
    _, rejects = parsed
    assert rejects == {
        ("a.csv", 5): "key",
        ("a.csv", 6): "number",
        ("a.csv", 8): "field_count",
        ("a.csv", 9): "field_count",
        ("a.csv", 10): "quote",
    }


def test_rows(parsed):
    rows, _ = parsed
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 7), ("b.csv", 2)}
    assert rows[("a.csv", 2)]["admissionheight"] == 170.5
    assert rows[("a.csv", 2)]["age"] == "> 89"
    assert rows[("a.csv", 2)]["ethnicity"] is None
    assert rows[("a.csv", 3)][presets.KEY] == 1001
    assert rows[("a.csv", 3)]["nursingchartvalue"] == 'calm, "resting"'
    assert rows[("a.csv", 7)]["labresult"] is None
    assert rows[("b.csv", 2)]["gender"] == "Male"
    assert rows[("b.csv", 2)]["unitvisitnumber"] == 1.0


def _python_parse(lines):
    """Independent parse of the stored export lines with Python's csv module and the same rules."""
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    valid, rejected = {}, {}
    for f, items in by_file.items():
        items.sort()
        header = items[0][1].lstrip("﻿").removesuffix("\r").split(",")
        for n, line in items[1:]:
            text = line.removesuffix("\r")
            if text == "":
                continue
            if text.count('"') % 2 == 1:
                rejected[(f, n)] = "quote"
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                rejected[(f, n)] = "field_count"
                continue
            rec = {h: (None if v in presets.NULL_TOKENS else v) for h, v in zip(header, fields)}
            key = rec.get(presets.KEY)
            if key is None or not (key.isdigit() or (key.endswith(".0") and key[:-2].isdigit())):
                rejected[(f, n)] = "key"
                continue
            bad = False
            for c in presets.EXPORT_NUMERIC:
                v = rec.get(c)
                if v is not None:
                    try:
                        float(v)
                        bad = bad or not all(ch in "0123456789.eE+-" for ch in v)
                    except ValueError:
                        bad = True
            if bad:
                rejected[(f, n)] = "number"
                continue
            valid[(f, n)] = rec
    return valid, rejected


def test_matches_python_csv_on_stored_exports(spark, sf001):
    lines_df = spark.read.parquet(f"{sf001}/export_lines.parquet")
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in lines_df.collect()]
    want_valid, want_rejected = _python_parse(lines)
    rows, rejects = export_csv.ingest(lines_df)
    got_rejected = {(r["file_name"], r["line_no"]): r["reason"] for r in rejects.collect()}
    got_rows = {(r["file_name"], r["line_no"]): r.asDict() for r in rows.collect()}
    assert got_rejected == want_rejected
    assert set(got_rows) == set(want_valid)
    for k, rec in want_valid.items():
        for c in ("nursingchartvalue", "celllabel", "age", "ethnicity", "gender", "labname"):
            assert got_rows[k][c] == rec.get(c), (k, c)


def test_quoted_header_names(spark):
    lines = [("q.csv", 1, '"patientunitstayid","labname",offset'), ("q.csv", 2, '7,"pH",1.5')]
    rows, rejects = export_csv.ingest(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    assert rows.select(presets.KEY, "labname", "offset").collect() == [(7, "pH", 1.5)] and rejects.count() == 0
