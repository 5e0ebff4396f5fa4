"""Reading observation CSV files with Spark's CSV scan, and conforming their columns."""

from __future__ import annotations

import tempfile
from pathlib import Path

from wardflow import presets
from wardflow.sources.csv_files import files_by_form, read_observation_csv

# Made up for the test: an export file with its columns in another order, a
# missing column, quoted commas and quotes, null tokens and a '.0' key.
TEXT = (
    "patientunitstayid,nursingchartcelltypevalname,nursingchartvalue,admissionweight,age\n"
    '1001.0,Pain Score,"calm, ""resting""",NA,> 89\n'
    "1002,Heart Rate,88,80.5,\n"
    "n/a,Heart Rate,NaN,#N/A,40\n"
)


def test_read_observation_csv(spark):
    folder = Path(tempfile.mkdtemp(prefix="wardflow-csv-read-"))
    (folder / "export.csv").write_text(TEXT)
    rows = read_observation_csv(spark, str(folder)).collect()
    assert [c for c in rows[0].asDict()] == list(presets.EXPORT_COLUMNS)
    by_key = {r[presets.KEY]: r.asDict() for r in rows}
    assert by_key[1001]["nursingchartvalue"] == 'calm, "resting"'
    assert by_key[1001]["admissionweight"] is None
    assert by_key[1001]["age"] == "> 89"
    assert by_key[1001]["labname"] is None
    assert by_key[1002]["admissionweight"] == 80.5
    assert by_key[None]["nursingchartvalue"] is None


def test_files_may_order_their_columns_differently(spark):
    folder = Path(tempfile.mkdtemp(prefix="wardflow-csv-read-"))
    (folder / "a.csv").write_text("patientunitstayid,labname,labresult\n1,pH,7.3\n")
    (folder / "b.csv").write_text('labresult,patientunitstayid,labname\n7.4,-2,"p\nH "\n')
    rows = read_observation_csv(spark, str(folder)).select(presets.KEY, "labname", "labresult").collect()
    assert sorted(map(tuple, rows)) == [(-2, "p\nH ", 7.4), (1, "pH", 7.3)]


def test_only_files_with_line_breaks_in_fields_are_read_whole(spark, tmp_path):
    header = "patientunitstayid,celllabel,offset\n"
    # Made-up notes.
    (tmp_path / "plain.csv").write_text(header + "".join(f'{k},"note ""{k}"", calm",{k}.5\n' for k in range(3000)))
    (tmp_path / "breaks.csv").write_text(header + '9001,"two\nlines",1\n9002,"a ""quote""\nand more",2\n')
    assert {breaks: len(files) for (_, breaks), files in files_by_form(spark, str(tmp_path)).items()} == {False: 1, True: 1}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_observation_csv(spark, str(tmp_path))
        assert rows.where("offset > 2").rdd.getNumPartitions() > 3
        notes = {r[presets.KEY]: r["celllabel"] for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert notes == {k: f'note "{k}", calm' for k in range(3000)} | {9001: "two\nlines", 9002: 'a "quote"\nand more'}
