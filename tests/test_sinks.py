"""Versioned table outputs and CSV round trips."""

from __future__ import annotations

import tempfile

from wardflow.sources.sinks import publish, publish_csv, read_latest


def test_new_version_replaces_what_readers_see(spark):
    folder = tempfile.mkdtemp(prefix="wardflow-sink-test-")
    publish(spark.createDataFrame([(1,)], "a int"), folder)
    publish(spark.createDataFrame([(2,), (3,)], "a int"), folder)
    assert sorted(r["a"] for r in read_latest(spark, folder).collect()) == [2, 3]


def test_csv_keeps_tiny_scores_and_integer_keys(spark):
    folder = tempfile.mkdtemp(prefix="wardflow-csv-test-")
    df = spark.createDataFrame(
        [(151179, 7.627424148635727e-25), (151900, 0.9916960503403517), (152954, None)],
        "patientunitstayid bigint, hospitaldischargestatus double",
    )
    path = publish_csv(df, folder)
    text = "".join(r["value"] + "\n" for r in spark.read.text(path).collect())
    assert text.splitlines()[0] == "patientunitstayid,hospitaldischargestatus"
    back = read_latest(spark, folder, "csv", schema="patientunitstayid bigint, hospitaldischargestatus double")
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])
