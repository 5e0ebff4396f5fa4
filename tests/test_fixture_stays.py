"""Wide table, features and summary on a small hand-checked set of observation rows."""

from __future__ import annotations

import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators import reshape

# Made up for the test: a few stays in the sparse export layout, covering two
# admission rows for one stay, a stay with only a sentinel row, case variants,
# non-numeric chart texts and an unlisted measure.
ROWS = """admissionheight,admissionweight,age,cellattributevalue,celllabel,ethnicity,gender,labmeasurenamesystem,labname,labresult,nursingchartcelltypevalname,nursingchartvalue,offset,patientunitstayid,unitvisitnumber
170,80,> 89,,,Caucasian,Female,,,,,,,30,1
160,,50,,,,,,,,,,,10,2
,60,40,,,Asian,Male,,,,,,,20,
,61,40,,,,Male,,,,,,,20,
,,,,,,,mg/dL,glucose,100,,,5,30,
,,,,,,,mg/dL,glucose,140,,,9,30,
,,,,,,,,pH,7.25,,,7,10,
,,,,,,,,PH,1,,,8,10,
,,,,,,,,,,Heart Rate,60,1,30,
,,,,,,,,,,Heart Rate,80,2,30,
,,,,,,,,,,Heart Rate,100,1,10,
,,,,,,,,,,Heart Rate,irregular,2,10,
,,,,,,,,,,Heart Rate,NaN,3,10,
,,,,,,,,,,GCS Total,15,3,10,
,,,,,,,,,,GCS Total,Unable to score due to medication,3,40,
,,,,,,,,,,Temperature,37,4,50,
,,,hands,check,,,,,,,,1,30,
,,,normal,check,,,,,,,,2,30,
,,,feet,check,,,,,,,,1,10,
"""

SCHEMA = (
    "obs_id bigint, admissionheight double, admissionweight double, age string, cellattributevalue string, "
    "celllabel string, ethnicity string, gender string, labmeasurenamesystem string, labname string, "
    "labresult double, nursingchartcelltypevalname string, nursingchartvalue string, offset double, "
    "patientunitstayid bigint, unitvisitnumber double"
)


@pytest.fixture(scope="module")
def obs(spark):
    pdf = pd.read_csv(io.StringIO(ROWS), dtype=str, keep_default_na=False)
    records = []
    for i, r in enumerate(pdf.to_dict("records")):
        def num(c):
            return float(r[c]) if r[c] != "" else None

        def txt(c):
            return r[c] if r[c] != "" else None

        records.append((
            i + 1, num("admissionheight"), num("admissionweight"), txt("age"), txt("cellattributevalue"),
            txt("celllabel"), txt("ethnicity"), txt("gender"), txt("labmeasurenamesystem"), txt("labname"),
            num("labresult"), txt("nursingchartcelltypevalname"), txt("nursingchartvalue"), num("offset"),
            int(r["patientunitstayid"]), num("unitvisitnumber"),
        ))
    return spark.createDataFrame(records, SCHEMA)


def test_sentinel_filter_keeps_nulls(obs):
    assert reshape.drop_sentinel_rows(obs).count() == 18


def test_wide_table(obs):
    wide = {r[presets.KEY]: r.asDict() for r in reshape.wide_table(obs).collect()}
    assert set(wide) == {10, 20, 30, 50}
    assert wide[20]["admissionweight"] == "60.0, 61.0"
    assert wide[20]["gender"] == "Male, Male"
    assert wide[20]["age"] == "40, 40"
    assert wide[30]["age"] == "> 89"
    assert wide[10]["ethnicity"] == ""
    assert wide[50]["unitvisitnumber"] == ""
    assert wide[30]["heart_rate_avg"] == 70.0
    assert wide[10]["heart_rate_avg"] == 100.0
    assert wide[10]["gcs_total_avg"] == 15.0
    assert wide[30]["gcs_total_avg"] is None
    assert wide[50]["o2_saturation_avg"] is None


def test_summary(obs, spark):
    labels = spark.createDataFrame([(30, 1), (10, 0)], "patientunitstayid bigint, hospitaldischargestatus int")
    rows = {r[presets.KEY]: r.asDict() for r in reshape.stay_summary(obs, labels).collect()}
    assert set(rows) == {10, 20, 30, 40, 50}
    assert rows[30]["cellattributevalue"] == 0
    assert rows[10]["cellattributevalue"] == 3
    assert rows[20]["cellattributevalue"] is None
    assert rows[30]["glucose_avg"] == 120.0
    assert rows[10]["pH_avg"] == 7.25
    assert rows[30]["ethnicity"] == 0
    assert rows[20]["ethnicity"] == 2
    assert rows[10]["ethnicity"] == 5
    assert rows[20]["admissionweight"] == 60.0
    assert rows[40]["hospitaldischargestatus"] is None
    assert rows[30]["hospitaldischargestatus"] == 1


def test_wide_table_ignores_partitioning(obs):
    a = sorted(map(tuple, reshape.wide_table(obs).collect()))
    b = sorted(map(tuple, reshape.wide_table(obs.repartition(7).sortWithinPartitions(F.rand(3))).collect()))
    assert a == b
