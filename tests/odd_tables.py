"""A small hand-built set of input tables with the odd cases the jobs must handle.

Everything here is made up for the tests: stays, values, scores and export lines.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from wardflow import presets

OBS_SCHEMA = (
    "obs_id bigint, patientunitstayid bigint, admissionheight double, admissionweight double, age string, "
    "cellattributevalue string, celllabel string, ethnicity string, gender string, labmeasurenamesystem string, "
    "labname string, labresult double, nursingchartcelltypevalname string, nursingchartvalue string, "
    "offset double, unitvisitnumber double, loaded_at timestamp"
)
COLS = [c.split(" ")[0] for c in OBS_SCHEMA.split(", ")]


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)


def _row(obs_id, key, day, **vals):
    out = {c: None for c in COLS}
    out.update(obs_id=obs_id, patientunitstayid=key, loaded_at=_t(day, obs_id % 24), **vals)
    return tuple(out[c] for c in COLS)


def observation_rows(base: int = 0) -> list[tuple]:
    r = []
    n = base
    def add(key, day, **vals):
        nonlocal n
        n += 1
        r.append(_row(n, key, day, **vals))
        return r[-1]
    add(30, 0, admissionheight=170.0, admissionweight=80.0, age="> 89", ethnicity="Caucasian", gender="Female", unitvisitnumber=1.0)
    add(10, 0, admissionheight=160.0, age="50", unitvisitnumber=2.0, ethnicity="")
    add(20, 1, admissionweight=60.0, age="40", ethnicity="Asian", gender="Male")
    add(20, 1, admissionweight=61.0, age="40", gender="Male")
    add(30, 2, labname="glucose", labresult=100.0, labmeasurenamesystem="mg/dL", offset=5.0)
    add(30, 2, labname="glucose", labresult=140.0, labmeasurenamesystem="mg/dL", offset=9.0)
    add(10, 2, labname="pH", labresult=7.25, offset=7.0)
    add(10, 3, labname="PH", labresult=1.0, offset=8.0)
    add(10, 3, labname="glucose", labresult=None, labmeasurenamesystem="mg/dL")
    add(60, 3, labname="potassium", labresult=9999.0, labmeasurenamesystem="mmol/L")
    add(30, 4, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="60", offset=1.0)
    r.append(r[-1])  # a redelivered copy of the same record
    add(30, 4, nursingchartcelltypevalname="Heart Rate", nursingchartvalue=" 80", offset=2.0)
    add(10, 5, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="1e2", offset=1.0)
    add(10, 5, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="irregular", offset=2.0)
    add(10, 5, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="NaN")
    add(10, 6, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="1e999")
    add(10, 6, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="inf")
    add(10, 6, nursingchartcelltypevalname="heart rate", nursingchartvalue="90")
    add(10, 6, nursingchartcelltypevalname="Heart Rate ", nursingchartvalue="91")
    add(10, 7, nursingchartcelltypevalname="GCS Total", nursingchartvalue="15")
    add(40, 7, nursingchartcelltypevalname="GCS Total", nursingchartvalue=presets.SENTINEL)
    r.append(r[-1])  # the sentinel-only stay's record, delivered twice
    add(50, 8, nursingchartcelltypevalname="Temperature (C)", nursingchartvalue="37")
    add(50, 8, nursingchartcelltypevalname="Pain Score", nursingchartvalue="calm, resting; \"ok\"")
    add(50, 9, nursingchartcelltypevalname="O2 Saturation", nursingchartvalue="")
    add(50, 9, nursingchartcelltypevalname="O2 Saturation", nursingchartvalue=None)
    add(None, 9, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="70")
    add(None, 9, admissionweight=99.0)
    add(30, 10, cellattributevalue="hands", celllabel="Capillary Refill")
    add(30, 10, cellattributevalue="normal", celllabel="Capillary Refill")
    add(10, 11, cellattributevalue=" feet", celllabel="Capillary Refill")
    add(10, 11, cellattributevalue="< 2s", celllabel="Capillary Refill")
    add(10, 11, cellattributevalue="<2s", celllabel="Capillary Refill")
    add(70, 12, cellattributevalue="bluish", celllabel="Capillary Refill")
    add(70, 12, admissionheight=1.7, admissionweight=70.0, ethnicity="african american", gender="Unknown", unitvisitnumber=1.0)
    add(70, 12, admissionheight=1.7, admissionweight=72.0, ethnicity="African American", gender="Unknown", unitvisitnumber=1.0)
    add(80, 13, nursingchartcelltypevalname="Non-Invasive BP Mean", nursingchartvalue="-5.5e1")
    add(80, 13, admissionweight=55.5, age="", ethnicity=None, gender="", unitvisitnumber=3.0)
    return r


def write_tables(spark) -> str:
    """Write the made-up tables as Parquet into a fresh folder; return the folder."""
    folder = tempfile.mkdtemp(prefix="wardflow-odd-tables-")
    spark.createDataFrame(observation_rows(), OBS_SCHEMA).write.parquet(f"{folder}/observations.parquet")
    unlabelled = [
        _row(900 + i, 5000 + i % 3, i, admissionweight=50.0 + i, ethnicity=["Martian", "Asian", ""][i % 3], gender="Male")
        for i in range(6)
    ] + [_row(990, 5001, 3, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="77")]
    spark.createDataFrame(unlabelled, OBS_SCHEMA).write.parquet(f"{folder}/unlabelled_observations.parquet")
    outcomes = [(10, 0), (20, 1), (30, 1), (40, 0), (70, 0), (80, 1), (99, 1)]
    spark.createDataFrame(outcomes, "patientunitstayid bigint, hospitaldischargestatus int").write.parquet(
        f"{folder}/outcomes.parquet"
    )
    scores = [
        (1, 10, 0.2), (1, 20, 0.9), (1, 30, 0.2), (1, 30, 0.2), (1, 70, 0.2), (1, 80, None), (1, 99, 7.6e-25),
        (2, 10, 0.5), (2, 70, 0.4),
        (3, 20, 1e-7), (3, 30, 1e-7), (3, 10, 1e-7), (3, 40, 0.6), (3, 555, 0.9),
    ]
    spark.createDataFrame(scores, "run_id bigint, patientunitstayid bigint, score double").write.parquet(
        f"{folder}/model_scores.parquet"
    )
    header = ",".join(presets.EXPORT_COLUMNS)
    def line(**v):
        return ",".join(v.get(c, "") for c in presets.EXPORT_COLUMNS)
    lines = [
        ("x.csv", 1, "﻿" + header + "\r"),
        ("x.csv", 2, line(patientunitstayid="7001.0", admissionheight="170.5") + "\r"),
        ("x.csv", 3, line(patientunitstayid="7001", nursingchartcelltypevalname="Pain Score", nursingchartvalue='"a, ""b"""')),
        ("x.csv", 4, ""),
        ("x.csv", 5, line(patientunitstayid="n/a")),
        ("x.csv", 6, line(patientunitstayid="7002", labresult="high")),
        ("x.csv", 7, line(patientunitstayid="7002") + ",extra"),
        ("x.csv", 8, line(patientunitstayid="7003", celllabel='"open')),
        ("y.csv", 1, header),
        ("y.csv", 2, line(patientunitstayid="7004", labname="pH", labresult="NA", gender="NULL")),
    ]
    spark.createDataFrame(
        [(i + 1, f, n, t) for i, (f, n, t) in enumerate(lines)], "line_id bigint, file_name string, line_no bigint, line string"
    ).write.parquet(f"{folder}/export_lines.parquet")
    return folder
