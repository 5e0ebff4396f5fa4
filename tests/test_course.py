"""Jobs that follow stays in time, compare loads and match stays, against SQL that compares all rows with each other."""

from __future__ import annotations

import random
import tempfile

import pytest
from odd_tables import OBS_SCHEMA, _row
from support import assert_same, normalized, sql

from wardflow import presets
from wardflow.operators import reshape
from wardflow.operators.changes import table_changes
from wardflow.plans import course, quality

CASES = [
    ("labs_with_latest_vitals", course.labs_with_latest_vitals),
    ("low_pressure_periods", course.low_pressure_periods),
    ("monitoring_episodes", course.monitoring_episodes),
    ("wide_table_changes", course.wide_table_changes),
    ("matched_controls", course.matched_controls),
    ("measure_overlaps", quality.measure_overlap_estimates),
    ("measure_outliers", quality.measure_outliers),
]


@pytest.fixture(scope="module")
def busy_stays(spark) -> str:
    """Made-up stays with many ties: equal times, ages and weights, gaps of exactly the limit, several days."""
    pick = random.Random(7)
    rows, n = [], 0

    def add(key, day, **values):
        nonlocal n
        n += 1
        rows.append(_row(n, key, day, **values))

    for _ in range(900):
        # Multiples of 60 minutes make ages of values and gaps fall exactly on the limits.
        at = float(pick.randrange(-20, 160) * 60)
        vital = pick.choice([*presets.VITALS, "Non-Invasive BP Mean", "Non-Invasive BP Mean", "Pain Score"])
        add(pick.choice([1, 1, 1, 2, 3, None]), pick.randrange(180), nursingchartcelltypevalname=vital,
            nursingchartvalue=pick.choice(["50", "64.9", "65", "80", " 70", "x", None]), offset=at)
    for at in [0.0, 60.0, 61.0, 600.0, -1e9, float("nan"), float("inf"), None]:
        add(1, 3, labname="pH", labresult=7.2, offset=at)
        add(None, 3, labname="glucose", labresult=float("nan"), offset=at)
    # A record that is a lab result and a vital sign at once.
    add(1, 4, labname="pH", labresult=7.1, nursingchartcelltypevalname="Heart Rate", nursingchartvalue="77", offset=30.0)
    for key in range(100, 220):
        age = pick.choice(["> 89", "88", "89.5", "90", "40", "41", " 42", "45", "old", None])
        add(key, 5, age=age, admissionweight=pick.choice([70.0, 70.1, 70.1, 82.35, 95.0, None, float("nan")]))
    rows += rows[::9]
    folder = tempfile.mkdtemp(prefix="wardflow-busy-stays-")
    spark.createDataFrame(rows, OBS_SCHEMA).write.parquet(f"{folder}/observations.parquet")
    outcomes = [(k, int(k % 4 == 0)) for k in range(100, 220)]
    spark.createDataFrame(outcomes, "patientunitstayid bigint, hospitaldischargestatus int").write.parquet(f"{folder}/outcomes.parquet")
    return folder


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd", "busy"])
def test_job_matches_sql(spark, data_root, busy_stays, tables, name, job):
    folder = busy_stays if tables == "busy" else str(data_root / tables)
    assert_same(job(spark, folder), sql(name), folder)


def test_changes_lead_from_the_old_table_to_the_new(spark, sf0001):
    obs = spark.read.parquet(f"{sf0001}/observations.parquet")
    old, new = (reshape.wide_table(obs.where(f"obs_id % 3 <> {k} and coalesce(patientunitstayid % 5, 9) <> {k}")) for k in (0, 1))
    changes = {r[0]: r for r in table_changes(old, new, presets.KEY).collect()}
    patched = {r[0]: tuple(r) for r in old.collect()}
    for key, row in changes.items():
        if row["change"] == "removed":
            del patched[key]
        else:
            assert (key in patched) == (row["change"] == "changed")
            patched[key] = (key, *row[3:])
    assert {r["change"] for r in changes.values()} == {"added", "changed", "removed"}
    assert normalized(patched.values()) == normalized(new.collect())


def test_no_nested_loops(spark, sf0001):
    """The plans compare records by key and time slice, never every record with every other."""
    for _, job in CASES[:5]:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
