"""Reports over a few made-up stays, against values worked out by hand."""

from __future__ import annotations

import tempfile

import pytest
from odd_tables import OBS_SCHEMA, _row
from support import normalized

from wardflow import presets
from wardflow.plans import evaluation, quality

RATE, SCORE = {"nursingchartcelltypevalname": "Heart Rate"}, {"nursingchartcelltypevalname": "GCS Total"}
OBSERVATIONS = [
    (1, {"age": "50", "ethnicity": "Asian", "gender": "Male"}),
    (2, {"age": "60", "ethnicity": " african american"}),
    (3, {"ethnicity": "Asian", "gender": "Female"}),
    (1, RATE | {"nursingchartvalue": "80"}),
    (1, RATE | {"nursingchartvalue": " 90"}),  # delivered twice
    (2, RATE | {"nursingchartvalue": "NaN"}),
    (2, RATE | {"nursingchartvalue": "60"}),
    (3, SCORE | {"nursingchartvalue": presets.SENTINEL}),
    (4, SCORE | {"nursingchartvalue": presets.SENTINEL}),  # the only record of stay 4
    (None, RATE | {"nursingchartvalue": "NaN"}),
    (1, {"nursingchartcelltypevalname": "Pain Score", "nursingchartvalue": "bad"}),
    (1, {"labname": "glucose", "labresult": 100.0, "labmeasurenamesystem": "mg/dL"}),
    (2, {"labname": "glucose", "labmeasurenamesystem": "mg/dL"}),
    (2, {"labname": "PH", "labresult": 7.0}),
    (3, {"labname": "pH", "labresult": 7.4}),
]
OUTCOMES = [(1, 0), (2, 1), (3, 1), (4, 0), (9, 1)]
SCORES = [(1, 1, 1e-7), (1, 2, 0.5), (1, 3, 0.499), (1, 3, 0.499), (1, 9, 0.9), (1, 4, None), (1, 77, 0.3)]

EXPECTED = {
    quality.observation_quality_report: [
        ("repeated_record", 1, 1), ("null_key", 1, 1), ("sentinel", 2, 2), ("unparsed_value", 3, 3),
        ("unlisted_vital", 1, 1), ("unlisted_lab", 1, 1), ("null_labresult", 1, 1),
    ],
    # Stay 4 has no row in the wide table.
    quality.measure_coverage: [("glucose", 1, 1 / 3), ("pH", 1, 1 / 3), ("Heart Rate", 2, 2 / 3)]
    + [(v, 0, 0.0) for v in presets.VITALS if v != "Heart Rate"],
    quality.label_balance: [(0, True, 2, 0.4), (1, True, 2, 0.4), (1, False, 1, 0.2)],
    quality.lab_units: [("glucose", "mg/dL", 2, 1, 100.0, 100.0), ("PH", None, 1, 1, 7.0, 7.0), ("pH", None, 1, 1, 7.4, 7.4)],
    quality.outcome_rate_by_ethnicity_gender: [
        ("ethnicity_gender", 2, "Male", 1, 0, 0.0), ("ethnicity_gender", 3, None, 1, 1, 1.0),
        ("ethnicity_gender", 2, "Female", 1, 1, 1.0), ("ethnicity_gender", 5, None, 1, 0, 0.0),
        ("ethnicity", 2, None, 2, 1, 0.5), ("ethnicity", 3, None, 1, 1, 1.0), ("ethnicity", 5, None, 1, 0, 0.0),
        ("gender", None, "Male", 1, 0, 0.0), ("gender", None, None, 2, 1, 0.5), ("gender", None, "Female", 1, 1, 1.0),
        ("all", None, None, 4, 2, 0.5),
    ],
    # The record delivered twice counts twice in the mean of stay 1: (80 + 90 + 90) / 3.
    quality.vital_means_by_outcome: [(0, "heart_rate_avg", 1, 260 / 3), (1, "heart_rate_avg", 1, 60.0)]
    + [(status, c, 0, None) for status in (0, 1) for c in presets.VITAL_COLUMNS if c != "heart_rate_avg"],
    quality.unparsed_chart_values: [
        ("Heart Rate", "NaN", 2, 1), ("GCS Total", presets.SENTINEL, 2, 2), ("Pain Score", "bad", 1, 1),
    ],
    evaluation.run_score_bands: [(1, "below_1e-6", 0, 1), (1, "below_0.5", 1, 1), (1, "at_least_0.5", 1, 2)],
}


@pytest.fixture(scope="module")
def folder(spark) -> str:
    out = tempfile.mkdtemp(prefix="wardflow-by-hand-")
    rows = [_row(n, key, n, **values) for n, (key, values) in enumerate(OBSERVATIONS)]
    spark.createDataFrame([*rows, rows[4]], OBS_SCHEMA).write.parquet(f"{out}/observations.parquet")
    spark.createDataFrame(OUTCOMES, "patientunitstayid bigint, hospitaldischargestatus int").write.parquet(f"{out}/outcomes.parquet")
    spark.createDataFrame(SCORES, "run_id bigint, patientunitstayid bigint, score double").write.parquet(f"{out}/model_scores.parquet")
    return out


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_report(spark, folder, report):
    assert normalized(report(spark, folder).collect()) == normalized(EXPECTED[report])
