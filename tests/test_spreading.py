"""Jobs that deal records out by key use more tasks for more records."""

from __future__ import annotations

import re
import tempfile

from odd_tables import OBS_SCHEMA, _row

from wardflow.operators import spreading
from wardflow.plans import cohort, quality


def _partitions(rows) -> int:
    return rows.rdd.getNumPartitions()


def _stored(spark, obs) -> str:
    folder = tempfile.mkdtemp(prefix="wardflow-spreading-test-")
    obs.write.parquet(f"{folder}/observations.parquet")
    return folder


def test_distinct_records_get_partitions_by_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)
    obs = spark.createDataFrame([_row(n // 2, n // 2 % 7, 1) for n in range(600)], OBS_SCHEMA)
    folder = _stored(spark, obs)
    kept = cohort.dedupe_observations(spark, folder, f"{folder}/kept")
    assert kept.count() == 300 and len(kept.inputFiles()) > 40


def test_quality_report_gets_partitions_by_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)
    obs = spark.createDataFrame([_row(n // 2, None, 1) for n in range(600)], OBS_SCHEMA)
    report = quality.observation_quality_report(spark, _stored(spark, obs))
    assert re.search(r"hashpartitioning\(obs_id#\d+L?, 60\)", report._jdf.queryExecution().toString())
    found = {r["rule"]: (r["n_rows"], r["n_records"]) for r in report.collect()}
    assert found["repeated_record"] == (300, 300) and found["null_key"] == (600, 300)
