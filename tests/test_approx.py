"""Approximate distinct counts and quantiles stay within their stated error against exact values."""

from __future__ import annotations

import bisect

import duckdb
from pyspark.sql import functions as F
import pytest

from wardflow import presets
from wardflow.plans import evaluation, quality

CHART = (
    "CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END"
)


def _within(xs, value, target, tol):
    lo = bisect.bisect_left(xs, value) + 1
    hi = bisect.bisect_right(xs, value)
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stays_per_measure(spark, data_root, sf):
    d = data_root / sf
    got = {(r["source"], r["name"]): (r["n_rows"], r["approx_stays"]) for r in quality.approx_stays_per_measure(spark, str(d)).collect()}
    exact = duckdb.sql(f"""
        WITH n AS (
          SELECT 'lab' s, labname n, patientunitstayid k FROM '{d}/observations.parquet' WHERE labname IS NOT NULL
          UNION ALL SELECT 'vital', nursingchartcelltypevalname, patientunitstayid FROM '{d}/observations.parquet'
          WHERE nursingchartcelltypevalname IS NOT NULL)
        SELECT s, n, count(*), count(DISTINCT k) FROM n WHERE k IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for s, n, rows, stays in exact:
        assert got[(s, n)][0] == rows
        if stays < 100:
            assert got[(s, n)][1] == stays
        else:
            assert abs(got[(s, n)][1] - stays) <= 0.05 * stays


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_score_deciles(spark, data_root, sf):
    d = data_root / sf
    scores = dict(duckdb.sql(f"""
        SELECT run_id, list(score ORDER BY score) FROM (
          SELECT DISTINCT run_id, patientunitstayid, score FROM '{d}/model_scores.parquet' WHERE score IS NOT NULL)
        GROUP BY run_id""").fetchall())
    rows = evaluation.approx_score_quantiles(spark, str(d)).collect()
    assert len(rows) == 9 * len(scores)
    for r in rows:
        xs = scores[r["run_id"]]
        assert r["n_scores"] == len(xs)
        assert _within(xs, r["value"], r["q"] * len(xs), max(0.001 * len(xs), 1))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_vital_quartiles(spark, data_root, sf):
    d = data_root / sf
    names = ", ".join(f"'{v}'" for v in presets.VITALS)
    values = dict(duckdb.sql(f"""
        SELECT vital, list(v ORDER BY v) FROM (
          SELECT DISTINCT obs_id, nursingchartcelltypevalname AS vital, {CHART} AS v
          FROM '{d}/observations.parquet' WHERE nursingchartcelltypevalname IN ({names}))
        WHERE v IS NOT NULL GROUP BY vital""").fetchall())
    rows = quality.approx_vital_quantiles(spark, str(d)).collect()
    assert {r["vital"] for r in rows} == set(values)
    for r in rows:
        xs = values[r["vital"]]
        assert r["n_values"] == len(xs)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _within(xs, r[col], q * len(xs), 0.01 * len(xs))


def test_small_distinct_counts_are_exact(spark, tmp_path):
    # Made-up rows: one measure name per distinct-stay count from 1 to 150.
    rows = []
    obs_id = 0
    for n_stays in range(1, 151):
        for k in range(n_stays):
            obs_id += 1
            rows.append((obs_id, 10_000 * n_stays + k, f"m{n_stays}"))
    df = spark.createDataFrame(rows, "obs_id bigint, patientunitstayid bigint, labname string")
    df = df.withColumn("nursingchartcelltypevalname", F.lit(None).cast("string"))
    df.write.parquet(str(tmp_path / "observations.parquet"))
    got = {r["name"]: r["approx_stays"] for r in quality.approx_stays_per_measure(spark, str(tmp_path)).collect()}
    assert all(got[f"m{n}"] == n for n in range(1, 151))
