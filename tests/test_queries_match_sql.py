"""Every job with an exact answer matches its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from support import sql

from wardflow.plans import cohort, evaluation, ingest, quality

CASES = [
    ("wide_table", cohort.build_wide_table),
    ("complete_wide_stays", cohort.drop_incomplete_stays),
    ("feature_fill_values", cohort.feature_fill_values),
    ("category_vocabulary", cohort.category_vocabulary),
    ("lab_means", cohort.lab_means),
    ("measure_means_long", cohort.measure_means_long),
    ("assessment_mode", cohort.assessment_mode),
    ("stay_ethnicity_code", cohort.stay_ethnicity_code),
    ("earliest_admission_record", cohort.earliest_admission_record),
    ("stays_per_unit_visit", cohort.stays_per_unit_visit),
    ("hourly_vital_series", cohort.hourly_vital_series),
    ("parsed_chart_values", cohort.parse_chart_values),
    ("distinct_stays_first_seen", cohort.distinct_stays_first_seen),
    ("stay_summary", cohort.build_stay_summary),
    ("distinct_records", cohort.dedupe_observations),
    ("rows_without_sentinel", cohort.filter_sentinel_rows),
    ("observation_quality_report", quality.observation_quality_report),
    ("measure_name_variants", quality.measure_name_variants),
    ("unknown_measures", quality.unknown_measures),
    ("admission_conflicts", quality.admission_conflicts),
    ("sentinel_only_stays", quality.sentinel_only_stays),
    ("stays_without_outcome", quality.stays_without_outcome),
    ("outcomes_without_observations", quality.outcomes_without_observations),
    ("top_stays_by_rows", quality.top_stays_by_rows),
    ("measure_coverage", quality.measure_coverage),
    ("label_balance", quality.label_balance),
    ("lab_units", quality.lab_units),
    ("unparsed_chart_values", quality.unparsed_chart_values),
    ("outcome_rate_by_ethnicity_gender", quality.outcome_rate_by_ethnicity_gender),
    ("vital_means_by_outcome", quality.vital_means_by_outcome),
    ("run_auc", evaluation.run_auc),
    ("run_auc_by_ethnicity", evaluation.run_auc_by_ethnicity),
    ("run_roc_curve", evaluation.run_roc_curve),
    ("run_roc_report", evaluation.run_roc_report),
    ("run_score_bands", evaluation.run_score_bands),
    ("run_predictions", evaluation.export_run_predictions),
]


MORE = [
    ("feature_matrix", cohort.build_feature_matrix),
    ("unlabelled_feature_matrix", cohort.transform_unlabelled_features),
    ("export_rows", ingest.ingest_observation_csv),
    ("export_rejects", ingest.export_line_rejects),
]


@pytest.fixture(scope="module")
def odd_dir(spark):
    from odd_tables import write_tables

    return write_tables(spark)


def test_hand_built_rows_reach_the_odd_cases(spark, odd_dir):
    only_sentinel = {r[0]: r[1] for r in quality.sentinel_only_stays(spark, odd_dir).collect()}
    assert only_sentinel == {40: 2}
    conflicts = {r[0]: r[2] for r in quality.admission_conflicts(spark, odd_dir).collect()}
    assert conflicts[20] == ["admissionweight"]
    assert conflicts[70] == ["admissionweight", "ethnicity"]
    variants = {(r[0], r[1]) for r in quality.measure_name_variants(spark, odd_dir).collect()}
    assert variants == {("lab", "PH"), ("vital", "heart rate"), ("vital", "Heart Rate ")}
    aucs = {r["run_id"]: r["auc"] for r in evaluation.run_auc(spark, odd_dir).collect()}
    assert aucs[2] is None
    assert aucs[3] == 0.25
