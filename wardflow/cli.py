"""Run one job from the command line, e.g. with spark-submit:

    spark-submit wardflow/cli.py build_wide_table /data/icu --out /warehouse/icu

The job reads the tables under the data folder. Jobs that persist their own
outputs write them under `<out>/<job>`; for every other job the result is
written there as a new Parquet version. Without --out, jobs that persist
outputs use the session's output folder and the row count is printed.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession

from wardflow.plans import cohort, course, evaluation, ingest, quality, training
from wardflow.session import SESSION_CONF, ensure_checkpoint_dir
from wardflow.sources.sinks import publish

# Jobs that write their own outputs and take an output folder.
WRITING_JOBS = {
    "build_wide_table": cohort.build_wide_table,
    "build_feature_matrix": cohort.build_feature_matrix,
    "build_stay_summary": cohort.build_stay_summary,
    "dedupe_observations": cohort.dedupe_observations,
    "ingest_observation_csv": ingest.ingest_observation_csv,
    "export_run_predictions": evaluation.export_run_predictions,
    "train_evaluate_model": training.train_evaluate_model,
    "score_unlabelled_stays": training.score_unlabelled_stays,
    "fit_outcome_model": training.fit_outcome_model,
    "holdout_roc_report": training.holdout_roc_report,
    "compare_measure_sets": training.compare_measure_sets,
    "tune_outcome_model": training.tune_outcome_model,
    "daily_risk_scores": training.daily_risk_scores,
    "measure_overlap_estimates": quality.measure_overlap_estimates,
    "ingest_json_exports": ingest.ingest_json_exports,
}


# Jobs whose result is returned as a table.
REPORTING_JOBS = {
    "feature_fill_values": cohort.feature_fill_values,
    "category_vocabulary": cohort.category_vocabulary,
    "transform_unlabelled_features": cohort.transform_unlabelled_features,
    "filter_sentinel_rows": cohort.filter_sentinel_rows,
    "drop_incomplete_stays": cohort.drop_incomplete_stays,
    "lab_means": cohort.lab_means,
    "measure_means_long": cohort.measure_means_long,
    "assessment_mode": cohort.assessment_mode,
    "stay_ethnicity_code": cohort.stay_ethnicity_code,
    "earliest_admission_record": cohort.earliest_admission_record,
    "distinct_stays_first_seen": cohort.distinct_stays_first_seen,
    "parse_chart_values": cohort.parse_chart_values,
    "stays_per_unit_visit": cohort.stays_per_unit_visit,
    "holdout_split": training.holdout_split,
    "export_line_rejects": ingest.export_line_rejects,
    "run_auc": evaluation.run_auc,
    "run_auc_by_ethnicity": evaluation.run_auc_by_ethnicity,
    "run_roc_curve": evaluation.run_roc_curve,
    "run_roc_report": evaluation.run_roc_report,
    "run_score_bands": evaluation.run_score_bands,
    "approx_score_quantiles": evaluation.approx_score_quantiles,
    "observation_quality_report": quality.observation_quality_report,
    "measure_name_variants": quality.measure_name_variants,
    "unknown_measures": quality.unknown_measures,
    "unparsed_chart_values": quality.unparsed_chart_values,
    "lab_units": quality.lab_units,
    "admission_conflicts": quality.admission_conflicts,
    "sentinel_only_stays": quality.sentinel_only_stays,
    "stays_without_outcome": quality.stays_without_outcome,
    "outcomes_without_observations": quality.outcomes_without_observations,
    "top_stays_by_rows": quality.top_stays_by_rows,
    "measure_coverage": quality.measure_coverage,
    "label_balance": quality.label_balance,
    "outcome_rate_by_ethnicity_gender": quality.outcome_rate_by_ethnicity_gender,
    "vital_means_by_outcome": quality.vital_means_by_outcome,
    "approx_vital_quantiles": quality.approx_vital_quantiles,
    "approx_stays_per_measure": quality.approx_stays_per_measure,
    "labs_with_latest_vitals": course.labs_with_latest_vitals,
    "low_pressure_periods": course.low_pressure_periods,
    "monitoring_episodes": course.monitoring_episodes,
    "wide_table_changes": course.wide_table_changes,
    "measure_outliers": quality.measure_outliers,
    "matched_controls": course.matched_controls,
}


def main(argv: list[str] | None = None) -> int:
    jobs = {**REPORTING_JOBS, **WRITING_JOBS}
    parser = argparse.ArgumentParser(description="Run one wardflow job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet, or the JSON lines to ingest")
    parser.add_argument("--out", help="folder for the job's outputs")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"wardflow-{args.job}")
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    job = jobs[args.job]
    target = f"{args.out.rstrip('/')}/{args.job}" if args.out else None
    if args.job in WRITING_JOBS:
        result = job(spark, args.data_dir, target)
        print(target or result.count())
    elif target:
        print(publish(job(spark, args.data_dir), target))
    else:
        print(job(spark, args.data_dir).count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
