"""Jobs that evaluate stored model runs against discharge status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators import reshape, roc
from wardflow.plans.outputs import saved_csv
from wardflow.sources import tables

K = presets.KEY
LABEL = presets.LABEL

# Accuracy of approximate quantiles: the rank error is at most n / accuracy.
SCORE_QUANTILE_ACCURACY = 100000


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (run, stay, score) rows of the stored runs; exact repeats collapse."""
    return tables.model_scores(spark, data_dir).select("run_id", K, "score").dropDuplicates()


def run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored stays with a label: distinct stored scores that are not null, joined to outcomes by key."""
    scores = distinct_scores(spark, data_dir).filter(F.col("score").isNotNull())
    labels = tables.outcomes(spark, data_dir).select(K, F.col(LABEL).cast("int").alias(LABEL))
    return scores.join(labels, K, "inner")


def run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each stored run, with its class counts."""
    return roc.auc_table(run_pairs(spark, data_dir), ["run_id"], "score", LABEL)


def run_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of each stored run, one row per distinct threshold, with thinning flags."""
    return roc.roc_curve(run_pairs(spark, data_dir), ["run_id"], "score", LABEL)


def run_roc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points of each run with the chance line and the area as the plot legend shows it."""
    return roc.roc_report(run_pairs(spark, data_dir), ["run_id"], "score", LABEL)


def run_auc_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each run within each coded ethnicity group (5 for stays without admission rows)."""
    groups = reshape.stay_ethnicity(tables.observations(spark, data_dir))
    pairs = run_pairs(spark, data_dir).join(groups, K, "left")
    pairs = pairs.withColumn("ethnicity_code", F.coalesce(F.col("ethnicity_code"), F.lit(presets.ETHNICITY_OTHER)))
    return roc.auc_table(pairs, ["run_id", "ethnicity_code"], "score", LABEL)


def run_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each run counted in fixed bands by label, to show how many are vanishingly small."""
    score = F.col("score")
    band = (
        F.when(score < F.lit(1e-6), F.lit("below_1e-6"))
        .when(score < F.lit(0.5), F.lit("below_0.5"))
        .otherwise(F.lit("at_least_0.5"))
    )
    pairs = run_pairs(spark, data_dir)
    return pairs.groupBy("run_id", band.alias("band"), LABEL).agg(F.count(F.lit(1)).alias("n_stays"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score deciles of each run, with the exact number of scores."""
    probs = [round(i / 10, 1) for i in range(1, 10)]
    scores = distinct_scores(spark, data_dir).filter(F.col("score").isNotNull())
    agg = scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.percentile_approx("score", probs, SCORE_QUANTILE_ACCURACY).alias("_values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_values").alias("value"))
    return agg.select("run_id", "n_scores", F.inline(pairs)).select("run_id", "q", "n_scores", "value")


def export_run_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's scores in the prediction file format, written as one CSV folder per run.

    The CSV header is `patientunitstayid,hospitaldischargestatus`; doubles are
    written in full precision (a score of 7.6e-25 reads back unchanged).
    """
    predictions = distinct_scores(spark, data_dir).select(
        "run_id", F.col(K).cast("bigint").alias(K), F.col("score").alias(LABEL)
    )
    return saved_csv(spark, predictions, "run_predictions", out_dir, partition_by=["run_id"])
