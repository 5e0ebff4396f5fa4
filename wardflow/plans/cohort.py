"""Jobs that reshape the observation tables into per-stay tables and features.

Each job takes a Spark session and the folder holding the input tables;
jobs that persist results also take an optional output folder (by default
one under the session's output root).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wardflow import presets
from wardflow.functions import chart_number
from wardflow.operators import features as feat
from wardflow.operators import reshape
from wardflow.operators.spreading import spread
from wardflow.plans.outputs import saved_csv, saved_table
from wardflow.sources import tables

K = presets.KEY


def wide_table_of(obs: DataFrame, order_col: str = presets.RECORD_ID) -> DataFrame:
    """The 17-column wide table of an observation table."""
    return reshape.wide_table(obs, order_col)


def build_wide_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wide per-stay table of the labelled cohort, written as a new version of its folder."""
    wide = wide_table_of(tables.observations(spark, data_dir))
    return saved_table(spark, wide, "wide_table", out_dir)


def feature_matrix_of(wide: DataFrame) -> tuple[DataFrame, feat.FeatureModel]:
    """Feature rows of a wide table with fills and categories fitted on that same table."""
    model = feat.fit_features(wide)
    return feat.apply_features(wide, model), model


def build_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fitted feature matrix of the labelled cohort; also written as CSV, key first, one column per indicator.

    The wide table feeds both the fit and the transform, so it is kept
    (memory, then disk) instead of being rebuilt from the observations.
    """
    wide = wide_table_of(tables.observations(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    matrix, model = feature_matrix_of(wide)
    result = saved_csv(
        spark,
        matrix,
        "feature_matrix",
        out_dir,
        csv_view=lambda df: feat.flatten_indicators(df, model).drop(*presets.CATEGORY_COLUMNS),
    )
    wide.unpersist()
    return result


def feature_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill value of each numeric feature, fitted on the labelled cohort (one row)."""
    wide = wide_table_of(tables.observations(spark, data_dir))
    return feat.fill_values(feat.typed_features(wide))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values that become indicator keys, with the number of stays carrying each."""
    wide = wide_table_of(tables.observations(spark, data_dir))
    return feat.category_counts(feat.typed_features(wide))


def transform_unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the unlabelled cohort under fills and categories fitted on the labelled one."""
    model = feat.fit_features(wide_table_of(tables.observations(spark, data_dir)))
    wide = wide_table_of(tables.unlabelled_observations(spark, data_dir))
    return feat.apply_features(wide, model)


def dedupe_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Observations with one row per source record, written as a new table version."""
    obs = tables.observations(spark, data_dir)
    return saved_table(spark, reshape.dedupe_records(spread(obs, obs, *obs.columns)), "observations_deduped", out_dir)


def filter_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations without rows whose chart value is the medication sentinel."""
    return reshape.drop_sentinel_rows(tables.observations(spark, data_dir))


def drop_incomplete_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-table stays with no missing value in any column."""
    return reshape.drop_incomplete(wide_table_of(tables.observations(spark, data_dir)))


def lab_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean glucose and pH per stay with either lab."""
    return reshape.lab_means(tables.observations(spark, data_dir))


def measure_means_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of every lab and vital name per stay, in long form."""
    return reshape.measure_means_long(tables.observations(spark, data_dir))


def assessment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modal coded capillary refill result per stay."""
    return reshape.assessment_mode(tables.observations(spark, data_dir))


def stay_ethnicity_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded ethnicity of each stay's earliest admission row."""
    return reshape.stay_ethnicity(tables.observations(spark, data_dir))


def earliest_admission_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values of each stay's earliest admission row, with the number of admission records."""
    return reshape.earliest_admission(tables.observations(spark, data_dir))


def distinct_stays_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stays in first-appearance order."""
    return reshape.distinct_stays_first_seen(tables.observations(spark, data_dir))


def stay_summary_of(obs: DataFrame, outcomes: DataFrame, order_col: str = presets.RECORD_ID) -> DataFrame:
    return reshape.stay_summary(obs, outcomes, order_col)


def build_stay_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The documented 21-column stay summary, also written as CSV with a header."""
    summary = stay_summary_of(tables.observations(spark, data_dir), tables.outcomes(spark, data_dir))
    return saved_csv(spark, summary, "stay_summary", out_dir)


def parse_chart_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vital-sign record's chart text parsed to a number, or null with the reason."""
    rows = tables.observations(spark, data_dir).filter(F.col("nursingchartcelltypevalname").isNotNull())
    obs = reshape.dedupe_records(rows.select(presets.RECORD_ID, K, "nursingchartcelltypevalname", "nursingchartvalue"))
    raw = F.col("nursingchartvalue")
    value = chart_number(raw)
    status = (
        F.when(value.isNotNull(), F.lit("number"))
        .when(raw == F.lit(presets.SENTINEL), F.lit("sentinel"))
        .when(raw.isNull() | (F.trim(raw) == F.lit("")), F.lit("missing"))
        .otherwise(F.lit("text"))
    )
    return obs.select(
        presets.RECORD_ID,
        K,
        F.col("nursingchartcelltypevalname").alias("name"),
        raw.alias("raw"),
        value.alias("value"),
        status.alias("status"),
    )


def hourly_vital_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each listed vital per stay and hour since unit admission, to show the course of a stay."""
    return reshape.hourly_vital_means(tables.observations(spark, data_dir))


def stays_per_unit_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays counted by the unit visit number of their earliest admission row."""
    first = reshape.earliest_admission(tables.observations(spark, data_dir))
    return first.groupBy("unitvisitnumber").agg(F.count(F.lit(1)).alias("n_stays"))

