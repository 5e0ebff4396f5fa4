"""Data-quality and cohort reports over the observation and outcome tables.

Counts of distinct stays or records are taken in two steps: first one row per
(group, key), shuffled on the whole tuple so a hot stay spreads over many
tasks, then a map-side-combined count per group.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions import chart_number, squeeze
from wardflow.operators import features as feat
from wardflow.operators import reshape
from wardflow.operators.spreading import spread
from wardflow.plans.cohort import stay_summary_of, wide_table_of
from wardflow.plans.outputs import saved_table
from wardflow.sources import tables

K = presets.KEY
LABEL = presets.LABEL
VITAL_NAME = "nursingchartcelltypevalname"

# Accuracy of approximate quantiles: the rank error is at most n / accuracy.
VITAL_QUANTILE_ACCURACY = 10000
# Size of a distinct-count sketch, as a power of two: a relative error of about 0.7 %.
SKETCH_BITS = 14


def _distinct_count(rows: DataFrame, groups: list[str], key: str, name: str, extra: dict | None = None) -> DataFrame:
    """Per group: distinct non-null `key` values, plus sums of the given per-row counts."""
    extra = extra or {}
    if extra:
        per_key = rows.groupBy(*groups, key).agg(*[F.sum(expr).alias(n) for n, expr in extra.items()])
    else:
        per_key = rows.select(*groups, key).distinct()
    return per_key.groupBy(*groups).agg(
        F.count(F.col(key)).alias(name), *[F.sum(n).cast("bigint").alias(n) for n in extra]
    )


def _measure_names(obs: DataFrame) -> DataFrame:
    """(source, name) entries of every lab and vital row, with the row's key."""
    lab = F.when(F.col("labname").isNotNull(), F.struct(F.lit("lab").alias("source"), F.col("labname").alias("name")))
    vital = F.when(F.col(VITAL_NAME).isNotNull(), F.struct(F.lit("vital").alias("source"), F.col(VITAL_NAME).alias("name")))
    return obs.select(K, F.inline(F.filter(F.array(lab, vital), lambda e: e.isNotNull())))


def _listed(source: str) -> list[str]:
    return list(presets.LABS if source == "lab" else presets.VITALS)


def _is_listed() -> F.Column:
    return F.when(F.col("source") == "lab", F.col("name").isin(_listed("lab"))).otherwise(
        F.col("name").isin(_listed("vital"))
    )


def unknown_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab and vital names that the jobs do not use, with row and stay counts."""
    names = _measure_names(tables.observations(spark, data_dir)).filter(~_is_listed())
    out = _distinct_count(names, ["source", "name"], K, "n_stays", {"n_rows": F.lit(1)})
    return out.select("source", "name", "n_rows", "n_stays")


def measure_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that equal a listed lab or vital name once case and spaces are ignored, but not exactly."""
    names = _measure_names(tables.observations(spark, data_dir))
    counted = names.groupBy("source", F.col("name").alias("raw_name")).agg(F.count(F.lit(1)).alias("n_rows"))
    lookup = {
        src: F.create_map(*chain.from_iterable((F.lit(squeeze_text(n)), F.lit(n)) for n in _listed(src)))
        for src in ("lab", "vital")
    }
    listed = F.when(
        F.col("source") == "lab", F.try_element_at(lookup["lab"], squeeze("raw_name"))
    ).otherwise(F.try_element_at(lookup["vital"], squeeze("raw_name")))
    with_listed = counted.withColumn("listed_name", listed)
    return with_listed.filter(
        F.col("listed_name").isNotNull() & (F.col("listed_name") != F.col("raw_name"))
    ).select("source", "raw_name", "listed_name", "n_rows")


def squeeze_text(text: str) -> str:
    """Python twin of functions.squeeze for literal names."""
    return text.replace(" ", "").lower()


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct records breaking each data-quality rule; every rule appears."""
    obs = tables.observations(spark, data_dir)
    value = F.col("nursingchartvalue")
    sentinel = value == F.lit(presets.SENTINEL)
    rules = {
        "null_key": F.col(K).isNull(),
        "sentinel": sentinel,
        "unparsed_value": value.isNotNull() & ~sentinel & chart_number(value).isNull(),
        "unlisted_vital": F.col(VITAL_NAME).isNotNull() & ~F.col(VITAL_NAME).isin(list(presets.VITALS)),
        "unlisted_lab": F.col("labname").isNotNull() & ~F.col("labname").isin(list(presets.LABS)),
        "null_labresult": F.col("labname").isNotNull() & F.col("labresult").isNull(),
    }
    flags = obs.select(presets.RECORD_ID, *[F.coalesce(c, F.lit(False)).cast("int").alias(n) for n, c in rules.items()])
    # Nearly every record is a group of its own, so nothing is gained by grouping before the shuffle.
    per_record = spread(flags, obs, presets.RECORD_ID).groupBy(presets.RECORD_ID).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(n).alias(n) for n in rules]
    )
    totals = per_record.agg(
        F.sum(F.col("_rows") - 1).alias("repeated_record_rows"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_record_records"),
        *chain.from_iterable(
            (F.sum(n).alias(f"{n}_rows"), F.count(F.when(F.col(n) > 0, 1)).alias(f"{n}_records")) for n in rules
        ),
    )
    names = ["repeated_record", *rules]
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("rule"),
                F.coalesce(F.col(f"{n}_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                F.coalesce(F.col(f"{n}_records"), F.lit(0)).cast("bigint").alias("n_records"),
            )
            for n in names
        ]
    )
    return totals.select(F.inline(entries))


def admission_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with several admission records, and the admission columns on which the records disagree."""
    obs = reshape.keyed(tables.observations(spark, data_dir)).filter(reshape.is_admission_row())
    cols = list(presets.ADMISSION_MARKERS)
    records = reshape.dedupe_records(obs.select(presets.RECORD_ID, K, *cols))
    agg = records.groupBy(K).agg(
        F.count(F.lit(1)).alias("n_records"),
        *[(F.min(c) != F.max(c)).alias(f"_d_{c}") for c in cols],
    )
    conflicting = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return agg.filter(F.col("n_records") >= 2).select(K, "n_records", conflicting.alias("conflicting_columns"))


def sentinel_only_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays all of whose rows carry the sentinel chart value, so they vanish from the wide table."""
    obs = reshape.keyed(tables.observations(spark, data_dir))
    sentinel = F.col("nursingchartvalue").eqNullSafe(F.lit(presets.SENTINEL))
    agg = obs.groupBy(K).agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(~sentinel, 1)).alias("_other"))
    return agg.filter(F.col("_other") == 0).select(K, "n_rows")


def _stay_rows(obs: DataFrame) -> DataFrame:
    return reshape.keyed(obs).groupBy(K).agg(F.count(F.lit(1)).alias("n_rows"))


def stays_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed stays without a discharge status, with their row counts."""
    stays = _stay_rows(tables.observations(spark, data_dir))
    return stays.join(tables.outcomes(spark, data_dir).select(K), K, "left_anti")


def outcomes_without_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rows whose stay never occurs in the observations.

    The observed keys are made distinct first (combined map-side), so a stay
    with a third of all rows sends one row per task into the anti join.
    """
    observed = reshape.keyed(tables.observations(spark, data_dir)).select(K).distinct()
    outcomes = tables.outcomes(spark, data_dir).select(K, F.col(LABEL).cast("int").alias(LABEL))
    return outcomes.join(observed, K, "left_anti")


def top_stays_by_rows(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The stays with the most distinct records, with their share of all keyed records.

    Records are de-duplicated first (a balanced shuffle on the whole record);
    the per-stay count then combines map-side, so the hottest stay costs one
    partial row per task. The top rows come from a per-partition top-k merge,
    and the total is a scalar subquery.
    """
    records = reshape.dedupe_records(reshape.keyed(tables.observations(spark, data_dir)).select(presets.RECORD_ID, K))
    counts = records.groupBy(K).agg(F.count(F.lit(1)).alias("n_records"))
    total = counts.agg(F.sum("n_records")).scalar()
    leaders = counts.orderBy(F.col("n_records").desc(), F.col(K).asc()).limit(top)
    # At most `top` rows remain, so one window over them is small by construction.
    rank = F.row_number().over(Window.orderBy(F.col("n_records").desc(), F.col(K).asc()))
    return leaders.select(rank.cast("int").alias("rank"), K, "n_records", (F.col("n_records") / total).alias("share"))


def usable_values() -> list[tuple[str, F.Column]]:
    """Each averaged measure with the condition that a row has a usable value of it."""
    chart = chart_number("nursingchartvalue")
    labs = [(lab, (F.col("labname") == lab) & F.col("labresult").isNotNull()) for lab in presets.LABS]
    return labs + [(v, (F.col(VITAL_NAME) == v) & chart.isNotNull()) for v in presets.VITALS]


def measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of wide-table stays with at least one usable value of each of the twelve averaged measures."""
    rows = reshape.drop_sentinel_rows(reshape.keyed(tables.observations(spark, data_dir)))
    measures = usable_values()
    per_stay = rows.groupBy(K).agg(*[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(f"_m{i}") for i, (_, c) in enumerate(measures)])
    totals = per_stay.agg(
        F.count(F.lit(1)).alias("_stays"), *[F.sum(f"_m{i}").alias(f"_m{i}") for i in range(len(measures))]
    )
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), F.col(f"_m{i}").cast("bigint").alias("n_stays"))
            for i, (name, _) in enumerate(measures)
        ]
    )
    exploded = totals.select("_stays", F.inline(entries))
    return exploded.select("measure", "n_stays", (F.col("n_stays") / F.col("_stays")).alias("share"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled stays by discharge status and by whether they have observations."""
    observed = reshape.keyed(tables.observations(spark, data_dir)).select(K).distinct().withColumn("_seen", F.lit(True))
    outcomes = tables.outcomes(spark, data_dir).select(K, F.col(LABEL).cast("int").alias(LABEL))
    flagged = outcomes.join(observed, K, "left").withColumn("has_observations", F.coalesce("_seen", F.lit(False)))
    counts = flagged.groupBy(LABEL, "has_observations").agg(F.count(F.lit(1)).alias("n_stays"))
    total = outcomes.agg(F.count(F.lit(1))).scalar()
    return counts.select(LABEL, "has_observations", "n_stays", (F.col("n_stays") / total).alias("share"))


def lab_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows per lab name and unit as written, with result counts and extremes."""
    labs = tables.observations(spark, data_dir).filter(F.col("labname").isNotNull())
    return labs.groupBy("labname", F.col("labmeasurenamesystem").alias("unit")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("labresult").alias("n_results"),
        F.min("labresult").alias("min_result"),
        F.max("labresult").alias("max_result"),
    )


def unparsed_chart_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct chart texts that are not numbers, per vital name, with row and stay counts."""
    obs = tables.observations(spark, data_dir)
    rows = obs.filter(
        F.col(VITAL_NAME).isNotNull() & F.col("nursingchartvalue").isNotNull() & chart_number("nursingchartvalue").isNull()
    ).select(F.col(VITAL_NAME).alias("name"), F.col("nursingchartvalue").alias("raw"), K)
    out = _distinct_count(rows, ["name", "raw"], K, "n_stays", {"n_rows": F.lit(1)})
    return out.select("name", "raw", "n_rows", "n_stays")


def outcome_rate_by_ethnicity_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death rate by coded ethnicity and gender, with subtotals per ethnicity, per gender and overall."""
    summary = stay_summary_of(tables.observations(spark, data_dir), tables.outcomes(spark, data_dir))
    stays = summary.filter(F.col(LABEL).isNotNull()).select("ethnicity", "gender", LABEL)
    cube = stays.cube("ethnicity", "gender").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_stays"),
        F.count(F.when(F.col(LABEL) == 1, 1)).alias("n_died"),
    )
    level = (
        F.when(F.col("_gid") == 0, "ethnicity_gender")
        .when(F.col("_gid") == 1, "ethnicity")
        .when(F.col("_gid") == 2, "gender")
        .otherwise("all")
    )
    return cube.select(
        level.alias("level"),
        F.col("ethnicity").cast("int"),
        "gender",
        "n_stays",
        "n_died",
        (F.col("n_died") / F.col("n_stays")).alias("death_rate"),
    )


def vital_means_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of per-stay vital means among stays discharged alive and among those who died."""
    wide = wide_table_of(tables.observations(spark, data_dir))
    labels = tables.outcomes(spark, data_dir).select(K, F.col(LABEL).cast("int").alias(LABEL))
    labelled = wide.join(labels, K, "inner")
    entries = F.array(*[F.struct(F.lit(c).alias("vital"), F.col(c).alias("v")) for c in presets.VITAL_COLUMNS])
    long = labelled.select(LABEL, F.inline(entries))
    return long.groupBy(LABEL, "vital").agg(F.count("v").alias("n_stays"), F.avg("v").alias("mean_of_means"))


def approx_vital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each listed vital's values, one value per distinct record."""
    obs = tables.observations(spark, data_dir).filter(F.col(VITAL_NAME).isin(list(presets.VITALS)))
    values = obs.select(presets.RECORD_ID, F.col(VITAL_NAME).alias("vital"), chart_number("nursingchartvalue").alias("v"))
    values = reshape.dedupe_records(values.filter(F.col("v").isNotNull()))
    agg = values.groupBy("vital").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], VITAL_QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("vital", "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def approx_stays_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stays per lab and vital name, with exact row counts.

    One pass over the observations: a sketch per name, merged map-side. Small counts come out exact.
    """
    names = _measure_names(reshape.keyed(tables.observations(spark, data_dir)))
    return names.groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(K).cast("bigint"), F.lit(SKETCH_BITS))).alias("approx_stays"),
    )


def cohort_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share, mean and distance of every model feature between the labelled and the unlabelled cohort.

    The distance is the largest gap between the two cumulative distributions (Kolmogorov-Smirnov).
    """
    cohorts = {"labelled": tables.observations, "unlabelled": tables.unlabelled_observations}
    typed = reduce(
        DataFrame.unionByName,
        [feat.typed_features(wide_table_of(read(spark, data_dir))).withColumn("cohort", F.lit(c)) for c, read in cohorts.items()],
    )
    return feat.feature_drift(typed, "cohort", *cohorts)


def measure_summaries(obs: DataFrame) -> DataFrame:
    """One sketch per averaged measure of the stays that have a usable value of it, of 128 KB at most."""
    rows = reshape.drop_sentinel_rows(reshape.keyed(obs))
    sketches = [F.theta_sketch_agg(F.when(usable, F.col(K)), SKETCH_BITS).alias(f"_s{i}") for i, (_, usable) in enumerate(usable_values())]
    named = [F.struct(F.lit(name).alias("measure"), F.col(f"_s{i}").alias("stays")) for i, (name, _) in enumerate(usable_values())]
    return rows.agg(*sketches).select(F.inline(F.array(*named)))


def measure_overlaps(summaries: DataFrame) -> DataFrame:
    """Estimated number of stays that have both, and either, of each pair of measures, from their summaries alone.

    The standard error is under 1 % of the stays that have either; counts below 16,384 are exact.
    """
    a = summaries.select(F.col("measure").alias("measure_a"), F.col("stays").alias("a"))
    b = summaries.select(F.col("measure").alias("measure_b"), F.col("stays").alias("b"))
    # A dozen rows on each side.
    pairs = a.join(F.broadcast(b), F.col("measure_a") < F.col("measure_b"))
    return pairs.select(
        "measure_a",
        "measure_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_both"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS)).alias("n_either"),
    )


def measure_overlap_estimates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stays shared by each pair of averaged measures, estimated from stored summaries."""
    stored = saved_table(spark, measure_summaries(tables.observations(spark, data_dir)), "measure_summaries", out_dir)
    return measure_overlaps(stored)


# Values further from the middle half than so many times its width are outliers.
OUTLIER_WIDTHS = 3.0


def measured_values(obs: DataFrame) -> DataFrame:
    """obs_id, measure, stay and value of every height, weight, averaged lab and averaged vital, once per record."""
    finite = lambda c: F.when(F.abs(c) < F.lit(float("inf")), F.col(c))
    entry = lambda name, value: F.struct(name.alias("measure"), value.alias("value"))
    entries = F.array(
        *[entry(F.lit(c), finite(c)) for c in ("admissionheight", "admissionweight")],
        entry(F.when(F.col("labname").isin(list(presets.LABS)), F.col("labname")), finite("labresult")),
        entry(F.when(F.col(VITAL_NAME).isin(list(presets.VITALS)), F.col(VITAL_NAME)), chart_number("nursingchartvalue")),
    )
    rows = obs.select(presets.RECORD_ID, K, F.inline(entries)).where("measure is not null and value is not null")
    return rows.distinct()


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values far outside the middle half of their measure, such as heights typed in metres.

    The quartiles are exact. They are taken from each measure's different values and how
    often they occur, of which instruments and forms give some thousands, not from all rows.
    """
    values = measured_values(tables.observations(spark, data_dir))
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    quartiles = counts.groupBy("measure").agg(F.percentile("value", [0.25, 0.75], F.col("n")).alias("q"))
    reach = OUTLIER_WIDTHS * (F.col("q")[1] - F.col("q")[0])
    bounds = quartiles.select("measure", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))
    # One row per measure.
    found = values.join(F.broadcast(bounds), "measure").where("low - value > 1e-9 or value - high > 1e-9")
    return found.select(presets.RECORD_ID, "measure", K, "value", "low", "high")
