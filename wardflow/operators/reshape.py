"""Long observations to one row per stay.

Every operator here is one or two hash aggregations on the stay key. The
large part of the work, the per-stay means, is algebraic (sum and count),
so Spark combines it map-side before the shuffle: a stay holding a third of
all rows still sends one partial row per map task, not a third of the data.
Only the admission attributes, a few rows per stay, are collected as lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.functions import assessment_code, chart_number, ethnicity_code
from wardflow.operators.ordering import global_rank

K = presets.KEY


def keyed(obs: DataFrame) -> DataFrame:
    """Rows that belong to a stay: the key is not null."""
    return obs.filter(F.col(K).isNotNull())


def drop_sentinel_rows(obs: DataFrame, value_col: str = "nursingchartvalue") -> DataFrame:
    """Drop rows whose chart value is exactly the sentinel text; null values stay."""
    return obs.filter(~F.col(value_col).eqNullSafe(F.lit(presets.SENTINEL)))


def dedupe_records(obs: DataFrame) -> DataFrame:
    """One row per source record.

    Copies of a record are identical rows, so distinct rows are distinct
    records. Grouping on the whole row runs as a hash aggregation with no
    aggregate buffers (in generated code), where keeping one row per record
    id would need a sort-based aggregation over string columns.
    """
    return obs.distinct()


def is_admission_row(markers: Sequence[str] = presets.ADMISSION_MARKERS) -> Column:
    """True when any admission column is filled."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in markers])


def _mean_of(name_col: str, name: str, value: Column) -> Column:
    return F.avg(F.when(F.col(name_col) == F.lit(name), value))


def vital_means(
    obs: DataFrame,
    vitals: Sequence[str] = presets.VITALS,
    name_col: str = "nursingchartcelltypevalname",
    value_col: str = "nursingchartvalue",
    column_of=presets.vital_column,
    by: Sequence[str] = (K,),
) -> DataFrame:
    """Per stay (or other key `by`), the mean of each listed vital's chart values that count as numbers.

    Conditional means in one aggregation take one exchange; a pivot would take two.
    Every stay with a row gets a row, with null where a vital has no value.
    """
    # The number is parsed once per row, in a projection below the aggregation.
    rows = obs.select(*by, name_col, chart_number(value_col).alias("_value"))
    return rows.groupBy(*by).agg(*[_mean_of(name_col, v, F.col("_value")).alias(column_of(v)) for v in vitals])


def lab_means(obs: DataFrame, labs: Sequence[str] = presets.LABS) -> DataFrame:
    """Mean result per stay of each listed lab, for stays with at least one listed lab row."""
    rows = keyed(obs).filter(F.col("labname").isin(list(labs)))
    return rows.groupBy(K).agg(
        *[_mean_of("labname", lab, F.col("labresult")).alias(presets.lab_column(lab)) for lab in labs]
    )


def ordered_join(value: Column, order: Column, sep: str = ", ") -> Column:
    """Aggregate: the group's non-null, non-empty values as text in `order`, joined by `sep`.

    '' when there are none. Repeats are kept.
    """
    text = value.cast("string")
    item = F.when(text.isNotNull() & (text != F.lit("")), F.struct(order.alias("o"), text.alias("v")))
    return F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda s: s["v"]), sep)


def admission_texts(
    obs: DataFrame,
    order_col: str = presets.RECORD_ID,
    columns: Sequence[str] = presets.ADMISSION_COLUMNS,
) -> DataFrame:
    """Per stay with admission rows, each admission column's values joined in record order."""
    rows = obs.filter(is_admission_row())
    return rows.groupBy(K).agg(*[ordered_join(F.col(c), F.col(order_col)).alias(c) for c in columns])


def wide_table(
    obs: DataFrame,
    order_col: str = presets.RECORD_ID,
    vitals: Sequence[str] = presets.VITALS,
    labs: Sequence[str] = (),
) -> DataFrame:
    """The wide table: admission texts and the means of the listed vitals and labs per stay; 17 columns by default.

    Sentinel rows are dropped first, so a stay with nothing else has no row.
    Both aggregations are hash-partitioned on the key, so the join between
    them needs no further exchange.
    """
    rows = drop_sentinel_rows(keyed(obs))
    means = vital_means(rows, vitals)
    texts = admission_texts(rows, order_col)
    joined = means.join(texts, K, "left")
    if labs:
        joined = joined.join(lab_means(obs, labs), K, "left")
    return joined.select(
        K,
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in presets.ADMISSION_COLUMNS],
        *[presets.vital_column(v) for v in vitals],
        *[presets.lab_column(lab) for lab in labs],
    )


def hourly_vital_means(obs: DataFrame, vitals: Sequence[str] = presets.VITALS) -> DataFrame:
    """Per stay and hour since unit admission (`offset` is in minutes), the mean of each listed vital.

    Hours without a value that counts have no row; nothing is carried over from other hours.
    """
    usable = F.col("nursingchartcelltypevalname").isin(list(vitals)) & chart_number("nursingchartvalue").isNotNull()
    # NaN sorts above infinity, so the comparison drops it too.
    timed = keyed(obs).filter(usable & (F.abs("offset") < F.lit(float("inf"))))
    return vital_means(timed.withColumn("hour", F.floor(F.col("offset") / 60).cast("bigint")), vitals, by=(K, "hour"))


def drop_incomplete(wide: DataFrame) -> DataFrame:
    """Rows with no null column; '' is a value, not a gap."""
    return wide.na.drop(how="any")


def measure_means_long(obs: DataFrame) -> DataFrame:
    """Per stay, source ('lab'/'vital') and name as written: row count, value count and mean.

    Each row becomes up to two (source, name, value) entries in one pass over
    the table; the aggregation is algebraic and combines map-side.
    """
    lab = F.when(
        F.col("labname").isNotNull(),
        F.struct(F.lit("lab").alias("source"), F.col("labname").alias("name"), F.col("labresult").alias("value")),
    )
    vital = F.when(
        F.col("nursingchartcelltypevalname").isNotNull(),
        F.struct(
            F.lit("vital").alias("source"),
            F.col("nursingchartcelltypevalname").alias("name"),
            chart_number("nursingchartvalue").alias("value"),
        ),
    )
    entries = keyed(obs).select(K, F.inline(F.filter(F.array(lab, vital), lambda e: e.isNotNull())))
    return entries.groupBy(K, "source", "name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
    )


def assessment_counts(value_col: str = "cellattributevalue") -> list[Column]:
    """Aggregates: how many of the group's values carry each assessment code."""
    code = assessment_code(value_col)
    return [F.count(F.when(code == F.lit(c), 1)).alias(f"_n_code_{c}") for c in sorted(presets.ASSESSMENT_CODES.values())]


def mode_from_counts(codes: Sequence[int] | None = None) -> Column:
    """The most frequent code from assessment_counts() columns; the lowest code on a tie; null if none."""
    codes = sorted(codes or presets.ASSESSMENT_CODES.values())
    best = F.greatest(*[F.struct(F.col(f"_n_code_{c}").alias("n"), F.lit(-c).alias("neg_code")) for c in codes])
    return F.when(best["n"] > 0, -best["neg_code"]).cast("int")


def assessment_mode(obs: DataFrame, value_col: str = "cellattributevalue") -> DataFrame:
    """Per stay with a coded capillary refill result: the modal code and the number of coded values."""
    codes = sorted(presets.ASSESSMENT_CODES.values())
    rows = keyed(obs).filter(assessment_code(value_col).isNotNull())
    counts = rows.groupBy(K).agg(*assessment_counts(value_col))
    total = reduce(lambda a, b: a + b, [F.col(f"_n_code_{c}") for c in codes])
    return counts.select(K, mode_from_counts(codes).alias("mode_code"), total.alias("n_values"))


def earliest_admission(obs: DataFrame, order_col: str = presets.RECORD_ID) -> DataFrame:
    """Per stay, the admission row with the lowest record id, typed as stored.

    Admission rows are a few per stay, so the struct minimum is cheap; the
    count of distinct records flags stays with several admission records.
    """
    rows = keyed(obs).filter(is_admission_row())
    cols = [order_col, *presets.ADMISSION_COLUMNS]
    first = F.min(F.struct(*[F.col(c) for c in cols])).alias("first")
    agg = rows.groupBy(K).agg(first, F.count_distinct(F.col(order_col)).alias("n_admission_rows"))
    return agg.select(K, *[F.col("first")[c].alias(c) for c in cols], "n_admission_rows")


def stay_ethnicity(obs: DataFrame, order_col: str = presets.RECORD_ID) -> DataFrame:
    """Per stay with an admission row: the coded ethnicity of its earliest one."""
    first = earliest_admission(obs, order_col)
    return first.select(K, ethnicity_code("ethnicity").alias("ethnicity_code"))


def stay_summary(
    obs: DataFrame,
    outcomes: DataFrame,
    order_col: str = presets.RECORD_ID,
    measures: Sequence[tuple[str, str, str]] = presets.SUMMARY_MEASURES,
) -> DataFrame:
    """The 21-column per-stay summary: label, assessment mode, coded ethnicity,
    earliest admission values and twelve measure means.

    Every row counts (no sentinel filter, no de-duplication). The means and
    the assessment counts are one algebraic aggregation over all rows; the
    admission values come from a second aggregation over admission rows only.
    """
    rows = keyed(obs).withColumn("_chart", chart_number("nursingchartvalue"))
    chart = F.col("_chart")
    mean_cols = []
    for source, name, column in measures:
        if source == "lab":
            mean_cols.append(_mean_of("labname", name, F.col("labresult")).alias(column))
        else:
            mean_cols.append(_mean_of("nursingchartcelltypevalname", name, chart).alias(column))
    per_stay = rows.groupBy(K).agg(*assessment_counts(), *mean_cols)
    first = earliest_admission(rows, order_col)
    labels = outcomes.select(K, F.col(presets.LABEL).cast("int").alias(presets.LABEL))
    joined = per_stay.join(first, K, "left").join(labels, K, "left")
    return joined.select(
        F.col(K).cast("bigint").alias(K),
        presets.LABEL,
        mode_from_counts().alias("cellattributevalue"),
        ethnicity_code("ethnicity").alias("ethnicity"),
        F.col("gender"),
        F.col("unitvisitnumber").cast("double"),
        F.col("admissionheight").cast("double"),
        F.col("admissionweight").cast("double"),
        F.col("age").cast("string"),
        *[F.col(column) for _, _, column in measures],
    )


def distinct_stays_first_seen(obs: DataFrame, order_col: str = presets.RECORD_ID) -> DataFrame:
    """Distinct stays after the sentinel filter, with first record id, row count and 1-based rank.

    The rank runs over the aggregated stays in parallel value ranges, never
    in one task.
    """
    rows = drop_sentinel_rows(keyed(obs))
    stays = rows.groupBy(K).agg(F.min(order_col).alias("first_obs_id"), F.count(F.lit(1)).alias("n_rows"))
    ranked = global_rank(stays, ["first_obs_id", K], "seq")
    return ranked.select(K, "first_obs_id", "n_rows", "seq")
