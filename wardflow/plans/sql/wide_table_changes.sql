-- The wide table of all records against that of the records loaded before April 2026.
WITH old_table AS (
    WITH wide_rows AS (
        SELECT *, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS chart_value
        FROM observations
        WHERE patientunitstayid IS NOT NULL
          AND loaded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
          AND nursingchartvalue IS DISTINCT FROM 'Unable to score due to medication'
    ),
    wide AS (
        SELECT
            patientunitstayid,
            coalesce(string_agg(CAST(unitvisitnumber AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE unitvisitnumber IS NOT NULL), '') AS unitvisitnumber,
            coalesce(string_agg(CAST(admissionweight AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE admissionweight IS NOT NULL), '') AS admissionweight,
            coalesce(string_agg(CAST(admissionheight AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE admissionheight IS NOT NULL), '') AS admissionheight,
            coalesce(string_agg(age, ', ' ORDER BY obs_id) FILTER (WHERE age <> ''), '') AS age,
            coalesce(string_agg(ethnicity, ', ' ORDER BY obs_id) FILTER (WHERE ethnicity <> ''), '') AS ethnicity,
            coalesce(string_agg(gender, ', ' ORDER BY obs_id) FILTER (WHERE gender <> ''), '') AS gender,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'GCS Total') AS gcs_total_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Heart Rate') AS heart_rate_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Diastolic') AS invasive_bp_diastolic_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Mean') AS invasive_bp_mean_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Systolic') AS invasive_bp_systolic_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Diastolic') AS non_invasive_bp_diastolic_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Mean') AS non_invasive_bp_mean_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Systolic') AS non_invasive_bp_systolic_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'O2 Saturation') AS o2_saturation_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Respiratory Rate') AS respiratory_rate_avg
        FROM wide_rows
        GROUP BY patientunitstayid
    )
    SELECT * FROM wide
),
new_table AS (
    WITH wide_rows AS (
        SELECT *, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS chart_value
        FROM observations
        WHERE patientunitstayid IS NOT NULL
          AND nursingchartvalue IS DISTINCT FROM 'Unable to score due to medication'
    ),
    wide AS (
        SELECT
            patientunitstayid,
            coalesce(string_agg(CAST(unitvisitnumber AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE unitvisitnumber IS NOT NULL), '') AS unitvisitnumber,
            coalesce(string_agg(CAST(admissionweight AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE admissionweight IS NOT NULL), '') AS admissionweight,
            coalesce(string_agg(CAST(admissionheight AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE admissionheight IS NOT NULL), '') AS admissionheight,
            coalesce(string_agg(age, ', ' ORDER BY obs_id) FILTER (WHERE age <> ''), '') AS age,
            coalesce(string_agg(ethnicity, ', ' ORDER BY obs_id) FILTER (WHERE ethnicity <> ''), '') AS ethnicity,
            coalesce(string_agg(gender, ', ' ORDER BY obs_id) FILTER (WHERE gender <> ''), '') AS gender,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'GCS Total') AS gcs_total_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Heart Rate') AS heart_rate_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Diastolic') AS invasive_bp_diastolic_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Mean') AS invasive_bp_mean_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Systolic') AS invasive_bp_systolic_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Diastolic') AS non_invasive_bp_diastolic_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Mean') AS non_invasive_bp_mean_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Systolic') AS non_invasive_bp_systolic_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'O2 Saturation') AS o2_saturation_avg,
            avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Respiratory Rate') AS respiratory_rate_avg
        FROM wide_rows
        GROUP BY patientunitstayid
    )
    SELECT * FROM wide
),
compared AS (
    SELECT n.*, o.patientunitstayid IS NULL AS added, [c FOR c IN [
        CASE WHEN o.admissionheight IS DISTINCT FROM n.admissionheight THEN 'admissionheight' END,
        CASE WHEN o.admissionweight IS DISTINCT FROM n.admissionweight THEN 'admissionweight' END,
        CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
        CASE WHEN o.ethnicity IS DISTINCT FROM n.ethnicity THEN 'ethnicity' END,
        CASE WHEN (o.gcs_total_avg IS NULL) <> (n.gcs_total_avg IS NULL) OR abs(o.gcs_total_avg - n.gcs_total_avg) > 1e-9 * greatest(abs(o.gcs_total_avg), abs(n.gcs_total_avg)) THEN 'gcs_total_avg' END,
        CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END,
        CASE WHEN (o.heart_rate_avg IS NULL) <> (n.heart_rate_avg IS NULL) OR abs(o.heart_rate_avg - n.heart_rate_avg) > 1e-9 * greatest(abs(o.heart_rate_avg), abs(n.heart_rate_avg)) THEN 'heart_rate_avg' END,
        CASE WHEN (o.invasive_bp_diastolic_avg IS NULL) <> (n.invasive_bp_diastolic_avg IS NULL) OR abs(o.invasive_bp_diastolic_avg - n.invasive_bp_diastolic_avg) > 1e-9 * greatest(abs(o.invasive_bp_diastolic_avg), abs(n.invasive_bp_diastolic_avg)) THEN 'invasive_bp_diastolic_avg' END,
        CASE WHEN (o.invasive_bp_mean_avg IS NULL) <> (n.invasive_bp_mean_avg IS NULL) OR abs(o.invasive_bp_mean_avg - n.invasive_bp_mean_avg) > 1e-9 * greatest(abs(o.invasive_bp_mean_avg), abs(n.invasive_bp_mean_avg)) THEN 'invasive_bp_mean_avg' END,
        CASE WHEN (o.invasive_bp_systolic_avg IS NULL) <> (n.invasive_bp_systolic_avg IS NULL) OR abs(o.invasive_bp_systolic_avg - n.invasive_bp_systolic_avg) > 1e-9 * greatest(abs(o.invasive_bp_systolic_avg), abs(n.invasive_bp_systolic_avg)) THEN 'invasive_bp_systolic_avg' END,
        CASE WHEN (o.non_invasive_bp_diastolic_avg IS NULL) <> (n.non_invasive_bp_diastolic_avg IS NULL) OR abs(o.non_invasive_bp_diastolic_avg - n.non_invasive_bp_diastolic_avg) > 1e-9 * greatest(abs(o.non_invasive_bp_diastolic_avg), abs(n.non_invasive_bp_diastolic_avg)) THEN 'non_invasive_bp_diastolic_avg' END,
        CASE WHEN (o.non_invasive_bp_mean_avg IS NULL) <> (n.non_invasive_bp_mean_avg IS NULL) OR abs(o.non_invasive_bp_mean_avg - n.non_invasive_bp_mean_avg) > 1e-9 * greatest(abs(o.non_invasive_bp_mean_avg), abs(n.non_invasive_bp_mean_avg)) THEN 'non_invasive_bp_mean_avg' END,
        CASE WHEN (o.non_invasive_bp_systolic_avg IS NULL) <> (n.non_invasive_bp_systolic_avg IS NULL) OR abs(o.non_invasive_bp_systolic_avg - n.non_invasive_bp_systolic_avg) > 1e-9 * greatest(abs(o.non_invasive_bp_systolic_avg), abs(n.non_invasive_bp_systolic_avg)) THEN 'non_invasive_bp_systolic_avg' END,
        CASE WHEN (o.o2_saturation_avg IS NULL) <> (n.o2_saturation_avg IS NULL) OR abs(o.o2_saturation_avg - n.o2_saturation_avg) > 1e-9 * greatest(abs(o.o2_saturation_avg), abs(n.o2_saturation_avg)) THEN 'o2_saturation_avg' END,
        CASE WHEN (o.respiratory_rate_avg IS NULL) <> (n.respiratory_rate_avg IS NULL) OR abs(o.respiratory_rate_avg - n.respiratory_rate_avg) > 1e-9 * greatest(abs(o.respiratory_rate_avg), abs(n.respiratory_rate_avg)) THEN 'respiratory_rate_avg' END,
        CASE WHEN o.unitvisitnumber IS DISTINCT FROM n.unitvisitnumber THEN 'unitvisitnumber' END
    ] IF c IS NOT NULL] AS differing
    FROM new_table n LEFT JOIN old_table o USING (patientunitstayid)
)
SELECT patientunitstayid, CASE WHEN added THEN 'added' ELSE 'changed' END AS change,
    CASE WHEN NOT added THEN differing END AS changed_columns,
    unitvisitnumber, admissionweight, admissionheight, age, ethnicity, gender, gcs_total_avg, heart_rate_avg, invasive_bp_diastolic_avg, invasive_bp_mean_avg, invasive_bp_systolic_avg, non_invasive_bp_diastolic_avg, non_invasive_bp_mean_avg, non_invasive_bp_systolic_avg, o2_saturation_avg, respiratory_rate_avg
FROM compared WHERE added OR len(differing) > 0
