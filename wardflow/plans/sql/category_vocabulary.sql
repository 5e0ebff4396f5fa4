-- Filled category values per column with the number of stays carrying each.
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
),
typed AS (
    SELECT
        patientunitstayid,
        CASE WHEN regexp_full_match(unitvisitnumber, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(unitvisitnumber AS DOUBLE)) THEN TRY_CAST(unitvisitnumber AS DOUBLE) END AS unitvisitnumber,
        CASE WHEN regexp_full_match(admissionweight, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(admissionweight AS DOUBLE)) THEN TRY_CAST(admissionweight AS DOUBLE) END AS admissionweight,
        CASE WHEN regexp_full_match(admissionheight, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(admissionheight AS DOUBLE)) THEN TRY_CAST(admissionheight AS DOUBLE) END AS admissionheight,
        CASE WHEN regexp_full_match((CASE WHEN age = '> 89' THEN '90' ELSE age END), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST((CASE WHEN age = '> 89' THEN '90' ELSE age END) AS DOUBLE)) THEN TRY_CAST((CASE WHEN age = '> 89' THEN '90' ELSE age END) AS DOUBLE) END AS age,
        gcs_total_avg, heart_rate_avg, invasive_bp_diastolic_avg, invasive_bp_mean_avg, invasive_bp_systolic_avg, non_invasive_bp_diastolic_avg, non_invasive_bp_mean_avg, non_invasive_bp_systolic_avg, o2_saturation_avg, respiratory_rate_avg,
        CASE WHEN ethnicity = '' THEN 'Other/Unknown' ELSE ethnicity END AS ethnicity,
        CASE WHEN gender = '' THEN 'Male' ELSE gender END AS gender
    FROM wide
),
entries AS (
    SELECT 'ethnicity' AS "column", ethnicity AS value FROM typed
    UNION ALL
    SELECT 'gender', gender FROM typed
)
SELECT "column", value, "column" || '_' || value AS indicator, count(*) AS n_stays
FROM entries
GROUP BY "column", value
