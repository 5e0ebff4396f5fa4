-- Share of wide-table stays with a usable value of each averaged measure.
WITH kept AS (
    SELECT *, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS chart_value
    FROM observations
    WHERE patientunitstayid IS NOT NULL AND nursingchartvalue IS DISTINCT FROM 'Unable to score due to medication'
),
per_stay AS (
    SELECT patientunitstayid,
        max(CASE WHEN labname = 'glucose' AND labresult IS NOT NULL THEN 1 ELSE 0 END) AS m0,
        max(CASE WHEN labname = 'pH' AND labresult IS NOT NULL THEN 1 ELSE 0 END) AS m1,
        max(CASE WHEN nursingchartcelltypevalname = 'GCS Total' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m2,
        max(CASE WHEN nursingchartcelltypevalname = 'Heart Rate' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m3,
        max(CASE WHEN nursingchartcelltypevalname = 'Invasive BP Diastolic' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m4,
        max(CASE WHEN nursingchartcelltypevalname = 'Invasive BP Mean' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m5,
        max(CASE WHEN nursingchartcelltypevalname = 'Invasive BP Systolic' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m6,
        max(CASE WHEN nursingchartcelltypevalname = 'Non-Invasive BP Diastolic' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m7,
        max(CASE WHEN nursingchartcelltypevalname = 'Non-Invasive BP Mean' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m8,
        max(CASE WHEN nursingchartcelltypevalname = 'Non-Invasive BP Systolic' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m9,
        max(CASE WHEN nursingchartcelltypevalname = 'O2 Saturation' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m10,
        max(CASE WHEN nursingchartcelltypevalname = 'Respiratory Rate' AND chart_value IS NOT NULL THEN 1 ELSE 0 END) AS m11
    FROM kept GROUP BY patientunitstayid
)
SELECT 'glucose' AS measure, CAST(sum(m0) AS BIGINT) AS n_stays, sum(m0) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'pH' AS measure, CAST(sum(m1) AS BIGINT) AS n_stays, sum(m1) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'GCS Total' AS measure, CAST(sum(m2) AS BIGINT) AS n_stays, sum(m2) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'Heart Rate' AS measure, CAST(sum(m3) AS BIGINT) AS n_stays, sum(m3) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'Invasive BP Diastolic' AS measure, CAST(sum(m4) AS BIGINT) AS n_stays, sum(m4) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'Invasive BP Mean' AS measure, CAST(sum(m5) AS BIGINT) AS n_stays, sum(m5) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'Invasive BP Systolic' AS measure, CAST(sum(m6) AS BIGINT) AS n_stays, sum(m6) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'Non-Invasive BP Diastolic' AS measure, CAST(sum(m7) AS BIGINT) AS n_stays, sum(m7) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'Non-Invasive BP Mean' AS measure, CAST(sum(m8) AS BIGINT) AS n_stays, sum(m8) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'Non-Invasive BP Systolic' AS measure, CAST(sum(m9) AS BIGINT) AS n_stays, sum(m9) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'O2 Saturation' AS measure, CAST(sum(m10) AS BIGINT) AS n_stays, sum(m10) / count(*) AS share FROM per_stay
UNION ALL
SELECT 'Respiratory Rate' AS measure, CAST(sum(m11) AS BIGINT) AS n_stays, sum(m11) / count(*) AS share FROM per_stay
