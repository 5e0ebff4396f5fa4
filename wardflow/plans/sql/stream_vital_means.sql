-- Count and mean of each listed vital per stay over distinct records.
WITH records AS (SELECT DISTINCT * FROM observations),
vals AS (
    SELECT patientunitstayid, nursingchartcelltypevalname AS vital, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS v
    FROM records
    WHERE patientunitstayid IS NOT NULL AND nursingchartcelltypevalname IN ('GCS Total', 'Heart Rate', 'Invasive BP Diastolic', 'Invasive BP Mean', 'Invasive BP Systolic', 'Non-Invasive BP Diastolic', 'Non-Invasive BP Mean', 'Non-Invasive BP Systolic', 'O2 Saturation', 'Respiratory Rate')
)
SELECT patientunitstayid, vital, count(*) AS n_values, avg(v) AS mean_value
FROM vals WHERE v IS NOT NULL GROUP BY patientunitstayid, vital
