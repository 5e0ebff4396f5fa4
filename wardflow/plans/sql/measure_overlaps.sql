-- Exact number of stays that have both, and either, of each pair of averaged measures.
WITH kept AS (
    SELECT *, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS v
    FROM observations WHERE patientunitstayid IS NOT NULL AND nursingchartvalue IS DISTINCT FROM 'Unable to score due to medication'
),
has AS (
    SELECT labname AS measure, patientunitstayid AS stay FROM kept WHERE labname IN ('glucose', 'pH') AND labresult IS NOT NULL
    UNION
    SELECT nursingchartcelltypevalname, patientunitstayid FROM kept WHERE nursingchartcelltypevalname IN ('GCS Total', 'Heart Rate', 'Invasive BP Diastolic', 'Invasive BP Mean', 'Invasive BP Systolic', 'Non-Invasive BP Diastolic', 'Non-Invasive BP Mean', 'Non-Invasive BP Systolic', 'O2 Saturation', 'Respiratory Rate') AND v IS NOT NULL
),
measures(measure) AS (VALUES ('glucose'), ('pH'), ('GCS Total'), ('Heart Rate'), ('Invasive BP Diastolic'), ('Invasive BP Mean'), ('Invasive BP Systolic'), ('Non-Invasive BP Diastolic'), ('Non-Invasive BP Mean'), ('Non-Invasive BP Systolic'), ('O2 Saturation'), ('Respiratory Rate'))
SELECT a.measure AS measure_a, b.measure AS measure_b,
    (SELECT count(*) FROM has x JOIN has y USING (stay) WHERE x.measure = a.measure AND y.measure = b.measure) AS n_both,
    (SELECT count(DISTINCT stay) FROM has WHERE measure IN (a.measure, b.measure)) AS n_either
FROM measures a JOIN measures b ON a.measure < b.measure
