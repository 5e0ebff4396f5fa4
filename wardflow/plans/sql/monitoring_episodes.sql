-- Charted vitals of each stay in one ordered pass, cut where more than two hours lie between records.
WITH charted AS (
    SELECT DISTINCT obs_id, patientunitstayid, "offset", nursingchartcelltypevalname AS vital, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS v
    FROM observations
    WHERE patientunitstayid IS NOT NULL AND isfinite("offset")
),
records AS (
    SELECT *, "offset" - lag("offset") OVER (PARTITION BY patientunitstayid ORDER BY "offset", obs_id) AS gap
    FROM charted WHERE v IS NOT NULL AND vital IN ('GCS Total', 'Heart Rate', 'Invasive BP Diastolic', 'Invasive BP Mean', 'Invasive BP Systolic', 'Non-Invasive BP Diastolic', 'Non-Invasive BP Mean', 'Non-Invasive BP Systolic', 'O2 Saturation', 'Respiratory Rate')
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > 120) OVER (PARTITION BY patientunitstayid ORDER BY "offset", obs_id) AS episode FROM records
)
SELECT patientunitstayid, min("offset") + 0.0 AS start_offset, max("offset") + 0.0 AS end_offset, count(*) AS n_records,
    max(gap) FILTER (WHERE gap > 120) AS gap_minutes
FROM numbered GROUP BY patientunitstayid, episode
