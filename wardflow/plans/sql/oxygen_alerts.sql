-- Alerts of three low oxygen readings in a row, and of an hour without a reading, over all records at once.
WITH readings AS (
    SELECT DISTINCT obs_id, patientunitstayid, loaded_at, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS v
    FROM observations WHERE patientunitstayid IS NOT NULL AND nursingchartcelltypevalname = 'O2 Saturation'
),
followed AS (
    SELECT *, lead(loaded_at) OVER w AS next_at, count(*) FILTER (WHERE v >= 92) OVER w AS run
    FROM readings WHERE v IS NOT NULL WINDOW w AS (PARTITION BY patientunitstayid ORDER BY loaded_at, obs_id)
),
low AS (
    SELECT *, row_number() OVER (PARTITION BY patientunitstayid, run ORDER BY loaded_at, obs_id) AS n FROM followed WHERE v < 92
)
SELECT obs_id, 'low' AS alert, patientunitstayid, loaded_at AS raised_at FROM low WHERE n = 3
UNION ALL
SELECT obs_id, 'silent', patientunitstayid, loaded_at + INTERVAL 1 HOUR FROM followed
WHERE coalesce(next_at, (SELECT max(loaded_at) FROM observations)) > loaded_at + INTERVAL 1 HOUR
