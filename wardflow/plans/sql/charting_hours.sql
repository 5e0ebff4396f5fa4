-- Charted records per stay and hour, late if charted over a day before the latest one loaded earlier.
WITH records AS (
    SELECT DISTINCT obs_id, patientunitstayid, "offset", loaded_at FROM observations WHERE patientunitstayid IS NOT NULL AND isfinite("offset")
),
followed AS (
    SELECT *, max("offset") OVER (PARTITION BY patientunitstayid ORDER BY loaded_at, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM records
)
SELECT patientunitstayid, CAST(floor("offset" / 60) AS BIGINT) AS hour,
    count(*) FILTER (WHERE latest IS NULL OR latest - "offset" <= 1440) AS n_on_time,
    count(*) FILTER (WHERE latest - "offset" > 1440) AS n_late
FROM followed GROUP BY ALL
