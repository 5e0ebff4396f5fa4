-- Row count, value count and mean per stay, source and measure name.
WITH entries AS (
    SELECT patientunitstayid, 'lab' AS source, labname AS name, labresult AS value
    FROM observations
    WHERE patientunitstayid IS NOT NULL AND labname IS NOT NULL
    UNION ALL
    SELECT patientunitstayid, 'vital', nursingchartcelltypevalname, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END
    FROM observations
    WHERE patientunitstayid IS NOT NULL AND nursingchartcelltypevalname IS NOT NULL
)
SELECT patientunitstayid, source, name, count(*) AS n_rows, count(value) AS n_values, avg(value) AS mean_value
FROM entries
GROUP BY patientunitstayid, source, name
