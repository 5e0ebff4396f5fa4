-- Modal coded capillary refill result per stay (lowest code on ties).
WITH coded AS (
    SELECT patientunitstayid, CASE lower(replace(cellattributevalue, ' ', '')) WHEN 'normal' THEN 0 WHEN '<2s' THEN 1 WHEN '>2s' THEN 2 WHEN 'feet' THEN 3 WHEN 'hands' THEN 4 END AS code
    FROM observations
    WHERE patientunitstayid IS NOT NULL AND cellattributevalue IS NOT NULL
),
counts AS (
    SELECT patientunitstayid, code, count(*) AS n
    FROM coded WHERE code IS NOT NULL
    GROUP BY patientunitstayid, code
)
SELECT patientunitstayid,
       CAST((list(code ORDER BY n DESC, code ASC))[1] AS INTEGER) AS mode_code,
       CAST(sum(n) AS BIGINT) AS n_values
FROM counts
GROUP BY patientunitstayid
