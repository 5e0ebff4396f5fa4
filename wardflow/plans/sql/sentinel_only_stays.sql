-- Stays whose every row carries the sentinel chart value.
SELECT patientunitstayid, count(*) AS n_rows
FROM observations
WHERE patientunitstayid IS NOT NULL
GROUP BY patientunitstayid
HAVING count(*) FILTER (WHERE nursingchartvalue IS DISTINCT FROM 'Unable to score due to medication') = 0
