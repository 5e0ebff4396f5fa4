-- Distinct stays after the sentinel filter, ranked by first record id.
WITH stays AS (
    SELECT patientunitstayid, min(obs_id) AS first_obs_id, count(*) AS n_rows
    FROM observations
    WHERE patientunitstayid IS NOT NULL AND nursingchartvalue IS DISTINCT FROM 'Unable to score due to medication'
    GROUP BY patientunitstayid
)
SELECT patientunitstayid, first_obs_id, n_rows,
       row_number() OVER (ORDER BY first_obs_id, patientunitstayid) AS seq
FROM stays
