-- Labelled stays by status and by whether they have observations.
WITH seen AS (SELECT DISTINCT patientunitstayid FROM observations WHERE patientunitstayid IS NOT NULL),
flagged AS (
    SELECT x.hospitaldischargestatus, s.patientunitstayid IS NOT NULL AS has_observations
    FROM outcomes x LEFT JOIN seen s USING (patientunitstayid)
),
counts AS (SELECT hospitaldischargestatus, has_observations, count(*) AS n_stays FROM flagged GROUP BY ALL)
SELECT hospitaldischargestatus, has_observations, n_stays, n_stays / sum(n_stays) OVER () AS share FROM counts
