-- Observed stays without a discharge status.
SELECT o.patientunitstayid, count(*) AS n_rows
FROM observations o
WHERE o.patientunitstayid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM outcomes x WHERE x.patientunitstayid = o.patientunitstayid)
GROUP BY o.patientunitstayid
