-- Outcome rows whose stay never occurs in the observations.
SELECT x.patientunitstayid, x.hospitaldischargestatus
FROM outcomes x
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.patientunitstayid = x.patientunitstayid)
