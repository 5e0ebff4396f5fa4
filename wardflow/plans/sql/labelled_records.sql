-- Distinct records of stays with an outcome, with that outcome.
SELECT o.*, CAST(x.hospitaldischargestatus AS INTEGER) AS hospitaldischargestatus
FROM (SELECT DISTINCT * FROM observations) o JOIN outcomes x USING (patientunitstayid)
