-- Mean glucose and pH result per stay with either lab.
SELECT
    patientunitstayid,
    avg(labresult) FILTER (WHERE labname = 'glucose') AS glucose_avg,
    avg(labresult) FILTER (WHERE labname = 'pH') AS ph_avg
FROM observations
WHERE patientunitstayid IS NOT NULL AND labname IN ('glucose', 'pH')
GROUP BY patientunitstayid
