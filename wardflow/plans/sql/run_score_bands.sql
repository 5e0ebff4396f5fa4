-- Scores of each run counted in fixed bands by label.
WITH pairs AS (
    SELECT DISTINCT s.run_id, s.patientunitstayid, s.score, CAST(x.hospitaldischargestatus AS INTEGER) AS label
    FROM model_scores s JOIN outcomes x USING (patientunitstayid)
    WHERE s.score IS NOT NULL
)
SELECT run_id,
       CASE WHEN score < 1e-6 THEN 'below_1e-6' WHEN score < 0.5 THEN 'below_0.5' ELSE 'at_least_0.5' END AS band,
       label AS hospitaldischargestatus, count(*) AS n_stays
FROM pairs GROUP BY ALL
