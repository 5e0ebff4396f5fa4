-- Exact AUC of each stored run, ties counting one half.
WITH pairs AS (
    SELECT DISTINCT s.run_id, s.patientunitstayid, s.score, CAST(x.hospitaldischargestatus AS INTEGER) AS label
    FROM model_scores s JOIN outcomes x USING (patientunitstayid)
    WHERE s.score IS NOT NULL
),
classes AS (
    SELECT run_id, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
    FROM pairs GROUP BY run_id
),
wins AS (
    SELECT p.run_id, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
    FROM pairs p JOIN pairs n ON p.run_id = n.run_id
    WHERE p.label = 1 AND n.label = 0
    GROUP BY p.run_id
)
SELECT c.*, CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN CAST(w.w / (c.n_pos * c.n_neg) AS DOUBLE) END AS auc
FROM classes c LEFT JOIN wins w USING (run_id)
