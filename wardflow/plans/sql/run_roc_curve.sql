-- Exact ROC curve of each stored run with thinning flags.
WITH pairs AS (
    SELECT DISTINCT s.run_id, s.patientunitstayid, s.score, CAST(x.hospitaldischargestatus AS INTEGER) AS label
    FROM model_scores s JOIN outcomes x USING (patientunitstayid)
    WHERE s.score IS NOT NULL
),
counts AS (
    SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM pairs GROUP BY run_id, score
),
classes AS (SELECT run_id, sum(pos) AS n_pos, sum(neg) AS n_neg FROM counts GROUP BY run_id),
cum AS (
    SELECT *,
        sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
        sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp,
        row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS r,
        lead(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS next_pos,
        lead(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS next_neg
    FROM counts
)
SELECT c.run_id, CAST(c.score AS DOUBLE) AS threshold,
       CASE WHEN k.n_pos > 0 AND k.n_neg > 0 THEN c.fp / k.n_neg END AS fpr,
       CASE WHEN k.n_pos > 0 AND k.n_neg > 0 THEN c.tp / k.n_pos END AS tpr,
       (c.r = 1 OR c.next_pos IS NULL OR c.next_pos <> c.pos OR c.next_neg <> c.neg) AS kept
FROM cum c JOIN classes k USING (run_id)
UNION ALL
SELECT run_id, CAST('Infinity' AS DOUBLE),
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN 0.0 END,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN 0.0 END,
       true
FROM classes
