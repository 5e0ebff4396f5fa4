-- Exact AUC of each stored run within each coded ethnicity group.
WITH pairs AS (
    SELECT DISTINCT s.run_id, s.patientunitstayid, s.score, CAST(x.hospitaldischargestatus AS INTEGER) AS label
    FROM model_scores s JOIN outcomes x USING (patientunitstayid)
    WHERE s.score IS NOT NULL
),
admission AS (
    SELECT * FROM observations WHERE patientunitstayid IS NOT NULL AND (admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL OR unitvisitnumber IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY obs_id) = 1
),
grouped AS (
    SELECT p.*, coalesce(CASE lower(replace(a.ethnicity, ' ', '')) WHEN 'caucasian' THEN 0 WHEN 'hispanic' THEN 1 WHEN 'asian' THEN 2 WHEN 'africanamerican' THEN 3 WHEN 'nativeamerican' THEN 4 ELSE 5 END, 5) AS ethnicity_code
    FROM pairs p LEFT JOIN admission a USING (patientunitstayid)
),
classes AS (
    SELECT run_id, ethnicity_code, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
    FROM grouped GROUP BY run_id, ethnicity_code
),
wins AS (
    SELECT p.run_id, p.ethnicity_code, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
    FROM grouped p JOIN grouped n ON p.run_id = n.run_id AND p.ethnicity_code = n.ethnicity_code
    WHERE p.label = 1 AND n.label = 0
    GROUP BY p.run_id, p.ethnicity_code
)
SELECT c.run_id, CAST(c.ethnicity_code AS INTEGER) AS ethnicity_code, c.n_pos, c.n_neg, CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN CAST(w.w / (c.n_pos * c.n_neg) AS DOUBLE) END AS auc
FROM classes c LEFT JOIN wins w USING (run_id, ethnicity_code)
