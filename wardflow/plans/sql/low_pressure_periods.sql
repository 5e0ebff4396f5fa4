-- Runs of low blood pressure readings by window functions, and the vitals charted during each by comparison with all values.
WITH charted AS (
    SELECT obs_id, patientunitstayid, "offset", nursingchartcelltypevalname AS vital, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS v
    FROM observations
    WHERE patientunitstayid IS NOT NULL AND isfinite("offset")
),
readings AS (
    SELECT patientunitstayid, "offset", min(v) AS v FROM charted WHERE vital = 'Non-Invasive BP Mean' AND v IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, lead("offset") OVER w AS next_offset, count(*) FILTER (WHERE v >= 65) OVER w AS run
    FROM readings WINDOW w AS (PARTITION BY patientunitstayid ORDER BY "offset")
),
periods AS (
    SELECT patientunitstayid, min("offset") AS start_offset, arg_max(coalesce(next_offset, 'infinity'::DOUBLE), "offset") AS until,
        count(*) AS n_readings, min(v) AS lowest
    FROM numbered WHERE v < 65 GROUP BY patientunitstayid, run
),
p AS (SELECT patientunitstayid, start_offset, CASE WHEN isfinite(until) THEN until END AS end_offset, n_readings, lowest FROM periods)
SELECT p.*,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'GCS Total' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS gcs_total_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'Heart Rate' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS heart_rate_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'Invasive BP Diastolic' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS invasive_bp_diastolic_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'Invasive BP Mean' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS invasive_bp_mean_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'Invasive BP Systolic' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS invasive_bp_systolic_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'Non-Invasive BP Diastolic' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS non_invasive_bp_diastolic_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'Non-Invasive BP Mean' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS non_invasive_bp_mean_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'Non-Invasive BP Systolic' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS non_invasive_bp_systolic_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'O2 Saturation' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS o2_saturation_avg,
    (SELECT avg(v) FROM charted c WHERE c.patientunitstayid = p.patientunitstayid AND c.vital = 'Respiratory Rate' AND c."offset" >= p.start_offset AND (p.end_offset IS NULL OR c."offset" < p.end_offset)) AS respiratory_rate_avg
FROM p
