-- Each lab record with the latest value of every vital in the hour before it, by comparing each lab with all values.
WITH charted AS (
    SELECT DISTINCT obs_id, patientunitstayid, "offset", nursingchartcelltypevalname AS vital, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS v
    FROM observations
    WHERE patientunitstayid IS NOT NULL AND isfinite("offset")
),
labs AS (SELECT DISTINCT obs_id, patientunitstayid, labname, labresult, "offset" FROM observations WHERE labname IS NOT NULL)
SELECT l.*,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'GCS Total' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS gcs_total,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'Heart Rate' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS heart_rate,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'Invasive BP Diastolic' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS invasive_bp_diastolic,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'Invasive BP Mean' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS invasive_bp_mean,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'Invasive BP Systolic' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS invasive_bp_systolic,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'Non-Invasive BP Diastolic' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS non_invasive_bp_diastolic,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'Non-Invasive BP Mean' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS non_invasive_bp_mean,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'Non-Invasive BP Systolic' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS non_invasive_bp_systolic,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'O2 Saturation' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS o2_saturation,
    (SELECT arg_max(v, (c."offset", c.obs_id)) FROM charted c WHERE c.patientunitstayid = l.patientunitstayid AND c.vital = 'Respiratory Rate' AND c.v IS NOT NULL AND c."offset" BETWEEN l."offset" - 60 AND l."offset") AS respiratory_rate
FROM labs l
