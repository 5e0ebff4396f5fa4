-- Values more than three times the width of the middle half outside it, per measure.
WITH records AS (SELECT DISTINCT * FROM observations),
measured AS (
    SELECT obs_id, 'admissionheight' AS measure, patientunitstayid, admissionheight AS value FROM records
    UNION ALL SELECT obs_id, 'admissionweight', patientunitstayid, admissionweight FROM records
    UNION ALL SELECT obs_id, labname, patientunitstayid, labresult FROM records WHERE labname IN ('glucose', 'pH')
    UNION ALL SELECT obs_id, nursingchartcelltypevalname, patientunitstayid, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END
    FROM records WHERE nursingchartcelltypevalname IN ('GCS Total', 'Heart Rate', 'Invasive BP Diastolic', 'Invasive BP Mean', 'Invasive BP Systolic', 'Non-Invasive BP Diastolic', 'Non-Invasive BP Mean', 'Non-Invasive BP Systolic', 'O2 Saturation', 'Respiratory Rate')
),
usable AS (SELECT * FROM measured WHERE isfinite(value)),
quartiles AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM usable GROUP BY measure),
bounds AS (SELECT measure, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM quartiles)
SELECT obs_id, measure, patientunitstayid, value, low, high
FROM usable JOIN bounds USING (measure) WHERE low - value > 1e-9 OR value - high > 1e-9
