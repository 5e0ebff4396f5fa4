-- Rows and distinct records breaking each data-quality rule.
WITH flags AS (
    SELECT obs_id,
        CAST(coalesce(patientunitstayid IS NULL, false) AS INTEGER) AS null_key,
        CAST(coalesce(nursingchartvalue = 'Unable to score due to medication', false) AS INTEGER) AS sentinel,
        CAST(coalesce(nursingchartvalue IS NOT NULL AND nursingchartvalue <> 'Unable to score due to medication' AND (CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END) IS NULL, false) AS INTEGER) AS unparsed_value,
        CAST(coalesce(nursingchartcelltypevalname IS NOT NULL AND nursingchartcelltypevalname NOT IN ('GCS Total', 'Heart Rate', 'Invasive BP Diastolic', 'Invasive BP Mean', 'Invasive BP Systolic', 'Non-Invasive BP Diastolic', 'Non-Invasive BP Mean', 'Non-Invasive BP Systolic', 'O2 Saturation', 'Respiratory Rate'), false) AS INTEGER) AS unlisted_vital,
        CAST(coalesce(labname IS NOT NULL AND labname NOT IN ('glucose', 'pH'), false) AS INTEGER) AS unlisted_lab,
        CAST(coalesce(labname IS NOT NULL AND labresult IS NULL, false) AS INTEGER) AS null_labresult
    FROM observations
),
per_record AS (
    SELECT obs_id, count(*) AS r, sum(null_key) AS null_key, sum(sentinel) AS sentinel, sum(unparsed_value) AS unparsed_value, sum(unlisted_vital) AS unlisted_vital, sum(unlisted_lab) AS unlisted_lab, sum(null_labresult) AS null_labresult
    FROM flags GROUP BY obs_id
)
    SELECT 'repeated_record' AS rule, CAST(coalesce(sum(r - 1), 0) AS BIGINT) AS n_rows, count(*) FILTER (WHERE r > 1) AS n_records FROM per_record
UNION ALL
    SELECT 'null_key', CAST(coalesce(sum(null_key), 0) AS BIGINT), count(*) FILTER (WHERE null_key > 0) FROM per_record
UNION ALL
    SELECT 'sentinel', CAST(coalesce(sum(sentinel), 0) AS BIGINT), count(*) FILTER (WHERE sentinel > 0) FROM per_record
UNION ALL
    SELECT 'unparsed_value', CAST(coalesce(sum(unparsed_value), 0) AS BIGINT), count(*) FILTER (WHERE unparsed_value > 0) FROM per_record
UNION ALL
    SELECT 'unlisted_vital', CAST(coalesce(sum(unlisted_vital), 0) AS BIGINT), count(*) FILTER (WHERE unlisted_vital > 0) FROM per_record
UNION ALL
    SELECT 'unlisted_lab', CAST(coalesce(sum(unlisted_lab), 0) AS BIGINT), count(*) FILTER (WHERE unlisted_lab > 0) FROM per_record
UNION ALL
    SELECT 'null_labresult', CAST(coalesce(sum(null_labresult), 0) AS BIGINT), count(*) FILTER (WHERE null_labresult > 0) FROM per_record
