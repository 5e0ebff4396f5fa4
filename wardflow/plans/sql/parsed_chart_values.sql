-- Each vital-sign record's chart text as a number, or null with the reason.
WITH records AS (
    SELECT DISTINCT obs_id, patientunitstayid, nursingchartcelltypevalname AS name, nursingchartvalue AS raw
    FROM observations
    WHERE nursingchartcelltypevalname IS NOT NULL
),
parsed AS (SELECT *, CASE WHEN regexp_full_match(trim(raw, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(raw, ' ') AS DOUBLE)) THEN TRY_CAST(trim(raw, ' ') AS DOUBLE) END AS value FROM records)
SELECT obs_id, patientunitstayid, name, raw, value,
       CASE WHEN value IS NOT NULL THEN 'number'
            WHEN raw = 'Unable to score due to medication' THEN 'sentinel'
            WHEN raw IS NULL OR trim(raw, ' ') = '' THEN 'missing'
            ELSE 'text' END AS status
FROM parsed
