-- Chart texts that are not numbers, per vital name, with row and stay counts.
SELECT nursingchartcelltypevalname AS name, nursingchartvalue AS raw, count(*) AS n_rows,
       count(DISTINCT patientunitstayid) AS n_stays
FROM observations
WHERE nursingchartcelltypevalname IS NOT NULL AND nursingchartvalue IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END) IS NULL
GROUP BY nursingchartcelltypevalname, nursingchartvalue
