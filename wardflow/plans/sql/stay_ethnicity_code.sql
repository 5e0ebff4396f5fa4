-- Coded ethnicity of each stay's earliest admission row.
WITH admission AS (
    SELECT * FROM observations
    WHERE patientunitstayid IS NOT NULL AND (admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL OR unitvisitnumber IS NOT NULL)
),
earliest AS (
    SELECT * FROM admission
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY obs_id) = 1
)
SELECT patientunitstayid, CAST(CASE lower(replace(ethnicity, ' ', '')) WHEN 'caucasian' THEN 0 WHEN 'hispanic' THEN 1 WHEN 'asian' THEN 2 WHEN 'africanamerican' THEN 3 WHEN 'nativeamerican' THEN 4 ELSE 5 END AS INTEGER) AS ethnicity_code
FROM earliest
