-- Typed values of each stay's earliest admission row and its number of admission records.
WITH admission AS (
    SELECT * FROM observations
    WHERE patientunitstayid IS NOT NULL AND (admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL OR unitvisitnumber IS NOT NULL)
),
earliest AS (
    SELECT * FROM admission
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY obs_id) = 1
),
records AS (
    SELECT patientunitstayid, count(DISTINCT obs_id) AS n_admission_rows
    FROM admission GROUP BY patientunitstayid
)
SELECT e.patientunitstayid, e.obs_id, e.unitvisitnumber, e.admissionweight, e.admissionheight,
       e.age, e.ethnicity, e.gender, r.n_admission_rows
FROM earliest e JOIN records r USING (patientunitstayid)
