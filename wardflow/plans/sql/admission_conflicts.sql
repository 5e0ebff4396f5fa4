-- Stays with several admission records and the columns on which they disagree.
WITH records AS (
    SELECT DISTINCT * FROM observations
    WHERE patientunitstayid IS NOT NULL AND (admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL OR unitvisitnumber IS NOT NULL)
),
per_stay AS (
    SELECT patientunitstayid, count(*) AS n_records,
        count(DISTINCT admissionheight) > 1 AS d_admissionheight,
        count(DISTINCT admissionweight) > 1 AS d_admissionweight,
        count(DISTINCT age) > 1 AS d_age,
        count(DISTINCT ethnicity) > 1 AS d_ethnicity,
        count(DISTINCT gender) > 1 AS d_gender,
        count(DISTINCT unitvisitnumber) > 1 AS d_unitvisitnumber
    FROM records
    GROUP BY patientunitstayid
    HAVING count(*) >= 2
)
SELECT patientunitstayid, n_records, list_filter([CASE WHEN d_admissionheight THEN 'admissionheight' END, CASE WHEN d_admissionweight THEN 'admissionweight' END, CASE WHEN d_age THEN 'age' END, CASE WHEN d_ethnicity THEN 'ethnicity' END, CASE WHEN d_gender THEN 'gender' END, CASE WHEN d_unitvisitnumber THEN 'unitvisitnumber' END], lambda x: x IS NOT NULL) AS conflicting_columns
FROM per_stay
