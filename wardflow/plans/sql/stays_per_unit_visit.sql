-- Stays by the unit visit number of their earliest admission row.
WITH admission AS (
    SELECT * FROM observations
    WHERE patientunitstayid IS NOT NULL AND (admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL OR unitvisitnumber IS NOT NULL)
),
earliest AS (
    SELECT * FROM admission
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY obs_id) = 1
)
SELECT unitvisitnumber, count(*) AS n_stays FROM earliest GROUP BY unitvisitnumber
