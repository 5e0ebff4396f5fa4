-- The four survivors nearest in weight of each stay that ended in death, by comparing it with every survivor of like age.
WITH admissions AS (
    SELECT patientunitstayid, trim(age, ' ') AS age_text, age AS raw_age, CAST(admissionweight AS DOUBLE) AS weight
    FROM observations
    WHERE patientunitstayid IS NOT NULL
      AND (admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL OR unitvisitnumber IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY obs_id) = 1
),
people AS (
    SELECT patientunitstayid AS stay, hospitaldischargestatus AS status, weight,
        CASE WHEN raw_age = '> 89' THEN 90 WHEN regexp_full_match(age_text, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(age_text AS DOUBLE) END AS age
    FROM admissions JOIN outcomes USING (patientunitstayid)
),
usable AS (SELECT * FROM people WHERE isfinite(age) AND isfinite(weight))
SELECT c.stay AS case_stay, s.stay AS control_stay,
    CAST(row_number() OVER (PARTITION BY c.stay ORDER BY abs(round(s.weight - c.weight, 3)), abs(s.age - c.age), s.stay) AS INTEGER) AS match_rank,
    s.age - c.age AS age_difference, round(s.weight - c.weight, 3) AS weight_difference
FROM usable c JOIN usable s ON c.status = 1 AND s.status = 0 AND abs(s.age - c.age) <= 2
QUALIFY match_rank <= 4
