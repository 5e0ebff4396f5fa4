-- Distinct records per UTC load date and record kind.
WITH records AS (SELECT DISTINCT * FROM observations)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
       CASE WHEN admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL OR unitvisitnumber IS NOT NULL THEN 'admission'
            WHEN labname IS NOT NULL THEN 'lab'
            WHEN nursingchartcelltypevalname IS NOT NULL THEN 'vital'
            WHEN cellattributevalue IS NOT NULL OR celllabel IS NOT NULL THEN 'assessment'
            ELSE 'other' END AS kind,
       count(*) AS n_records
FROM records GROUP BY ALL
