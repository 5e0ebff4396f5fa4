-- The twenty stays with the most distinct records and their share.
WITH counts AS (
    SELECT patientunitstayid, count(DISTINCT obs_id) AS n_records
    FROM observations WHERE patientunitstayid IS NOT NULL
    GROUP BY patientunitstayid
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY n_records DESC, patientunitstayid ASC) AS INTEGER) AS rank,
           patientunitstayid, n_records, n_records / sum(n_records) OVER () AS share
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
