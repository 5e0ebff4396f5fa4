-- Measure names equal to a listed name only after ignoring case and spaces.
WITH names AS (
    SELECT 'lab' AS source, labname AS name, patientunitstayid FROM observations WHERE labname IS NOT NULL
    UNION ALL
    SELECT 'vital', nursingchartcelltypevalname, patientunitstayid FROM observations WHERE nursingchartcelltypevalname IS NOT NULL
),
listed(source, name) AS (VALUES ('lab', 'glucose'), ('lab', 'pH'), ('vital', 'GCS Total'), ('vital', 'Heart Rate'), ('vital', 'Invasive BP Diastolic'), ('vital', 'Invasive BP Mean'), ('vital', 'Invasive BP Systolic'), ('vital', 'Non-Invasive BP Diastolic'), ('vital', 'Non-Invasive BP Mean'), ('vital', 'Non-Invasive BP Systolic'), ('vital', 'O2 Saturation'), ('vital', 'Respiratory Rate'))
SELECT n.source, n.name AS raw_name, l.name AS listed_name, count(*) AS n_rows
FROM names n
JOIN listed l ON n.source = l.source AND lower(replace(n.name, ' ', '')) = lower(replace(l.name, ' ', ''))
WHERE n.name <> l.name
GROUP BY n.source, n.name, l.name
