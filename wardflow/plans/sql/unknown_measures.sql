-- Lab and vital names outside the listed ones, with row and stay counts.
WITH names AS (
    SELECT 'lab' AS source, labname AS name, patientunitstayid FROM observations WHERE labname IS NOT NULL
    UNION ALL
    SELECT 'vital', nursingchartcelltypevalname, patientunitstayid FROM observations WHERE nursingchartcelltypevalname IS NOT NULL
),
listed(source, name) AS (VALUES ('lab', 'glucose'), ('lab', 'pH'), ('vital', 'GCS Total'), ('vital', 'Heart Rate'), ('vital', 'Invasive BP Diastolic'), ('vital', 'Invasive BP Mean'), ('vital', 'Invasive BP Systolic'), ('vital', 'Non-Invasive BP Diastolic'), ('vital', 'Non-Invasive BP Mean'), ('vital', 'Non-Invasive BP Systolic'), ('vital', 'O2 Saturation'), ('vital', 'Respiratory Rate'))
SELECT n.source, n.name, count(*) AS n_rows, count(DISTINCT n.patientunitstayid) AS n_stays
FROM names n
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.source = n.source AND l.name = n.name)
GROUP BY n.source, n.name
