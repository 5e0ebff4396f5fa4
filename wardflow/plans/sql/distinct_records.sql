-- One row per source record.
SELECT DISTINCT * FROM observations
