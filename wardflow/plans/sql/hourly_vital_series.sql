SELECT patientunitstayid, CAST(floor("offset" / 60) AS BIGINT) AS hour,
       avg(v) FILTER (name = 'GCS Total') AS gcs_total_avg,
       avg(v) FILTER (name = 'Heart Rate') AS heart_rate_avg,
       avg(v) FILTER (name = 'Invasive BP Diastolic') AS invasive_bp_diastolic_avg,
       avg(v) FILTER (name = 'Invasive BP Mean') AS invasive_bp_mean_avg,
       avg(v) FILTER (name = 'Invasive BP Systolic') AS invasive_bp_systolic_avg,
       avg(v) FILTER (name = 'Non-Invasive BP Diastolic') AS non_invasive_bp_diastolic_avg,
       avg(v) FILTER (name = 'Non-Invasive BP Mean') AS non_invasive_bp_mean_avg,
       avg(v) FILTER (name = 'Non-Invasive BP Systolic') AS non_invasive_bp_systolic_avg,
       avg(v) FILTER (name = 'O2 Saturation') AS o2_saturation_avg,
       avg(v) FILTER (name = 'Respiratory Rate') AS respiratory_rate_avg
FROM (
  SELECT patientunitstayid, "offset", nursingchartcelltypevalname AS name,
         CASE WHEN regexp_full_match(trim(nursingchartvalue), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(nursingchartvalue) AS DOUBLE) END AS v
  FROM observations
  WHERE patientunitstayid IS NOT NULL AND isfinite("offset")
    AND nursingchartcelltypevalname IN ('GCS Total', 'Heart Rate', 'Invasive BP Diastolic', 'Invasive BP Mean',
      'Invasive BP Systolic', 'Non-Invasive BP Diastolic', 'Non-Invasive BP Mean', 'Non-Invasive BP Systolic',
      'O2 Saturation', 'Respiratory Rate'))
WHERE isfinite(v)
GROUP BY ALL
