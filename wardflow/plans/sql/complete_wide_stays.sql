-- Wide-table stays with no null column.
WITH wide_rows AS (
    SELECT *, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS chart_value
    FROM observations
    WHERE patientunitstayid IS NOT NULL
      AND nursingchartvalue IS DISTINCT FROM 'Unable to score due to medication'
),
wide AS (
    SELECT
        patientunitstayid,
        coalesce(string_agg(CAST(unitvisitnumber AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE unitvisitnumber IS NOT NULL), '') AS unitvisitnumber,
        coalesce(string_agg(CAST(admissionweight AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE admissionweight IS NOT NULL), '') AS admissionweight,
        coalesce(string_agg(CAST(admissionheight AS VARCHAR), ', ' ORDER BY obs_id) FILTER (WHERE admissionheight IS NOT NULL), '') AS admissionheight,
        coalesce(string_agg(age, ', ' ORDER BY obs_id) FILTER (WHERE age <> ''), '') AS age,
        coalesce(string_agg(ethnicity, ', ' ORDER BY obs_id) FILTER (WHERE ethnicity <> ''), '') AS ethnicity,
        coalesce(string_agg(gender, ', ' ORDER BY obs_id) FILTER (WHERE gender <> ''), '') AS gender,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'GCS Total') AS gcs_total_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Heart Rate') AS heart_rate_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Diastolic') AS invasive_bp_diastolic_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Mean') AS invasive_bp_mean_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Systolic') AS invasive_bp_systolic_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Diastolic') AS non_invasive_bp_diastolic_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Mean') AS non_invasive_bp_mean_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Systolic') AS non_invasive_bp_systolic_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'O2 Saturation') AS o2_saturation_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Respiratory Rate') AS respiratory_rate_avg
    FROM wide_rows
    GROUP BY patientunitstayid
)
SELECT * FROM wide
WHERE patientunitstayid IS NOT NULL
  AND unitvisitnumber IS NOT NULL
  AND admissionweight IS NOT NULL
  AND admissionheight IS NOT NULL
  AND age IS NOT NULL
  AND ethnicity IS NOT NULL
  AND gender IS NOT NULL
  AND gcs_total_avg IS NOT NULL
  AND heart_rate_avg IS NOT NULL
  AND invasive_bp_diastolic_avg IS NOT NULL
  AND invasive_bp_mean_avg IS NOT NULL
  AND invasive_bp_systolic_avg IS NOT NULL
  AND non_invasive_bp_diastolic_avg IS NOT NULL
  AND non_invasive_bp_mean_avg IS NOT NULL
  AND non_invasive_bp_systolic_avg IS NOT NULL
  AND o2_saturation_avg IS NOT NULL
  AND respiratory_rate_avg IS NOT NULL
