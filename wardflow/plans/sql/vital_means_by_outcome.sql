-- Average per-stay vital means by discharge status.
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
),
labelled AS (
    SELECT w.*, CAST(x.hospitaldischargestatus AS INTEGER) AS hospitaldischargestatus
    FROM wide w JOIN outcomes x USING (patientunitstayid)
),
long AS (
    SELECT hospitaldischargestatus, 'gcs_total_avg' AS vital, gcs_total_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'heart_rate_avg' AS vital, heart_rate_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'invasive_bp_diastolic_avg' AS vital, invasive_bp_diastolic_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'invasive_bp_mean_avg' AS vital, invasive_bp_mean_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'invasive_bp_systolic_avg' AS vital, invasive_bp_systolic_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'non_invasive_bp_diastolic_avg' AS vital, non_invasive_bp_diastolic_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'non_invasive_bp_mean_avg' AS vital, non_invasive_bp_mean_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'non_invasive_bp_systolic_avg' AS vital, non_invasive_bp_systolic_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'o2_saturation_avg' AS vital, o2_saturation_avg AS v FROM labelled
    UNION ALL
    SELECT hospitaldischargestatus, 'respiratory_rate_avg' AS vital, respiratory_rate_avg AS v FROM labelled
)
SELECT hospitaldischargestatus, vital, count(v) AS n_stays, avg(v) AS mean_of_means
FROM long GROUP BY hospitaldischargestatus, vital
