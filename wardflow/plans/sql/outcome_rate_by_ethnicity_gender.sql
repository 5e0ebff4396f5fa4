-- Death rate by coded ethnicity and gender with subtotals.
WITH summary AS (
WITH keyed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(nursingchartvalue, ' '), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE)) THEN TRY_CAST(trim(nursingchartvalue, ' ') AS DOUBLE) END AS chart_value,
           CASE lower(replace(cellattributevalue, ' ', '')) WHEN 'normal' THEN 0 WHEN '<2s' THEN 1 WHEN '>2s' THEN 2 WHEN 'feet' THEN 3 WHEN 'hands' THEN 4 END AS code
    FROM observations WHERE patientunitstayid IS NOT NULL
),
per_stay AS (
    SELECT patientunitstayid,
        avg(labresult) FILTER (WHERE labname = 'glucose') AS glucose_avg,
        avg(labresult) FILTER (WHERE labname = 'pH') AS pH_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'O2 Saturation') AS o2_saturation_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Heart Rate') AS heart_rate_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Diastolic') AS ni_bp_dia_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Systolic') AS ni_bp_sys_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Non-Invasive BP Mean') AS ni_bp_mean_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Respiratory Rate') AS respiratory_rate_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Diastolic') AS invasive_bp_dia_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Systolic') AS invasive_bp_sys_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'Invasive BP Mean') AS invasive_bp_mean_avg,
        avg(chart_value) FILTER (WHERE nursingchartcelltypevalname = 'GCS Total') AS gcs_total_avg
    FROM keyed GROUP BY patientunitstayid
),
codes AS (
    SELECT patientunitstayid, code, count(*) AS n FROM keyed WHERE code IS NOT NULL GROUP BY ALL
),
modes AS (
    SELECT patientunitstayid, (list(code ORDER BY n DESC, code ASC))[1] AS mode_code FROM codes GROUP BY ALL
),
earliest AS (
    SELECT * FROM keyed
    WHERE admissionheight IS NOT NULL OR admissionweight IS NOT NULL OR age IS NOT NULL OR ethnicity IS NOT NULL OR gender IS NOT NULL OR unitvisitnumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patientunitstayid ORDER BY obs_id) = 1
)
SELECT
    p.patientunitstayid,
    CAST(x.hospitaldischargestatus AS INTEGER) AS hospitaldischargestatus,
    CAST(m.mode_code AS INTEGER) AS cellattributevalue,
    CAST(CASE lower(replace(e.ethnicity, ' ', '')) WHEN 'caucasian' THEN 0 WHEN 'hispanic' THEN 1 WHEN 'asian' THEN 2 WHEN 'africanamerican' THEN 3 WHEN 'nativeamerican' THEN 4 ELSE 5 END AS INTEGER) AS ethnicity,
    e.gender,
    CAST(e.unitvisitnumber AS DOUBLE) AS unitvisitnumber,
    CAST(e.admissionheight AS DOUBLE) AS admissionheight,
    CAST(e.admissionweight AS DOUBLE) AS admissionweight,
    e.age,
    p.glucose_avg, p.pH_avg, p.o2_saturation_avg, p.heart_rate_avg, p.ni_bp_dia_avg, p.ni_bp_sys_avg, p.ni_bp_mean_avg, p.respiratory_rate_avg, p.invasive_bp_dia_avg, p.invasive_bp_sys_avg, p.invasive_bp_mean_avg, p.gcs_total_avg
FROM per_stay p
LEFT JOIN modes m USING (patientunitstayid)
LEFT JOIN earliest e USING (patientunitstayid)
LEFT JOIN outcomes x USING (patientunitstayid)
),
stays AS (SELECT ethnicity, gender, hospitaldischargestatus FROM summary WHERE hospitaldischargestatus IS NOT NULL),
cube AS (
    SELECT grouping(ethnicity, gender) AS gid, ethnicity, gender, count(*) AS n_stays,
           count(*) FILTER (WHERE hospitaldischargestatus = 1) AS n_died
    FROM stays
    GROUP BY GROUPING SETS ((ethnicity, gender), (ethnicity), (gender), ())
)
SELECT CASE gid WHEN 0 THEN 'ethnicity_gender' WHEN 1 THEN 'ethnicity' WHEN 2 THEN 'gender' ELSE 'all' END AS level,
       ethnicity, gender, n_stays, n_died, n_died / n_stays AS death_rate
FROM cube
