-- Invalid lines of the raw CSV exports with the first reason each fails.
WITH headers AS (
    SELECT file_name, string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS names
    FROM export_lines WHERE line_no = 1
),
body AS (
    SELECT l.file_name, l.line_no, regexp_replace(l.line, '\r$', '') AS text, h.names
    FROM export_lines l LEFT JOIN headers h USING (file_name)
    WHERE l.line_no > 1
),
split AS (
    SELECT *, regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*') AS well_formed
    FROM body WHERE text <> ''
),
fielded AS (
    SELECT *,
        CASE WHEN well_formed THEN list_transform(
            regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1),
            lambda f: CASE WHEN (CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A')
                           THEN NULL
                           ELSE (CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) END)
        END AS fields
    FROM split
),
mapped AS (
    SELECT file_name, line_no, well_formed,
        coalesce(len(fields) = len(names), false) AS count_ok,
        fields, names
    FROM fielded
),
cols AS (
    SELECT file_name, line_no, well_formed, count_ok,
        CASE WHEN count_ok AND list_position(names, 'admissionheight') > 0 THEN fields[list_position(names, 'admissionheight')] END AS "admissionheight",
        CASE WHEN count_ok AND list_position(names, 'admissionweight') > 0 THEN fields[list_position(names, 'admissionweight')] END AS "admissionweight",
        CASE WHEN count_ok AND list_position(names, 'age') > 0 THEN fields[list_position(names, 'age')] END AS "age",
        CASE WHEN count_ok AND list_position(names, 'cellattributevalue') > 0 THEN fields[list_position(names, 'cellattributevalue')] END AS "cellattributevalue",
        CASE WHEN count_ok AND list_position(names, 'celllabel') > 0 THEN fields[list_position(names, 'celllabel')] END AS "celllabel",
        CASE WHEN count_ok AND list_position(names, 'ethnicity') > 0 THEN fields[list_position(names, 'ethnicity')] END AS "ethnicity",
        CASE WHEN count_ok AND list_position(names, 'gender') > 0 THEN fields[list_position(names, 'gender')] END AS "gender",
        CASE WHEN count_ok AND list_position(names, 'labmeasurenamesystem') > 0 THEN fields[list_position(names, 'labmeasurenamesystem')] END AS "labmeasurenamesystem",
        CASE WHEN count_ok AND list_position(names, 'labname') > 0 THEN fields[list_position(names, 'labname')] END AS "labname",
        CASE WHEN count_ok AND list_position(names, 'labresult') > 0 THEN fields[list_position(names, 'labresult')] END AS "labresult",
        CASE WHEN count_ok AND list_position(names, 'nursingchartcelltypevalname') > 0 THEN fields[list_position(names, 'nursingchartcelltypevalname')] END AS "nursingchartcelltypevalname",
        CASE WHEN count_ok AND list_position(names, 'nursingchartvalue') > 0 THEN fields[list_position(names, 'nursingchartvalue')] END AS "nursingchartvalue",
        CASE WHEN count_ok AND list_position(names, 'offset') > 0 THEN fields[list_position(names, 'offset')] END AS "offset",
        CASE WHEN count_ok AND list_position(names, 'patientunitstayid') > 0 THEN fields[list_position(names, 'patientunitstayid')] END AS "patientunitstayid",
        CASE WHEN count_ok AND list_position(names, 'unitvisitnumber') > 0 THEN fields[list_position(names, 'unitvisitnumber')] END AS "unitvisitnumber"
    FROM mapped
),
checked AS (
    SELECT *,
        CASE WHEN NOT well_formed THEN 'quote'
             WHEN NOT count_ok THEN 'field_count'
             WHEN NOT coalesce(regexp_full_match(patientunitstayid, '[0-9]+(\.0)?'), false) THEN 'key'
             WHEN NOT (("admissionheight" IS NULL OR regexp_full_match("admissionheight", '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AND ("admissionweight" IS NULL OR regexp_full_match("admissionweight", '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AND ("labresult" IS NULL OR regexp_full_match("labresult", '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AND ("offset" IS NULL OR regexp_full_match("offset", '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AND ("unitvisitnumber" IS NULL OR regexp_full_match("unitvisitnumber", '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'))) THEN 'number'
        END AS reason
    FROM cols
)
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
