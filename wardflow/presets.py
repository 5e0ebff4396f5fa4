"""Clinical vocabulary shared by every job.

The names and codes here decide which rows count, so they are kept in one
place and passed to the operators as arguments.
"""

from __future__ import annotations

# Entity key: one ICU unit stay.
KEY = "patientunitstayid"

# Source record id, in load order; copies of one record share it.
RECORD_ID = "obs_id"

# Label column of the outcomes table.
LABEL = "hospitaldischargestatus"

# Chart text meaning "not scored"; rows carrying it are dropped before reshaping.
SENTINEL = "Unable to score due to medication"

# The ten vital signs that are averaged per stay, as charted (exact match).
VITALS = (
    "GCS Total",
    "Heart Rate",
    "Invasive BP Diastolic",
    "Invasive BP Mean",
    "Invasive BP Systolic",
    "Non-Invasive BP Diastolic",
    "Non-Invasive BP Mean",
    "Non-Invasive BP Systolic",
    "O2 Saturation",
    "Respiratory Rate",
)

# The two labs that are averaged per stay, as charted (exact match).
LABS = ("glucose", "pH")

# Admission attributes, in the order the wide table lists them.
ADMISSION_COLUMNS = (
    "unitvisitnumber",
    "admissionweight",
    "admissionheight",
    "age",
    "ethnicity",
    "gender",
)

# Columns whose non-null value marks a row as an admission record.
ADMISSION_MARKERS = (
    "admissionheight",
    "admissionweight",
    "age",
    "ethnicity",
    "gender",
    "unitvisitnumber",
)

# Admission attributes that the feature matrix parses as numbers.
NUMERIC_ADMISSION = ("unitvisitnumber", "admissionweight", "admissionheight", "age")

# Raw age text for the oldest patients, and the number it stands for.
AGE_TOP_TEXT = "> 89"
AGE_TOP_VALUE = "90"

# Fills for empty categorical admission values.
CATEGORY_DEFAULTS = {"ethnicity": "Other/Unknown", "gender": "Male"}

# Categorical columns that become indicator keys, in this order.
CATEGORY_COLUMNS = ("ethnicity", "gender")

# Ethnicity codes of the stay summary; keys are lower-case without spaces.
# Anything else, empty or missing is coded ETHNICITY_OTHER.
ETHNICITY_CODES = {
    "caucasian": 0,
    "hispanic": 1,
    "asian": 2,
    "africanamerican": 3,
    "nativeamerican": 4,
}
ETHNICITY_OTHER = 5

# Capillary refill result codes; keys are lower-case without spaces.
# Other values are ignored.
ASSESSMENT_CODES = {"normal": 0, "<2s": 1, ">2s": 2, "feet": 3, "hands": 4}

# Column names of the 21-column stay summary, one per averaged measure.
SUMMARY_MEASURES = (
    ("lab", "glucose", "glucose_avg"),
    ("lab", "pH", "pH_avg"),
    ("vital", "O2 Saturation", "o2_saturation_avg"),
    ("vital", "Heart Rate", "heart_rate_avg"),
    ("vital", "Non-Invasive BP Diastolic", "ni_bp_dia_avg"),
    ("vital", "Non-Invasive BP Systolic", "ni_bp_sys_avg"),
    ("vital", "Non-Invasive BP Mean", "ni_bp_mean_avg"),
    ("vital", "Respiratory Rate", "respiratory_rate_avg"),
    ("vital", "Invasive BP Diastolic", "invasive_bp_dia_avg"),
    ("vital", "Invasive BP Systolic", "invasive_bp_sys_avg"),
    ("vital", "Invasive BP Mean", "invasive_bp_mean_avg"),
    ("vital", "GCS Total", "gcs_total_avg"),
)

# Texts that mean "no value" in raw CSV exports.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")

# Columns of one raw observation export file.
EXPORT_COLUMNS = (
    "admissionheight",
    "admissionweight",
    "age",
    "cellattributevalue",
    "celllabel",
    "ethnicity",
    "gender",
    "labmeasurenamesystem",
    "labname",
    "labresult",
    "nursingchartcelltypevalname",
    "nursingchartvalue",
    "offset",
    "patientunitstayid",
    "unitvisitnumber",
)

# Export columns that hold numbers.
EXPORT_NUMERIC = ("admissionheight", "admissionweight", "labresult", "offset", "unitvisitnumber")


# Columns that hold a stay's mean of a measure end so.
MEAN_SUFFIX = "_avg"


def vital_column(name: str) -> str:
    """Wide-table column of a vital: lower case, spaces and '-' as '_', then '_avg'."""
    return name.lower().replace(" ", "_").replace("-", "_") + MEAN_SUFFIX


def lab_column(name: str) -> str:
    """Column of a lab mean: the lower-cased name plus '_avg'."""
    return name.lower() + MEAN_SUFFIX


VITAL_COLUMNS = tuple(vital_column(v) for v in VITALS)
NUMERIC_FEATURES = NUMERIC_ADMISSION + VITAL_COLUMNS
