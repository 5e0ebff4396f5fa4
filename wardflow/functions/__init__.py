"""Scalar column expressions: number parsing and category codes."""

from wardflow.functions.codes import assessment_code, ethnicity_code, lookup_code, squeeze
from wardflow.functions.parsing import (
    DECIMAL_PATTERN,
    chart_number,
    decimal_or_null,
    integer_key,
    is_chart_number,
    utc_date,
)

__all__ = [
    "DECIMAL_PATTERN",
    "assessment_code",
    "chart_number",
    "decimal_or_null",
    "ethnicity_code",
    "integer_key",
    "is_chart_number",
    "lookup_code",
    "squeeze",
    "utc_date",
]
