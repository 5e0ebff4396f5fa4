"""Category lookups expressed as Spark map literals.

The lookup tables are tiny and fixed, so they are inlined into the plan as
map literals instead of being joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow import presets


def squeeze(c: str | Column) -> Column:
    """Lower case with every space removed, so 'African American' matches 'africanamerican'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, " ", ""))


def lookup_code(c: str | Column, codes: Mapping[str, int], default: int | None) -> Column:
    """The integer code of a squeezed text, or `default` when it is not listed or null."""
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))
    found = F.try_element_at(table, squeeze(c))
    if default is None:
        return found.cast("int")
    return F.coalesce(found, F.lit(default)).cast("int")


def ethnicity_code(c: str | Column = "ethnicity") -> Column:
    """Ethnicity as 0-4, and 5 for anything else, '' or null."""
    return lookup_code(c, presets.ETHNICITY_CODES, presets.ETHNICITY_OTHER)


def assessment_code(c: str | Column = "cellattributevalue") -> Column:
    """Capillary refill result as 0-4, or null when it is not one of the listed results."""
    return lookup_code(c, presets.ASSESSMENT_CODES, None)
