"""Column expressions: each function takes and returns pyspark ``Column`` objects
built only from Spark's native functions, so they run inside whole-stage codegen."""

from kpiloom.functions.measures import (
    calendar_columns,
    clamp,
    completion_rate,
    inclusive_days,
    on_target,
    total_cost,
    tri_state,
    utc_date,
    variance_pct,
)
from kpiloom.functions.standardize import (
    DECIMAL_NUMBER,
    ISO_DATE,
    as_date,
    as_double,
    key_text,
    strip_white,
    trim_lower,
    trim_spaces,
)

__all__ = [
    "DECIMAL_NUMBER",
    "ISO_DATE",
    "as_date",
    "as_double",
    "calendar_columns",
    "clamp",
    "completion_rate",
    "inclusive_days",
    "key_text",
    "on_target",
    "strip_white",
    "total_cost",
    "tri_state",
    "trim_lower",
    "trim_spaces",
    "utc_date",
    "variance_pct",
]
