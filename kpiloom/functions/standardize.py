"""Standardisers for raw feed values.

Raw columns arrive either typed (inferred at ingest) or as text. Each converter
accepts both: a typed column is cast, a text column is parsed strictly so that
junk such as 'n/a', '-', '' or '1,234.5' becomes NULL instead of failing the job
or being half-parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

# White space that surrounds a value and is ignored when parsing numbers and
# dates: ASCII white space, Unicode separators (no-break spaces included) and NEL.
WHITE = r"[\s\p{Z}\x{85}]"

# A decimal number with optional sign, fraction and exponent, as the whole text.
DECIMAL_NUMBER = rf"^{WHITE}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){WHITE}*$"

# An ISO calendar date: yyyy-mm-dd, or yyyy-mm / yyyy meaning the first day.
ISO_DATE = rf"^{WHITE}*(\d{{4}}(?:-\d{{2}}(?:-\d{{2}})?)?){WHITE}*$"


def trim_spaces(col: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def trim_lower(col: Column | str) -> Column:
    """Trim spaces, then lower-case (e-mail addresses, yes/no answers)."""
    return F.lower(trim_spaces(col))


def strip_white(col: Column | str) -> Column:
    """Remove every kind of surrounding white space (tabs, no-break spaces too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{WHITE}+|{WHITE}+$", "")


def key_text(col: Column | str) -> Column:
    """A key as its decimal text (bigint 100001 -> '100001'); text keys pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def as_double(col: Column | str, data_type: DataType) -> Column:
    """Convert to double: numbers are cast, text must be a whole decimal number."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, StringType):
        return F.regexp_extract(c, DECIMAL_NUMBER, 1).try_cast("double")
    if isinstance(data_type, NumericType):
        return c.cast("double")
    return c.try_cast("double")


def as_date(col: Column | str, data_type: DataType) -> Column:
    """Convert to date: dates pass, text must be an existing ISO date, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, DateType):
        return c
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    if isinstance(data_type, StringType):
        return F.regexp_extract(c, ISO_DATE, 1).try_cast("date")
    return c.try_cast("date")
