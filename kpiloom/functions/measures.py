"""Derived measures of the clean layer, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.functions.standardize import trim_lower

# Answers read as yes and as no once trimmed of spaces and lower-cased.
YES_ANSWERS = ("yes", "y", "true", "1")
NO_ANSWERS = ("no", "n", "false", "0")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def variance_pct(actual: Column | str, target: Column | str, reported: Column | str) -> Column:
    """(actual - target) / target * 100 when both exist and target <> 0, else the reported figure.

    Divides by the signed target, so a negative target flips the sign.
    """
    a, t = _c(actual), _c(target)
    computable = a.isNotNull() & t.isNotNull() & (t != 0)
    return F.when(computable, F.try_divide(a - t, t) * 100).otherwise(_c(reported))


def on_target(actual: Column | str, target: Column | str) -> Column:
    """actual >= target; NULL when either side is NULL (higher is better)."""
    return _c(actual) >= _c(target)


def tri_state(answer: Column | str) -> Column:
    """yes/y/true/1 -> true, no/n/false/0 -> false, anything else -> NULL."""
    a = trim_lower(answer)
    return F.when(a.isin(*YES_ANSWERS), F.lit(True)).when(a.isin(*NO_ANSWERS), F.lit(False))


def clamp(value: Column | str, low: float = 0.0, high: float = 10.0) -> Column:
    """Clamp into [low, high], keeping NULL; NaN counts as the highest value."""
    v = _c(value)
    return F.when(v.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), v)))


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start to end, plus one; 0 or negative when reversed."""
    return F.datediff(_c(end), _c(start)) + 1


def completion_rate(completed: Column | str, participants: Column | str) -> Column:
    """completed / participants when participants > 0, else NULL; may exceed 1."""
    p = _c(participants)
    return F.when(p > 0, F.try_divide(_c(completed), p))


def total_cost(participants: Column | str, unit_cost: Column | str) -> Column:
    """participants * unit cost; NULL if either is NULL."""
    return _c(participants) * _c(unit_cost)


def calendar_columns(date: Column | str) -> dict[str, Column]:
    """year, month and the 'yyyy-MM' month label of a date."""
    d = _c(date)
    return {"year": F.year(d), "month": F.month(d), "yyyymm": F.date_format(d, "yyyy-MM")}


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
