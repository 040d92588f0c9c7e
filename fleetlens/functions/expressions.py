"""Column expressions shared by the reports, the ETL and the telemetry jobs.

Everything here builds a JVM-side ``Column``: no Python runs per row, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree in the planar distance the telemetry handlers use.
KM_PER_DEGREE = 111.0

# English day names, Monday first, as ISO weekdays 1 to 7 name them.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals the way NumPy and pandas do.

    ``rint(x * 10^n) / 10^n`` rounds ties to even on the scaled binary value,
    which is what ``Series.round`` computes.
    """
    scale = 10.0 ** places
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def ratio_rounded(num: Column, den: Column, places: int) -> Column:
    """``round(num / den, places)`` half away from zero, NULL on a zero or NULL divisor.

    Works on decimals so the rounding is exact, then returns a double.
    """
    return F.round(decimal_ratio(num, den), places).cast("double")


def decimal_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a decimal with 12 fractional digits; NULL on a zero or NULL divisor.

    The operands are counts or amounts with at most two decimals. They leave room for
    sums up to 10^24 over 10^18.
    """
    return F.try_divide(num.cast("decimal(26,2)"), den.cast("decimal(20,2)"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes from ``start`` to ``end`` as a double (NULL if either is NULL)."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return micros.cast("double") / F.lit(60_000_000.0)


def date_key(ts: Column | str) -> Column:
    """Integer ``YYYYMMDD`` of a date or timestamp."""
    c = col_(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(ts: Column | str) -> Column:
    """Integer ``HHMM`` of a timestamp."""
    c = col_(ts)
    return (F.hour(c) * 100 + F.minute(c)).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(col_(ts)) + 1).cast("int")


def padded_day_name(ts: Column | str) -> Column:
    """English day name right-padded with blanks to 9 characters ('Monday   ')."""
    return F.rpad(F.date_format(col_(ts), "EEEE"), 9, " ")


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Largest whole m with ``start + m months`` (clamped to month end) on or before ``end``.

    0 when ``start`` lies after ``end``; NULL when either is NULL.
    """
    s, e = col_(start), col_(end)
    approx = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    m = F.when(F.add_months(s, approx) > e, approx - 1).otherwise(approx)
    return F.greatest(m, F.lit(0)).cast("int")


def planar_km(a: Column, b: Column) -> Column:
    """``111 * sqrt(dlat^2 + dlon^2)`` between two ``struct<lat, lon>`` points."""
    dlat = a["lat"] - b["lat"]
    dlon = a["lon"] - b["lon"]
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def is_missing_id(c: Column | str) -> Column:
    """A request id counts as missing when it is NULL or 0."""
    x = col_(c)
    return x.isNull() | (x == 0)
