"""Calendar attributes of sale days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(col: Column | str) -> Column:
    """Calendar date of a timestamp (as written, no time-zone shift) or date text.

    Text that is not a date gives null rather than an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("date")


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Day of month, month, quarter (month / 3 rounded up), year and month name."""
    d = F.col(day) if isinstance(day, str) else day
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
        # Full English month name with a capital initial, e.g. 'January'.
        "month_name": F.date_format(d, "MMMM"),
    }


def period_label(year: Column | str, quarter: Column | str) -> Column:
    """Labels such as ``2021Q3``."""
    y = F.col(year) if isinstance(year, str) else year
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    return F.concat(y.cast("string"), F.lit("Q"), q.cast("string"))


def quarter_index(year: Column | str, quarter: Column | str) -> Column:
    """Consecutive quarter number (``year * 4 + quarter - 1``) for adjacency tests."""
    y = F.col(year) if isinstance(year, str) else year
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    return y * 4 + q - 1


def local_time(value) -> Column:
    """A wall-clock time literal (``timestamp_ntz``), independent of the session time zone.

    Accepts a ``datetime`` or text such as ``'2025-07-01 00:00:00'``.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
