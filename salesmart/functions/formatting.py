"""Display formats for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(col: Column | str, prefix: str = "$") -> Column:
    """Whole number with a comma every three digits, e.g. ``$1,234,568``.

    Rounds half-to-even first; a negative value reads ``$-5``; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), F.format_number(F.bround(c, 0), 0))


def verdict(passed: Column) -> Column:
    """``'PASS'`` when the condition holds, ``'FAIL'`` otherwise (null fails)."""
    return F.when(F.coalesce(passed, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL"))
