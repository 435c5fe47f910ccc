"""String predicates and normalisation of country spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def present(col: Column | str) -> Column:
    """Not null and not the empty string; white space is not trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)


def equal_ignore_case(a: Column | str, b: Column | str) -> Column:
    """Case-insensitive equality of two names."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.upper(ca) == F.upper(cb)


def fold_spelling(value: str | None) -> str | None:
    """Unicode NFC, outer white space removed, case-folded."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


def _spelling_key_udf():
    # Built inside a function so the UDF is shipped to Python workers by
    # value and needs no import of this package there.
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(
            lambda v: None if v is None else ud.normalize("NFC", v).strip().casefold())

    return F.pandas_udf(fold, T.StringType())


def spelling_key(col: Column | str) -> Column:
    """Vectorised :func:`fold_spelling` as a column expression.

    Spark has no Unicode normalisation or full case folding, so this runs in
    Python (Arrow batches); callers apply it to distinct values only, never
    per sale.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _spelling_key_udf()(c)
