"""Long/wide reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sum(df: DataFrame, rows: Sequence[str], pivot: str, values: Sequence,
              measure: str, names: Sequence[str] | None = None, fill=0) -> DataFrame:
    """Long to wide: one ``measure`` sum per value of ``pivot``, zero-filled.

    The pivot values are passed explicitly, so Spark runs no extra job to
    discover them and an absent value still gets its (zero) column.
    """
    wide = df.groupBy(*rows).pivot(pivot, list(values)).agg(F.sum(measure))
    if names:
        wide = wide.withColumnsRenamed({str(v): n for v, n in zip(values, names)})
    cols = list(names) if names else [str(v) for v in values]
    if fill is not None:
        wide = wide.na.fill(fill, subset=cols) if cols else wide
    return wide
