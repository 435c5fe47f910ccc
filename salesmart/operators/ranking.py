"""Top-k with deterministic tie breaking.

Ties are always broken by the listed keys, never by input order, so results
do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column]


def top_k(df: DataFrame, k: int, order: OrderSpec, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the rank window then runs over those
    ``k`` rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
