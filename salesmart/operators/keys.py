"""Dense surrogate keys.

Auto-increment keys follow insertion order, which no query fixes; here a key
is the 1-based position of the natural key in a stated order, so a rebuild
from the same data gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_key(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1-based position in ``order`` (ties broken arbitrarily).

    One window over the whole frame, so use it for dimensions only: their
    size is bounded by a domain (calendar days, country names), not by sales.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def grouped_position_key(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Dense 1-based position in ``(group, *order)`` order without a global sort.

    Rows are counted per group value, the running offsets of those counts are
    computed over the (small) per-group table, and each row gets its offset
    plus its position within its group.  The per-group table has one row per
    distinct ``group`` value -- a calendar day for the sales fact -- so it is
    broadcast; the row-level window is partitioned by ``group``.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        group,
        (F.sum("__n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    within = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    offsets = offsets.withColumnRenamed(group, "__group")
    return (df.join(F.broadcast(offsets), F.col(group).eqNullSafe(F.col("__group")), "left")
            .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + within).cast("long"))
            .drop("__offset", "__group"))
