"""Join helpers: size-checked broadcasts and joins on skewed keys.

Broadcasting is only safe for a side whose size is known to be small.
``broadcast_if_small`` materialises a side once, counts it, and broadcasts it
only under a row limit; above the limit the join stays a shuffle join.  Sides
whose size is not checked here are left to adaptive execution, which measures
shuffle output at runtime and switches to a broadcast join only when it is
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The frame is persisted (memory, spilling to disk) so the count and the
    join read it once; a lost block is recomputed from lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() <= max_rows:
        return F.broadcast(kept)
    return kept


def skew_split_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                    min_share: float = 0.01, key_source: DataFrame | None = None) -> DataFrame:
    """Join ``left`` to ``right`` on ``key`` with the hot keys of ``left`` split off.

    Keys holding at least ``min_share`` of the rows are found with a map-side
    count (there are at most ``1 / min_share`` of them, so the set is
    broadcast).  ``key_source`` -- by default ``left`` -- is where they are
    counted; a cheaper frame with the same key distribution (such as the raw
    key column before deduplication) avoids computing ``left`` an extra time.
    Which keys count as hot only decides the split, never the result.  Rows
    with a hot key join a broadcast of the matching ``right`` rows --
    ``right`` must have one row per key, so that side is bounded too -- and
    the rest take an ordinary shuffle join in which no key is hot.  ``how``
    is ``"inner"`` or ``"left"``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    keys = (left if key_source is None else key_source).select(key)
    total = keys.count()
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    hot = F.broadcast(counts.where(F.col("__n") >= F.lit(max(1.0, total * min_share)))
                      .select(key))
    right_hot = F.broadcast(right.join(hot, key, "left_semi"))
    hot_part = left.join(hot, key, "left_semi").join(right_hot, key, how)
    cold_part = left.join(hot, key, "left_anti").join(right, key, how)
    return hot_part.unionByName(cold_part)


def lookup_join(left: DataFrame, lookup: DataFrame, key: str, key_source: DataFrame | None = None,
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join of ``left`` to a lookup table with one row per ``key``.

    The lookup is broadcast when it has at most ``max_rows`` rows.  A larger
    one is joined with :func:`skew_split_join`, so keys that many rows of
    ``left`` share do not gather in one task.
    """
    if lookup.count() <= max_rows:
        return left.join(F.broadcast(lookup), key, "left")
    return skew_split_join(left, lookup, key, "left", key_source=key_source)
