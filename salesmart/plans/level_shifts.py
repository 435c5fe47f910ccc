"""Days on which the level of daily revenue shifts for good.

Days are ranked by revenue, equal days alike, so one exceptional day weighs little and the unit
of money doesn't matter.  A series is cut into levels so that the days' ranks
lie close to their level's mean, with a price for every further level that
grows with how much successive days differ anyway.  The best cut is found
exactly.  A series has one row per calendar day, so it always fits one task.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 28
SHIFTS = "channel string, store_country string, shift_day date, average_before decimal(18,2), average_after decimal(18,2)"


def best_cuts(ranks: np.ndarray, shortest: int = SHORTEST) -> tuple[int, ...]:
    """First places of all levels but the first, at the smallest cost.

    The cost is the sum of squared distances to the level's mean, plus
    ``3 v ln(n)`` for each level, where ``v`` is half the mean squared
    difference of neighbours.  Of equal cuts the one with the fewest levels is
    taken, then the earliest.
    """
    n = len(ranks)
    if n < 2 * shortest:
        return ()
    centred = ranks - ranks.mean()
    total, square = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    price = 1.5 * np.mean(np.diff(ranks) ** 2) * math.log(n)
    equal = 1e-9 * (1 + square[-1])
    cost, levels = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(shortest, n + 1):
        starts = np.concatenate([[0], np.arange(shortest, end - shortest + 1)])
        own = square[end] - square[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        whole = cost[starts] + own + price
        tied = starts[whole <= whole.min() + equal]
        tied = tied[levels[tied] == levels[tied].min()]
        start = min(tied, key=lambda s: (*cuts[s], s)) if len(tied) > 1 else tied[0]
        cost[end], levels[end] = whole[np.searchsorted(starts, start)], levels[start] + 1
        cuts[end] = (*cuts[start], int(start)) if start else ()
    return cuts[n]


def _mean(cents: np.ndarray) -> Decimal:
    """Mean of whole cents as money, half to even."""
    whole, rest = divmod(int(cents.sum()), len(cents))
    return Decimal(whole + (2 * rest > len(cents) or 2 * rest == len(cents) and whole % 2)).scaleb(-2)


def _shifts(days: pa.Table) -> pa.Table:
    days = days.sort_by("date_val")
    cents = days["cents"].to_numpy()
    # Twice the mean rank of equal days: a common factor changes no cut.
    cuts = best_cuts(pc.rank(days["cents"], tiebreaker="min").to_numpy() + pc.rank(days["cents"], tiebreaker="max").to_numpy())
    edges = [0, *cuts, len(days)]
    means = [_mean(cents[a:b]) for a, b in zip(edges, edges[1:])]
    money = pa.decimal128(18, 2)
    return days.select(["channel", "store_country", "date_val"]).take(pa.array(cuts, pa.int64())).rename_columns(
        ["channel", "store_country", "shift_day"]).append_column("average_before", pa.array(means[:-1], money)).append_column(
        "average_after", pa.array(means[1:], money))


def revenue_level_shifts(sales: DataFrame) -> DataFrame:
    """Each level's first day but the first level's, per channel and store country, and per whole channel.

    ``sales`` has ``date_val, store_country, channel, total_revenue``, like the
    report's sales view.  Whole channels have a null ``store_country``.
    """
    cents = F.round(F.col("total_revenue") * 100).cast("long")
    rows = sales.select("date_val", "channel", cents.alias("cents"),
                        F.explode(F.array("store_country", F.lit(None).cast("string"))).alias("store_country"))
    daily = rows.groupBy("channel", "store_country", "date_val").agg(F.sum("cents").alias("cents"))
    return daily.groupBy("channel", "store_country").applyInArrow(_shifts, SHIFTS)
