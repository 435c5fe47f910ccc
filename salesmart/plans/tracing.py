"""Find the single sales on which two copies of the sales disagree.

Each side sums up hashes of its sales over ranges of ids.  Wide ranges are
compared first, narrower ones only inside those that differ, and single sales
only in the narrowest ranges left.  Equal stretches therefore cost one pass
that combines map-side, and their sales are never shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import to_day
from salesmart.operators import checkpointed, collapse_copies
from salesmart.sources import Sources

# Ids in a range, as powers of two, from the top of the tree to its leaves.
LEVELS = (20, 13, 6)
SUMS = ["sales", "high", "low"]


def source_sales(src: Sources) -> DataFrame:
    """``channel, sale_id, day, amount`` of every distinct payment and invoice, re-sent copies once."""
    amount = T.DecimalType(12, 2)
    film = collapse_copies(src.film_payment.select("payment_id", "payment_date", "amount"), "payment_id")
    music = collapse_copies(src.music_invoices.select("invoice_id", "invoice_date", "total"), "invoice_id")
    return (film.select(F.lit("film").alias("channel"), F.col("payment_id").alias("sale_id"),
                        to_day("payment_date").alias("day"), F.col("amount").cast(amount).alias("amount"))
            .unionByName(music.select(F.lit("music").alias("channel"), F.col("invoice_id").alias("sale_id"),
                                      to_day("invoice_date").alias("day"), F.col("total").cast(amount).alias("amount"))))


def range_sums(sales: DataFrame) -> DataFrame:
    """Number of sales and sums of both halves of their hashes, per channel and narrowest range of ids."""
    # A null day is hashed as a text of its own, so that it differs from leaving the column out.
    mark = F.xxhash64("sale_id", F.coalesce(F.col("day").cast("string"), F.lit("none")), "amount")
    return sales.groupBy("channel", F.shiftright("sale_id", LEVELS[-1]).alias("range")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.shiftright(mark, 32)).alias("high"),
        F.sum(mark.bitwiseAND(F.lit((1 << 32) - 1))).alias("low"))


def differing_ranges(mine: DataFrame, theirs: DataFrame) -> DataFrame:
    """``channel`` and ``range`` of the narrowest ranges whose sums differ, or that one side lacks."""
    found = None
    for above, level in zip((None, *LEVELS), LEVELS):
        sides = []
        for side in (mine, theirs):
            if found is not None:
                inside = F.shiftright("range", above - LEVELS[-1])
                side = side.withColumn("parent", inside).join(
                    found.withColumnRenamed("range", "parent"), ["channel", "parent"], "left_semi")
            sides.append(side.groupBy("channel", F.shiftright("range", level - LEVELS[-1]).alias("range"))
                         .agg(*[F.sum(c).alias(c) for c in SUMS]))
        a, b = sides
        both = a.withColumn("sums", F.struct(*SUMS)).drop(*SUMS).join(
            b.withColumn("others", F.struct(*SUMS)).drop(*SUMS), ["channel", "range"], "full")
        found = checkpointed(both.where(~F.col("sums").eqNullSafe(F.col("others"))).select("channel", "range"), "ranges")
    return found


def trace_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row per sale on which ``copy`` disagrees with ``source``.

    Both have ``channel, sale_id, day, amount``; in ``source`` a sale occurs
    once.  ``difference`` is ``missing`` or ``unknown`` for a sale that only
    the source or only the copy has, ``repeated`` if the copy has it several
    times, else ``amount`` or ``day``, in that order.  Two null days are equal.
    """
    source, copy = checkpointed(source, "source-sales"), checkpointed(copy, "copied-sales")
    ranges = differing_ranges(*(checkpointed(range_sums(side), "range-sums") for side in (source, copy)))
    mine, theirs = (side.withColumn("range", F.shiftright("sale_id", LEVELS[-1]))
                    .join(ranges, ["channel", "range"], "left_semi") for side in (source, copy))
    # One of a repeated sale's rows speaks for all.
    theirs = theirs.groupBy("channel", "sale_id").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("day", "amount")).alias("theirs"))
    both = mine.select("channel", "sale_id", F.struct("day", "amount").alias("mine")).join(theirs, ["channel", "sale_id"], "full")
    kind = (F.when(F.col("times").isNull(), "missing").when(F.col("mine").isNull(), "unknown")
            .when(F.col("times") > 1, "repeated")
            .when(~F.col("mine.amount").eqNullSafe(F.col("theirs.amount")), "amount")
            .when(~F.col("mine.day").eqNullSafe(F.col("theirs.day")), "day"))
    return both.withColumn("difference", kind).where(F.col("difference").isNotNull()).select(
        "channel", "sale_id", "difference", F.col("mine.day").alias("source_day"), F.col("theirs.day").alias("copy_day"),
        F.col("mine.amount").alias("source_amount"), F.col("theirs.amount").alias("copy_amount"))
