"""Mix the sources of a corpus to target weights by repeating and thinning documents.

Each source has a weight.  The sources share the corpus's whole size by
weight, but none is repeated more than ``max_repeats`` times: what a source
cannot take is shared again among the others, by weight, until no target is
above its limit.  A source's rate is its target over its size; a document is
emitted ``floor(rate)`` times, and once more with a probability equal to the
fraction.  The draw is a hash of the document and a seed, so a rerun, or a
task that runs again, makes the same choice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salesmart.llm.text_arrays import text_slices
from salesmart.operators import checkpointed


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for null."""
    return pa.array(np.concatenate([np.zeros(0, int), *(texts.words().counts() for texts in text_slices(text))]))


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``source`` and ``weight``: the cycle's values dealt to the sources by code point, null last.

    The sort runs over one row for each source, never over documents.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, cycle)),
                          ((F.row_number().over(order) - 1) % len(cycle) + 1).cast("int"))
    return sources.select("source").distinct().select("source", weight.alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Target size of each source.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source``
    and ``weight``, one row for each source.  Sharing the excess again and
    again ends where every source gets ``min(limit, level * weight)`` for
    one common level.  Sources reach their limit in order of limit over
    weight, so running sums in that order give the level directly.  A corpus
    of size 0 has targets of 0.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    weights = weights.select(F.col("source").alias("of_source"), "weight")
    table = (sizes.join(weights, F.col("source").eqNullSafe(F.col("of_source")))
             .select("source", "source_size", "weight", limit.alias("limit"),
                     (limit / F.col("weight")).alias("full_at")))
    order = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    # The first source that is not full at its own level sets the common one; later rows only give less.
    return (table.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def _with_copies(docs: DataFrame, id_col: str, text_col: str, source_col: str,
                 max_repeats: float, seed: int) -> DataFrame:
    """Each input row as a struct ``row``, with its size, its source's figures and its number of copies."""
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        "row", F.col(f"row.`{source_col}`").alias("source"), word_count(F.col(f"row.`{text_col}`")).alias("size"))
    sizes = checkpointed(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    # Written once, so Spark knows the table's true size when it joins: a small one is sent to
    # every task, a large one is joined by shuffle, where adaptive execution splits hot sources.
    targets = checkpointed(source_targets(sizes, cycled_weights(sizes), max_repeats)
                           .withColumnRenamed("source", "of_source"), "source-targets")
    rate = F.when(F.col("source_size") > 0,
                  F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"row.`{id_col}`")), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
            .select("row", "source", "size", "source_size", "target", copies.alias("copies")))


def mixed_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies``, one row for each input row.  Null sources
    form one source.  An empty or null text has size 0 and follows its
    source's rate like any other; in a source of size 0 every rate is 0.
    Repeated rows share their draw, and so do rows with a null id.  Other
    columns of ``docs`` don't matter, whatever their names.
    """
    found = _with_copies(docs, id_col, text_col, source_col, max_repeats, seed)
    return found.select(F.col(f"row.`{id_col}`").alias("id"), "source", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as ``mixed_copies`` says."""
    found = _with_copies(docs, id_col, text_col, source_col, max_repeats, seed).where("copies > 0")
    repeated = found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")
