"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``, of one type; nulls don't link.
    Every node repeatedly takes the smallest label of its neighbours and
    then that label's own label, so the number of rounds grows with the
    logarithm of the longest path.  Each round is written and read again,
    and labels are reduced before they are shuffled, which keeps nodes with
    very many links harmless.
    """
    links = links.select("a", "b").dropna()
    both = checkpointed(links.union(links.select("b", "a")).distinct(), "links")
    labels = checkpointed(both.groupBy(F.col("a").alias("node"))
                          .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("next"))
        further = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        found = checkpointed(nearer.join(further, "next").select(
            "node", "before", F.least("next", "beyond").alias("component")), "labels")
        labels = found.select("node", "component")
        if found.where("component < before").isEmpty():
            return labels
