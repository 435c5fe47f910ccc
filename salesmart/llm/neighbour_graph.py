"""Approximate nearest neighbours by a neighbour graph.

NN-descent builds the graph: a neighbour of a neighbour is likely a
neighbour, so in each round every vector introduces its neighbours to each
other, and each keeps the nearest it has met.  The first neighbours come from
sorting the vectors by the nearest of some random pivots.  A query walks the graph
greedily: it keeps the nearest vectors found so far and looks at the
neighbours of those it hasn't followed yet, until none is left.

Equal vectors are one node, so a vector that occurs very often cannot fill
its own neighbourhood; answers name its rows again, smallest ids first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators import checkpointed

# Neighbours kept for each node, and nodes a query keeps in view.
NEIGHBOURS, WIDTH = 30, 200
# The graph is done when a round changes no more than this share of all neighbours.
SETTLED = 0.1
# Longer components are cut to this in the copies that graph and search go by, so that squares stay finite.
_LONGEST = 1e18
# Sets of pivots for the first neighbours, pivots in each, and vectors in a row that are compared at a time.
PIVOT_SETS, PIVOTS, RUN = 4, 256, 256
# Nearest others that a vector learns of from each introduction.
_TOLD = 10
# Distances held at a time.
_CELLS = 1 << 22


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``node`` and ``vector`` of the rows that take part.

    Left out are null ids, and vectors that are null, empty or zero, hold
    null or non-finite parts, or have another length than most.  ``node`` is
    the vector's hash.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = source.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    length = (good.groupBy(F.size("vector").alias("length")).count()
              .orderBy(F.desc("count"), "length").limit(1).select("length"))
    return (good.join(F.broadcast(length), F.size("vector") == F.col("length")).drop("length")
            .withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))  # -0.0 becomes 0.0
            .select("id", F.xxhash64("vector").alias("node"), "vector"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Vectors stored as bytes, as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _nearest_in_groups(group: np.ndarray, node: np.ndarray, reach: np.ndarray, points: np.ndarray,
                       told: int) -> pa.RecordBatch:
    """For each member of each group, up to ``told`` nearest others closer than ``reach``; groups are adjacent rows."""
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    found = [], [], []
    step = max(1, _CELLS // int(sizes.max()) ** 2)
    for at in range(0, len(starts), step):
        own, width = starts[at:at + step], int(sizes[at:at + step].max())
        place = own[:, None] + np.arange(width)
        real = np.arange(width) < sizes[at:at + step, None]
        place = np.where(real, place, own[:, None])
        part = points[place]
        square = (part ** 2).sum(2)
        apart = square[:, :, None] + square[:, None, :] - 2 * part @ part.transpose(0, 2, 1)
        apart[~np.broadcast_to(real[:, None, :], apart.shape) | (node[place][:, :, None] == node[place][:, None, :])] = np.inf
        best = np.argpartition(apart, min(told, width - 1), axis=2)[:, :, :told]
        distance = np.take_along_axis(apart, best, 2)
        keep = (distance < reach[place][:, :, None]) & real[:, :, None]
        g, row, k = np.nonzero(keep)
        found[0].append(node[place[g, row]])
        found[1].append(node[place[g, best[g, row, k]]])
        found[2].append(np.maximum(distance[g, row, k], 0).astype(np.float32))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(f)) for f in found], ["node", "near", "distance"])


def _introduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``group``, ``node``, ``reach`` and ``point``, sorted by group: who is nearest in each group."""
    rest = None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        group = rest["group"].to_numpy()
        whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if whole:
            yield _introduce(rest.slice(0, whole))
            rest = rest.slice(whole)
    if rest is not None and len(rest):
        yield _introduce(rest)


def _introduce(rows: pa.Table) -> pa.RecordBatch:
    return _nearest_in_groups(rows["group"].to_numpy(), rows["node"].to_numpy(), rows["reach"].to_numpy(),
                              _matrix(rows["point"], np.float32), _TOLD)


def _in_a_row(told: int):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted nodes in runs of ``RUN``: who is nearest in each run."""
        for batch in batches:
            if len(batch):
                yield _nearest_in_groups(np.arange(len(batch)) // RUN, batch["node"].to_numpy(),
                                         np.full(len(batch), np.inf), _matrix(batch["point"], np.float32), told)
    return meet


def _nearest(links: DataFrame, owner: str, other: str, count: int) -> DataFrame:
    """The ``count`` nearest different ``other`` of each ``owner``; ties go to the smaller one."""
    once = links.groupBy(owner, other).agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
    rank = F.row_number().over(Window.partitionBy(owner).orderBy("distance", other))
    return once.select("*", rank.alias("rank")).where(F.col("rank") <= count).drop("rank")


def short_points(nodes: DataFrame, seed: int = 11) -> DataFrame:
    """``node`` and ``point``, a single-precision copy of each vector, with its place in each order of the pivots.

    Graph and search go by these copies; only final distances need the
    vectors themselves.
    """
    drawn = nodes.orderBy(F.xxhash64(F.lit(seed), "node"), "node").limit(PIVOT_SETS * PIVOTS).select("vector").collect()
    pivots = [np.array([r["vector"] for r in drawn[i::PIVOT_SETS] or drawn]) for i in range(PIVOT_SETS)]

    def place(vectors: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Number of the nearest pivot, plus a fraction that grows with the distance to it."""
        square = (vectors ** 2).sum(1)[:, None] + (own ** 2).sum(1) - 2 * vectors @ own.T
        nearest = square.argmin(1)
        distance = np.maximum(square[np.arange(len(square)), nearest], 0)
        return nearest + distance / (1 + distance)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"], pa.array([v.tobytes() for v in vectors.clip(-_LONGEST, _LONGEST).astype(np.float32)], pa.binary()),
                     *(pa.array(place(vectors, own)) for own in pivots)],
                    ["node", "point", *(f"along_{i}" for i in range(PIVOT_SETS))])

    return checkpointed(nodes.select("node", "vector").mapInArrow(
        shorten, "node long, point binary, " + ", ".join(f"along_{i} double" for i in range(PIVOT_SETS))), "points")


def build_graph(points: DataFrame, neighbours: int = NEIGHBOURS, settled: float = SETTLED) -> DataFrame:
    """``node``, ``near`` and squared ``distance`` of each node's neighbours; ``points`` comes from ``short_points``.

    Rounds of introductions go on until at most ``settled`` of all neighbours
    are ``new``, so a larger table gets as many rounds as it needs.
    A node that many count as a neighbour meets the nearest of them, two for
    every three neighbours of its own, so no group grows with the data.
    """
    kind = "node long, near long, distance float"
    met = None
    for i in range(PIVOT_SETS):
        row = points.repartitionByRange(f"along_{i}").sortWithinPartitions(f"along_{i}").select("node", "point")
        found = row.mapInArrow(_in_a_row(neighbours), kind)
        met = found if met is None else met.union(found)
    links = checkpointed(_nearest(met.withColumn("new", F.lit(1)), "node", "near", neighbours), "neighbours")
    while (links.agg(F.avg("new")).first()[0] or 0) > settled:
        reach = (links.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("reach"))
                 .select("node", F.when(F.col("n") < neighbours, F.lit(float("inf"))).otherwise(F.col("reach"))
                         .cast("double").alias("reach")))
        known_by = _nearest(links, "near", "node", -(-2 * neighbours // 3))
        groups = (links.select(F.col("node").alias("group"), F.col("near").alias("node"))
                  .union(known_by.select(F.col("near").alias("group"), "node"))
                  .union(links.select(F.col("node").alias("group"), "node")).distinct())
        rows = (groups.join(points.select("node", "point").join(reach, "node"), "node")
                .select("group", "node", "reach", "point").repartition("group").sortWithinPartitions("group"))
        found = rows.mapInArrow(_introduced, kind).withColumn("new", F.lit(1))
        links = checkpointed(_nearest(links.withColumn("new", F.lit(0)).unionByName(found), "node", "near", neighbours), "neighbours")
    return links


def search_graph(queries: DataFrame, points: DataFrame, links: DataFrame, width: int = WIDTH) -> DataFrame:
    """``query`` and ``node`` of the nearest ``width`` nodes that a greedy walk finds.

    ``queries`` has ``query`` and ``start``, the node to begin with, whose
    neighbourhood is looked for.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apart = (_matrix(batch["target"], np.float32)
                         - _matrix(batch["point"], np.float32))
                yield pa.RecordBatch.from_arrays(
                    [batch["query"], batch["node"], pa.array((apart ** 2).sum(1))], ["query", "node", "distance"])

    short = points.select("node", "point")
    targets = checkpointed(queries.join(short, F.col("start") == F.col("node"))
                           .select("query", "start", F.col("point").alias("target")), "targets")

    def measured(pairs: DataFrame) -> DataFrame:
        return (pairs.join(short, "node").join(targets.select("query", "target"), "query")
                .select("query", "node", "target", "point").mapInArrow(measure, "query long, node long, distance float"))

    ways = checkpointed(links.select("node", "near").union(links.select("near", "node")).distinct(), "ways")
    view = targets.select("query", F.col("start").alias("node"), F.lit(0.0).cast("float").alias("distance"),
                          F.lit(False).alias("followed"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "node"))
    while not view.where("NOT followed").isEmpty():
        next_nodes = (view.where("NOT followed").join(ways, "node").select("query", F.col("near").alias("node")).distinct()
                      .join(view.select("query", "node"), ["query", "node"], "left_anti"))
        both = view.withColumn("followed", F.lit(True)).union(measured(next_nodes).withColumn("followed", F.lit(False)))
        view = checkpointed(both.select("*", rank.alias("rank")).where(F.col("rank") <= width).drop("rank"), "view")
    return view.select("query", "node")


def nearest_neighbours(vectors: DataFrame, query_ids: DataFrame, count: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", width: int = WIDTH) -> DataFrame:
    """The ``count`` nearest rows that are found for each queried row, by Euclidean distance.

    ``query_ids`` has one column of ids.  Returns ``query_id``, ``rank`` from
    1, ``id`` and ``distance``; ties go to the smaller id, and a row is never
    its own neighbour.  Rows that ``usable_vectors`` leaves out neither ask
    nor answer.  An id that occurs twice counts once, with its smallest
    vector hash.
    """
    usable = checkpointed(usable_vectors(vectors, id_col, vector_col), "vectors")
    nodes = checkpointed(usable.groupBy("node").agg(F.first("vector").alias("vector")), "nodes")
    owners = usable.groupBy("id").agg(F.min("node").alias("node"))
    order = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    # One more than asked for, as the query's own row may be among them.
    named = checkpointed(owners.select("id", "node", order.alias("place")).where(F.col("place") <= count + 1), "named")
    asked = query_ids.select(F.col(query_ids.columns[0]).alias("id")).distinct()
    queries = checkpointed(owners.join(asked, "id").select(F.col("id").alias("query"), F.col("node").alias("start")), "queries")
    points = short_points(nodes)
    found = search_graph(queries, points, build_graph(points), max(width, count + 1))
    apart = F.zip_with("target", "vector", lambda a, b: (a - b) * (a - b))
    targets = queries.join(nodes.select(F.col("node").alias("start"), F.col("vector").alias("target")), "start")
    exact = (found.join(nodes, "node").join(targets, "query")
             .select("query", "node", F.sqrt(F.aggregate(apart, F.lit(0.0), lambda a, b: a + b)).alias("distance")))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    return (exact.join(named, "node").where("query != id")
            .select(F.col("query").alias("query_id"), rank.alias("rank"), "id", "distance").where(F.col("rank") <= count))
