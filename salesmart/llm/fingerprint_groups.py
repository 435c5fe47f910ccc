"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints that differ in at most ``d`` bits agree in all of some ``b - d``
of ``b`` blocks of bits.  Each fingerprint therefore goes into one group for
every such choice of blocks, named by the masked bit pattern it has there, and
two that are near meet in at least one.  These patterns are the top of an
index that continues inside each group: members are sorted by Gray rank, which
brings like patterns together, and runs of neighbours get a node that holds
the bits they share, runs of nodes another.  A search goes down from the
group's pattern and adds up the differences on the bits each node fixes anew,
so all members below a node are skipped as soon as the sum is too large.

Tasks return how fingerprints hang together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm.components import connected_components
from salesmart.operators import checkpointed

WORDS, DIFFERING = 4, 4
# Members that a group has on average at most, if fingerprints are evenly spread; a larger one than BLOCK is split.
EVEN_GROUP, BLOCK = 64, 2048
# Nodes below each node of the index, and pairs of fingerprint and node followed at a time.
_FAN, _PAIRS = 16, 1 << 19
_HASHED = 1 << 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, size: int = WORDS) -> int:
    """SimHash of a text's shingles: each bit is set if it is so in over half of their hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    repeated shingles count each time.  Fewer words than a shingle has are one
    shingle; without words the fingerprint is 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = ends - lengths, ends[min(size, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _HASHED):
        hashes = [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[at:at + _HASHED].tolist(), ends[at:at + _HASHED].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def block_masks(count: int, differing: int = DIFFERING) -> list[int]:
    """Masks of which any two fingerprints that differ in at most ``differing`` bits agree in one.

    More blocks make more masks with more bits each.  The fewest are taken
    with which ``count`` evenly spread fingerprints make small groups.
    """
    for blocks in range(differing + 1, 65):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - differing)]
        if count <= EVEN_GROUP << min(m.bit_count() for m in masks) or blocks == 2 * differing:
            return masks
    raise ValueError("differing must be from 0 to 63")


def gray_rank(bits: Column) -> Column:
    """Place of a bit pattern in Gray order, where neighbours differ in one bit."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


class PatternIndex:
    """Index over fingerprints that are sorted by group and Gray rank; one root for each group.

    ``levels`` go from the fingerprints up.  Each has the bits its nodes share
    (``mask``), their values there (``pattern``), the first node below and the
    last fingerprint below.
    """

    def __init__(self, group: np.ndarray, points: np.ndarray):
        self.points = points
        start = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        self.sizes = np.diff(np.append(start, len(group)))
        self.root = np.repeat(np.arange(len(start)), self.sizes)
        ones, zeros, last, count = points, ~points, np.arange(len(points)), self.sizes
        self.levels = [(ones | zeros, ones, None, last)]
        while len(self.levels) == 1 or count.max() > 1:
            first = np.cumsum(count) - count
            place = np.arange(count.sum()) - np.repeat(first, count)
            cut = np.flatnonzero(place % _FAN == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, cut), np.bitwise_and.reduceat(zeros, cut)
            below = np.append(cut, count.sum())
            last, count = last[below[1:] - 1], -(-count // _FAN)
            self.levels.append((ones | zeros, ones, below, last))

    def near(self, differing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of one group that differ in few enough bits, as places, in parts of bounded size."""
        work = np.cumsum(self.sizes[self.root])
        at = 0
        while at < len(work):
            to = max(at + 1, int(np.searchsorted(work, (work[at - 1] if at else 0) + _PAIRS, side="right")))
            yield self._search(np.arange(at, to), differing)
            at = to

    def _search(self, asked: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
        mask, pattern, _, _ = self.levels[-1]
        node = self.root[asked]
        apart = np.bitwise_count((self.points[asked] ^ pattern[node]) & mask[node])
        for (mask, pattern, _, last), (upper, _, below, _) in zip(self.levels[-2::-1], self.levels[:0:-1]):
            fan = below[node + 1] - below[node]
            start = np.repeat(below[node] - np.cumsum(fan) + fan, fan)
            asked, fixed, apart = np.repeat(asked, fan), np.repeat(upper[node], fan), np.repeat(apart, fan)
            node = start + np.arange(len(start))
            apart = apart + np.bitwise_count((self.points[asked] ^ pattern[node]) & mask[node] & ~fixed)
            keep = (apart <= differing) & (last[node] > asked)  # each pair once
            asked, node, apart = asked[keep], node[keep], apart[keep]
        return asked, node


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest connected place of every place, after also linking ``a`` and ``b``."""
    while True:
        low, high = root[a], root[b]
        open_ = low != high
        if not open_.any():
            return root
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, np.maximum(low, high), np.minimum(low, high))
        while (root[root] != root).any():
            root = root[root]


def _hanging_together(group: np.ndarray, points: np.ndarray, differing: int) -> pa.RecordBatch:
    """One link from each fingerprint to the first of its group that it hangs together with."""
    root = np.arange(len(points))
    if len(points):
        for a, b in PatternIndex(group, points).near(differing):
            root = join_roots(root, a, b)
    moved = np.flatnonzero(root != np.arange(len(points)))
    return pa.RecordBatch.from_arrays([pa.array(points[i].view(np.int64)) for i in (moved, root[moved])], ["a", "b"])


def near_fingerprints(points: DataFrame, differing: int = DIFFERING) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints which differ in at most ``differing`` bits.

    ``points`` has different fingerprints in ``fingerprint``.  A group above
    ``BLOCK`` members is dealt into blocks, and each two of its blocks make a
    task's group, so no task holds more than two.
    """
    masks = [F.lit(_signed(m)) for m in block_masks(points.count(), differing)]
    pattern = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(m)) for i, m in enumerate(masks)]
    grouped = points.select("fingerprint", F.explode(F.array(*pattern)).alias("pattern"))
    # Written, so Spark knows how few there are when it joins.
    large = checkpointed(grouped.groupBy("pattern").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
                         .where("blocks > 1"), "large-groups")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own"))
    dealt = (grouped.join(large, "pattern", "left").withColumn("own", own)
             .select("fingerprint", "pattern", "own",
                     F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("int"))).otherwise(other)).alias("other")))
    # Two groups of one hash would only be searched together.
    group = F.xxhash64("pattern", F.least("own", "other"), F.greatest("own", "other"))
    rows = (dealt.select(group.alias("group"), "fingerprint").repartition("group")
            .sortWithinPartitions("group", gray_rank(F.col("fingerprint"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            rest = [np.concatenate([r, batch[i].to_numpy()]) for i, r in enumerate(rest)]
            whole = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
            yield _hanging_together(rest[0][:whole], rest[1][:whole].view(np.uint64), differing)
            rest = [r[whole:] for r in rest]
        yield _hanging_together(rest[0], rest[1].view(np.uint64), differing)

    return rows.mapInArrow(search, "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WORDS,
                       differing: int = DIFFERING) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows link if their fingerprints differ in at most ``differing`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null, empty and blank texts have fingerprint 0 and link like
    any others.  Repeated rows share their fingerprint.  A null id names no
    component, unless all its ids are null.  Other columns don't matter.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), size) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "fingerprint"])

    sketches = checkpointed(
        source.mapInArrow(sketch, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long"), "fingerprints")
    points = checkpointed(sketches.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")), "points")
    joined = connected_components(near_fingerprints(points, differing)).withColumnRenamed("node", "fingerprint")
    named = points.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("n").alias("rows"))
    # Only components of several rows: all other rows name their own.
    table = checkpointed(named.select("fingerprint", "component").join(lowest.where("rows > 1"), "component")
                         .select("fingerprint", "component_id"), "components")
    return (sketches.join(table, "fingerprint", "left")
            .select("id", "fingerprint", F.coalesce("component_id", "id").alias("component_id")))
