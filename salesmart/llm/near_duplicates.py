"""Join texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same set count as one class.  Candidates come from a forest of
MinHash signatures: each tree orders the classes by a signature of its own,
and two classes that share a long enough prefix in any tree are candidates.
The prefix starts at the signature's full length and is shortened until a
pair right at the threshold is found with the wanted probability, so the
candidates are as few as that recall allows.

Linked candidates form groups, and within each group every pair is compared
by its true sets.  A large group is cut into blocks, and each pair of blocks
is a task of its own.  Tasks return a count of links for each class and one
link that connects it, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.text_arrays import Texts, mixed, text_slices, window_hashes
from salesmart.operators import checkpointed

WORDS, THRESHOLD, RECALL = 5, 0.8, 0.995
TREES, LONGEST_PREFIX = 32, 12
# Classes compared in one task are at most two blocks of about this many.
BLOCK = 256
_ROWS, _COLUMNS = 4096, 8192


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """Longest prefix by which a pair at the threshold meets in some tree with probability ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - threshold ** length) ** trees >= recall:
            return length
    return 1


def shingle_sets(texts: Texts, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different shingles, sorted, and where each text's begin and end.

    A text with fewer words is one shingle; one without words has none.
    """
    spans = texts.words()
    hashes, counts = spans.hashes(), spans.counts()
    found, first = window_hashes(spans, hashes, words)
    rows = spans.row[first]
    starts = np.cumsum(counts) - counts
    for count in range(1, words):
        short = np.flatnonzero(counts == count)
        whole = np.full(len(short), count, np.uint64)
        for step in range(count):
            whole = mixed(whole + hashes[starts[short] + step])
        found, rows = np.concatenate([found, whole]), np.concatenate([rows, short])
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def set_keys(sets: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A 16-byte key for each set, equal for equal sets; null for empty ones."""
    sums = [np.cumsum(np.concatenate([np.zeros(1, np.uint64), mixed(sets ^ np.uint64(salt))])) for salt in (1, 2)]
    keys = np.column_stack([s[ends[1:]] - s[ends[:-1]] for s in sums]).astype(">u8")
    plain = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(keys.tobytes())])
    return pa.array([k if n else None for k, n in zip(plain.to_pylist(), np.diff(ends))], pa.binary())


def tree_labels(sets: np.ndarray, ends: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """Hash of each set's signature prefix in every tree."""
    factors = np.random.Generator(np.random.PCG64(3)).integers(0, 1 << 31, trees * length, dtype=np.uint32) * 2 + 1
    short = (sets >> np.uint64(32)).astype(np.uint32)
    rows = np.searchsorted(ends, np.arange(len(sets)), side="right") - 1
    least = np.full((len(ends) - 1, len(factors)), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(sets), _ROWS):
        own = rows[at:at + _ROWS]
        cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        part = np.minimum.reduceat(short[at:at + _ROWS, None] * factors, cuts, axis=0)
        least[own[cuts]] = np.minimum(least[own[cuts]], part)
    labels = np.tile(np.arange(trees, dtype=np.uint64), (len(least), 1))
    for step in range(length):
        labels = mixed(labels + least[:, step::length])
    return labels


def _sketched(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                sets, ends = shingle_sets(texts)
                labels = tree_labels(sets, ends, length).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(labels) + 1) * TREES, pa.int32()),
                                                 pa.array(labels.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(texts.first_row, len(texts)), set_keys(sets, ends), lists], ["id", "key", "labels"])

    return source.mapInArrow(
        sketch, f"id {source.schema['id'].dataType.simpleString()}, key binary, labels array<long>")


def linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the pairs of ``left`` and ``right`` sets that are similar enough."""
    every, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(every), _COLUMNS):
        low, high = np.searchsorted(column, [at, at + _COLUMNS])
        present = np.zeros((len(sets), min(_COLUMNS, len(every) - at)), np.float32)
        present[row[low:high], column[low:high] - at] = 1
        shared += present[left] @ present[right].T
    size = np.array([len(s) for s in sets], np.float64)
    return shared / (size[left][:, None] + size[right][None, :] - shared) >= threshold


def _compare(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links between the group's two blocks, or within its one block, as a count and a connecting class each."""
        rows = {row["key"]: row for row in group.select(["key", "block", "copies", "shingles"]).to_pylist()}
        keys = sorted(rows)
        sets = [np.frombuffer(rows[k]["shingles"], np.uint64) for k in keys]
        copies = np.array([rows[k]["copies"] for k in keys])
        block = np.array([rows[k]["block"] for k in keys])
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = np.zeros((len(keys), len(keys)), bool)
        if len(left) and len(right):
            found = linked(sets, left, right, threshold)
            links[np.ix_(left, right)] = found
            links[np.ix_(right, left)] |= found.T
        np.fill_diagonal(links, False)
        root = np.arange(len(keys))
        while True:  # smallest connected class, by its neighbours' so far
            nearest = np.where(links, root[None, :], len(keys)).min(1)
            better = np.minimum(root, nearest)
            better = better[better]
            if (better == root).all():
                break
            root = better
        return pa.table({"key": pa.array(keys, pa.binary()), "links": pa.array(links @ copies, pa.int64()),
                         "near": pa.array([keys[r] for r in root], pa.binary())})
    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``id``, ``class_id`` and ``n_links`` of every row of ``docs``.

    ``n_links`` counts the other rows that are similar enough, copies
    included.  Rows that links connect, directly or through others, share a
    ``class_id``, the smallest id among them.  A null or empty text has no
    shingles and links to nothing, nor do texts of fewer than five words that
    aren't equal.  Repeated rows are copies of each other; a null id never
    names a class unless all its ids are null.
    """
    sketches = checkpointed(_sketched(docs, id_col, text_col, prefix_length(threshold, recall)), "sketches")
    classes = checkpointed(
        sketches.where("key IS NOT NULL").groupBy("key")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("labels").alias("labels")), "text-classes")

    prefixes = classes.select("key", F.explode("labels").alias("label"))
    shared = prefixes.groupBy("label").agg(F.min("key").alias("a"), F.max("key").alias("last")).where("a < last")
    groups = connected_components(
        prefixes.join(shared.select("label", "a"), "label").where("key > a").select("a", F.col("key").alias("b")))
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(sizes, "component")
               .select(F.col("node").alias("key"), "component", "blocks",
                       F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
               .join(classes.select("key", F.col("id").alias("of_id"), "copies"), "key"))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = texts.join(members, F.col("id").eqNullSafe(F.col("of_id"))).select(
        "text", "key", "component", "blocks", "block", "copies")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                sets, ends = shingle_sets(part)
                own = batch.slice(part.first_row, len(part)).drop_columns(["text"])
                own = own.append_column("shingles", pa.array([sets[a:b].tobytes() for a, b in zip(ends, ends[1:])]))
                # An id that stands for several texts also brings the others.
                yield own.filter(pa.array([a == b for a, b in zip(own["key"].to_pylist(), set_keys(sets, ends).to_pylist())]))

    filled = wanted.mapInArrow(
        shingle, "key binary, component binary, blocks int, block int, copies long, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    found = checkpointed(
        filled.select("*", other.alias("other"))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "key", "block", "copies", "shingles")
        .groupBy("component", "low", "high")
        .applyInArrow(_compare(threshold), "key binary, links long, near binary"), "links")

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("near < key").select(F.col("near").alias("a"), F.col("key").alias("b")))
    named = (classes.select("key", "id", "copies").join(joined.withColumnRenamed("node", "key"), "key", "left")
             .select("key", "id", "copies", F.coalesce("component", "key").alias("component"),
                     F.col("component").isNotNull().alias("linked")))
    lowest = named.where("linked").groupBy("component").agg(F.min("id").alias("lowest"))
    # Only classes with links or copies: all other rows are classes of their own.
    table = checkpointed(
        named.where("linked OR copies > 1").join(lowest, "component", "left").join(links, "key", "left")
        .select(F.col("key").alias("of_key"), F.coalesce("lowest", "id").alias("class"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "linked-classes")
    return (sketches.select("id", "key").join(table, F.col("key") == F.col("of_key"), "left")
            .select("id", F.coalesce("class", "id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``docs`` with one row of each class: the smallest id, a null one only if there is no other.

    Rows are told apart by a number of their own, so of rows that repeat an
    id only those go whose text has a near copy that stays.  A row whose text
    is null or empty always stays.
    """
    rows = checkpointed(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    name = F.col("doc")[id_col]
    named = rows.select(F.struct(name.isNull().alias("unnamed"), name.alias("name"), "row").alias("id"),
                        F.col("doc")[text_col].alias("text"))
    found = near_duplicates(named, "id", "text", threshold, recall)
    dropped = checkpointed(found.where("id.row != class_id.row").select("id.row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
