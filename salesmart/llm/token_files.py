"""Count the documents and tokens of flat token files.

Such a file is one row of fixed-width token ids, documents ending with a
separator id, and no index.  Tasks read ranges of the files and search them
for the separator.  A prefix scan over the ranges' few figures -- how many
documents ended, and where the last one did -- then gives each document its
number and its start, also where it spans ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators import checkpointed

# Tokens searched in one range.
BLOCK_TOKENS = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a file's address, as Spark or Arrow writes it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def document_ends(tokens: np.ndarray, first: int, separator: int, last_range: bool) -> np.ndarray:
    """Positions in the file at which documents end; text after the last separator ends with the file."""
    ends = np.flatnonzero(tokens == separator) + first
    if last_range and len(tokens) and tokens[-1] != separator:
        ends = np.append(ends, first + len(tokens))
    return ends


def count_document_tokens(files: DataFrame, separator: int, width: str = "uint16", path_col: str = "path",
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every document in the files: ``path``, ``document`` (from 0), ``first_token`` and ``n_tokens``.

    The separator isn't counted, so two in a row enclose a document of 0
    tokens.  Empty files have no documents; null paths are left out, and a
    path that is listed twice is read once.  ``width`` is the ids' numpy
    type, lowest byte first.
    """
    size = np.dtype(width).itemsize
    paths = files.select(F.col(path_col).alias("path")).dropna().distinct()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [store.get_file_info(name).size // size for store, name in map(open_store, batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(found, pa.int64())], ["path", "tokens"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, total in zip(*(column.to_pylist() for column in batch.columns)):
                first = block * block_tokens
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(size * min(block_tokens, total - first), size * first)
                ends = document_ends(np.frombuffer(data, np.dtype(width).newbyteorder("<")), first, separator,
                                     first + block_tokens >= total)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block]), pa.array([ends], pa.list_(pa.int64()))],
                                                 ["path", "block", "ends"])

    ranges = (paths.mapInArrow(measure, "path string, tokens long").where("tokens > 0")
              .select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"),
                      "tokens").repartition("path", "block"))
    found = checkpointed(ranges.mapInArrow(search, "path string, block long, ends array<long>"), "document-ends")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ended = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = ended.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                           F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_since"))
    starts = F.concat(F.array("open_since"), F.transform(F.slice("ends", 1, F.size("ends") - 1), lambda end: end + 1))
    return (found.where(F.size("ends") > 0).join(carried, ["path", "block"])
            .select("path", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
            .select("path", (F.col("documents") + F.col("pos")).alias("document"), F.col("col.start").alias("first_token"),
                    (F.col("col.end") - F.col("col.start")).alias("n_tokens")))


def name_documents(counts: DataFrame, order: DataFrame) -> DataFrame:
    """The counted documents with the ids that ``order`` (``path, document, id``) gives to them.

    Writers of token files know which document they wrote at which place of a
    file.  A listed document that its file doesn't hold has a null
    ``n_tokens``, which tells of a file cut short; one that isn't listed has a
    null ``id``.
    """
    return counts.join(order.select("path", "document", "id"), ["path", "document"], "full")
