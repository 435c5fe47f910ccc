"""Cutting lineage between pipeline stages.

A stage is written once as a Parquet table in a work folder under the shared
folder the cluster names (``spark.checkpoint.dir``) and read back.  Later
stages then neither recompute it nor carry its plan, a lost executor costs
only its own tasks, and the stored copy is columnar, so readers prune
columns.  (An eager ``DataFrame.checkpoint`` would compute an unpersisted
frame twice: once to count it and once to write it.)
"""

from __future__ import annotations

import contextlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import shared_dir

# Work tables stored by the job that runs in this context, if it collects them.
_stored: ContextVar[list[str] | None] = ContextVar("stored_work_tables", default=None)


def work_path(df: DataFrame, name: str = "stage") -> str:
    """A fresh path for one stored stage under the shared folder."""
    return f"{shared_dir(df.sparkSession)}/salesmart-work/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it as a work table, return the stored copy."""
    path = work_path(df, name)
    df.write.mode("overwrite").parquet(path)
    if (stored := _stored.get()) is not None:
        stored.append(path)
    # The schema is known, so reading back skips inferring it from the files.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, buckets: int, name: str = "stage") -> DataFrame:
    """Store ``df`` in ``buckets`` files by the hash of ``key`` and return the stored copy.

    Copies with equally many buckets join on ``key`` without a shuffle, as
    often as needed.  Spark keeps the layout in its catalog, but the returned
    frame knows it already, so the catalog's entry goes at once.
    """
    path = work_path(df, name)
    table = f"{name}_{uuid.uuid4().hex}".replace("-", "_")
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table))
    if (stored := _stored.get()) is not None:
        stored.append(path)
    found = df.sparkSession.table(table)
    df.sparkSession.sql(f"DROP TABLE {table}")
    return found


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


@contextlib.contextmanager
def work_tables(spark: SparkSession):
    """Remove, on leaving the block, the work tables stored inside it.

    Only the tables of this job are removed, including those stored by its
    :func:`run_concurrently` tasks; jobs that run beside it keep theirs.  Use
    it around a job whose result no longer reads them, such as a refresh that
    returns counts from the published store.
    """
    created: list[str] = []
    token = _stored.set(created)
    try:
        yield created
    finally:
        _stored.reset(token)
        for path in created:
            _delete(spark, path)


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark actions from several threads and return their results.

    Each callable submits its own job; Spark schedules their stages side by
    side, so small jobs no longer leave most task slots idle.  Results keep
    the order of ``tasks``.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(copy_context().run, t) for t in tasks]
        return [f.result() for f in futures]
