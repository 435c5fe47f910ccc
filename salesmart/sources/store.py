"""A versioned folder of mart tables.

Layout under the store's root::

    v=<n>-<attempt>/<table>/   one Parquet folder per table that an attempt at version n wrote
    commits/                   one small Parquet file per committed version

Writers put every table of a new version into a folder of their own and then
append one commit row that names it.  Readers resolve the newest committed
version, so they never see a mix of two refreshes, and a writer that stops
halfway leaves only a folder that no commit names.  Everything goes through Spark's
own readers and writers, so the root can be any shared file system.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


COMMIT_SCHEMA = "version int, committed_at timestamp_ntz, folder string"


class MartStore:
    """One writer's or reader's view of a store.

    Every instance writes to folders of its own, and a commit row names the
    folder that holds its version.  Two writers therefore never touch each
    other's files; if both commit one version, the later commit counts.  An
    instance keeps to the folder it first read a version from.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempt = uuid.uuid4().hex
        self._folders: dict[int, str] = {}

    def committed(self) -> DataFrame | None:
        """The commit log as a DataFrame, or None before the first commit."""
        path = f"{self.root}/commits"
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path) if path_exists(self.spark, path) else None

    def latest_version(self, before: int | None = None) -> int | None:
        """The newest committed version (below ``before`` if given), or None."""
        commits = self.committed()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return commits.agg(F.max("version")).first()[0]

    def next_version(self) -> int:
        latest = self.latest_version()
        return 1 if latest is None else latest + 1

    def _own_folder(self, version: int) -> str:
        return f"v={version}-{self._attempt}"

    def write_table(self, version: int, table: str, df: DataFrame) -> DataFrame:
        """Write a table of a version that is not committed yet, and return the stored copy."""
        path = f"{self.root}/{self._own_folder(version)}/{table}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, version: int) -> None:
        """Make what this instance wrote as ``version`` the one readers see."""
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        # Literals need no Python worker, which takes seconds to start on each executor.
        row = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).cast("int").alias("version"),
            F.lit(stamp.isoformat(" ")).cast("timestamp_ntz").alias("committed_at"),
            F.lit(self._own_folder(version)).alias("folder"))
        row.write.mode("append").parquet(f"{self.root}/commits")
        self._folders[version] = self._own_folder(version)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table of ``version`` (default: the newest committed one)."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        if version not in self._folders:
            last = (self.committed().where(F.col("version") == version)
                    .agg(F.max_by("folder", F.struct("committed_at", "folder"))).first()[0])
            if last is None:
                raise FileNotFoundError(f"version {version} was never committed under {self.root}")
            self._folders[version] = last
        return self.spark.read.parquet(f"{self.root}/{self._folders[version]}/{table}")
