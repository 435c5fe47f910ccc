"""Strict readers for the source tables.

A source table is read from ``<root>/<table>.parquet`` (a file or a folder of
part files).  Its schema is compared with the declared one before any data is
touched -- names and types must match, nullability is ignored -- so a changed
upstream extract fails fast instead of silently yielding nulls.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Return ``df`` unchanged when it has the declared columns and types."""
    got, want = _shape(df.schema), _shape(declared)
    if got != want:
        raise SchemaMismatch(f"{table}: expected {want}, found {got}")
    return df


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table and check it against its declared schema."""
    df = spark.read.parquet(table_path(root, table))
    return check_schema(df, SOURCE_SCHEMAS[table], table)


class Sources:
    """The twelve source tables of one extract, read lazily and strictly.

    Build from a folder with :meth:`from_root`, or from ready DataFrames
    (for example hand-made fixtures) with :meth:`from_frames`.  Attribute
    access returns the table, e.g. ``sources.film_payment``.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 root: str | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> Sources:
        return cls(spark, root=root)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Sources:
        checked = {name: check_schema(df, SOURCE_SCHEMAS[name], name)
                   for name, df in frames.items()}
        return cls(spark, frames=checked)

    def table(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"source table {name!r} was not supplied")
            self._frames[name] = read_source(self.spark, self.root, name)
        return self._frames[name]

    def derived(self, name: str, build):
        """A frame derived from these tables, built once per ``Sources``.

        Lets several plans share one lookup table (and one size check)
        instead of rebuilding it.
        """
        memo = self.__dict__.setdefault("_derived", {})
        if name not in memo:
            memo[name] = build(self)
        return memo[name]

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Use ``df`` (for example a stored copy) for a derived frame from now on."""
        self.__dict__.setdefault("_derived", {})[name] = df
        return df

    def replace(self, **frames: DataFrame) -> Sources:
        """A copy with some tables swapped, e.g. a payment subset by load time."""
        merged = {name: self.table(name) for name in SOURCE_SCHEMAS
                  if name in self._frames or self.root is not None}
        merged.update(frames)
        return Sources(self.spark, frames=merged, root=self.root)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
