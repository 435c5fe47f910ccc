"""Collapsing re-sent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows with equal keys are exact copies.

    A hash shuffle on the key; row ids are uniformly spread, so no task gets
    a hot group.
    """
    return df.dropDuplicates([key])
