"""Side-by-side placement of one-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Place one-row frames side by side.

    Every input but the last must be a global aggregate (exactly one row);
    they are joined on a constant key, so the result has as many rows as the
    last input.
    """
    out = frames[0].withColumn("__one", F.lit(1))
    for frame in frames[1:]:
        out = out.join(frame.withColumn("__one", F.lit(1)), "__one", "inner")
    return out.drop("__one")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row of ``df``."""
    return combine_single_rows(one_row, df)
