"""What every column of both sources holds: gaps, distinct values, skew and range.

Each table is read twice, whatever its number of columns: once for counts and
ranges, and once to count its values, where equal ones are combined in each
task before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources import SOURCE_SCHEMAS, Sources


def profile_table(name: str, rows: DataFrame) -> DataFrame:
    """One row per column of ``rows``; every stored row counts, re-sent copies too.

    Values are compared as stored, and numbers, times and strings are ordered
    as such before they are written as text.
    """
    text = {f.name for f in rows.schema if isinstance(f.dataType, T.StringType)}
    measures = [F.count(F.lit(1)).alias("row_count")]
    for at, column in enumerate(rows.columns):
        blank = F.col(column).rlike(r"(?U)\A\s*\z") if column in text else F.lit(False)
        measures.append(F.struct(F.count(column).alias("filled"), F.count_if(blank).alias("blanks"),
                                 F.min(column).cast("string").alias("least"), F.max(column).cast("string").alias("most")).alias(f"c{at}"))
    told = [F.struct(F.lit(column).alias("column_name"), F.col("row_count"), (F.col("row_count") - F.col(f"c{at}.filled")).alias("nulls"),
                     F.col(f"c{at}.blanks").alias("blanks"), F.col(f"c{at}.least").alias("min_value"), F.col(f"c{at}.most").alias("max_value"))
            for at, column in enumerate(rows.columns)]
    ranges = rows.agg(*measures).select(F.inline(F.array(*told)))

    values = [F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")) for column in rows.columns]
    counts = (rows.select(F.inline(F.array(*values))).where("value IS NOT NULL").groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("column_name")
              .agg(F.count(F.lit(1)).alias("distinct_values"), F.max("n").alias("top_rows")))
    zero = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return ranges.join(counts, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "nulls", "blanks", zero("distinct_values"), zero("top_rows"),
        "min_value", "max_value")


def profile_sources(src: Sources) -> DataFrame:
    """:func:`profile_table` of all source tables."""
    return reduce(DataFrame.unionByName, [profile_table(name, src.table(name)) for name in SOURCE_SCHEMAS])


# What profile_sources returns, over the source tables.
PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT({field.name}) AS nulls,
       {f"COUNT(*) FILTER (regexp_full_match({field.name}, '[[:space:]]*'))" if field.dataType.simpleString() == "string" else 0} AS blanks,
       COUNT(DISTINCT {field.name}) AS distinct_values,
       (SELECT COALESCE(MAX(n), 0) FROM (SELECT COUNT({field.name}) AS n FROM {table} GROUP BY {field.name})) AS top_rows,
       CAST(MIN({field.name}) AS VARCHAR) AS min_value, CAST(MAX({field.name}) AS VARCHAR) AS max_value
FROM {table}""" for table, schema in SOURCE_SCHEMAS.items() for field in schema)
