"""Copying the mart into a relational database over JDBC.

Each target table is emptied and reloaded (``overwrite`` with ``truncate``
keeps the table definition) in batches of ``batch_size`` rows per
statement.  Every partition writes in parallel over its own connection, so
the number of write partitions bounds the load on the database.  Target
tables should be created without foreign keys: a referenced table cannot be
truncated, and key checks are run on the mart before export instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_TABLES = ("fact_sales", "fact_customer")


def export_mart_batched(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                        properties: dict[str, str] | None = None, batch_size: int = 1000,
                        max_connections: int = 8) -> DataFrame:
    """Replace each target table's rows with the mart's; return rows found afterwards.

    Dimensions go first, then facts.  Values are bound as statement
    parameters, so names with apostrophes or non-ASCII letters need no
    escaping.  The result is ``table_name, rows_written`` as counted back
    from the database.
    """
    props = dict(properties or {})
    order = [t for t in tables if t not in FACT_TABLES] + [t for t in FACT_TABLES if t in tables]
    for name in order:
        (tables[name].write.format("jdbc")
         .option("url", url).option("dbtable", name)
         .option("numPartitions", str(max_connections))
         .option("truncate", "true")
         .option("batchsize", str(batch_size))
         .options(**props)
         .mode("overwrite").save())
    counts = []
    for name in order:
        read = (spark.read.format("jdbc").option("url", url)
                .option("query", f"SELECT COUNT(*) AS n FROM {name}").options(**props).load())
        counts.append(read.select(F.lit(name).alias("table_name"),
                                  F.col("n").cast("long").alias("rows_written")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int = 8, fetch_size: int = 10000) -> DataFrame:
    """Read a whole table over JDBC, split into parallel range reads on a numeric key.

    Without a partition column the read is a single task, which suits only
    small tables such as dimensions.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).options(**(properties or {})))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
