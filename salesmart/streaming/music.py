"""Structured Streaming version of the music daily staging plan.

Invoice headers and invoice lines arrive as two streams in any relative
order, and either may be re-sent in a later batch.  Each micro-batch

1. stores what arrived in a folder of its own, named by the batch;
2. finds the days of the invoices that it adds or changes;
3. recomputes those days from everything that has arrived, copies collapsed,
   and publishes the daily table with their rows replaced.

A batch replayed after a stop rewrites its own folder and sees the same
arrivals, so it publishes the same rows again.  Min and max units are not
additive, hence the recomputation of whole days.  Reads are limited to the
range of touched days and invoice ids, which lets Parquet skip older files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import present, ratio_half_even
from salesmart.operators import checkpointed, work_tables
from salesmart.plans.staging import MEAN, REVENUE
from salesmart.sources.store import MartStore

# What both streams deliver, in one shape; ``kind`` is 'invoice' or 'line'.
EVENT_SCHEMA = ("invoice_id long, invoice_line_id long, customer_id long, sale_day date, "
                "billing_country string, total decimal(10,2), quantity long, kind string")


def music_events(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Both streams in one shape; the columns that a kind lacks are null."""
    heads = invoices.select("invoice_id", F.lit(None).cast("long").alias("invoice_line_id"), "customer_id",
                            F.to_date("invoice_date").alias("sale_day"), "billing_country", "total",
                            F.lit(None).cast("long").alias("quantity"), F.lit("invoice").alias("kind"))
    items = lines.select("invoice_id", "invoice_line_id", "quantity", F.lit("line").alias("kind"))
    return heads.unionByName(items, allowMissingColumns=True)


def music_daily_rows(invoice_rows: DataFrame) -> DataFrame:
    """Daily staging rows from per-invoice rows (non-empty billing country only)."""
    daily = (invoice_rows.where(present("billing_country"))
             .groupBy(F.col("sale_day").alias("trans_date"),
                      F.col("billing_country").alias("store_country"))
             .agg(F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("invoices"),
                  F.sum("units").alias("units"), F.min("units").alias("min_units"),
                  F.max("units").alias("max_units"),
                  F.count_distinct("customer_id").alias("num_customers")))
    return daily.select(
        "trans_date", "store_country", F.col("revenue").cast(REVENUE).alias("total_revenue"),
        ratio_half_even("revenue", "invoices", 2, numerator_scale=2, result_type=MEAN)
        .alias("average_revenue"),
        F.col("units").cast("long").alias("total_units"),
        ratio_half_even("units", "invoices", 2, result_type=MEAN).alias("average_units"),
        F.col("num_customers").cast("long"), F.col("min_units").cast("long"),
        F.col("max_units").cast("long"), F.lit("music").alias("channel"))


def _within(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` lies between the smallest and largest of ``values``."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    return df.where(F.col(column).between(low, high))


class MusicDailySink:
    """Stores each batch's arrivals and recomputes the daily rows of the days they touch."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.events_path = f"{target.rstrip('/')}/events"
        self.store = MartStore(spark, f"{target.rstrip('/')}/daily")

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        (events.write.mode("overwrite").partitionBy("kind")
         .parquet(f"{self.events_path}/batch={batch_id}"))
        with work_tables(self.spark):
            self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        arrived = (self.spark.read.schema(f"{EVENT_SCHEMA}, batch long").parquet(self.events_path)
                   .where(F.col("batch") <= batch_id))
        invoices = arrived.where(F.col("kind") == "invoice").select(
            "invoice_id", "customer_id", "sale_day", "billing_country", "total")
        lines = arrived.where(F.col("kind") == "line").select("invoice_id", "invoice_line_id", "quantity")

        changed = arrived.where(F.col("batch") == batch_id).select("invoice_id").distinct()
        # At most one row per calendar day, so it is broadcast below.
        days = checkpointed(_within(invoices, "invoice_id", changed).join(changed, "invoice_id", "left_semi")
                            .select("sale_day").distinct(), "touched-days")
        current = checkpointed(_within(invoices, "sale_day", days)
                               .join(F.broadcast(days), "sale_day", "left_semi")
                               .dropDuplicates(["invoice_id"]), "touched-invoices")
        units = (_within(lines, "invoice_id", current).repartition("invoice_id")
                 .dropDuplicates(["invoice_id", "invoice_line_id"])
                 .groupBy("invoice_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units")))
        daily = music_daily_rows(current.join(units, "invoice_id"))
        previous = self.store.latest_version(before=batch_id + 1)
        if previous is not None:
            untouched = self.store.read("daily", previous).join(
                F.broadcast(days.withColumnRenamed("sale_day", "trans_date")), "trans_date", "left_anti")
            daily = untouched.unionByName(daily)
        self.store.write_table(batch_id + 1, "daily", daily)
        self.store.commit(batch_id + 1)


def start_daily_sales_music(invoices: DataFrame, lines: DataFrame, target: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep music daily sales current under ``target`` while both streams arrive."""
    sink = MusicDailySink(invoices.sparkSession, target)
    writer = (music_events(invoices, lines).writeStream
              .foreachBatch(sink).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_daily_sales_music(spark: SparkSession, target: str) -> DataFrame:
    return MartStore(spark, f"{target.rstrip('/')}/daily").read("daily")
