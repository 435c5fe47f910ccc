"""Structured Streaming versions of the film staging plans.

Film payments arrive in load order (``last_update``).  A payment may load up
to 400 days after its payment date and still belongs to its own day, and an
extract may re-send a payment.  The streaming plans therefore

* collapse copies with a state-store dedup on ``payment_id``, keyed to a
  watermark on load time whose delay covers the lateness bound, so state for
  old loads is evicted but a copy can never be counted twice;
* keep per-day aggregates exact without streaming ``count(distinct)``: a
  second dedup passes the first payment of each (day, country, customer),
  and each micro-batch adds its exact deltas to the daily table;
* write every sink keyed by micro-batch id (versioned tables or Spark's
  file sink), so a batch replayed after a restart rewrites the same output.

Every batch opens and commits one state file per state partition and state.
Queries therefore start with no more state partitions than the cluster has
cores, and RocksDB keeps states that outgrow the executors' memory on disk.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import ratio_half_even
from salesmart.operators import checkpointed
from salesmart.operators.joins import BROADCAST_ROW_LIMIT
from salesmart.plans.staging import MEAN, REVENUE
from salesmart.sources.store import MartStore

# Longest delay between a payment's date and its load, plus a day of margin.
PAYMENT_LATENESS = "401 days"
# Copies of one payment share their load time, so a short window suffices
# for collapsing them when no per-day state is needed.
COPY_WINDOW = "1 day"

STATE_STORE = "spark.sql.streaming.stateStore"


@contextlib.contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for a stateful query that starts inside the block.

    A query copies the session's settings when it starts and keeps the number
    of its state partitions in its checkpoint, so the session gets its own
    settings back at once.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions),
        f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored_lookup(lookup: DataFrame, name: str) -> DataFrame:
    """A static lookup table, stored so that no batch computes it again, and broadcast if it is small."""
    stored = checkpointed(lookup, name)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROW_LIMIT else stored


def with_load_time(payments: DataFrame) -> DataFrame:
    """Add ``load_ts``: the load time as an event-time (``timestamp``) column."""
    return payments.withColumn("load_ts", F.col("last_update").cast("timestamp"))


def distinct_payments(payments: DataFrame, window: str = PAYMENT_LATENESS) -> DataFrame:
    """Each payment id once, with a load-time watermark of ``window``."""
    return (with_load_time(payments).withWatermark("load_ts", window)
            .dropDuplicatesWithinWatermark(["payment_id"]))


def placed(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Dated payments with their staff-store country (stream-static broadcast join)."""
    lookup = staff.select(F.col("staff_id").alias("p_staff_id"), "store_country")
    return (payments.where(F.col("payment_date").isNotNull())
            .join(lookup, F.col("staff_id") == F.col("p_staff_id"), "inner")
            .where(F.col("store_country").isNotNull())
            .withColumn("trans_date", F.to_date("payment_date")))


def daily_film_deltas(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Per micro-batch contributions to the film daily table.

    Rows: every new payment (revenue, one payment) and every first payment
    of a customer on a (day, country) (one customer).  Summed per key, they
    are exact increments.  Copies of a payment share its day, country and
    customer, so the first payments need no collapsed copies.
    """
    pay = placed(distinct_payments(payments), staff)
    firsts = (placed(with_load_time(payments).withWatermark("load_ts", PAYMENT_LATENESS), staff)
              .dropDuplicatesWithinWatermark(["trans_date", "store_country", "customer_id"]))
    zero = F.lit(0).cast(REVENUE)
    return (pay.select("trans_date", "store_country", F.col("amount").cast(REVENUE).alias("revenue"),
                       F.lit(1).cast("long").alias("payments"), F.lit(0).cast("long").alias("customers"))
            .unionByName(firsts.select("trans_date", "store_country", zero.alias("revenue"),
                                       F.lit(0).cast("long").alias("payments"),
                                       F.lit(1).cast("long").alias("customers"))))


def film_daily_rows(totals: DataFrame) -> DataFrame:
    """Daily staging rows from running totals (revenue, payments, customers)."""
    return totals.select(
        "trans_date", "store_country", F.col("revenue").cast(REVENUE).alias("total_revenue"),
        ratio_half_even("revenue", "payments", 2, numerator_scale=2, result_type=MEAN)
        .alias("average_revenue"),
        F.col("payments").alias("total_units"), F.lit(1).cast(MEAN).alias("average_units"),
        F.col("customers").alias("num_customers"), F.lit(1).cast("long").alias("min_units"),
        F.lit(1).cast("long").alias("max_units"), F.lit("film").alias("channel"))


class VersionedTotals:
    """A small table of running totals, one committed version per micro-batch.

    ``merge`` adds a batch's increments to the newest version committed
    before that batch and commits the result as the batch's version, so a
    replayed batch produces the same version again.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], measures: list[str],
                 table: str = "totals"):
        self.store = MartStore(spark, root)
        self.keys, self.measures, self.table = keys, measures, table

    def _previous(self, batch_id: int) -> DataFrame | None:
        prev = self.store.latest_version(before=batch_id + 1)
        return None if prev is None else self.store.read(self.table, prev)

    def merge(self, increments: DataFrame, batch_id: int) -> None:
        delta = increments.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        prev = self._previous(batch_id)
        if prev is not None:
            both = prev.unionByName(delta)
            delta = both.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        self.store.write_table(batch_id + 1, self.table, delta)
        self.store.commit(batch_id + 1)

    def current(self) -> DataFrame:
        return self.store.read(self.table)


def start_daily_sales_film(payments: DataFrame, staff: DataFrame, target: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep film daily sales current under ``target`` while payments stream in.

    ``staff`` is the static staff -> store country lookup.  Read the result
    with :func:`read_daily_sales_film`.
    """
    totals = VersionedTotals(payments.sparkSession, target, ["trans_date", "store_country"],
                             ["revenue", "payments", "customers"])
    writer = (daily_film_deltas(payments, stored_lookup(staff, "stream-staff")).writeStream
              .foreachBatch(lambda df, bid: totals.merge(df, bid))
              .option("checkpointLocation", checkpoint))
    with state_settings(payments.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_daily_sales_film(spark: SparkSession, target: str) -> DataFrame:
    totals = VersionedTotals(spark, target, ["trans_date", "store_country"],
                             ["revenue", "payments", "customers"])
    return film_daily_rows(totals.current())


def start_customers_by_home_country(payments: DataFrame, homes: DataFrame, target: str,
                                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep distinct paying film customers per home country current.

    A state-store dedup passes each customer id once (state is bounded by
    the customer base); each batch adds its new customers per country.
    """
    new_customers = payments.select("customer_id").dropDuplicates(["customer_id"])
    lookup = stored_lookup(homes.select(F.col("customer_id").alias("h_customer_id"), "home_country"), "stream-homes")
    counted = (new_customers.join(lookup, F.col("customer_id") == F.col("h_customer_id"), "inner")
               .where(F.col("home_country").isNotNull())
               .select(F.col("home_country").alias("customer_country"),
                       F.lit(1).cast("long").alias("num_customers")))
    totals = VersionedTotals(payments.sparkSession, target, ["customer_country"],
                             ["num_customers"])
    writer = (counted.writeStream.foreachBatch(lambda df, bid: totals.merge(df, bid))
              .option("checkpointLocation", checkpoint))
    with state_settings(payments.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_customers_by_home_country(spark: SparkSession, target: str) -> DataFrame:
    totals = VersionedTotals(spark, target, ["customer_country"], ["num_customers"])
    return totals.current().withColumn("channel", F.lit("film"))


def unplaceable_payments(payments: DataFrame, staff_reasons: DataFrame) -> DataFrame:
    """Distinct payments that cannot enter the fact, with the first failing reason."""
    lookup = staff_reasons.select(F.col("staff_id").alias("p_staff_id"),
                                  F.col("reason").alias("staff_reason"),
                                  F.lit(True).alias("staff_found"))
    pay = distinct_payments(payments, COPY_WINDOW)
    joined = pay.join(lookup, F.col("staff_id") == F.col("p_staff_id"), "left")
    reason = (F.when(F.col("payment_date").isNull(), F.lit("no_date"))
              .when(F.col("staff_id").isNull() | F.col("staff_found").isNull(), F.lit("no_staff"))
              .otherwise(F.col("staff_reason")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("payment_id", "reason", "amount", "last_update"))


def start_unplaceable_quarantine(payments: DataFrame, staff_reasons: DataFrame, target: str,
                                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append unplaceable payments to a Parquet quarantine table.

    Spark's file sink commits each batch's files in its log, so a restart
    never leaves duplicate rows; the dedup state keeps re-sent copies out.
    """
    writer = (unplaceable_payments(payments, stored_lookup(staff_reasons, "stream-staff")).writeStream
              .format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    with state_settings(payments.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def hourly_revenue(payments: DataFrame, staff: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly revenue per store country by payment time, closed after ``lateness``.

    The watermark is on payment time; a payment arriving after its hour has
    closed is dropped, which is the point of the allowance.
    """
    pay = (payments.where(F.col("payment_date").isNotNull())
           .withColumn("event_ts", F.col("payment_date").cast("timestamp"))
           .withWatermark("event_ts", lateness)
           .dropDuplicatesWithinWatermark(["payment_id"]))
    lookup = staff.select(F.col("staff_id").alias("p_staff_id"), "store_country")
    placed_pay = (pay.join(lookup, F.col("staff_id") == F.col("p_staff_id"), "inner")
                  .where(F.col("store_country").isNotNull()))
    hourly = (placed_pay.groupBy(F.window("event_ts", "1 hour").alias("hour"), "store_country")
              .agg(F.sum("amount").cast(REVENUE).alias("revenue"),
                   F.count(F.lit(1)).cast("long").alias("payments")))
    return hourly.select(F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
                         "store_country", "revenue", "payments")


def start_hourly_revenue(payments: DataFrame, staff: DataFrame, target: str, checkpoint: str,
                         lateness: str = "2 hours", trigger: dict | None = None) -> StreamingQuery:
    """Write closed hours to a Parquet table (append mode: each hour once, when final)."""
    writer = (hourly_revenue(payments, stored_lookup(staff, "stream-staff"), lateness).writeStream
              .format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    with state_settings(payments.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()
