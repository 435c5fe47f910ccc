"""Staging: both sources reduced to the mart's common shapes.

Film is transaction-grain (one payment = one unit); music is header/line
(revenue on the invoice, quantity on its lines).  Both are first collapsed
to one row per sale id -- the extracts re-send rows -- and then aggregated
to the daily staging shape::

    trans_date, store_country, total_revenue, average_revenue, total_units,
    average_units, num_customers, min_units, max_units, channel

and to the customer staging shape ``customer_country, num_customers, channel``.

Scale notes: the only shuffles over raw rows are the copy-collapsing ones,
keyed on uniformly spread sale ids.  Country lookups for sales go through
per-staff tables broadcast under a checked size, so no sale row is shuffled
for them.  Daily aggregates combine map-side, so a hot customer or country
collapses before any exchange.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import present, ratio_half_even, to_day
from salesmart.operators import checkpointed, collapse_copies, lookup_join, run_concurrently, skew_split_join
from salesmart.plans import geography
from salesmart.sources import Sources

REVENUE = T.DecimalType(20, 2)
MEAN = T.DecimalType(18, 2)

# About how many invoice lines one task collapses and totals.
LINES_PER_TASK = 250_000


# ---------------------------------------------------------------- film source

def film_payments(src: Sources) -> DataFrame:
    """One row per distinct payment id, all columns as stored (dated or not)."""
    return src.derived("film_payments", lambda s: collapse_copies(s.film_payment, "payment_id"))


def film_payment_facts(src: Sources) -> DataFrame:
    """Every distinct payment with its sale day, staff-store country and placement.

    ``reason`` is the first rule that keeps the payment out of the sales
    fact -- ``no_date``, ``no_staff``, ``no_store``, ``no_address`` or
    ``no_country`` -- and null for a placeable payment, whose
    ``store_country`` is then set.  Copies collapse in one shuffle keyed on
    the payment id; the staff lookup is broadcast while it is small, so no
    payment row is shuffled for it.  Daily staging and the quarantine both read this frame,
    so a job that stores it passes over the raw payments once.
    """
    def build(s: Sources) -> DataFrame:
        pay = film_payments(s).select("payment_id", "customer_id", "staff_id", "rental_id",
                                      "amount", "payment_date", "last_update")
        staff = geography.staff_placement(s).select(
            "staff_id", F.col("reason").alias("staff_reason"), "store_country",
            F.lit(True).alias("staff_found"))
        joined = lookup_join(pay, staff, "staff_id", s.film_payment.select("staff_id"))
        reason = (F.when(F.col("payment_date").isNull(), F.lit("no_date"))
                  .when(F.col("staff_id").isNull() | F.col("staff_found").isNull(),
                        F.lit("no_staff"))
                  .otherwise(F.col("staff_reason")))
        return joined.select(
            "payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date",
            "last_update", to_day("payment_date").alias("sale_day"),
            F.when(reason.isNull(), F.col("store_country")).alias("store_country"),
            reason.alias("reason"))
    return src.derived("film_payment_facts", build)


def dated_film_payments(src: Sources) -> DataFrame:
    """Distinct payments with a payment date, with ``sale_day`` and store country.

    ``store_country`` is reached via the staff member's store and is null when
    the chain breaks.
    """
    return film_payment_facts(src).where(F.col("payment_date").isNotNull())


def undated_film_payments(src: Sources) -> DataFrame:
    """Quarantine: distinct payments with no payment date."""
    return (film_payment_facts(src).where(F.col("payment_date").isNull())
            .select("payment_id", "customer_id", "staff_id", "rental_id", "amount",
                    "payment_date", "last_update"))


def ingest_film_payments(src: Sources) -> DataFrame:
    """Staged film payments: one clean row per dated payment with both countries.

    ``home_country`` comes from the customer's address.  Customer id is a
    skewed key (one corporate account holds a large share of payments), so
    the hot customers are split off and joined against a broadcast of their
    own homes, while the rest take an ordinary shuffle join.
    """
    homes = geography.customer_homes(src).select("customer_id", "home_country")
    return (skew_split_join(dated_film_payments(src), homes, "customer_id", "left",
                            key_source=src.film_payment.select("customer_id"))
            .select("payment_id", "customer_id", "sale_day", "amount", "store_country",
                    "home_country"))


def daily_sales_film(src: Sources) -> DataFrame:
    """Film staging: per sale day and staff-store country.

    Units are payments (one unit each); ``average_units`` is therefore 1.00.
    Payments whose store country cannot be resolved are left out.
    """
    placed = dated_film_payments(src).where(F.col("store_country").isNotNull())
    daily = placed.groupBy(F.col("sale_day").alias("trans_date"), "store_country").agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("customer_id").alias("num_customers"))
    return daily.select(
        "trans_date", "store_country",
        F.col("revenue").cast(REVENUE).alias("total_revenue"),
        ratio_half_even("revenue", "payments", 2, numerator_scale=2, result_type=MEAN)
        .alias("average_revenue"),
        F.col("payments").alias("total_units"),
        F.lit(Decimal("1.00")).cast(MEAN).alias("average_units"),
        "num_customers",
        F.lit(1).cast("long").alias("min_units"),
        F.lit(1).cast("long").alias("max_units"),
        F.lit("film").alias("channel"))


def customers_by_home_country_film(src: Sources) -> DataFrame:
    """Distinct paying film customers per home country.

    Payer ids are made distinct first (map-side, so a hot customer costs one
    row per task), then resolved to a home country; unknown customers and
    broken chains are left out.
    """
    payers = src.film_payment.select("customer_id").distinct()
    homes = geography.customer_homes(src)
    return (payers.join(homes, "customer_id", "inner")
            .where(F.col("home_country").isNotNull())
            .groupBy(F.col("home_country").alias("customer_country"))
            .agg(F.count_distinct("customer_id").alias("num_customers"))
            .withColumn("channel", F.lit("film")))


# --------------------------------------------------------------- music source

def _by_invoice(src: Sources, rows: DataFrame) -> DataFrame:
    """``rows`` dealt by invoice id to a number of tasks that grows with the invoice lines.

    A task's memory then stays the same for any size of source, and tables
    dealt out this way join without another shuffle.
    """
    tasks = src.derived("invoice_tasks", lambda s: max(s.spark.sparkContext.defaultParallelism,
                                                       -(-s.music_invoice_items.count() // LINES_PER_TASK)))
    return rows.repartition(tasks, "invoice_id")


def music_invoices(src: Sources) -> DataFrame:
    """One row per distinct invoice id, as stored."""
    return src.derived("music_invoices", lambda s: collapse_copies(_by_invoice(s, s.music_invoices), "invoice_id"))


def invoice_lines(src: Sources) -> DataFrame:
    """Distinct invoice lines, hash-partitioned by invoice id.

    Partitioning by ``invoice_id`` up front lets the copy collapse (keyed
    on invoice and line), the per-invoice totals and the join with the
    invoice headers all reuse one shuffle.
    """
    def build(s: Sources) -> DataFrame:
        return (_by_invoice(s, s.music_invoice_items.select("invoice_id", "invoice_line_id", "track_id", "unit_price", "quantity"))
                .groupBy("invoice_id", "invoice_line_id")
                .agg(F.max("track_id").alias("track_id"), F.max("unit_price").alias("unit_price"),
                     F.max("quantity").alias("quantity")))
    return src.derived("invoice_lines", build)


def invoice_units(src: Sources) -> DataFrame:
    """Per invoice with lines: ``n_lines``, ``units`` (null quantity as 0) and line total."""
    def build(s: Sources) -> DataFrame:
        qty = F.coalesce(F.col("quantity"), F.lit(0))
        return invoice_lines(s).groupBy("invoice_id").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(qty).alias("units"),
            F.sum(F.col("unit_price") * qty).alias("line_total"))
    return src.derived("invoice_units", build)


def invoice_facts(src: Sources) -> DataFrame:
    """Every distinct invoice with its line count, units, line total and placement.

    ``reason`` is ``no_lines`` or ``no_country`` (null or empty billing
    country) for an invoice that cannot enter the sales fact, else null.
    """
    def build(s: Sources) -> DataFrame:
        inv = music_invoices(s).join(invoice_units(s), "invoice_id", "left")
        reason = (F.when(F.col("n_lines").isNull(), F.lit("no_lines"))
                  .when(~present("billing_country"), F.lit("no_country")))
        return inv.select("invoice_id", "customer_id", "invoice_date", "billing_country", "total",
                          to_day("invoice_date").alias("sale_day"), "n_lines", "units",
                          "line_total", reason.alias("reason"))
    return src.derived("invoice_facts", build)


def music_sales(src: Sources) -> DataFrame:
    """Distinct invoices that have at least one line, with their units."""
    return invoice_facts(src).where(F.col("n_lines").isNotNull())


def ingest_music_invoices(src: Sources) -> DataFrame:
    """Staged music invoices: one clean row per invoice, lines or not.

    Customers with a large share of the invoices are split off in the join
    that adds the home country.
    """
    homes = src.music_customers.select("customer_id", F.col("country").alias("home_country"))
    invoices = music_invoices(src).join(invoice_units(src), "invoice_id", "left")
    return (skew_split_join(invoices, homes, "customer_id", "left",
                            key_source=src.music_invoices.select("customer_id"))
            .select("invoice_id", "customer_id", to_day("invoice_date").alias("sale_day"),
                    "total", "billing_country",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.col("units").cast("long").alias("units"),
                    "home_country"))


def orphan_invoice_lines(src: Sources) -> DataFrame:
    """Quarantine: distinct lines whose invoice id names no invoice."""
    ids = _by_invoice(src, src.music_invoices.select("invoice_id"))
    orphans = _by_invoice(src, src.music_invoice_items).join(ids, "invoice_id", "left_anti")
    return collapse_copies(orphans, "invoice_line_id")


def daily_sales_music(src: Sources) -> DataFrame:
    """Music staging: per invoice day and billing country (exact string).

    Units are per invoice (summed over its lines); invoices with no lines or
    a null/empty billing country are left out.
    """
    sales = music_sales(src).where(present("billing_country"))
    daily = sales.groupBy(F.col("sale_day").alias("trans_date"),
                          F.col("billing_country").alias("store_country")).agg(
        F.sum("total").alias("revenue"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("units").alias("units"),
        F.min("units").alias("min_units"),
        F.max("units").alias("max_units"),
        F.count_distinct("customer_id").alias("num_customers"))
    return daily.select(
        "trans_date", "store_country",
        F.col("revenue").cast(REVENUE).alias("total_revenue"),
        ratio_half_even("revenue", "invoices", 2, numerator_scale=2, result_type=MEAN)
        .alias("average_revenue"),
        F.col("units").cast("long").alias("total_units"),
        ratio_half_even("units", "invoices", 2, numerator_scale=0, result_type=MEAN)
        .alias("average_units"),
        F.col("num_customers").cast("long"),
        F.col("min_units").cast("long"),
        F.col("max_units").cast("long"),
        F.lit("music").alias("channel"))


def customers_by_home_country_music(src: Sources) -> DataFrame:
    """Distinct invoiced music customers per home (not billing) country."""
    buyers = src.music_invoices.select("customer_id").distinct()
    return (src.music_customers.select("customer_id", "country")
            .join(buyers, "customer_id", "left_semi")
            .where(present("country"))
            .groupBy(F.col("country").alias("customer_country"))
            .agg(F.count_distinct("customer_id").alias("num_customers"))
            .withColumn("channel", F.lit("music")))


def store_facts(src: Sources) -> Sources:
    """Store each distinct sale of both channels once, for all plans over ``src`` to share; returns ``src``."""
    film, music = run_concurrently([lambda: checkpointed(film_payment_facts(src), "film-facts"),
                                    lambda: checkpointed(invoice_facts(src), "music-facts")])
    src.pin("film_payment_facts", film)
    src.pin("film_payments", film.select(*src.film_payment.columns))
    src.pin("invoice_facts", music)
    src.pin("music_invoices", music.select("invoice_id", "customer_id", "invoice_date", "billing_country", "total"))
    return src


def _write_all(outputs: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Write tables under ``target`` as concurrent jobs; return their paths."""
    paths = {name: f"{target.rstrip('/')}/{name}" for name in outputs}
    run_concurrently([lambda n=n, df=df: df.write.mode("overwrite").parquet(paths[n])
                      for n, df in outputs.items()])
    return paths


def write_film_ingest(src: Sources, target: str) -> dict[str, str]:
    """Write ``film_payments``, one clean row per sale, and ``quarantine_undated_payments``.

    Both come from one stored copy of the distinct payments.
    """
    src.pin("film_payment_facts", checkpointed(film_payment_facts(src), "film-facts"))
    return _write_all({"film_payments": ingest_film_payments(src),
                       "quarantine_undated_payments": undated_film_payments(src)}, target)


def write_music_ingest(src: Sources, target: str) -> dict[str, str]:
    """Write ``music_invoices``, one clean row per sale, and ``quarantine_orphan_lines``."""
    return _write_all({"music_invoices": ingest_music_invoices(src),
                       "quarantine_orphan_lines": orphan_invoice_lines(src)}, target)


def write_ingest(src: Sources, target: str) -> dict[str, str]:
    """Stage both sources under ``target``, with their quarantines; return the table paths."""
    return write_film_ingest(src, target) | write_music_ingest(src, target)
