"""Revenue statements over every source sale, placeable in the mart or not.

The mart leaves out sales it cannot place.  These statements keep them, as
groups with a null key, so each adds up to all revenue of its source.

Sales are summed per reference (staff member, rental, inventory item) before
each lookup join, so a reference that many sales share, or that is missing,
is one row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import present, safe_ratio, to_day
from salesmart.operators import checkpointed
from salesmart.plans import geography, staging
from salesmart.sources import Sources

MONEY = T.DecimalType(22, 2)


def complete_revenue_statement(src: Sources) -> DataFrame:
    """Sales and revenue per channel, year, quarter and country of sale.

    Sales without a date have a null year and quarter.  Film payments whose
    staff member leads to no country, and invoices with a null or empty
    billing country, have a null country.
    """
    period = ["year", "quarter"]

    def totals(df: DataFrame, day: str, value: str, *keys) -> DataFrame:
        return (df.groupBy(F.year(to_day(day)).alias("year"), F.quarter(to_day(day)).alias("quarter"),
                           *keys)
                .agg(F.count(F.lit(1)).alias("sales"), F.sum(value).alias("revenue")))

    staff = geography.staff_placement(src).select("staff_id", F.col("store_country").alias("country"))
    film = (totals(staging.film_payments(src), "payment_date", "amount", "staff_id")
            .join(staff, "staff_id", "left")
            .groupBy(*period, "country").agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
            .withColumn("channel", F.lit("film")))
    billed = F.when(present("billing_country"), F.col("billing_country")).alias("country")
    music = (totals(staging.music_invoices(src), "invoice_date", "total", billed)
             .withColumn("channel", F.lit("music")))
    return film.unionByName(music).select("channel", *period, "country", F.col("sales").cast("long"),
                                          F.col("revenue").cast(MONEY))


def _film_units(src: Sources) -> DataFrame:
    """Units and revenue per film; payments that lead to no film share a null id."""
    def add_up(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))

    per_rental = (staging.film_payments(src).groupBy("rental_id")
                  .agg(F.count(F.lit(1)).alias("units"), F.sum("amount").alias("revenue")))
    per_item = add_up(per_rental.join(src.film_rental.select("rental_id", "inventory_id"),
                                      "rental_id", "left"), "inventory_id")
    return add_up(per_item.join(src.film_inventory.select("inventory_id", "film_id"),
                                "inventory_id", "left"), "film_id")


def _track_units(src: Sources) -> DataFrame:
    """Units and revenue per track, from the distinct lines of known invoices."""
    quantity = F.coalesce("quantity", F.lit(0))
    return (staging.invoice_lines(src)
            .join(src.music_invoices.select("invoice_id"), "invoice_id", "left_semi")
            .groupBy("track_id")
            .agg(F.sum(quantity).alias("units"), F.sum(F.col("unit_price") * quantity).alias("revenue")))


def product_sales(src: Sources) -> DataFrame:
    """Units, revenue and share of the channel's revenue for every film and track.

    A payment is one unit of the film that its rental leads to; music counts
    invoice lines, not invoice totals.  The share is null in a channel whose
    revenue is 0.
    """
    film = _film_units(src).select(F.lit("film").alias("channel"), F.col("film_id").alias("product_id"),
                                   "units", "revenue")
    music = _track_units(src).select(F.lit("music").alias("channel"), F.col("track_id").alias("product_id"),
                                     "units", "revenue")
    # Read twice below: for the channel totals and for the rows.
    products = checkpointed(film.unionByName(music).select(
        "channel", "product_id", F.col("units").cast("long"), F.col("revenue").cast(MONEY)), "products")
    totals = products.groupBy("channel").agg(F.sum("revenue").alias("channel_revenue"))
    return (products.join(F.broadcast(totals), "channel")
            .withColumn("revenue_share", safe_ratio(F.col("revenue"), F.col("channel_revenue")))
            .drop("channel_revenue"))
