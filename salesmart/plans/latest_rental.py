"""Place film payments that name no known rental at the customer's latest earlier rental.

An as-of join.  Customers are skewed, so the search is split by day: payments
look for the last rental before them on their own day, and else take the last
one of the latest earlier day, found over one row per customer and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import to_day
from salesmart.operators import checkpointed, collapse_copies
from salesmart.plans import geography
from salesmart.sources import Sources


def payments_without_rental(src: Sources) -> DataFrame:
    """Distinct payments whose ``rental_id`` is null or names no rental."""
    named = src.film_payment.where(F.col("rental_id").isNotNull())
    lost = named.join(src.film_rental.select("rental_id"), "rental_id", "left_anti").select(*src.film_payment.columns)
    return collapse_copies(lost.unionByName(src.film_payment.where(F.col("rental_id").isNull())), "payment_id")


def place_payments_without_rental(src: Sources) -> DataFrame:
    """``payment_id, amount, rental_id, store_country`` of each payment without a known rental.

    ``rental_id`` is the customer's latest rental that isn't after the payment,
    the greatest id of equal times; null without one or without a payment date.
    """
    lost = checkpointed(payments_without_rental(src).select("payment_id", "customer_id", "amount", "payment_date"), "no-rental")
    rental = F.struct(F.col("rental_date").alias("at"), "rental_id", "inventory_id")
    rentals = (src.film_rental.join(lost.select("customer_id").distinct(), "customer_id", "left_semi")
               .select("customer_id", to_day("rental_date").alias("day"), F.col("rental_date").alias("at"), rental.alias("rental")))
    dated = lost.select("customer_id", to_day("payment_date").alias("day"), F.col("payment_date").alias("at"),
                        "payment_id", "amount").where(F.col("at").isNotNull())

    events = rentals.unionByName(dated, allowMissingColumns=True)
    # At equal times rentals come first, by id.
    in_day = Window.partitionBy("customer_id", "day").orderBy("at", F.col("payment_id").isNotNull(), "rental.rental_id")
    same_day = events.withColumn("same_day", F.last("rental", ignorenulls=True).over(in_day)).where(F.col("payment_id").isNotNull())

    days = events.groupBy("customer_id", "day").agg(F.max("rental").alias("last"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("customer_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = same_day.join(before, ["customer_id", "day"]).select(
        "payment_id", "amount", F.coalesce("same_day", "before").alias("rental"))
    undated = lost.where(F.col("payment_date").isNull()).select("payment_id", "amount")
    return (found.select("payment_id", "amount", "rental.rental_id", "rental.inventory_id")
            .unionByName(undated, allowMissingColumns=True)
            .join(geography.inventory_placement(src), "inventory_id", "left")
            .select("payment_id", "amount", "rental_id", F.col("item_country").alias("store_country")))


# What place_payments_without_rental returns, over the source tables.
LATEST_RENTAL_SQL = """
WITH lost AS (
  SELECT DISTINCT payment_id, customer_id, amount, payment_date FROM film_payment
  WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM film_rental)),
ranked AS (
  SELECT l.payment_id, l.amount, r.rental_id, r.inventory_id,
         ROW_NUMBER() OVER (PARTITION BY l.payment_id ORDER BY r.rental_date DESC, r.rental_id DESC) AS place
  FROM lost l JOIN film_rental r ON r.customer_id = l.customer_id AND r.rental_date <= l.payment_date)
SELECT l.payment_id, l.amount, r.rental_id, co.country AS store_country
FROM lost l LEFT JOIN ranked r ON r.payment_id = l.payment_id AND r.place = 1
LEFT JOIN film_inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN film_store s ON i.store_id = s.store_id
LEFT JOIN film_address a ON s.address_id = a.address_id
LEFT JOIN film_city ci ON a.city_id = ci.city_id
LEFT JOIN film_country co ON ci.country_id = co.country_id"""
