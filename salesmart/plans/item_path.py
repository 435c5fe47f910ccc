"""Film sales beside the items they rented, stored so that joining the two needs no shuffle.

Payments and rentals both grow with the business, and every question about
rented items joins them.  Storing both in buckets by rental pays for that
shuffle once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import bucketed, checkpointed
from salesmart.plans import geography, staging
from salesmart.sources import Sources

# A bucket is read by one task.
ROWS_PER_BUCKET = 2_000_000


@dataclass(frozen=True)
class RentalBuckets:
    """Distinct dated payments and the rentals' countries, both in buckets by ``rental_id``."""

    payments: DataFrame
    rentals: DataFrame
    # Payments that name no rental have nothing to join, and would all share one bucket.
    unnamed: DataFrame

    def sales(self) -> DataFrame:
        """Every payment with the country of the rented item's store, null if unknown."""
        return (self.payments.join(self.rentals, "rental_id", "left")
                .unionByName(self.unnamed, allowMissingColumns=True))


def store_by_rental(src: Sources, rows_per_bucket: int = ROWS_PER_BUCKET) -> RentalBuckets:
    """Store the film payments and rentals of ``src`` in buckets."""
    payments = checkpointed(staging.dated_film_payments(src).select(
        "payment_id", "rental_id", "amount", "sale_day", "store_country"), "dated-payments")
    named = payments.where(F.col("rental_id").isNotNull())
    buckets = named.count() // rows_per_bucket + 1
    return RentalBuckets(bucketed(named, "rental_id", buckets, "payments"),
                         bucketed(geography.rental_placement(src), "rental_id", buckets, "rentals"),
                         payments.where(F.col("rental_id").isNull()))


def cross_store_revenue(stored: RentalBuckets) -> DataFrame:
    """``year, staff_country, item_country, payments, revenue`` of all dated film payments.

    ``staff_country`` is where the serving staff member's store is,
    ``item_country`` where the rented item's store is.  A country that can't
    be told is null and keeps its own rows.
    """
    return (stored.sales().groupBy(F.year("sale_day").alias("year"), F.col("store_country").alias("staff_country"), "item_country")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("revenue")))


# What cross_store_revenue returns, over the source tables.
CROSS_STORE_SQL = """
WITH store AS (
  SELECT s.store_id, co.country FROM film_store s
  JOIN film_address a ON s.address_id = a.address_id
  JOIN film_city ci ON a.city_id = ci.city_id
  JOIN film_country co ON ci.country_id = co.country_id),
payment AS (SELECT DISTINCT * FROM film_payment WHERE payment_date IS NOT NULL)
SELECT YEAR(p.payment_date) AS year, served.country AS staff_country, owned.country AS item_country,
       COUNT(*) AS payments, CAST(SUM(p.amount) AS DECIMAL(22,2)) AS revenue
FROM payment p
LEFT JOIN film_staff st ON p.staff_id = st.staff_id
LEFT JOIN store served ON st.store_id = served.store_id
LEFT JOIN film_rental r ON p.rental_id = r.rental_id
LEFT JOIN film_inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN store owned ON i.store_id = owned.store_id
GROUP BY ALL"""
