"""Country attribution through the film source's normalised geography.

Three paths end in address -> city -> country:

* a sale, when loading: payment -> staff -> store -> address (the staff
  member's store);
* a sale, when checking: payment -> rental -> inventory -> store -> address
  (the rented item's store);
* a customer's home: customer -> address.

Country strings are kept exactly as stored.  A null link or a key with no
row gives a null country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import broadcast_if_small
from salesmart.sources import Sources


def city_countries(src: Sources) -> DataFrame:
    """``city_id, country_found, country`` for every city (a fixed, small table)."""
    return src.derived("city_countries", _city_countries)


def _city_countries(src: Sources) -> DataFrame:
    country = src.film_country.select(
        F.col("country_id").alias("c_country_id"), "country", F.lit(True).alias("country_found"))
    return (src.film_city.select("city_id", "country_id")
            .join(country, F.col("country_id") == F.col("c_country_id"), "left")
            .select("city_id", F.coalesce("country_found", F.lit(False)).alias("country_found"),
                    "country"))


def address_countries(src: Sources) -> DataFrame:
    """``address_id, city_id, city_found, country_found, country`` per address.

    The address table grows with the customer base; the city table is fixed
    and small, so Spark's planner broadcasts it from its file-size estimate.
    """
    return src.derived("address_countries", _address_countries)


def _address_countries(src: Sources) -> DataFrame:
    cities = (city_countries(src).withColumn("city_found", F.lit(True))
              .withColumnRenamed("city_id", "a_city_id"))
    return (src.film_address.select("address_id", "city_id")
            .join(cities, F.col("city_id") == F.col("a_city_id"), "left")
            .select("address_id", "city_id",
                    F.coalesce("city_found", F.lit(False)).alias("city_found"),
                    F.coalesce("country_found", F.lit(False)).alias("country_found"),
                    "country"))


def store_placement(src: Sources) -> DataFrame:
    """Per store: its country, or the first reason it cannot be placed.

    One row per store, broadcast under a checked row limit.

    ``reason`` is ``'no_address'`` when the store's address or that
    address's city is null or unknown, ``'no_country'`` when the city's
    country is unknown, else null.
    """
    return src.derived("store_placement", _store_placement)


def _store_placement(src: Sources) -> DataFrame:
    stores = src.film_store.select("store_id", F.col("address_id").alias("s_address_id"))
    # Fetch only the stores' addresses: a semi-join against the store list
    # (small, so the planner broadcasts it) scans the large address table
    # once, with no shuffle.
    addr = address_countries(src).join(
        stores.select(F.col("s_address_id").alias("address_id")), "address_id", "left_semi")
    joined = stores.join(addr, F.col("s_address_id") == F.col("address_id"), "left")
    reason = (F.when(F.col("address_id").isNull() | F.col("city_id").isNull()
                     | ~F.col("city_found"), F.lit("no_address"))
              .when(~F.col("country_found"), F.lit("no_country")))
    return broadcast_if_small(joined.select(
        "store_id", reason.alias("reason"),
        F.when(reason.isNull(), F.col("country")).alias("country")))


def staff_placement(src: Sources) -> DataFrame:
    """Per staff member: the country of their store, or the first failing reason.

    ``reason`` is ``'no_store'`` (store null or unknown), ``'no_address'`` or
    ``'no_country'``.  One row per staff member, so it is broadcast under a
    checked row limit.
    """
    return src.derived("staff_placement", _staff_placement)


def _staff_placement(src: Sources) -> DataFrame:
    stores = store_placement(src).select(
        F.col("store_id").alias("p_store_id"), F.col("reason").alias("store_reason"),
        F.col("country").alias("store_country"), F.lit(True).alias("store_found"))
    staff = src.film_staff.select("staff_id", "store_id")
    joined = staff.join(stores, F.col("store_id") == F.col("p_store_id"), "left")
    reason = (F.when(F.col("store_id").isNull() | F.col("store_found").isNull(), F.lit("no_store"))
              .otherwise(F.col("store_reason")))
    return broadcast_if_small(joined.select(
        "staff_id", reason.alias("reason"),
        F.when(reason.isNull(), F.col("store_country")).alias("store_country")))


def inventory_placement(src: Sources) -> DataFrame:
    """``inventory_id, item_country``: the country of the store holding the item."""
    return src.derived("inventory_placement", _inventory_placement)


def _inventory_placement(src: Sources) -> DataFrame:
    stores = store_placement(src).select(F.col("store_id").alias("p_store_id"),
                                         F.col("country").alias("item_country"))
    return (src.film_inventory.select("inventory_id", "store_id")
            .join(stores, F.col("store_id") == F.col("p_store_id"), "left")
            .select("inventory_id", "item_country"))


def rental_placement(src: Sources) -> DataFrame:
    """``rental_id, item_country`` via rental -> inventory -> store."""
    return src.derived("rental_placement", _rental_placement)


def _rental_placement(src: Sources) -> DataFrame:
    return (src.film_rental.select("rental_id", "inventory_id")
            .join(inventory_placement(src), "inventory_id", "left")
            .select("rental_id", "item_country"))


def customer_homes(src: Sources) -> DataFrame:
    """``customer_id, home_country`` for every film customer (null when broken)."""
    return src.derived("customer_homes", _customer_homes)


def _customer_homes(src: Sources) -> DataFrame:
    addr = address_countries(src).select(F.col("address_id").alias("h_address_id"),
                                         F.col("country").alias("home_country"))
    return (src.film_customer.select("customer_id", "address_id")
            .join(addr, F.col("address_id") == F.col("h_address_id"), "left")
            .select("customer_id", "home_country"))
