"""Declared schemas of the two operational sources.

Film is a rental shop: one payment row is one sale of one unit, and the
country of a sale is reached through staff -> store -> address -> city ->
country.  Music is a store with invoice headers (revenue, free-text billing
country) and invoice lines (quantities).  Times are local shop time with no
time zone, hence ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FILM_COUNTRY = _schema(("country_id", _L), ("country", _S), ("last_update", _TS))
FILM_CITY = _schema(("city_id", _L), ("city", _S), ("country_id", _L), ("last_update", _TS))
FILM_STORE = _schema(("store_id", _L), ("manager_staff_id", _L), ("address_id", _L),
                     ("last_update", _TS))
FILM_STAFF = _schema(("staff_id", _L), ("first_name", _S), ("last_name", _S),
                     ("address_id", _L), ("email", _S), ("store_id", _L), ("active", _B),
                     ("username", _S), ("last_update", _TS))
FILM_ADDRESS = _schema(("address_id", _L), ("address", _S), ("address2", _S), ("district", _S),
                       ("city_id", _L), ("postal_code", _S), ("phone", _S), ("last_update", _TS))
FILM_CUSTOMER = _schema(("customer_id", _L), ("store_id", _L), ("first_name", _S),
                        ("last_name", _S), ("email", _S), ("address_id", _L), ("active", _B),
                        ("create_date", _TS), ("last_update", _TS))
FILM_INVENTORY = _schema(("inventory_id", _L), ("film_id", _L), ("store_id", _L),
                         ("last_update", _TS))
FILM_RENTAL = _schema(("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L),
                      ("customer_id", _L), ("return_date", _TS), ("staff_id", _L),
                      ("last_update", _TS))
FILM_PAYMENT = _schema(("payment_id", _L), ("customer_id", _L), ("staff_id", _L),
                       ("rental_id", _L), ("amount", T.DecimalType(7, 2)),
                       ("payment_date", _TS), ("last_update", _TS))

MUSIC_CUSTOMERS = _schema(("customer_id", _L), ("first_name", _S), ("last_name", _S),
                          ("company", _S), ("address", _S), ("city", _S), ("state", _S),
                          ("country", _S), ("postal_code", _S), ("phone", _S), ("email", _S),
                          ("support_rep_id", _L))
MUSIC_INVOICES = _schema(("invoice_id", _L), ("customer_id", _L), ("invoice_date", _TS),
                         ("billing_address", _S), ("billing_city", _S), ("billing_state", _S),
                         ("billing_country", _S), ("billing_postal_code", _S),
                         ("total", T.DecimalType(10, 2)))
MUSIC_INVOICE_ITEMS = _schema(("invoice_line_id", _L), ("invoice_id", _L), ("track_id", _L),
                              ("unit_price", T.DecimalType(10, 2)), ("quantity", _L))

# Table name -> declared schema.  Every table's first column identifies a row.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "film_country": FILM_COUNTRY,
    "film_city": FILM_CITY,
    "film_store": FILM_STORE,
    "film_staff": FILM_STAFF,
    "film_address": FILM_ADDRESS,
    "film_customer": FILM_CUSTOMER,
    "film_inventory": FILM_INVENTORY,
    "film_rental": FILM_RENTAL,
    "film_payment": FILM_PAYMENT,
    "music_customers": MUSIC_CUSTOMERS,
    "music_invoices": MUSIC_INVOICES,
    "music_invoice_items": MUSIC_INVOICE_ITEMS,
}
