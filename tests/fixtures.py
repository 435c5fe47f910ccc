"""Hand-sized source tables for behaviour tests.

All names, ids, amounts and dates below are made up for the tests.  Each
odd row is there for one rule; the comment on it says which.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from salesmart.sources import SOURCE_SCHEMAS, Sources

T0 = dt.datetime(2020, 1, 1)


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _pad(rows, width):
    return [tuple(r) + (None,) * (width - len(r)) for r in rows]


def film_tables() -> dict[str, list[tuple]]:
    country = [(1, "Canada", T0), (2, "Australia", T0), (3, "United States", T0),
               (4, "Cote d'Ivoire", T0), (5, "Réunion", T0)]
    city = [(10, "Toronto", 1, T0), (20, "Perth", 2, T0), (30, "Austin", 3, T0),
            (40, "Abidjan", 4, T0),
            (50, "Nowhere", 99, T0)]                      # country 99 does not exist
    address = [(100, "1 A St", None, "d", 10, "1", "555", T0),
               (200, "2 B St", None, "d", 20, "2", "555", T0),
               (300, "3 C St", "", "d", 30, None, "555", T0),
               (400, "4 D St", None, "d", 40, "", "555", T0),
               (500, "5 E St", None, "d", 50, "5", "555", T0),
               (600, "6 F St", None, "d", None, "6", "555", T0)]   # no city on file
    store = [(1, 1, 100, T0), (2, 2, 200, T0),
             (3, 3, 500, T0),                             # its city has no country
             (4, 5, 600, T0)]                             # its address has no city
    staff = [(1, "Ann", "Lee", 100, "a@x.example", 1, True, "ann", T0),
             (2, "Bob", "Ray", 200, "b@x.example", 2, True, "bob", T0),
             (3, "Cy", "Fox", 500, None, 3, True, "cy", T0),
             (4, "Di", "Kim", 100, "d@x.example", None, False, "di", T0),   # no store
             (5, "Ed", "Poe", 600, "e@x.example", 4, True, "ed", T0)]
    inventory = [(1, 7, 1, T0), (2, 8, 2, T0)]
    rental = [(1, ts("2005-05-25 11:00:00"), 1, 1, None, 1, T0),
              (2, ts("2005-05-25 23:00:00"), 2, 1, None, 1, T0),
              (3, ts("2006-02-14 15:00:00"), 2, 3, None, 2, T0),
              (4, ts("2006-02-14 15:30:00"), 1, 2, None, 2, T0)]
    customer = [(1, 1, " Ann ", "ZED", "z@x.example", 300, True, T0, T0),
                (2, 1, "Ben", "Öst", None, 100, True, T0, T0),
                (3, 2, "Cat", "O'Neil", "c@x.example", 400, True, T0, T0),
                (4, 2, "Dan", "Never", "n@x.example", 300, True, T0, T0)]   # never pays
    pay = [
        (1, 1, 1, 1, "2.99", "2005-05-25 11:30:37", "2005-05-25 12:00:00"),
        # staff store (Canada) and item store (Australia) differ
        (2, 1, 1, 2, "3.98", "2005-05-25 23:59:59", "2005-05-26 01:00:00"),
        (2, 1, 1, 2, "3.98", "2005-05-25 23:59:59", "2005-05-26 01:00:00"),  # re-sent copy
        (3, 2, 1, None, "1.00", "2005-05-26 00:00:00", "2005-05-26 02:00:00"),  # no rental
        (4, 3, 2, 3, "5.99", "2006-02-14 15:16:03", "2025-08-01 09:00:00"),   # loaded late
        (5, 2, None, 4, "9.99", "2006-02-14 16:00:00", "2006-02-14 17:00:00"),  # no staff
        (6, 3, 1, 1, "4.00", None, "2006-02-15 00:00:00"),                    # no date
        (7, 1, 3, 1, "1.50", "2006-02-14 10:00:00", "2006-02-14 11:00:00"),   # no_country
        (8, 1, 4, 1, "2.50", "2006-02-14 10:00:00", "2006-02-14 11:00:00"),   # no_store
        (9, 9, 5, 1, "0.50", "2006-02-14 10:00:00", "2006-02-14 11:00:00"),   # no_address
        (10, 1, 99, 1, "1.00", "2006-02-14 10:00:00", "2006-02-14 11:00:00"),  # unknown staff
    ]
    payment = [(p, c, s, r, money(a), ts(d), ts(u)) for p, c, s, r, a, d, u in pay]
    return {"film_country": country, "film_city": city, "film_address": address,
            "film_store": store, "film_staff": staff, "film_inventory": inventory,
            "film_rental": rental, "film_customer": customer, "film_payment": payment}


def music_tables() -> dict[str, list[tuple]]:
    customers = [(1, "Al", "Ng", None, "a", "c", None, "USA", "1", "5", None, 3),
                 (2, "Bo", "Ek", "Co", "b", "c", None, "Canada", "2", "5", None, 3),
                 (3, "Cy", "Ma", None, "c", "c", "S", "Germany", "3", "5", None, 4),
                 (4, "Di", "Li", None, "d", "c", None, None, "4", "5", None, 4),
                 (5, "Ev", "Ho", None, "e", "c", None, "", "5", "5", None, None),
                 (6, "Fa", "Wu", None, "f", "c", None, "usa ", "6", "5", None, 5)]
    inv = [
        (1, 1, "2009-01-01 00:00:00", "USA", "1.98"),
        (2, 1, "2009-01-01 10:15:00", "USA", "3.96"),
        (2, 1, "2009-01-01 10:15:00", "USA", "3.96"),       # re-sent copy
        (3, 2, "2010-04-01 00:00:00", "Canada", "0.99"),
        (4, 3, "2011-03-31 00:00:00", "Germany", "5.94"),
        (5, 2, "2011-03-31 00:00:00", "USA", "0.99"),       # billed away from home
        (6, 3, "2011-07-01 00:00:00", "Germany", "7.00"),   # no lines
        (7, 6, "2011-03-31 00:00:00", "usa ", "1.99"),      # a different country string
        (8, 4, "2011-04-01 00:00:00", "", "2.00"),          # empty billing country
    ]
    invoices = [(i, c, ts(d), "addr", "city", None, b, "code", money(t)) for i, c, d, b, t in inv]
    items = [(1, 1, 11, money("0.99"), 1), (2, 1, 12, money("0.99"), 1),
             (3, 2, 13, money("0.99"), 4), (3, 2, 13, money("0.99"), 4),   # re-sent copy
             (4, 3, 14, money("0.99"), 1), (5, 4, 15, money("0.99"), 2),
             (6, 4, 16, money("0.99"), 4), (7, 5, 17, money("0.99"), 1),
             (8, 7, 18, money("1.99"), None),                               # null quantity
             (9, 8, 19, money("1.00"), 2),
             (10, 99, 20, money("0.99"), 1)]                                # no such invoice
    return {"music_customers": customers, "music_invoices": invoices,
            "music_invoice_items": items}


def fixture_sources(spark: SparkSession, **overrides) -> Sources:
    tables = {**film_tables(), **music_tables(), **overrides}
    frames = {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
              for name, rows in tables.items()}
    return Sources.from_frames(spark, frames)
