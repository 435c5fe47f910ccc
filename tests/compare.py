"""Row-set comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = [
    "film_country", "film_city", "film_store", "film_staff", "film_address", "film_customer",
    "film_inventory", "film_rental", "film_payment", "music_customers", "music_invoices",
    "music_invoice_items",
]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per source table under ``root``."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, (Decimal, float)):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0)
                 for v in row)


def _sortable(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, str) else v))
                 for v in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        return False
    return a == b


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row lists, compared as sorted multisets."""
    left, right = normalise(spark_rows), normalise(duck_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count: spark {len(left)} vs reference {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(same_value(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= limit:
                break
    return problems
