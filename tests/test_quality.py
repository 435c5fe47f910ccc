"""Source and mart checks on small tables that break each rule, and the helpers under them."""

from __future__ import annotations

import datetime as dt
import os
import threading
from decimal import Decimal as D

import pytest
from fixtures import fixture_sources

from salesmart.operators import checkpointed, lookup_join, run_concurrently, work_tables
from salesmart.plans import quality, staging
from salesmart.plans.mart import Mart


def test_orphan_references(spark):
    got = {r.relation: (r.children, r.null_refs, r.orphan_refs)
           for r in quality.source_orphan_references(fixture_sources(spark, film_rental=[])).collect()}
    assert got == {
        "film_payment.customer_id": (10, 0, 1), "film_payment.staff_id": (10, 1, 1),
        "film_payment.rental_id": (10, 1, 9),      # the rental table is empty
        "film_rental.inventory_id": (0, 0, 0), "film_rental.customer_id": (0, 0, 0),
        "film_staff.store_id": (5, 1, 0), "film_customer.address_id": (4, 0, 0),
        "film_address.city_id": (6, 1, 0), "film_city.country_id": (5, 0, 1),
        "music_invoices.customer_id": (8, 0, 0), "music_invoice_items.invoice_id": (10, 0, 1),
    }


@pytest.fixture(scope="module")
def broken_mart(spark):
    """A repeated date key and sale key, a missing country name, unknown keys, too wide values."""
    return Mart(
        dim_date=spark.createDataFrame(
            [(1, dt.date(2020, 1, 1), "January"), (1, dt.date(2020, 1, 2), "J" * 16)],
            "date_id int, date_val date, month_name string"),
        dim_country=spark.createDataFrame([(1, "A"), (2, None)], "country_id int, country_name string"),
        dim_channel=spark.createDataFrame([(1, "film")], "channel_id int, channel string"),
        fact_sales=spark.createDataFrame(
            [(1, 1, 1, 1, D(10 ** 8), D(1), D(1), 1, 1, 1, 1), (1, 9, 1, None, D(1), D(1), D(1), 1, 1, 1, 1)],
            "fact_sales_id long, date_id int, store_country_id int, channel_id int, total_revenue decimal(20,4), "
            "average_revenue decimal(18,2), average_units decimal(18,2), total_units long, num_customers long, "
            "min_units long, max_units long"),
        fact_customer=spark.createDataFrame(
            [(3, 1, 5)], "customer_country_id int, channel_id int, num_customers long"))


def test_column_rules_are_counted(broken_mart):
    got = {tuple(r) for r in quality.validate_mart_columns(broken_mart).collect() if r.violations}
    assert got == {("dim_date", "month_name", "max_length", 1), ("dim_country", "country_name", "not_null", 1),
                   ("fact_sales", "channel_id", "not_null", 1), ("fact_sales", "total_revenue", "width", 1)}


def test_repeated_keys_are_counted(broken_mart):
    got = {tuple(r) for r in quality.check_mart_primary_keys(broken_mart).collect() if r.duplicated_keys}
    assert got == {("dim_date", "date_id", 2, 1, 1), ("fact_sales", "fact_sales_id", 2, 1, 1)}


def test_unresolved_keys_are_counted(broken_mart):
    assert {tuple(r) for r in quality.check_mart_foreign_keys(broken_mart).collect()} == {
        ("fact_sales.date_id", 2, 1), ("fact_sales.store_country_id", 2, 0), ("fact_sales.channel_id", 2, 1),
        ("fact_customer.customer_country_id", 1, 1), ("fact_customer.channel_id", 1, 0)}


def test_lookup_join_is_the_same_with_and_without_broadcast(spark):
    sales = spark.createDataFrame([(i, k) for i, k in enumerate([1] * 50 + [2, 3, None, None])], "id long, k long")
    lookup = spark.createDataFrame([(1, "a"), (2, "b")], "k long, name string")
    want = {(i, 1, "a") for i in range(50)} | {(50, 2, "b"), (51, 3, None), (52, None, None), (53, None, None)}
    for max_rows in (10, 1):
        got = lookup_join(sales, lookup, "k", max_rows=max_rows).select("id", "k", "name").collect()
        assert len(got) == 54 and {tuple(r) for r in got} == want


def test_a_job_removes_only_its_own_work_tables(spark):
    one = spark.range(3)
    other = []
    with work_tables(spark) as mine:
        run_concurrently([lambda: checkpointed(one, "a"), lambda: checkpointed(one, "b")])
        beside = threading.Thread(target=lambda: other.append(checkpointed(one, "beside")))
        beside.start()
        beside.join()
        stored = [path.removeprefix("file:") for path in mine]
        assert len(stored) == 2 and all(os.path.isdir(path) for path in stored)
    assert not any(os.path.exists(path) for path in stored)
    assert other[0].count() == 3


def test_invoice_tasks_grow_with_the_lines(spark, monkeypatch):
    plain = staging.ingest_music_invoices(fixture_sources(spark)).collect()
    orphans = staging.orphan_invoice_lines(fixture_sources(spark)).collect()
    monkeypatch.setattr(staging, "LINES_PER_TASK", 1)
    lines = fixture_sources(spark).music_invoice_items
    src = fixture_sources(spark).replace(music_invoice_items=lines.crossJoin(spark.range(50)).drop("id"))
    assert staging.invoice_lines(src).rdd.getNumPartitions() == 50 * lines.count()
    assert set(staging.ingest_music_invoices(src).collect()) == set(plain)
    assert staging.orphan_invoice_lines(src).collect() == orphans and len(orphans) == 1
