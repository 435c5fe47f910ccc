"""Refresh and publish, incremental merge, and the rendered report."""

from __future__ import annotations

import os

import pytest
from fixtures import fixture_sources, film_tables

from salesmart.plans import incremental, refresh
from salesmart.plans import mart as mart_plans
from salesmart.sources.store import MartStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_publishes_and_repeats(spark, scratch_dir):
    src = fixture_sources(spark)
    target = os.path.join(scratch_dir, "mart")
    counts = {r.table_name: r.row_count for r in refresh.refresh_sales_mart(src, target).collect()}
    assert counts == {"dim_country": 7, "dim_date": 6, "dim_channel": 2, "fact_sales": 8,
                      "fact_customer": 7}
    first = refresh.read_published_mart(spark, target)
    refresh.refresh_sales_mart(fixture_sources(spark), target).collect()
    store = MartStore(spark, target)
    assert store.latest_version() == 2
    second = refresh.read_published_mart(spark, target)
    for name, df in first.tables().items():
        assert _rows(df) == _rows(second.tables()[name]), name


def test_refresh_stops_before_writing_on_unresolved_key(spark, scratch_dir):
    # An empty country string cannot be a dimension member, so its sales
    # would have no key: the refresh must stop and publish nothing.
    film = film_tables()
    film["film_country"] = [(cid, "" if cid == 1 else name, t)
                            for cid, name, t in film["film_country"]]
    src = fixture_sources(spark, film_country=film["film_country"])
    target = os.path.join(scratch_dir, "mart")
    with pytest.raises(refresh.MartValidationError):
        refresh.refresh_sales_mart(src, target)
    assert MartStore(spark, target).latest_version() is None
    assert not os.path.exists(os.path.join(target, "v=1"))


def test_incremental_merge_equals_full_build(spark, scratch_dir):
    src = fixture_sources(spark)
    state = os.path.join(scratch_dir, "incremental")
    cutoff = "2025-07-01 00:00:00"
    incremental.build_base(src, cutoff, state)
    base = spark.read.parquet(os.path.join(state, "v=0", "fact_sales"))
    merged = incremental.merge_late_payments(src, state, cutoff)
    full = mart_plans.mart_from_sources(fixture_sources(spark))
    want = incremental.natural_fact(full.fact_sales, full.dim_date, full.dim_country,
                                    full.dim_channel)
    assert _rows(merged) == _rows(want)
    # The late payment creates a (day, country) group the base did not have.
    assert len(_rows(merged)) == len(_rows(base)) + 1
    # A second merge replays the same loads and changes nothing.
    again = incremental.merge_late_payments(src, state, cutoff)
    assert _rows(again) == _rows(want)


def test_merge_adds_invoices_that_came_after_the_base(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    src = fixture_sources(spark)
    early = src.replace(music_invoices=src.music_invoices.where("invoice_id <= 3"),
                        music_invoice_items=src.music_invoice_items.where("invoice_id <= 3"))
    incremental.build_base(early, "2025-07-01 00:00:00", state)
    half = src.replace(music_invoices=src.music_invoices.where("invoice_id <= 4"))
    incremental.merge_late_payments(half, state)
    merged = incremental.merge_late_payments(src, state)
    full = mart_plans.mart_from_sources(fixture_sources(spark))
    assert _rows(merged) == _rows(incremental.natural_fact(full.fact_sales, full.dim_date, full.dim_country, full.dim_channel))


def test_create_mart_publishes_typed_empty_tables(spark, scratch_dir):
    from salesmart.plans.mart import MART_SCHEMAS

    target = os.path.join(scratch_dir, "mart")
    assert refresh.create_mart(spark, target) == 1
    published = refresh.read_published_mart(spark, target)
    for name, df in published.tables().items():
        assert df.count() == 0
        assert [f.name for f in df.schema] == [f.name for f in MART_SCHEMAS[name]]


def test_mart_tables_follow_declared_schemas(spark):
    from salesmart.plans.mart import MART_SCHEMAS

    m = mart_plans.mart_from_sources(fixture_sources(spark))
    for name, df in m.tables().items():
        want = [(f.name, f.dataType) for f in MART_SCHEMAS[name]]
        assert [(f.name, f.dataType) for f in df.schema] == want, name


def test_ingest_writes_staged_sales_and_quarantines(spark, scratch_dir):
    from salesmart.plans import staging

    paths = staging.write_ingest(fixture_sources(spark), os.path.join(scratch_dir, "staged"))
    payments = spark.read.parquet(paths["film_payments"])
    assert payments.count() == payments.select("payment_id").distinct().count() == 9
    assert [r.payment_id for r in spark.read.parquet(paths["quarantine_undated_payments"])
            .collect()] == [6]
    assert spark.read.parquet(paths["music_invoices"]).count() == 8
    assert [r.invoice_line_id for r in spark.read.parquet(paths["quarantine_orphan_lines"])
            .collect()] == [10]


def test_refresh_removes_its_work_tables(spark, scratch_dir):
    from salesmart.session import shared_dir

    work = os.path.join(shared_dir(spark), "salesmart-work")
    before = set(os.listdir(work)) if os.path.isdir(work) else set()
    src = fixture_sources(spark)
    refresh.refresh_sales_mart(src, os.path.join(scratch_dir, "mart")).collect()
    after = set(os.listdir(work)) if os.path.isdir(work) else set()
    assert after <= before


def test_render_writes_every_section_and_the_summary(spark, scratch_dir):
    from salesmart.plans import render, report_tables

    m = mart_plans.mart_from_sources(fixture_sources(spark))
    target = os.path.join(scratch_dir, "report")
    listing = {r.section: r.rows for r in render.render_business_report(
        spark, mart_plans.denormalize_sales(m), mart_plans.denormalize_customers(m),
        target).collect()}
    assert set(listing) == {name for name, _ in render.SECTIONS}
    assert listing["headline_metrics"] == 1
    text = "\n".join(r.value for r in spark.read.text(os.path.join(target, "report.md")).collect())
    assert "best year was 2011" in text
    assert "| Canada | $1 | $0 | $9 |" in text
    titles = [line for line in text.splitlines() if line.startswith("## ")]
    assert titles == [f"## {title}" for title in (*report_tables.TITLES.values(), "Units sold in USA",
                                                  "Units sold in Germany", "Units sold in Canada")]


def test_two_writers_of_one_version_never_mix(spark, scratch_dir):
    first, second = MartStore(spark, scratch_dir), MartStore(spark, scratch_dir)
    tables = ["a", "b"]
    for step in range(2):  # both write the same version, table by table in turn
        for name, store in (("first", first), ("second", second)):
            store.write_table(1, tables[step], spark.createDataFrame([(name,)], "writer string"))
    first.commit(1)
    reader = MartStore(spark, scratch_dir)
    assert reader.read("a").first()[0] == "first"
    second.commit(1)
    assert reader.read("b").first()[0] == "first"
    later = MartStore(spark, scratch_dir)
    assert [later.read(t).first()[0] for t in tables] == ["second", "second"]
