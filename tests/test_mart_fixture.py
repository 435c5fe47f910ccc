"""Staging, mart, reports and checks on the hand-sized fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from fixtures import fixture_sources

from salesmart.plans import mart as mart_plans
from salesmart.plans import quality, reconcile, reports, staging
from salesmart.plans.mart import denormalize_customers, denormalize_sales


@pytest.fixture(scope="module")
def src(spark):
    return fixture_sources(spark)


@pytest.fixture(scope="module")
def mart(src):
    return mart_plans.mart_from_sources(src)


def day(text):
    return dt.date.fromisoformat(text)


def test_film_daily(src):
    rows = {(r.trans_date, r.store_country): r for r in staging.daily_sales_film(src).collect()}
    assert set(rows) == {(day("2005-05-25"), "Canada"), (day("2005-05-26"), "Canada"),
                         (day("2006-02-14"), "Australia")}
    first = rows[(day("2005-05-25"), "Canada")]
    # 6.97 / 2 = 3.485 rounds half to even; the copy of payment 2 counts once.
    assert (first.total_revenue, first.average_revenue, first.total_units) == (D("6.97"), D("3.48"), 2)
    assert (first.average_units, first.num_customers, first.min_units, first.max_units) == (
        D("1.00"), 1, 1, 1)


def test_music_daily(src):
    rows = {(r.trans_date, r.store_country): r for r in staging.daily_sales_music(src).collect()}
    assert set(rows) == {(day("2009-01-01"), "USA"), (day("2010-04-01"), "Canada"),
                         (day("2011-03-31"), "Germany"), (day("2011-03-31"), "USA"),
                         (day("2011-03-31"), "usa ")}
    usa = rows[(day("2009-01-01"), "USA")]
    assert (usa.total_revenue, usa.average_revenue, usa.total_units, usa.average_units) == (
        D("5.94"), D("2.97"), 6, D("3.00"))
    assert (usa.num_customers, usa.min_units, usa.max_units) == (1, 2, 4)
    odd = rows[(day("2011-03-31"), "usa ")]
    assert (odd.total_units, odd.average_units, odd.min_units) == (0, D("0.00"), 0)


def test_customers(src):
    film = {r.customer_country: r.num_customers
            for r in staging.customers_by_home_country_film(src).collect()}
    music = {r.customer_country: r.num_customers
             for r in staging.customers_by_home_country_music(src).collect()}
    assert film == {"United States": 1, "Canada": 1, "Cote d'Ivoire": 1}
    assert music == {"USA": 1, "Canada": 1, "Germany": 1, "usa ": 1}


def test_dimensions(mart):
    names = [r.country_name for r in mart.dim_country.orderBy("country_id").collect()]
    assert names == ["Australia", "Canada", "Cote d'Ivoire", "Germany", "USA", "United States",
                     "usa "]
    dates = [r.date_val for r in mart.dim_date.orderBy("date_id").collect()]
    assert dates == [day(d) for d in ("2005-05-25", "2005-05-26", "2006-02-14", "2009-01-01",
                                      "2010-04-01", "2011-03-31")]
    first = mart.dim_date.where("date_id = 1").first()
    assert (first.day, first.month, first.quarter, first.year, first.month_name) == (
        25, 5, 2, 2005, "May")


def test_fact_keys_dense_and_ordered(mart):
    facts = mart.fact_sales.orderBy("fact_sales_id").collect()
    assert [f.fact_sales_id for f in facts] == list(range(1, len(facts) + 1))
    keys = [(f.date_id, f.store_country_id, f.channel_id) for f in facts]
    assert keys == sorted(keys)
    assert len(facts) == 8


def test_reports(mart):
    sales = mart_plans.denormalize_sales(mart)
    assert tuple(reports.best_year(sales).first()) == (2011, D("8.92"))
    assert tuple(reports.best_year_country(sales).first()) == (2005, "Canada", D("7.97"))
    assert tuple(reports.runner_up_country(sales).first()) == (2005, None, None)
    top = [tuple(r) for r in reports.top_countries_recent_years(sales).orderBy("rank").collect()]
    assert top == [
        (1, "Canada", 2010, 2011, D("0.99"), D("0.00"), D("8.96")),
        (2, "USA", 2010, 2011, D("0.00"), D("0.99"), D("6.93")),
        (3, "Germany", 2010, 2011, D("0.00"), D("5.94"), D("5.94")),
        (4, "usa ", 2010, 2011, D("0.00"), D("1.99"), D("1.99")),
    ]
    shown = reports.formatted_top_countries(sales).orderBy("rank").first()
    assert (shown.revenue_first_year, shown.total_revenue) == ("$1", "$9")


def test_unplaceable(src):
    got = {(r.channel, r.reason): (r.sales, r.revenue)
           for r in quality.unplaceable_sales(src).collect()}
    assert got == {("film", "no_staff"): (2, D("10.99")), ("film", "no_date"): (1, D("4.00")),
                   ("film", "no_country"): (1, D("1.50")), ("film", "no_store"): (1, D("2.50")),
                   ("film", "no_address"): (1, D("0.50")), ("music", "no_lines"): (1, D("7.00")),
                   ("music", "no_country"): (1, D("2.00"))}


def test_reconciliation_verdicts(src, mart):
    usa = reconcile.reconcile_customer_count(src, denormalize_customers(mart), "USA").first()
    assert (usa.source_value, usa.mart_value, usa.verdict) == (1, 1, "PASS")
    us = reconcile.reconcile_customer_count(src, denormalize_customers(mart), "United States").first()
    assert (us.source_value, us.mart_value, us.verdict) == (2, 1, "FAIL")
    total = reconcile.reconcile_total_revenue(src, denormalize_sales(mart)).first()
    assert (total.source_value, total.mart_value, total.verdict) == (D("48.31"), D("29.81"), "FAIL")
    channels = {r.channel: r.verdict
                for r in reconcile.reconcile_channel_revenue(src, denormalize_sales(mart)).collect()}
    assert channels == {"film": "FAIL", "music": "FAIL"}


def test_reconciliation_passes_on_clean_sources(spark):
    from fixtures import film_tables, music_tables

    film, music = film_tables(), music_tables()
    clean_pay = [p for p in film["film_payment"] if p[0] in (1, 2, 3, 4)]
    clean_inv = [i for i in music["music_invoices"] if i[0] in (1, 2, 3, 4, 5)]
    clean = fixture_sources(spark, film_payment=clean_pay, music_invoices=clean_inv)
    m = mart_plans.mart_from_sources(clean)
    assert reconcile.reconcile_total_revenue(clean, denormalize_sales(m)).first().verdict == "PASS"
    assert {r.verdict for r in reconcile.reconcile_channel_revenue(clean, denormalize_sales(m)).collect()} == {"PASS"}


def test_daily_revenue_lists_one_sided_days(src, mart):
    rows = {r.sale_day: r for r in reconcile.reconcile_daily_revenue(src, denormalize_sales(mart), "music").collect()}
    assert rows[day("2011-07-01")].mart_value is None
    assert rows[day("2011-07-01")].source_value == D("7.00")


def test_mart_checks_clean(mart):
    assert all(r.duplicated_keys == 0 for r in quality.check_mart_primary_keys(mart).collect())
    assert all(r.orphan_rows == 0 for r in quality.check_mart_foreign_keys(mart).collect())
    assert all(r.violations == 0 for r in quality.validate_mart_columns(mart).collect())
