"""Reports, source checks and customer queries, worked out by hand from the fixture tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from fixtures import fixture_sources

from salesmart.plans import customers, incremental, quality, reconcile, reports
from salesmart.plans.mart import report_customers, report_sales


@pytest.fixture(scope="module")
def src(spark):
    return fixture_sources(spark)


def rows(df) -> set[tuple]:
    out = [tuple(r) for r in df.collect()]
    assert len(out) == len(set(out))
    return set(out)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_headline_metrics(src):
    # Canada is the only country of 2005, so the best pair has no runner-up.
    assert rows(reports.headline_metrics(report_sales(src), report_customers(src))) == {
        (2011, D("8.92"), 2005, "Canada", D("7.97"), None, None, 2005, 2011, 7, 6, "Canada", 2011, 2010)}


def test_customer_reports(src):
    ranked = report_customers(src)
    assert rows(reports.customers_by_country(ranked)) == {
        (1, "Canada", 2), (2, "Cote d'Ivoire", 1), (3, "Germany", 1), (4, "USA", 1), (5, "United States", 1),
        (6, "usa ", 1)}
    assert rows(reports.customer_summary(ranked)) == {(7, 6, "Canada", "Cote d'Ivoire", "Germany")}


def test_growth_and_rollup_by_period(spark):
    sales = spark.createDataFrame(
        [(2020, 4, "film", D(10), 4), (2021, 1, "film", D(15), 5), (2021, 3, "film", D(3), 1)],
        "year int, quarter int, channel string, total_revenue decimal(20,4), total_units long")
    assert rows(reports.quarterly_revenue_growth(sales)) == {
        ("film", 2020, 4, D(10), None, None), ("film", 2021, 1, D(15), D(10), 0.5),
        ("film", 2021, 3, D(3), None, None)}     # the quarter before it has no sale
    assert rows(reports.revenue_rollup_by_period(sales)) == {
        ("channel", 2020, 4, "film", D(10), 4), ("channel", 2021, 1, "film", D(15), 5),
        ("channel", 2021, 3, "film", D(3), 1), ("quarter", 2020, 4, None, D(10), 4),
        ("quarter", 2021, 1, None, D(15), 5), ("quarter", 2021, 3, None, D(3), 1),
        ("year", 2020, None, None, D(10), 4), ("year", 2021, None, None, D(18), 6),
        ("all", None, None, None, D(28), 10)}


def test_source_checks(src):
    assert rows(quality.source_duplicate_rows(src)) == {
        ("film_payment", 11, 10, 1, 1, 0), ("film_rental", 4, 4, 0, 0, 0), ("film_customer", 4, 4, 0, 0, 0),
        ("music_invoices", 9, 8, 1, 1, 0), ("music_invoice_items", 11, 10, 1, 1, 0),
        ("music_customers", 6, 6, 0, 0, 0)}
    assert [r.payment_id for r in quality.preview_source_table(src).orderBy("payment_id").collect()] == [1, 2, 3, 4, 5]
    assert rows(quality.country_spelling_conflicts(src)) == {
        ("usa", "USA", "music_customers", 1), ("usa", "usa ", "music_customers", 1),
        ("usa", "USA", "music_invoices", 3), ("usa", "usa ", "music_invoices", 1)}
    assert rows(quality.invoice_total_mismatch(src)) == {(7, D("1.99"), D("0.00"), D("1.99"))}
    assert rows(quality.invoices_without_lines(src)) == {(6, 3, day("2011-07-01"), "Germany", D("7.00"))}


def test_registered_and_billed_customers(src):
    assert rows(customers.registered_vs_buying_customers(src)) == {
        ("film", "United States", 2, 1), ("film", "Canada", 1, 1), ("film", "Cote d'Ivoire", 1, 1),
        ("music", "USA", 1, 1), ("music", "Canada", 1, 1), ("music", "Germany", 1, 1), ("music", "usa ", 1, 1)}
    assert rows(customers.billing_vs_home_country(src)) == {("Canada", "USA", 1, D("0.99")), (None, "", 1, D("2.00"))}


def test_customer_revenue(src):
    assert rows(customers.top_customers_by_revenue(src)) == {
        ("film", 1, 1, D("11.97"), 5), ("film", 2, 2, D("10.99"), 2), ("film", 3, 3, D("9.99"), 2),
        ("film", 4, 9, D("0.50"), 1), ("music", 1, 3, D("12.94"), 2), ("music", 2, 1, D("5.94"), 2),
        ("music", 3, 4, D("2.00"), 1), ("music", 4, 6, D("1.99"), 1), ("music", 5, 2, D("1.98"), 2)}
    last = day("2006-02-14")
    assert rows(customers.customer_purchase_profile(src)) == {
        ("film", 1, last, 5, D("11.97")), ("film", 2, last, 2, D("10.99")), ("film", 3, last, 1, D("5.99")),
        ("film", 9, last, 1, D("0.50")), ("music", 1, day("2009-01-01"), 2, D("5.94")),
        ("music", 2, day("2011-03-31"), 2, D("1.98")), ("music", 3, day("2011-07-01"), 2, D("12.94")),
        ("music", 4, day("2011-04-01"), 1, D("2.00")), ("music", 6, day("2011-03-31"), 1, D("1.99"))}


def test_attribution_and_late_payments(src):
    assert rows(reconcile.attribution_path_comparison(src)) == {
        (2005, "Canada", D("7.97"), D("2.99"), D("4.98")), (2005, "Australia", D("0.00"), D("3.98"), D("-3.98")),
        (2006, "Australia", D("5.99"), D("5.99"), D("0.00")), (2006, "Canada", D("0.00"), D("15.49"), D("-15.49"))}
    assert rows(incremental.late_arriving_payments(src, "2025-07-01 00:00:00")) == {
        (day("2006-02-14"), "Australia", 1, D("5.99"))}


@pytest.mark.parametrize(("year", "country", "revenue", "verdict"), [
    (2006, "Canada", "15.00", "PASS"),         # the sources' best pair has 15.49
    (2006, "Canada", "14.00", "FAIL"), (2005, "Canada", "15.49", "FAIL"), (2006, "USA", "15.49", "FAIL")])
def test_best_year_and_country_verdict(spark, src, year, country, revenue, verdict):
    sales = spark.createDataFrame([(year, country, D(revenue))],
                                  "year int, store_country string, total_revenue decimal(20,4)")
    assert reconcile.reconcile_top_year_country(src, sales).first().verdict == verdict


@pytest.mark.parametrize(("country", "units", "verdict"), [
    ("GERMANY", 5, "PASS"), ("Germany", 4, "FAIL"), ("USA", 6, "FAIL")])     # Germany sold 6 in the sources
def test_top_units_verdict(spark, src, country, units, verdict):
    sales = spark.createDataFrame([(2011, 1, country, units)],
                                  "year int, quarter int, store_country string, total_units long")
    assert reconcile.reconcile_top_units(src, sales).first().verdict == verdict
