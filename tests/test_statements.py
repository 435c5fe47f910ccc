"""Statements, cohorts, markets and the displayed report, worked out by hand from the fixture tables."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from fixtures import fixture_sources, music_tables

from salesmart.plans import customers, markets, report_tables, statements
from salesmart.plans.mart import report_customers, report_sales


@pytest.fixture(scope="module")
def src(spark):
    return fixture_sources(spark)


def rows(df) -> set[tuple]:
    out = [tuple(r) for r in df.collect()]
    assert len(out) == len(set(out))
    return set(out)


def test_statement_keeps_missing_dates_and_countries(src):
    assert rows(statements.complete_revenue_statement(src)) == {
        ("film", 2005, 2, "Canada", 3, D("7.97")),
        ("film", 2006, 1, "Australia", 1, D("5.99")),
        ("film", 2006, 1, None, 5, D("15.49")),
        ("film", None, None, "Canada", 1, D("4.00")),
        ("music", 2009, 1, "USA", 2, D("5.94")),
        ("music", 2010, 2, "Canada", 1, D("0.99")),
        ("music", 2011, 1, "Germany", 1, D("5.94")),
        ("music", 2011, 1, "USA", 1, D("0.99")),
        ("music", 2011, 1, "usa ", 1, D("1.99")),
        ("music", 2011, 2, None, 1, D("2.00")),
        ("music", 2011, 3, "Germany", 1, D("7.00")),
    }


def test_product_sales(src):
    got = statements.product_sales(src).collect()
    assert {tuple(r)[:4] for r in got} == {
        ("film", 7, 7, D("22.48")), ("film", 8, 2, D("9.97")), ("film", None, 1, D("1.00")),
        ("music", 11, 1, D("0.99")), ("music", 12, 1, D("0.99")), ("music", 13, 4, D("3.96")),
        ("music", 14, 1, D("0.99")), ("music", 15, 2, D("1.98")), ("music", 16, 4, D("3.96")),
        ("music", 17, 1, D("0.99")), ("music", 18, 0, D("0.00")), ("music", 19, 2, D("2.00")),
    }
    assert next(r.revenue_share for r in got if r.product_id == 7) == pytest.approx(22.48 / 33.45)
    assert sum(r.revenue_share for r in got) == pytest.approx(2)


def test_product_share_is_null_without_revenue(spark):
    free = [(p, 1, 1, 1, D("0.00"), None, None) for p in (1, 2)]
    got = statements.product_sales(fixture_sources(spark, film_payment=free, music_invoices=[])).collect()
    assert [tuple(r) for r in got] == [("film", 7, 2, D("0.00"), None)]


def test_cohorts(src):
    assert rows(customers.customer_cohort_retention(src)) == {
        ("film", 2005, 2, 0, 2, 2, D("7.97"), 1.0),
        ("film", 2005, 2, 3, 2, 2, D("14.99"), 1.0),
        ("film", 2006, 1, 0, 2, 2, D("6.49"), 1.0),
        ("music", 2009, 1, 0, 1, 1, D("5.94"), 1.0),
        ("music", 2010, 2, 0, 1, 1, D("0.99"), 1.0),
        ("music", 2010, 2, 3, 1, 1, D("0.99"), 1.0),
        ("music", 2011, 1, 0, 2, 2, D("7.93"), 1.0),
        ("music", 2011, 1, 2, 2, 1, D("7.00"), 0.5),
        ("music", 2011, 2, 0, 1, 1, D("2.00"), 1.0),
    }


def test_register_joins_accounts_by_email(spark):
    # Made-up addresses: 1 and 3 match film accounts, 2 is blank, 5 never buys.
    emails = {1: " Z@X.example\t", 2: "   ", 3: "n@x.EXAMPLE", 4: None, 5: "e@x.example", 6: "f@x.example"}
    accounts = [r[:10] + (emails[r[0]],) + r[11:] for r in music_tables()["music_customers"]]
    got = rows(customers.unified_customer_register(fixture_sources(spark, music_customers=accounts)))
    assert got == {
        ("film", 1, "z@x.example", 1, 1, D("11.97"), D("5.94"), "both"),
        ("film", 2, None, 1, 0, D("10.99"), D("0.00"), "film"),
        ("film", 3, "c@x.example", 1, 0, D("9.99"), D("0.00"), "film"),
        ("film", 4, "n@x.example", 1, 1, D("0.00"), D("12.94"), "music"),
        ("music", 2, None, 0, 1, D("0.00"), D("1.98"), "music"),
        ("music", 4, None, 0, 1, D("0.00"), D("2.00"), "music"),
        ("music", 5, "e@x.example", 0, 1, D("0.00"), D("0.00"), "none"),
        ("music", 6, "f@x.example", 0, 1, D("0.00"), D("1.99"), "music"),
    }


def test_markets_join_spellings(src):
    got = rows(markets.revenue_by_harmonized_market(report_sales(src), report_customers(src),
                                                    markets.market_crosswalk(src)))
    assert got == {
        ("united states", D("0.00"), D("8.92"), D("8.92"), 1, 2),
        ("canada", D("7.97"), D("0.99"), D("8.96"), 1, 1),
        ("australia", D("5.99"), D("0.00"), D("5.99"), 0, 0),
        ("germany", D("0.00"), D("5.94"), D("5.94"), 0, 1),
        ("côte d'ivoire", D("0.00"), D("0.00"), D("0.00"), 1, 0),
    }


def test_crosswalk_ignores_case_space_and_unicode_form(spark):
    names = [" VIET NAM ", "Cote d’Ivoire", "CÔTE D'IVOIRE", "Uk", "Ukraine"]
    countries = [(i, name, None) for i, name in enumerate(names)]
    src = fixture_sources(spark, film_country=countries, music_customers=[], music_invoices=[])
    assert rows(markets.market_crosswalk(src)) == set(zip(
        names, ["vietnam", "côte d'ivoire", "côte d'ivoire", "united kingdom", "ukraine"]))


@pytest.fixture(scope="module")
def displayed(src):
    """Table number -> (column labels, row labels, texts row by row)."""
    cells = report_tables.written_report_tables(report_sales(src), report_customers(src)).collect()
    tables = {}
    for no in {c.table_no for c in cells}:
        mine = [c for c in cells if c.table_no == no]
        at = {(c.row_no, c.column_no): c.cell_text for c in mine}
        columns = dict(sorted({c.column_no: c.column_label for c in mine}.items()))
        labels = dict(sorted({c.row_no: c.row_label for c in mine}.items()))
        assert list(columns) == list(range(1, len(columns) + 1)) and list(labels) == list(range(1, len(labels) + 1))
        assert len(mine) == len(at) == len(columns) * len(labels)
        tables[no] = (list(columns.values()), list(labels.values()), [[at[r, c] for c in columns] for r in labels],
                      {c.country for c in mine})
    return tables


def test_displayed_revenue_tables(displayed):
    assert displayed[1] == (["2010", "2011", "Total"], ["Canada", "USA", "Germany", "usa "], [
        ["$1", "$0", "$9"], ["$0", "$1", "$7"], ["$0", "$6", "$6"], ["$0", "$2", "$2"]], {None})
    assert displayed[2][:3] == (
        ["Q1", "Q2", "Q3", "Q4", "Average"], ["Canada", "USA", "Australia", "Germany", "usa "], [
            ["0", "9", "0", "0", "2"], ["7", "0", "0", "0", "2"], ["6", "0", "0", "0", "1"],
            ["6", "0", "0", "0", "1"], ["2", "0", "0", "0", "0"]])
    assert displayed[4][:3] == (["2005", "2006", "2009", "2010", "2011", "Total"], ["film", "music"], [
        ["8", "6", "0", "0", "0", "14"], ["0", "0", "6", "1", "9", "16"]])
    assert displayed[5][:3] == (["Film", "Music"], ["2005Q2", "2006Q1", "2009Q1", "2010Q2", "2011Q1"], [
        ["8", ""], ["6", ""], ["", "6"], ["", "1"], ["", "9"]])


def test_displayed_customers_and_units(displayed):
    assert displayed[3][:3] == (
        ["Film", "Music", "Total"], ["Canada", "Cote d'Ivoire", "Germany", "USA", "United States"], [
            ["1", "1", "2"], ["1", "0", "1"], ["0", "1", "1"], ["0", "1", "1"], ["1", "0", "1"]])
    assert displayed[6] == (["2009", "2010", "2011", "Total", "Average"], ["Q1", "Total", "Average"],
                            [["6", "0", "1", "7", "2"]] * 3, {"USA"})
    assert set(displayed) == set(range(1, 9))
    assert (displayed[7][3], displayed[8][3]) == ({"Germany"}, {"Canada"})
