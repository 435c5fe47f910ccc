"""The units matrix margins: absent quarters, zero cells, half-even and the double-rounded corner."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.plans import reports

SALES_SCHEMA = ("fact_sales_id long, date_val date, year int, quarter int, month int, "
                "month_name string, store_country string, channel string, "
                "total_revenue decimal(20,4), total_units long, num_customers long")


def sales_rows(cells, country="Testland"):
    rows = []
    for i, (year, quarter, units) in enumerate(cells):
        month = 3 * quarter - 2
        rows.append((i + 1, dt.date(year, month, 1), year, quarter, month, "x", country, "film",
                     Decimal("1.0000"), units, 1))
    return rows


@pytest.fixture(scope="module")
def matrix(spark):
    # One country: units 1, 2, 4 in Q1 of 2009-2011 and 4, 5 in Q4 of 2009 and 2011.
    cells = [(2009, 1, 1), (2010, 1, 2), (2011, 1, 4), (2009, 4, 4), (2011, 4, 5)]
    sales = spark.createDataFrame(sales_rows(cells), SALES_SCHEMA)
    return {(r.row_label, r.column_label): r.units
            for r in reports.units_matrix(sales).collect()}


def test_quarter_rows(matrix):
    assert [matrix[("Q1", c)] for c in ("2009", "2010", "2011", "Total", "Average")] == [1, 2, 4, 7, 2]
    assert [matrix[("Q4", c)] for c in ("2009", "2010", "2011", "Total", "Average")] == [4, 0, 5, 9, 3]


def test_margin_rows(matrix):
    assert [matrix[("Total", c)] for c in ("2009", "2010", "2011", "Total", "Average")] == [5, 2, 9, 16, 5]
    assert [matrix[("Average", c)] for c in ("2009", "2010", "2011", "Total", "Average")] == [2, 1, 4, 8, 2]


def test_absent_quarters_have_no_row(matrix):
    assert {label for label, _ in matrix} == {"Q1", "Q4", "Total", "Average"}
    assert len(matrix) == 4 * 5


def brute_force(cells_by_country, years):
    """The matrix computed directly in Python, for comparison."""

    def rnd(num, den):
        return int((Decimal(num) / Decimal(den)).quantize(Decimal(1), rounding="ROUND_HALF_EVEN"))

    out = {}
    for country, cells in cells_by_country.items():
        quarters = sorted({q for (y, q) in cells if y in years})
        n = len(years)
        avgs, totals = [], []
        for q in quarters:
            vals = [cells.get((y, q), 0) for y in years]
            total = sum(vals)
            for y, v in zip(years, vals):
                out[(country, f"Q{q}", str(y))] = v
            out[(country, f"Q{q}", "Total")] = total
            out[(country, f"Q{q}", "Average")] = rnd(total, n)
            totals.append(total)
            avgs.append(rnd(total, n))
        for y in years:
            col = sum(cells.get((y, q), 0) for q in quarters)
            out[(country, "Total", str(y))] = col
            out[(country, "Average", str(y))] = rnd(col, len(quarters))
        out[(country, "Total", "Total")] = sum(totals)
        out[(country, "Total", "Average")] = rnd(sum(totals), n)
        out[(country, "Average", "Total")] = rnd(sum(totals), len(quarters))
        out[(country, "Average", "Average")] = rnd(sum(avgs), len(quarters))
    return out


def test_matches_brute_force_on_several_countries(spark):
    import random

    rng = random.Random(7)
    cells_by_country = {}
    rows = []
    for c in ("Aland", "Bolt", "Cove", "Dune"):
        cells = {}
        for y in (2018, 2019, 2020, 2021):
            for q in (1, 2, 3, 4):
                if rng.random() < 0.6:
                    cells[(y, q)] = rng.randint(0, 9)
        cells_by_country[c] = cells
        rows += sales_rows([(y, q, u) for (y, q), u in cells.items()], c)
    sales = spark.createDataFrame([(i,) + r[1:] for i, r in enumerate(rows)], SALES_SCHEMA)
    top = [r.country for r in reports.top_countries_by_units(sales).orderBy("rank").collect()]
    got = {(r.country, r.row_label, r.column_label): r.units
           for r in reports.units_matrix(sales).collect()}
    want = brute_force({c: cells_by_country[c] for c in top}, [2019, 2020, 2021])
    assert got == want
