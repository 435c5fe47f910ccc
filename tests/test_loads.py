"""Successive loads, customer periods, traced differences, level shifts and latest rentals.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest
from fixtures import film_tables, fixture_sources, money, ts

from salesmart.plans import customer_periods, incremental, latest_rental, level_shifts, loads, tracing
from salesmart.plans import mart as mart_plans
from salesmart.plans.refresh import MartValidationError
from salesmart.sources import Sources
from salesmart.sources.store import MartStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _natural(mart):
    sales = incremental.natural_fact(mart.fact_sales, mart.dim_date, mart.dim_country, mart.dim_channel)
    return _rows(sales), _rows(mart_plans.denormalize_customers(mart))


def _published(spark, target, version):
    store = MartStore(spark, target)
    return mart_plans.Mart(**{name: store.read(name, version) for name in mart_plans.MART_SCHEMAS})


def _before(src, until):
    """Everything that arrived before ``until``, found row by row from the definition."""
    invoices = sorted({(r.invoice_id, r.invoice_date) for r in src.music_invoices.collect()})
    ids, latest = [], dt.datetime.min
    for i, day in invoices:
        latest = max(latest, day)
        if latest < ts(until):
            ids.append(i)
    return src.replace(film_payment=src.film_payment.where(f"last_update < TIMESTAMP_NTZ '{until}'"),
                       music_invoices=src.music_invoices.where(src.music_invoices.invoice_id.isin(ids)),
                       music_invoice_items=src.music_invoice_items.where(src.music_invoice_items.invoice_id.isin(ids)))


def test_each_load_equals_a_full_build(spark, scratch_dir):
    src = fixture_sources(spark)
    cutoffs = ["2000-01-01 00:00:00", "2006-02-14 11:00:00", "2011-04-01 00:00:00"]
    report = {(r.load_no, r.channel): r for r in loads.load_successively(src, scratch_dir, cutoffs).collect()}
    assert len(report) == 8 and tuple(report[1, "film"])[2:] == (0, 0, D("0.00"), 0, 0, 0)
    for number, until in enumerate([*cutoffs, "2030-01-01 00:00:00"], 1):
        full = mart_plans.mart_from_sources(_before(src, until))
        mart = _published(spark, scratch_dir, number)
        assert _natural(mart) == _natural(full), until
        for channel in ("film", "music"):
            own = [r for r in _natural(full)[0] if r[2] == channel]
            assert report[number, channel].sales_rows == len(own) and report[number, channel].revenue == sum(r[3] for r in own)
    assert report[4, "film"].touched_rows == 1  # the late payment's day
    ids = {v: {r[1:4]: r[0] for r in _rows(_published(spark, scratch_dir, v).fact_sales)} for v in (3, 4)}
    assert all(ids[4][key] == name for key, name in ids[3].items())


def test_loads_by_other_cutoffs_and_after_a_stop(spark, scratch_dir, data_dir):
    src = Sources.from_root(spark, os.path.join(data_dir, "odd"))
    target, other = f"{scratch_dir}/a", f"{scratch_dir}/b"
    loads.load_arrivals(src, target, "2022-05-05 00:00:00")
    broken = src.replace(film_country=src.film_country.selectExpr("country_id", "repeat(country, 60) AS country", "last_update"))
    with pytest.raises(MartValidationError, match="max_length"):
        loads.load_arrivals(broken, target)
    assert MartStore(spark, target).latest_version() == 1
    last = loads.load_successively(src, target, ["2022-05-05 00:00:00"])
    assert last.where("load_no = 2").count() == 2
    loads.load_arrivals(src, other)
    assert _natural(_published(spark, target, 2)) == _natural(_published(spark, other, 1))
    assert _natural(_published(spark, other, 1)) == _natural(mart_plans.mart_from_sources(src))


def test_customers_of_any_span(spark):
    r = np.random.default_rng(1)
    first = dt.date(2020, 1, 1)
    sales = [(first + dt.timedelta(int(d)), str(c), "film", int(n) if n else None)
             for d, c, n in zip(r.integers(0, 500, 900), r.choice(["A", "B"], 900), r.integers(0, 60, 900))]
    returns = customer_periods.customer_returns(
        spark.createDataFrame(sales, "sale_day date, store_country string, channel string, customer_id long")).persist()
    for a, b in ((0, 500), (100, 100), (37, 250), (600, 700)):
        a, b = first + dt.timedelta(a), first + dt.timedelta(b)
        got = {r.store_country: r.num_customers for r in customer_periods.customers_between(returns, a, b).collect()}
        inside = [(c, n) for d, c, _, n in sales if a <= d <= b and n]
        want = {c: len({n for own, n in inside if c in (own, None)}) for c in ("A", "B", None)}
        assert got == {c: n for c, n in want.items() if n}


def test_differences_are_traced_to_single_sales(spark):
    day, kind = dt.date(2024, 2, 29), "channel string, sale_id long, day date, amount decimal(12,2)"
    source = [(c, i, day if i % 7 else None, D(i % 10)) for c in ("film", "music") for i in range(1, 3000)]
    copy = {(c, i): [(c, i, d, a)] for c, i, d, a in source}
    copy["film", 5] = []
    copy["film", 6] = [("film", 6, day, D("6.01"))]
    copy["film", 8] = [("film", 8, day, D("7.99"))]  # both differences cancel out
    copy["music", 2000] *= 2
    copy["music", 14] = [("music", 14, day, D(4))]
    copy["music", 15] = [("music", 15, None, D(5))]
    copy["music", 9_000_000] = [("music", 9_000_000, day, D(1))]
    frames = [spark.createDataFrame(rows, kind) for rows in (source, [r for rows in copy.values() for r in rows])]
    assert _rows(tracing.trace_differences(*frames)) == sorted([
        ("film", 5, "missing", day, None, D(5), None), ("film", 6, "amount", day, day, D(6), D("6.01")),
        ("film", 8, "amount", day, day, D(8), D("7.99")), ("music", 14, "day", None, day, D(4), D(4)),
        ("music", 15, "day", day, None, D(5), D(5)), ("music", 2000, "repeated", day, day, D(0), D(0)),
        ("music", 9_000_000, "unknown", None, day, None, D(1))], key=str)
    sums = [tracing.range_sums(df) for df in frames]
    ranges = {tuple(r) for r in tracing.differing_ranges(*sums).collect()}
    assert ranges == {("film", 0), ("music", 0), ("music", 31), ("music", 140625)}
    assert tracing.trace_differences(frames[0], frames[0]).collect() == []


def test_best_cuts_are_the_cheapest():
    r = np.random.default_rng(7)
    for n in (3, 6, 9, 10):
        for _ in range(30):
            ranks = r.permutation(n) + 1.0 if n % 2 else r.integers(1, 4, n).astype(float)
            price = 1.5 * np.mean(np.diff(ranks) ** 2) * np.log(n)
            options = []
            for k in range(n // 2):
                for cuts in combinations(range(2, n - 1), k):
                    edges = [0, *cuts, n]
                    if min(np.diff(edges)) >= 2:
                        spread = sum(((ranks[a:b] - ranks[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                        options.append((round(spread + price * (k + 1), 6), k, cuts))
            assert level_shifts.best_cuts(ranks, 2) == (min(options)[2] if n > 3 else ())


def test_planted_shift_is_found_on_its_day(spark):
    r = np.random.default_rng(4)
    first, rows = dt.date(2024, 1, 1), []
    for i in range(200):
        noise = int(r.integers(0, 300))
        rows += [(first + dt.timedelta(i), "A", "film", D(1000 + noise + 400 * (i >= 90)) / 100),
                 (first + dt.timedelta(i), "B", "film", D(5))]
    sales = spark.createDataFrame(rows, "date_val date, store_country string, channel string, total_revenue decimal(20,4)")
    found = level_shifts.revenue_level_shifts(sales).collect()
    assert {(r.store_country, r.shift_day) for r in found} == {(c, first + dt.timedelta(90)) for c in ("A", None)}
    own = [row[3] for row in rows if row[1] == "A"]
    row = next(r for r in found if r.store_country)
    assert row.average_before == round(sum(own[:90]) / 90, 2) and row.average_after == round(sum(own[90:]) / 110, 2)


def test_latest_rental_before_a_payment(spark):
    t0 = dt.datetime(2020, 1, 1)
    rental = [(i, ts(at), item, c, None, 1, t0) for i, at, item, c in [
        (1, "2020-01-01 10:00:00", 1, 1), (2, "2020-01-05 10:00:00", 2, 1), (3, "2020-01-05 10:00:00", 1, 1),
        (4, "2020-01-05 12:00:00", 2, 1), (5, "2020-01-01 00:00:00", 99, 2)]]
    pay = [(i, c, 1, r, money("1.00"), ts(at), t0) for i, c, r, at in [
        (1, 1, None, "2020-01-05 10:00:00"), (2, 1, 77, "2020-01-05 09:59:59"), (3, 1, None, "2021-01-01 00:00:00"),
        (4, 1, None, "2020-01-01 09:00:00"), (5, 1, None, None), (6, 2, None, "2020-02-01 00:00:00"),
        (7, 3, None, "2020-02-01 00:00:00"), (8, 1, 4, "2020-02-01 00:00:00"), (1, 1, None, "2020-01-05 10:00:00")]]
    src = fixture_sources(spark, film_rental=rental, film_payment=pay, film_inventory=film_tables()["film_inventory"])
    got = {r.payment_id: (r.rental_id, r.store_country) for r in latest_rental.place_payments_without_rental(src).collect()}
    assert got == {1: (3, "Canada"), 2: (1, "Canada"), 3: (4, "Australia"), 4: (None, None), 5: (None, None),
                   6: (5, None), 7: (None, None)}
