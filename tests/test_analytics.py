"""Approximate figures against exact counts, the forecast and the value segments."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import analytics, customers
from salesmart.sources import Sources


@pytest.fixture(scope="module")
def src(spark, sf001):
    return Sources.from_root(spark, sf001)


def test_approx_distinct_customers_within_tolerance(src):
    approx = analytics.approx_distinct_customers(src)
    exact = (analytics.placed_sales(src)
             .groupBy(F.year("sale_day").alias("year"), "store_country", "channel")
             .agg(F.count_distinct("customer_id").alias("exact")))
    rows = approx.join(exact, ["year", "store_country", "channel"], "full").collect()
    assert rows and all(r.exact is not None and r.approx_customers is not None for r in rows)
    errors = [abs(r.approx_customers - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_payment_quantiles_are_amounts_with_small_rank_error(src):
    got = analytics.approx_payment_quantiles(src).collect()
    pay = (analytics.placed_sales(src).where(F.col("channel") == "film")
           .select("store_country", "value"))
    amounts = {}
    for r in pay.collect():
        amounts.setdefault(r.store_country, []).append(r.value)
    for r in got:
        values = sorted(amounts[r.store_country])
        n = len(values)
        assert r.payments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            below = sum(x < v for x in values)
            at_most = sum(x <= v for x in values)
            # Some rank held by v lies within 1% of q * n.
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_forecast_recovers_trend_and_season(spark):
    # A made-up series: linear trend plus a fixed offset per quarter.
    season = {1: -50.0, 2: 10.0, 3: 30.0, 4: 10.0}
    rows = []
    for t in range(8 * 4):
        year, quarter = 2015 + t // 4, t % 4 + 1
        rows.append(("film", year, quarter, Decimal(str(1000 + 25 * t + season[quarter]))))
    series = spark.createDataFrame(rows, "channel string, year int, quarter int, revenue decimal(22,2)")
    out = analytics.forecast_quarterly_revenue(series, horizon=4).orderBy("steps_ahead").collect()
    assert [(r.year, r.quarter) for r in out] == [(2023, 1), (2023, 2), (2023, 3), (2023, 4)]
    for i, r in enumerate(out):
        t = 32 + i
        assert float(r.forecast_revenue) == pytest.approx(1000 + 25 * t + season[r.quarter], abs=0.01)


def test_value_segments_cover_every_customer(src):
    seg = customers.customer_value_segments(src)
    profile = customers.customer_purchase_profile(src)
    assert seg.count() == profile.count()
    bad = seg.where(~F.col("r_score").between(1, 5) | ~F.col("f_score").between(1, 5)
                    | ~F.col("m_score").between(1, 5)).count()
    assert bad == 0
    names = {r.segment for r in seg.select("segment").distinct().collect()}
    assert names <= {"champions", "loyal", "big_spenders", "new", "at_risk", "hibernating",
                     "regular"}
