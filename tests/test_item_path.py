"""Film sales by served and owned country, from tables stored in buckets."""

from __future__ import annotations

from decimal import Decimal as D

from fixtures import fixture_sources

from salesmart.plans import item_path, reconcile
from salesmart.sources import Sources


def test_cross_store_revenue_by_hand(spark):
    found = item_path.cross_store_revenue(item_path.store_by_rental(fixture_sources(spark)))
    assert {tuple(r) for r in found.collect()} == {
        (2005, "Canada", "Canada", 1, D("2.99")), (2005, "Canada", "Australia", 1, D("3.98")),
        (2005, "Canada", None, 1, D("1.00")), (2006, "Australia", "Australia", 1, D("5.99")),
        (2006, None, "Canada", 5, D("15.49"))}


def test_joins_without_a_shuffle_and_agrees_with_both_paths(spark, sf001):
    src = Sources.from_root(spark, sf001)
    stored = item_path.store_by_rental(src, rows_per_bucket=5000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.payments.join(stored.rentals, "rental_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    rows = item_path.cross_store_revenue(stored).collect()
    for path in ("staff", "item"):
        total = {}
        for r in rows:
            if r[f"{path}_country"] is not None:
                key = r.year, r[f"{path}_country"]
                total[key] = total.get(key, 0) + r.revenue
        compared = reconcile.attribution_path_comparison(src).collect()
        assert total == {(r.year, r.country): r[f"{path}_path_revenue"] for r in compared if (r.year, r.country) in total}
        assert all(r[f"{path}_path_revenue"] == 0 for r in compared if (r.year, r.country) not in total)
