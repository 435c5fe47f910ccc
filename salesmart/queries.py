"""Named queries: one function of ``(spark, root)`` per query.

``root`` is a folder holding the twelve source tables as
``<table>.parquet``.  Each function reads them strictly (declared schemas)
and returns a DataFrame.  Tables that a result reads several times are stored
first, so some functions run Spark jobs before they return.
Jobs that must write (refresh, report rendering, incremental merge,
streaming) write under the session's shared folder (``spark.checkpoint.dir``)
unless a target is given.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import analytics, customer_periods, customers, incremental, item_path, latest_rental, level_shifts, loads
from salesmart.plans import mart as mart_plans
from salesmart.plans import markets, profile, quality, reconcile, refresh, render, report_tables, reports, staging, statements
from salesmart.session import shared_dir
from salesmart.sources import Sources

# Load time after which film payments count as late in the incremental queries.
LATE_CUTOFF = "2025-07-01 00:00:00"
# Arrival times that part the successive loads.
LOAD_CUTOFFS = ["2021-01-01 00:00:00", "2023-01-01 00:00:00", "2025-01-01 00:00:00"]


def _sources(spark: SparkSession, root: str) -> Sources:
    return Sources.from_root(spark, root)


def _mart(spark: SparkSession, root: str) -> mart_plans.Mart:
    return mart_plans.mart_from_sources(_sources(spark, root))


def _work_dir(spark: SparkSession, job: str, root: str, fresh: bool) -> str:
    """A folder for a writing job under the shared folder.

    ``fresh`` gives every run its own folder; otherwise the folder is stable
    per source root, so reruns find (and build on) earlier versions.
    """
    tag = uuid.uuid4().hex if fresh else hashlib.sha1(root.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/salesmart/{job}/{tag}"


# ------------------------------------------------------------------ staging

def ingest_film_payments(spark: SparkSession, root: str) -> DataFrame:
    """Stage the film source and quarantine undated payments; the staged rows, read back."""
    written = staging.write_film_ingest(_sources(spark, root), _work_dir(spark, "ingest", root, fresh=True))
    return spark.read.parquet(written["film_payments"])


def ingest_music_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Stage the music source and quarantine lines without an invoice; the staged rows, read back."""
    written = staging.write_music_ingest(_sources(spark, root), _work_dir(spark, "ingest", root, fresh=True))
    return spark.read.parquet(written["music_invoices"])


def daily_sales_film(spark: SparkSession, root: str) -> DataFrame:
    return staging.daily_sales_film(_sources(spark, root))


def daily_sales_music(spark: SparkSession, root: str) -> DataFrame:
    return staging.daily_sales_music(_sources(spark, root))


def customers_by_home_country_film(spark: SparkSession, root: str) -> DataFrame:
    return staging.customers_by_home_country_film(_sources(spark, root))


def customers_by_home_country_music(spark: SparkSession, root: str) -> DataFrame:
    return staging.customers_by_home_country_music(_sources(spark, root))


# --------------------------------------------------------------------- mart

def build_dim_country(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root).dim_country


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return mart_plans.dates_from_sources(_sources(spark, root))


def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root).fact_sales


def build_fact_customer(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root).fact_customer


def denormalize_sales(spark: SparkSession, root: str) -> DataFrame:
    return mart_plans.denormalize_sales(_mart(spark, root))


def denormalize_customers(spark: SparkSession, root: str) -> DataFrame:
    return mart_plans.denormalize_customers(_mart(spark, root))


# ------------------------------------------------------------------ reports

def best_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_year(mart_plans.report_sales(_sources(spark, root)))


def best_year_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_year_country(mart_plans.report_sales(_sources(spark, root)))


def runner_up_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.runner_up_country(mart_plans.report_sales(_sources(spark, root)))


def top_countries_recent_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_countries_recent_years(mart_plans.report_sales(_sources(spark, root)))


def formatted_top_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.formatted_top_countries(mart_plans.report_sales(_sources(spark, root)))


def year_range(spark: SparkSession, root: str) -> DataFrame:
    return reports.year_range(mart_plans.report_sales(_sources(spark, root)))


def quarterly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_revenue_by_country(mart_plans.report_sales(_sources(spark, root)))


def revenue_by_channel_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_channel_year(mart_plans.report_sales(_sources(spark, root)))


def quarterly_revenue_series(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_revenue_series(mart_plans.report_sales(_sources(spark, root)))


def quarterly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_revenue_growth(mart_plans.report_sales(_sources(spark, root)))


def revenue_rollup_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_rollup_by_period(mart_plans.report_sales(_sources(spark, root)))


def top_countries_by_units(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_countries_by_units(mart_plans.report_sales(_sources(spark, root)))


def units_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.units_matrix(mart_plans.report_sales(_sources(spark, root)))


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_by_country(mart_plans.report_customers(_sources(spark, root)))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_summary(mart_plans.report_customers(_sources(spark, root)))


def customers_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_by_channel(mart_plans.report_customers(_sources(spark, root)))


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return reports.headline_metrics(mart_plans.report_sales(src), mart_plans.report_customers(src))


def written_report_tables(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return report_tables.written_report_tables(mart_plans.report_sales(src), mart_plans.report_customers(src))


def revenue_by_harmonized_market(spark: SparkSession, root: str) -> DataFrame:
    """Write the crosswalk from country strings to markets, then report per market with it."""
    src = _sources(spark, root)
    path = f"{_work_dir(spark, 'markets', root, fresh=True)}/crosswalk"
    markets.market_crosswalk(src).write.parquet(path)
    return markets.revenue_by_harmonized_market(
        mart_plans.report_sales(src), mart_plans.report_customers(src), spark.read.parquet(path))


def complete_revenue_statement(spark: SparkSession, root: str) -> DataFrame:
    return statements.complete_revenue_statement(_sources(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    return statements.product_sales(_sources(spark, root))


# ------------------------------------------------------------------ quality

def validate_mart_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_mart_columns(_mart(spark, root))


def check_mart_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_mart_primary_keys(_mart(spark, root))


def check_mart_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_mart_foreign_keys(_mart(spark, root))


def preview_source_table(spark: SparkSession, root: str) -> DataFrame:
    return quality.preview_source_table(_sources(spark, root), 5)


def country_spelling_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.country_spelling_conflicts(_sources(spark, root))


def source_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_duplicate_rows(_sources(spark, root))


def source_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_orphan_references(_sources(spark, root))


def unplaceable_sales(spark: SparkSession, root: str) -> DataFrame:
    return quality.unplaceable_sales(_sources(spark, root))


def invoice_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoice_total_mismatch(_sources(spark, root))


def invoices_without_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoices_without_lines(_sources(spark, root))


# ---------------------------------------------------------------- customers

def registered_vs_buying_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.registered_vs_buying_customers(_sources(spark, root))


def billing_vs_home_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.billing_vs_home_country(_sources(spark, root))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers_by_revenue(_sources(spark, root))


def customer_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_purchase_profile(_sources(spark, root))


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value_segments(_sources(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohort_retention(_sources(spark, root))


def unified_customer_register(spark: SparkSession, root: str) -> DataFrame:
    return customers.unified_customer_register(_sources(spark, root))


# ------------------------------------------------------------ reconciliation

def reconcile_customer_count(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return reconcile.reconcile_customer_count(src, mart_plans.report_customers(src))


def reconcile_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return reconcile.reconcile_total_revenue(src, mart_plans.report_sales(src))


def reconcile_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return reconcile.reconcile_channel_revenue(src, mart_plans.report_sales(src))


def reconcile_top_year_country(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return reconcile.reconcile_top_year_country(src, mart_plans.report_sales(src))


def reconcile_top_units(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return reconcile.reconcile_top_units(src, mart_plans.report_sales(src))


def reconcile_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return reconcile.reconcile_daily_revenue(src, mart_plans.report_sales(src))


def reconciliation_suite(spark: SparkSession, root: str) -> DataFrame:
    src = staging.store_facts(_sources(spark, root))
    target = _work_dir(spark, "reconciliation", root, fresh=True)
    return reconcile.run_reconciliation_suite(
        src, mart_plans.report_sales(src), mart_plans.report_customers(src), target)


def attribution_path_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.attribution_path_comparison(_sources(spark, root))


def cross_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Film revenue per year by the country that served the sale and the country that owned the item."""
    return item_path.cross_store_revenue(item_path.store_by_rental(_sources(spark, root)))


# --------------------------------------------------------- publish and load

def refresh_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    target = _work_dir(spark, "mart", root, fresh=False)
    return refresh.refresh_sales_mart(_sources(spark, root), target)


def render_business_report(spark: SparkSession, root: str) -> DataFrame:
    mart_dir = _work_dir(spark, "mart", root, fresh=False)
    refresh.refresh_sales_mart(_sources(spark, root), mart_dir).collect()
    published = refresh.read_published_mart(spark, mart_dir)
    return render.render_business_report(
        spark, mart_plans.denormalize_sales(published),
        mart_plans.denormalize_customers(published),
        _work_dir(spark, "report", root, fresh=True))


def late_arriving_payments(spark: SparkSession, root: str) -> DataFrame:
    return incremental.late_arriving_payments(_sources(spark, root), LATE_CUTOFF)


def merge_late_sales_into_mart(spark: SparkSession, root: str) -> DataFrame:
    """Merge payments loaded since the stored mark; the first run stores the mart of the cutoff.

    A run that stopped leaves its mark where it was, so the next one merges
    the same loads again, each payment once.
    """
    src = _sources(spark, root)
    state = _work_dir(spark, "incremental", root, fresh=False)
    if incremental.latest_version(spark, state) is None:
        incremental.build_base(src, LATE_CUTOFF, state)
    return incremental.merge_late_payments(src, state)


def load_mart_incrementally(spark: SparkSession, root: str) -> DataFrame:
    """Both facts after each of four loads that bring the sources in as they arrive."""
    return loads.load_successively(_sources(spark, root), _work_dir(spark, "loads", root, fresh=True), LOAD_CUTOFFS)


# ---------------------------------------------------------------- analytics

def profile_sources(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_sources(_sources(spark, root))


def distinct_customers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers of calendar periods, from a stored summary that answers any span of days."""
    path = f"{_work_dir(spark, 'customer-returns', root, fresh=True)}/customer_returns"
    customer_periods.customer_returns(analytics.placed_sales(_sources(spark, root))).write.parquet(path)
    return customer_periods.distinct_customers_by_period(spark.read.parquet(path))


def revenue_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return level_shifts.revenue_level_shifts(mart_plans.report_sales(_sources(spark, root)))


def place_payments_without_rental(spark: SparkSession, root: str) -> DataFrame:
    return latest_rental.place_payments_without_rental(_sources(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_customers(_sources(spark, root))


def approx_payment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_payment_quantiles(_sources(spark, root))


def forecast_quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.forecast_quarterly_revenue(reports.quarterly_revenue_series(mart_plans.report_sales(_sources(spark, root))))
