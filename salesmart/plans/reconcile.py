"""Source-versus-mart reconciliation checks.

Each check measures the same quantity on the raw sources and on the mart,
as two branches of one plan, and returns the comparison as rows
(``source_value``, ``mart_value``, differences, ``verdict``).  A failing
verdict is a result, not an error.  Both sides are scans with map-side
aggregation; the comparison itself joins one-row (or one-row-per-day)
results.  The mart's side is its report view of sales or of customers.

The film checks of the best (year, country) and of first-quarter units
place a payment by the rented item's store (payment -> rental -> inventory
-> store), while the load places it by the staff member's store; the two
paths can disagree, and the checks are meant to notice when they do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import (equal_ignore_case, local_time, present, safe_ratio, to_day,
                                 verdict)
from salesmart.operators import checkpointed, combine_single_rows, run_concurrently
from salesmart.plans import geography, reports, staging
from salesmart.sources import Sources

MONEY = T.DecimalType(22, 2)


def _money_sum(col: str, alias: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY).alias(alias)


def reconcile_customer_count(src: Sources, customers: DataFrame, country: str = "USA",
                             rel_tol: float = 0.10) -> DataFrame:
    """All registered customers of ``country`` in both sources against the mart's count.

    The mart counts customers who bought, the source side everyone
    registered, so the check tolerates a relative gap of ``rel_tol``.
    """
    film = (geography.customer_homes(src).where(F.col("home_country") == F.lit(country))
            .agg(F.count(F.lit(1)).alias("film")))
    music = (src.music_customers.where(F.col("country") == F.lit(country))
             .agg(F.count(F.lit(1)).alias("music")))
    mart_side = (customers.where(F.col("customer_country") == F.lit(country))
                 .agg(F.coalesce(F.sum("num_customers"), F.lit(0)).alias("mart_value")))
    both = combine_single_rows(film, music, mart_side)
    source = (F.col("film") + F.col("music")).cast("long")
    diff = F.abs(source - F.col("mart_value").cast("long"))
    rel = F.when(source != 0, diff.cast("double") / source.cast("double"))
    passed = (rel <= F.lit(rel_tol)) | ((source == 0) & (F.col("mart_value") == 0))
    return both.select(F.lit("customer_count").alias("check_name"), F.lit(country).alias("country"),
                       source.alias("source_value"), F.col("mart_value").cast("long"),
                       diff.alias("abs_diff"), rel.alias("rel_diff"), verdict(passed).alias("verdict"))


def _source_revenue_by_channel(src: Sources) -> DataFrame:
    """Film: distinct payments with a staff id (dated or not); music: distinct invoices."""
    film = (staging.film_payments(src).where(F.col("staff_id").isNotNull())
            .agg(_money_sum("amount", "source_value")).withColumn("channel", F.lit("film")))
    music = (staging.music_invoices(src).agg(_money_sum("total", "source_value"))
             .withColumn("channel", F.lit("music")))
    return film.unionByName(music)


def _money_compare(abs_tol: float) -> list:
    diff = F.abs(F.col("source_value") - F.col("mart_value")).cast(MONEY)
    rel = safe_ratio(diff, F.abs(F.col("source_value")))
    return [F.col("source_value").cast(MONEY), F.col("mart_value").cast(MONEY),
            diff.alias("abs_diff"), rel.alias("rel_diff"),
            verdict(diff <= F.lit(abs_tol)).alias("verdict")]


def reconcile_total_revenue(src: Sources, sales: DataFrame, abs_tol: float = 0.01) -> DataFrame:
    """Source revenue of both channels against total mart revenue, within ``abs_tol``."""
    source = _source_revenue_by_channel(src).agg(_money_sum("source_value", "source_value"))
    mart_side = sales.agg(_money_sum("total_revenue", "mart_value"))
    both = combine_single_rows(source, mart_side)
    return both.select(F.lit("total_revenue").alias("check_name"), *_money_compare(abs_tol))


def reconcile_channel_revenue(src: Sources, sales: DataFrame, abs_tol: float = 0.01) -> DataFrame:
    """Source against mart revenue per channel, within ``abs_tol``."""
    mart_side = sales.groupBy("channel").agg(F.sum("total_revenue").alias("mart_value"))
    both = _source_revenue_by_channel(src).join(mart_side, "channel", "full")
    both = both.select("channel", F.coalesce("source_value", F.lit(0)).alias("source_value"),
                       F.coalesce("mart_value", F.lit(0)).alias("mart_value"))
    return both.select(F.lit("channel_revenue").alias("check_name"), "channel",
                       *_money_compare(abs_tol))


def _item_placed_payments(src: Sources) -> DataFrame:
    """Distinct dated payments with the country of the rented item's store."""
    return (staging.dated_film_payments(src)
            .join(geography.rental_placement(src), "rental_id", "inner")
            .where(F.col("item_country").isNotNull()))


def reconcile_top_year_country(src: Sources, sales: DataFrame, rel_tol: float = 0.05) -> DataFrame:
    """Best (year, country) by revenue on each side; keys must match, revenue within 5%."""
    film = _item_placed_payments(src).select(F.year("sale_day").alias("year"),
                                             F.col("item_country").alias("country"),
                                             F.col("amount").alias("value"))
    music = (staging.music_invoices(src).where(present("billing_country"))
             .select(F.year(to_day("invoice_date")).alias("year"),
                     F.col("billing_country").alias("country"), F.col("total").alias("value")))
    pairs = (film.unionByName(music).groupBy("year", "country")
             .agg(F.sum("value").alias("revenue")))
    best = pairs.agg(reports.best_row("revenue", ["year", "country"], "best")).select(
        F.col("best.year").cast("int").alias("source_year"),
        F.col("best.country").alias("source_country"),
        F.col("best.value").cast(MONEY).alias("source_value"))
    mart_best = reports.best_year_country(sales).select(
        F.col("year").alias("mart_year"), F.col("country").alias("mart_country"),
        F.col("revenue").alias("mart_value"))
    both = combine_single_rows(best, mart_best)
    rel = safe_ratio(F.abs(F.col("source_value") - F.col("mart_value")), F.col("source_value"))
    passed = ((F.col("source_year") == F.col("mart_year"))
              & (F.col("source_country") == F.col("mart_country")) & (rel <= F.lit(rel_tol)))
    return both.select(F.lit("top_year_country").alias("check_name"), "source_year",
                       "source_country", "source_value", "mart_year", "mart_country",
                       "mart_value", rel.alias("rel_diff"), verdict(passed).alias("verdict"))


def reconcile_top_units(src: Sources, sales: DataFrame, quarter: int = 1, abs_tol: int = 1) -> DataFrame:
    """Top country by units in one quarter of the latest mart year, sources against mart.

    The latest year is one scalar read from the mart's daily rows, so the
    source scans can filter on a plain date range that reaches Parquet.
    """
    year = sales.agg(F.max("year")).first()[0]
    if year is None:
        start = end = None
    else:
        start = dt.datetime(year, 3 * quarter - 2, 1)
        end = dt.datetime(year + 1, 1, 1) if quarter == 4 else dt.datetime(year, 3 * quarter + 1, 1)
    in_quarter = sales.where((F.col("year") == F.lit(year)) & (F.col("quarter") == F.lit(quarter)))
    mart_units = in_quarter.groupBy(F.col("store_country").alias("country")).agg(
        F.sum("total_units").alias("units"))
    def period(c: str):
        if start is None:
            return F.lit(False)
        return (F.col(c) >= local_time(start)) & (F.col(c) < local_time(end))
    src_in = src.replace(
        film_payment=src.film_payment.where(period("payment_date")),
        music_invoices=src.music_invoices.where(period("invoice_date")))
    film = (_item_placed_payments(src_in)
            .groupBy(F.col("item_country").alias("country")).agg(F.count(F.lit(1)).alias("units")))
    music = (staging.music_invoices(src_in).where(present("billing_country"))
             .join(staging.invoice_units(src_in), "invoice_id", "inner")
             .groupBy(F.col("billing_country").alias("country")).agg(F.sum("units").alias("units")))
    source_units = (film.unionByName(music).groupBy("country")
                    .agg(F.sum("units").alias("units")))

    def best(df: DataFrame, side: str) -> DataFrame:
        picked = df.agg(reports.best_row("units", ["country"], "best"))
        return picked.select(F.col("best.country").alias(f"{side}_country"),
                             F.col("best.value").cast("long").alias(f"{side}_value"))

    both = combine_single_rows(best(source_units, "source"), best(mart_units, "mart"))
    diff = F.abs(F.col("source_value") - F.col("mart_value"))
    passed = equal_ignore_case("source_country", "mart_country") & (diff <= F.lit(abs_tol))
    return both.select(F.lit("top_units").alias("check_name"),
                       F.lit(year).cast("int").alias("period_year"), "source_country",
                       "source_value", "mart_country", "mart_value", diff.alias("abs_diff"),
                       verdict(passed).alias("verdict"))


def reconcile_daily_revenue(src: Sources, sales: DataFrame, channel: str = "film",
                            abs_tol: float = 0.01) -> DataFrame:
    """Days whose source and mart revenue for ``channel`` differ by more than ``abs_tol``.

    The source side takes every distinct dated sale, placed or not, so days
    with unplaceable sales show up.  A day missing on one side counts 0 there
    and shows a null value.
    """
    if channel == "film":
        source = (staging.film_payments(src).where(F.col("payment_date").isNotNull())
                  .groupBy(to_day("payment_date").alias("sale_day"))
                  .agg(F.sum("amount").alias("source_value")))
    else:
        source = (staging.music_invoices(src)
                  .groupBy(to_day("invoice_date").alias("sale_day"))
                  .agg(F.sum("total").alias("source_value")))
    mart_side = (sales.where(F.col("channel") == F.lit(channel))
                 .groupBy(F.col("date_val").alias("sale_day"))
                 .agg(F.sum("total_revenue").alias("mart_value")))
    both = source.join(mart_side, "sale_day", "full")
    s = F.bround(F.col("source_value"), 2).cast(MONEY)
    m = F.bround(F.col("mart_value"), 2).cast(MONEY)
    diff = F.abs(F.coalesce(s, F.lit(0)) - F.coalesce(m, F.lit(0))).cast(MONEY)
    return (both.select("sale_day", s.alias("source_value"), m.alias("mart_value"),
                        diff.alias("abs_diff"))
            .where(F.col("abs_diff") > F.lit(abs_tol)))


def reconciliation_suite(src: Sources, sales: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The five checks with their default parameters, by check name."""
    return {
        "customer_count": reconcile_customer_count(src, customers),
        "total_revenue": reconcile_total_revenue(src, sales),
        "channel_revenue": reconcile_channel_revenue(src, sales),
        "top_year_country": reconcile_top_year_country(src, sales),
        "top_units": reconcile_top_units(src, sales),
    }


def suite_verdicts(results: dict[str, DataFrame]) -> DataFrame:
    """One row per verdict row: ``check_name, channel, verdict``."""
    parts = []
    for frame in results.values():
        channel = F.col("channel") if "channel" in frame.columns else F.lit(None).cast("string")
        parts.append(frame.select("check_name", channel.alias("channel"), "verdict"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_reconciliation_suite(src: Sources, sales: DataFrame, customers: DataFrame, target: str) -> DataFrame:
    """Run the suite, write every check's full result rows under ``target``, return verdicts.

    Each check is written as its own table (``<target>/<check_name>``) and
    the verdicts are read back from what was written.
    """
    results = reconciliation_suite(src, sales, customers)
    paths = {name: f"{target.rstrip('/')}/{name}" for name in results}
    run_concurrently([lambda n=n, df=df: df.write.mode("overwrite").parquet(paths[n])
                      for n, df in results.items()])
    return suite_verdicts({name: src.spark.read.parquet(path) for name, path in paths.items()})


def attribution_path_comparison(src: Sources) -> DataFrame:
    """Film revenue per year and country by the staff member's store versus the item's store."""
    # Read by both paths, so copies are removed once.
    src.pin("film_payment_facts", checkpointed(staging.film_payment_facts(src), "film-facts"))
    dated = staging.dated_film_payments(src)
    staff = (dated.where(F.col("store_country").isNotNull())
             .groupBy(F.year("sale_day").alias("year"), F.col("store_country").alias("country"))
             .agg(F.sum("amount").alias("staff_path_revenue")))
    item = (_item_placed_payments(src)
            .groupBy(F.year("sale_day").alias("year"), F.col("item_country").alias("country"))
            .agg(F.sum("amount").alias("item_path_revenue")))
    both = staff.join(item, ["year", "country"], "full")
    s = F.coalesce("staff_path_revenue", F.lit(0)).cast(MONEY)
    i = F.coalesce("item_path_revenue", F.lit(0)).cast(MONEY)
    return both.select(F.col("year").cast("int"), "country", s.alias("staff_path_revenue"),
                       i.alias("item_path_revenue"), (s - i).cast(MONEY).alias("difference"))

