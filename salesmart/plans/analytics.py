"""Approximate dashboard figures and a simple revenue forecast.

Distinct customers are counted with a HyperLogLog++ sketch per group, and
payment amounts are first counted by value.  Both combine map-side, so the
shuffle carries a small summary of each task instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import period_label, present, quarter_index
from salesmart.plans import staging
from salesmart.sources import Sources

MONEY = T.DecimalType(22, 2)


def placed_sales(src: Sources) -> DataFrame:
    """The sales that enter the sales fact, one row each: day, store country, channel, customer.

    Film: distinct dated payments placed via the staff member's store.
    Music: distinct invoices with lines and a non-empty billing country.
    """
    film = (staging.dated_film_payments(src).where(F.col("store_country").isNotNull())
            .select("sale_day", "store_country", F.lit("film").alias("channel"), "customer_id",
                    F.col("amount").alias("value")))
    music = (staging.music_sales(src).where(present("billing_country"))
             .select("sale_day", F.col("billing_country").alias("store_country"),
                     F.lit("music").alias("channel"), "customer_id", F.col("total").alias("value")))
    return film.unionByName(music)


def approx_distinct_customers(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per year, store country and channel.

    ``rsd`` is the sketch's relative standard deviation; 1% keeps nearly all
    groups within a few percent of the exact count.
    """
    sales = placed_sales(src)
    return (sales.groupBy(F.year("sale_day").cast("int").alias("year"), "store_country",
                          "channel")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def approx_payment_quantiles(src: Sources) -> DataFrame:
    """Payment count, median and 90th percentile of the amounts per store country.

    Placed film payments (distinct, dated, staff-store country), refunds and
    zero amounts included.  Prices repeat so much that counting each
    country's amounts leaves a small table; running totals over it give the
    smallest amount that the wanted share doesn't exceed, with no rank error.
    """
    pay = staging.dated_film_payments(src).where(F.col("store_country").isNotNull())
    counts = pay.groupBy("store_country", "amount").agg(F.count(F.lit(1)).alias("n"))
    country = Window.partitionBy("store_country")
    upto = country.orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select("store_country", "amount", F.sum("n").over(country).alias("payments"),
                           F.sum("n").over(upto).alias("upto"))

    def quantile(tenths: int, name: str) -> Column:
        reached = F.col("upto") * 10 >= F.col("payments") * tenths
        return F.min(F.when(reached, F.col("amount"))).cast(T.DecimalType(7, 2)).alias(name)

    return ranked.groupBy("store_country").agg(
        F.max("payments").cast("long").alias("payments"), quantile(5, "p50"), quantile(9, "p90"))


def forecast_quarterly_revenue(series: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast the next ``horizon`` quarters of revenue per channel.

    Model: least squares with a linear trend over the consecutive quarter
    number and one intercept per calendar quarter (seasonal dummies).  The
    slope is the pooled within-quarter slope and each quarter's intercept is
    its mean revenue less the trend at its mean time; a quarter never seen
    falls back to the channel's overall intercept.  Input is the quarterly
    revenue series (``channel, year, quarter, revenue``); everything runs as
    grouped aggregates on it.  A channel with no usable spread in time gets
    a flat forecast.
    """
    s = series.withColumn("t", quarter_index("year", "quarter").cast("double")).withColumn(
        "y", F.col("revenue").cast("double"))
    per_q = s.groupBy("channel", "quarter").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("t_mean"), F.avg("y").alias("y_mean"),
        (F.covar_pop("t", "y") * F.count(F.lit(1))).alias("sxy"),
        (F.var_pop("t") * F.count(F.lit(1))).alias("sxx"))
    fit = s.groupBy("channel").agg(F.avg("t").alias("t_all"), F.avg("y").alias("y_all"),
                                   F.max("t").alias("last_t"),
                                   F.count(F.lit(1)).alias("n_quarters"))
    slope = per_q.groupBy("channel").agg(
        F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0.0)).alias("slope"))
    fit = fit.join(slope, "channel", "inner")
    season = per_q.join(fit.select("channel", "slope"), "channel", "inner").select(
        "channel", "quarter", (F.col("y_mean") - F.col("slope") * F.col("t_mean")).alias("a_q"))
    ahead = fit.select("channel", "slope", "n_quarters",
                       (F.col("y_all") - F.col("slope") * F.col("t_all")).alias("a_all"),
                       F.explode(F.sequence(F.col("last_t").cast("int") + 1,
                                            F.col("last_t").cast("int") + horizon)).alias("t"))
    ahead = (ahead.withColumn("year", F.floor(F.col("t") / 4).cast("int"))
             .withColumn("quarter", (F.col("t") % 4 + 1).cast("int")))
    out = ahead.join(season, ["channel", "quarter"], "left")
    value = F.coalesce(F.col("a_q"), F.col("a_all")) + F.col("slope") * F.col("t")
    step = F.row_number().over(Window.partitionBy("channel").orderBy("t"))
    return out.select(
        "channel", "year", "quarter", period_label("year", "quarter").alias("year_quarter"),
        step.cast("int").alias("steps_ahead"),
        F.bround(value, 2).cast(MONEY).alias("forecast_revenue"),
        F.col("n_quarters").cast("int").alias("fitted_quarters"))
