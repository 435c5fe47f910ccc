"""The star schema: three dimensions and two facts.

``dim_date``     one row per day with a sale (not a continuous calendar)
``dim_country``  every country string used as a sale or home country; plays
                 two roles, place of sale and customer home
``dim_channel``  the business units, film = 1 and music = 2
``fact_sales``   daily aggregates per day x store country x channel
``fact_customer`` buying customers per home country x channel (no time axis)

Surrogate keys are positions in the natural key's order, so a rebuild from
unchanged sources gives identical keys.  Dimensions are bounded by their
domains (calendar days, country names) and are small next to the facts;
joins against them are left to adaptive execution, which broadcasts a side
only after measuring it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import calendar_parts, present
from salesmart.operators import (checkpointed, grouped_position_key, position_key,
                                 run_concurrently)
from salesmart.plans import staging
from salesmart.sources import Sources

# Business units and their fixed keys, in key order.
CHANNELS = [(1, "film"), (2, "music")]

DIM_CHANNEL_SCHEMA = T.StructType([
    T.StructField("channel_id", T.IntegerType(), False),
    T.StructField("channel", T.StringType(), False),
])

def _fields(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


_I, _L, _S = T.IntegerType(), T.LongType(), T.StringType()

# Declared schemas of the five mart tables (not-null columns marked False).
MART_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _fields(("date_id", _I, False), ("date_val", T.DateType(), False),
                        ("day", _I, True), ("month", _I, True), ("quarter", _I, True),
                        ("year", _I, True), ("month_name", _S, True)),
    "dim_country": _fields(("country_id", _I, False), ("country_name", _S, False)),
    "dim_channel": _fields(("channel_id", _I, False), ("channel", _S, False)),
    "fact_sales": _fields(("fact_sales_id", _L, False), ("date_id", _I, False),
                          ("store_country_id", _I, False), ("channel_id", _I, False),
                          ("total_revenue", T.DecimalType(20, 4), True),
                          ("average_revenue", T.DecimalType(18, 2), True),
                          ("total_units", _L, True), ("average_units", T.DecimalType(18, 2), True),
                          ("num_customers", _L, True), ("min_units", _L, True),
                          ("max_units", _L, True)),
    "fact_customer": _fields(("customer_country_id", _I, False), ("channel_id", _I, False),
                             ("num_customers", _L, False)),
}


@dataclass
class Staging:
    """The four staging frames both facts are built from."""

    film_daily: DataFrame
    music_daily: DataFrame
    film_customers: DataFrame
    music_customers: DataFrame

    @property
    def daily(self) -> DataFrame:
        return self.film_daily.unionByName(self.music_daily)

    @property
    def customers(self) -> DataFrame:
        return self.film_customers.unionByName(self.music_customers)

    def map(self, fn) -> Staging:
        return Staging(fn(self.film_daily), fn(self.music_daily),
                       fn(self.film_customers), fn(self.music_customers))

    def stored(self) -> Staging:
        """The four frames stored as work tables, written concurrently."""
        frames = [self.film_daily, self.music_daily, self.film_customers, self.music_customers]
        return Staging(*run_concurrently([lambda df=df: checkpointed(df) for df in frames]))


@dataclass
class Mart:
    """The five mart tables."""

    dim_date: DataFrame
    dim_country: DataFrame
    dim_channel: DataFrame
    fact_sales: DataFrame
    fact_customer: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_country": self.dim_country, "dim_date": self.dim_date,
                "dim_channel": self.dim_channel, "fact_sales": self.fact_sales,
                "fact_customer": self.fact_customer}


def build_staging(src: Sources) -> Staging:
    return Staging(
        film_daily=staging.daily_sales_film(src),
        music_daily=staging.daily_sales_music(src),
        film_customers=staging.customers_by_home_country_film(src),
        music_customers=staging.customers_by_home_country_music(src),
    )


def build_dim_country(stg: Staging) -> DataFrame:
    """Distinct non-empty country strings, keyed by code-point order.

    Strings are kept exactly (no trimming, case or Unicode normalisation).
    Spark compares strings by their UTF-8 bytes, which orders them by code
    point.
    """
    names = (stg.film_daily.select(F.col("store_country").alias("country_name"))
             .unionByName(stg.music_daily.select(F.col("store_country").alias("country_name")))
             .unionByName(stg.film_customers.select(F.col("customer_country").alias("country_name")))
             .unionByName(stg.music_customers.select(F.col("customer_country").alias("country_name")))
             .where(present("country_name"))
             .distinct())
    return position_key(names, [F.col("country_name")], "country_id").select(
        "country_id", "country_name")


def build_dim_date(stg: Staging) -> DataFrame:
    """One row per day with a sale in either channel, with calendar attributes."""
    days = (stg.film_daily.select(F.col("trans_date").alias("date_val"))
            .unionByName(stg.music_daily.select(F.col("trans_date").alias("date_val")))
            .distinct())
    keyed = position_key(days, [F.col("date_val")], "date_id")
    parts = calendar_parts("date_val")
    return keyed.select("date_id", "date_val",
                        *[parts[name].cast("int").alias(name)
                          for name in ("day", "month", "quarter", "year")],
                        parts["month_name"].alias("month_name"))


def build_dim_channel(spark: SparkSession) -> DataFrame:
    """The fixed channel seed: film = 1, music = 2."""
    return spark.createDataFrame(CHANNELS, DIM_CHANNEL_SCHEMA)


def build_fact_sales(stg: Staging, dim_date: DataFrame, dim_country: DataFrame,
                     dim_channel: DataFrame) -> DataFrame:
    """Both channels' daily rows with surrogate keys.

    Lookups are left joins so an unresolved key shows as null (and fails
    validation) instead of silently dropping revenue.  ``fact_sales_id`` is
    the dense position in (date, country, channel) order, computed per day
    without a global sort.
    """
    dates = dim_date.select(F.col("date_val").alias("trans_date"), "date_id")
    countries = dim_country.select(F.col("country_name").alias("store_country"),
                                   F.col("country_id").alias("store_country_id"))
    keyed = (stg.daily
             .join(dates, "trans_date", "left")
             .join(countries, "store_country", "left")
             .join(dim_channel, "channel", "left"))
    keyed = grouped_position_key(keyed, "date_id", ["store_country_id", "channel_id"],
                                 "fact_sales_id")
    return keyed.select(
        "fact_sales_id", "date_id", "store_country_id", "channel_id",
        F.col("total_revenue").cast(T.DecimalType(20, 4)).alias("total_revenue"),
        "average_revenue", "total_units", "average_units", "num_customers",
        "min_units", "max_units")


def build_fact_customer(stg: Staging, dim_country: DataFrame,
                        dim_channel: DataFrame) -> DataFrame:
    """Buying customers per home country and channel, with surrogate keys."""
    countries = dim_country.select(F.col("country_name").alias("customer_country"),
                                   F.col("country_id").alias("customer_country_id"))
    return (stg.customers
            .join(countries, "customer_country", "left")
            .join(dim_channel, "channel", "left")
            .select("customer_country_id", "channel_id",
                    F.col("num_customers").cast("long").alias("num_customers")))


def build_mart(spark: SparkSession, stg: Staging, materialize=None) -> Mart:
    """The five tables from staging.

    ``materialize`` (for example :func:`checkpointed`) is applied to each
    dimension before the facts use it, and to each fact, so that every table
    is computed once.
    """
    keep = materialize or (lambda df: df)
    dim_country = keep(build_dim_country(stg))
    dim_date = keep(build_dim_date(stg))
    dim_channel = build_dim_channel(spark)
    return Mart(
        dim_date=dim_date,
        dim_country=dim_country,
        dim_channel=dim_channel,
        fact_sales=keep(build_fact_sales(stg, dim_date, dim_country, dim_channel)),
        fact_customer=keep(build_fact_customer(stg, dim_country, dim_channel)),
    )


def staging_from_sources(src: Sources) -> Staging:
    """Staging computed once and checkpointed (raw rows are read only here)."""
    return src.derived("staging", lambda s: build_staging(s).stored())


def stored_mart(spark: SparkSession, stg: Staging) -> Mart:
    """The five tables stored as work tables: dimensions first, then facts.

    Each round writes its tables as concurrent jobs.  Reports then plan over
    five small stored tables instead of re-planning the whole lineage in
    every branch.
    """
    dim_country, dim_date = run_concurrently([
        lambda: checkpointed(build_dim_country(stg), "dim_country"),
        lambda: checkpointed(build_dim_date(stg), "dim_date")])
    dim_channel = build_dim_channel(spark)
    fact_sales, fact_customer = run_concurrently([
        lambda: checkpointed(build_fact_sales(stg, dim_date, dim_country, dim_channel),
                             "fact_sales"),
        lambda: checkpointed(build_fact_customer(stg, dim_country, dim_channel),
                             "fact_customer")])
    return Mart(dim_date=dim_date, dim_country=dim_country, dim_channel=dim_channel,
                fact_sales=fact_sales, fact_customer=fact_customer)


def report_sales(src: Sources) -> DataFrame:
    """The attributes of :func:`denormalize_sales`, straight from the daily staging.

    Reports need no surrogate keys, so neither dimensions nor customer tables
    are built for them.  Stored once, as most reports read it several times.
    """
    def build(s: Sources) -> DataFrame:
        daily = staging.daily_sales_film(s).unionByName(staging.daily_sales_music(s))
        parts = calendar_parts("trans_date")
        return checkpointed(daily.select(
            F.col("trans_date").alias("date_val"),
            *[parts[name].cast("int").alias(name) for name in ("year", "quarter", "month")],
            parts["month_name"].alias("month_name"), "store_country", "channel",
            F.col("total_revenue").cast(T.DecimalType(20, 4)).alias("total_revenue"),
            "total_units", "num_customers"), "report-sales")

    return src.derived("report_sales", build)


def report_customers(src: Sources) -> DataFrame:
    """The rows of :func:`denormalize_customers`, straight from the customer staging."""
    return (staging.customers_by_home_country_film(src)
            .unionByName(staging.customers_by_home_country_music(src))
            .select("customer_country", "channel", F.col("num_customers").cast("long").alias("num_customers")))


def dates_from_sources(src: Sources) -> DataFrame:
    """The date dimension alone; only the daily staging is computed."""
    return build_dim_date(build_staging(src))


def mart_from_sources(src: Sources) -> Mart:
    """The mart over stored staging, each table stored once."""
    return src.derived("mart", lambda s: stored_mart(s.spark, staging_from_sources(s)))


def denormalize_sales(mart: Mart) -> DataFrame:
    """Every sales fact row with its date, country and channel attributes.

    Left joins: a key with no dimension row gives null attributes, never a
    dropped row.
    """
    dates = mart.dim_date.select("date_id", "date_val", "year", "quarter", "month", "month_name")
    countries = mart.dim_country.select(F.col("country_id").alias("store_country_id"),
                                        F.col("country_name").alias("store_country"))
    return (mart.fact_sales
            .join(dates, "date_id", "left")
            .join(countries, "store_country_id", "left")
            .join(mart.dim_channel, "channel_id", "left")
            .select("fact_sales_id", "date_val", "year", "quarter", "month", "month_name",
                    "store_country", "channel", "total_revenue", "total_units", "num_customers"))


def denormalize_customers(mart: Mart) -> DataFrame:
    """Customer fact rows with country name and channel (unmatched keys give nulls)."""
    countries = mart.dim_country.select(F.col("country_id").alias("customer_country_id"),
                                        F.col("country_name").alias("customer_country"))
    return (mart.fact_customer
            .join(countries, "customer_country_id", "left")
            .join(mart.dim_channel, "channel_id", "left")
            .select("customer_country", "channel", "num_customers"))


def empty_mart(spark: SparkSession) -> Mart:
    """The five tables, typed and empty (for creating a mart store before its first load)."""
    return Mart(**{name: spark.createDataFrame([], schema) for name, schema in MART_SCHEMAS.items()})
