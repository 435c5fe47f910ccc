"""Common markets for the country spellings of both sources.

The mart keeps country strings exactly as stored, so ``USA`` and ``United
States`` are two countries there.  A crosswalk maps every stored string to
one market name, and revenue and customers are reported per market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import spelling_key
from salesmart.sources import Sources

MONEY = T.DecimalType(22, 2)

# Names that mean the same market once case, white space and Unicode form agree.
MARKET_NAMES = {
    "usa": "united states",
    "u.s.a.": "united states",
    "uk": "united kingdom",
    "deutschland": "germany",
    "cote d'ivoire": "côte d'ivoire",
    "viet nam": "vietnam",
}


def market_crosswalk(src: Sources) -> DataFrame:
    """``country, market`` for every distinct country string in either source."""
    stored = (src.film_country.select("country")
              .unionByName(src.music_customers.select("country"))
              .unionByName(src.music_invoices.select(F.col("billing_country").alias("country"))))
    names = stored.where(F.col("country").isNotNull()).distinct()
    key = F.translate(spelling_key("country"), "’", "'")
    joined = F.create_map(*[F.lit(text) for pair in MARKET_NAMES.items() for text in pair])
    return (names.withColumn("key", key)
            .select("country", F.coalesce(F.try_element_at(joined, F.col("key")), "key").alias("market")))


def revenue_by_harmonized_market(sales: DataFrame, customers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Revenue by market of sale and customers by home market, per channel and in total.

    ``sales`` and ``customers`` are the report views of the mart.  They are
    summed per country before the join, and each column adds up to the mart's
    total.
    """
    def of(channel: str, value: str):
        return F.sum(F.when(F.col("channel") == channel, F.col(value)).otherwise(0))

    sold = sales.groupBy(F.col("store_country").alias("country")).agg(
        of("film", "total_revenue").alias("film_revenue"), of("music", "total_revenue").alias("music_revenue"))
    bought = customers.groupBy(F.col("customer_country").alias("country")).agg(
        of("film", "num_customers").alias("film_customers"), of("music", "num_customers").alias("music_customers"))

    def total(name: str, kind) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return (sold.unionByName(bought, allowMissingColumns=True)
            .join(crosswalk, "country", "left").groupBy("market")
            .agg(total("film_revenue", MONEY), total("music_revenue", MONEY),
                 total("film_customers", "long"), total("music_customers", "long"))
            .select("market", "film_revenue", "music_revenue",
                    (F.col("film_revenue") + F.col("music_revenue")).cast(MONEY).alias("total_revenue"),
                    "film_customers", "music_customers"))
