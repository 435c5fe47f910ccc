"""Customer-level analyses straight from the sources.

Per-customer aggregates combine map-side, so the corporate account and the
reseller -- each holding a large share of sales -- reach the shuffle as one
partial row per task.  Per-channel rankings use per-partition top-k, and
value segments use approximate quantile thresholds per channel instead of a
window over all of a channel's customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import present, quarter_index, to_day
from salesmart.operators import checkpointed, top_k
from salesmart.plans import geography, staging
from salesmart.sources import Sources

MONEY = T.DecimalType(22, 2)


def registered_vs_buying_customers(src: Sources) -> DataFrame:
    """Per channel and home country: registered customers and those who bought."""
    payers = src.film_payment.select("customer_id").distinct().withColumn("bought", F.lit(True))
    film = (geography.customer_homes(src).where(F.col("home_country").isNotNull())
            .join(payers, "customer_id", "left")
            .groupBy(F.col("home_country").alias("country"))
            .agg(F.count(F.lit(1)).alias("registered"),
                 F.count_if(F.col("bought").isNotNull()).alias("buying"))
            .withColumn("channel", F.lit("film")))
    buyers = src.music_invoices.select("customer_id").distinct().withColumn("bought", F.lit(True))
    music = (src.music_customers.where(present("country")).select("customer_id", "country")
             .join(buyers, "customer_id", "left")
             .groupBy("country")
             .agg(F.count(F.lit(1)).alias("registered"),
                  F.count_if(F.col("bought").isNotNull()).alias("buying"))
             .withColumn("channel", F.lit("music")))
    return film.unionByName(music).select("channel", "country",
                                          F.col("registered").cast("long"),
                                          F.col("buying").cast("long"))


def billing_vs_home_country(src: Sources) -> DataFrame:
    """Invoices of known customers billed away from home, per (home, billing) pair.

    Null is compared as a value: a null billing country differs from a
    non-null home country.
    """
    homes = src.music_customers.select("customer_id", F.col("country").alias("home_country"))
    # Invoices are first summed per (customer, billing country), so a
    # customer with many invoices is one row in the join.
    per_customer = (staging.music_invoices(src)
                    .groupBy("customer_id", "billing_country")
                    .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue")))
    joined = per_customer.join(homes, "customer_id", "inner")
    away = joined.where(~F.col("home_country").eqNullSafe(F.col("billing_country")))
    return (away.groupBy("home_country", "billing_country")
            .agg(F.sum("invoices").cast("long").alias("invoices"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def _film_purchases(src: Sources, dated_only: bool) -> DataFrame:
    pay = staging.film_payments(src)
    if dated_only:
        pay = pay.where(F.col("payment_date").isNotNull())
    return pay.select("customer_id", to_day("payment_date").alias("day"),
                      F.col("amount").alias("value"))


def _music_purchases(src: Sources) -> DataFrame:
    return staging.music_invoices(src).select("customer_id", to_day("invoice_date").alias("day"),
                                              F.col("total").alias("value"))


def top_customers_by_revenue(src: Sources, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue in each channel (ties: smaller id)."""
    parts = []
    for channel, purchases in (("film", _film_purchases(src, dated_only=False)),
                               ("music", _music_purchases(src))):
        per = purchases.groupBy("customer_id").agg(F.sum("value").alias("revenue"),
                                                   F.count(F.lit(1)).alias("sales"))
        top = top_k(per, k, [F.desc("revenue"), F.asc("customer_id")])
        parts.append(top.withColumn("channel", F.lit(channel)))
    return parts[0].unionByName(parts[1]).select(
        "channel", "rank", "customer_id", F.col("revenue").cast(MONEY),
        F.col("sales").cast("long"))


def customer_purchase_profile(src: Sources) -> DataFrame:
    """Per channel and customer: last purchase day, number of purchases and revenue."""
    film = _film_purchases(src, dated_only=True).withColumn("channel", F.lit("film"))
    music = _music_purchases(src).withColumn("channel", F.lit("music"))
    return (film.unionByName(music).groupBy("channel", "customer_id")
            .agg(F.max("day").alias("last_purchase"),
                 F.count(F.lit(1)).cast("long").alias("purchases"),
                 F.sum("value").cast(MONEY).alias("revenue")))


def customer_cohort_retention(src: Sources) -> DataFrame:
    """Customers won in each quarter: how many still buy in later quarters, and what they spend.

    A customer's cohort in a channel is the quarter of their first dated
    purchase there.  Purchases are summed per customer and quarter first, so
    the window over one customer sees at most one row per quarter.
    """
    film = _film_purchases(src, dated_only=True).withColumn("channel", F.lit("film"))
    music = _music_purchases(src).where(F.col("day").isNotNull()).withColumn("channel", F.lit("music"))
    active = (film.unionByName(music)
              .groupBy("channel", "customer_id", quarter_index(F.year("day"), F.quarter("day")).alias("at"))
              .agg(F.sum("value").alias("revenue")))
    first = F.min("at").over(Window.partitionBy("channel", "customer_id"))
    cohorts = (active.withColumn("cohort", first)
               .groupBy("channel", "cohort", (F.col("at") - F.col("cohort")).alias("quarters_since"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")))
    # The whole cohort buys in its own quarter, the only one with quarters_since 0.
    size = F.max(F.when(F.col("quarters_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("channel", "cohort"))
    return cohorts.withColumn("cohort_customers", size).select(
        "channel", F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"),
        (F.col("cohort") % 4 + 1).cast("int").alias("cohort_quarter"),
        F.col("quarters_since").cast("int"), "cohort_customers", "active_customers",
        F.col("revenue").cast(MONEY), (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def _accounts(channel: str, customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every account of a channel with its tidied email, number of purchases and revenue."""
    spent = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"),
                                                 F.sum("value").alias("revenue"))
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    return (customers.select("customer_id", F.when(present(email), email).alias("email"))
            .join(spent, "customer_id", "left").withColumn("channel", F.lit(channel)))


def unified_customer_register(src: Sources) -> DataFrame:
    """One row per person behind the accounts of both channels, with what they spent in each.

    Accounts with the same email, ignoring case and outer white space, are
    one person; an account without an email is a person of its own.  The
    person is named by the first account: film before music, then smallest id.
    """
    accounts = (_accounts("film", src.film_customer, _film_purchases(src, dated_only=False))
                .unionByName(_accounts("music", src.music_customers, _music_purchases(src))))
    account = F.struct("channel", "customer_id")

    def of(channel: str, value) -> Column:
        return F.coalesce(F.sum(F.when(F.col("channel") == channel, value)), F.lit(0))

    people = accounts.groupBy("email", F.when(F.col("email").isNull(), account).alias("alone")).agg(
        F.min(account).alias("first"),
        *[of(c, F.lit(1)).cast("long").alias(f"{c}_accounts") for c in ("film", "music")],
        *[of(c, F.col("revenue")).cast(MONEY).alias(f"{c}_revenue") for c in ("film", "music")],
        *[(of(c, F.col("purchases")) > 0).alias(f"{c}_buyer") for c in ("film", "music")])
    preference = (F.when(F.col("film_buyer") & F.col("music_buyer"), "both").when(F.col("film_buyer"), "film")
                  .when(F.col("music_buyer"), "music").otherwise("none"))
    return people.select("first.channel", "first.customer_id", "email", "film_accounts", "music_accounts",
                         "film_revenue", "music_revenue", preference.alias("preference"))


# Segment rules on 1-5 recency (R), frequency (F) and monetary (M) scores,
# checked in this order; the first match names the segment.
SEGMENT_RULES = [
    ("champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("loyal", "r >= 3 AND f >= 4"),
    ("big_spenders", "m >= 5"),
    ("new", "r >= 4 AND f <= 2"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("hibernating", "r <= 2 AND f <= 2"),
]


def customer_value_segments(src: Sources, relative_error: float = 0.001) -> DataFrame:
    """Recency / frequency / monetary scores and a value segment per channel and customer.

    Recency is days before the channel's latest purchase.  Each measure is
    scored 1 to 5 against its channel's quintile cut points (approximate
    quantiles, one small row per channel), so no task sees all customers of a
    channel.  A higher score is better: more recent, more frequent, more
    revenue.
    """
    # Read three times below: for the latest day, the cut points and the scores.
    profile = checkpointed(customer_purchase_profile(src), "purchase-profiles")
    latest = profile.groupBy("channel").agg(F.max("last_purchase").alias("as_of"))
    measured = (profile.join(F.broadcast(latest), "channel", "inner")
                .withColumn("recency_days", F.datediff("as_of", "last_purchase")))
    probs = [0.2, 0.4, 0.6, 0.8]
    accuracy = int(1 / relative_error)
    cuts = measured.groupBy("channel").agg(
        F.percentile_approx("recency_days", probs, accuracy).alias("r_cut"),
        F.percentile_approx("purchases", probs, accuracy).alias("f_cut"),
        F.percentile_approx(F.col("revenue").cast("double"), probs, accuracy).alias("m_cut"))
    scored = measured.join(F.broadcast(cuts), "channel", "inner")

    def score(value, cut, reverse=False):
        above = sum(F.when(value > F.col(cut)[i], 1).otherwise(0) for i in range(4))
        return (F.lit(5) - above) if reverse else (F.lit(1) + above)

    scored = scored.select(
        "channel", "customer_id", "last_purchase", "recency_days", "purchases", "revenue",
        score(F.col("recency_days"), "r_cut", reverse=True).alias("r"),
        score(F.col("purchases"), "f_cut").alias("f"),
        score(F.col("revenue").cast("double"), "m_cut").alias("m"))
    segment = F.lit("regular")
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.select(
        "channel", "customer_id", "last_purchase", F.col("recency_days").cast("int"),
        "purchases", "revenue", F.col("r").cast("int").alias("r_score"),
        F.col("f").cast("int").alias("f_score"), F.col("m").cast("int").alias("m_score"),
        segment.alias("segment"))
