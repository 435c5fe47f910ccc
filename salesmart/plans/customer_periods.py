"""Exact distinct customers of any span of days, from a summary that holds no customers.

Daily customer counts cannot be added up, as most customers return.  But a
span has one sale day per customer that is their first in it: the one whose
previous sale day lies before the span, or that has none.  The summary counts
customers by sale day and previous sale day, so any span is a filter and a
sum.  Its size is bounded by pairs of calendar days, not by customers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["store_country", "channel"]
MONTHS = {"month": 1, "quarter": 3, "year": 12}


def customer_returns(sales: DataFrame) -> DataFrame:
    """``store_country, channel, sale_day, previous_day, num_customers`` of all sales.

    ``sales`` has one row per sale, as ``analytics.placed_sales`` gives them.
    Rows with a null ``store_country`` are about the whole channel, where a
    customer who buys in several countries is one.  Sales are first reduced to
    one row per customer and day, so a customer with very many sales is a few
    thousand rows at most.
    """
    days = sales.where(F.col("customer_id").isNotNull()).select(*GROUP, "customer_id", "sale_day").distinct()
    both = days.withColumn("store_country", F.explode(F.array("store_country", F.lit(None).cast("string")))).distinct()
    before = F.lag("sale_day").over(Window.partitionBy(*GROUP, "customer_id").orderBy("sale_day"))
    return (both.withColumn("previous_day", before).groupBy(*GROUP, "sale_day", "previous_day")
            .agg(F.count(F.lit(1)).alias("num_customers")))


def customers_between(returns: DataFrame, first, last) -> DataFrame:
    """Distinct customers of every group with a sale from ``first`` to ``last``, both included."""
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    new = F.col("previous_day").isNull() | (F.col("previous_day") < first)
    return (returns.where(F.col("sale_day").between(first, last) & new)
            .groupBy(*GROUP).agg(F.sum("num_customers").alias("num_customers")))


def distinct_customers_by_period(returns: DataFrame) -> DataFrame:
    """Distinct customers of each month, quarter, year and running twelve months that ends in a month with sales."""
    monthly = (returns.groupBy(*GROUP, F.trunc("sale_day", "month").alias("month"),
                               F.trunc("previous_day", "month").alias("previous"))
               .agg(F.sum("num_customers").alias("n"))
               .where(F.col("previous").isNull() | (F.col("previous") < F.col("month"))))
    parts = []
    for period, months in MONTHS.items():
        start = F.trunc("month", period)
        parts.append(monthly.where(F.col("previous").isNull() | (F.col("previous") < start))
                     .groupBy(*GROUP, F.date_sub(F.add_months(start, months), 1).alias("last_day"))
                     .agg(F.sum("n").alias("num_customers")).withColumn("period", F.lit(period)))
    # A month counts in the twelve spans that it belongs to, if the previous sale lies before their start.
    spans = monthly.withColumn("end", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(11)), lambda later: F.add_months("month", later))))
    new = F.col("previous").isNull() | (F.add_months("previous", 12) <= F.col("end"))
    parts.append(spans.groupBy(*GROUP, F.last_day("end").alias("last_day"))
                 .agg(F.sum(F.when(new, F.col("n"))).alias("num_customers"), F.bool_or(F.col("end") == F.col("month")).alias("sold"))
                 .where("sold").drop("sold").withColumn("period", F.lit("12 months")))
    return reduce(DataFrame.unionByName, parts).select("period", "last_day", *GROUP, "num_customers")


# What distinct_customers_by_period returns, over the views of the shared reference SQL.
PERIODS_SQL = """,
sold AS (
  SELECT CAST(p.payment_date AS DATE) AS day, sc.country, 'film' AS channel, p.customer_id
  FROM film_pay p JOIN staff_country sc ON p.staff_id = sc.staff_id
  WHERE p.payment_date IS NOT NULL AND sc.country IS NOT NULL
  UNION ALL
  SELECT CAST(i.invoice_date AS DATE), i.billing_country, 'music', i.customer_id
  FROM music_inv i JOIN inv_units u ON i.invoice_id = u.invoice_id
  WHERE i.billing_country IS NOT NULL AND i.billing_country <> ''),
grouped AS (SELECT * FROM sold UNION ALL SELECT day, NULL, channel, customer_id FROM sold),
ends AS (SELECT DISTINCT country, channel, date_trunc('month', day) AS month FROM grouped)
SELECT 'month' AS period, last_day(day) AS last_day, country AS store_country, channel,
       COUNT(DISTINCT customer_id) AS num_customers
FROM grouped GROUP BY ALL
UNION ALL
SELECT 'quarter', last_day(CAST(date_trunc('quarter', day) + INTERVAL 2 MONTH AS DATE)), country, channel,
       COUNT(DISTINCT customer_id)
FROM grouped GROUP BY ALL
UNION ALL
SELECT 'year', make_date(year(day), 12, 31), country, channel, COUNT(DISTINCT customer_id)
FROM grouped GROUP BY ALL
UNION ALL
SELECT '12 months', last_day(e.month), e.country, e.channel, COUNT(DISTINCT g.customer_id)
FROM ends e JOIN grouped g ON g.channel = e.channel AND g.country IS NOT DISTINCT FROM e.country
  AND g.day < e.month + INTERVAL 1 MONTH AND g.day >= e.month - INTERVAL 11 MONTH
GROUP BY ALL"""
