"""Incremental loading of sales that arrive after a mart was built.

About three percent of film payments are loaded weeks or months after their
payment date.  Rebuilding the whole mart for them is wasteful; instead the
days they touch are recomputed from the source and upserted:

1. build the mart from film payments loaded before a cutoff, and the invoices
   there are, and store it;
2. find the (day, store country) groups that later loads touch;
3. recompute only those groups from every load of those days (copies
   collapse by sale id, so replaying a load never counts twice);
4. replace those rows, add any new dimension members, store the result as
   the next version and record how far loads were processed: by load time for
   payments, by id for invoices, which are numbered as they arrive.

The merged fact equals a full rebuild row for row; untouched groups keep
their stored values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import calendar_parts, local_time, present
from salesmart.operators import checkpointed, run_concurrently, with_scalars
from salesmart.plans import staging
from salesmart.plans.mart import build_mart, build_staging
from salesmart.sources import Sources
from salesmart.sources.store import path_exists

MONEY = T.DecimalType(22, 2)
MARK_SCHEMA = "version int, processed_until string, last_invoice long"
NATURAL_FACT_COLUMNS = ["date_val", "store_country", "channel", "total_revenue",
                        "average_revenue", "total_units", "average_units", "num_customers",
                        "min_units", "max_units"]


def late_arriving_payments(src: Sources, cutoff: str | dt.datetime) -> DataFrame:
    """Payments loaded at or after ``cutoff`` for days before it, per day and store country.

    Both conditions are plain range filters on stored columns, so they reach
    the Parquet scan.
    """
    mark = local_time(cutoff)
    late = src.replace(film_payment=src.film_payment.where(
        (F.col("last_update") >= mark) & (F.col("payment_date") < mark)))
    return (staging.dated_film_payments(late)
            .groupBy("sale_day", "store_country")
            .agg(F.count(F.lit(1)).cast("long").alias("late_payments"),
                 F.sum("amount").cast(MONEY).alias("late_revenue")))


def natural_fact(fact_sales: DataFrame, dim_date: DataFrame, dim_country: DataFrame,
                 dim_channel: DataFrame) -> DataFrame:
    """The sales fact with natural keys (day, country name, channel) in place of surrogates."""
    return (fact_sales
            .join(dim_date.select("date_id", "date_val"), "date_id", "inner")
            .join(dim_country.select(F.col("country_id").alias("store_country_id"),
                                     F.col("country_name").alias("store_country")),
                  "store_country_id", "inner")
            .join(dim_channel, "channel_id", "inner")
            .select(*NATURAL_FACT_COLUMNS))


def _loaded_before(src: Sources, mark) -> Sources:
    return src.replace(film_payment=src.film_payment.where(F.col("last_update") < mark))


def _loaded_from(src: Sources, mark) -> Sources:
    return src.replace(film_payment=src.film_payment.where(F.col("last_update") >= mark))


def _with_invoices(src: Sources, invoices: DataFrame) -> Sources:
    """``src`` with only these music invoices and their lines."""
    lines = src.music_invoice_items.join(invoices.select("invoice_id"), "invoice_id", "left_semi")
    return src.replace(music_invoices=invoices, music_invoice_items=lines.select(*src.music_invoice_items.columns))


def _of_days(sales: DataFrame, time: str, touched: DataFrame, channel: str) -> DataFrame:
    """The sales of a channel's touched days.

    The date range reaches the Parquet scan; the set of days is bounded by
    the calendar, so it is broadcast.
    """
    days = touched.where(F.col("channel") == channel).select("trans_date").distinct()
    first, last = days.agg(F.min("trans_date"), F.max("trans_date")).first()
    in_range = sales.where((F.col(time) >= F.lit(first).cast("timestamp_ntz"))
                           & (F.col(time) < F.date_add(F.lit(last).cast("date"), 1).cast("timestamp_ntz")))
    return in_range.join(F.broadcast(days), F.to_date(time) == F.col("trans_date"), "left_semi")


def _last_invoice(src: Sources) -> int:
    return src.music_invoices.agg(F.coalesce(F.max("invoice_id"), F.lit(0))).first()[0]


def latest_version(spark: SparkSession, state_dir: str) -> tuple[int, str, int] | None:
    """The newest stored version, and the load time and invoice it has processed up to, if any."""
    if not path_exists(spark, f"{state_dir}/marks"):
        return None
    marks = spark.read.schema(MARK_SCHEMA).parquet(f"{state_dir}/marks")
    row = marks.agg(F.max(F.struct("version", "processed_until", "last_invoice")).alias("m")).first()["m"]
    # Without a known invoice, all of them count as new.
    return None if row is None else (row["version"], row["processed_until"], row["last_invoice"] or 0)


def build_base(src: Sources, cutoff, state_dir: str) -> None:
    """Build the mart from rows loaded before ``cutoff`` and store it as version 0."""
    mark = local_time(cutoff)
    before = _loaded_before(src, mark)
    mart = build_mart(src.spark, build_staging(before).stored())
    fact = natural_fact(mart.fact_sales, mart.dim_date, mart.dim_country, mart.dim_channel)
    _store_version(src.spark, state_dir, 0, fact, mart.dim_date, mart.dim_country, cutoff, _last_invoice(src))


def _store_version(spark: SparkSession, state_dir: str, version: int, fact: DataFrame,
                   dim_date: DataFrame, dim_country: DataFrame, mark, last_invoice: int) -> None:
    base = f"{state_dir}/v={version}"
    tables = {"fact_sales": fact, "dim_date": dim_date, "dim_country": dim_country}
    run_concurrently([lambda n=n, df=df: df.write.mode("overwrite").parquet(f"{base}/{n}")
                      for n, df in tables.items()])
    text = mark.isoformat(sep=" ") if hasattr(mark, "isoformat") else str(mark)
    record = spark.createDataFrame([(version, text, last_invoice)], MARK_SCHEMA)
    record.write.mode("append").parquet(f"{state_dir}/marks")


def merge_late_payments(src: Sources, state_dir: str, cutoff=None) -> DataFrame:
    """Upsert the rows of every (day, country) touched by payments loaded at or after a mark, or by new invoices.

    The mark is ``cutoff`` when given, else the load time the latest stored
    version has processed up to.  Reads that version, writes the next one with
    the new mark (the latest load time seen) and returns the merged
    natural-key fact read back from storage.  Groups are recomputed from
    distinct payment ids, so replaying loads after a stop never counts a
    payment twice.
    """
    spark = src.spark
    state = latest_version(spark, state_dir)
    if state is None:
        raise RuntimeError(f"no stored mart under {state_dir}; build the base first")
    latest, processed_until, last_invoice = state
    cutoff = processed_until if cutoff is None else cutoff
    base_dir = f"{state_dir}/v={latest}"
    base_fact = spark.read.parquet(f"{base_dir}/fact_sales")
    base_dates = spark.read.parquet(f"{base_dir}/dim_date")
    base_countries = spark.read.parquet(f"{base_dir}/dim_country")

    mark = local_time(cutoff)
    film = staging.dated_film_payments(_loaded_from(src, mark)).select(
        F.col("sale_day").alias("trans_date"), "store_country", F.lit("film").alias("channel"))
    fresh = src.music_invoices.where(F.col("invoice_id") > last_invoice)
    music = staging.music_sales(_with_invoices(src, fresh)).where(present("billing_country")).select(
        F.col("sale_day").alias("trans_date"), F.col("billing_country").alias("store_country"), F.lit("music").alias("channel"))
    touched = checkpointed(film.unionByName(music).where(F.col("store_country").isNotNull()).distinct())
    seen = _loaded_from(src, mark).film_payment.agg(F.max("last_update")).first()[0]
    # Every sale of the touched days, whenever it was loaded.
    payments = _of_days(src.film_payment, "payment_date", touched, "film")
    invoices = _of_days(src.music_invoices, "invoice_date", touched, "music")
    recomputed = (staging.daily_sales_film(src.replace(film_payment=payments))
                  .unionByName(staging.daily_sales_music(_with_invoices(src, invoices)))
                  .join(touched, ["trans_date", "store_country", "channel"], "left_semi"))
    new_rows = recomputed.select(
        F.col("trans_date").alias("date_val"), "store_country", "channel",
        F.col("total_revenue").cast(T.DecimalType(20, 4)).alias("total_revenue"),
        "average_revenue", "total_units", "average_units", "num_customers", "min_units",
        "max_units")
    replaced = touched.withColumnRenamed("trans_date", "date_val")
    merged = (base_fact.join(replaced, ["date_val", "store_country", "channel"], "left_anti")
              .unionByName(new_rows))

    new_dates = append_members(base_dates, touched.select(F.col("trans_date").alias("date_val")),
                                "date_val", "date_id", date_attributes)
    new_countries = append_members(base_countries,
                                    touched.select(F.col("store_country").alias("country_name")),
                                    "country_name", "country_id", lambda df: df)
    _store_version(spark, state_dir, latest + 1, merged, new_dates, new_countries,
                   seen if seen is not None else cutoff, max(last_invoice, _last_invoice(src)))
    return spark.read.parquet(f"{state_dir}/v={latest + 1}/fact_sales")


def date_attributes(df: DataFrame) -> DataFrame:
    parts = calendar_parts("date_val")
    return df.select("date_id", "date_val",
                     *[parts[n].cast("int").alias(n) for n in ("day", "month", "quarter", "year")],
                     parts["month_name"].alias("month_name"))


def append_members(dim: DataFrame, candidates: DataFrame, natural: str, key: str,
                    attributes) -> DataFrame:
    """Existing members keep their keys; new ones get the next keys in natural order."""
    fresh = candidates.distinct().join(dim.select(natural), natural, "left_anti")
    top = dim.agg(F.coalesce(F.max(key), F.lit(0)).alias("__top"))
    numbered = with_scalars(fresh, top).withColumn(
        key, (F.col("__top") + F.row_number().over(Window.orderBy(natural))).cast("int"))
    return dim.unionByName(attributes(numbered.select(key, natural)))
