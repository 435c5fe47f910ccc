"""Load both sources into the mart in successive loads, each reading only what is new.

A load takes the sales that arrived since the one before it.  What earlier
loads brought is kept as three small states instead of being read again:

* ``daily_totals``: sums per channel, day and store country, which add up;
* ``buyer_days``: which customers bought on which day in which country, so that
  one who returns in a later load is not counted twice;
* ``buyers``: which customers ever bought, for the customer fact.

The last two only grow, so a load appends its new rows and never rewrites old
ones.  Tables, states and the mark of how far each source is loaded belong to
one version of the store and become visible with its commit.  A load that
stops before it leaves nothing behind that counts, and running it again starts
from the same mark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import local_time, present, ratio_half_even
from salesmart.operators import checkpointed, run_concurrently, with_scalars, work_tables
from salesmart.plans import geography, quality, staging
from salesmart.plans.incremental import append_members, date_attributes
from salesmart.plans.mart import MART_SCHEMAS, Mart, build_dim_channel
from salesmart.plans.refresh import MartValidationError
from salesmart.sources import Sources
from salesmart.sources.store import MartStore

DAY = ["channel", "sale_day", "store_country"]
SUMS = {"revenue": T.DecimalType(20, 2), "sales": T.LongType(), "units": T.LongType(), "customers": T.LongType()}
STATES = {
    "daily_totals": "channel string, sale_day date, store_country string, revenue decimal(20,2), sales long, units long, "
                    "customers long, min_units long, max_units long, fact_sales_id long",
    "customer_totals": "channel string, customer_country string, customers long",
    "buyer_days": "channel string, sale_day date, store_country string, customer_id long",
    "buyers": "channel string, customer_id long",
    "marks": "payments_until timestamp_ntz, invoices_until long",
}
REPORT = ("channel string, touched_rows long, sales_rows long, revenue decimal(22,2), units long, "
          "customer_rows long, customers long")


class _State:
    """Tables of the committed loads, empty before the first one."""

    def __init__(self, store: MartStore):
        self.store, self.version = store, store.latest_version() or 0

    def latest(self, table: str) -> DataFrame:
        if self.version:
            return self.store.read(table, self.version)
        return self.store.spark.createDataFrame([], STATES.get(table) or MART_SCHEMAS[table])

    def all_loads(self, table: str) -> DataFrame:
        """Rows that any load appended."""
        loads = [self.store.read(table, v) for v in range(1, self.version + 1)]
        return reduce(DataFrame.unionByName, loads) if loads else self.latest(table)


def arrived(src: Sources, marks, until) -> tuple[Sources, DataFrame]:
    """The sales that arrived since ``marks`` and before ``until``, and the marks they lead to.

    A payment arrives when it is loaded (``last_update``).  Invoices carry no
    load time but are keyed in order, so one arrives as soon as any invoice up
    to it has a date that late: the first id dated ``until`` or later ends the
    load.  Without ``until`` everything left arrives.
    """
    payments, invoices, lines = src.film_payment, src.music_invoices, src.music_invoice_items
    last_payment, last_invoice = payments.agg(F.max("last_update")).first()[0], invoices.agg(F.max("invoice_id")).first()[0]
    after_all = (last_invoice or 0) + 1
    if until is None:
        # Past the last load time: payments of that very time are in.
        mark = F.lit(last_payment).cast("timestamp_ntz") + F.expr("INTERVAL '0.000001' SECOND")
        end = after_all
    else:
        mark = local_time(until)
        end = invoices.where(F.col("invoice_date") >= mark).agg(F.min("invoice_id")).first()[0] or after_all
    if marks is not None:
        mark, end = F.greatest(mark, F.lit(marks.payments_until)), max(end, marks.invoices_until)
        payments = payments.where(F.col("last_update") >= F.lit(marks.payments_until))
        invoices, lines = (df.where(F.col("invoice_id") >= marks.invoices_until) for df in (invoices, lines))
    new = src.replace(film_payment=payments.where(F.col("last_update") < mark),
                      music_invoices=invoices.where(F.col("invoice_id") < end),
                      music_invoice_items=lines.where(F.col("invoice_id") < end))
    return new, src.spark.range(1).select(F.coalesce(mark, local_time("0001-01-01 00:00:00")).alias("payments_until"),
                                          F.lit(end).cast("long").alias("invoices_until"))


def sales_by_customer(new: Sources) -> DataFrame:
    """New placeable sales per channel, day, store country and customer."""
    film = staging.dated_film_payments(new).where(F.col("store_country").isNotNull()).select(
        F.lit("film").alias("channel"), "sale_day", "store_country", "customer_id",
        F.col("amount").alias("value"), F.lit(1).cast("long").alias("units"))
    music = staging.music_sales(new).where(present("billing_country")).select(
        F.lit("music").alias("channel"), "sale_day", F.col("billing_country").alias("store_country"), "customer_id",
        F.col("total").alias("value"), F.col("units").cast("long").alias("units"))
    return film.unionByName(music).groupBy(*DAY, "customer_id").agg(
        F.sum("value").cast(SUMS["revenue"]).alias("revenue"), F.count(F.lit(1)).alias("sales"), F.sum("units").alias("units"),
        F.min("units").alias("min_units"), F.max("units").alias("max_units"))


def merged_totals(old: DataFrame, sales: DataFrame, new_buyers: DataFrame) -> DataFrame:
    """Old daily totals with the new sales added; ``touched`` tells which rows got any.

    Old rows keep their ``fact_sales_id``, new ones get the next in the order
    of day, country and channel.
    """
    sums = lambda df, names: df.groupBy(*DAY).agg(*[F.sum(n).alias(n) for n in names])
    added = sales.groupBy(*DAY).agg(*[F.sum(n).alias(n) for n in ("revenue", "sales", "units")],
                                    F.min("min_units").alias("min_units"), F.max("max_units").alias("max_units"))
    counted = new_buyers.groupBy(*DAY).agg(F.count(F.lit(1)).alias("customers"))
    rows = (old.withColumn("touched", F.lit(False))
            .unionByName(added.withColumn("touched", F.lit(True)), allowMissingColumns=True)
            .unionByName(counted.withColumn("touched", F.lit(True)), allowMissingColumns=True))
    merged = rows.groupBy(*DAY).agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast(kind).alias(n) for n, kind in SUMS.items()],
        F.min("min_units").alias("min_units"), F.max("max_units").alias("max_units"),
        F.max("fact_sales_id").alias("fact_sales_id"), F.bool_or("touched").alias("touched"))
    # As many rows as days and countries, whatever the number of sales.
    fresh = merged.where("fact_sales_id IS NULL").drop("fact_sales_id")
    place = F.row_number().over(Window.orderBy("sale_day", "store_country", "channel"))
    numbered = with_scalars(fresh.withColumn("place", place), old.agg(F.coalesce(F.max("fact_sales_id"), F.lit(0)).alias("last")))
    return merged.where("fact_sales_id IS NOT NULL").unionByName(
        numbered.withColumn("fact_sales_id", F.col("last") + F.col("place")).drop("last", "place"))


def customer_countries(src: Sources, buyers: DataFrame) -> DataFrame:
    """Number of ``buyers`` per channel and home country; buyers without one are left out."""
    film = geography.customer_homes(src).select(F.lit("film").alias("channel"), "customer_id",
                                                F.col("home_country").alias("customer_country"))
    music = src.music_customers.where(present("country")).select(
        F.lit("music").alias("channel"), "customer_id", F.col("country").alias("customer_country"))
    return (buyers.join(film.unionByName(music), ["channel", "customer_id"]).where(F.col("customer_country").isNotNull())
            .groupBy("channel", "customer_country").agg(F.count(F.lit(1)).alias("customers")))


def _facts(totals: DataFrame, customers: DataFrame, mart: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both facts with surrogate keys; an unresolved key stays null and stops the load."""
    country = lambda name, key: mart["dim_country"].select(F.col("country_name").alias(name), F.col("country_id").alias(key))
    mean = lambda total, digits: ratio_half_even(total, "sales", 2, numerator_scale=digits, result_type=staging.MEAN)
    sales = (totals.join(mart["dim_date"].select(F.col("date_val").alias("sale_day"), "date_id"), "sale_day", "left")
             .join(country("store_country", "store_country_id"), "store_country", "left")
             .join(mart["dim_channel"], "channel", "left")
             .select("fact_sales_id", "date_id", "store_country_id", "channel_id",
                     F.col("revenue").cast("decimal(20,4)").alias("total_revenue"), mean("revenue", 2).alias("average_revenue"),
                     F.col("units").alias("total_units"), mean("units", 0).alias("average_units"),
                     F.col("customers").alias("num_customers"), "min_units", "max_units"))
    homes = (customers.join(country("customer_country", "customer_country_id"), "customer_country", "left")
             .join(mart["dim_channel"], "channel", "left")
             .select("customer_country_id", "channel_id", F.col("customers").alias("num_customers")))
    return {"fact_sales": sales, "fact_customer": homes}


def _written(store: MartStore, version: int, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], list[str]]:
    """Write mart tables side by side and count, in the same pass, the values that break a column rule."""
    def write(name: str, df: DataFrame):
        seen = Observation(f"{name}-{version}")
        stored = store.write_table(version, name, df.observe(seen, *quality.rule_counts(name).values()))
        return stored, [f"{name}.{rule.replace('|', ' breaks ')}: {n} rows" for rule, n in seen.get.items() if n]

    done = run_concurrently([lambda n=n, df=df: write(n, df) for n, df in tables.items()])
    return dict(zip(tables, (stored for stored, _ in done))), [p for _, problems in done for p in problems]


def _key_problems(mart: Mart) -> list[str]:
    keys, references = run_concurrently([quality.check_mart_primary_keys(mart).collect,
                                         quality.check_mart_foreign_keys(mart).collect])
    return ([f"{r.table_name}({r.key_columns}): {r.duplicated_keys} duplicated keys" for r in keys if r.duplicated_keys]
            + [f"{r.relation}: {r.orphan_rows} unresolved keys" for r in references if r.orphan_rows])


def load_report(mart: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
    """Size and sums of both facts per channel, with zeros for a channel without rows."""
    sales = mart["fact_sales"].groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("sales_rows"), F.sum("total_revenue").alias("revenue"), F.sum("total_units").alias("units"))
    customers = mart["fact_customer"].groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("customer_rows"), F.sum("num_customers").alias("customers"))
    kinds = T.StructType.fromDDL(REPORT)
    rows = (mart["dim_channel"].join(sales, "channel_id", "left").join(customers, "channel_id", "left")
            .join(touched.groupBy("channel").agg(F.count(F.lit(1)).alias("touched_rows")), "channel", "left"))
    return rows.select("channel", *[F.coalesce(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in kinds[1:]])


def load_arrivals(src: Sources, target: str, until=None) -> int:
    """Load what arrived before ``until`` (by default, all) and publish it as the next version under ``target``.

    Raises :class:`MartValidationError` if a key, null, length or width rule
    breaks; readers then still see the version before.  Homes of customers are
    taken as they are when the customer first buys.
    """
    store = MartStore(src.spark, target)
    state = _State(store)
    version = state.version + 1
    with work_tables(src.spark):
        new, marks = arrived(src, state.latest("marks").first(), until)
        sales = checkpointed(sales_by_customer(new), "new-sales")
        paid = new.film_payment.select(F.lit("film").alias("channel"), "customer_id").distinct()
        billed = new.music_invoices.select(F.lit("music").alias("channel"), "customer_id").distinct()
        known = sales.where(F.col("customer_id").isNotNull()).select(*DAY, "customer_id")
        buyer_days, buyers = run_concurrently([
            lambda: store.write_table(version, "buyer_days", known.join(
                state.all_loads("buyer_days"), [*DAY, "customer_id"], "left_anti")),
            lambda: store.write_table(version, "buyers", paid.unionByName(billed).where(F.col("customer_id").isNotNull()).join(
                state.all_loads("buyers"), ["channel", "customer_id"], "left_anti"))])
        totals, customers = run_concurrently([
            lambda: checkpointed(merged_totals(state.latest("daily_totals"), sales, buyer_days), "totals"),
            lambda: store.write_table(version, "customer_totals", state.latest("customer_totals")
                                      .unionByName(customer_countries(src, buyers)).groupBy("channel", "customer_country")
                                      .agg(F.sum("customers").alias("customers")))])

        names = (totals.select(F.col("store_country").alias("country_name"))
                 .unionByName(customers.select(F.col("customer_country").alias("country_name"))).where(present("country_name")))
        mart, problems = _written(store, version, {
            "dim_country": append_members(state.latest("dim_country"), names, "country_name", "country_id", lambda df: df),
            "dim_date": append_members(state.latest("dim_date"), totals.select(F.col("sale_day").alias("date_val")),
                                       "date_val", "date_id", date_attributes),
            "dim_channel": build_dim_channel(src.spark)})
        facts, broken = _written(store, version, _facts(totals, customers, mart))
        mart |= facts
        if problems := problems + broken + _key_problems(Mart(**mart)):
            raise MartValidationError("; ".join(problems))
        run_concurrently([
            lambda: store.write_table(version, "daily_totals", totals.drop("touched")),
            lambda: store.write_table(version, "marks", marks),
            lambda: store.write_table(version, "load_report", load_report(mart, totals.where("touched")))])
        store.commit(version)
    return version


def load_successively(src: Sources, target: str, cutoffs: list) -> DataFrame:
    """Load up to each cutoff in turn, then the rest, and report both facts after each load.

    Loads that ``target`` already has are not repeated, so a run that stopped
    goes on where it was.  Returns ``load_no`` and the columns of ``load_report``.
    """
    store = MartStore(src.spark, target)
    for number, until in enumerate([*cutoffs, None], 1):
        if number > (store.latest_version() or 0):
            load_arrivals(src, target, until)
    return reduce(DataFrame.unionByName, [
        store.read("load_report", number).select(F.lit(number).alias("load_no"), "*") for number in range(1, len(cutoffs) + 2)])
