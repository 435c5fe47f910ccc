"""Report queries over the denormalised mart views.

``sales`` is :func:`salesmart.plans.mart.denormalize_sales` (one row per
sales fact row with date, country and channel attributes); ``customers`` is
:func:`salesmart.plans.mart.denormalize_customers`.

Every report first aggregates the fact rows -- map-side, so no hot country
or channel reaches one task unreduced -- and then works on the small result
(years x countries x channels).  Windows without a partition appear only on
those domain-bounded aggregates.  Ties are broken by year ascending, then
country in code-point order, so results never depend on input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import format_amount, period_label, quarter_index, ratio_half_even
from salesmart.operators import checkpointed, combine_single_rows, pivot_sum, top_k, with_scalars

MONEY = T.DecimalType(22, 2)


def _everything():
    """A whole-frame window; used only on small, domain-bounded aggregates."""
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def best_row(measure: str, ties: list[str], name: str = "best") -> Column:
    """Aggregate picking the row with the largest ``measure``.

    Ties go to the smallest ``ties`` values, compared in order.  The minimum
    of a struct compares its fields left to right, so negating the measure
    turns "largest measure, then smallest key" into one ``min`` -- a single
    combinable aggregate instead of a sort.
    """
    return F.min(F.struct((-F.col(measure)).alias("neg"), *[F.col(c) for c in ties],
                          F.col(measure).alias("value"))).alias(name)


def yearly_revenue(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.sum("total_revenue").alias("revenue")))


def year_country_revenue(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("year").isNotNull()).groupBy("year", "store_country")
            .agg(F.sum("total_revenue").alias("revenue")))


def ranked_years(sales: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest years with sales: ``year, recency`` (1 = latest), ``n_years``."""
    years = sales.where(F.col("year").isNotNull()).select("year").distinct()
    ranked = years.withColumn("recency", F.row_number().over(Window.orderBy(F.desc("year"))))
    kept = ranked.where(F.col("recency") <= n)
    return kept.withColumn("n_years", F.count(F.lit(1)).over(_everything()))


# ------------------------------------------------------------------ revenue

def best_year(sales: DataFrame) -> DataFrame:
    """The year with the largest revenue over both channels (ties: earlier year)."""
    best = yearly_revenue(sales).agg(best_row("revenue", ["year"]))
    return best.select(F.col("best.year").cast("int").alias("year"),
                       _money("best.value").alias("revenue"))


def best_year_country(sales: DataFrame) -> DataFrame:
    """The (year, store country) pair with the largest revenue."""
    pairs = year_country_revenue(sales)
    best = pairs.agg(best_row("revenue", ["year", "store_country"]))
    return best.select(F.col("best.year").cast("int").alias("year"),
                       F.col("best.store_country").alias("country"),
                       _money("best.value").alias("revenue"))


def runner_up_country(sales: DataFrame) -> DataFrame:
    """Second store country by revenue within the best pair's year.

    Country and revenue are null when that year has a single country.
    """
    pairs = year_country_revenue(sales)
    order = Window.orderBy(F.desc("revenue"), F.asc("year"), F.asc("store_country"))
    with_best = pairs.withColumn(
        "pair_year", F.first("year").over(order.rowsBetween(Window.unboundedPreceding,
                                                            Window.unboundedFollowing)))
    in_year = with_best.where(F.col("year") == F.col("pair_year"))
    ranked = in_year.withColumn(
        "pos", F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("store_country"))))
    second = F.col("pos") == 2
    return ranked.agg(
        F.max("pair_year").cast("int").alias("year"),
        F.max(F.when(second, F.col("store_country"))).alias("country"),
        _money(F.max(F.when(second, F.col("revenue")))).alias("revenue"))


def year_range(sales: DataFrame) -> DataFrame:
    """First and last year with sales."""
    return sales.agg(F.min("year").cast("int").alias("start_year"),
                     F.max("year").cast("int").alias("end_year"))


def top_countries_recent_years(sales: DataFrame, k: int = 5, n_years: int = 2) -> DataFrame:
    """Top ``k`` store countries by all-time revenue with the latest two years' revenue.

    Candidates must have a sale in one of the two latest years; a missing
    year's revenue is 0.  With only one year, the first-year columns are null.
    """
    years = ranked_years(sales, n_years).select("year", "recency")
    per = year_country_revenue(sales).join(F.broadcast(years), "year", "left")
    totals = per.groupBy("store_country").agg(
        F.sum("revenue").alias("total"),
        F.sum(F.when(F.col("recency") == 2, F.col("revenue"))).alias("first_rev"),
        F.sum(F.when(F.col("recency") == 1, F.col("revenue"))).alias("second_rev"),
        F.max(F.col("recency").isNotNull()).alias("recent"))
    labels = years.agg(F.max(F.when(F.col("recency") == 2, F.col("year"))).alias("first_year"),
                       F.max(F.when(F.col("recency") == 1, F.col("year"))).alias("second_year"))
    candidates = totals.where(F.col("recent"))
    top = top_k(candidates, k, [F.desc("total"), F.asc("store_country")])
    out = with_scalars(top, labels)
    return out.select(
        F.col("rank").cast("int"),
        F.col("store_country").alias("country"),
        F.col("first_year").cast("int"),
        F.col("second_year").cast("int"),
        _money(F.when(F.col("first_year").isNotNull(),
                      F.coalesce("first_rev", F.lit(0)))).alias("revenue_first_year"),
        _money(F.coalesce("second_rev", F.lit(0))).alias("revenue_second_year"),
        _money("total").alias("total_revenue"))


def formatted_top_countries(sales: DataFrame) -> DataFrame:
    """:func:`top_countries_recent_years` with money as whole dollars, e.g. ``$1,234,568``."""
    top = top_countries_recent_years(sales)
    return top.select("rank", "country", "first_year", "second_year",
                      *[format_amount(c).alias(c) for c in
                        ("revenue_first_year", "revenue_second_year", "total_revenue")])


def quarterly_revenue_by_country(sales: DataFrame, k: int = 5) -> DataFrame:
    """Revenue per calendar quarter pooled over all years, for the top ``k`` countries.

    ``average`` is the four-quarter total / 4 rounded half-to-even to a whole
    number; the total ranks countries and is not returned.
    """
    quarters = ["q1", "q2", "q3", "q4"]
    wide = pivot_sum(sales.where(F.col("quarter").isNotNull()), ["store_country"], "quarter",
                     [1, 2, 3, 4], "total_revenue", names=quarters)
    wide = wide.withColumn("total", F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4"))
    top = top_k(wide, k, [F.desc("total"), F.asc("store_country")])
    return top.select(
        "rank", F.col("store_country").alias("country"), *[_money(q).alias(q) for q in quarters],
        ratio_half_even("total", F.lit(4), 0, numerator_scale=4,
                        result_type=T.DecimalType(22, 0)).alias("average"))


def revenue_by_channel_year(sales: DataFrame) -> DataFrame:
    """Channel x year revenue in long form, zero-filled, with each channel's total.

    The year domain is every year with a sale in either channel; it is
    attached to each channel with a collect over the (small) channel-year
    aggregate rather than a cross join.
    """
    cy = (sales.where(F.col("year").isNotNull()).groupBy("channel", "year")
          .agg(F.sum("total_revenue").alias("revenue")))
    grid = (cy.withColumn("years", F.collect_set("year").over(_everything()))
            .groupBy("channel").agg(F.first("years").alias("years"))
            .select("channel", F.explode("years").alias("year")))
    full = grid.join(cy, ["channel", "year"], "left")
    return full.select(
        "channel", F.col("year").cast("int"),
        _money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        _money(F.sum(F.coalesce("revenue", F.lit(0))).over(Window.partitionBy("channel")))
        .alias("channel_total"))


def quarterly_revenue_series(sales: DataFrame) -> DataFrame:
    """Revenue per channel, year and quarter with a sale; gaps stay absent."""
    series = (sales.where(F.col("year").isNotNull())
              .groupBy("channel", "year", "quarter")
              .agg(F.sum("total_revenue").alias("revenue")))
    return series.select("channel", F.col("year").cast("int"), F.col("quarter").cast("int"),
                         period_label("year", "quarter").alias("year_quarter"),
                         _money("revenue").alias("revenue"))


def quarterly_revenue_growth(sales: DataFrame) -> DataFrame:
    """Quarter-over-quarter growth per channel against the immediately preceding quarter.

    The previous quarter is found by a join on the consecutive quarter
    number, so a gap gives a null, not a comparison with an older quarter.
    """
    series = quarterly_revenue_series(sales).withColumn("qi", quarter_index("year", "quarter"))
    prev = series.select("channel", (F.col("qi") + 1).alias("qi"),
                         F.col("revenue").alias("previous_revenue"))
    joined = series.join(prev, ["channel", "qi"], "left")
    growth = F.when(F.col("previous_revenue") != 0,
                    (F.col("revenue") - F.col("previous_revenue")).cast("double")
                    / F.col("previous_revenue").cast("double"))
    return joined.select("channel", "year", "quarter", "revenue", "previous_revenue",
                         growth.alias("growth"))


def revenue_rollup_by_period(sales: DataFrame) -> DataFrame:
    """Revenue and units with subtotals by (year, quarter, channel), (year, quarter), year, all."""
    rolled = (sales.where(F.col("year").isNotNull())
              .rollup("year", "quarter", "channel")
              .agg(F.sum("total_revenue").alias("revenue"), F.sum("total_units").alias("units"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "channel").when(F.col("gid") == 1, "quarter")
             .when(F.col("gid") == 3, "year").otherwise("all"))
    return rolled.select(level.alias("level"), F.col("year").cast("int"),
                         F.col("quarter").cast("int"), "channel", _money("revenue").alias("revenue"),
                         F.col("units").cast("long").alias("units"))


# -------------------------------------------------------------------- units

def _quarterly_units(sales: DataFrame) -> DataFrame:
    """Units per store country, year and quarter: the one pass over the sales rows."""
    return (sales.where(F.col("year").isNotNull())
            .groupBy("store_country", "year", "quarter")
            .agg(F.sum("total_units").alias("total_units")))


def _units_years(units: DataFrame, n_years: int) -> DataFrame:
    """The ``n_years`` latest years of a units aggregate, with ``pos`` in year order and ``n_years``."""
    years = units.select("year").distinct()
    ranked = (years.withColumn("recency", F.row_number().over(Window.orderBy(F.desc("year"))))
              .where(F.col("recency") <= n_years))
    return (ranked.withColumn("n_years", F.count(F.lit(1)).over(_everything()))
            .withColumn("pos", F.row_number().over(Window.orderBy("year"))))


def _top_unit_countries(units: DataFrame, years: DataFrame, k: int) -> DataFrame:
    recent = units.join(F.broadcast(years.select("year")), "year", "left_semi")
    per = recent.groupBy("store_country").agg(F.sum("total_units").alias("total_units"))
    return top_k(per, k, [F.desc("total_units"), F.asc("store_country")])


def top_countries_by_units(sales: DataFrame, k: int = 3, n_years: int = 3) -> DataFrame:
    """Top ``k`` store countries by units over the ``n_years`` latest years."""
    units = _quarterly_units(sales)
    top = _top_unit_countries(units, _units_years(units, n_years), k)
    return top.select("rank", F.col("store_country").alias("country"),
                      F.col("total_units").cast("long"))


def units_matrix(sales: DataFrame, k: int = 3, n_years: int = 3) -> DataFrame:
    """Units by quarter and year for the top unit countries, with margins, in long form.

    Rows: quarters with units in a chosen year, then ``Total`` and
    ``Average``; columns: the chosen years (as text), ``Total``, ``Average``.
    Row averages divide by the number of years; the Average row divides by
    the number of quarter rows, and its corner averages the already rounded
    row averages.  Every division rounds half-to-even to a whole number.
    Everything after the first aggregate works on (country, year, quarter)
    totals, a table bounded by countries x years x 4.
    """
    units = _quarterly_units(sales)
    years = _units_years(units, n_years)
    top = _top_unit_countries(units, years, k).select("store_country")
    cells = (units.join(F.broadcast(years.select("year", "pos", "n_years")), "year", "inner")
             .join(F.broadcast(top), "store_country", "left_semi"))
    slots = [f"c{i}" for i in range(1, n_years + 1)]
    # The pivot has at most k x 4 rows; storing it keeps the three margin
    # branches below from each re-planning the whole lineage.
    wide = checkpointed(pivot_sum(cells, ["store_country", "quarter", "n_years"], "pos",
                                  list(range(1, len(slots) + 1)), "total_units", names=slots),
                        "units-matrix")
    labels = checkpointed(
        years.select(F.concat(F.lit("c"), F.col("pos").cast("string")).alias("slot"),
                     F.col("year").cast("string").alias("year_label")), "units-years")

    def avg(num: Column, den: Column) -> Column:
        return ratio_half_even(num, den, 0, result_type=T.DecimalType(38, 0)).cast("long")

    quarter_rows = wide.select(
        "store_country", F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("row_label"),
        "n_years", *slots, sum(F.col(s) for s in slots).alias("Total"))
    quarter_rows = quarter_rows.withColumn("Average", avg(F.col("Total"), F.col("n_years")))
    by_country = quarter_rows.groupBy("store_country", "n_years").agg(
        *[F.sum(s).alias(s) for s in slots], F.sum("Total").alias("Total"),
        F.sum("Average").alias("avg_sum"), F.count(F.lit(1)).alias("n_quarters"))
    total_row = by_country.select(
        "store_country", F.lit("Total").alias("row_label"), "n_years", *slots, "Total",
        avg(F.col("Total"), F.col("n_years")).alias("Average"))
    average_row = by_country.select(
        "store_country", F.lit("Average").alias("row_label"), "n_years",
        *[avg(F.col(s), F.col("n_quarters")).alias(s) for s in slots],
        avg(F.col("Total"), F.col("n_quarters")).alias("Total"),
        avg(F.col("avg_sum"), F.col("n_quarters")).alias("Average"))
    rows = quarter_rows.unionByName(total_row).unionByName(average_row)
    long = rows.unpivot(["store_country", "row_label"], [*slots, "Total", "Average"],
                        "slot", "units")
    named = long.join(F.broadcast(labels), "slot", "left").where(
        F.col("year_label").isNotNull() | F.col("slot").isin("Total", "Average"))
    return named.select(F.col("store_country").alias("country"), "row_label",
                        F.coalesce("year_label", "slot").alias("column_label"),
                        F.col("units").cast("long"))


# ---------------------------------------------------------------- customers

def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per home country, per-channel counts added, ranked largest first."""
    totals = customers.groupBy("customer_country").agg(
        F.sum("num_customers").cast("long").alias("total_customers"))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("total_customers"), F.asc("customer_country"))).cast("int"))
    return ranked.select("rank", F.col("customer_country").alias("country"), "total_customers")


def customer_summary(customers: DataFrame) -> DataFrame:
    """Total customers, countries with customers, and the three leading countries."""
    ranked = customers_by_country(customers)

    def nth(n: int) -> Column:
        return F.max(F.when(F.col("rank") == n, F.col("country"))).alias(f"top_{n}")

    return ranked.agg(F.coalesce(F.sum("total_customers"), F.lit(0)).cast("long")
                      .alias("total_customers"),
                      F.count_if(F.col("total_customers") > 0).cast("long").alias("n_countries"),
                      nth(1), nth(2), nth(3))


def customers_by_channel(customers: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` home countries by customers with one count per channel."""
    wide = pivot_sum(customers, ["customer_country"], "channel", ["film", "music"],
                     "num_customers")
    wide = wide.withColumn("total", F.col("film") + F.col("music"))
    top = top_k(wide, k, [F.desc("total"), F.asc("customer_country")])
    return top.select("rank", F.col("customer_country").alias("country"),
                      F.col("film").cast("long"), F.col("music").cast("long"),
                      F.col("total").cast("long"))


# ----------------------------------------------------------------- headline

def headline_metrics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The figures quoted in the report's prose, as one row."""
    by = best_year(sales).select(F.col("year").alias("best_year"),
                                 F.col("revenue").alias("best_year_revenue"))
    pair = best_year_country(sales).select(F.col("year").alias("pair_year"),
                                           F.col("country").alias("pair_country"),
                                           F.col("revenue").alias("pair_revenue"))
    runner = runner_up_country(sales).select(F.col("country").alias("runner_up_country"),
                                             F.col("revenue").alias("runner_up_revenue"))
    span = year_range(sales)
    cust = customer_summary(customers).select(
        "total_customers", "n_countries", F.col("top_1").alias("top_customer_country"))
    latest = ranked_years(sales, 2).agg(
        F.max(F.when(F.col("recency") == 1, F.col("year"))).cast("int").alias("latest_year"),
        F.max(F.when(F.col("recency") == 2, F.col("year"))).cast("int").alias("previous_year"))
    return combine_single_rows(by, pair, runner, span, cust, latest)
