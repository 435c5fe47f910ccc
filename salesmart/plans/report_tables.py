"""The business report's tables as displayed: one row per cell, in reading order.

Each report query returns a small table.  Here its values are laid out as
cells with a sort position for their row and column; rows and columns are
then numbered by those positions, so whatever the input lacks leaves no gap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import format_amount, quarter_index
from salesmart.plans import reports

# Sort positions of the margins, after every year and quarter.
TOTAL, AVERAGE = 1_000_000, 1_000_001

TITLES = {
    1: "Top countries, latest two years",
    2: "Quarterly revenue of the top countries",
    3: "Customers by channel",
    4: "Revenue by channel and year",
    5: "Quarterly revenue",
}
# The units tables of the leading countries follow, one per country.
FIRST_UNITS_TABLE = 6


def _cell(position: Column, label: Column, value: Column, prefix: str = "") -> Column:
    return F.struct(position.cast("int").alias("column_at"), label.cast("string").alias("column_label"),
                    format_amount(value, prefix).alias("cell_text"))


def _cells(df: DataFrame, table_no: Column, row_at: Column, row_label: Column, cells: list[Column],
           country: Column | None = None) -> DataFrame:
    """One row per cell; a cell whose column has no label is left out."""
    no_country = F.lit(None).cast("string")
    return (df.select(table_no.cast("int").alias("table_no"),
                      (no_country if country is None else country).alias("country"),
                      row_at.cast("int").alias("row_at"), row_label.alias("row_label"),
                      F.inline(F.array(*cells)))
            .where(F.col("column_label").isNotNull()))


def _named_columns(names: dict[str, str]) -> list[Column]:
    return [_cell(F.lit(i), F.lit(label), F.col(name)) for i, (name, label) in enumerate(names.items())]


def _top_countries(sales: DataFrame) -> DataFrame:
    return _cells(reports.top_countries_recent_years(sales), F.lit(1), F.col("rank"), F.col("country"), [
        _cell(F.lit(0), F.col("first_year"), F.col("revenue_first_year"), "$"),
        _cell(F.lit(1), F.col("second_year"), F.col("revenue_second_year"), "$"),
        _cell(F.lit(2), F.lit("Total"), F.col("total_revenue"), "$")])


def _quarters_by_country(sales: DataFrame) -> DataFrame:
    return _cells(reports.quarterly_revenue_by_country(sales), F.lit(2), F.col("rank"), F.col("country"),
                  _named_columns({"q1": "Q1", "q2": "Q2", "q3": "Q3", "q4": "Q4", "average": "Average"}))


def _customers(customers: DataFrame) -> DataFrame:
    return _cells(reports.customers_by_channel(customers), F.lit(3), F.col("rank"), F.col("country"),
                  _named_columns({"film": "Film", "music": "Music", "total": "Total"}))


def _channel_years(sales: DataFrame) -> DataFrame:
    # Every year's row repeats its channel's total, so duplicates are removed.
    return _cells(reports.revenue_by_channel_year(sales), F.lit(4), F.ascii("channel"), F.col("channel"), [
        _cell(F.col("year"), F.col("year"), F.col("revenue")),
        _cell(F.lit(TOTAL), F.lit("Total"), F.col("channel_total"))]).distinct()


def _quarterly_series(sales: DataFrame) -> DataFrame:
    """Quarters by channel; a quarter in which a channel sold nothing has an empty cell."""
    def revenue_of(channel: str) -> Column:
        return F.sum(F.when(F.col("channel") == channel, F.col("revenue"))).alias(channel)

    wide = (reports.quarterly_revenue_series(sales)
            .groupBy(quarter_index("year", "quarter").alias("at"), "year_quarter")
            .agg(revenue_of("film"), revenue_of("music")))
    cells = _cells(wide, F.lit(5), F.col("at"), F.col("year_quarter"),
                   _named_columns({"film": "Film", "music": "Music"}))
    sold = F.count("cell_text").over(Window.partitionBy("column_label"))
    return (cells.withColumn("sold", sold).where(F.col("sold") > 0).drop("sold")
            .withColumn("cell_text", F.coalesce("cell_text", F.lit(""))))


def _units(sales: DataFrame) -> DataFrame:
    ranks = reports.top_countries_by_units(sales).select("country", "rank")
    row_at = (F.when(F.col("row_label") == "Total", TOTAL).when(F.col("row_label") == "Average", AVERAGE)
              .otherwise(F.substring("row_label", 2, 1).try_cast("int")))
    column_at = (F.when(F.col("column_label") == "Total", TOTAL)
                 .when(F.col("column_label") == "Average", AVERAGE)
                 .otherwise(F.col("column_label").try_cast("int")))
    return _cells(reports.units_matrix(sales).join(ranks, "country"),
                  F.col("rank") + (FIRST_UNITS_TABLE - 1), row_at, F.col("row_label"),
                  [_cell(column_at, F.col("column_label"), F.col("units"))], F.col("country"))


def written_report_tables(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """All tables of the report, one row per cell, with its text as displayed."""
    cells = reduce(DataFrame.unionByName, [
        _top_countries(sales), _quarters_by_country(sales), _customers(customers), _channel_years(sales),
        _quarterly_series(sales), _units(sales)])
    table = Window.partitionBy("table_no")
    return cells.select(
        "table_no", "country",
        F.dense_rank().over(table.orderBy("row_at")).cast("int").alias("row_no"), "row_label",
        F.dense_rank().over(table.orderBy("column_at")).cast("int").alias("column_no"), "column_label",
        "cell_text")
