"""Writing the business report for a refreshed mart.

Every report query is written as its own Parquet table under
``<target>/tables/<name>``.  ``<target>/report.md`` holds the report as text:
the headline figures in prose, then every table as displayed, in reading
order.  Only those small, final rows are brought to the Spark driver, to lay
out the text.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import run_concurrently
from salesmart.plans import report_tables, reports

SECTIONS = [
    ("headline_metrics", lambda s, c: reports.headline_metrics(s, c)),
    ("top_countries_recent_years", lambda s, c: reports.formatted_top_countries(s)),
    ("quarterly_revenue_by_country", lambda s, c: reports.quarterly_revenue_by_country(s)),
    ("customers_by_country", lambda s, c: reports.customers_by_country(c)),
    ("customers_by_channel", lambda s, c: reports.customers_by_channel(c)),
    ("revenue_by_channel_year", lambda s, c: reports.revenue_by_channel_year(s)),
    ("quarterly_revenue_series", lambda s, c: reports.quarterly_revenue_series(s)),
    ("top_countries_by_units", lambda s, c: reports.top_countries_by_units(s)),
    ("units_matrix", lambda s, c: reports.units_matrix(s)),
    ("written_report_tables", lambda s, c: report_tables.written_report_tables(s, c)),
]


def _summary(head: Row) -> list[str]:
    """The headline figures in prose."""
    return [
        f"Sales run from {head['start_year']} to {head['end_year']}. The best year was "
        f"{head['best_year']} with revenue {head['best_year_revenue']}; the best year and "
        f"country pair was {head['pair_country']} in {head['pair_year']} "
        f"({head['pair_revenue']}), ahead of {head['runner_up_country']}.",
        "",
        f"{head['total_customers']} customers in {head['n_countries']} countries bought; "
        f"most live in {head['top_customer_country']}.",
        "",
    ]


def _markdown_tables(cells: list[Row]) -> list[str]:
    """Every displayed table under its title; ``cells`` are in reading order."""
    def line(texts) -> str:
        return "| " + " | ".join(text.replace("|", "\\|") for text in texts) + " |"

    lines = []
    for table_no, table in groupby(cells, lambda cell: cell["table_no"]):
        rows = [list(row) for _, row in groupby(table, lambda cell: cell["row_no"])]
        title = report_tables.TITLES.get(table_no) or f"Units sold in {rows[0][0]['country']}"
        heading = ["", *[cell["column_label"] for cell in rows[0]]]
        lines += [f"## {title}", "", line(heading), "|" + "---|" * len(heading)]
        lines += [line([row[0]["row_label"], *[cell["cell_text"] for cell in row]]) for row in rows]
        lines.append("")
    return lines


def render_business_report(spark: SparkSession, sales: DataFrame, customers: DataFrame,
                           target: str) -> DataFrame:
    """Compute and write every report table and the report text; list what was written."""
    target = target.rstrip("/")
    paths = {name: f"{target}/tables/{name}" for name, _ in SECTIONS}
    run_concurrently([
        lambda name=name, build=build: build(sales, customers).write.mode("overwrite").parquet(paths[name])
        for name, build in SECTIONS])
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    cells = written["written_report_tables"].orderBy("table_no", "row_no", "column_no").collect()
    lines = ["# Sales analysis", "", *_summary(written["headline_metrics"].first()), *_markdown_tables(cells)]
    text = spark.createDataFrame([("\n".join(lines),)], "value string")
    text.coalesce(1).write.mode("overwrite").text(f"{target}/report.md")
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("section"), "rows", F.lit(paths[name]).alias("path"))
        for name, df in written.items()])
