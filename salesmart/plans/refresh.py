"""Rebuilding, validating and publishing the whole mart.

Order of work:

1. store every distinct sale with its placement (the only pass over raw
   sales), then the staging tables derived from it;
2. build the five tables, each stored, so validation and writing read the
   same computed rows;
3. validate -- unique keys, no null or unresolved foreign keys, staging
   totals equal to fact totals -- and stop before any write on a violation;
4. write the five tables and the quarantined sales as one new version of a
   :class:`~salesmart.sources.store.MartStore`, then commit it.

A rerun after a stop at any point rewrites the same uncommitted version;
a second refresh of unchanged sources publishes identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import checkpointed, combine_single_rows, run_concurrently, work_tables
from salesmart.plans import quality, staging
from salesmart.plans.mart import Mart, Staging, build_mart, build_staging, empty_mart
from salesmart.sources import Sources
from salesmart.sources.store import MartStore

MART_TABLES = ["dim_country", "dim_date", "dim_channel", "fact_sales", "fact_customer"]


class MartValidationError(RuntimeError):
    """The rebuilt mart breaks a key, null or total rule; nothing was published."""


def totals_check(stg: Staging, mart: Mart) -> DataFrame:
    """Staging and fact totals of revenue and units, side by side (one row)."""
    staged = stg.daily.agg(F.sum("total_revenue").alias("staged_revenue"),
                           F.sum("total_units").alias("staged_units"))
    facts = mart.fact_sales.agg(F.sum("total_revenue").alias("fact_revenue"),
                                F.sum("total_units").alias("fact_units"))
    return combine_single_rows(staged, facts)


def validation_problems(stg: Staging, mart: Mart) -> list[str]:
    """Every broken rule, as text; empty when the mart may be published.

    Only the small summary rows of the checks reach the Spark driver.
    """
    keys, columns, foreign, totals = run_concurrently([
        lambda: quality.check_mart_primary_keys(mart).collect(),
        lambda: quality.validate_mart_columns(mart).where(F.col("rule") == "not_null").collect(),
        lambda: quality.check_mart_foreign_keys(mart).collect(),
        lambda: totals_check(stg, mart).first()])
    problems = []
    for row in keys:
        if row["duplicated_keys"]:
            problems.append(f"{row['table_name']}({row['key_columns']}): "
                            f"{row['duplicated_keys']} duplicated keys")
    for row in columns:
        if row["violations"]:
            problems.append(f"{row['table_name']}.{row['column_name']}: "
                            f"{row['violations']} nulls")
    for row in foreign:
        if row["orphan_rows"]:
            problems.append(f"{row['relation']}: {row['orphan_rows']} unresolved keys")
    t = totals
    if t["staged_revenue"] != t["fact_revenue"] or t["staged_units"] != t["fact_units"]:
        problems.append(f"totals differ: staging {t['staged_revenue']}/{t['staged_units']}, "
                        f"facts {t['fact_revenue']}/{t['fact_units']}")
    return problems


def quarantined_sales(src: Sources) -> dict[str, DataFrame]:
    """Sales kept out of the fact, with the first reason, per channel."""
    return {
        "quarantine_film": quality.film_unplaceable(src),
        "quarantine_music": quality.music_unplaceable(src),
        "quarantine_invoice_lines": staging.orphan_invoice_lines(src),
    }


def refresh_sales_mart(src: Sources, target: str) -> DataFrame:
    """Rebuild, validate and publish the mart under ``target``; return row counts.

    Raises :class:`MartValidationError` before writing anything when a rule
    is broken.  The result (``table_name, row_count``) is counted from the
    published files, so the work tables the refresh stored are removed when
    it ends.
    """
    with work_tables(src.spark):
        return _refresh(src, target)


def _refresh(src: Sources, target: str) -> DataFrame:
    spark = src.spark
    # One pass over the raw sales: store each distinct sale with its
    # placement, then derive both the staging and the quarantine from it.
    staging.store_facts(src)
    stg = build_staging(src).stored()
    mart = build_mart(spark, stg)
    tables = mart.tables()
    stored = run_concurrently([lambda df=df: checkpointed(df) for df in tables.values()])
    mart = Mart(**dict(zip(tables, stored)))
    problems = validation_problems(stg, mart)
    if problems:
        raise MartValidationError("; ".join(problems))
    store = MartStore(spark, target)
    version = store.next_version()
    outputs = {**mart.tables(), **quarantined_sales(src)}
    run_concurrently([lambda n=n, df=df: store.write_table(version, n, df)
                      for n, df in outputs.items()])
    store.commit(version)
    return published_counts(spark, store, version)


def published_counts(spark: SparkSession, store: MartStore, version: int) -> DataFrame:
    parts = [store.read(name, version).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in MART_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_published_mart(spark: SparkSession, target: str, version: int | None = None) -> Mart:
    """The five tables of the newest committed (or the given) version."""
    store = MartStore(spark, target)
    version = store.latest_version() if version is None else version
    return Mart(**{name: store.read(name, version) for name in MART_TABLES})


def create_mart(spark: SparkSession, target: str) -> int:
    """Publish typed, empty tables as the first version of a new mart store."""
    store = MartStore(spark, target)
    version = store.next_version()
    for name, df in empty_mart(spark).tables().items():
        store.write_table(version, name, df)
    store.commit(version)
    return version
