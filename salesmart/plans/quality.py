"""Data-quality checks on the sources and on the mart.

Mart checks replace the constraints a relational target would enforce
(not-null, varchar length, numeric width, primary and foreign keys), which
Parquet tables do not.  Source checks measure the defects the loader has to
absorb: re-sent rows, dangling references, unplaceable sales, spelling
variants and invoice totals that disagree with their lines.

Each check scans a table once with conditional counts, or joins
pre-aggregated key counts, so hot keys are combined before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import present, spelling_key, to_day
from salesmart.plans import staging
from salesmart.plans.mart import Mart
from salesmart.sources import Sources

INT_MAX = 2147483647

# Declared column rules of the mart (from its table definitions):
# (table, column, rule, limit).  not_null has no limit; max_length is in
# characters; width is an exclusive bound on the absolute value for
# decimals ("below") and an inclusive one for 32-bit counts ("at most").
COLUMN_RULES = [
    ("dim_date", "date_id", "not_null", None),
    ("dim_date", "date_val", "not_null", None),
    ("dim_country", "country_id", "not_null", None),
    ("dim_country", "country_name", "not_null", None),
    ("dim_channel", "channel_id", "not_null", None),
    ("dim_channel", "channel", "not_null", None),
    ("fact_sales", "fact_sales_id", "not_null", None),
    ("fact_sales", "date_id", "not_null", None),
    ("fact_sales", "store_country_id", "not_null", None),
    ("fact_sales", "channel_id", "not_null", None),
    ("fact_customer", "customer_country_id", "not_null", None),
    ("fact_customer", "channel_id", "not_null", None),
    ("fact_customer", "num_customers", "not_null", None),
    ("dim_date", "month_name", "max_length", 15),
    ("dim_country", "country_name", "max_length", 100),
    ("dim_channel", "channel", "max_length", 20),
    ("fact_sales", "total_revenue", "width", 10 ** 8),
    ("fact_sales", "average_revenue", "width", 10 ** 10),
    ("fact_sales", "average_units", "width", 10 ** 10),
    ("fact_sales", "total_units", "width", INT_MAX),
    ("fact_sales", "num_customers", "width", INT_MAX),
    ("fact_sales", "min_units", "width", INT_MAX),
    ("fact_sales", "max_units", "width", INT_MAX),
    ("fact_customer", "num_customers", "width", INT_MAX),
]

# Primary and natural keys of each mart table, in report order.
MART_KEYS = [
    ("dim_date", ["date_id"]),
    ("dim_country", ["country_id"]),
    ("dim_channel", ["channel_id"]),
    ("fact_sales", ["fact_sales_id"]),
    ("fact_customer", ["customer_country_id", "channel_id"]),
    ("dim_date", ["date_val"]),
    ("dim_country", ["country_name"]),
    ("dim_channel", ["channel"]),
    ("fact_sales", ["date_id", "store_country_id", "channel_id"]),
]

# Foreign keys: (fact table, column, dimension table, dimension key).
MART_FOREIGN_KEYS = [
    ("fact_sales", "date_id", "dim_date", "date_id"),
    ("fact_sales", "store_country_id", "dim_country", "country_id"),
    ("fact_sales", "channel_id", "dim_channel", "channel_id"),
    ("fact_customer", "customer_country_id", "dim_country", "country_id"),
    ("fact_customer", "channel_id", "dim_channel", "channel_id"),
]


def _breaks(col: Column, rule: str, limit) -> Column:
    if rule == "not_null":
        return col.isNull()
    if rule == "max_length":
        return F.length(col) > limit
    if limit == INT_MAX:
        return F.abs(col) > F.lit(limit)
    return F.abs(col) >= F.lit(limit)


def rule_counts(table: str) -> dict[str, Column]:
    """Aggregates that count a mart table's violations, named ``column|rule``."""
    return {f"{c}|{r}": F.count_if(_breaks(F.col(c), r, lim)).alias(f"{c}|{r}")
            for t, c, r, lim in COLUMN_RULES if t == table}


def validate_mart_columns(mart: Mart) -> DataFrame:
    """Violations per table, column and rule; one pass of counts per table."""
    tables = mart.tables()
    parts = []
    for table in dict.fromkeys(t for t, _, _, _ in COLUMN_RULES):
        rules = rule_counts(table)
        long = tables[table].agg(*rules.values()).unpivot([], list(rules), "slot", "violations")
        parts.append(long.select(
            F.lit(table).alias("table_name"),
            F.split("slot", r"\|").getItem(0).alias("column_name"),
            F.split("slot", r"\|").getItem(1).alias("rule"),
            F.col("violations").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_mart_primary_keys(mart: Mart) -> DataFrame:
    """Row count, distinct keys and duplicated keys per table and key (nulls count as values)."""
    tables = mart.tables()
    parts = []
    for table, cols in MART_KEYS:
        per_key = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).cast("long").alias("distinct_keys"),
            F.count_if(F.col("n") > 1).cast("long").alias("duplicated_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_references(references: list[tuple[str, str, str]], children: dict[str, DataFrame],
                     parents: dict[str, DataFrame]) -> DataFrame:
    """Per (child table, column, parent table): child rows, null and dangling references.

    ``children`` are read once each, whatever their number of references;
    ``parents`` hold their key as the only column.  References are counted per
    value before the join, so a value that many rows share is one row there.
    """
    names = {ref: f"{ref[0]}.{ref[1]}" for ref in references}
    spark = next(iter(children.values())).sparkSession
    # A relation without any child row still gets its line of zeros.
    counts = spark.createDataFrame([(name, None, 0) for name in names.values()],
                                   "relation string, ref long, n long")
    for child, rows in children.items():
        pairs = [F.struct(F.lit(name).alias("relation"), F.col(ref[1]).cast("long").alias("ref"))
                 for ref, name in names.items() if ref[0] == child]
        counts = counts.unionByName(rows.select(F.inline(F.array(*pairs))).groupBy("relation", "ref")
                                    .agg(F.count(F.lit(1)).alias("n")))
    keys = reduce(DataFrame.unionByName, [
        rows.distinct().select(
            F.explode(F.array(*[F.lit(name) for ref, name in names.items() if ref[2] == parent])).alias("relation"),
            F.col(rows.columns[0]).cast("long").alias("ref"), F.lit(True).alias("found"))
        for parent, rows in parents.items()])

    def total(rows: Column) -> Column:
        return F.sum(F.when(rows, F.col("n")).otherwise(0))

    missing = F.col("ref").isNull()
    return counts.join(keys, ["relation", "ref"], "left").groupBy("relation").agg(
        F.sum("n").alias("children"), total(missing).alias("null_refs"),
        total(~missing & F.col("found").isNull()).alias("orphan_refs"))


def check_mart_foreign_keys(mart: Mart) -> DataFrame:
    """Fact rows whose dimension key is null or has no dimension row, per relation."""
    tables = mart.tables()
    references = [(fact, column, dim) for fact, column, dim, _ in MART_FOREIGN_KEYS]
    counted = count_references(references, {fact: tables[fact] for fact, _, _ in references},
                               {dim: tables[dim].select(key) for _, _, dim, key in MART_FOREIGN_KEYS})
    return counted.select("relation", F.col("children").alias("checked_rows"),
                          (F.col("null_refs") + F.col("orphan_refs")).alias("orphan_rows"))


# ------------------------------------------------------------------ sources

def smallest_distinct_ids(df: DataFrame, key: str, n: int) -> list:
    """The ``n`` smallest distinct non-null values of ``key``.

    Each is the minimum above the one before it: ``n`` aggregates over one
    column, which move a single value per task however often ids repeat.
    """
    found = []
    for _ in range(n):
        rest = df.where(F.col(key) > found[-1]) if found else df
        smallest = rest.agg(F.min(key)).first()[0]
        if smallest is None:
            break
        found.append(smallest)
    return found


def preview_source_table(src: Sources, n: int = 5) -> DataFrame:
    """The film payments with the ``n`` smallest distinct ids, copies shown once.

    The rows are read with an ``IN`` filter on those ids, which reaches the
    Parquet scan.
    """
    chosen = smallest_distinct_ids(src.film_payment, "payment_id", n)
    rows = src.film_payment.where(F.col("payment_id").isin(chosen))
    return rows.dropDuplicates(["payment_id"]).select(*src.film_payment.columns)


def country_spelling_conflicts(src: Sources) -> DataFrame:
    """Country strings that differ as stored but agree after NFC, trimming and case folding.

    Occurrences are counted per (source, raw value) first; the Python
    normalisation then runs only on the distinct raw values.
    """
    film = (src.film_country.where(present("country"))
            .groupBy(F.col("country").alias("variant")).agg(F.count(F.lit(1)).alias("occurrences"))
            .withColumn("source", F.lit("film_country")))
    music = (src.music_customers.where(present("country"))
             .groupBy(F.col("country").alias("variant")).agg(F.count(F.lit(1)).alias("occurrences"))
             .withColumn("source", F.lit("music_customers")))
    billed = (src.music_invoices.where(present("billing_country"))
              .groupBy(F.col("billing_country").alias("variant"))
              .agg(F.count_distinct("invoice_id").alias("occurrences"))
              .withColumn("source", F.lit("music_invoices")))
    counts = film.unionByName(music).unionByName(billed)
    keys = (counts.select("variant").distinct()
            .withColumn("norm_key", spelling_key(F.col("variant"))))
    conflicted = (keys.groupBy("norm_key").agg(F.count(F.lit(1)).alias("n_variants"))
                  .where(F.col("n_variants") >= 2))
    return (counts.join(keys, "variant", "inner")
            .join(conflicted, "norm_key", "left_semi")
            .select("norm_key", "variant", "source", F.col("occurrences").cast("long")))


# Tables whose first column should identify a row.
DUPLICATE_CHECK_TABLES = ["film_payment", "film_rental", "film_customer", "music_invoices",
                          "music_invoice_items", "music_customers"]


def source_duplicate_rows(src: Sources, tables=DUPLICATE_CHECK_TABLES) -> DataFrame:
    """Re-sent rows per table: totals, distinct and repeated keys, conflicting copies.

    Rows are grouped by all columns (nulls equal), then by key, so a key
    with differing rows shows as more than one variant.  Both groupings use
    one shuffle on the key.
    """
    parts = []
    for name in tables:
        df = src.table(name)
        key = df.columns[0]
        variants = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = variants.groupBy(key).agg(F.sum("n").alias("rows"),
                                            F.count(F.lit(1)).alias("variants"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_keys"),
            F.count_if(F.col("rows") > 1).cast("long").alias("repeated_keys"),
            F.count_if(F.col("variants") > 1).cast("long").alias("conflicting_keys"))
            .withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "total_rows", "distinct_keys", "repeated_keys",
                      "surplus_rows", "conflicting_keys")


# (child table, reference column, parent table); the parent key is its first column.
SOURCE_REFERENCES = [
    ("film_payment", "customer_id", "film_customer"),
    ("film_payment", "staff_id", "film_staff"),
    ("film_payment", "rental_id", "film_rental"),
    ("film_rental", "inventory_id", "film_inventory"),
    ("film_rental", "customer_id", "film_customer"),
    ("film_staff", "store_id", "film_store"),
    ("film_customer", "address_id", "film_address"),
    ("film_address", "city_id", "film_city"),
    ("film_city", "country_id", "film_country"),
    ("music_invoices", "customer_id", "music_customers"),
    ("music_invoice_items", "invoice_id", "music_invoices"),
]


def source_orphan_references(src: Sources) -> DataFrame:
    """Per relation: children (distinct child ids), null references, dangling references."""
    children = {}
    for child in dict.fromkeys(child for child, _, _ in SOURCE_REFERENCES):
        rows = src.table(child)
        columns = [column for name, column, _ in SOURCE_REFERENCES if name == child]
        children[child] = rows.select(rows.columns[0], *columns).dropDuplicates([rows.columns[0]])
    parents = {parent: src.table(parent).select(src.table(parent).columns[0])
               for _, _, parent in SOURCE_REFERENCES}
    return count_references(SOURCE_REFERENCES, children, parents)


def film_unplaceable(src: Sources) -> DataFrame:
    """Distinct film payments that cannot enter the sales fact, with the first failing reason.

    Reasons in order: no_date, no_staff, no_store, no_address, no_country.
    """
    return (staging.film_payment_facts(src).where(F.col("reason").isNotNull())
            .select("payment_id", "reason", "amount", "last_update"))


def music_unplaceable(src: Sources) -> DataFrame:
    """Distinct invoices that cannot enter the sales fact: no_lines, then no_country."""
    return (staging.invoice_facts(src).where(F.col("reason").isNotNull())
            .select("invoice_id", "reason", "total"))


def unplaceable_sales(src: Sources) -> DataFrame:
    """Count and value of unplaceable sales per channel and first reason."""
    film = (film_unplaceable(src).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
            .withColumn("channel", F.lit("film")))
    music = (music_unplaceable(src).groupBy("reason")
             .agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("revenue"))
             .withColumn("channel", F.lit("music")))
    return film.unionByName(music).select(
        "channel", "reason", F.col("sales").cast("long"),
        F.col("revenue").cast(T.DecimalType(22, 2)).alias("revenue"))


def invoice_total_mismatch(src: Sources) -> DataFrame:
    """Invoices with lines whose header total differs from the sum of price x quantity."""
    units = staging.invoice_units(src)
    return (staging.music_invoices(src).join(units, "invoice_id", "inner")
            .where(F.col("total") != F.col("line_total"))
            .select("invoice_id", "total",
                    F.col("line_total").cast(T.DecimalType(22, 2)).alias("line_total"),
                    (F.col("total") - F.col("line_total")).cast(T.DecimalType(22, 2))
                    .alias("difference")))


def invoices_without_lines(src: Sources) -> DataFrame:
    """Distinct invoices that no invoice line names."""
    named = src.music_invoice_items.select("invoice_id").distinct()
    return (staging.music_invoices(src).join(named, "invoice_id", "left_anti")
            .select("invoice_id", "customer_id", to_day("invoice_date").alias("invoice_day"),
                    "billing_country", "total"))
