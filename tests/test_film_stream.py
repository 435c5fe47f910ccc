"""Film streams start with no more state partitions than the cluster has cores."""

from __future__ import annotations

import os

import pytest
from fixtures import fixture_sources

from salesmart.plans import geography
from salesmart.streaming import film

STARTS = [
    (film.start_customers_by_home_country, geography.customer_homes),
    (film.start_daily_sales_film, geography.staff_placement),
    (film.start_hourly_revenue, geography.staff_placement),
    (film.start_unplaceable_quarantine, geography.staff_placement),
]


@pytest.mark.parametrize(("start", "lookup"), STARTS)
def test_few_state_partitions(spark, scratch_dir, start, lookup):
    src = fixture_sources(spark)
    src.film_payment.coalesce(1).write.parquet(f"{scratch_dir}/in")
    payments = spark.readStream.schema(src.film_payment.schema).parquet(f"{scratch_dir}/in")
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 5))
    try:
        start(payments, lookup(src), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(f"{scratch_dir}/checkpoint/state/0") if name.isdigit()]
    assert len(partitions) == cores
