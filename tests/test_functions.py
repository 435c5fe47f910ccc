"""Column functions: exact half-even division, formatting, spelling keys."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import fold_spelling, format_amount, ratio_half_even, spelling_key


def test_ratio_half_even_matches_decimal_rounding(spark):
    # Every numerator in a range that includes negatives and exact halves.
    rows = [(n, d) for n in range(-250, 251) for d in (1, 2, 3, 4, 7, 8, 400)]
    df = spark.createDataFrame(rows, "cents long, n long")
    got = df.select("cents", "n",
                    ratio_half_even(F.col("cents") / F.lit(100), "n", 2, numerator_scale=2)
                    .alias("mean")).collect()
    for r in got:
        want = (Decimal(r.cents) / 100 / r.n).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        assert r.mean == want, (r.cents, r.n)


def test_ratio_half_even_beyond_six_digits(spark):
    # A mean a hair below a half cent: decimal division rounded to six places
    # would turn it into a half and round up.
    n = 2_000_001
    cents = (247 * n - 1) // 2      # cents / n = 123.5 - 1 / (2n)
    df = spark.createDataFrame([(cents, n)], "cents long, n long")
    got = df.select(ratio_half_even(F.col("cents").cast(T.DecimalType(20, 0)) / F.lit(100),
                                    "n", 2, numerator_scale=2)).first()[0]
    assert got == Decimal("1.23")


def test_ratio_null_and_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (None, 3)], "a long, b long")
    assert [r[0] for r in df.select(ratio_half_even("a", "b", 2)).collect()] == [None, None]


def test_format_amount(spark):
    df = spark.createDataFrame([(Decimal("1234567.50"),), (Decimal("-5"),), (None,),
                                (Decimal("2.5"),)], "v decimal(22,2)")
    got = [r[0] for r in df.select(format_amount("v")).collect()]
    assert got == ["$1,234,568", "$-5", None, "$2"]


def test_spelling_key(spark):
    # Invented spellings of country names.
    values = ["United States ", "united states", "Cote d’Ivoire", "Côte d'Ivoire",
              "Côte d'Ivoire", "\tUSA"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(spelling_key("v")).collect()]
    assert got == [fold_spelling(v) for v in values]
    assert got[0] == got[1] == "united states"
    assert got[3] == got[4]
    assert got[5] == "usa"


def test_skew_split_join_equals_plain_join(spark):
    from salesmart.operators import skew_split_join

    # Key 1 holds most rows; key 9 has no match on the right.
    left = spark.createDataFrame([(i, 1 if i % 4 else (i % 7) + 2) for i in range(400)]
                                 + [(1000, 9), (1001, None)], "id long, k long")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(1, 8)], "k long, v string")
    for how in ("left", "inner"):
        got = sorted(tuple(r) for r in skew_split_join(left, right, "k", how)
                     .select("id", "k", "v").collect())
        want = sorted(tuple(r) for r in left.join(right, "k", how).select("id", "k", "v").collect())
        assert got == want, how


def test_smallest_distinct_ids_with_many_copies(spark):
    from salesmart.plans.quality import smallest_distinct_ids

    # Id 1 is copied 50 times, so the first rows in id order hold few ids.
    rows = [(1,)] * 50 + [(i,) for i in range(2, 30)] + [(None,)]
    df = spark.createDataFrame(rows, "payment_id long")
    assert smallest_distinct_ids(df, "payment_id", 5) == [1, 2, 3, 4, 5]
    assert smallest_distinct_ids(df.where("payment_id = 1"), "payment_id", 5) == [1]
