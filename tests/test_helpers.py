"""Exact rounding, flags, positions, running totals and risk bands on small hand-built rows."""

from fractions import Fraction

import pytest
from pyspark.sql import Window, functions as F

from workforce.functions import is_no, is_yes, normalized_yes_no, round_ratio, round_ratio_half_even
from workforce.functions.risk import risk_band
from workforce.operators.ordering import ntile_of, running_total, with_position


def _half_up(num, den, places, scale):
    q = Fraction(num * scale, den) * 10**places
    sign = -1 if q < 0 else 1
    q = abs(q)
    r = int(q)
    if q - r >= Fraction(1, 2):
        r += 1
    return sign * r / 10**places


def _half_even(num, den, places, scale):
    q = Fraction(num * scale, den) * 10**places
    return round(q) / 10**places


def test_rounding_matches_exact_fractions(spark):
    pairs = [(23, 160), (201, 200), (1, 8), (3, 8), (5, 8), (1015, 1000), (0, 7), (7, 3), (-7, 8), (200004, 1000000)]
    pairs += [(n, d) for n in range(0, 60, 7) for d in range(1, 40, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n", "d",
        round_ratio("n", "d", 2, scale=100).alias("up2"), round_ratio("n", "d", 1).alias("up1"),
        round_ratio_half_even("n", "d", 1, scale=100).alias("even1"), round_ratio_half_even("n", "d", 2).alias("even2"),
    ).collect()
    for r in got:
        assert r["up2"] == _half_up(r["n"], r["d"], 2, 100)
        assert r["up1"] == _half_up(r["n"], r["d"], 1, 1)
        assert r["even1"] == _half_even(r["n"], r["d"], 1, 100)
        assert r["even2"] == _half_even(r["n"], r["d"], 2, 1)


def test_rounding_of_empty_denominator_is_null(spark):
    row = spark.createDataFrame([(0, 0)], "n long, d long").select(round_ratio("n", "d", 2).alias("r")).first()
    assert row["r"] is None


def test_flags_ignore_case_and_white_space(spark):
    # Made-up flag values for the test, with the stray case and spaces HR exports show.
    values = ["Yes", "yes", " YES ", "Yes\t", "No", " no", "NO ", None, "maybe"]
    rows = spark.createDataFrame([(v,) for v in values], "f string").select(
        "f", is_yes("f").alias("y"), is_no("f").alias("n"), normalized_yes_no("f").alias("norm")
    ).collect()
    got = {r["f"]: (r["y"], r["n"], r["norm"]) for r in rows}
    assert got["Yes\t"] == (True, False, "Yes") and got[" no"] == (False, True, "No")
    assert got[None] == (False, False, None) and got["maybe"] == (False, False, "maybe")


def test_positions_match_row_number_under_a_hot_group(spark):
    # One group holds most rows, others are tiny, and NULL is a group of its own.
    rows = [("hot", i % 17, i) for i in range(3000)] + [("a", 5, 5000), ("b", 1, 5001), (None, 3, 5002), (None, 3, 5003)]
    df = spark.createDataFrame(rows, "g string, v int, id long")
    order = [F.desc_nulls_last("v"), F.asc("id")]
    got = with_position(df, order, ["g"], name="pos", size_name="n", num_partitions=7)
    ref = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).withColumn(
        "cnt", F.count(F.lit(1)).over(Window.partitionBy("g"))
    )
    joined = got.join(ref, "id")
    assert joined.filter((F.col("pos") != F.col("rn")) | (F.col("n") != F.col("cnt"))).count() == 0
    assert got.count() == df.count()


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 7, 8, 13])
def test_ntile_matches_sql(spark, size):
    df = spark.createDataFrame([(i,) for i in range(1, size + 1)], "pos long")
    got = df.select(
        ntile_of(F.col("pos"), F.lit(size).cast("long"), 4).alias("mine"),
        F.ntile(4).over(Window.orderBy("pos")).alias("sql"),
    ).collect()
    assert all(r["mine"] == r["sql"] for r in got)


def test_running_total_is_an_exclusive_prefix(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(500)], "k long, v long")
    got = {r["k"]: r["_before_v"] for r in running_total(df, [F.asc("k")], ["v"], num_partitions=6).collect()}
    acc = 0
    for k in range(500):
        assert got[k] == acc
        acc += k % 5


def test_risk_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (0.30001,), (0.6,), (1.0,), (1.2,), (None,)], "s double")
    got = [r["b"] for r in df.select(risk_band(F.col("s")).alias("b")).collect()]
    assert got == [None, "Low", "Medium", "Medium", "High", None, None]
