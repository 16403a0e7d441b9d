"""Rounding of reported ratios: ties go to even on the scaled double; empty divisors give NULL."""

from pyspark.sql import functions as F

from shoplake.functions.columns import percent, ratio, round_half_even


def test_round_half_even_on_ties_and_near_ties(spark):
    values = [100.125, 100.135, 0.5, 1.5, 2.5, -2.5, 33.33333]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got[:2] == [100.12, 100.14]
    got0 = [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()]
    assert got0[2:6] == [0.0, 2.0, 2.0, -2.0]
    assert got[6] == 33.33


def test_percent_and_ratio_are_null_on_zero_divisors(spark):
    df = spark.createDataFrame([(1, 3, 0), (2, 0, 0)], "a long, b long, c long")
    rows = df.select(percent(F.col("a"), F.col("b")), ratio(F.col("a"), F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [(33.3, None), (None, None)]
    assert df.select(percent(F.col("b"), F.col("a"))).collect()[1][0] == 0.0
