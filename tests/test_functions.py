"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.functions import (
    bucket_by_thresholds, div_round, drug_key, fill_blank, group_label, int_div, is_weekend,
    position_of, random_int, row_mean, weeks_days_to_days,
)
from cohortlens.plans.glucose import hba1c_trend
from cohortlens.plans.labs import map_category, map_integer


def test_weeks_and_days(spark):
    df = spark.createDataFrame([("12+3",), ("12",), ("12+",), (" 12+3 ",), ("",), (None,), ("x+2",)], "t string")
    got = [r[0] for r in df.select(weeks_days_to_days("t")).collect()]
    assert got == [87, 84, 84, 87, 0, 0, 2]


def test_hba1c_trend_rules(spark):
    rows = [(30, None, None), (40, 30, 35), (40, 38, 35), (35, 40, 35), (40, 45, None), (40, 35, None), (None, None, 50)]
    df = spark.createDataFrame(rows, "hba1c_v1 int, hba1c_v2 int, hba1c_v3 int")
    got = [r[0] for r in df.select(hba1c_trend()).collect()]
    assert got == ["INSUFFICIENT DATA", "Progression", "Regression", "STABLE", "Progression", "Regression", "STABLE"]


def test_mean_arterial_pressure(spark):
    df = spark.createDataFrame([(120, 80), (140, 81), (90, 50)], "s int, d int")
    rows = df.select(map_integer("s", "d").alias("m")).select("m", map_category(F.col("m"))).collect()
    assert [tuple(r) for r in rows] == [(93, "NORMAL"), (100, "NORMAL"), (63, "LOW")]


def test_bmi_bands_put_cuts_in_the_upper_band(spark):
    df = spark.createDataFrame([(18.4,), (18.5,), (25.0,), (30.0,), (None,)], "b double")
    got = [r[0] for r in df.select(bucket_by_thresholds("b", [18.5, 25.0, 30.0])).collect()]
    assert got == [0, 1, 2, 3, None]


def test_exact_rounding_of_midpoints(spark):
    df = spark.createDataFrame([(1, 8), (7785, 1000), (-5, 2), (1, 0), (None, 3), (2, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(div_round("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("7.79"), Decimal("-2.50"), None, None, Decimal("0.67")]


def test_int_div_truncates(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, 0)], "x int, y int")
    assert [r[0] for r in df.select(int_div("x", "y")).collect()] == [3, -3, None]


def test_text_helpers(spark):
    df = spark.createDataFrame([(" white ",), ("WHITE",), ("",), (None,)], "e string")
    assert [r[0] for r in df.select(group_label("e")).collect()] == ["White", "White", None, None]
    drugs = spark.createDataFrame([("Insulin",), ("No",), (None,), ("",), (" Metformnin ",)], "d string")
    labels = drugs.select(fill_blank("d", "Unknown").alias("d"))
    assert [r[0] for r in labels.select(position_of("d", "n")).collect()] == [2, 1, 2, 2, 9]
    assert [r[0] for r in drugs.select(drug_key("d")).collect()] == ["insulin", "no", None, "", "metformin"]


def test_row_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(row_mean("a", "b", "c")).collect()] == [1.5, None]


def test_weekend(spark):
    df = spark.createDataFrame([("2024-01-06",), ("2024-01-07",), ("2024-01-08",), (None,)], "d string")
    got = [r[0] for r in df.select(is_weekend(F.to_date("d"))).collect()]
    assert got == [True, True, False, None]


def test_random_int_stays_in_band_and_repeats(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"))
    a = df.select(random_int(F.col("k"), 18, 30, seed=3).alias("v"))
    stats = a.agg(F.min("v"), F.max("v"), F.count_distinct("v")).first()
    assert tuple(stats) == (18, 30, 13)
    b = df.repartition(7).select("k", random_int(F.col("k"), 18, 30, seed=3).alias("v"))
    c = df.repartition(3).select("k", random_int(F.col("k"), 18, 30, seed=3).alias("v"))
    assert b.exceptAll(c).count() == 0


def test_ratio_of_tiny_measurements(spark):
    from cohortlens.functions import div_round

    row = spark.range(1).select(div_round(F.lit(3e-8), F.lit(2e-8), 2).alias("x")).first()
    assert float(row["x"]) == 1.5
