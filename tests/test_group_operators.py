"""Matching, marking, numbering and NOT IN on small hand-made rows, against plain restatements."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_not_in
from cohortlens.operators.marks import mark_groups
from cohortlens.operators.matching import nearest_controls
from cohortlens.operators.windows import number_in_place
from cohortlens.plans import comparison, pregnancy, registry
from cohortlens.sources import scan
from cohortlens.sources.paging import PAGES_PER_SHELF, read_page, write_pages
from cohortlens.sources.sinks import write_interleaved
from tests.conftest import write_tables


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_nearest_controls_equal_a_search_over_all(spark):
    draw = random.Random(3)
    people = [(i, draw.choice("ab"), draw.choice([None, 20.0, 20.1, 20.3, 25.0, 30.5, draw.randint(150, 400) / 10])) for i in range(300)]
    cases, controls = people[:60], people[60:]
    frames = [spark.createDataFrame(rows, "id long, grp string, x double") for rows in (cases, controls)]
    got = sorted(tuple(r) for r in nearest_controls(*frames, ["grp"], "x", "id", 3).collect())
    want = []
    for i, g, x in cases:
        if x is not None:
            near = sorted((round(abs(x - v), 6), j) for j, h, v in controls if h == g and v is not None)[:3]
            want += [(i, rank, j, d) for rank, (d, j) in enumerate(near, 1)]
    assert got == sorted(want)


def test_nearest_controls_plan_has_no_pairs_of_everyone(spark):
    rows = spark.range(50).selectExpr("id", "'a' AS grp", "cast(id as double) AS x")
    plan = plan_of(nearest_controls(rows, rows, ["grp"], "x", "id", 2))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_fewer_controls_than_asked_for(spark, tmp_path):
    people = [{"participant_id": i, "ethnicity": e, "age_above_30": a, "bmi_kgm2_v1": b} for i, e, a, b in [
        (1, "White", 1, 25.0), (2, " white", 1, 26.0), (3, "WHITE ", 1, 24.0), (4, "Asian", 1, 25.0), (5, "White", 0, 25.0),
        (6, "White", 1, None), (7, " ", 1, 25.0), (8, " ", 1, 25.0)]]
    tests = [{"participant_id": i, "diagnosed_gdm": d} for i, d in [(1, 1), (2, 0), (3, 0), (4, 1), (5, 0), (6, 0), (7, 1), (8, 0)]]
    folder = write_tables(spark, tmp_path, demographics=people, glucose_tests=tests)
    assert sorted(tuple(r) for r in comparison.matched_controls(spark, folder).collect()) == [(1, 1, 2, 1.0), (1, 2, 3, 1.0)]


def test_baseline_table_of_an_empty_cohort_shows_every_category(spark, tmp_path):
    rows = comparison.baseline_table(spark, write_tables(spark, tmp_path)).collect()
    assert len(rows) == 3 * (1 + 5 + 4 + 4 * 3)
    assert all(r["participants"] == 0 and r["percent"] is None for r in rows)


def test_marks_cover_whole_groups(spark):
    rows = [(1, 5.0), (1, 6.0), (1, None), (1, 5.0), (2, 5.0), (2, 5.0), (2, None), (-70_000, 1.0), (-70_000, 2.0), (None, 1.0), (None, 2.0),
            (40_000, math.nan), (40_000, math.nan)]
    df = spark.createDataFrame(rows, "id long, x double")
    marked = mark_groups(df, "id", {"differs": F.min("x") < F.max("x"), "many": F.count("x") > 2}).collect()
    assert len(marked) == len(rows)
    assert {(r["id"], r["differs"], r["many"]) for r in marked} == {
        (1, True, True), (2, False, False), (-70_000, True, False), (None, False, False), (40_000, False, False)}


@pytest.mark.parametrize("right,want", [([2, 3], [1]), ([2, None], []), ([None], []), ([], [None, 1, 2])])
def test_not_in_follows_sql(spark, right, want):
    a = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    b = spark.createDataFrame([(k,) for k in right], "k long")
    got = join_not_in(a, b, "k")
    a.createOrReplaceTempView("a_keys")
    b.createOrReplaceTempView("b_keys")
    sql = spark.sql("SELECT k FROM a_keys WHERE k NOT IN (SELECT k FROM b_keys)")
    assert {r[0] for r in got.collect()} == {r[0] for r in sql.collect()} == set(want)
    assert "NestedLoop" not in plan_of(got)


def test_untouched_participants_of_a_day(spark, tmp_path):
    import datetime as dt

    day = [dt.datetime(2015, 5, d) for d in (1, 2, 3)]
    changes = [{"change_id": c, "participant_id": p, "received_at": at} for c, p, at in [
        (1, 1, day[0]), (1, 1, day[0]), (2, 99, day[0]), (3, 2, day[1]), (4, None, day[1]), (5, 3, day[2]), (6, 3, day[2])]]
    folder = write_tables(spark, tmp_path, demographics=[{"participant_id": i} for i in (1, 2, 3)], demographics_changes=changes)
    days = [tuple(r)[1:] for r in registry.untouched_participants_by_day(spark, folder).orderBy("received_on").collect()]
    assert days == [(2, 0, 2), (2, 1, 0), (2, 0, 2)]
    for number, want in (("01", {2, 3}), ("02", set()), ("03", {1, 2})):
        assert {r[0] for r in registry.untouched_participants(spark, folder, f"2015-05-{number}").collect()} == want


@pytest.mark.parametrize("parts", [1, 7])
def test_numbering_in_place_is_gapless_without_a_copy(spark, parts):
    rows = [(k % 5 if k % 3 else 2, k) for k in range(200)]
    df = spark.createDataFrame(rows, "day int, id long").repartition(9)
    numbered = number_in_place(df, ["day", "id"], F.col("day") + F.col("id") / 200, "n", parts)
    assert [(r["day"], r["id"]) for r in numbered.orderBy("n").collect()] == sorted(rows)
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 201))
    assert "Scan ExistingRDD" in plan_of(numbered) and "checkpoint" not in plan_of(numbered).lower()
    assert number_in_place(df.limit(0), ["id"], F.col("id"), "n", parts).count() == 0


def test_pages_hold_every_row_once_and_open_alone(spark, tmp_path):
    table = spark.range(1, 1 + 2 * PAGES_PER_SHELF * 3 + 1).selectExpr("id", "id % 10 AS day", "'x' AS note")
    index = write_pages(table, ["day", "id"], F.col("day") + F.col("id") / 1000, 3, str(tmp_path / "t"), ["id"]).orderBy("page").collect()
    want = sorted((r["day"], r["id"]) for r in table.collect())
    assert [r["page_rows"] for r in index] == [3] * (len(want) // 3) + [1]
    for page in (1, PAGES_PER_SHELF, PAGES_PER_SHELF + 1, len(index), len(index) + 1, 10 * len(index), 0):
        rows = read_page(spark, str(tmp_path / "t"), page, table)
        assert [(r["day"], r["id"]) for r in rows.collect()] == (want[3 * page - 3:3 * page] if page else [])
        assert len(rows.inputFiles()) < 10
    empty = write_pages(table.limit(0), ["id"], F.col("id"), 3, str(tmp_path / "t"), ["id"])
    assert empty.count() == read_page(spark, str(tmp_path / "t"), 1, table).count() == 0


def test_due_date_pages_of_one_day_and_of_nobody(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "a", pregnancy_info=[{"participant_id": i} for i in range(5, 0, -1)])
    assert [tuple(r) for r in pregnancy.due_date_pages(spark, folder, 4).orderBy("page").collect()] == [
        (1, 4, None, 1, None, 4), (2, 1, None, 5, None, 5)]
    assert [r["participant_id"] for r in pregnancy.due_date_page(spark, folder, 1).collect()] == [1, 2, 3, 4]
    assert pregnancy.due_date_pages(spark, write_tables(spark, tmp_path / "b")).count() == 0


def test_either_filter_skips_most_files(spark, data_dir):
    files = pregnancy.due_date_bmi_layout(spark, data_dir, 16).collect()
    table = scan(spark, data_dir, "pregnancy_info")
    assert sum(r["rows"] for r in files) == table.count()
    assert len(files) == 16
    days = sorted(r[0] for r in table.select("edd_v1").dropna().collect())
    day = days[len(days) // 3]
    by_day = [r for r in files if r["first_edd"] and r["first_edd"] <= day <= r["last_edd"]]
    by_bmi = [r for r in files if r["lowest_bmi"] and r["lowest_bmi"] <= 23.4 <= r["highest_bmi"]]
    assert 0 < len(by_day) <= 8 and 0 < len(by_bmi) <= 8


def test_interleaved_layout_keeps_every_row(spark, tmp_path):
    rows = [(i, float(i % 7) if i % 5 else None, math.nan if i % 11 == 0 else -i / 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    stored = write_interleaved(df, [F.col("x"), F.col("y")], str(tmp_path / "t"), 8)
    assert stored.columns == df.columns and sorted(map(str, stored.collect())) == sorted(map(str, df.collect()))
    assert write_interleaved(df.limit(0), [F.col("x")], str(tmp_path / "none"), 8).count() == 0
