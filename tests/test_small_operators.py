"""Operators on small rows built here, with their SQL semantics spelled out."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from cohortlens.operators.changes import block_deletes, update_where
from cohortlens.operators.joins import broadcast_if_few
from cohortlens.operators.ordering import top_k
from cohortlens.sources.sinks import append_rows


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_update_sees_old_row_and_null_condition_keeps_it(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, None, 20)], "id int, d string, v int")
    out = update_where(df, F.col("d") == "a", {"d": F.lit("b"), "v": F.col("v") + F.length("d")})
    assert _rows(out, "id", "d", "v") == [(1, "b", 11), (2, None, 20)]


def test_append_rows_fills_defaults(spark):
    target = spark.createDataFrame([(1, "x", 5)], "id int, name string, score int")
    rows = spark.createDataFrame([(2,)], "id int")
    out = append_rows(target, rows, {"score": F.lit(0)})
    assert _rows(out, "id", "name", "score") == [(1, "x", 5), (2, None, 0)]


def test_block_deletes_leaves_the_table(spark):
    table = spark.createDataFrame([(1, 20), (2, 40)], "id int, age int")
    requests = spark.createDataFrame([(10, 1), (11, 9)], "change_id int, id int")
    same, notices = block_deletes(table, requests, "id", "refused")
    assert same is table and _rows(notices, "change_id", "notice") == [(10, "refused")]


def test_top_k(spark):
    df = spark.range(1, 251).withColumnRenamed("id", "k")
    assert [r.k for r in top_k(df, [F.col("k").desc()], 2).collect()] == [250, 249]


def test_group_operators(spark):
    from cohortlens.operators.aggregates import band_counts, correlation, crosstab, most_common, spread

    df = spark.createDataFrame([(1, "a", 10, 1), (2, "a", 30, 0), (3, "b", 25, None), (4, None, 5, 1), (5, None, 7, 0)],
                               "id int, g string, v int, f int")
    assert [tuple(r) for r in most_common(df, "g").collect()] == [("a",)]
    bands = {r.band: r["count"] for r in band_counts(df, "v", [10, 25], ["low", "mid", "high"]).collect()}
    assert bands == {"low": 2, "mid": 1, "high": 2}
    tab = {r.g: (r.yes, r.no) for r in crosstab(df, "g", "f", {"yes": 1, "no": 0}).collect()}
    assert tab == {"a": (1, 1), "b": (0, 0), None: (1, 1)}
    assert abs(spread(df, "v").first()["stddev"] - 11.32696) < 1e-4
    flat = spark.createDataFrame([(1, 1), (2, 1)], "x int, y int")
    assert correlation(flat, "x", "y").first()["correlation"] is None


def test_routines_on_edge_rows(spark):
    from decimal import Decimal

    from cohortlens.operators.routines import convert_and_flag, generate_codes, impute_in_band, screen_by_mean

    ids = spark.createDataFrame([(123, True), (1234567890123456789, True), (7, False), (8, None)], "participant_id long, ok boolean")
    codes = {r.participant_id: (r.generated_code, r.characters_added)
             for r in generate_codes(ids, "participant_id", 16, F.col("ok"), seed=3).collect()}
    assert len(codes[123][0]) == 16 and codes[123][0].startswith("123") and codes[123][1] == 13
    assert codes[1234567890123456789] == ("1234567890123456789", 0)
    assert codes[7] == (None, 0) and codes[8] == (None, 0)

    people = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, None)], "participant_id long, band int")
    ages = {r.participant_id: (r.age, r.birth_year)
            for r in impute_in_band(people, "participant_id", "band", {0: (18, 30), 1: (31, 50)}, 5, 2020).collect()}
    assert 18 <= ages[1][0] <= 30 and 31 <= ages[2][0] <= 50 and ages[1][1] == 2020 - ages[1][0]
    assert ages[3] == (None, None) and ages[4] == (None, None)

    labs = spark.createDataFrame([(1, 40), (2, 41), (3, None)], "participant_id long, h int")
    status = {r.participant_id: (r.converted, r.status) for r in convert_and_flag(labs, "h", "0.0915", "2.15", "5.9").collect()}
    assert status == {1: (Decimal("5.8100"), "Normal"), 2: (Decimal("5.9015"), "Requires Attention"), 3: (None, "No data")}

    # Means 7.78 exactly, 7.7833 (rounds to 7.78) and 7.79; an incomplete test is left out.
    ogtt = spark.createDataFrame([(1, 7.0, 8.0, 8.34), (2, 7.0, 8.0, 8.35), (3, 7.0, 8.0, 8.37), (4, None, 1.0, 1.0)],
                                 "participant_id long, a double, b double, c double")
    screened = {r.participant_id: (r.mean, r.status) for r in screen_by_mean(ogtt, ["a", "b", "c"], "7.78").collect()}
    assert screened == {1: (7.78, "not suspected"), 2: (7.78, "not suspected"), 3: (7.79, "suspected")}


def test_only_few_groups_are_broadcast(spark):
    rows, groups = spark.range(100).selectExpr("id", "id % 3 AS g"), spark.range(3).selectExpr("id AS g", "id * 10 AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit, small in ((3, True), (2, False)):
            joined = rows.join(broadcast_if_few(groups, limit), "g")
            assert ("BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()) == small
            assert joined.agg(F.sum("v")).first()[0] == 990
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_contact_name_is_json_text_and_city_plain_text(spark, tmp_path):
    from cohortlens.plans.registry import participant_json_fields
    from tests.conftest import write_tables

    # Made-up payloads for the test.
    payloads = ['{"contact": {"name": "Kari Mo", "address": {"city": "Süd"}}}', '{"contact": {"name": null}}', '{"contact": {}}',
                '{"contact": "Kari"}', '{"contact": {"name"', None]
    at = datetime(2016, 1, 1)
    folder = write_tables(spark, tmp_path / "in", demographics_changes=[
        {"change_id": i, "participant_id": 1, "changed_at": at, "received_at": at, "payload": p} for i, p in enumerate(payloads)])
    got = {r.change_id: (r.participant_name, r.city_name) for r in participant_json_fields(spark, folder).collect()}
    assert got == {0: ('"Kari Mo"', "Süd"), 1: ("null", None), 2: (None, None)}
