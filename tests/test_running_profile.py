"""The profile that reads new files only, against exact counts."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import profiling
from cohortlens.operators.profiling import profile_files


def _check(df, profile):
    got = {r["column_name"]: r for r in profile.collect()}
    assert set(got) == set(df.columns)
    for c in df.columns:
        rows, values, distinct = df.agg(F.count("*"), F.count(c), F.count_distinct(c)).first()
        assert (got[c]["row_count"], got[c]["null_count"]) == (rows, rows - values)
        assert got[c]["distinct_estimate"] == pytest.approx(distinct, rel=0.03, abs=1)


def test_only_new_files_are_read(spark, tmp_path, monkeypatch):
    table, store = str(tmp_path / "t.parquet"), str(tmp_path / "store")
    part = spark.range(5000).selectExpr("id", "cast(id % 700 AS double) AS x", "if(id % 3 = 0, null, 'v' || id % 40) AS s", "date'2015-01-01' + cast(id % 90 AS int) AS d")
    part.coalesce(2).write.parquet(table)
    read = []
    profiled = profiling._profiled
    monkeypatch.setattr(profiling, "_profiled", lambda rows, listed: read.append(len(rows.inputFiles())) or profiled(rows, listed))
    _check(part, profile_files(spark, table, store))
    part.selectExpr("id + 4000 AS id", "x", "s", "d").coalesce(1).write.mode("append").parquet(table)
    for _ in range(2):
        _check(spark.read.parquet(table), profile_files(spark, table, store))
    assert read == [2, 1]
