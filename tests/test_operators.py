"""Properties of the DataFrame operators and of the jobs that write tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators.dedup import distinct_rows
from cohortlens.operators.joins import date_offset_pairs
from cohortlens.operators.ordering import sample_k
from cohortlens.operators.windows import dense_rank_by, number_rows, running_total
from cohortlens.plans import demographics, glucose, pregnancy, registry
from cohortlens.sources import scan


def test_number_rows_is_dense_and_ordered_for_any_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("k"))
    for parts in (1, 3, 16):
        got = number_rows(df, ["k"], "n", partitions=parts).collect()
        assert sorted((r.k, r.n) for r in got) == [(i, i + 1) for i in range(3000)]


def test_dense_rank_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, 1.7), (2, 1.8), (3, 1.7), (4, None), (5, 1.6)], "id int, h double")
    got = {r.id: r.rank for r in dense_rank_by(df, "h", name="rank").collect()}
    assert got == {1: 2, 2: 1, 3: 2, 4: None, 5: 3}
    second = {r.id for r in dense_rank_by(df, "h", name="rank", nth=2).collect()}
    assert second == {1, 3}


def test_equal_rows_count_once_with_nulls_equal(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, 3.0)], "a int, b double")
    assert distinct_rows(rows).count() == 2


def test_running_total_matches_a_window(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), F.col("id"),
                                    F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("t"),
                                    (F.col("id") % 5).alias("v"))
    got = running_total(df, "v", ["t", "id"], ["g"], "s", chunks=7).select("id", "s")
    from pyspark.sql import Window
    want = df.select("id", F.sum("v").over(Window.partitionBy("g").orderBy("t", "id")).alias("s"))
    assert got.exceptAll(want).count() == 0


def test_sample_is_repeatable_and_uniform_in_size(spark, data_dir):
    a = {r.participant_id for r in demographics.random_high_risk_sample(spark, data_dir, k=10, seed=1).collect()}
    b = {r.participant_id for r in demographics.random_high_risk_sample(spark, data_dir, k=10, seed=1).collect()}
    c = {r.participant_id for r in demographics.random_high_risk_sample(spark, data_dir, k=10, seed=2).collect()}
    assert a == b and len(a) == 10 and a != c
    df = spark.range(0, 5)
    assert sample_k(df, "id", 10, seed=1).count() == 5


def test_participant_codes_laws(spark, data_dir):
    rows = registry.participant_codes(spark, data_dir, seed=5).collect()
    enrolled = {r.participant_id for r in scan(spark, data_dir, "demographics").select("participant_id").collect()}
    digits = []
    for r in rows:
        if r.participant_id in enrolled:
            assert len(r.generated_code) == 16 and r.generated_code.startswith(str(r.participant_id))
            assert r.characters_added == 16 - len(str(r.participant_id))
            digits += list(r.generated_code[len(str(r.participant_id)):])
        else:
            assert r.generated_code is None and r.characters_added == 0
    counts = [digits.count(str(d)) for d in range(10)]
    assert max(counts) < 1.2 * min(counts)
    again = registry.participant_codes(spark, data_dir, seed=5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_age_imputation_laws(spark, data_dir):
    ages = demographics.age_imputation(spark, data_dir, seed=9, as_of_year=2020)
    flags = scan(spark, data_dir, "demographics").select("participant_id", "age_above_30")
    rows = ages.join(flags, "participant_id").collect()
    young = {r.age for r in rows if r.age_above_30 == 0}
    old = {r.age for r in rows if r.age_above_30 == 1}
    assert young == set(range(18, 31)) and old == set(range(31, 51))
    assert all(r.age is None for r in rows if r.age_above_30 not in (0, 1))
    assert all(r.birth_year == 2020 - r.age for r in rows if r.age is not None)


def test_batch_copy_covers_every_row_once(spark, data_dir):
    report = pregnancy.infant_outcomes_batch_copy(spark, data_dir, size=100).orderBy("batch_no").collect()
    total = scan(spark, data_dir, "infant_outcomes").count()
    assert report[-1].running_total == total
    assert all(r.batch_size == 100 for r in report[:-1]) and 0 < report[-1].batch_size <= 100


def test_range_partitions_prune_and_reject(spark, data_dir):
    table = pregnancy.birth_weight_range_partition(spark, data_dir)
    one = table.where(F.col("band") == "extremely_low_bw")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(band" in plan
    weights = scan(spark, data_dir, "infant_outcomes").where(F.col("birth_weight").isNotNull())
    assert one.count() == weights.where((F.col("birth_weight") >= 0) & (F.col("birth_weight") < 1.0)).count()
    assert table.count() == weights.where((F.col("birth_weight") >= 0) & (F.col("birth_weight") < 6.0)).count()


def test_materialized_list_stays_until_refresh(spark, data_dir):
    first = glucose.gdm_cohort_materialize(spark, data_dir, refresh=True)
    stored = glucose.gdm_cohort_materialize(spark, data_dir, refresh=False)
    assert sorted(first.collect()) == sorted(stored.collect())


def test_snapshot_survives_source_rewrite(spark, data_dir, tmp_path):
    src = str(tmp_path / "docs")
    scan(spark, data_dir, "documentation_track").write.parquet(src)
    from cohortlens.sources.sinks import session_snapshot

    copy = session_snapshot(spark.read.parquet(src), "docs_copy")
    n = copy.count()
    spark.range(3).write.mode("overwrite").parquet(src)
    assert spark.table("docs_copy").count() == n


def test_layout_by_ethnicity_prunes(spark, data_dir):
    counts = {r.ethnicity: r.participant_count for r in demographics.ethnicity_clustered_layout(spark, data_dir).collect()}
    from cohortlens.sources.workspace import job_dir

    path = f"{job_dir(spark, 'ethnicity_clustered_layout', data_dir)}/demographics_by_ethnicity"
    asian = spark.read.parquet(path).where(F.col("ethnicity_group") == "Asian")
    assert "PartitionFilters" in asian._jdf.queryExecution().executedPlan().toString()
    assert asian.count() == counts["Asian"]


def test_restricted_extract_is_owner_only(spark, data_dir):
    import os
    import stat

    from cohortlens.sources.workspace import job_dir

    out = demographics.restricted_extract(spark, data_dir)
    assert out.count() == 100 and "ethnicity" not in out.columns
    path = f"{job_dir(spark, 'restricted_extract', data_dir)}/restricted/demographics_extract"
    local = path.replace("file:", "")
    assert stat.S_IMODE(os.stat(local).st_mode) == 0o700


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    queries = [demographics.gdm_risk_shares, demographics.odd_numbered_participants, glucose.hba1c_trend_counts,
               pregnancy.apgar_recovery, registry.duplicate_key_rejections]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(map(tuple, q(spark, data_dir).collect())) for q in queries])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_stored_list_changes_only_on_refresh(spark, tiny_dir, tmp_path):
    src = str(tmp_path / "data")
    g = scan(spark, tiny_dir, "glucose_tests")
    g.write.parquet(f"{src}/glucose_tests.parquet")
    first = sorted(r.participant_id for r in glucose.gdm_cohort_materialize(spark, src, refresh=True).collect())
    # Rewrite the source so that every participant has the diagnosis.
    everyone = spark.read.parquet(f"{src}/glucose_tests.parquet").withColumn("diagnosed_gdm", F.lit(1)).cache()
    everyone.count()
    everyone.write.mode("overwrite").parquet(f"{src}/glucose_tests.parquet")
    stale = sorted(r.participant_id for r in glucose.gdm_cohort_materialize(spark, src, refresh=False).collect())
    assert stale == first
    fresh = glucose.gdm_cohort_materialize(spark, src, refresh=True).count()
    assert fresh == g.count() > len(first)


def test_versions_are_written_beside_not_over(spark, tmp_path):
    from cohortlens.sources.sinks import committed_versions, read_version, write_version

    path = str(tmp_path / "t")
    assert write_version(spark.range(3), path) == 1
    assert write_version(spark.range(5), path) == 2
    assert committed_versions(spark, path) == [1, 2]
    assert read_version(spark, path).count() == 5 and read_version(spark, path, 1).count() == 3
    assert write_version(spark.range(4), path, version=2) == 2
    assert read_version(spark, path).count() == 4


def test_wide_table_is_bucketed_for_joins(spark, data_dir):
    from cohortlens.plans import catalog

    wide = catalog.cohort_wide_table(spark, data_dir)
    assert wide.count() == scan(spark, data_dir, "demographics").count()
    joined = wide.join(wide.select("participant_id", F.col("bmi_kgm2_v1").alias("b2")), "participant_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_sample_inclusion_is_uniform_over_seeds(spark):
    df = spark.range(0, 30).withColumnRenamed("id", "k")
    from cohortlens.functions.random import uniform_hash
    from pyspark.sql import Window

    # The same draw as sample_k, for 400 seeds at once: the 5 smallest hashes per seed.
    ranked = df.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(399)))).withColumn(
        "r", F.row_number().over(Window.partitionBy("seed").orderBy(F.xxhash64("k", "seed"), "k")))
    counts = [r["count"] for r in ranked.where(F.col("r") <= 5).groupBy("k").count().collect()]
    expected = 400 * 5 / 30
    assert len(counts) == 30 and all(abs(c - expected) < 0.45 * expected for c in counts)
    one = sample_k(df, "k", 5, seed=17)
    want = {r.k for r in ranked.where((F.col("seed") == 17) & (F.col("r") <= 5)).collect()}
    assert {r.k for r in one.collect()} == want
    assert uniform_hash(F.col("k"), seed=1) is not None


def test_range_clustered_files_cover_disjoint_ranges(spark, data_dir, tmp_path):
    from cohortlens.sources.sinks import write_clustered

    d = scan(spark, data_dir, "demographics")
    laid = write_clustered(d, ["participant_id"], str(tmp_path / "by_id"), where=F.col("age_above_30") == 1, files=4)
    spans = sorted((r.lo, r.hi) for r in laid.groupBy(F.input_file_name().alias("f"))
                   .agg(F.min("participant_id").alias("lo"), F.max("participant_id").alias("hi")).collect())
    assert len(spans) == 4 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert laid.count() == d.where(F.col("age_above_30") == 1).count()


def test_date_pairs_are_complete_and_small_when_stored(spark, tmp_path):
    day = F.when(F.col("id") != 7, F.date_add(F.lit("2016-01-01").cast("date"), (F.col("id") <= 1508).cast("int")))
    df = spark.range(1, 3010).select(F.when(~F.col("id").isin(1, 2000), F.col("id") * 7919).alias("k"), day.alias("d"))
    date_offset_pairs(df, "k", "d", 1, ["k1", "d1", "k2", "d2"]).write.parquet(f"{tmp_path}/pairs")
    pairs = spark.read.parquet(f"{tmp_path}/pairs")
    later, earlier = (df.where(F.col("d") == F.lit(d).cast("date")).select("k") for d in ("2016-01-02", "2016-01-01"))
    n1, n2 = later.count(), earlier.count()
    assert pairs.count() == pairs.distinct().count() == n1 * n2
    assert pairs.where("d1 <> date_add(d2, 1)").isEmpty()
    assert pairs.where("k1 IS NULL").count() == n2 and pairs.where("k2 IS NULL").count() == n1
    stored = sum(f.stat().st_size for f in (tmp_path / "pairs").glob("*.parquet"))
    assert stored < n1 * n2 / 2  # half a byte a pair
