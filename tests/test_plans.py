"""Plan shape: no Python UDFs, no Cartesian products, and filters reaching the scan."""

from __future__ import annotations

import re

import pytest

from cohortlens.plans import demographics, glucose, history, labs, pregnancy, registry

READ_ONLY_QUERIES = [
    glucose.hba1c_trend_counts, glucose.insulin_share_gdm, glucose.therapy_category_shares, glucose.ogtt_screening,
    demographics.gdm_risk_shares, demographics.top_bmi_visit3, demographics.second_tallest,
    demographics.weight_change_by_counselling, labs.map_category_transitions, labs.haemoglobin_change_vs_ethnicity,
    labs.vitd_drop, labs.preeclampsia_bp_crosstab, pregnancy.edd_next_day_pairs, pregnancy.gdm_birth_outcomes,
    pregnancy.neonatal_risk_score, registry.change_quarantine, registry.participant_json_fields,
    registry.participant_codes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf_or_cartesian_product(spark, data_dir, query):
    plan = _plan(query(spark, data_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_year_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(demographics.white_2015_edd(spark, data_dir))
    assert "PushedFilters: [IsNotNull(edd_v1), GreaterThanOrEqual(edd_v1,2015-01-01)" in plan


def test_only_needed_columns_are_read(spark, data_dir):
    plan = _plan(labs.pulse_jump(spark, data_dir))
    assert "ReadSchema: struct<participant_id:bigint,pulse_v1:int,pulse_v3:int>" in plan


def test_command_line_lists_the_jobs(capsys):
    from cohortlens.__main__ import jobs, main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "demographics_change_apply" in listed and "hba1c_trend_counts" in listed
    assert all(callable(fn) for fn in jobs().values())


def test_change_replay_has_no_single_partition_step(spark, data_dir):
    from cohortlens.plans import registry as R

    final, events, _ = R.replay_feed(spark, data_dir)
    for df in (final, events):
        plan = _plan(df)
        # A window without a partition key would need a single-partition exchange.
        assert "SinglePartition" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("partitions", ["8", "40"])  # with 40, one participant's changes are cut into chunks
def test_history_shuffles_no_stored_changes_again(spark, data_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        plan = _plan(history.registration_versions(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert "Scan ExistingRDD" in plan
    assert not re.search(r"Exchange hashpartitioning.*\n(.*\b(Project|Filter)\b.*\n)*.*Scan ExistingRDD", plan)
