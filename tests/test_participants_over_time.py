"""Past versions, consent baselines, erasure, orphans, visit measures and risk factors, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from cohortlens.operators.regression import fit_logistic
from cohortlens.plans import glucose, history, participants, registry
from cohortlens.sources import COHORT_TABLES
from cohortlens.sources.workspace import job_dir
from tests.conftest import write_tables


def change(change_id, participant, operation, day, payload=None, hour=0):
    at = dt.datetime(2016, 1, day, hour)
    return {"change_id": change_id, "participant_id": participant, "operation": operation, "changed_at": at,
            "received_at": at, "source": "portal", "payload": payload}


@pytest.fixture(scope="module")
def registrations(spark, tmp_path_factory):
    """Made up for the test: 1 is corrected, deleted and registered anew; 2 never changes; 3 appears late; 4 leaves."""
    return write_tables(
        spark, tmp_path_factory.mktemp("registrations"),
        demographics=[{"participant_id": 1, "ethnicity": "White", "alcohol_intake": 1},
                      {"participant_id": 2, "ethnicity": "Asian"}, {"participant_id": 4}],
        demographics_changes=[
            change(10, 1, "update", 5, '{"ethnicity": "Mixed"}'), change(11, 1, "insert", 6, '{"ethnicity": "Black"}'),
            change(12, 1, "delete", 8), change(13, 1, "update", 9, '{"ethnicity": "Black"}'),
            change(14, 1, "insert", 10, '{"ethnicity": "Other"}'), change(15, 1, "update", 10, '{"age_above_30": 1}'),
            change(16, 3, "insert", 12, "{}", hour=1), change(17, 4, "delete", 3), change(18, 4, "insert", 4, "[]"),
            change(17, 4, "delete", 3), change(19, 5, "delete", 2)],
        documentation_track=[{"participant_id": i, "date_form_signed": day and dt.date(2016, 1, day)}
                             for i, day in ((1, 5), (2, 1), (3, 12), (4, 3), (5, None), (6, 1))],
        body_compositions=[{"participant_id": 4, "weight_v1": 60.0}] * 2 + [{"participant_id": 2}] * 2,
        screening=[{"participant_id": 5}, {"participant_id": 7}], glucose_tests=[{"participant_id": 7}])


def test_history_has_every_version_with_its_period(spark, registrations):
    got = {(r.participant_id, r.version): (r.change_id, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day,
                                           r.ethnicity, r.age_above_30, r.alcohol_intake)
           for r in history.demographics_history(spark, registrations).collect()}
    assert got == {
        (1, 1): (None, None, 5, "White", None, 1),
        (1, 2): (10, 5, 8, "Mixed", None, 1),
        (1, 3): (14, 10, 10, "Other", None, None),
        (1, 4): (15, 10, None, "Other", 1, None),
        (2, 1): (None, None, None, "Asian", None, None),
        (3, 1): (16, 12, None, None, None, None),
        (4, 1): (None, None, 3, None, None, None),
    }


@pytest.mark.parametrize("chunks", ["2", "8"])
def test_open_versions_are_the_current_table(spark, tiny_dir, chunks):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", chunks)
    try:
        current = registry.demographics_change_apply(spark, tiny_dir).drop("high_risk_pregnancy")
        versions = history.demographics_history(spark, tiny_dir)
        latest = versions.where("valid_to IS NULL").select(*current.columns)
        assert latest.exceptAll(current).isEmpty() and current.exceptAll(latest).isEmpty()
        assert versions.groupBy("participant_id").agg({"version": "max", "*": "count"}).where(
            "`max(version)` <> `count(1)`").isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_baseline_is_the_version_at_the_start_of_the_signing_day(spark, registrations):
    got = {r.participant_id: (r.version, r.ethnicity) for r in history.baseline_at_consent(spark, registrations).collect()}
    assert got == {1: (2, "Mixed"), 2: (1, "Asian"), 3: (None, None), 4: (None, None), 5: (None, None), 6: (None, None)}


def test_erasure_removes_withdrawn_participants_everywhere(spark, registrations):
    # Participant 4's later insert has an invalid payload, so 4 stays withdrawn.
    got = {r.table_name: tuple(r)[1:] for r in history.withdrawn_participants_erasure(spark, registrations).collect()}
    assert set(got) == set(COHORT_TABLES)
    assert got["demographics"] == (3, 1, 2, 1)
    assert got["body_compositions"] == (4, 2, 2, 1)
    assert got["documentation_track"] == (6, 2, 4, 2)
    assert got["screening"] == (2, 1, 1, 1)
    assert got["biomarkers"] == (0, 0, 0, 0)
    left = spark.read.parquet(f"{job_dir(spark, 'withdrawn_participants_erasure', registrations)}/body_compositions")
    assert [r.participant_id for r in left.collect()] == [2, 2]


def test_orphans_get_a_bare_row(spark, registrations):
    orphans = participants.orphan_participants(spark, registrations)
    assert sorted(map(tuple, orphans.collect())) == [
        (3, "documentation_track", 1), (5, "documentation_track, screening", 2), (6, "documentation_track", 1),
        (7, "glucose_tests, screening", 2)]
    table = spark.read.parquet(f"{job_dir(spark, 'orphan_participants', registrations)}/demographics")
    assert table.count() == 7
    assert table.where("participant_id = 1").first().ethnicity == "White"


def test_visit_measures_one_row_per_visit(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path / "in",
        glucose_tests=[{"participant_id": 1, "hba1c_v1": 40, "hba1c_v3": 43}, {"participant_id": 2, "hba1c_v2": 0, "hba1c_v3": 3}],
        body_compositions=[{"participant_id": 1, "weight_v1": 60.0, "weight_v3": 70.0},
                           {"participant_id": 1, "weight_v1": 61.0, "weight_v3": 70.0}, {"participant_id": 1}])
    got = sorted(map(tuple, participants.visit_measurements_long(spark, folder).collect()))
    assert got == [
        (1, "hba1c", 1, 40.0, None, None, 41.5), (1, "hba1c", 3, 43.0, 1, 3.0, 41.5), (1, "weight", 3, 70.0, None, None, 70.0),
        (2, "hba1c", 2, 0.0, None, None, 1.5), (2, "hba1c", 3, 3.0, 2, 3.0, 1.5)]
    conflicts = spark.read.parquet(f"{job_dir(spark, 'visit_measurements_long', folder)}/conflicts/body_compositions")
    assert sorted(map(tuple, conflicts.collect())) == [(1, "weight", 1, 60.0), (1, "weight", 1, 61.0)]


def test_one_factor_gives_the_odds_ratio_of_its_table():
    b, error = fit_logistic(np.array([[0.0], [1.0]]), np.array([50.0, 40.0]), np.array([10.0, 20.0]))
    assert math.isclose(math.exp(b[1]), (20 / 20) / (10 / 40))
    assert math.isclose(error[1], math.sqrt(1 / 20 + 1 / 20 + 1 / 10 + 1 / 40))


@pytest.mark.parametrize("hits", [[0, 20], [0, 40], [5, 40], [0, 0]])
def test_separated_outcomes_have_no_odds_ratio(hits):
    assert fit_logistic(np.array([[0.0], [1.0]]), np.array([50.0, 40.0]), np.array(hits, float)) is None


def test_risk_factors_without_a_finite_fit_keep_their_counts(spark, tmp_path):
    known = {"age_above_30": 1, "bmi_kgm2_v1": 25.0, "family_history": 0, "highrisk": 0}
    folder = write_tables(spark, tmp_path / "in",
                          demographics=[{"participant_id": i, **known} for i in (1, 2)] + [{"participant_id": 3}],
                          glucose_tests=[{"participant_id": i, "diagnosed_gdm": i % 2} for i in (1, 2, 3)])
    got = {r.factor: tuple(r)[1:] for r in glucose.gdm_risk_factors(spark, folder).collect()}
    assert got == {"age_above_30": (2, 1, None, None, None), "high_bmi": (2, 1, None, None, None),
                   "family_history": (0, 0, None, None, None), "highrisk": (0, 0, None, None, None)}


def test_fit_expects_as_many_outcomes_per_factor_as_there_are():
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], float)
    n, hits = np.array([500.0, 300.0, 40.0, 7.0]), np.array([20.0, 60.0, 11.0, 6.0])
    b, _ = fit_logistic(x, n, hits)
    expected = n / (1 + np.exp(-(b[0] + x @ b[1:])))
    assert np.allclose([expected.sum(), *(expected @ x)], [hits.sum(), *(hits @ x)])


def test_risk_factors_of_the_cohort_have_intervals(spark, data_dir):
    rows = glucose.gdm_risk_factors(spark, data_dir).collect()
    assert len(rows) == 4 and all(r.ci_low < r.odds_ratio < r.ci_high for r in rows)
