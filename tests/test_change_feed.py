"""The change-feed replay against a plain-Python fold of the same feed."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.changes import parse_changes, replay_changes
from cohortlens.plans import registry as R
from tests import brute_force as bf
from tests.conftest import data_root


def _records(path: str) -> list[dict]:
    df = duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}')").fetchdf()
    return df.astype(object).where(df.notna(), None).to_dict("records")


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def expected(feed_dir):
    base = _records(os.path.join(feed_dir, "demographics.parquet"))
    changes = _records(os.path.join(feed_dir, "demographics_changes.parquet"))
    return bf.replay(base, changes, R.PAYLOAD_FIELDS)


def test_final_table_equals_sequential_fold(spark, feed_dir, expected):
    table, _ = expected
    got = {r.participant_id: r.asDict() for r in R.demographics_change_apply(spark, feed_dir).collect()}
    assert set(got) == set(table)
    for key, row in table.items():
        for col, value in row.items():
            assert _close(value, got[key][col]), (key, col, value, got[key][col])
        assert got[key]["high_risk_pregnancy"] is not None


def test_rejections_are_inserts_of_present_ids(spark, feed_dir, expected):
    _, events = expected
    got = {r.change_id: r for r in R.duplicate_key_rejections(spark, feed_dir).collect()}
    want = {e["change_id"] for e in events if e["op"] == "insert" and not e["applied"]}
    assert set(got) == want
    for r in got.values():
        assert r.message == f"Duplicate participant_id already exist {r.participant_id}"
    accepted = sum(1 for e in events if e["op"] == "insert" and e["applied"])
    assert accepted + len(got) == sum(1 for e in events if e["op"] == "insert")


def test_audit_log_images_and_order(spark, feed_dir, expected):
    _, events = expected
    applied = [e for e in events if e["applied"]]
    log = {r.change_id: r.asDict() for r in R.demographics_audit_log(spark, feed_dir).collect()}
    assert len(log) == len(applied)
    for i, e in enumerate(applied):
        row = log[e["change_id"]]
        assert row["log_id"] == i + 1
        assert row["operation"] == e["op"].capitalize()
        for c in R.AUDITED:
            for side, image in (("old", e["old"]), ("new", e["new"])):
                want = image[c] if image else None
                got = row[f"{side}_{c}"]
                if c in ("height_m", "bmi_kgm2_v1") and want is not None:
                    assert abs(float(got) - want) <= 0.005 + 1e-9
                else:
                    assert _close(want, got)


def test_replay_does_not_depend_on_chunk_count(spark, tiny_dir):
    a, _, _ = R.replay_feed(spark, tiny_dir, chunks=1)
    b, _, _ = R.replay_feed(spark, tiny_dir, chunks=64)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_key_history_is_replayed_exactly(spark):
    # Made-up feed for the test: one key with many changes, including a
    # delete and re-insert, late rows and a duplicate insert.
    base = spark.createDataFrame([(1, "White", 0), (2, "Asian", 1)], "participant_id bigint, ethnicity string, age_above_30 int")
    rows = []
    for i in range(200):
        rows.append((i + 1, 1, "Update", f"2015-01-{1 + i % 28:02d} {i % 24:02d}:00:00", f'{{"age_above_30": {i % 2}}}'))
    rows += [(500, 1, "Delete", "2015-02-01 00:00:00", None),
             (501, 1, "Insert", "2015-02-02 00:00:00", '{"ethnicity": "Mixed"}'),
             (502, 1, "insert ", "2015-02-03 00:00:00", '{"ethnicity": "Black"}'),
             (503, 3, "Update", "2015-02-03 00:00:00", '{"ethnicity": "Black"}')]
    feed = spark.createDataFrame(rows, "change_id bigint, participant_id bigint, operation string, changed_at string, payload string") \
        .withColumn("changed_at", F.to_timestamp_ntz("changed_at"))
    parsed = parse_changes(feed, {"ethnicity": "string", "age_above_30": "int"})
    final, events = replay_changes(base, parsed, "participant_id", ["ethnicity", "age_above_30"], chunks=16)
    got = {r.participant_id: (r.ethnicity, r.age_above_30) for r in final.collect()}
    assert got == {1: ("Mixed", None), 2: ("Asian", 1)}
    status = {r.change_id: r.applied for r in events.collect()}
    assert status[500] and status[501] and not status[502] and not status[503]


def test_quarantine_reasons(spark):
    # Made-up messages for the test, one per failure kind.
    rows = [(1, None, "Insert", '{"ethnicity": "White"}'),
            (2, 5, "Upsert", '{"ethnicity": "White"}'),
            (3, 5, None, None),
            (4, 5, "update", '{"height_m": "tall"}'),
            (5, 5, "INSERT", '{"ethnicity": "Whi'),
            (6, 5, " Delete ", None),
            (7, 5, "Insert", '["not", "an", "object"]'),
            (8, 5, "Update", '{"height_m": "1.63", "note": "kept"}'),
            (8, 5, "Update", '{"height_m": "1.63", "note": "kept"}')]
    feed = spark.createDataFrame(rows, "change_id bigint, participant_id bigint, operation string, payload string")
    parsed = parse_changes(feed, R.PAYLOAD_FIELDS)
    reasons = {r.change_id: r.reason for r in parsed.collect()}
    assert reasons == {1: "missing_participant", 2: "bad_operation", 3: "bad_operation", 4: "bad_payload",
                       5: "bad_payload", 6: None, 7: "bad_payload", 8: None}
    heights = {r.change_id: r.height_m__value for r in parsed.collect()}
    assert heights[8] == 1.63


def test_hot_key_with_one_timestamp_is_split_over_chunks(spark):
    # Made-up feed for the test: 400 updates of one key at the same instant, ordered by change_id only.
    base = spark.createDataFrame([(1, 0)], "participant_id bigint, age_above_30 int")
    rows = [(i, 1, "Update", f'{{"age_above_30": {i % 2}}}') for i in range(1, 401)]
    feed = (spark.createDataFrame(rows, "change_id bigint, participant_id bigint, operation string, payload string")
            .withColumn("changed_at", F.lit("2016-05-01 10:00:00").cast("timestamp_ntz")))
    parsed = parse_changes(feed, {"age_above_30": "int"})
    from cohortlens.operators.windows import ordered_chunks

    chunked = ordered_chunks(parsed, ["participant_id"], ["changed_at", "change_id"], 8)
    assert chunked.select("_chunk").distinct().count() > 4
    final, events = replay_changes(base, parsed, "participant_id", ["age_above_30"], chunks=8,
                                   audit_columns=["age_above_30"])
    assert [tuple(r) for r in final.collect()] == [(1, 0)]
    images = {r.change_id: (r.old_age_above_30, r.new_age_above_30) for r in events.collect()}
    assert images[1] == (0, 1) and images[2] == (1, 0) and images[400] == (1, 0)


def test_decrement_chain_equals_a_sequential_sum(spark, feed_dir):
    changes = _records(os.path.join(feed_dir, "demographics_changes.parquet"))
    seen, steps = set(), {}
    for c in sorted(changes, key=lambda r: (r["changed_at"], r["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        reason, op, members = bf.classify_change(c, R.PAYLOAD_FIELDS)
        if reason is None:
            cost = 1 if op == "delete" else max(len(members), 1)
            steps.setdefault(c["participant_id"], []).append((c["change_id"], cost))
    want = {}
    for pid, chain in steps.items():
        value = 50
        for i, (cid, cost) in enumerate(chain):
            value -= cost
            want[cid] = (pid, i + 1, cost, value)
    rows = R.decrement_chain(spark, feed_dir).collect()
    assert {r.change_id: (r.participant_id, r.step_no, r.step, r.value) for r in rows if r.step_no} == want
    assert sorted((r.participant_id, r.step, r.value) for r in rows if not r.step_no) == [(pid, 0, 50) for pid in sorted(steps)]


@pytest.mark.parametrize("payload, reason", [  # made-up payloads, valid and not
    ('{"age_above_30": 1}', None), ('{"age_above_30": "1"}', None), ('{"age_above_30": null}', None), ('{"height_m": "1.63"}', None),
    ('{"note": "a", "note": "b"}', None), (' {"ethnicity": "White"} ', None),
    ('{"age_above_30": 1.5}', "bad_payload"), ('{"age_above_30": true}', "bad_payload"), ('{"height_m": true}', "bad_payload"),
    ('{"ethnicity": {"a": 1}}', "bad_payload"), ('{"ethnicity": ["x"]}', "bad_payload"), ('{"age_above_30": 1} trailing', "bad_payload"),
    ('{"a": 1}, {"b": 2}', "bad_payload"), ("[1]", "bad_payload"), ("", "bad_payload"), (None, "bad_payload")])
def test_payloads_are_read_as_the_columns_types(spark, payload, reason):
    feed = spark.createDataFrame([(1, 7, "Update", payload)], "change_id long, participant_id long, operation string, payload string")
    assert parse_changes(feed, R.PAYLOAD_FIELDS).first()["reason"] == reason


def _small_registry(spark, folder, changes):
    """One enrolled participant and a made-up feed of (change_id, participant_id, operation, payload)."""
    spark.sql("""SELECT 1L participant_id, 'White' ethnicity, 0 age_above_30, 1.6D height_m, 22.0D bmi_kgm2_v1, 'Never' smoking, 0 alcohol_intake,
                 0 family_history, 0 highrisk, 'None' medications, 0 nutritional_counselling, 'kept' ward""").write.parquet(f"{folder}/demographics.parquet")
    feed = spark.createDataFrame(changes, "change_id long, participant_id long, operation string, payload string")
    feed.selectExpr("change_id", "participant_id", "operation", "timestamp_ntz'2015-01-01' + make_dt_interval(0, 0, 0, change_id) AS changed_at",
                    "timestamp_ntz'2015-01-02' AS received_at", "'portal' AS source", "payload").write.parquet(f"{folder}/demographics_changes.parquet")
    return str(folder)


def test_audit_log_is_stored_by_batch_and_survives_a_huge_value(spark, tmp_path):
    from cohortlens.sources.workspace import job_dir

    folder = _small_registry(spark, tmp_path, [(1, 1, "Update", '{"height_m": 163000000}'), (2, 2, "Insert", '{"height_m": 1.7}')])
    rows = sorted(R.demographics_audit_log(spark, folder).collect())
    stored = spark.read.parquet(job_dir(spark, "demographics_audit_log", folder))
    assert [(r.log_id, r.change_id, r.new_height_m and float(r.new_height_m)) for r in rows] == [(1, 1, None), (2, 2, 1.7)]
    assert stored.count() == 2 and {r.batch_id for r in stored.collect()} == {2}
    assert sorted(R.demographics_audit_log(spark, folder).collect()) == rows


def test_columns_that_only_the_files_have_are_kept(spark, tmp_path):
    folder = _small_registry(spark, tmp_path, [(1, 1, "Update", '{"highrisk": 1}')])
    table = R.demographics_change_apply(spark, folder)
    assert [(r.ward, r.highrisk) for r in table.collect()] == [("kept", 1)]
