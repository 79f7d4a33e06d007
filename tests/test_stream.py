"""The streaming change job: late and re-delivered messages, restarts, and the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.plans import registry as R
from cohortlens.sources import scan
from cohortlens.streaming import change_stream
from tests.conftest import data_root, write_tables


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_single_source_stream_equals_batch(spark, tiny_dir):
    batch = R.demographics_change_apply(spark, tiny_dir)
    assert _same(R.demographics_change_stream(spark, tiny_dir), batch)


def test_stream_equals_batch_on_odd_rows(spark):
    odd = os.path.join(data_root(), "odd")
    assert _same(R.demographics_change_stream(spark, odd), R.demographics_change_apply(spark, odd))


def test_arrival_ordered_files_with_a_restart_equal_batch(spark, tiny_dir, tmp_path):
    feed = scan(spark, tiny_dir, "demographics_changes")
    # Lay the feed out as four arrival-ordered files, re-delivering some messages in a later file.
    slot = F.ntile(4).over(Window.orderBy("received_at", "change_id"))
    staged = feed.withColumn("_slot", slot).cache()
    landing = tmp_path / "landing"
    root = str(tmp_path / "state")
    base = scan(spark, tiny_dir, "demographics")
    batch = R.demographics_change_apply(spark, tiny_dir)
    for i in range(1, 5):
        part = staged.where(F.col("_slot") == i).drop("_slot")
        if i == 4:
            part = part.unionByName(staged.where(F.col("_slot") == 1).drop("_slot").limit(20))
        part.coalesce(1).write.parquet(str(landing / f"s{i}"))
        if i == 2:
            R.change_stream_from(spark, str(landing / "*" / "*.parquet"), base, root, max_files_per_trigger=1)
    final = R.change_stream_from(spark, str(landing / "*" / "*.parquet"), base, root, max_files_per_trigger=1)
    assert _same(final, batch)
    assert _same(R.change_stream_log(spark, base, root), R.demographics_audit_log(spark, tiny_dir))


def test_late_change_is_replayed_in_event_order(spark, tmp_path):
    from cohortlens.sources.tables import schema_of

    # Made-up feed for the test: participant 1 gets a late update and a late insert, participant 2 in-order updates.
    base = spark.createDataFrame([(1, "White", 0), (2, "Asian", 1)], "participant_id bigint, ethnicity string, age_above_30 int")
    base = base.select("participant_id", "ethnicity", "age_above_30",
                       *[F.lit(None).cast(t).alias(c) for c, t in [("height_m", "double"), ("bmi_kgm2_v1", "double"),
                                                                  ("smoking", "string"), ("alcohol_intake", "int"),
                                                                  ("family_history", "int"), ("highrisk", "int"),
                                                                  ("medications", "string"),
                                                                  ("nutritional_counselling", "int")]])

    def message(cid, pid, op, minute, payload):
        return (cid, pid, op, f"2016-01-01 00:{minute:02d}:00", f"2016-02-01 00:{cid:02d}:00", "portal", payload)

    first = [message(1, 1, "Update", 10, '{"ethnicity": "Mixed"}'), message(2, 1, "Delete", 20, None),
             message(3, 2, "Update", 5, '{"age_above_30": 0}')]
    late = [message(4, 1, "Insert", 15, '{"ethnicity": "Other"}'), message(5, 1, "Update", 12, '{"ethnicity": "Black"}'),
            message(6, 2, "Update", 30, '{"ethnicity": "asian "}'), message(3, 2, "Update", 5, '{"age_above_30": 0}')]
    schema = schema_of("demographics_changes")
    landing = tmp_path / "landing"
    root = str(tmp_path / "state")
    for i, rows in enumerate((first, late)):
        df = spark.createDataFrame(rows, "change_id bigint, participant_id bigint, operation string, changed_at string, "
                                         "received_at string, source string, payload string")
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).coalesce(1).write.parquet(str(landing / f"s{i}"))
        out = R.change_stream_from(spark, str(landing / "*" / "*.parquet"), base, root, max_files_per_trigger=1)
    got = {r.participant_id: (r.ethnicity, r.age_above_30) for r in out.collect()}
    assert got == {2: ("asian ", 0)}
    log = [(r.log_id, r.change_id, r.old_ethnicity) for r in R.change_stream_log(spark, base, root).orderBy("log_id").collect()]
    assert log == [(1, 3, "Asian"), (2, 1, "White"), (3, 5, "Mixed"), (4, 2, "Black"), (5, 6, "Asian")]


def _messages(spark, path, rows):
    """Made-up changes (id, participant, operation, minute, payload), received in the order of their files."""
    from cohortlens.sources.tables import schema_of

    at = dt.datetime(2016, 1, 1)
    spark.createDataFrame([(i, who, op, at.replace(minute=minute), at, "portal", payload) for i, who, op, minute, payload in rows],
                          schema_of("demographics_changes")).coalesce(1).write.parquet(str(path))


@pytest.mark.parametrize("store", ["changes", "quarantine", "audit", "table"])
def test_stop_inside_a_write_changes_neither_table_nor_log(spark, tmp_path, monkeypatch, store):
    folder = write_tables(spark, tmp_path / "in", demographics=[{"participant_id": i, "ethnicity": "White"} for i in range(9)])
    base = scan(spark, folder, "demographics")
    landing = tmp_path / "landing"
    # Made up for the test: the second file holds a delete that was made before an update of the first.
    _messages(spark, landing / "s1", [(1, 1, "update", 20, '{"ethnicity": "Black"}'), (2, 2, "delete", 5, None), (3, 2, "x", 6, None)])
    _messages(spark, landing / "s2", [(4, 1, "delete", 10, None), (5, 3, "delete", 5, None), (1, 1, "update", 20, "{}")])
    write, cut = change_stream._write_step, []

    def write_once_cut_off(df, root, name, step):
        write(df, root, name, step)
        if name == store and step == 2 and not cut:
            cut.append(name)
            os.remove(f"{root}/{name}/_step={step}/_SUCCESS")
            raise OSError("cut off")

    monkeypatch.setattr(change_stream, "_write_step", write_once_cut_off)
    feed, root = str(landing / "*" / "*.parquet"), str(tmp_path / "state")
    with pytest.raises(Exception, match="cut off"):
        R.change_stream_from(spark, feed, base, root, max_files_per_trigger=1)
    final = R.change_stream_from(spark, feed, base, root, max_files_per_trigger=1)
    assert sorted(r.participant_id for r in final.collect()) == [0, 4, 5, 6, 7, 8]
    log = R.change_stream_log(spark, base, root).orderBy("log_id").collect()
    assert [(r.log_id, r.change_id) for r in log] == [(1, 2), (2, 5), (3, 4)]
    assert sorted(r.change_id for r in spark.read.parquet(f"{root}/quarantine").collect()) == [3]


def test_a_batch_writes_only_the_rows_it_changes(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in", demographics=[{"participant_id": i} for i in range(500)])
    _messages(spark, tmp_path / "landing" / "s1", [(i, 3 * i, "delete", 1, None) for i in range(150)])
    root = tmp_path / "state"
    final = R.change_stream_from(spark, str(tmp_path / "landing" / "*" / "*.parquet"), scan(spark, folder, "demographics"), str(root))
    assert final.count() == 350
    assert len(list(root.glob("table/_step=1/_part=*"))) > 40
    assert spark.read.parquet(str(root / "table" / "_step=1")).count() == 150


def _recount(table):
    """The counts per ethnicity from the whole table."""
    label = F.initcap(F.trim(F.lower("ethnicity")))
    return table.groupBy(F.nullif(label, F.lit("")).alias("ethnicity")).agg(
        F.count("*").alias("participants"), F.sum(F.col("high_risk_pregnancy").cast("int")).alias("high_risk_participants"),
        F.round(F.avg(F.when(~F.isnan("bmi_kgm2_v1"), F.col("bmi_kgm2_v1"))), 6).alias("mean_bmi_v1"))


def test_counts_and_table_stay_right_through_merges(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(change_stream, "MERGE_EVERY", 1)
    base = scan(spark, tiny_dir, "demographics")
    staged = scan(spark, tiny_dir, "demographics_changes").withColumn("_slot", F.ntile(3).over(Window.orderBy("received_at", "change_id"))).cache()
    root = str(tmp_path / "state")
    for i in range(1, 4):
        staged.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(str(tmp_path / "landing" / f"s{i}"))
        table = R.change_stream_from(spark, str(tmp_path / "landing" / "*" / "*.parquet"), base, root)
        counts = R.registry_counts(spark, root).withColumn("mean_bmi_v1", F.round("mean_bmi_v1", 6))
        assert _same(counts, _recount(table))
    assert _same(table, R.demographics_change_apply(spark, tiny_dir))
    assert len(list((tmp_path / "state" / "merged").glob("_step=*"))) == 3


def test_stream_starts_again_after_a_first_write_that_was_cut_off(spark, tiny_dir, tmp_path):
    root = tmp_path / "state"
    for store in ("table", "parts"):
        (root / store / "_step=0" / "_temporary").mkdir(parents=True)
    base = scan(spark, tiny_dir, "demographics")
    final = R.change_stream_from(spark, f"{tiny_dir}/demographics_changes*.parquet", base, str(root))
    assert _same(final, R.demographics_change_apply(spark, tiny_dir))
