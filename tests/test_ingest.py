"""Ingest of files that don't hold what was declared.  The rows are made up for the test."""

from cohortlens.plans.catalog import cohort_ingest
from cohortlens.sources.workspace import job_dir
from tests.conftest import write_tables


def test_declared_types_are_applied_and_other_columns_stay(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in")
    rows = [(1, "1", "a"), (2, " 0", "b"), (3, "yes", "c"), (4, None, "d"), (5, "2", "e"), (6, "1.5", "f"), (7, "1", "g"), (7, "1", "h")]
    spark.createDataFrame(rows, "participant_id int, previous_gdm string, clinic string").write.mode("overwrite").parquet(f"{folder}/screening.parquet")
    spark.createDataFrame([(1, 80.5), (1, 80.5)], "participant_id bigint, weight_v1 double").write.mode("overwrite").parquet(
        f"{folder}/body_compositions.parquet")
    report = {r["table_name"]: tuple(r)[1:] for r in cohort_ingest(spark, folder).collect()}
    assert report["screening"] == (8, 3, 5) and report["body_compositions"] == (2, 2, 0) and report["demographics"] == (0, 0, 0)
    root = job_dir(spark, "cohort_ingest", folder)
    curated = spark.read.parquet(f"{root}/curated/screening")
    assert curated.dtypes == [("participant_id", "bigint"), ("previous_gdm", "int"), ("clinic", "string")]
    assert sorted(tuple(r) for r in curated.collect()) == [(1, 1, "a"), (2, 0, "b"), (4, None, "d")]
    held = {(r["clinic"], r["previous_gdm"], r["reason"]) for r in spark.read.parquet(f"{root}/quarantine/screening").collect()}
    assert held == {("c", "yes", "bad_value:previous_gdm"), ("e", "2", "bad_flag:previous_gdm"), ("f", "1.5", "bad_value:previous_gdm"),
                    ("g", "1", "duplicate_participant_id"), ("h", "1", "duplicate_participant_id")}
    assert len(spark.read.parquet(f"{root}/curated/body_compositions").columns) == 5
