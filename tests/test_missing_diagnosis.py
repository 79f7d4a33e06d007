"""The estimate of missing diagnoses: how well it tells participants apart, and that nobody's own diagnosis counts."""

import numpy as np
from pyspark.sql import functions as F

from cohortlens.plans.glucose import missing_diagnosis_estimate
from cohortlens.sources import scan
from tests.conftest import write_tables


def test_estimate_tells_participants_apart(spark, data_dir):
    rows = missing_diagnosis_estimate(spark, data_dir).collect()
    assert len(rows) == scan(spark, data_dir, "glucose_tests").count() and all(0 <= r["gdm_probability"] <= 1 for r in rows)
    sick, well = (np.array([r["gdm_probability"] for r in rows if r["diagnosed_gdm"] == d]) for d in (1, 0))
    assert ((sick[:, None] > well).mean() + (sick[:, None] == well).mean() / 2) >= 0.95
    assert np.concatenate([(1 - sick) ** 2, well ** 2]).mean() <= 0.04


def test_own_diagnosis_has_no_say(spark, tiny_dir, tmp_path):
    tests = scan(spark, tiny_dir, "glucose_tests")
    before = {r[0]: r["gdm_probability"] for r in missing_diagnosis_estimate(spark, tiny_dir).collect()}
    someone = min(before)
    tests.withColumn("diagnosed_gdm", F.when(F.col("participant_id") == someone, 1 - F.coalesce("diagnosed_gdm", F.lit(0)))
                     .otherwise(F.col("diagnosed_gdm"))).write.parquet(str(tmp_path / "glucose_tests.parquet"))
    after = {r[0]: r["gdm_probability"] for r in missing_diagnosis_estimate(spark, str(tmp_path)).collect()}
    assert after[someone] == before[someone] and after != before


def test_too_few_diagnoses(spark, tmp_path):
    for number, (diagnoses, known) in enumerate([([1, None], False), ([0, 1], True), ([], False)]):
        folder = write_tables(spark, tmp_path / str(number), glucose_tests=[{"participant_id": i, "diagnosed_gdm": d} for i, d in enumerate(diagnoses)])
        rows = missing_diagnosis_estimate(spark, folder).collect()
        assert [r["gdm_probability"] is not None for r in rows] == [known] * len(diagnoses)
