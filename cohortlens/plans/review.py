"""Records that contradict themselves or each other, for staff to settle before analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import normalize_text
from cohortlens.operators.marks import mark_groups
from cohortlens.sources import scan
from cohortlens.sources.tables import columns_of

#: Measures of ``body_compositions``, in alphabetical order.
BODY_MEASURES = sorted(name for name, _ in columns_of("body_compositions") if name != "participant_id")


def body_composition_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every body-composition row, marked if its participant's rows hold different values in a column.

    All entries of such a participant are marked, also those that agree, and
    ``conflicting_columns`` names the columns.  A NULL beside a value is no
    conflict, and neither are repeated rows.
    """
    rows = scan(spark, data_dir, "body_compositions")
    marks = {f"_differs_{c}": F.min(c) < F.max(c) for c in BODY_MEASURES}
    marked = mark_groups(rows, "participant_id", marks)
    named = F.concat_ws(", ", *[F.when(F.col(f"_differs_{c}"), F.lit(c)) for c in BODY_MEASURES])
    return marked.select(*rows.columns, (named != "").alias("in_conflict"), F.nullif(named, F.lit("")).alias("conflicting_columns"))


_DIFFERS_SQL = ", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in BODY_MEASURES)

BODY_COMPOSITION_CONFLICTS_SQL = f"""
WITH conflicts AS (
  SELECT participant_id, nullif(concat_ws(', ', {_DIFFERS_SQL}), '') AS conflicting_columns
  FROM body_compositions GROUP BY participant_id
)
SELECT b.*, conflicting_columns IS NOT NULL AS in_conflict, conflicting_columns
FROM body_compositions b JOIN conflicts USING (participant_id)
"""

#: Drugs that lower glucose, as they are written in the records.
GLUCOSE_DRUGS = ("insulin", "metformin", "metformnin", "metformininsulin")


def _failed(**checks: Column) -> Column:
    """One row for the name of each check that holds; a comparison with NULL doesn't."""
    return F.explode(F.array_compact(F.array(*[F.when(check, F.lit(name)) for name, check in checks.items()]))).alias("check_name")


def record_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose clinical records contradict each other, one row per failed check.

    The checks compare the week of delivery with the early-delivery flag, the
    miscarriage flags, stillbirth with Apgar scores, therapy with the drug
    given, the two blood pressures, and the date of consent with the due date.
    """
    pregnancy = (scan(spark, data_dir, "pregnancy_info")
                 .join(scan(spark, data_dir, "infant_outcomes").select("participant_id", "apgar_1_min", "apgar_3_min"), "participant_id", "left")
                 .join(scan(spark, data_dir, "documentation_track").select("participant_id", "date_form_signed"), "participant_id", "left"))
    weeks = F.nanvl("ga_delivery", F.lit(None).cast("double"))
    early = F.col("delivered_before_36_weeks")
    of_pregnancy = pregnancy.select("participant_id", _failed(
        early_delivery=((early == 1) & (weeks >= 36)) | ((early == 0) & (weeks < 36)),
        miscarriage=(F.col("miscarried") == 0) & ((F.col("miscarriage_before_28_weeks") == 1) | (F.col("miscarriage_after_28_weeks") == 1)),
        stillbirth_apgar=(F.col("still_birth") == 1) & ((F.col("apgar_1_min") > 0) | (F.col("apgar_3_min") > 0)),
        late_consent=F.col("date_form_signed") > F.col("edd_v1")))
    of_glucose = scan(spark, data_dir, "glucose_tests").select("participant_id", _failed(
        therapy_drug=(F.col("glucose_lowering_therapy") == 0) & normalize_text("insulin_metformnin").isin(*GLUCOSE_DRUGS)))
    of_pressure = scan(spark, data_dir, "vital_signs").select("participant_id", _failed(
        blood_pressure=(F.col("diastolic_bp_v1") >= F.col("systolic_bp_v1")) | (F.col("diastolic_bp_v3") >= F.col("systolic_bp_v3"))))
    return of_pregnancy.unionByName(of_glucose).unionByName(of_pressure)


RECORD_CONTRADICTIONS_SQL = """
SELECT participant_id, 'early_delivery' AS check_name FROM pregnancy_info
WHERE NOT isnan(ga_delivery) AND (delivered_before_36_weeks = 1 AND ga_delivery >= 36 OR delivered_before_36_weeks = 0 AND ga_delivery < 36)
UNION ALL SELECT participant_id, 'miscarriage' FROM pregnancy_info
WHERE miscarried = 0 AND (miscarriage_before_28_weeks = 1 OR miscarriage_after_28_weeks = 1)
UNION ALL SELECT participant_id, 'stillbirth_apgar' FROM pregnancy_info JOIN infant_outcomes USING (participant_id)
WHERE still_birth = 1 AND (apgar_1_min > 0 OR apgar_3_min > 0)
UNION ALL SELECT participant_id, 'therapy_drug' FROM glucose_tests
WHERE glucose_lowering_therapy = 0 AND lower(trim(insulin_metformnin)) IN ('insulin', 'metformin', 'metformnin', 'metformininsulin')
UNION ALL SELECT participant_id, 'blood_pressure' FROM vital_signs
WHERE diastolic_bp_v1 >= systolic_bp_v1 OR diastolic_bp_v3 >= systolic_bp_v3
UNION ALL SELECT participant_id, 'late_consent' FROM documentation_track JOIN pregnancy_info USING (participant_id)
WHERE date_form_signed > edd_v1
"""
