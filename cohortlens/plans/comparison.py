"""Comparing participants with and without gestational diabetes (GDM)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import group_label, normalize_text
from cohortlens.operators.matching import nearest_controls
from cohortlens.plans.definitions import gdm
from cohortlens.plans.sqltext import group_label as group_label_sql
from cohortlens.sources import scan


def matched_controls(spark: SparkSession, data_dir: str, controls: int = 3) -> DataFrame:
    """The participants without GDM most similar to each one with it, as controls for comparing outcomes.

    Controls share the ethnicity and age band and are the closest in visit-1
    BMI; a control may serve several participants.  Who lacks one of these
    values, or the diagnosis, takes no part.
    """
    people = scan(spark, data_dir, "demographics").select("participant_id", normalize_text("ethnicity").alias("ethnicity"),
                                                          "age_above_30", "bmi_kgm2_v1")
    bmi = F.col("bmi_kgm2_v1")
    rows = (people.where((F.col("ethnicity") != "") & F.col("age_above_30").isNotNull() & (F.abs(bmi) < float("inf")))
            .join(scan(spark, data_dir, "glucose_tests").select("participant_id", "diagnosed_gdm"), "participant_id"))
    matches = nearest_controls(rows.where(gdm()), rows.where("diagnosed_gdm = 0"), ["ethnicity", "age_above_30"],
                               "bmi_kgm2_v1", "participant_id", controls)
    return matches.withColumnRenamed("difference", "bmi_difference")


MATCHED_CONTROLS_SQL = """
WITH people AS (
  SELECT participant_id, lower(trim(ethnicity)) AS ethnicity, age_above_30, bmi_kgm2_v1 AS bmi, diagnosed_gdm
  FROM demographics JOIN glucose_tests USING (participant_id)
  WHERE trim(ethnicity) <> '' AND age_above_30 IS NOT NULL AND isfinite(bmi_kgm2_v1)
), pairs AS (
  SELECT a.participant_id, b.participant_id AS control_id, round(abs(a.bmi - b.bmi), 6) AS bmi_difference
  FROM people a JOIN people b ON a.ethnicity = b.ethnicity AND a.age_above_30 = b.age_above_30
  WHERE a.diagnosed_gdm = 1 AND b.diagnosed_gdm = 0
)
SELECT participant_id, CAST(row_number() OVER (PARTITION BY participant_id ORDER BY bmi_difference, control_id) AS INT) AS match_rank,
       control_id, bmi_difference
FROM pairs QUALIFY match_rank <= 3
"""

#: Categories shown even where nobody falls in them; those of ethnicity are the values found.
BMI_BANDS = ("Underweight", "Normal weight", "Overweight", "Obese")
SMOKING = ("Never", "Current", "Ex")
YES_NO = ("Yes", "No")
FLAGS = ("age_above_30", "alcohol_intake", "family_history", "highrisk")
CATEGORIES = {"ethnicity": (), "bmi": BMI_BANDS, "smoking": SMOKING} | dict.fromkeys(FLAGS, YES_NO)
UNKNOWN = "Unknown"


def _characteristics() -> dict[str, Column]:
    """The category of a participant in each characteristic, never NULL."""
    bmi = F.col("bmi_kgm2_v1")
    band = (F.when(bmi.isNull() | F.isnan(bmi), F.lit(UNKNOWN)).when(bmi < 18.5, F.lit(BMI_BANDS[0])).when(bmi < 25, F.lit(BMI_BANDS[1]))
            .when(bmi < 30, F.lit(BMI_BANDS[2])).otherwise(F.lit(BMI_BANDS[3])))
    smoking = group_label("smoking")
    out = {"ethnicity": F.coalesce(group_label("ethnicity"), F.lit(UNKNOWN)), "bmi": band,
           "smoking": F.when(smoking.isin(*SMOKING), smoking).otherwise(F.lit(UNKNOWN))}
    for flag in FLAGS:
        out[flag] = F.when(F.col(flag) == 1, F.lit("Yes")).when(F.col(flag) == 0, F.lit("No")).otherwise(F.lit(UNKNOWN))
    return out


def baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants and percentages per characteristic, for everyone and for those with and without GDM.

    One pass over the tables counts participants per combination of all
    categories, of which there are few.  Grouping sets then turn the
    combinations into one count per category, and a participant counts in
    every study group they belong to.
    """
    categories = _characteristics()
    rows = scan(spark, data_dir, "demographics").join(
        scan(spark, data_dir, "glucose_tests").select("participant_id", "diagnosed_gdm"), "participant_id")
    combinations = rows.groupBy(*[c.alias(name) for name, c in categories.items()]).agg(
        F.count(F.lit(1)).alias("All"), F.count_if(gdm()).alias("GDM"), F.count_if(F.col("diagnosed_gdm") == 0).alias("Non-GDM"))
    groups = ["All", "GDM", "Non-GDM"]
    found = combinations.groupingSets([[F.col(name)] for name in categories], *[F.col(name) for name in categories]).agg(
        *[F.sum(g).alias(g) for g in groups])
    # A row of a grouping set has a value in its own column only.
    named = found.select(F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in categories]).alias("characteristic"),
                         F.coalesce(*categories).alias("category"), *groups)
    shown = spark.createDataFrame([(name, c, 0, 0, 0) for name, known in CATEGORIES.items() for c in (*known, UNKNOWN)],
                                  named.schema)
    counts = (named.unionByName(shown).unpivot(["characteristic", "category"], groups, "study_group", "participants")
              .groupBy("characteristic", "category", "study_group").agg(F.sum("participants").alias("participants")))
    size = counts.groupBy("characteristic", "study_group").agg(F.sum("participants").alias("_size"))
    return (counts.join(size, ["characteristic", "study_group"])
            .select("characteristic", "category", "study_group", "participants",
                    F.when(F.col("_size") > 0, F.lit(100.0) * F.col("participants") / F.col("_size")).alias("percent")))


_FLAG_SQL = "CASE {0} WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'Unknown' END"
_CATEGORY_SQL = {
    "ethnicity": f"coalesce({group_label_sql('ethnicity')}, 'Unknown')",
    "bmi": """CASE WHEN bmi_kgm2_v1 IS NULL OR isnan(bmi_kgm2_v1) THEN 'Unknown' WHEN bmi_kgm2_v1 < 18.5 THEN 'Underweight'
              WHEN bmi_kgm2_v1 < 25 THEN 'Normal weight' WHEN bmi_kgm2_v1 < 30 THEN 'Overweight' ELSE 'Obese' END""",
    "smoking": """CASE lower(trim(smoking)) WHEN 'never' THEN 'Never' WHEN 'current' THEN 'Current' WHEN 'ex' THEN 'Ex'
                  ELSE 'Unknown' END""",
} | {flag: _FLAG_SQL.format(flag) for flag in FLAGS}

BASELINE_TABLE_SQL = f"""
WITH people AS (SELECT * FROM demographics JOIN glucose_tests USING (participant_id)),
study AS (
  SELECT 'All' AS study_group, * FROM people UNION ALL SELECT 'GDM', * FROM people WHERE diagnosed_gdm = 1
  UNION ALL SELECT 'Non-GDM', * FROM people WHERE diagnosed_gdm = 0
), falls AS (
  {" UNION ALL ".join(f"SELECT study_group, '{name}' AS characteristic, {sql} AS category FROM study" for name, sql in _CATEGORY_SQL.items())}
), shown AS (
  SELECT DISTINCT characteristic, category FROM falls
  UNION VALUES {", ".join(f"('{name}', '{c}')" for name, known in CATEGORIES.items() for c in (*known, UNKNOWN))}
)
SELECT characteristic, category, g.study_group, count(f.category) AS participants,
       100.0 * count(f.category) / nullif((SELECT count(*) FROM study s WHERE s.study_group = g.study_group), 0) AS percent
FROM shown CROSS JOIN (VALUES ('All'), ('GDM'), ('Non-GDM')) g(study_group)
LEFT JOIN falls f USING (characteristic, category, study_group)
GROUP BY characteristic, category, g.study_group
"""
