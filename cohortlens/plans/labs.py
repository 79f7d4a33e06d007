"""Laboratory and vital-sign analyses: biomarkers, kidney function, blood pressure, pulse.

Ratios are computed on exact decimals (see ``functions.numeric.div_round``)
so values on clinical thresholds classify the same way every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import classify, div_round, exact, group_label, int_div
from cohortlens.operators.aggregates import correlation, count_by, crosstab, spread
from cohortlens.operators.joins import broadcast_if_few, join_inner
from cohortlens.operators.windows import dense_rank_by
from cohortlens.plans import sqltext as S
from cohortlens.plans.definitions import gdm
from cohortlens.sources import scan
from cohortlens.sources.sinks import define_view, materialize
from cohortlens.sources.workspace import job_dir



def percent_change_2dp(old: str, new: str) -> Column:
    """``100 * (new - old) / old`` rounded to 2 dp exactly; NULL when ``old`` is 0 or a side is NULL."""
    return div_round((exact(new) - exact(old)) * 100, exact(old), 2)


def _pct_change_sql(old: str, new: str) -> str:
    return S.div_round(f"(CAST({new} AS DECIMAL(38,6)) - CAST({old} AS DECIMAL(38,6))) * 100", f"CAST({old} AS DECIMAL(38,6))", 2)


def vitd_gdm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation (5 dp) of the vitamin D deficiency flag with the GDM diagnosis."""
    rows = join_inner(scan(spark, data_dir, "biomarkers"), scan(spark, data_dir, "glucose_tests"), "participant_id")
    pearson = correlation(rows, "diagnosed_with_vitd_deficiency", "diagnosed_gdm")
    return pearson.select(F.round("correlation", 5).alias("correlation"))


VITD_GDM_CORRELATION_SQL = """
SELECT round(CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
                  ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END, 5) AS correlation
FROM (SELECT CAST(diagnosed_with_vitd_deficiency AS DOUBLE) AS x, CAST(diagnosed_gdm AS DOUBLE) AS y
      FROM biomarkers b JOIN glucose_tests g USING (participant_id)
      WHERE diagnosed_with_vitd_deficiency IS NOT NULL AND diagnosed_gdm IS NOT NULL) t
"""


def calcium_change_gdm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calcium change from visit 1 to 3 for GDM participants with both values; exposed as view ``gdm_calcium_change``."""
    rows = join_inner(scan(spark, data_dir, "biomarkers"), scan(spark, data_dir, "glucose_tests"), "participant_id")
    out = rows.where(gdm() & F.col("calcium_v1").isNotNull() & F.col("calcium_v3").isNotNull()).select(
        "participant_id", "calcium_v1", "calcium_v3",
        percent_change_2dp("calcium_v1", "calcium_v3").cast("double").alias("calcium_change_percent"))
    return define_view(out, "gdm_calcium_change")


CALCIUM_CHANGE_GDM_SQL = f"""
SELECT participant_id, calcium_v1, calcium_v3, CAST({_pct_change_sql('calcium_v1', 'calcium_v3')} AS DOUBLE) AS calcium_change_percent
FROM biomarkers b JOIN glucose_tests g USING (participant_id)
WHERE diagnosed_gdm = 1 AND calcium_v1 IS NOT NULL AND calcium_v3 IS NOT NULL
"""


def kidney_change_flags(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Creatinine and urine albumin both up by more than ``limit`` percent (albumin change rounded to 2 dp)."""
    k = scan(spark, data_dir, "kidney_function")
    albumin = percent_change_2dp("u_albumin_v1", "u_albumin_v3")
    return (k.select("participant_id", "creatinine_change_percent", albumin.alias("_alb"))
            .where((F.col("creatinine_change_percent") > limit) & (F.col("_alb") > limit))
            .select("participant_id", "creatinine_change_percent", F.col("_alb").cast("double").alias("u_albumin_change_percent")))


KIDNEY_CHANGE_FLAGS_SQL = f"""
SELECT participant_id, creatinine_change_percent, CAST(a AS DOUBLE) AS u_albumin_change_percent
FROM (SELECT participant_id, creatinine_change_percent, {_pct_change_sql('u_albumin_v1', 'u_albumin_v3')} AS a FROM kidney_function) t
WHERE creatinine_change_percent > 20 AND a > 20
"""


def map_integer(systolic: str, diastolic: str) -> Column:
    """Mean arterial pressure ``(2 * diastolic + systolic) / 3`` in integer arithmetic."""
    return int_div(F.col(diastolic) * 2 + F.col(systolic), F.lit(3)).cast("int")


def map_category(m: Column) -> Column:
    """``LOW`` under 70, ``NORMAL`` from 70 to 100, else ``HIGH``."""
    return classify([(m < 70, "LOW"), (m <= 100, "NORMAL")], "HIGH")


def _complete_bp(spark: SparkSession, data_dir: str) -> DataFrame:
    v = scan(spark, data_dir, "vital_signs")
    return v.where(F.col("systolic_bp_v1").isNotNull() & F.col("systolic_bp_v3").isNotNull()
                   & F.col("diastolic_bp_v1").isNotNull() & F.col("diastolic_bp_v3").isNotNull())


def map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per participant with both visits: integer MAPs, categories, exact mean and dense rank of the integer mean."""
    v = _complete_bp(spark, data_dir)
    m1, m3 = map_integer("systolic_bp_v1", "diastolic_bp_v1"), map_integer("systolic_bp_v3", "diastolic_bp_v3")
    exact_sum = F.col("diastolic_bp_v1") * 2 + F.col("systolic_bp_v1") + F.col("diastolic_bp_v3") * 2 + F.col("systolic_bp_v3")
    rows = v.select("participant_id", m1.alias("map_v1"), m3.alias("map_v3"),
                    div_round(exact_sum, F.lit(6), 2).cast("decimal(12,2)").alias("map_avg"))
    rows = rows.withColumn("_mean_int", int_div(F.col("map_v1") + F.col("map_v3"), F.lit(2)))
    ranked = dense_rank_by(rows, "_mean_int", descending=True, name="map_rank")
    return ranked.select("participant_id", "map_v1", "map_v3", map_category(F.col("map_v1")).alias("map_category_v1"),
                         map_category(F.col("map_v3")).alias("map_category_v3"), "map_avg", "map_rank")


def map_materialized_report(spark: SparkSession, data_dir: str, refresh: bool = True) -> DataFrame:
    """The MAP report stored as a table that is rebuilt only on refresh."""
    path = f"{job_dir(spark, 'map_materialized_report', data_dir)}/map_report"
    return materialize(spark, lambda: map_report(spark, data_dir), path, refresh=refresh)


_MAP_SQL_BASE = """
  SELECT participant_id, CAST((2 * diastolic_bp_v1 + systolic_bp_v1) // 3 AS INTEGER) AS map_v1,
         CAST((2 * diastolic_bp_v3 + systolic_bp_v3) // 3 AS INTEGER) AS map_v3,
         2 * diastolic_bp_v1 + systolic_bp_v1 + 2 * diastolic_bp_v3 + systolic_bp_v3 AS s
  FROM vital_signs WHERE systolic_bp_v1 IS NOT NULL AND systolic_bp_v3 IS NOT NULL
    AND diastolic_bp_v1 IS NOT NULL AND diastolic_bp_v3 IS NOT NULL
"""


def _map_cat_sql(c: str) -> str:
    return f"CASE WHEN {c} < 70 THEN 'LOW' WHEN {c} <= 100 THEN 'NORMAL' ELSE 'HIGH' END"


MAP_MATERIALIZED_REPORT_SQL = f"""
SELECT participant_id, map_v1, map_v3, {_map_cat_sql('map_v1')} AS map_category_v1, {_map_cat_sql('map_v3')} AS map_category_v3,
       CAST({S.div_round('s', '6', 2)} AS DECIMAL(12,2)) AS map_avg,
       dense_rank() OVER (ORDER BY (map_v1 + map_v3) // 2 DESC) AS map_rank
FROM ({_MAP_SQL_BASE}) t
"""


def map_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per pair of visit-1 and visit-3 MAP categories."""
    v = _complete_bp(spark, data_dir)
    c1 = map_category(map_integer("systolic_bp_v1", "diastolic_bp_v1"))
    c3 = map_category(map_integer("systolic_bp_v3", "diastolic_bp_v3"))
    return count_by(v, c1.alias("map_category_v1"), c3.alias("map_category_v3"), name="patient_count")


MAP_CATEGORY_TRANSITIONS_SQL = f"""
SELECT {_map_cat_sql('map_v1')} AS map_category_v1, {_map_cat_sql('map_v3')} AS map_category_v3, count(*) AS patient_count
FROM ({_MAP_SQL_BASE}) t GROUP BY 1, 2
"""


def map_by_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP per visit as diastolic plus a third of the pulse pressure, in integers."""
    v = scan(spark, data_dir, "vital_signs")

    def m(s: str, d: str):
        return (F.col(d) + int_div(F.col(s) - F.col(d), F.lit(3))).cast("int")

    return v.select("participant_id", m("systolic_bp_v1", "diastolic_bp_v1").alias("mapv1"),
                    m("systolic_bp_v3", "diastolic_bp_v3").alias("mapv3"))


MAP_BY_VISIT_SQL = """
SELECT participant_id,
       CAST(diastolic_bp_v1 + CASE WHEN systolic_bp_v1 - diastolic_bp_v1 < 0 THEN -((diastolic_bp_v1 - systolic_bp_v1) // 3)
            ELSE (systolic_bp_v1 - diastolic_bp_v1) // 3 END AS INTEGER) AS mapv1,
       CAST(diastolic_bp_v3 + CASE WHEN systolic_bp_v3 - diastolic_bp_v3 < 0 THEN -((diastolic_bp_v3 - systolic_bp_v3) // 3)
            ELSE (systolic_bp_v3 - diastolic_bp_v3) // 3 END AS INTEGER) AS mapv3
FROM vital_signs
"""


def gdm_anaemia_count(spark: SparkSession, data_dir: str, hb_v1_below: float = 11.0, hb_v3_below: float = 10.5) -> DataFrame:
    """GDM participants anaemic at visit 1 or visit 3."""
    rows = join_inner(scan(spark, data_dir, "biomarkers"), scan(spark, data_dir, "glucose_tests"), "participant_id")
    anaemic = (F.col("hb_v1") < hb_v1_below) | (F.col("hb_v3") < hb_v3_below)
    return rows.agg(F.count_if(gdm() & anaemic).alias("participants_with_gdm_and_anaemia"))


GDM_ANAEMIA_COUNT_SQL = """
SELECT count(*) FILTER (WHERE diagnosed_gdm = 1 AND (hb_v1 < 11.0 OR hb_v3 < 10.5)) AS participants_with_gdm_and_anaemia
FROM biomarkers b JOIN glucose_tests g USING (participant_id)
"""


def pulse_jump(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Pulse differing by more than ``limit`` beats per minute between visits 1 and 3."""
    v = scan(spark, data_dir, "vital_signs")
    diff = F.abs(F.col("pulse_v3") - F.col("pulse_v1")).cast("int")
    return (v.select("participant_id", "pulse_v1", "pulse_v3", diff.alias("pulse_diff"))
            .where(F.col("pulse_diff") > limit).withColumn("outlier_status", F.lit("Outlier")))


PULSE_JUMP_SQL = """
SELECT participant_id, pulse_v1, pulse_v3, CAST(abs(pulse_v3 - pulse_v1) AS INTEGER) AS pulse_diff, 'Outlier' AS outlier_status
FROM vital_signs WHERE abs(pulse_v3 - pulse_v1) > 20
"""


def alt_outliers_supplemented(spark: SparkSession, data_dir: str, lo: float = 5.9, hi: float = 97.1) -> DataFrame:
    """Participants on vitamin D supplements whose ALT change lies outside ``[lo, hi]``."""
    b = scan(spark, data_dir, "biomarkers")
    return (b.where((F.col("vitd_supplements") == 1) & ((F.col("alt_change_percent") < lo) | (F.col("alt_change_percent") > hi)))
            .select("participant_id", "alt_change_percent", "vitd_supplements"))


ALT_OUTLIERS_SUPPLEMENTED_SQL = """
SELECT participant_id, alt_change_percent, vitd_supplements FROM biomarkers
WHERE vitd_supplements = 1 AND (alt_change_percent < 5.9 OR alt_change_percent > 97.1)
"""


def urine_creatinine_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of visit-1 urine creatinine, 2 dp."""
    k = scan(spark, data_dir, "kidney_function")
    return spread(k, "u_creatinine_v1").select(F.round("stddev", 2).cast("decimal(12,2)").alias("stddev_u_creatinine_v1"))


URINE_CREATININE_SPREAD_SQL = """
SELECT CAST(round(stddev_samp(u_creatinine_v1), 2) AS DECIMAL(12,2)) AS stddev_u_creatinine_v1 FROM kidney_function
"""


def haemoglobin_change_vs_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haemoglobin change per participant beside the mean change of their ethnicity group, both whole numbers.

    The group mean is a partial aggregate joined back (not a window), so a
    large ethnicity group is not gathered into one task.
    """
    rows = join_inner(scan(spark, data_dir, "demographics"), scan(spark, data_dir, "biomarkers"), "participant_id")
    rows = rows.where(F.col("hb_v1").isNotNull() & F.col("hb_v3").isNotNull()).select(
        "participant_id", group_label("ethnicity").alias("ethnicity"), "hb_v1", "hb_v3",
        (exact("hb_v3") - exact("hb_v1")).alias("_change"))
    means = rows.groupBy(F.col("ethnicity").alias("_group")).agg(
        div_round(F.sum("_change"), F.count(F.lit(1)), 0).cast("int").alias("avg_hb_change_per_ethnicity"))
    return (rows.join(broadcast_if_few(means), F.col("ethnicity").eqNullSafe(F.col("_group")), "left")
            .select("participant_id", "ethnicity", "hb_v1", "hb_v3",
                    F.round(F.col("_change"), 0).cast("int").alias("hb_change"), "avg_hb_change_per_ethnicity"))


HAEMOGLOBIN_CHANGE_VS_ETHNICITY_SQL = f"""
WITH r AS (
  SELECT participant_id, {S.group_label('ethnicity')} AS ethnicity, hb_v1, hb_v3,
         CAST(hb_v3 AS DECIMAL(38,6)) - CAST(hb_v1 AS DECIMAL(38,6)) AS c
  FROM demographics d JOIN biomarkers b USING (participant_id) WHERE hb_v1 IS NOT NULL AND hb_v3 IS NOT NULL),
m AS (SELECT ethnicity, CAST({S.div_round('sum(c)', 'count(*)', 0)} AS INTEGER) AS a FROM r GROUP BY ethnicity)
SELECT participant_id, r.ethnicity, hb_v1, hb_v3, CAST(round(c, 0) AS INTEGER) AS hb_change, a AS avg_hb_change_per_ethnicity
FROM r LEFT JOIN m ON r.ethnicity IS NOT DISTINCT FROM m.ethnicity
"""


def vitd_drop(spark: SparkSession, data_dir: str, over_percent: int = 50) -> DataFrame:
    """Vitamin D falling by more than ``over_percent`` percent; filtered unrounded, shown to 2 dp."""
    b = scan(spark, data_dir, "biomarkers").where(
        F.col("vitd_25ohd_v1").isNotNull() & F.col("vitd_25ohd_v3").isNotNull() & (F.col("vitd_25ohd_v1") != 0))
    v1, v3 = exact("vitd_25ohd_v1"), exact("vitd_25ohd_v3")
    # drop > limit  <=>  100 * (v1 - v3) - limit * v1 has the sign of v1 (exact, no division).
    over = ((v1 - v3) * 100 - v1 * over_percent) * F.signum(v1) > 0
    return b.where(over).select("participant_id", "vitd_25ohd_v1", "vitd_25ohd_v3",
                                div_round((v1 - v3) * 100, v1, 2).cast("double").alias("percentage_drop"))


VITD_DROP_SQL = f"""
SELECT participant_id, vitd_25ohd_v1, vitd_25ohd_v3,
       CAST({S.div_round('(CAST(vitd_25ohd_v1 AS DECIMAL(38,6)) - CAST(vitd_25ohd_v3 AS DECIMAL(38,6))) * 100', 'CAST(vitd_25ohd_v1 AS DECIMAL(38,6))', 2)} AS DOUBLE) AS percentage_drop
FROM biomarkers
WHERE vitd_25ohd_v1 IS NOT NULL AND vitd_25ohd_v3 IS NOT NULL AND vitd_25ohd_v1 <> 0
  AND ((CAST(vitd_25ohd_v1 AS DECIMAL(38,6)) - CAST(vitd_25ohd_v3 AS DECIMAL(38,6))) * 100
       - CAST(vitd_25ohd_v1 AS DECIMAL(38,6)) * 50) * sign(vitd_25ohd_v1) > 0
"""


def hypertension_status(systolic: str = "systolic_bp_v3", diastolic: str = "diastolic_bp_v3") -> Column:
    """Blood-pressure category, first match; NULL pressures fall to normal."""
    s, d = F.col(systolic), F.col(diastolic)
    return classify([
        ((d > 120) | (s > 180), "5. Hypertension_crisis"),
        ((d >= 90) | (s >= 140), "4. Hypertension_stage2"),
        ((d >= 80) | (s >= 130), "3. Hypertension_stage1"),
        (s >= 120, "2. Elevated"),
    ], "1. Normal")


def preeclampsia_bp_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-eclampsia counts against the visit-3 blood-pressure category (one conditional count per flag value)."""
    rows = join_inner(scan(spark, data_dir, "vital_signs"), scan(spark, data_dir, "maternal_health_info"), "participant_id")
    rows = rows.withColumn("hypertension_status", hypertension_status())
    return crosstab(rows, "hypertension_status", "pre_eclampsia",
                    {"preeclampsia_count": 1, "non_preeclampsia_count": 0})


PREECLAMPSIA_BP_CROSSTAB_SQL = """
SELECT CASE WHEN diastolic_bp_v3 > 120 OR systolic_bp_v3 > 180 THEN '5. Hypertension_crisis'
            WHEN diastolic_bp_v3 >= 90 OR systolic_bp_v3 >= 140 THEN '4. Hypertension_stage2'
            WHEN diastolic_bp_v3 >= 80 OR systolic_bp_v3 >= 130 THEN '3. Hypertension_stage1'
            WHEN systolic_bp_v3 >= 120 THEN '2. Elevated' ELSE '1. Normal' END AS hypertension_status,
       count(*) FILTER (WHERE pre_eclampsia = 1) AS preeclampsia_count,
       count(*) FILTER (WHERE pre_eclampsia = 0) AS non_preeclampsia_count
FROM vital_signs v JOIN maternal_health_info m USING (participant_id) GROUP BY 1
"""


def bp_change_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean change in systolic and diastolic pressure from visit 1 to 3 (2 dp, exact) by known GDM status.

    Over participants with all four pressures and a known diagnosis.
    """
    rows = join_inner(_complete_bp(spark, data_dir), scan(spark, data_dir, "glucose_tests"), "participant_id")
    rows = rows.where(F.col("diagnosed_gdm").isin(0, 1))
    n = F.count(F.lit(1))
    return rows.groupBy(F.when(gdm(), "GDM").otherwise("Non-GDM").alias("gdm_status")).agg(
        n.alias("participants"),
        div_round(F.sum(F.col("systolic_bp_v3") - F.col("systolic_bp_v1")), n, 2).cast("decimal(10,2)").alias("avg_systolic_change"),
        div_round(F.sum(F.col("diastolic_bp_v3") - F.col("diastolic_bp_v1")), n, 2).cast("decimal(10,2)").alias("avg_diastolic_change"))


BP_CHANGE_BY_DIAGNOSIS_SQL = f"""
SELECT CASE WHEN diagnosed_gdm = 1 THEN 'GDM' ELSE 'Non-GDM' END AS gdm_status, count(*) AS participants,
       CAST({S.div_round('sum(systolic_bp_v3 - systolic_bp_v1)', 'count(*)', 2)} AS DECIMAL(10,2)) AS avg_systolic_change,
       CAST({S.div_round('sum(diastolic_bp_v3 - diastolic_bp_v1)', 'count(*)', 2)} AS DECIMAL(10,2)) AS avg_diastolic_change
FROM vital_signs JOIN glucose_tests USING (participant_id)
WHERE systolic_bp_v1 IS NOT NULL AND systolic_bp_v3 IS NOT NULL AND diastolic_bp_v1 IS NOT NULL
  AND diastolic_bp_v3 IS NOT NULL AND diagnosed_gdm IN (0, 1)
GROUP BY 1
"""
