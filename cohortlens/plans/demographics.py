"""Demographic and risk-factor analyses, and the participant-level extracts.

GDM means ``diagnosed_gdm = 1``.  Ethnicity text is dirty (case, spaces),
so groups use :func:`cohortlens.functions.group_label`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import div_round, exact, group_label, normalize_text
from cohortlens.operators.aggregates import band_counts, count_by
from cohortlens.operators.changes import add_derived_column, restricted_extract as _restricted
from cohortlens.operators.dedup import distinct_rows, find_duplicates
from cohortlens.operators.joins import join_inner, join_semi
from cohortlens.operators.ordering import sample_k, top_k
from cohortlens.operators.routines import impute_in_band
from cohortlens.operators.windows import dense_rank_by, number_in_place
from cohortlens.plans import sqltext as S
from cohortlens.plans.definitions import gdm, high_risk_pregnancy
from cohortlens.sources import scan
from cohortlens.sources.sinks import owner_only_folder, read_version, restrict_to_owner, write_clustered, write_version
from cohortlens.sources.workspace import job_dir



def _demo_glucose(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_inner(scan(spark, data_dir, "demographics"), scan(spark, data_dir, "glucose_tests"), "participant_id")


def _pct(cond: Column, total: Column | None = None, scale: int = 2, dtype: str = "decimal(10,2)") -> Column:
    return div_round(F.count_if(cond) * 100, total if total is not None else F.count(F.lit(1)), scale).cast(dtype)


def gdm_over30_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all joined participants who are over 30 and have GDM (denominator: everyone)."""
    rows = _demo_glucose(spark, data_dir)
    return rows.agg(_pct((F.col("age_above_30") == 1) & gdm()).alias("percentage_over30_with_gdm"))


GDM_OVER30_SHARE_SQL = f"""
SELECT CAST({S.div_round("100 * count(*) FILTER (WHERE age_above_30 = 1 AND diagnosed_gdm = 1)", "count(*)", 2)}
            AS DECIMAL(10,2)) AS percentage_over30_with_gdm
FROM demographics d JOIN glucose_tests g USING (participant_id)
"""


def gdm_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDM participants per ethnicity group (a count, not a rate)."""
    rows = _demo_glucose(spark, data_dir).where(gdm())
    return count_by(rows, group_label("ethnicity").alias("ethnicity"), name="gdm_count")


GDM_BY_ETHNICITY_SQL = f"""
SELECT {S.group_label('ethnicity')} AS ethnicity, count(*) AS gdm_count
FROM demographics d JOIN glucose_tests g USING (participant_id)
WHERE diagnosed_gdm = 1 GROUP BY 1
"""


def gdm_risk_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within GDM: percent over 30, with BMI 25 or more, with family history and flagged high risk."""
    rows = _demo_glucose(spark, data_dir).where(gdm())
    return rows.agg(
        _pct(F.col("age_above_30") == 1).alias("pct_age_above_30"),
        _pct(F.col("bmi_kgm2_v1") >= 25).alias("pct_high_bmi"),
        _pct(F.col("family_history") == 1).alias("pct_family_history"),
        _pct(F.col("highrisk") == 1).alias("pct_highrisk"))


GDM_RISK_SHARES_SQL = f"""
SELECT CAST({S.div_round("100 * count(*) FILTER (WHERE age_above_30 = 1)", "count(*)", 2)} AS DECIMAL(10,2)) AS pct_age_above_30,
       CAST({S.div_round("100 * count(*) FILTER (WHERE bmi_kgm2_v1 >= 25)", "count(*)", 2)} AS DECIMAL(10,2)) AS pct_high_bmi,
       CAST({S.div_round("100 * count(*) FILTER (WHERE family_history = 1)", "count(*)", 2)} AS DECIMAL(10,2)) AS pct_family_history,
       CAST({S.div_round("100 * count(*) FILTER (WHERE highrisk = 1)", "count(*)", 2)} AS DECIMAL(10,2)) AS pct_highrisk
FROM demographics d JOIN glucose_tests g USING (participant_id) WHERE diagnosed_gdm = 1
"""


def gdm_risk_or_history_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportion (2 dp) of GDM participants flagged high risk or with family history, and that as a percent."""
    rows = _demo_glucose(spark, data_dir).where(gdm())
    hit = F.count_if((F.col("highrisk") == 1) | (F.col("family_history") == 1))
    prop = div_round(hit, F.count(F.lit(1)), 2)
    return rows.agg(prop.cast("decimal(10,2)").alias("proportion_of_history"),
                    F.round(prop * 100, 0).cast("decimal(10,0)").alias("proportion_percentage"))


GDM_RISK_OR_HISTORY_SHARE_SQL = f"""
SELECT CAST(p AS DECIMAL(10,2)) AS proportion_of_history, CAST(round(p * 100, 0) AS DECIMAL(10,0)) AS proportion_percentage
FROM (SELECT {S.div_round("count(*) FILTER (WHERE highrisk = 1 OR family_history = 1)", "count(*)", 2)} AS p
      FROM demographics d JOIN glucose_tests g USING (participant_id) WHERE diagnosed_gdm = 1) t
"""


def ethnicity_age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per ethnicity group and age band (a NULL flag counts as below 30)."""
    d = scan(spark, data_dir, "demographics")
    band = F.when(F.col("age_above_30") == 1, "Above 30").otherwise("Below 30")
    return count_by(d, group_label("ethnicity").alias("ethnicity"), band.alias("age_criteria"), name="participant_count")


ETHNICITY_AGE_BAND_COUNTS_SQL = f"""
SELECT {S.group_label('ethnicity')} AS ethnicity,
       CASE WHEN age_above_30 = 1 THEN 'Above 30' ELSE 'Below 30' END AS age_criteria, count(*) AS participant_count
FROM demographics GROUP BY 1, 2
"""


def ethnicity_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per ethnicity group and known GDM status."""
    rows = _demo_glucose(spark, data_dir).where(F.col("diagnosed_gdm").isin(0, 1))
    status = F.when(gdm(), "GDM").otherwise("Non-GDM")
    return count_by(rows, group_label("ethnicity").alias("ethnicity"), status.alias("diagnosed_gdm_status"),
                    name="total_participant")


ETHNICITY_DIAGNOSIS_COUNTS_SQL = f"""
SELECT {S.group_label('ethnicity')} AS ethnicity, CASE WHEN diagnosed_gdm = 1 THEN 'GDM' ELSE 'Non-GDM' END AS diagnosed_gdm_status,
       count(*) AS total_participant
FROM demographics d JOIN glucose_tests g USING (participant_id) WHERE diagnosed_gdm IN (0, 1) GROUP BY 1, 2
"""


def second_tallest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone sharing the second-highest distinct height (NULL heights are never ranked)."""
    d = scan(spark, data_dir, "demographics").select("participant_id", "height_m")
    ranked = dense_rank_by(d, "height_m", descending=True, name="height_rank", nth=2)
    return ranked.select("participant_id", "height_m", "height_rank")


SECOND_TALLEST_SQL = """
SELECT participant_id, height_m, CAST(2 AS BIGINT) AS height_rank FROM demographics
WHERE height_m = (SELECT height_m FROM (SELECT DISTINCT height_m FROM demographics WHERE height_m IS NOT NULL)
                  ORDER BY height_m DESC LIMIT 1 OFFSET 1)
"""

# BMI band labels at cuts 18.5, 25 and 30; a cut value belongs to the upper band.
BMI_CUTS = (18.5, 25.0, 30.0)
BMI_LABELS = ("Underweight", "Normal weight", "Overweight", "Obese")


def bmi_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per visit-1 BMI band."""
    d = scan(spark, data_dir, "demographics")
    return band_counts(d, "bmi_kgm2_v1", BMI_CUTS, BMI_LABELS, name="patient_count", band="bmi_category")


BMI_BAND_COUNTS_SQL = """
SELECT CASE WHEN bmi_kgm2_v1 < 18.5 THEN 'Underweight' WHEN bmi_kgm2_v1 < 25 THEN 'Normal weight'
            WHEN bmi_kgm2_v1 < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_category, count(*) AS patient_count
FROM demographics WHERE bmi_kgm2_v1 IS NOT NULL GROUP BY 1
"""

BODY_COLUMNS = ("participant_id", "weight_v1", "weight_v3", "weight_change_percent", "abdominal_circumference_v3")


def distinct_body_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``body_compositions`` with repeated rows removed (NULLs compare equal)."""
    return distinct_rows(scan(spark, data_dir, "body_compositions"), list(BODY_COLUMNS))


def top_bmi_visit3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant with the highest visit-3 BMI from deduplicated weights (a top-1, not a sort)."""
    rows = join_inner(distinct_body_compositions(spark, data_dir),
                      scan(spark, data_dir, "demographics"), "participant_id").where(F.col("weight_v3").isNotNull())
    bmi = div_round(exact("weight_v3"), exact("height_m") * exact("height_m"), 0).cast("long")
    scored = rows.select("participant_id", "height_m", "weight_v3", bmi.alias("bmi_v3"))
    return top_k(scored, [F.col("bmi_v3").desc_nulls_last(), F.col("participant_id").asc(), F.col("weight_v3").desc()], 1)


TOP_BMI_VISIT3_SQL = f"""
SELECT participant_id, height_m, weight_v3, CAST({S.div_round('CAST(weight_v3 AS DECIMAL(38,6))',
       'CAST(height_m AS DECIMAL(38,6)) * CAST(height_m AS DECIMAL(38,6))', 0)} AS BIGINT) AS bmi_v3
FROM (SELECT DISTINCT * FROM body_compositions) b JOIN demographics d USING (participant_id)
WHERE weight_v3 IS NOT NULL
ORDER BY bmi_v3 DESC NULLS LAST, participant_id ASC, weight_v3 DESC LIMIT 1
"""


def random_high_risk_sample(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """``k`` high-risk participants drawn uniformly with a repeatable seed."""
    d = scan(spark, data_dir, "demographics").where(F.col("highrisk") == 1)
    return sample_k(d, "participant_id", k, seed).select(
        "participant_id", "ethnicity", F.col("age_above_30").alias("age"), "highrisk")



def high_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the never-NULL ``high_risk_pregnancy`` flag to ``demographics`` and writes the new version."""
    d = add_derived_column(scan(spark, data_dir, "demographics"), "high_risk_pregnancy", high_risk_pregnancy())
    path = f"{job_dir(spark, 'high_risk_flag', data_dir)}/demographics"
    write_version(d, path, version=1)
    return read_version(spark, path, 1).select("participant_id", "high_risk_pregnancy")


HIGH_RISK_FLAG_SQL = """
SELECT participant_id, coalesce(age_above_30 = 1 OR lower(trim(smoking)) IN ('current', 'ex') OR highrisk = 1, false)
       AS high_risk_pregnancy
FROM demographics
"""

# Age bands by the over-30 flag: (flag value, youngest, oldest).
AGE_BANDS = ((0, 18, 30), (1, 31, 50))


def age_imputation(spark: SparkSession, data_dir: str, seed: int = 7, as_of_year: int = 2025) -> DataFrame:
    """Random whole age inside each participant's band and the birth year it implies.

    Ages are drawn from a hash of the id and seed, so they do not depend on
    partitioning.  ``demographics`` is written with the two new columns.
    """
    d = scan(spark, data_dir, "demographics")
    out = impute_in_band(d, "participant_id", "age_above_30", {flag: (lo, hi) for flag, lo, hi in AGE_BANDS},
                         seed, as_of_year)
    path = f"{job_dir(spark, 'age_imputation', data_dir)}/demographics"
    write_version(out, path, version=1)
    return read_version(spark, path, 1).select("participant_id", "age", "birth_year")


def odd_numbered_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows numbered by ascending id (distributed numbering), keeping the odd numbers."""
    d = scan(spark, data_dir, "demographics")
    numbered = number_in_place(d, ["participant_id"], F.col("participant_id"), "odd_row_number")
    return numbered.where(F.col("odd_row_number") % 2 == 1)


ODD_NUMBERED_PARTICIPANTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY participant_id) AS odd_row_number FROM demographics) t
WHERE odd_row_number % 2 = 1
"""


def highest_id_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demographics row with the largest id."""
    return top_k(scan(spark, data_dir, "demographics"), [F.col("participant_id").desc()], 1)


HIGHEST_ID_ROW_SQL = "SELECT * FROM demographics ORDER BY participant_id DESC LIMIT 1"


def id_range_listing(spark: SparkSession, data_dir: str, lo: int = 100, hi: int = 200) -> DataFrame:
    """Distinct ids within ``[lo, hi]``; the range filter reaches the Parquet scan."""
    d = scan(spark, data_dir, "demographics")
    return d.select("participant_id").where(F.col("participant_id").between(lo, hi)).distinct()


ID_RANGE_LISTING_SQL = "SELECT DISTINCT participant_id FROM demographics WHERE participant_id BETWEEN 100 AND 200"


def restricted_extract(spark: SparkSession, data_dir: str, n: int = 100, hide: tuple[str, ...] = ("ethnicity",)) -> DataFrame:
    """The first ``n`` participants by id without the hidden columns.

    The extract is written below a folder that admits only its owner (the
    restricted reader's service account) before the first file is there.
    """
    out = _restricted(scan(spark, data_dir, "demographics"), "participant_id", n, hide)
    folder = f"{job_dir(spark, 'restricted_extract', data_dir)}/restricted"
    owner_only_folder(spark, folder)
    path = f"{folder}/demographics_extract"
    out.write.mode("overwrite").parquet(path)
    restrict_to_owner(spark, path)
    return spark.read.parquet(path)


RESTRICTED_EXTRACT_SQL = """
SELECT * EXCLUDE (ethnicity) FROM demographics ORDER BY participant_id LIMIT 100
"""


def weight_change_by_counselling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean weight change (2 dp) by counselling, after removing repeated body rows."""
    rows = join_inner(distinct_body_compositions(spark, data_dir), scan(spark, data_dir, "demographics"),
                      "participant_id").where(F.col("weight_change_percent").isNotNull()
                                              & F.col("nutritional_counselling").isNotNull())
    return rows.groupBy("nutritional_counselling").agg(
        F.count(F.lit(1)).alias("participant_count"),
        div_round(F.sum(exact("weight_change_percent")), F.count(F.lit(1)), 2).cast("decimal(10,2)")
        .alias("avg_weight_change_percent"))


WEIGHT_CHANGE_BY_COUNSELLING_SQL = f"""
SELECT nutritional_counselling, count(*) AS participant_count,
       CAST({S.div_round('sum(CAST(weight_change_percent AS DECIMAL(38,6)))', 'count(*)', 2)} AS DECIMAL(10,2))
         AS avg_weight_change_percent
FROM (SELECT DISTINCT * FROM body_compositions) b JOIN demographics d USING (participant_id)
WHERE weight_change_percent IS NOT NULL AND nutritional_counselling IS NOT NULL
GROUP BY nutritional_counselling
"""


def miscarriage_habit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among participants who miscarried: percent who smoke currently or drink, and percent known to do neither."""
    p = scan(spark, data_dir, "pregnancy_info")
    lost = p.where((F.col("miscarried") == 1) | (F.col("miscarriage_after_28_weeks") == 1)
                   | (F.col("miscarriage_before_28_weeks") == 1)).select("participant_id")
    rows = join_semi(scan(spark, data_dir, "demographics"), lost, "participant_id")
    uses = (normalize_text("smoking") == "current") | (F.col("alcohol_intake") == 1)
    total = F.count(F.lit(1))
    return rows.agg(total.alias("total_miscarriages"),
                    div_round(F.count_if(uses) * 100, total, 2).cast("decimal(10,2)").alias("pct_using"),
                    div_round(F.count_if(~uses) * 100, total, 2).cast("decimal(10,2)").alias("pct_not_using"))


MISCARRIAGE_HABIT_SHARES_SQL = f"""
SELECT count(*) AS total_miscarriages,
       CAST({S.div_round("100 * count(*) FILTER (WHERE lower(trim(smoking)) = 'current' OR alcohol_intake = 1)", "count(*)", 2)} AS DECIMAL(10,2)) AS pct_using,
       CAST({S.div_round("100 * count(*) FILTER (WHERE NOT (lower(trim(smoking)) = 'current' OR alcohol_intake = 1))", "count(*)", 2)} AS DECIMAL(10,2)) AS pct_not_using
FROM demographics WHERE participant_id IN (
  SELECT participant_id FROM pregnancy_info
  WHERE miscarried = 1 OR miscarriage_after_28_weeks = 1 OR miscarriage_before_28_weeks = 1)
"""


def white_2015_edd(spark: SparkSession, data_dir: str, ethnicity: str = "white", year: int = 2015) -> DataFrame:
    """Participants of one ethnicity with a visit-1 delivery estimate in one year.

    The year test is a date range, so it reaches the Parquet scan as a
    pushed filter.
    """
    d = scan(spark, data_dir, "demographics").where(normalize_text("ethnicity") == ethnicity)
    p = scan(spark, data_dir, "pregnancy_info").where(
        F.col("edd_v1").between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")))
    return join_inner(d, p, "participant_id").select("participant_id", "ethnicity", "edd_v1")


WHITE_2015_EDD_SQL = """
SELECT participant_id, ethnicity, edd_v1 FROM demographics d JOIN pregnancy_info p USING (participant_id)
WHERE lower(trim(ethnicity)) = 'white' AND edd_v1 BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'
"""


def ethnicity_clustered_layout(spark: SparkSession, data_dir: str, probe: str = "Asian") -> DataFrame:
    """Participants per ethnicity group; ``demographics`` is rewritten with one folder per group.

    An equality filter on the group then reads only that group's folder
    (partition pruning), which the probe count checks against this result.
    """
    d = scan(spark, data_dir, "demographics").withColumn("ethnicity_group", group_label("ethnicity"))
    path = f"{job_dir(spark, 'ethnicity_clustered_layout', data_dir)}/demographics_by_ethnicity"
    laid_out = write_clustered(d, ["ethnicity_group"], path, partition=True)
    counts = laid_out.groupBy(F.col("ethnicity_group").alias("ethnicity")).agg(
        F.count("participant_id").alias("participant_count"))
    return counts


ETHNICITY_CLUSTERED_LAYOUT_SQL = f"""
SELECT {S.group_label('ethnicity')} AS ethnicity, count(participant_id) AS participant_count FROM demographics GROUP BY 1
"""


def body_composition_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring more than once in ``body_compositions``; the table is written without repeated rows."""
    b = scan(spark, data_dir, "body_compositions")
    path = f"{job_dir(spark, 'body_composition_dedup', data_dir)}/body_compositions"
    write_version(distinct_rows(b, list(BODY_COLUMNS)), path, version=1)
    return find_duplicates(b, ["participant_id"], "duplicate_count")


BODY_COMPOSITION_DEDUP_SQL = """
SELECT participant_id, count(*) AS duplicate_count FROM body_compositions GROUP BY participant_id HAVING count(*) > 1
"""


def gdm_rate_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ethnicity group: participants with a known diagnosis, those with GDM, and the GDM rate (percent, 2 dp)."""
    rows = _demo_glucose(spark, data_dir).where(F.col("diagnosed_gdm").isin(0, 1))
    n = F.count(F.lit(1))
    return rows.groupBy(group_label("ethnicity").alias("ethnicity")).agg(
        n.alias("participants"), F.count_if(gdm()).alias("gdm_count"),
        div_round(F.count_if(gdm()) * 100, n, 2).cast("decimal(10,2)").alias("gdm_rate_percent"))


GDM_RATE_BY_ETHNICITY_SQL = f"""
SELECT {S.group_label('ethnicity')} AS ethnicity, count(*) AS participants,
       count(*) FILTER (WHERE diagnosed_gdm = 1) AS gdm_count,
       CAST({S.div_round("100 * count(*) FILTER (WHERE diagnosed_gdm = 1)", "count(*)", 2)} AS DECIMAL(10,2)) AS gdm_rate_percent
FROM demographics d JOIN glucose_tests g USING (participant_id) WHERE diagnosed_gdm IN (0, 1) GROUP BY 1
"""


def weight_gain_by_bmi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit-1 BMI band: participants and mean weight gain from visit 1 to 3 in kg (2 dp, exact).

    Repeated body-composition rows are removed first; rows need both weights
    and a visit-1 BMI.
    """
    from cohortlens.functions import bucket_by_thresholds

    rows = join_inner(distinct_body_compositions(spark, data_dir), scan(spark, data_dir, "demographics"),
                      "participant_id").where(F.col("weight_v1").isNotNull() & F.col("weight_v3").isNotNull()
                                              & F.col("bmi_kgm2_v1").isNotNull())
    band = F.element_at(F.array(*[F.lit(x) for x in BMI_LABELS]), bucket_by_thresholds("bmi_kgm2_v1", BMI_CUTS) + 1)
    n = F.count(F.lit(1))
    return rows.groupBy(band.alias("bmi_category")).agg(
        n.alias("participant_count"),
        div_round(F.sum(exact("weight_v3") - exact("weight_v1")), n, 2).cast("decimal(10,2)").alias("avg_weight_gain_kg"))


WEIGHT_GAIN_BY_BMI_BAND_SQL = f"""
SELECT CASE WHEN bmi_kgm2_v1 < 18.5 THEN 'Underweight' WHEN bmi_kgm2_v1 < 25 THEN 'Normal weight'
            WHEN bmi_kgm2_v1 < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_category,
       count(*) AS participant_count,
       CAST({S.div_round('sum(CAST(weight_v3 AS DECIMAL(38,6)) - CAST(weight_v1 AS DECIMAL(38,6)))', 'count(*)', 2)}
            AS DECIMAL(10,2)) AS avg_weight_gain_kg
FROM (SELECT DISTINCT * FROM body_compositions) b JOIN demographics d USING (participant_id)
WHERE weight_v1 IS NOT NULL AND weight_v3 IS NOT NULL AND bmi_kgm2_v1 IS NOT NULL
GROUP BY 1
"""
