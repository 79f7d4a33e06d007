"""Pregnancy timeline, delivery and newborn analyses.

Dates are plain ``date`` columns; day counts use ``datediff`` and shifts
``date_add``, so no time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import (
    calendar_name, classify, date_parts, days_between, div_round, exact, is_weekend, shift_date,
    weeks_days_to_days,
)
from cohortlens.operators.aggregates import composite_score, count_by, most_common
from cohortlens.operators.joins import broadcast_if_few, date_offset_pairs, join_inner, join_semi
from cohortlens.operators.routines import cohort_outcomes
from cohortlens.operators.dedup import find_duplicates
from cohortlens.operators.ordering import top_k
from cohortlens.operators.windows import number_rows, running_total
from cohortlens.plans import sqltext as S
from cohortlens.plans.definitions import gdm
from cohortlens.sources import scan
from cohortlens.sources.paging import read_page, write_pages
from cohortlens.sources.sinks import define_view, session_snapshot, write_interleaved
from cohortlens.sources.workspace import job_dir



def forms_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per year of signing the consent form (NULL dates form one group)."""
    t = scan(spark, data_dir, "documentation_track")
    year, _ = date_parts("date_form_signed")
    return count_by(t, year.alias("year_signed"), name="number_of_participants")


FORMS_PER_YEAR_SQL = """
SELECT CAST(year(date_form_signed) AS INTEGER) AS year_signed, count(*) AS number_of_participants
FROM documentation_track GROUP BY 1
"""


def forms_per_month_2015(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Consent forms signed per month of one year; the year is a date range pushed to the scan."""
    t = scan(spark, data_dir, "documentation_track").where(
        F.col("date_form_signed").between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")))
    y, m = date_parts("date_form_signed")
    return count_by(t, y.alias("year"), m.alias("month"), name="participants_count")


FORMS_PER_MONTH_2015_SQL = """
SELECT CAST(year(date_form_signed) AS INTEGER) AS year, CAST(month(date_form_signed) AS INTEGER) AS month,
       count(*) AS participants_count
FROM documentation_track WHERE date_form_signed BETWEEN DATE '2015-01-01' AND DATE '2015-12-31' GROUP BY 1, 2
"""


def gestational_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-1 gestational age in days from ``weeks+days`` text; exposed as view ``gestational_age_days``."""
    p = scan(spark, data_dir, "pregnancy_info")
    out = p.select("participant_id", "gestational_age_v1", weeks_days_to_days("gestational_age_v1").alias("gestational_days"))
    return define_view(out, "gestational_age_days")


GESTATIONAL_AGE_DAYS_SQL = """
SELECT participant_id, gestational_age_v1,
       CAST(7 * coalesce(TRY_CAST(nullif(trim(split_part(coalesce(gestational_age_v1, ''), '+', 1)), '') AS INTEGER), 0)
            + coalesce(TRY_CAST(nullif(trim(split_part(coalesce(gestational_age_v1, ''), '+', 2)), '') AS INTEGER), 0)
            AS INTEGER) AS gestational_days
FROM pregnancy_info
"""


def edd_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants per month name of the visit-1 delivery estimate, across years."""
    p = scan(spark, data_dir, "pregnancy_info")
    return count_by(p, calendar_name("edd_v1", "month").alias("edd_month_name"), name="total_participants")


EDD_MONTH_COUNTS_SQL = """
SELECT strftime(edd_v1, '%B') AS edd_month_name, count(*) AS total_participants FROM pregnancy_info GROUP BY 1
"""


def edd_next_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs whose first delivery estimate is one day after the second's (an equi-join on the shifted date)."""
    p = scan(spark, data_dir, "pregnancy_info")
    return date_offset_pairs(p, "participant_id", "edd_v1", 1,
                             ["participant_1", "estimated_delivery_date_1", "participant_2", "estimated_delivery_date_2"])


EDD_NEXT_DAY_PAIRS_SQL = """
SELECT a.participant_id AS participant_1, a.edd_v1 AS estimated_delivery_date_1,
       b.participant_id AS participant_2, b.edd_v1 AS estimated_delivery_date_2
FROM pregnancy_info a JOIN pregnancy_info b ON a.edd_v1 = b.edd_v1 + INTERVAL 1 DAY
"""


def shared_edd_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose non-NULL delivery estimate occurs in more than one row."""
    p = scan(spark, data_dir, "pregnancy_info").where(F.col("edd_v1").isNotNull())
    shared = find_duplicates(p, ["edd_v1"], "_n").select("edd_v1")
    return join_semi(p.select("participant_id", "edd_v1"), broadcast_if_few(shared), "edd_v1").select("participant_id", "edd_v1")


SHARED_EDD_PARTICIPANTS_SQL = """
SELECT participant_id, edd_v1 FROM pregnancy_info
WHERE edd_v1 IN (SELECT edd_v1 FROM pregnancy_info WHERE edd_v1 IS NOT NULL GROUP BY edd_v1 HAVING count(*) > 1)
"""


def conception_dates(spark: SparkSession, data_dir: str, days: int = 266) -> DataFrame:
    """Estimated conception date: the ultrasound delivery estimate less ``days``."""
    t = scan(spark, data_dir, "documentation_track")
    return t.select("participant_id", "us_edd", shift_date("us_edd", -days).alias("conception_date"))


CONCEPTION_DATES_SQL = """
SELECT participant_id, us_edd, CAST(us_edd - INTERVAL 266 DAY AS DATE) AS conception_date FROM documentation_track
"""


def busiest_signing_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the most distinct signers (ties to the first name in binary order)."""
    t = scan(spark, data_dir, "documentation_track").where(F.col("date_form_signed").isNotNull())
    per_day = t.groupBy(calendar_name("date_form_signed", "day").alias("day_of_the_week")).agg(
        F.count_distinct("participant_id").alias("unique_participants"))
    return top_k(per_day, [F.col("unique_participants").desc(), F.col("day_of_the_week").asc()], 1)


BUSIEST_SIGNING_WEEKDAY_SQL = """
SELECT strftime(date_form_signed, '%A') AS day_of_the_week, count(DISTINCT participant_id) AS unique_participants
FROM documentation_track WHERE date_form_signed IS NOT NULL
GROUP BY 1 ORDER BY unique_participants DESC, day_of_the_week COLLATE "C" ASC LIMIT 1
"""


def _preg_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_inner(scan(spark, data_dir, "pregnancy_info"), scan(spark, data_dir, "documentation_track"), "participant_id")


def edd_discrepancy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-1 delivery estimate less the ultrasound estimate, in days."""
    rows = _preg_docs(spark, data_dir)
    return rows.select("participant_id", "edd_v1", "us_edd", days_between("edd_v1", "us_edd").alias("days_difference"))


EDD_DISCREPANCY_DAYS_SQL = """
SELECT participant_id, edd_v1, us_edd, CAST(edd_v1 - us_edd AS INTEGER) AS days_difference
FROM pregnancy_info JOIN documentation_track USING (participant_id)
"""


def edd_disagreement_10d(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Ultrasound and visit-1 estimates more than ``days`` apart either way."""
    rows = _preg_docs(spark, data_dir)
    diff = days_between("us_edd", "edd_v1")
    return (rows.select("participant_id", "us_edd", "edd_v1", diff.alias("date_diff_usedd_lmpedd"))
            .where(F.abs("date_diff_usedd_lmpedd") > days))


EDD_DISAGREEMENT_10D_SQL = """
SELECT participant_id, us_edd, edd_v1, CAST(us_edd - edd_v1 AS INTEGER) AS date_diff_usedd_lmpedd
FROM pregnancy_info JOIN documentation_track USING (participant_id) WHERE abs(us_edd - edd_v1) > 10
"""

# Follow-up visits before the estimated delivery date, in weeks.
VISIT_WEEKS_BEFORE_EDD = (40, 26, 12)


def visit_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up visit dates at 40, 26 and 12 weeks before the delivery estimate."""
    p = scan(spark, data_dir, "pregnancy_info")
    visits = [shift_date("edd_v1", -7 * w).alias(f"visit_{i + 1}_date") for i, w in enumerate(VISIT_WEEKS_BEFORE_EDD)]
    return p.select("participant_id", "edd_v1", *visits)


VISIT_SCHEDULE_SQL = """
SELECT participant_id, edd_v1, CAST(edd_v1 - INTERVAL 280 DAY AS DATE) AS visit_1_date,
       CAST(edd_v1 - INTERVAL 182 DAY AS DATE) AS visit_2_date, CAST(edd_v1 - INTERVAL 84 DAY AS DATE) AS visit_3_date
FROM pregnancy_info
"""


def weekend_edd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery estimates falling on a weekend, with the lower-case day name."""
    p = scan(spark, data_dir, "pregnancy_info")
    return p.where(is_weekend("edd_v1")).select("participant_id", F.lower(calendar_name("edd_v1", "day")).alias("day_name"))


WEEKEND_EDD_SQL = """
SELECT participant_id, lower(strftime(edd_v1, '%A')) AS day_name FROM pregnancy_info WHERE dayofweek(edd_v1) IN (0, 6)
"""


def caesarean_gdm_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all joined participants with a caesarean and GDM, and with a caesarean without GDM."""
    rows = join_inner(scan(spark, data_dir, "maternal_health_info"), scan(spark, data_dir, "glucose_tests"), "participant_id")
    c = F.col("caesarean") == 1
    total = F.count(F.lit(1))
    no_gdm = (F.col("diagnosed_gdm") == 0) | F.col("diagnosed_gdm").isNull()
    return rows.agg(div_round(F.count_if(c & gdm()) * 100, total, 2).cast("decimal(10,2)").alias("pct_caesarean_with_gdm"),
                    div_round(F.count_if(c & no_gdm) * 100, total, 2).cast("decimal(10,2)").alias("pct_caesarean_without_gdm"))


CAESAREAN_GDM_SHARES_SQL = f"""
SELECT CAST({S.div_round("100 * count(*) FILTER (WHERE caesarean = 1 AND diagnosed_gdm = 1)", "count(*)", 2)} AS DECIMAL(10,2)) AS pct_caesarean_with_gdm,
       CAST({S.div_round("100 * count(*) FILTER (WHERE caesarean = 1 AND (diagnosed_gdm = 0 OR diagnosed_gdm IS NULL))", "count(*)", 2)} AS DECIMAL(10,2)) AS pct_caesarean_without_gdm
FROM maternal_health_info JOIN glucose_tests USING (participant_id)
"""


def apgar_condition(col: str) -> Column:
    """``Critical`` at 3 or less, ``Low`` from 4 to 6, ``Normal`` otherwise."""
    return classify([(F.col(col) <= 3, "Critical"), (F.col(col) <= 6, "Low")], "Normal")


def apgar_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newborns recovering from a critical 1-minute Apgar to a normal 3-minute one, numbered by recovery order."""
    i = scan(spark, data_dir, "infant_outcomes").where((F.col("apgar_1_min") <= 3) & (F.col("apgar_3_min") >= 7))
    rows = i.select("participant_id", "apgar_1_min", "apgar_3_min", apgar_condition("apgar_1_min").alias("apgar_1_condition"),
                    apgar_condition("apgar_3_min").alias("apgar_3_condition"))
    return number_rows(rows, [F.col("apgar_1_min").asc(), F.col("apgar_3_min").desc(), F.col("participant_id").asc()],
                       "recovery_order")


APGAR_RECOVERY_SQL = """
SELECT participant_id, apgar_1_min, apgar_3_min,
       CASE WHEN apgar_1_min <= 3 THEN 'Critical' WHEN apgar_1_min <= 6 THEN 'Low' ELSE 'Normal' END AS apgar_1_condition,
       CASE WHEN apgar_3_min <= 3 THEN 'Critical' WHEN apgar_3_min <= 6 THEN 'Low' ELSE 'Normal' END AS apgar_3_condition,
       row_number() OVER (ORDER BY apgar_1_min ASC, apgar_3_min DESC, participant_id ASC) AS recovery_order
FROM infant_outcomes WHERE apgar_1_min <= 3 AND apgar_3_min >= 7
"""


def newborns_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newborns with an Apgar score under 7 at either time or a birth weight under 2.5 kg."""
    i = scan(spark, data_dir, "infant_outcomes")
    return (i.where((F.col("apgar_1_min") < 7) | (F.col("apgar_3_min") < 7) | (F.col("birth_weight") < 2.5))
            .select("participant_id", "apgar_1_min", "apgar_3_min", "birth_weight"))


NEWBORNS_AT_RISK_SQL = """
SELECT participant_id, apgar_1_min, apgar_3_min, birth_weight FROM infant_outcomes
WHERE apgar_1_min < 7 OR apgar_3_min < 7 OR birth_weight < 2.5
"""


def neonatal_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean composite newborn risk score (0-6, 3 dp) by maternal GDM status."""
    rows = join_inner(scan(spark, data_dir, "infant_outcomes"), scan(spark, data_dir, "glucose_tests"), "participant_id")
    rows = rows.where(F.col("diagnosed_gdm").isNotNull())
    score = composite_score([F.col("apgar_1_min") < 7, F.col("apgar_3_min") < 7, F.col("birth_weight") < 2.5,
                             F.col("birth_injury_fracture"), F.col("fetal_hypoglycaemia"), F.col("fetal_jaundice")])
    status = F.when(gdm(), "GDM").otherwise("Non-GDM")
    return rows.groupBy(status.alias("gdm_status")).agg(
        F.count(F.lit(1)).alias("total_infants"),
        div_round(F.sum(score), F.count(F.lit(1)), 3).cast("decimal(10,3)").alias("avg_composite_score"))


NEONATAL_RISK_SCORE_SQL = f"""
SELECT CASE WHEN diagnosed_gdm = 1 THEN 'GDM' ELSE 'Non-GDM' END AS gdm_status, count(*) AS total_infants,
       CAST({S.div_round('''sum(coalesce(CAST(apgar_1_min < 7 AS INTEGER), 0) + coalesce(CAST(apgar_3_min < 7 AS INTEGER), 0)
         + coalesce(CAST(birth_weight < 2.5 AS INTEGER), 0) + coalesce(birth_injury_fracture, 0)
         + coalesce(fetal_hypoglycaemia, 0) + coalesce(fetal_jaundice, 0))''', 'count(*)', 3)} AS DECIMAL(10,3)) AS avg_composite_score
FROM infant_outcomes JOIN glucose_tests USING (participant_id) WHERE diagnosed_gdm IS NOT NULL GROUP BY 1
"""


def post_term_days_late(spark: SparkSession, data_dir: str, term_weeks: int = 40) -> DataFrame:
    """Deliveries after ``term_weeks`` and the days late, ``(weeks - term) * 7`` rounded half to even."""
    p = scan(spark, data_dir, "pregnancy_info").where(F.col("ga_delivery") > term_weeks)
    late = F.bround((exact("ga_delivery") - term_weeks) * 7, 0).cast("long")
    return p.select("participant_id", "ga_delivery", late.alias("days_delayed"))


POST_TERM_DAYS_LATE_SQL = """
SELECT participant_id, ga_delivery, CAST(round_even((CAST(ga_delivery AS DECIMAL(38,6)) - 40) * 7, 0) AS BIGINT) AS days_delayed
FROM pregnancy_info WHERE ga_delivery > 40
"""


def gestation_at_delivery_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gestational age at delivery (2 dp) for participants with and without GDM."""
    rows = join_inner(scan(spark, data_dir, "pregnancy_info"), scan(spark, data_dir, "glucose_tests"), "participant_id")
    rows = rows.where(F.col("diagnosed_gdm").isin(0, 1))
    status = F.when(gdm(), "GDM").otherwise("Non-GDM")
    return rows.groupBy(status.alias("gdm_status")).agg(
        div_round(F.sum(exact("ga_delivery")), F.count("ga_delivery"), 2).cast("decimal(10,2)").alias("avg_gestational_age_weeks"))


GESTATION_AT_DELIVERY_BY_DIAGNOSIS_SQL = f"""
SELECT CASE WHEN diagnosed_gdm = 1 THEN 'GDM' ELSE 'Non-GDM' END AS gdm_status,
       CAST({S.div_round('sum(CAST(ga_delivery AS DECIMAL(38,6)))', 'count(ga_delivery)', 2)} AS DECIMAL(10,2)) AS avg_gestational_age_weeks
FROM pregnancy_info JOIN glucose_tests USING (participant_id) WHERE diagnosed_gdm IN (0, 1) GROUP BY 1
"""

# Delivery-date estimation methods and their spelled-out names.
EDD_METHOD_NAMES = {"crl": "Crown-Rump Length", "bpd": "Biparietal Diameter"}


def edd_method_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimation method spelled out (CRL, BPD), NULL as ``Unknown``; exposed as view ``edd_method_labels``."""
    p = scan(spark, data_dir, "pregnancy_info")
    key = F.lower(F.trim("edd_estimation_method"))
    label = classify([(F.col("edd_estimation_method").isNull(), "Unknown")]
                     + [(key == k, v) for k, v in EDD_METHOD_NAMES.items()], F.col("edd_estimation_method"))
    return define_view(p.select("participant_id", label.alias("edd_estimation_method")), "edd_method_labels")


EDD_METHOD_LABELS_SQL = """
SELECT participant_id, CASE WHEN edd_estimation_method IS NULL THEN 'Unknown'
  WHEN lower(trim(edd_estimation_method)) = 'crl' THEN 'Crown-Rump Length'
  WHEN lower(trim(edd_estimation_method)) = 'bpd' THEN 'Biparietal Diameter' ELSE edd_estimation_method END AS edd_estimation_method
FROM pregnancy_info
"""


def common_anaesthesia(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent anaesthesia at delivery, leaving out NULL and ``No``."""
    m = scan(spark, data_dir, "maternal_health_info")
    return most_common(m, "epidural_spinal", exclude=F.col("epidural_spinal") == "No", name="common_type_of_anaesthesia")


COMMON_ANAESTHESIA_SQL = """
SELECT epidural_spinal AS common_type_of_anaesthesia FROM maternal_health_info
WHERE epidural_spinal IS NOT NULL AND epidural_spinal <> 'No'
GROUP BY epidural_spinal ORDER BY count(*) DESC, epidural_spinal COLLATE "C" ASC LIMIT 1
"""


def gdm_birth_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and current diabetes status with birth outcomes for every GDM participant.

    One four-table join over all GDM participants at once (the set-based
    form of calling a per-participant function for each of them).
    """
    cohort = scan(spark, data_dir, "glucose_tests").where(gdm()).select("participant_id", "diagnosed_gdm")
    rows = cohort_outcomes(cohort, [
        scan(spark, data_dir, "pregnancy_info").select("participant_id", "still_birth"),
        scan(spark, data_dir, "infant_outcomes").select("participant_id", "birth_weight", "apgar_1_min", "apgar_3_min"),
        scan(spark, data_dir, "screening").select("participant_id", "previous_gdm")])
    return rows.select("participant_id", "previous_gdm", F.col("diagnosed_gdm").alias("current_gdm"), "birth_weight",
                       F.col("apgar_1_min").alias("apgar1"), F.col("apgar_3_min").alias("apgar3"), "still_birth")


GDM_BIRTH_OUTCOMES_SQL = """
SELECT g.participant_id, s.previous_gdm, g.diagnosed_gdm AS current_gdm, i.birth_weight, i.apgar_1_min AS apgar1,
       i.apgar_3_min AS apgar3, p.still_birth
FROM glucose_tests g JOIN pregnancy_info p USING (participant_id) JOIN infant_outcomes i USING (participant_id)
JOIN screening s USING (participant_id) WHERE g.diagnosed_gdm = 1
"""


def documentation_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A session-private copy of ``documentation_track`` (view ``documentation_snapshot``) that later
    rewrites of the source do not change."""
    return session_snapshot(scan(spark, data_dir, "documentation_track"), "documentation_snapshot")


DOCUMENTATION_SNAPSHOT_SQL = "SELECT participant_id, date_form_signed, us_edd FROM documentation_track"

# Birth-weight ranges in kg, lower bound included, upper excluded.
BIRTH_WEIGHT_BOUNDS = (0.0, 1.0, 1.5, 2.5, 4.0, 6.0)
BIRTH_WEIGHT_BANDS = ("extremely_low_bw", "very_low_bw", "low_bw", "normal_bw", "high_bw")


def birth_weight_range_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL birth weights written to one partition per weight range; out-of-range weights go to an error output.

    Returns the written rows read back from the partitioned table.
    """
    from cohortlens.sources.sinks import write_range_partitioned

    i = scan(spark, data_dir, "infant_outcomes").where(F.col("birth_weight").isNotNull()).select("participant_id", "birth_weight")
    path = job_dir(spark, "birth_weight_range_partition", data_dir)
    table, _rejected = write_range_partitioned(i, "birth_weight", BIRTH_WEIGHT_BOUNDS, BIRTH_WEIGHT_BANDS, path)
    return table.select("participant_id", "birth_weight", F.col("band").cast("string").alias("band"))


BIRTH_WEIGHT_RANGE_PARTITION_SQL = """
SELECT participant_id, birth_weight, CASE WHEN birth_weight < 1.0 THEN 'extremely_low_bw' WHEN birth_weight < 1.5 THEN 'very_low_bw'
  WHEN birth_weight < 2.5 THEN 'low_bw' WHEN birth_weight < 4.0 THEN 'normal_bw' ELSE 'high_bw' END AS band
FROM infant_outcomes WHERE birth_weight >= 0 AND birth_weight < 6.0
"""


def infant_outcomes_batch_copy(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Copy ``infant_outcomes`` (same schema) in id-ordered batches of ``size``; one report row per batch."""
    from cohortlens.sources.sinks import copy_in_batches

    i = scan(spark, data_dir, "infant_outcomes")
    path = f"{job_dir(spark, 'infant_outcomes_batch_copy', data_dir)}/infant_outcomes_copy"
    return copy_in_batches(i, "participant_id", size, path)


INFANT_OUTCOMES_BATCH_COPY_SQL = """
SELECT batch_no, count(*) AS batch_size, (batch_no - 1) * 100 + count(*) AS running_total
FROM (SELECT (row_number() OVER (ORDER BY participant_id) - 1) // 100 + 1 AS batch_no FROM infant_outcomes) t
GROUP BY batch_no
"""


def due_date_pages(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """All pregnancies by due date, stored in pages of ``size`` rows, and the list of pages with their first and last rows.

    Rows without a due date come last; equal dates are ordered by participant.
    :func:`due_date_page` opens any page without reading the others.
    """
    rows = scan(spark, data_dir, "pregnancy_info")
    low, high = rows.agg(F.min("participant_id"), F.max("participant_id")).first()
    # The day, and how far through all ids the participant is, so that a day with many rows can be cut too.
    day = F.coalesce(F.unix_date("edd_v1"), F.lit(MAX_DAY))
    position = day + (F.col("participant_id") - F.lit(low)) / F.lit(float((high or 0) - (low or 0) + 1))
    order = [F.col("edd_v1").asc_nulls_last(), F.col("participant_id")]
    return write_pages(rows, order, position, size, _due_date_folder(spark, data_dir), ["edd_v1", "participant_id"]).select(
        "page", "page_rows", F.col("first_edd_v1").alias("first_edd"), "first_participant_id",
        F.col("last_edd_v1").alias("last_edd"), "last_participant_id")


#: A day number after every date that Spark can hold.
MAX_DAY = 3_000_000

DUE_DATE_PAGES_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY edd_v1 NULLS LAST, participant_id) AS n FROM pregnancy_info
)
SELECT (n - 1) // 100 + 1 AS page, count(*) AS page_rows,
       arg_min_null(edd_v1, n) AS first_edd, min_by(participant_id, n) AS first_participant_id,
       arg_max_null(edd_v1, n) AS last_edd, max_by(participant_id, n) AS last_participant_id
FROM numbered GROUP BY page
"""


def _due_date_folder(spark: SparkSession, data_dir: str) -> str:
    return f"{job_dir(spark, 'due_date_pages', data_dir)}/pages"


def due_date_page(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """One of the pages that :func:`due_date_pages` stored last, in order; no rows for a page beyond the last."""
    return read_page(spark, _due_date_folder(spark, data_dir), page, scan(spark, data_dir, "pregnancy_info"))


def birth_weight_centiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newborn's centile by weight among those born in the same completed week: small, appropriate or large.

    Weights are counted per week first.  Running sums over these counts give
    the lighter newborns, so a week with many newborns is never sorted in one task.
    """
    weeks = F.col("ga_delivery")
    rows = (scan(spark, data_dir, "infant_outcomes").where((F.col("birth_weight") > 0) & (F.col("birth_weight") < 6))
            .join(scan(spark, data_dir, "pregnancy_info").where(F.abs(weeks) < float("inf")), "participant_id")
            .select("participant_id", F.floor(weeks).cast("int").alias("completed_weeks"), "birth_weight"))
    equal = rows.groupBy("completed_weeks", "birth_weight").agg(F.count(F.lit(1)).alias("_equal"))
    upto = running_total(equal, "_equal", ["birth_weight"], ["completed_weeks"], "_upto")
    size = equal.groupBy("completed_weeks").agg(F.sum("_equal").alias("_size"))
    centile = F.lit(100.0) * (F.col("_upto") - F.col("_equal") / 2) / F.col("_size")
    ranks = upto.join(size, "completed_weeks").select("completed_weeks", "birth_weight", centile.alias("centile"))
    size_class = (F.when(F.col("centile") < 10, F.lit("small")).when(F.col("centile") > 90, F.lit("large"))
                  .otherwise(F.lit("appropriate")))
    return (rows.join(broadcast_if_few(ranks), ["completed_weeks", "birth_weight"])
            .select("participant_id", "completed_weeks", "birth_weight", "centile", size_class.alias("size_class")))


BIRTH_WEIGHT_CENTILES_SQL = """
WITH born AS (
  SELECT participant_id, CAST(floor(ga_delivery) AS INT) AS completed_weeks, birth_weight
  FROM infant_outcomes JOIN pregnancy_info USING (participant_id)
  WHERE birth_weight > 0 AND birth_weight < 6 AND isfinite(ga_delivery)
), ranked AS (
  SELECT *, 100.0 * ((SELECT count(*) FROM born b WHERE b.completed_weeks = a.completed_weeks AND b.birth_weight < a.birth_weight)
    + (SELECT count(*) FROM born b WHERE b.completed_weeks = a.completed_weeks AND b.birth_weight = a.birth_weight) / 2)
    / (SELECT count(*) FROM born b WHERE b.completed_weeks = a.completed_weeks) AS centile
  FROM born a
)
SELECT *, CASE WHEN centile < 10 THEN 'small' WHEN centile > 90 THEN 'large' ELSE 'appropriate' END AS size_class FROM ranked
"""


def due_date_bmi_layout(spark: SparkSession, data_dir: str, files: int = 16) -> DataFrame:
    """Pregnancies with the mother's BMI, stored so that a filter on due date or on BMI reads only a few files.

    Returns what each file covers: its number, rows, first and last due date,
    and lowest and highest BMI.  Spark keeps the same limits in the files and skips by them.
    """
    rows = scan(spark, data_dir, "pregnancy_info").join(
        scan(spark, data_dir, "demographics").select("participant_id", "ethnicity", "bmi_kgm2_v1"), "participant_id", "left")
    path = f"{job_dir(spark, 'due_date_bmi_layout', data_dir)}/pregnancies"
    stored = write_interleaved(rows, [F.unix_date("edd_v1"), F.col("bmi_kgm2_v1")], path, files)
    bmi = F.nanvl("bmi_kgm2_v1", F.lit(None).cast("double"))
    covered = stored.groupBy(F.col("_metadata.file_name").alias("_file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("edd_v1").alias("first_edd"), F.max("edd_v1").alias("last_edd"),
        F.min(bmi).alias("lowest_bmi"), F.max(bmi).alias("highest_bmi"))
    numbered = Window.orderBy("_file")  # one row per file
    return covered.withColumn("file_number", F.row_number().over(numbered)).select(
        "file_number", "rows", "first_edd", "last_edd", "lowest_bmi", "highest_bmi")
