"""Data that leaves the cohort's own team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import group_label
from cohortlens.operators.joins import broadcast_if_few
from cohortlens.plans.sqltext import group_label as group_label_sql
from cohortlens.sources import scan
from cohortlens.sources.sinks import read_version, write_version
from cohortlens.sources.workspace import job_dir

#: How the due date is shown, from the finest period on; the last level leaves it out.
PERIODS = ("yyyy-MM", "yyyy", None)


def anonymised_extract(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Glucose results in which at least ``k`` rows share each combination of ethnicity, age band and due date.

    The due date is shown by month.  Rows whose combination is too rare are
    shown by year, then without the date, and are withheld if that isn't
    enough.  The extract, which has no participant ids, is stored beside a report of the rows withheld.

    Which level a row is released at follows from how many rows share its
    finest combination, so the levels are worked out on these counts, not on the rows.
    """
    rows = (scan(spark, data_dir, "glucose_tests")
            .join(scan(spark, data_dir, "demographics").select("participant_id", group_label("ethnicity").alias("ethnicity"), "age_above_30"),
                  "participant_id")
            .join(scan(spark, data_dir, "pregnancy_info").select("participant_id", "edd_v1"), "participant_id")
            .select("ethnicity", "age_above_30", F.date_format("edd_v1", PERIODS[0]).alias("_month"), F.year("edd_v1").alias("_year"),
                    "diagnosed_gdm", "hba1c_v1", "hba1c_v3", "glucose_lowering_therapy"))
    profile = ["ethnicity", "age_above_30", "_month", "_year"]
    counts = rows.groupBy(*profile).agg(F.count(F.lit(1)).alias("_n"))
    level = F.when(F.col("_n") >= k, F.lit(0))
    for number, shared in ((1, ["ethnicity", "age_above_30", "_year"]), (2, ["ethnicity", "age_above_30"])):
        counts = counts.withColumn("_level", level)
        left = F.sum(F.when(F.col("_level").isNull(), F.col("_n"))).over(Window.partitionBy(*shared))
        level = F.coalesce("_level", F.when(left >= k, F.lit(number)))
    levels = counts.withColumn("_level", level).select(*[F.col(c).alias(f"_of_{c}") for c in profile], "_level")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in profile]
    period = F.when(F.col("_level") == 0, F.col("_month")).when(F.col("_level") == 1, F.date_format(F.make_date("_year", F.lit(1), F.lit(1)), PERIODS[1]))
    judged = rows.join(broadcast_if_few(levels), same)
    root = job_dir(spark, "anonymised_extract", data_dir)
    version = write_version(judged.where(F.col("_level").isNotNull()).select(
        "ethnicity", "age_above_30", period.alias("due_period"), "diagnosed_gdm", "hba1c_v1", "hba1c_v3", "glucose_lowering_therapy"),
        f"{root}/extract")
    write_version(counts.withColumn("_level", level).agg(
        F.coalesce(F.sum(F.when(F.col("_level").isNull(), F.col("_n"))), F.lit(0)).alias("rows_withheld"),
        F.coalesce(F.sum(F.when(F.col("_level").isNotNull(), F.col("_n"))), F.lit(0)).alias("rows_released")), f"{root}/report", version)
    return read_version(spark, f"{root}/extract", version)


ANONYMISED_EXTRACT_SQL = f"""
WITH everyone AS (
  SELECT participant_id, {group_label_sql("ethnicity")} AS ethnicity, age_above_30, strftime(edd_v1, '%Y-%m') AS due_month,
         strftime(edd_v1, '%Y') AS due_year, diagnosed_gdm, hba1c_v1, hba1c_v3, glucose_lowering_therapy
  FROM demographics JOIN glucose_tests USING (participant_id) JOIN pregnancy_info USING (participant_id)
), by_month AS (SELECT *, count(*) OVER (PARTITION BY ethnicity, age_above_30, due_month) >= 5 AS enough FROM everyone),
by_year AS (
  SELECT * EXCLUDE enough, count(*) OVER (PARTITION BY ethnicity, age_above_30, due_year) >= 5 AS enough FROM by_month WHERE NOT enough
), undated AS (
  SELECT * EXCLUDE enough, count(*) OVER (PARTITION BY ethnicity, age_above_30) >= 5 AS enough FROM by_year WHERE NOT enough
), released AS (
  SELECT *, due_month AS due_period FROM by_month WHERE enough UNION ALL SELECT *, due_year FROM by_year WHERE enough
  UNION ALL SELECT *, NULL FROM undated WHERE enough
)
SELECT ethnicity, age_above_30, due_period, diagnosed_gdm, hba1c_v1, hba1c_v3, glucose_lowering_therapy FROM released
"""
