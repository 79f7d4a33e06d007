"""Glucose, HbA1c and medication analyses over ``glucose_tests``.

GDM means ``diagnosed_gdm = 1`` throughout.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import classify, div_round, drug_key, fill_blank, position_of
from cohortlens.operators.aggregates import count_by
from cohortlens.operators.changes import add_derived_column, update_where
from cohortlens.operators.regression import count_combinations, fit_logistic
from cohortlens.operators.routines import convert_and_flag, screen_by_mean
from cohortlens.plans import sqltext as S
from cohortlens.plans.definitions import gdm
from cohortlens.sources import scan
from cohortlens.sources.sinks import materialize, read_version, write_version
from cohortlens.sources.workspace import job_dir




def hba1c_trend(v1: str = "hba1c_v1", v2: str = "hba1c_v2", v3: str = "hba1c_v3") -> Column:
    """HbA1c trend label across three visits; the first matching rule wins.

    A NULL value makes a comparison false.  A rise at visit 3 over either
    earlier visit is progression; a visit-3 value under visit 1 and under
    any visit-2 value is regression; without visit 3, visit 2 is compared
    with visit 1.
    """
    a, b, c = F.col(v1), F.col(v2), F.col(v3)
    return classify([
        (b.isNull() & c.isNull(), "INSUFFICIENT DATA"),
        (c.isNotNull() & ((c > a) | (c > b)), "Progression"),
        (c.isNotNull() & a.isNotNull() & (c < a) & (b.isNull() | (c < b)), "Regression"),
        (c.isNull() & (b > a), "Progression"),
        (c.isNull() & (b < a), "Regression"),
    ], "STABLE")


def hba1c_trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants with GDM per HbA1c trend status."""
    g = scan(spark, data_dir, "glucose_tests").where(gdm())
    return count_by(g, hba1c_trend().alias("status"), name="participant_count")


HBA1C_TREND_COUNTS_SQL = """
SELECT status, COUNT(*) AS participant_count FROM (
  SELECT CASE
    WHEN hba1c_v2 IS NULL AND hba1c_v3 IS NULL THEN 'INSUFFICIENT DATA'
    WHEN hba1c_v3 IS NOT NULL AND (hba1c_v3 > hba1c_v1 OR hba1c_v3 > hba1c_v2) THEN 'Progression'
    WHEN hba1c_v3 IS NOT NULL AND hba1c_v1 IS NOT NULL AND hba1c_v3 < hba1c_v1
         AND (hba1c_v2 IS NULL OR hba1c_v3 < hba1c_v2) THEN 'Regression'
    WHEN hba1c_v3 IS NULL AND hba1c_v2 > hba1c_v1 THEN 'Progression'
    WHEN hba1c_v3 IS NULL AND hba1c_v2 < hba1c_v1 THEN 'Regression'
    ELSE 'STABLE' END AS status
  FROM glucose_tests WHERE diagnosed_gdm = 1) t
GROUP BY status
"""


def therapy_prediction() -> Column:
    """Therapy label: already treated (flag or a glucose-lowering drug), needing therapy
    (untreated and HbA1c rose between adjacent visits, NULL read as 0), else stable/unknown."""
    drug = drug_key("insulin_metformnin")
    on_drug = drug.isin("insulin", "metformin", "metformininsulin")
    v1, v2, v3 = (F.coalesce(F.col(c), F.lit(0)) for c in ("hba1c_v1", "hba1c_v2", "hba1c_v3"))
    return classify([
        ((F.col("glucose_lowering_therapy") == 1) | on_drug, "Already on therapy"),
        ((F.col("glucose_lowering_therapy") == 0) & ((v2 > v1) | (v3 > v2)), "Need therapy"),
    ], "Stable/unknown")


def therapy_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds ``therapy_prediction`` to ``glucose_tests`` (written as a new version) and lists it per participant."""
    g = add_derived_column(scan(spark, data_dir, "glucose_tests"), "therapy_prediction", therapy_prediction())
    path = f"{job_dir(spark, 'therapy_need', data_dir)}/glucose_tests"
    write_version(g, path, version=1)
    return read_version(spark, path, 1).select("participant_id", "therapy_prediction")


THERAPY_NEED_SQL = f"""
SELECT participant_id, CASE
  WHEN glucose_lowering_therapy = 1 OR {S.drug_key('insulin_metformnin')} IN ('insulin', 'metformin', 'metformininsulin')
    THEN 'Already on therapy'
  WHEN glucose_lowering_therapy = 0 AND (coalesce(hba1c_v2, 0) > coalesce(hba1c_v1, 0)
       OR coalesce(hba1c_v3, 0) > coalesce(hba1c_v2, 0)) THEN 'Need therapy'
  ELSE 'Stable/unknown' END AS therapy_prediction
FROM glucose_tests
"""


def insulin_share_gdm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of GDM participants whose drug text mentions insulin (any case)."""
    g = scan(spark, data_dir, "glucose_tests").where(gdm())
    hit = F.count_if(F.lower("insulin_metformnin").contains("insulin"))
    return g.agg(div_round(hit * 100, F.count(F.lit(1)), 2).cast("decimal(10,2)").alias("cumulative_percentage_insulin"))


INSULIN_SHARE_GDM_SQL = f"""
SELECT CAST({S.div_round("100 * count(*) FILTER (WHERE lower(insulin_metformnin) LIKE '%insulin%')", "count(*)", 2)}
            AS DECIMAL(10,2)) AS cumulative_percentage_insulin
FROM glucose_tests WHERE diagnosed_gdm = 1
"""


def drug_letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts drug names starting with ``i``/``I`` and writes ``glucose_tests`` with missing names as ``Unknown``."""
    g = scan(spark, data_dir, "glucose_tests")
    filled = update_where(g, F.col("insulin_metformnin").isNull(), {"insulin_metformnin": F.lit("Unknown")})
    write_version(filled, f"{job_dir(spark, 'drug_letter_count', data_dir)}/glucose_tests", version=1)
    starts_i = F.col("insulin_metformnin").startswith("i") | F.col("insulin_metformnin").startswith("I")
    return g.agg(F.count_if(starts_i).alias("i_count"))


DRUG_LETTER_COUNT_SQL = """
SELECT count(*) FILTER (WHERE insulin_metformnin LIKE 'i%' OR insulin_metformnin LIKE 'I%') AS i_count
FROM glucose_tests
"""


def drug_names_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drug names (blank as ``Unknown``) with the position of the first ``n``."""
    g = scan(spark, data_dir, "glucose_tests")
    names = g.select(fill_blank("insulin_metformnin", "Unknown").alias("insulin_metformnin")).distinct()
    return names.withColumn("n_position", position_of("insulin_metformnin", "n").cast("int"))


DRUG_NAMES_POSITIONS_SQL = """
SELECT insulin_metformnin, CAST(instr(lower(insulin_metformnin), 'n') AS INTEGER) AS n_position
FROM (SELECT DISTINCT coalesce(nullif(insulin_metformnin, ''), 'Unknown') AS insulin_metformnin FROM glucose_tests) t
"""


def insulin_over_gdm_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone on insulin alone as a whole percent of the GDM count (one pass; can exceed 100)."""
    g = scan(spark, data_dir, "glucose_tests")
    insulin = F.count_if(F.lower(F.trim("insulin_metformnin")) == "insulin")
    return g.agg(div_round(insulin * 100, F.count_if(gdm()), 0).cast("decimal(20,0)").alias("only_insulin_taking_percentage"))


INSULIN_OVER_GDM_PERCENT_SQL = f"""
SELECT CAST({S.div_round("100 * count(*) FILTER (WHERE lower(trim(insulin_metformnin)) = 'insulin')",
                         "count(*) FILTER (WHERE diagnosed_gdm = 1)", 0)} AS DECIMAL(20,0)) AS only_insulin_taking_percentage
FROM glucose_tests
"""

# Medication categories: report label and the normalised drug text it matches.
THERAPY_CATEGORIES = (
    ("Insulin", "insulin"),
    ("Insulin & Metformin", "metformininsulin"),
    ("Metformin", "metformin"),
    ("No Medication", "no"),
)


def therapy_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated whole percent of GDM participants per medication category; always four rows.

    One aggregate pass counts all categories; the single result row is then
    unpivoted, so empty categories still appear (with 0).
    """
    g = scan(spark, data_dir, "glucose_tests").where(gdm())
    drug = drug_key("insulin_metformnin")
    counts = g.agg(F.count(F.lit(1)).alias("_total"),
                   *[F.count_if(drug == key).alias(f"_c{i}") for i, (_, key) in enumerate(THERAPY_CATEGORIES)])
    entries = F.array(*[F.struct(F.lit(label).alias("medication_type"), F.col(f"_c{i}").alias("n"))
                        for i, (label, _) in enumerate(THERAPY_CATEGORIES)])
    rows = counts.select("_total", F.explode(entries).alias("e"))
    x, y = F.col("e.n") * 100, F.col("_total")
    pct = F.when(y > 0, ((x - x % y) / y).cast("long"))
    return rows.select(F.col("e.medication_type").alias("medication_type"), pct.alias("participant_taking_percentage"))


THERAPY_CATEGORY_SHARES_SQL = f"""
WITH g AS (SELECT {S.drug_key('insulin_metformnin')} AS d FROM glucose_tests WHERE diagnosed_gdm = 1),
cats(medication_type, k) AS (VALUES ('Insulin', 'insulin'), ('Insulin & Metformin', 'metformininsulin'),
                                    ('Metformin', 'metformin'), ('No Medication', 'no'))
SELECT medication_type,
       CASE WHEN (SELECT count(*) FROM g) = 0 THEN NULL
            ELSE CAST((100 * (SELECT count(*) FROM g WHERE d = k)) // (SELECT count(*) FROM g) AS BIGINT) END
         AS participant_taking_percentage
FROM cats
"""


def hba1c_ogtt_high_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min and exact mean (2 dp) of visit-3 HbA1c where the glucose tolerance test was high."""
    g = scan(spark, data_dir, "glucose_tests").where((F.col("ogtt_high_10") == 1) & F.col("hba1c_v3").isNotNull())
    return g.agg(F.max("hba1c_v3").alias("max_hba1c"), F.min("hba1c_v3").alias("min_hba1c"),
                 div_round(F.sum("hba1c_v3"), F.count(F.lit(1)), 2).cast("decimal(10,2)").alias("avg_hba1c"))


HBA1C_OGTT_HIGH_STATS_SQL = f"""
SELECT max(hba1c_v3) AS max_hba1c, min(hba1c_v3) AS min_hba1c,
       CAST({S.div_round('sum(hba1c_v3)', 'count(*)', 2)} AS DECIMAL(10,2)) AS avg_hba1c
FROM glucose_tests WHERE ogtt_high_10 = 1 AND hba1c_v3 IS NOT NULL
"""


def gdm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants with (``GDM``) and without (``NON GDM``) the diagnosis; always two rows."""
    g = scan(spark, data_dir, "glucose_tests")
    counts = g.agg(F.count_if(gdm()).alias("gdm"), F.count_if(F.col("diagnosed_gdm") == 0).alias("non"))
    entries = F.array(F.struct(F.lit("GDM").alias("category"), F.col("gdm").alias("counts")),
                      F.struct(F.lit("NON GDM").alias("category"), F.col("non").alias("counts")))
    return counts.select(F.explode(entries).alias("e")).select("e.category", "e.counts")


GDM_COUNTS_SQL = """
SELECT 'GDM' AS category, count(*) FILTER (WHERE diagnosed_gdm = 1) AS counts FROM glucose_tests
UNION ALL
SELECT 'NON GDM' AS category, count(*) FILTER (WHERE diagnosed_gdm = 0) AS counts FROM glucose_tests
"""


def hba1c_conversion_status(spark: SparkSession, data_dir: str, attention_at: str = "5.9") -> DataFrame:
    """Visit-1 HbA1c converted to percent (``0.0915 * x + 2.15``, exact) and labelled against the attention limit."""
    g = scan(spark, data_dir, "glucose_tests")
    return convert_and_flag(g, "hba1c_v1", "0.0915", "2.15", attention_at,
                            names=("hba1c_v1_ifcc_value", "hba1c_v1_dcct_value", "hba1c_v1_status"))


HBA1C_CONVERSION_STATUS_SQL = """
SELECT participant_id, hba1c_v1 AS hba1c_v1_ifcc_value,
       CAST(CAST(hba1c_v1 AS DECIMAL(10,0)) * 0.0915 + 2.15 AS DECIMAL(12,4)) AS hba1c_v1_dcct_value,
       CASE WHEN CAST(hba1c_v1 AS DECIMAL(10,0)) * 0.0915 + 2.15 >= 5.9 THEN 'Requires Attention'
            WHEN hba1c_v1 IS NULL THEN 'No data' ELSE 'Normal' END AS hba1c_v1_status
FROM glucose_tests
"""


def ogtt_screening(spark: SparkSession, data_dir: str, threshold: str = "7.78") -> DataFrame:
    """Complete glucose tolerance tests labelled by their 2-dp mean against ``threshold``."""
    g = scan(spark, data_dir, "glucose_tests")
    return screen_by_mean(g, ["ogtt_0h", "ogtt_1h", "ogtt_2h"], threshold, names=("ogtt_mean", "status"))


OGTT_SCREENING_SQL = f"""
SELECT participant_id, CAST(m AS DOUBLE) AS ogtt_mean,
       CASE WHEN m > 7.78 THEN 'suspected' ELSE 'not suspected' END AS status
FROM (SELECT participant_id, {S.div_round('CAST(ogtt_0h AS DECIMAL(38,6)) + CAST(ogtt_1h AS DECIMAL(38,6)) + CAST(ogtt_2h AS DECIMAL(38,6))', '3', 2)} AS m
      FROM glucose_tests WHERE ogtt_0h IS NOT NULL AND ogtt_1h IS NOT NULL AND ogtt_2h IS NOT NULL) t
"""


def gdm_cohort_materialize(spark: SparkSession, data_dir: str, refresh: bool = True) -> DataFrame:
    """The stored list of GDM participant ids.

    Readers get the stored version until a refresh writes a new one; the
    switch is atomic because a version only counts once its commit marker
    exists.
    """
    path = f"{job_dir(spark, 'gdm_cohort_materialize', data_dir)}/gdm_ids"

    def build() -> DataFrame:
        return scan(spark, data_dir, "glucose_tests").where(gdm()).select("participant_id")

    return materialize(spark, build, path, refresh=refresh)


GDM_COHORT_MATERIALIZE_SQL = "SELECT participant_id FROM glucose_tests WHERE diagnosed_gdm = 1"


def therapy_group() -> Column:
    """``on therapy``, ``no therapy`` or ``unknown`` from the glucose-lowering therapy flag."""
    return classify([(F.col("glucose_lowering_therapy") == 1, "on therapy"),
                     (F.col("glucose_lowering_therapy") == 0, "no therapy")], "unknown")


def hba1c_trend_by_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """GDM participants per HbA1c trend status and therapy group: does treatment go with regression?"""
    g = scan(spark, data_dir, "glucose_tests").where(gdm())
    return count_by(g, therapy_group().alias("therapy"), hba1c_trend().alias("status"), name="participant_count")


HBA1C_TREND_BY_THERAPY_SQL = """
SELECT CASE WHEN glucose_lowering_therapy = 1 THEN 'on therapy' WHEN glucose_lowering_therapy = 0 THEN 'no therapy'
            ELSE 'unknown' END AS therapy,
  CASE
    WHEN hba1c_v2 IS NULL AND hba1c_v3 IS NULL THEN 'INSUFFICIENT DATA'
    WHEN hba1c_v3 IS NOT NULL AND (hba1c_v3 > hba1c_v1 OR hba1c_v3 > hba1c_v2) THEN 'Progression'
    WHEN hba1c_v3 IS NOT NULL AND hba1c_v1 IS NOT NULL AND hba1c_v3 < hba1c_v1
         AND (hba1c_v2 IS NULL OR hba1c_v3 < hba1c_v2) THEN 'Regression'
    WHEN hba1c_v3 IS NULL AND hba1c_v2 > hba1c_v1 THEN 'Progression'
    WHEN hba1c_v3 IS NULL AND hba1c_v2 < hba1c_v1 THEN 'Regression'
    ELSE 'STABLE' END AS status,
  count(*) AS participant_count
FROM glucose_tests WHERE diagnosed_gdm = 1 GROUP BY 1, 2
"""


def gdm_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of GDM for four risk factors weighed together, with 95 % confidence intervals.

    Only participants with all values known count.  The ratios are NULL if
    the factors can't be told apart or split the diagnoses perfectly.
    """
    factors = {"age_above_30": F.col("age_above_30") == 1, "high_bmi": F.col("bmi_kgm2_v1") >= 25,
               "family_history": F.col("family_history") == 1, "highrisk": F.col("highrisk") == 1}
    rows = (scan(spark, data_dir, "demographics").join(scan(spark, data_dir, "glucose_tests"), "participant_id")
            .dropna(subset=["diagnosed_gdm", "age_above_30", "bmi_kgm2_v1", "family_history", "highrisk"])
            .select("diagnosed_gdm", *[c.cast("int").alias(name) for name, c in factors.items()]))
    x, n, hits = count_combinations(rows, list(factors), gdm())
    fit = fit_logistic(x, n, hits)
    report = []
    for i, name in enumerate(factors):
        ratios = (None, None, None)
        if fit:
            b, error = fit[0][i + 1], fit[1][i + 1]
            ratios = tuple(math.exp(v) for v in (b, b - 1.96 * error, b + 1.96 * error))
        report.append((name, int(x[:, i] @ n), int(x[:, i] @ hits), *ratios))
    return spark.createDataFrame(report, "factor string, participants bigint, gdm_participants bigint, "
                                         "odds_ratio double, ci_low double, ci_high double")


#: Typical values of the measurements, from which their distance is taken.
TYPICAL = {"hba1c_v1": 34.0, "hba1c_v2": 34.0, "hba1c_v3": 34.5, "ogtt_0h": 4.6, "ogtt_1h": 7.8, "ogtt_2h": 6.5}
#: Parts of the participants, each of which is judged by what the others teach.
FOLDS = 4


def _signs_of_gdm() -> dict[str, Column]:
    """Every other column of the glucose tests as numbers; what is unknown gets a number of its own."""
    signs = {}
    for name, typical in TYPICAL.items():
        value = F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")) - typical
        signs |= {name: F.coalesce(value, F.lit(0.0)), f"{name}_squared": F.coalesce(value * value, F.lit(0.0)),
                  f"{name}_known": value.isNotNull().cast("double")}
    for name in ("ogtt_high_10", "glucose_lowering_therapy"):
        signs |= {f"{name}_{answer}": F.coalesce((F.col(name) == answer).cast("double"), F.lit(0.0)) for answer in (0, 1)}
    for drug in ("no", "insulin", "metformin", "metformininsulin"):
        signs[drug] = F.coalesce((drug_key("insulin_metformnin") == drug).cast("double"), F.lit(0.0))
    return signs


def missing_diagnosis_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each participant has GDM, by the glucose tests of the others, to follow up those without a diagnosis.

    A logistic regression is fitted for each of four parts of the participants
    on the diagnoses of the other three, so nobody's own diagnosis has a say.
    The probability is NULL if not both diagnoses are on record.
    """
    signs = _signs_of_gdm()
    fold = F.pmod(F.xxhash64("participant_id"), F.lit(FOLDS)).cast("int")
    rows = scan(spark, data_dir, "glucose_tests").select("participant_id", "diagnosed_gdm", fold.alias("_fold"),
                                                         *[c.alias(f"_{name}") for name, c in signs.items()])
    rows = VectorAssembler(inputCols=[f"_{name}" for name in signs], outputCol="_signs").transform(rows)
    known = rows.where(F.col("diagnosed_gdm").isin(0, 1)).withColumn("_gdm", F.col("diagnosed_gdm").cast("double"))
    found = {r["_fold"]: (r["n"], r["hits"]) for r in
             known.groupBy("_fold").agg(F.count(F.lit(1)).alias("n"), F.count_if(gdm()).alias("hits")).collect()}
    n, hits = (sum(c[i] for c in found.values()) for i in (0, 1))
    judged = None
    for part in range(FOLDS):
        others, other_hits = (total - own for total, own in zip((n, hits), found.get(part, (0, 0))))
        own = rows.where(F.col("_fold") == part)
        if not 0 < hits < n:
            estimate = F.lit(None).cast("double")
        elif 0 < other_hits < others:
            model = LogisticRegression(featuresCol="_signs", labelCol="_gdm", probabilityCol="_p", regParam=1e-3, maxIter=30)
            own = model.fit(known.where(F.col("_fold") != part)).transform(own)
            estimate = vector_to_array("_p")[1]
        else:  # the others all have the same diagnosis, or none
            estimate = F.lit((other_hits + 1) / (others + 2))
        own = own.select("participant_id", "diagnosed_gdm", estimate.alias("gdm_probability"))
        judged = own if judged is None else judged.unionByName(own)
    return judged
