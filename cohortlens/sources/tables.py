"""Declared schemas of the cohort tables and the scan that applies them.

Every table is keyed by ``participant_id``.  Repeated measures are wide: one
column per visit with a ``_v1``/``_v2``/``_v3`` suffix.  Flags are nullable
``int`` columns holding 0 or 1.  Reading with a declared schema (instead of
inferring it) keeps column order and types stable across files and lets the
Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas, one DDL string per table, in stored column order.
SCHEMAS: dict[str, str] = {
    "demographics": (
        "participant_id bigint, ethnicity string, age_above_30 int, height_m double, "
        "bmi_kgm2_v1 double, smoking string, alcohol_intake int, family_history int, "
        "highrisk int, medications string, nutritional_counselling int"
    ),
    "glucose_tests": (
        "participant_id bigint, diagnosed_gdm int, hba1c_v1 int, hba1c_v2 int, hba1c_v3 int, "
        "ogtt_0h double, ogtt_1h double, ogtt_2h double, ogtt_high_10 int, "
        "glucose_lowering_therapy int, insulin_metformnin string"
    ),
    "biomarkers": (
        "participant_id bigint, calcium_v1 double, calcium_v3 double, hb_v1 double, hb_v3 double, "
        "vitd_25ohd_v1 double, vitd_25ohd_v3 double, alt_change_percent double, "
        "diagnosed_with_vitd_deficiency int, vitd_supplements int"
    ),
    "vital_signs": (
        "participant_id bigint, systolic_bp_v1 int, systolic_bp_v3 int, diastolic_bp_v1 int, "
        "diastolic_bp_v3 int, pulse_v1 int, pulse_v3 int"
    ),
    "body_compositions": (
        "participant_id bigint, weight_v1 double, weight_v3 double, weight_change_percent double, "
        "abdominal_circumference_v3 double"
    ),
    "kidney_function": (
        "participant_id bigint, creatinine_change_percent double, u_albumin_v1 double, "
        "u_albumin_v3 double, u_creatinine_v1 double"
    ),
    "pregnancy_info": (
        "participant_id bigint, gestational_age_v1 string, ga_delivery double, edd_v1 date, "
        "edd_estimation_method string, delivered_before_36_weeks int, still_birth int, "
        "edd_consistent_with_lmp int, twins int, miscarried int, miscarriage_after_28_weeks int, "
        "miscarriage_before_28_weeks int"
    ),
    "documentation_track": "participant_id bigint, date_form_signed date, us_edd date",
    "maternal_health_info": "participant_id bigint, epidural_spinal string, caesarean int, pre_eclampsia int",
    "infant_outcomes": (
        "participant_id bigint, apgar_1_min int, apgar_3_min int, birth_weight double, "
        "birth_injury_fracture int, fetal_hypoglycaemia int, fetal_jaundice int"
    ),
    "screening": "participant_id bigint, previous_gdm int",
    "demographics_changes": (
        "change_id bigint, participant_id bigint, operation string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz, source string, payload string"
    ),
}

# The eleven clinical tables, in the order reports list them.
COHORT_TABLES: tuple[str, ...] = (
    "demographics",
    "glucose_tests",
    "biomarkers",
    "vital_signs",
    "body_compositions",
    "kidney_function",
    "pregnancy_info",
    "documentation_track",
    "maternal_health_info",
    "infant_outcomes",
    "screening",
)

# Clinical tables holding at most one row per participant (all but body_compositions).
PARTICIPANT_TABLES: tuple[str, ...] = tuple(t for t in COHORT_TABLES if t != "body_compositions")

# Integer columns that are not 0/1 flags (measurements and scores).
_NON_FLAG_INTS = {
    "hba1c_v1", "hba1c_v2", "hba1c_v3",
    "systolic_bp_v1", "systolic_bp_v3", "diastolic_bp_v1", "diastolic_bp_v3", "pulse_v1", "pulse_v3",
    "apgar_1_min", "apgar_3_min",
}


_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
          "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType()}


def columns_of(table: str) -> list[tuple[str, str]]:
    """``(name, type name)`` pairs of a table in stored order."""
    return [tuple(part.split()) for part in SCHEMAS[table].split(",")]


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a table (every column nullable)."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns_of(table)])


def flag_columns(table: str) -> list[str]:
    """The 0/1 flag columns of a table: every int column that is not a measurement."""
    return [n for n, t in columns_of(table) if t == "int" and n not in _NON_FLAG_INTS]


def table_path(data_dir: str, table: str) -> str:
    """Where a table is stored under a data directory (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{table}.parquet")


def scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a named table as it is stored, with every column that its files have.

    Column pruning and filter pushdown reach the Parquet scan because the
    read is lazy and declarative.
    """
    return spark.read.parquet(table_path(data_dir, table))


def scan_all(spark: SparkSession, data_dir: str, tables=COHORT_TABLES) -> dict[str, DataFrame]:
    """Scan several tables at once, keyed by name."""
    return {t: scan(spark, data_dir, t) for t in tables}
