"""Jobs that bring a participant's rows from several tables together."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import row_mean
from cohortlens.sources import COHORT_TABLES, PARTICIPANT_TABLES, scan
from cohortlens.sources.sinks import append_rows
from cohortlens.sources.workspace import job_dir

VISIT_TABLES = ("demographics", "glucose_tests", "biomarkers", "vital_signs", "body_compositions", "kidney_function")


def orphan_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants with clinical records but no ``demographics`` row, and the tables that hold them.

    Also writes a version of ``demographics`` with a bare row for each, so
    that joins lose nobody.
    """
    root = job_dir(spark, "orphan_participants", data_dir)
    demographics = scan(spark, data_dir, "demographics")
    found = reduce(DataFrame.unionByName, [
        scan(spark, data_dir, t).select("participant_id", F.lit(t).alias("_table"))
        for t in COHORT_TABLES if t != "demographics"])
    orphans = (found.where(F.col("participant_id").isNotNull())
               .groupBy("participant_id").agg(F.array_sort(F.collect_set("_table")).alias("_tables"))
               .join(demographics.select("participant_id"), "participant_id", "left_anti")
               .select("participant_id", F.array_join("_tables", ", ").alias("found_in"), F.size("_tables").alias("table_count")))
    orphans.write.mode("overwrite").parquet(f"{root}/orphans")
    orphans = spark.read.parquet(f"{root}/orphans")
    (append_rows(demographics, orphans.select("participant_id"))
     .write.mode("overwrite").parquet(f"{root}/demographics"))
    return orphans


def _visit_measures(df: DataFrame) -> dict[str, list[int]]:
    """Visits of every numeric measure that is stored in one column per visit."""
    out: dict[str, list[int]] = {}
    for field in df.schema.fields:
        name = re.fullmatch(r"(.+)_v([123])", field.name)
        if name and isinstance(field.dataType, T.NumericType):
            out.setdefault(name[1], []).append(int(name[2]))
    return {measure: sorted(visits) for measure, visits in out.items()}


def _one_row_each(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """One row per participant from repeated rows, NULL where their values differ; and those values."""
    ranges = df.groupBy("participant_id").agg(*[F.min(c).alias(f"_min_{c}") for c in columns],
                                              *[F.max(c).alias(f"_max_{c}") for c in columns])
    agreed = ranges.select("participant_id", *[F.when(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.col(f"_min_{c}")).alias(c)
                                               for c in columns])
    differ = F.array_compact(F.array(*[F.when(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(c)) for c in columns]))
    disputed = ranges.select("participant_id", F.explode(differ).alias("_column"))
    values = df.select("participant_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_v"))
    conflicts = (values.select("participant_id", "_v.*").where(F.col("value").isNotNull()).distinct()
                 .join(disputed, ["participant_id", "_column"], "left_semi")
                 .select("participant_id", F.regexp_replace("_column", r"_v\d$", "").alias("measure"),
                         F.right("_column", F.lit(1)).cast("int").alias("visit"), "value"))
    return agreed, conflicts


def _long(df: DataFrame, measures: dict[str, list[int]]) -> DataFrame:
    """One row per recorded value; a participant's visits lie in one row, so no window is needed."""
    entries = []
    for measure, visits in measures.items():
        value = {v: F.col(f"{measure}_v{v}").cast("double") for v in visits}
        mean = row_mean(*value.values())
        for v in visits:
            earlier = [u for u in reversed(visits) if u < v]
            previous = F.coalesce(F.lit(None).cast("int"), *[F.when(value[u].isNotNull(), F.lit(u)) for u in earlier])
            change = value[v] - F.coalesce(F.lit(None).cast("double"), *[value[u] for u in earlier])
            entries.append(F.when(value[v].isNotNull(), F.struct(
                F.lit(measure).alias("measure"), F.lit(v).alias("visit"), value[v].alias("value"),
                previous.alias("previous_visit"), change.alias("change"), mean.alias("participant_mean"))))
    return df.select("participant_id", F.explode(F.array_compact(F.array(*entries))).alias("_e")).select("participant_id", "_e.*")


def visit_measurements_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per participant, measure and visit, with the change since the previous recorded visit.

    Where repeated rows give a visit several different values, it gets no
    row and the values go to a table of conflicts.
    """
    root = job_dir(spark, "visit_measurements_long", data_dir)
    parts = []
    for table in VISIT_TABLES:
        df = scan(spark, data_dir, table)
        measures = _visit_measures(df)
        if table not in PARTICIPANT_TABLES:
            df, conflicts = _one_row_each(df, [f"{m}_v{v}" for m, visits in measures.items() for v in visits])
            conflicts.write.mode("overwrite").parquet(f"{root}/conflicts/{table}")
        parts.append(_long(df, measures))
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{root}/measurements")
    return spark.read.parquet(f"{root}/measurements")
