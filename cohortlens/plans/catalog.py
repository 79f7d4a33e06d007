"""Whole-cohort data jobs: ingest and validation, the wide analysis table, profiles and schema reports."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import div_round
from cohortlens.operators.dedup import find_duplicates
from cohortlens.operators.joins import join_cohort
from cohortlens.operators.profiling import key_coverage as _key_coverage
from cohortlens.operators.profiling import profile_columns, profile_files, schema_summary, table_diff
from cohortlens.plans import sqltext as S
from cohortlens.sources import COHORT_TABLES, PARTICIPANT_TABLES, flag_columns, scan, scan_all
from cohortlens.sources.tables import columns_of, table_path
from cohortlens.sources.sinks import snapshot
from cohortlens.sources.workspace import input_tag, job_dir

# Every table the profiling jobs cover: the clinical tables and the change feed.
PROFILED_TABLES = COHORT_TABLES + ("demographics_changes",)

# Fixed profiling time of the registered job, so reruns compare equal.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def declared_columns(df: DataFrame, table: str) -> tuple[dict[str, Column], Column]:
    """Each declared column of a table as its declared type, and why a stored value doesn't fit it, NULL if all do.

    Files may hold a column as another type, such as a flag written as text.
    A value fits if converting it keeps it: ``' 1'`` is a flag and ``1.5`` isn't.
    A column that the files lack is NULL.
    """
    columns, misread = {}, F.lit(None).cast("string")
    for name, kind in columns_of(table):
        if name not in df.columns:
            columns[name] = F.lit(None).cast(kind).alias(name)
        elif dict(df.dtypes)[name] == kind:
            columns[name] = F.col(name)
        else:
            stored, read = F.col(name), F.trim(name).try_cast(kind) if dict(df.dtypes)[name] == "string" else F.col(name).try_cast(kind)
            changed = read.isNull()
            if isinstance(df.schema[name].dataType, T.NumericType) and kind in ("int", "bigint"):
                changed = changed | (read != stored)
            misread = F.coalesce(misread, F.when(stored.isNotNull() & changed, F.lit(f"bad_value:{name}")))
            columns[name] = read.alias(name)
    return columns, misread


def validation_reason(df: DataFrame, table: str) -> DataFrame:
    """Adds ``reason``: why a row fails validation, NULL when it passes.

    A value that doesn't fit the declared type of its column fails, and so
    does a flag other than 0, 1 or NULL.  In one-row-per-participant tables
    every copy of a repeated ``participant_id`` fails.  Repeated ids are found
    with a partial aggregate and joined back, so a hot id is not gathered into
    one task.
    """
    columns, misread = declared_columns(df, table)
    reason = misread
    for flag in flag_columns(table):
        reason = F.coalesce(reason, F.when(~columns[flag].isin(0, 1), F.lit(f"bad_flag:{flag}")))
    if table not in PARTICIPANT_TABLES:
        return df.withColumn("reason", reason)
    repeated = find_duplicates(df, ["participant_id"], "_copies").select("participant_id", F.lit(True).alias("_repeated"))
    checked = df.join(repeated, "participant_id", "left")
    return checked.select(*df.columns, F.when(F.col("_repeated"), F.lit("duplicate_participant_id")).otherwise(reason).alias("reason"))


def ingest_table(spark: SparkSession, data_dir: str, table: str, root: str) -> tuple[str, int, int, int]:
    """Validate one table and write its curated rows and its quarantine; returns the counts.

    Curated rows have the declared columns with their declared types, then any
    others that the files hold.  The quarantine keeps rows as they were stored.
    Each write validates the table for itself, so no copy of it is held on
    executors; the counts come from the files' own row counts.
    """
    rows = scan(spark, data_dir, table)
    tagged = validation_reason(rows, table)
    declared, _ = declared_columns(rows, table)
    curated, quarantine = f"{root}/curated/{table}", f"{root}/quarantine/{table}"
    (tagged.where(F.col("reason").isNull()).select(*declared.values(), *[c for c in rows.columns if c not in declared])
     .write.mode("overwrite").parquet(curated))
    (tagged.where(F.col("reason").isNotNull()).withColumn("table_name", F.lit(table))
     .write.mode("overwrite").parquet(quarantine))
    return table, rows.count(), spark.read.parquet(curated).count(), spark.read.parquet(quarantine).count()


def cohort_ingest(spark: SparkSession, data_dir: str, parallel_tables: int = 8) -> DataFrame:
    """Load the eleven tables with their declared schemas, quarantine failing rows and write curated tables.

    Outputs go to fixed folders per input, overwritten on every run, so a
    rerun after a stop yields the same tables.  Tables are independent, so
    their jobs are submitted concurrently.  Returns per table the rows
    read, written and quarantined.
    """
    root = job_dir(spark, "cohort_ingest", data_dir)
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        report = list(pool.map(lambda t: ingest_table(spark, data_dir, t, root), COHORT_TABLES))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")


def _ingest_sql() -> str:
    parts = []
    for t in COHORT_TABLES:
        flags = flag_columns(t)
        bad = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (0, 1))" for c in flags) or "false"
        dup = ("participant_id IN (SELECT participant_id FROM {t} GROUP BY participant_id HAVING count(*) > 1)".format(t=t)
               if t in PARTICIPANT_TABLES else "false")
        parts.append(f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT (({bad}) OR {dup})) AS rows_written, "
                     f"count(*) FILTER (WHERE ({bad}) OR {dup}) AS rows_quarantined FROM {t}")
    return "\nUNION ALL\n".join(parts)


COHORT_INGEST_SQL = _ingest_sql()


def cohort_wide_table(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """One wide row per enrolled participant with every column of the ten one-row tables.

    All joins are on ``participant_id``, so after the first shuffle the
    partitioning is reused.  The result is written bucketed and sorted by
    ``participant_id`` as a catalog table, so later joins on the key skip
    their shuffle.  ``buckets`` defaults to the session's shuffle partition
    count, so a join with another table bucketed the same way needs no
    exchange.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = [scan(spark, data_dir, t) for t in PARTICIPANT_TABLES]
    wide = join_cohort(tables, "participant_id", how="left")
    path = f"{job_dir(spark, 'cohort_wide_table', data_dir)}/cohort_wide"
    name = f"cohort_wide_{input_tag(data_dir)}"
    (wide.write.mode("overwrite").bucketBy(buckets, "participant_id").sortBy("participant_id")
     .option("path", path).saveAsTable(name))
    return spark.table(name)


COHORT_WIDE_TABLE_SQL = "SELECT * FROM demographics " + " ".join(
    f"LEFT JOIN {t} USING (participant_id)" for t in PARTICIPANT_TABLES[1:])


def column_profile(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per column of every cohort table and the change feed: position, type, rows, NULLs and distinct values."""
    return profile_columns(scan_all(spark, data_dir, PROFILED_TABLES), as_of)


def running_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profile with estimated distinct counts, kept current by reading only files that are new since the last run.

    Estimates lie within about 1.6 % in 95 of 100 cases; ``column_profile`` counts exactly, over all files.
    """
    root = job_dir(spark, "running_column_profile", data_dir)
    tables = None
    for table in PROFILED_TABLES:
        profile = profile_files(spark, table_path(data_dir, table), f"{root}/{table}").select(F.lit(table).alias("table_name"), "*")
        tables = profile if tables is None else tables.unionByName(profile)
    return tables


def _profile_sql() -> str:
    parts = []
    for t in PROFILED_TABLES:
        for i, (col, dtype) in enumerate(columns_of(t)):
            parts.append(f"SELECT '{t}' AS table_name, '{col}' AS column_name, {i + 1} AS position, '{dtype}' AS data_type, "
                         f"count(*) AS row_count, count(*) - count({col}) AS null_count, count(DISTINCT {col}) AS distinct_count, "
                         f"TIMESTAMP '2025-01-01 00:00:00' AS profiled_at FROM {t}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def table_schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: the number of columns and ``{name: type, ...}`` in column order."""
    return schema_summary(spark, scan_all(spark, data_dir, PROFILED_TABLES))


_SPARK_TYPE_SQL = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
                   "WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
                   "ELSE lower(data_type) END")

TABLE_SCHEMA_SUMMARY_SQL = f"""
SELECT table_name, CAST(count(*) AS INTEGER) AS total_columns,
       '{{' || string_agg(column_name || ': ' || {_SPARK_TYPE_SQL}, ', ' ORDER BY ordinal_position) || '}}' AS columns_with_datatypes
FROM information_schema.columns
WHERE table_name IN ({', '.join(f"'{t}'" for t in PROFILED_TABLES)})
GROUP BY table_name
"""


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables holding ``participant_id``: its position, distinct ids, and how many are enrolled."""
    tables = scan_all(spark, data_dir, PROFILED_TABLES)
    cov = _key_coverage(tables, "participant_id", tables["demographics"])
    return cov.select("table_name", F.col("key_position").cast("int").alias("participant_id_position"),
                      "distinct_ids", "cohort_ids_covered")


KEY_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {[n for n, _ in columns_of(t)].index('participant_id') + 1} AS participant_id_position, "
    f"count(DISTINCT participant_id) AS distinct_ids, "
    f"count(DISTINCT participant_id) FILTER (WHERE participant_id IN (SELECT participant_id FROM demographics)) AS cohort_ids_covered "
    f"FROM {t}" for t in PROFILED_TABLES)


def demographics_backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up ``demographics``, then compare it with the backup: column types side by side and missing ids."""
    d = scan(spark, data_dir, "demographics")
    backup = snapshot(d, f"{job_dir(spark, 'demographics_backup_diff', data_dir)}/demographics_backup")
    return table_diff(d, backup, "participant_id")


DEMOGRAPHICS_BACKUP_DIFF_SQL = f"""
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position, {_SPARK_TYPE_SQL} AS data_type,
       {_SPARK_TYPE_SQL} AS backup_data_type, CAST(0 AS BIGINT) AS missing_ids
FROM information_schema.columns WHERE table_name = 'demographics'
"""


def _visit_columns() -> list[tuple[str, str, int]]:
    """(table, column, visit) for every per-visit measurement column (suffix ``_v1``, ``_v2``, ``_v3``)."""
    out = []
    for t in COHORT_TABLES:
        for name, _ in columns_of(t):
            if len(name) > 3 and name[-3:-1] == "_v" and name[-1].isdigit():
                out.append((t, name, int(name[-1])))
    return out


def visit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, visit and measurement column: rows, rows with a value, and the completeness percent (2 dp).

    One aggregate pass per table counts every visit column at once; the
    result row is unpivoted into one row per column.
    """
    parts = []
    for t in COHORT_TABLES:
        cols = [(c, v) for tt, c, v in _visit_columns() if tt == t]
        if not cols:
            continue
        df = scan(spark, data_dir, t)
        stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_n_{c}") for c, _ in cols])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("visit"), F.col(f"_n_{c}").alias("n"))
                            for c, v in cols])
        parts.append(stats.select(F.lit(t).alias("table_name"), "_rows", F.explode(entries).alias("e")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "e.column_name", "e.visit", F.col("_rows").alias("row_count"),
                      F.col("e.n").alias("non_null_count"),
                      div_round(F.col("e.n") * 100, F.col("_rows"), 2).cast("decimal(10,2)").alias("completeness_percent"))


VISIT_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {v} AS visit, count(*) AS row_count, count({c}) AS non_null_count, "
    f"CAST({S.div_round(f'100 * count({c})', 'count(*)', 2)} AS DECIMAL(10,2)) AS completeness_percent FROM {t}"
    for t, c, v in _visit_columns())


def participant_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many participants appear in how many of the eleven clinical tables.

    The distinct ids of every table are unioned and counted per participant
    (a partial aggregate), then participants are counted per table count.
    """
    ids = None
    for t in COHORT_TABLES:
        part = scan(spark, data_dir, t).select("participant_id").where(F.col("participant_id").isNotNull()).distinct()
        ids = part if ids is None else ids.unionByName(part)
    per = ids.groupBy("participant_id").agg(F.count(F.lit(1)).cast("int").alias("tables_present"))
    return per.groupBy("tables_present").agg(F.count(F.lit(1)).alias("participants"))


PARTICIPANT_TABLE_COVERAGE_SQL = f"""
SELECT CAST(n AS INTEGER) AS tables_present, count(*) AS participants FROM (
  SELECT participant_id, count(*) AS n FROM (
    {' UNION ALL '.join(f'SELECT DISTINCT participant_id FROM {t} WHERE participant_id IS NOT NULL' for t in COHORT_TABLES)}
  ) u GROUP BY participant_id) p
GROUP BY 1
"""
