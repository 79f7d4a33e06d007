"""Column profiles, key coverage and table comparison.

Profiles are one aggregate pass per table (row, null and exact distinct
counts for every column together) whose single result row is unpivoted
into one row per column.  Schema facts come from the DataFrame schemas,
not from a catalog.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.sinks import committed_versions

SCHEMA_COLUMNS = "table_name string, column_name string, position int, data_type string"


def schema_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: table, column, 1-based position and Spark type name."""
    rows = [(name, f.name, i + 1, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_COLUMNS)


def profile_columns(tables: Mapping[str, DataFrame], at) -> DataFrame:
    """Per column of every table: position, type, row count, null count and exact distinct count.

    ``at`` (a timestamp) stamps every row as ``profiled_at``.  Long texts are
    told apart by their SHA-256, so that they needn't be shuffled.
    """
    def value(field: T.StructField) -> Column:
        c = F.col(field.name)
        return F.when(F.length(c) > 64, F.sha2(c, 256)).otherwise(c) if isinstance(field.dataType, T.StringType) else c

    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            aggs += [F.count(F.col(f.name)).alias(f"_nn{i}"), F.count_distinct(value(f)).alias(f"_nd{i}")]
        stats = df.agg(*aggs)
        entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"_nn{i}").alias("non_null"), F.col(f"_nd{i}").alias("distinct_count"))
                   for i, f in enumerate(df.schema.fields)]
        one = (stats.select(F.col("_rows"), F.explode(F.array(*entries)).alias("e"))
               .select(F.lit(name).alias("table_name"), "e.column_name", "e.position", "e.data_type",
                       F.col("_rows").alias("row_count"), (F.col("_rows") - F.col("e.non_null")).alias("null_count"),
                       F.col("e.distinct_count").alias("distinct_count")))
        out = one if out is None else out.unionByName(one)
    return out.withColumn("profiled_at", F.lit(at).cast("timestamp"))


def schema_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: column count and ``{name: type, ...}`` in column order."""
    rows = []
    for name, df in tables.items():
        text = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in df.schema.fields)
        rows.append((name, len(df.schema.fields), "{" + text + "}"))
    return spark.createDataFrame(rows, "table_name string, total_columns int, columns_with_datatypes string")


def key_coverage(tables: Mapping[str, DataFrame], key: str, cohort: DataFrame) -> DataFrame:
    """Tables holding ``key``: its position, distinct non-NULL keys, and how many are in ``cohort``.

    The distinct keys of all tables are unioned and flagged by one join
    against the cohort's keys, then counted per table.
    """
    spark = cohort.sparkSession
    holders = {n: df for n, df in tables.items() if key in df.columns}
    positions = spark.createDataFrame([(n, df.columns.index(key) + 1) for n, df in holders.items()],
                                      "table_name string, key_position int")
    ids = None
    for n, df in holders.items():
        part = df.select(F.lit(n).alias("table_name"), F.col(key)).where(F.col(key).isNotNull()).distinct()
        ids = part if ids is None else ids.unionByName(part)
    members = cohort.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_in", F.lit(1))
    counted = (ids.join(members, key, "left").groupBy("table_name")
               .agg(F.count(F.lit(1)).alias("distinct_ids"), F.count("_in").alias("cohort_ids_covered")))
    return positions.join(counted, "table_name", "left").select(
        "table_name", "key_position", F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
        F.coalesce("cohort_ids_covered", F.lit(0)).alias("cohort_ids_covered"))


def table_diff(base: DataFrame, backup: DataFrame, key: str) -> DataFrame:
    """Compare a table with its backup: column types side by side and the number of base keys missing from the backup."""
    spark = base.sparkSession
    left = schema_rows(spark, {"base": base}).select("column_name", "position", "data_type")
    right = schema_rows(spark, {"backup": backup}).select("column_name", F.col("data_type").alias("backup_data_type"))
    missing = (base.select(key).where(F.col(key).isNotNull()).distinct()
               .join(backup.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("missing_ids")))
    return (left.join(right, "column_name", "left").withColumn("missing_ids", missing.scalar())
            .select("column_name", "position", "data_type", "backup_data_type", "missing_ids"))


#: Size of the distinct-count sketches: 2 to this power registers, for estimates within about 1.6 % in 95 of 100 cases.
SKETCH_SIZE = 14


def profile_files(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Profile of a Parquet table that reads only files which no earlier call has read.

    Each file's row count, and per column its non-NULL values and a sketch of
    its distinct ones, are kept under ``store``.  They are merged for the files
    that the table has now, so a file that went or was written anew no longer
    counts.  Returns ``column_name``, ``row_count``, ``null_count`` and
    ``distinct_estimate`` (see `SKETCH_SIZE`).
    """
    file = ["path", "length", "modificationTime"]
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
              .select(*file))  # lists the files; their content isn't read
    kept = "path string, length bigint, modificationTime timestamp, column_name string, n_rows bigint, n_values bigint, sketch binary"
    steps = committed_versions(spark, store)
    known = [f"{store}/version={step:06d}" for step in steps]
    fresh = [r["path"] for r in (listed.join(spark.read.schema(kept).parquet(*known), file, "left_anti") if known else listed).collect()]
    if fresh:
        _profiled(spark.read.parquet(*fresh), listed).write.mode("overwrite").parquet(f"{store}/version={max(steps, default=0) + 1:06d}")
    stored = spark.read.schema(kept).parquet(*[f"{store}/version={step:06d}" for step in committed_versions(spark, store)])
    return (stored.join(listed, file, "left_semi").groupBy("column_name")
            .agg(F.sum("n_rows").alias("row_count"), (F.sum("n_rows") - F.sum("n_values")).alias("null_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate")))


def _profiled(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per file and column."""
    def sketch(field: T.StructField) -> Column:
        whole = isinstance(field.dataType, (T.IntegerType, T.LongType, T.StringType))
        return F.hll_sketch_agg(F.col(field.name) if whole else F.col(field.name).cast("string"), SKETCH_SIZE)

    of_file = rows.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("n_values"), sketch(f).alias("sketch")).alias(f"_{i}")
        for i, f in enumerate(rows.schema.fields)])
    columns = F.explode(F.array(*[f"_{i}" for i in range(len(rows.columns))])).alias("c")
    return (of_file.select("_file", "n_rows", columns).join(listed, F.col("_file") == F.col("path"))
            .select("path", "length", "modificationTime", "c.column_name", "n_rows", "c.n_values", "c.sketch"))
