"""Sinks: named views, versioned stores, snapshots, batch copies and layouts.

Plain Parquet folders have no transactions, so every job that changes a
table writes a *new version* folder and never overwrites what it reads.  A
version is visible once Spark's commit marker (``_SUCCESS``) is present, so a
reader sees either the previous complete version or the new one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.windows import number_in_place

_VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS, S3A, ...) and the path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def owner_only_folder(spark: SparkSession, path: str) -> None:
    """Make sure that ``path`` is a folder which only its owner can enter, before anything is written below it."""
    fs, folder = _fs(spark, path)
    perm = spark.sparkContext._jvm.org.apache.hadoop.fs.permission.FsPermission.valueOf("drwx------")
    fs.mkdirs(folder, perm)
    fs.setPermission(folder, perm)
    if fs.getFileStatus(folder).getPermission().toShort() != perm.toShort():
        raise PermissionError(f"{path}: the file system doesn't keep permissions")


def restrict_to_owner(spark: SparkSession, path: str) -> None:
    """Make a written folder readable only by its owner (``rwx------`` on the folder and its entries).

    The folder's own permission already shuts everyone else out of
    everything below it.
    """
    fs, root = _fs(spark, path)
    perm = spark.sparkContext._jvm.org.apache.hadoop.fs.permission.FsPermission
    fs.setPermission(root, perm.valueOf("drwx------"))
    for status in fs.listStatus(root):
        fs.setPermission(status.getPath(), perm.valueOf("-rw-------" if status.isFile() else "drwx------"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, path: str, prefix: str = _VERSION_PREFIX) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` under ``path`` whose write has committed, ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def folder_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` directly under ``path``, ascending."""
    fs, root = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def write_version(df: DataFrame, path: str, version: int | None = None, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as a new version folder under ``path`` and return its number.

    With an explicit ``version`` the write is idempotent: replaying the same
    batch rewrites the same folder with the same rows.
    """
    spark = df.sparkSession
    if version is None:
        existing = committed_versions(spark, path)
        version = (existing[-1] + 1) if existing else 1
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{_VERSION_PREFIX}{version:06d}")
    return version


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read a committed version (the latest by default)."""
    if version is None:
        versions = committed_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"no committed version under {path}")
        version = versions[-1]
    return spark.read.parquet(f"{path}/{_VERSION_PREFIX}{version:06d}")


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so later SQL can select from it; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(spark: SparkSession, build: Callable[[], DataFrame], path: str, refresh: bool = False) -> DataFrame:
    """A stored result that stays as stored until refreshed.

    ``build`` is only evaluated when no version exists yet or on refresh; the
    refresh writes a new version and readers switch to it atomically.
    """
    if refresh or not committed_versions(spark, path):
        write_version(build(), path)
    return read_version(spark, path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Back up a table to ``path`` (overwriting an earlier backup there) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def session_snapshot(df: DataFrame, name: str) -> DataFrame:
    """A session-private copy that later rewrites of the source do not change.

    The rows are materialised with a reliable checkpoint into the shared
    checkpoint folder (so the copy survives executor loss) and exposed as a
    temporary view.
    """
    from cohortlens.sources.workspace import workspace

    workspace(df.sparkSession)
    copy = df.checkpoint(eager=True)
    copy.createOrReplaceTempView(name)
    return copy


def append_rows(target: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Insert rows; columns they omit take a default expression or NULL."""
    missing = [c for c in target.columns if c not in rows.columns]
    fill = {c: (defaults or {}).get(c, F.lit(None)).cast(target.schema[c].dataType) for c in missing}
    return target.unionByName(rows.withColumns(fill).select(*target.columns))


def copy_in_batches(df: DataFrame, key: str, size: int, path: str) -> DataFrame:
    """Copy ``df`` to ``path`` with the same schema, assigning rows to batches of ``size``.

    Rows are numbered in the order of the numeric ``key`` with the distributed
    numbering of :func:`number_in_place`; batch ``n`` holds rows ``size*(n-1)+1 .. size*n``.  The
    copy is a single write (every row exactly once); the report has one row
    per batch with its size and the running total, computed without any
    global window because only the last batch can be partial.
    """
    numbered = number_in_place(df, [key], F.col(key), "_row_no")
    batched = numbered.withColumn("batch_no", F.expr(f"(_row_no - 1) div {int(size)} + 1"))
    batched.select(*df.columns).write.mode("overwrite").parquet(path)
    return (batched.groupBy("batch_no").agg(F.count(F.lit(1)).alias("batch_size"))
            .withColumn("running_total", (F.col("batch_no") - 1) * F.lit(int(size)) + F.col("batch_size")))


def range_band(col: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the half-open range ``[bounds[i], bounds[i+1])`` holding ``col``; NULL outside all."""
    expr = None
    for lo, hi, label in zip(bounds[:-1], bounds[1:], labels):
        cond = (col >= F.lit(lo)) & (col < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def write_range_partitioned(df: DataFrame, col: str, bounds: Sequence[float], labels: Sequence[str],
                            path: str, band_col: str = "band") -> tuple[DataFrame, DataFrame]:
    """Route rows to half-open value ranges written as one partition folder each.

    Rows whose value fits no range are written to ``<path>/_rejected`` instead
    (the error output).  Returns the written table (read back, so later
    filters on ``band_col`` prune partitions) and the rejected rows.
    """
    spark = df.sparkSession
    banded = df.withColumn(band_col, range_band(F.col(col), bounds, labels))
    banded.filter(F.col(band_col).isNotNull()).write.mode("overwrite").partitionBy(band_col).parquet(f"{path}/table")
    banded.filter(F.col(band_col).isNull()).drop(band_col).write.mode("overwrite").parquet(f"{path}/_rejected")
    return spark.read.parquet(f"{path}/table"), spark.read.parquet(f"{path}/_rejected")


def write_clustered(df: DataFrame, cols: Sequence[str], path: str, where: Column | None = None,
                    partition: bool = False, files: int | None = None) -> DataFrame:
    """Lay out a table (or a filtered part of it) for selective reads.

    ``partition=True`` writes one folder per value of ``cols`` (for
    low-cardinality columns: an equality filter then skips every other
    folder).  Otherwise rows are range-partitioned and sorted on ``cols`` so
    each file covers a narrow value range and Parquet min/max statistics let
    a filter skip files.
    """
    spark = df.sparkSession
    part = df if where is None else df.filter(where)
    if partition:
        # Gathers each value's rows into few files, and splits a value with many rows over several tasks.
        part.hint("rebalance", *[F.col(c) for c in cols]).write.mode("overwrite").partitionBy(*cols).parquet(path)
    else:
        n = files or max(1, spark.sparkContext.defaultParallelism)
        (part.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
         .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def write_interleaved(df: DataFrame, positions: Sequence[Column], path: str, files: int | None = None) -> DataFrame:
    """Lay out a table so that a filter on any of several columns skips most files.

    :func:`write_clustered` serves filters on its first column only.  Here the
    rows follow a space-filling curve: quantiles cut each column into cells,
    and the cell numbers are interleaved bit by bit, so a file covers a narrow
    range of every column.  ``positions`` are numbers (a day, a measurement);
    NULL and NaN come last.
    """
    spark = df.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, -(-files.bit_length() // len(positions))) + 1
    names = [f"_at{i}" for i in range(len(positions))]
    last = F.lit(float("inf"))
    placed = df.withColumns({n: F.coalesce(F.nanvl(c.cast("double"), last), last) for n, c in zip(names, positions)})
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    for name, quantiles in zip(names, placed.approxQuantile(names, shares, 0.1 / (1 << bits))):
        cuts = sorted({q for q in quantiles if abs(q) != float("inf")}) or [0.0]
        placed = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol=name, outputCol=f"{name}_cell").transform(placed)
    curve = F.lit(0).cast("long")
    for bit in reversed(range(bits)):
        for name in names:
            cell = F.shiftright(F.col(f"{name}_cell").cast("long"), bit).bitwiseAND(F.lit(1))
            curve = F.shiftleft(curve, 1).bitwiseOR(cell)
    (placed.withColumn("_curve", curve).repartitionByRange(files, "_curve", *names).sortWithinPartitions("_curve", *names)
     .select(*df.columns).write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)
