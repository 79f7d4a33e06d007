"""Tables stored in pages, any of which can be opened directly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.windows import number_in_place
from cohortlens.sources.sinks import committed_versions, path_exists, read_version, write_version

#: Pages that share a folder.  More make fewer, larger files, of which a reader of one page skips more.
PAGES_PER_SHELF = 100


def write_pages(df: DataFrame, order: Sequence[str | Column], position: Column, size: int, path: str, shown: Sequence[str]) -> DataFrame:
    """Stores all rows in pages of ``size`` in ``order`` and returns the stored index, a row per page.

    The index holds ``page`` (from 1), ``page_rows`` and the ``shown`` columns of
    the page's first and last row.  ``position`` is a number that doesn't fall
    along ``order`` (see :func:`number_in_place`).  Each call stores a new version.
    """
    spark = df.sparkSession
    numbered = number_in_place(df, order, position, "_row")
    paged = numbered.withColumn("_page", F.expr(f"(_row - 1) div {int(size)} + 1"))
    shelved = paged.withColumn("_shelf", F.expr(f"(_page - 1) div {PAGES_PER_SHELF}"))
    version = write_version(shelved, f"{path}/rows", partition_by=["_shelf"])
    stored = read_version(spark, f"{path}/rows", version) if path_exists(spark, _folder(path, version, 0)) else paged.limit(0)
    row = F.struct(*shown)
    index = stored.groupBy(F.col("_page").alias("page")).agg(
        F.count(F.lit(1)).alias("page_rows"), F.min_by(row, "_row").alias("first"), F.max_by(row, "_row").alias("last"))
    ends = [F.col(end)[c].alias(f"{end}_{c}") for end in ("first", "last") for c in shown]
    write_version(index.select("page", "page_rows", *ends), f"{path}/index", version)
    return read_version(spark, f"{path}/index", version)


def read_page(spark: SparkSession, path: str, page: int, table: DataFrame) -> DataFrame:
    """The rows of one page of the last version in order; only the page's own folder is opened.

    ``table`` gives the columns; a page that doesn't exist has no rows.
    """
    version = committed_versions(spark, f"{path}/index")[-1]
    folder = _folder(path, version, (page - 1) // PAGES_PER_SHELF)
    if not path_exists(spark, folder):
        return table.limit(0)
    return spark.read.parquet(folder).where(F.col("_page") == page).orderBy("_row").select(*table.columns)


def _folder(path: str, version: int, shelf: int) -> str:
    return f"{path}/rows/version={version:06d}/_shelf={shelf}"
