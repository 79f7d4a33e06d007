"""Window-style operators that stay distributed.

An ordered window without a partition key sends every row to one task.
The operators here avoid that: global numbering range-partitions the rows
and adds per-partition offsets; group means and group flags are computed
with a partial aggregate and joined back; running sums cut each group into
ordered chunks and prefix-sum the chunk totals, so a hot group never has
to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import broadcast_if_few


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without a single-task window.

    Rows are range-partitioned on the sort key (Spark samples the key to
    pick boundaries, splitting ties on later key columns), sorted within
    each partition, checkpointed, and numbered by their position plus the
    number of rows in earlier partitions.  Only the per-partition counts
    (one row per partition, a bound known in advance) are broadcast.
    ``order`` must be a total order (end with a unique column) for the
    numbering to be repeatable.
    """
    from cohortlens.sources.workspace import workspace

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _cols(order)
    placed = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)))
    # Range boundaries are sampled per exchange, so the counts and the
    # positions must come from one materialisation of the partitioned rows.
    # A reliable checkpoint (in the shared checkpoint folder) provides it and
    # also survives the loss of an executor.
    workspace(spark)
    placed = placed.checkpoint(eager=True)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
            .drop("_part", "_pos", "_offset"))


def number_in_place(df: DataFrame, order: Sequence[str | Column], position: Column, name: str = "row_number",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` like :func:`number_rows`, without keeping a copy of them.

    ``position`` is a number, never NULL or NaN, that doesn't fall along
    ``order``, such as an id or a day.  A quantile sketch of it gives
    boundaries that cut the rows into ranges of about equal size.  The
    boundaries are constants of the plan, so rows counted in one pass are the
    same as those numbered in another.  Rows with equal positions share a range.
    """
    n = max(2, partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = df.withColumn("_at", position.cast("double"))
    quantiles = placed.approxQuantile("_at", [i / n for i in range(1, n)], 0.25 / n)
    cuts = sorted({q for q in quantiles if abs(q) != float("inf")}) or [0.0]
    ranged = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_at", outputCol="_range").transform(placed)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*_cols(order)))
    return (ranged.withColumn(name, within).join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col(name) + F.col("_offset")).select(*df.columns, name))


def dense_rank_by(df: DataFrame, col: str, descending: bool = True, name: str = "dense_rank",
                  nth: int | None = None) -> DataFrame:
    """Dense rank of ``col`` (1 = highest when ``descending``); NULLs are not ranked.

    The distinct values are ranked once and joined back, so the ranking
    work is over distinct values, not rows.  With ``nth`` only rows of that
    rank are returned and only the top ``nth`` distinct values are kept
    (a top-k, not a sort of everything).
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    key = F.col(col).desc() if descending else F.col(col).asc()
    if nth is not None:
        top = values.orderBy(key).limit(nth)
        ranked = number_rows(top, [key], name, partitions=1)
        return df.join(ranked.where(F.col(name) == nth), col)
    ranked = number_rows(values, [key], name)
    return df.join(broadcast_if_few(ranked), col, "left")


def ordered_chunks(df: DataFrame, by: Sequence[str], order: Sequence[str], chunks: int | None = None,
                   name: str = "_chunk") -> DataFrame:
    """Cut rows into chunks that are contiguous runs of the order ``(*by, *order)``.

    Rows are range-partitioned on the full key, so a group larger than a
    partition is spread over consecutive chunks (a hot group is split, even
    if all its rows share one timestamp) and chunk ids increase along each
    group's order.  Range boundaries are sampled per evaluation, so the
    chunked rows are checkpointed once and every later use sees the same
    chunks.
    """
    from cohortlens.sources.workspace import workspace

    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartitionByRange(n, *[*by, *order]).withColumn(name, F.spark_partition_id().cast("long"))
    workspace(spark)
    return out.checkpoint(eager=True)


def grouped_chunks(df: DataFrame, by: str, order: Sequence[str], chunks: int | None = None, name: str = "_chunk") -> DataFrame:
    """Cut only large groups into chunks of ``order``, and keep the rows of each chunk in one partition.

    ``order`` ends with a unique column.  A bounded sample, taken by a hash of
    that column, shows which groups hold more than about two partitions' share
    of the rows and where to cut them; every other group is one chunk.  The
    sample only decides how evenly rows are spread.  The rows are shuffled and
    sorted once and checkpointed by group and chunk, so that windows, aggregates
    and joins on these neither shuffle nor sort them again.
    """
    from cohortlens.sources.workspace import workspace

    workspace(df.sparkSession)
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = 20 * n
    place = F.struct(*order)
    places = df.select(by, place.alias("_place"), F.xxhash64(order[-1]).alias("_hash"))
    sample = places.where(F.pmod("_hash", F.lit(64)) == 0).orderBy("_hash").limit(most).checkpoint(eager=True)
    size = sample.count()
    if size < most:  # a small table
        sample = places.orderBy("_hash").limit(most).checkpoint(eager=True)
        size = sample.count()
    share = max(1, size // n)
    cuts = (sample.groupBy(by).agg(F.array_sort(F.collect_list("_place")).alias("_cuts")).where(F.size("_cuts") >= 2 * share)
            .withColumn("_cuts", F.filter("_cuts", lambda _, i: i % share == share - 1)))
    passed = F.size(F.filter("_cuts", lambda cut: cut < place))
    # Spark forgets the partitioning of rows stored from an adaptive plan, and that by a column which an
    # aggregate only passed on, hence the setting and the new name until the rows are stored.
    chunked = (df.join(F.broadcast(cuts), by, "left")
               .withColumn(name, F.when(F.col("_cuts").isNotNull(), passed).otherwise(0).cast("long")).drop("_cuts")
               .withColumnRenamed(by, "_by"))
    conf, setting = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(setting)
    conf.set(setting, "false")
    try:
        placed = chunked.repartition(n, "_by", name).sortWithinPartitions("_by", name, *order).checkpoint(eager=True)
    finally:
        conf.set(setting, before)
    return placed.withColumnRenamed("_by", by)


def running_total(df: DataFrame, value: str | Sequence[str], order: Sequence[str], by: Sequence[str],
                  name: str | Sequence[str], chunks: int | None = None) -> DataFrame:
    """Running sums of one or more ``value`` columns per ``by`` in ``order`` (a total order within a group).

    A parallel prefix sum: rows are cut into ordered chunks
    (:func:`ordered_chunks`), chunk totals are prefix-summed with a window
    over chunks (one row per chunk and group), and rows are summed within
    their chunk.  A group holding a large share of all rows is therefore
    spread over many tasks.
    """
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    rows = ordered_chunks(df, by, order, chunks)
    totals = rows.groupBy(*by, "_chunk").agg(*[F.sum(v).alias(f"_total{i}") for i, v in enumerate(values)])
    prior = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_chunk", *[F.coalesce(F.sum(f"_total{i}").over(prior), F.lit(0)).alias(f"_before{i}")
                                             for i in range(len(values))])
    within = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = rows.join(offsets, [*by, "_chunk"]).withColumns(
        {n: F.col(f"_before{i}") + F.sum(v).over(within) for i, (v, n) in enumerate(zip(values, names))})
    return out.drop("_chunk", *[f"_before{i}" for i in range(len(values))])
