"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources.workspace import workspace


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost no rerun.

    Spark removes the files when the frame is no longer in use if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    workspace(df.sparkSession)
    return df.checkpoint()


def map_rows(df: DataFrame, make: Callable[[], Callable[..., list[list]]], schema: str) -> DataFrame:
    """Arrow batches of ``df`` through a function of its columns (Python lists) that returns columns for ``schema``.

    ``make`` runs once per task and returns that function, so models and
    caches are set up once.  Batches hold few rows where texts are long.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    names = fields.names
    types = [_arrow_type(f.dataType.simpleString()) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for part in _slices(batch):
                columns = apply(*[column.to_pylist() for column in part.columns])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return df.mapInArrow(run, fields)


def keep_rows(df: DataFrame, columns: list[str], make: Callable[[], Callable[..., list[bool]]]) -> DataFrame:
    """Rows of ``df``, whole and as they are, for which a function of ``columns`` (Python lists) says true.

    Rows are judged in place, so repeated or null keys make no difference.
    """
    places = [df.columns.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = make()
        for batch in batches:
            for part in _slices(batch):
                yield part.filter(pa.array(judge(*[part[i].to_pylist() for i in places]), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(), "string": pa.string(),
            "binary": pa.binary(), "boolean": pa.bool_()}[name]


def _slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``most_bytes``; a single longer row stays whole."""
    rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def unused(columns: list[str], *names: str) -> list[str]:
    """The names, each with as many underscores as it takes to clash with no column; Spark ignores case."""
    taken, out = {c.lower() for c in columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def number_within(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``name``: gapless numbers from 0 within each value of ``key``.

    ``rows`` must be settled.  Rows are numbered within a key and input
    partition and then moved up by what earlier partitions hold, so that a key
    with a large share of all rows is still numbered by many tasks.
    """
    part, place, before, own_key, own_part = unused([name, *rows.columns], "part", "place", "before", "own_key", "own_part")
    placed = rows.withColumn(part, F.spark_partition_id()).withColumn(place, F.monotonically_increasing_id())
    counts = placed.groupBy(key, part).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col(key).alias(own_key), F.col(part).alias(own_part),
                           F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    within = F.row_number().over(Window.partitionBy(key, part).orderBy(place)) - 1
    return (placed.withColumn(name, within)
            .join(counts, F.col(key).eqNullSafe(F.col(own_key)) & (F.col(part) == F.col(own_part)))
            .withColumn(name, F.col(name) + F.col(before)).select(*rows.columns, name))
