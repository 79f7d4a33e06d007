"""Keep ``demographics`` current from the change feed read as a stream.

The feed is read with Structured Streaming from a folder (or file) of
Parquet change messages.  The table, and the changes received so far, are
split into parts by a hash of the participant.  A micro-batch reads only the
parts that its changes touch, and writes only the rows that they change:

1. change ids received before are dropped, so a re-delivered message is
   applied at most once; the others are stored, and invalid ones reported;
2. a participant whose new changes all follow the last change applied to it
   continues from its current row; one with a late change is replayed from
   its original row over all of its changes, so the late one takes its place
   in ``changed_at``, then ``change_id`` order;
3. the audit rows of the replayed changes are written.  A full replay logs a
   participant anew and its row notes since when, so :func:`change_log`
   leaves out what was logged before, and neither the table nor the log
   depends on how the feed was cut into micro-batches;
4. totals per group of the table, if asked for, are carried on: what the
   changed rows held before is taken away, and what they hold now is added;
5. the changed rows are written, which completes the step.

A reader takes the newest row of each participant.  Now and then a step also
stores the merged table, so that readers never merge more than `MERGE_EVERY` steps.

Micro-batch ``n`` writes folders of its own and reads only those of earlier
ones that were completed.  If it was stopped anywhere, the restarted stream
runs it again with the same result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.changes import parse_changes, replay_changes
from cohortlens.sources.sinks import committed_versions, folder_numbers, path_exists
from cohortlens.sources.tables import schema_of
from cohortlens.sources.workspace import workspace

_STEP, _PART = "_step", "_part"
#: Steps after which the merged table is stored anew.
MERGE_EVERY = 20


def _write_step(df: DataFrame, root: str, store: str, step: int) -> None:
    """Writes what one step adds to a store, by part; a large part is written by several tasks."""
    df.hint("rebalance", F.col(_PART)).write.mode("overwrite").partitionBy(_PART).parquet(f"{root}/{store}/{_STEP}={step}")


def _read_steps(spark: SparkSession, root: str, store: str, schema: T.StructType, before: int,
                parts: set[int] | None = None, since: int = 0) -> DataFrame:
    """What the completed steps from ``since`` up to ``before`` stored for some parts (default: all)."""
    path = f"{root}/{store}"
    folders = [f"{path}/{_STEP}={step}/{_PART}={part}"
               for step in committed_versions(spark, path, f"{_STEP}=") if since <= step < before
               for part in folder_numbers(spark, f"{path}/{_STEP}={step}", f"{_PART}=") if parts is None or part in parts]
    if not folders:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(_STEP, T.IntegerType()),
                                                       T.StructField(_PART, T.IntegerType())]))
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _newest_rows(spark: SparkSession, root: str, schema: T.StructType, key: str, before: int, parts: set[int] | None = None,
                 only: DataFrame | None = None) -> DataFrame:
    """The row of each participant (of ``only``, if given) after the steps before ``before``.

    Takes the last merged table and replaces what was changed since; the changed
    rows are few, so the table itself is usually not moved between tasks.
    """
    merged = max((s for s in committed_versions(spark, f"{root}/merged", f"{_STEP}=") if s < before), default=0)
    whole = _read_steps(spark, root, "merged" if merged else "table", schema, merged + 1, parts, merged)
    changed = _read_steps(spark, root, "table", schema, before, parts, merged + 1)
    if only is not None:
        whole, changed = (rows.join(only.select(key), key, "left_semi") for rows in (whole, changed))
    newest = (changed.groupBy(key).agg(F.max_by(F.struct(*[c for c in changed.columns if c != key]), _STEP).alias("_row"))
              .select(key, "_row.*"))
    return whole.join(newest.select(key), key, "left_anti").unionByName(newest).drop(_STEP)


class Totals(NamedTuple):
    """Sums to keep per group of the table's rows: group columns and summed columns, as expressions of a row."""

    by: dict[str, Column]
    sums: dict[str, Column]

    def of(self, rows: DataFrame, sign: int = 1) -> DataFrame:
        return (rows.select(*[c.alias(n) for n, c in self.by.items()], *[(c * sign).alias(n) for n, c in self.sums.items()])
                .groupBy(*self.by).agg(*[F.sum(n).alias(n) for n in self.sums]))


def _write_totals(totals: DataFrame, root: str, step: int) -> None:
    totals.coalesce(1).write.mode("overwrite").parquet(f"{root}/totals/{_STEP}={step}")


def _read_totals(spark: SparkSession, root: str, before: int) -> DataFrame:
    step = max(s for s in committed_versions(spark, f"{root}/totals", f"{_STEP}=") if s < before)
    return spark.read.parquet(f"{root}/totals/{_STEP}={step}")


def _with_state(base: DataFrame) -> DataFrame:
    """Original rows as the table keeps them: whether the row exists, its last change, and the step its log starts at."""
    return base.withColumns({"_exists": F.lit(True), "_logged_from": F.lit(0),
                             "_last": F.lit(None).cast("struct<changed_at:timestamp_ntz,change_id:bigint>")})


def _start(spark: SparkSession, base: DataFrame, root: str, key: str, parts: int, totals: Totals | None) -> int:
    """Stores the original table in parts, and its totals, unless an earlier run did; returns the number of parts, which then stays."""
    if not path_exists(spark, f"{root}/parts/_SUCCESS"):
        spark.createDataFrame([(parts,)], "parts int").write.mode("overwrite").parquet(f"{root}/parts")
    parts = spark.read.parquet(f"{root}/parts").first()["parts"]
    if 0 not in committed_versions(spark, f"{root}/table", f"{_STEP}="):
        _write_step(_with_state(base).withColumn(_PART, _part_of(key, parts)), root, "table", 0)
    if totals and not committed_versions(spark, f"{root}/totals", f"{_STEP}="):
        _write_totals(totals.of(current_table(spark, base, root, key)), root, _last_step(spark, root))
    return parts


def _part_of(key: str, parts: int) -> Column:
    return F.pmod(F.hash(key), F.lit(parts))


def apply_micro_batch(spark: SparkSession, changes: DataFrame, batch_id: int, base: DataFrame, root: str,
                      payload_fields: dict, audited: tuple, parts: int, key: str = "participant_id",
                      totals: Totals | None = None, chunks: int | None = None) -> None:
    """Apply one micro-batch of raw change messages (see the module docstring)."""
    step = batch_id + 1
    workspace(spark)
    raw_cols = [f.name for f in schema_of("demographics_changes").fields]
    parsed = parse_changes(changes.select(*raw_cols), payload_fields).drop("source", "received_at")
    change_schema, table_schema = parsed.schema, _with_state(base).schema
    parsed = parsed.withColumn(_PART, _part_of(key, parts)).checkpoint(eager=True)
    touched_parts = {r[0] for r in parsed.select(_PART).distinct().collect()}
    received = _read_steps(spark, root, "changes", change_schema, step, touched_parts)
    _write_step(parsed.join(received.select("change_id"), "change_id", "left_anti"), root, "changes", step)
    fresh = _read_steps(spark, root, "changes", change_schema, step + 1, touched_parts, step)
    _write_step(fresh.where(F.col("reason").isNotNull()).select("change_id", key, "operation", "reason", _PART),
                root, "quarantine", step)

    valid = fresh.where(F.col("reason").isNull())
    current = _newest_rows(spark, root, table_schema, key, step, touched_parts, valid.select(key).distinct()).checkpoint(eager=True)
    position = F.struct("changed_at", "change_id")
    touched = (valid.groupBy(key).agg(F.min(position).alias("_from"), F.max(position).alias("_to"))
               .join(current.select(key, "_last", "_logged_from"), key, "left")
               .withColumn("_late", F.coalesce(F.col("_from") < F.col("_last"), F.lit(False)))
               .checkpoint(eager=True))
    in_order, late = touched.where(~F.col("_late")).select(key), touched.where("_late").select(key)
    rows = current.where("_exists").select(*base.columns).join(in_order, key, "left_semi")
    to_replay = valid.join(in_order, key, "left_semi")
    if not late.isEmpty():
        original = _read_steps(spark, root, "table", table_schema, 1, touched_parts).select(*base.columns)
        history = _read_steps(spark, root, "changes", change_schema, step + 1, touched_parts)
        rows = rows.unionByName(original.join(late, key, "left_semi"))
        to_replay = to_replay.unionByName(history.where(F.col("reason").isNull()).join(late, key, "left_semi"))
    final, events = replay_changes(rows, to_replay, key, list(payload_fields), chunks, audited, materialize=True)
    _write_step(events.where("applied").withColumn(_PART, _part_of(key, parts)), root, "audit", step)

    logged_from = F.when(F.col("_late"), F.lit(step)).otherwise(F.coalesce("_logged_from", F.lit(0)))
    replaced = (touched.select(key, logged_from.alias("_logged_from"), F.greatest("_to", "_last").alias("_last"))
                .join(final.withColumn("_exists", F.lit(True)), key, "left")
                .withColumns({"_exists": F.coalesce("_exists", F.lit(False)), _PART: _part_of(key, parts)}))
    if totals:
        replaced = replaced.checkpoint(eager=True)
        _write_totals(_read_totals(spark, root, step).unionByName(totals.of(current.where("_exists"), -1))
                      .unionByName(totals.of(replaced.where("_exists"))).groupBy(*totals.by)
                      .agg(*[F.sum(n).alias(n) for n in totals.sums]), root, step)
    _write_step(replaced, root, "table", step)
    if step % MERGE_EVERY == 0:
        _write_step(_newest_rows(spark, root, table_schema, key, step + 1), root, "merged", step)


def _last_step(spark: SparkSession, root: str) -> int:
    return max(committed_versions(spark, f"{root}/table", f"{_STEP}="), default=0)


def current_table(spark: SparkSession, base: DataFrame, root: str, key: str = "participant_id") -> DataFrame:
    """The table after the last completed micro-batch, with the columns of ``base``."""
    table = _newest_rows(spark, root, _with_state(base).schema, key, _last_step(spark, root) + 1)
    return table.where("_exists").select(*base.columns)


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The stored totals after the last completed micro-batch; groups that lost all their rows are still listed."""
    return _read_totals(spark, root, _last_step(spark, root) + 1)


def change_log(spark: SparkSession, base: DataFrame, root: str, key: str = "participant_id") -> DataFrame:
    """Every change applied up to the last completed micro-batch, once, with its images."""
    last = _last_step(spark, root)
    steps = [s for s in committed_versions(spark, f"{root}/audit", f"{_STEP}=") if s <= last]
    with_rows = [s for s in steps if folder_numbers(spark, f"{root}/audit/{_STEP}={s}", f"{_PART}=")]
    if not with_rows:
        raise FileNotFoundError(f"no change was applied under {root}")
    schema = spark.read.parquet(f"{root}/audit/{_STEP}={with_rows[0]}").drop(_PART).schema
    logged = _read_steps(spark, root, "audit", schema, last + 1)
    rows = _newest_rows(spark, root, _with_state(base).schema, key, last + 1)
    return (logged.join(rows.select(key, "_logged_from"), key).where(F.col(_STEP) >= F.col("_logged_from"))
            .drop(_STEP, _PART, "_logged_from"))


def run_change_stream(spark: SparkSession, feed_path: str, base: DataFrame, root: str, payload_fields: dict,
                      audited: tuple, max_files_per_trigger: int | None = None, key: str = "participant_id",
                      parts: int = 64, totals: Totals | None = None) -> DataFrame:
    """Process every message now in ``feed_path`` (resuming from the checkpoint under ``root``) and
    return the current table.

    ``parts`` counts when a stream starts for the first time; choose it so that
    a part of the table fits a few tasks.  ``totals`` are counted once and
    carried on from then; see :func:`current_totals`.
    """
    parts = _start(spark, base, root, key, parts, totals)
    reader = spark.readStream.schema(schema_of("demographics_changes"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_path)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: apply_micro_batch(spark, df, batch_id, base, root, payload_fields,
                                                                  audited, parts, key, totals))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return current_table(spark, base, root)
