"""Participants over time: past versions of their registration, and erasure after they withdraw.

A change is valid, ordered and rejected here as when the feed is applied to
``demographics`` (see :mod:`cohortlens.plans.registry`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.plans.registry import parsed_changes, replay_feed
from cohortlens.sources import COHORT_TABLES, scan
from cohortlens.sources.sinks import path_exists
from cohortlens.sources.workspace import input_tag, job_dir, workspace


def registration_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every ``demographics`` row, with the period ``[valid_from, valid_to)`` in which it held.

    The stored row is a participant's first version; each insert or update
    that takes effect starts another.  Versions are numbered, and find their
    end, within the chunks in which the feed was replayed.  Only one row per
    participant and chunk is moved to connect the chunks, so the history needs
    no further shuffle of all changes, and a participant with a large share of
    them is spread over many tasks.
    """
    demographics = scan(spark, data_dir, "demographics")
    values = [c for c in demographics.columns if c != "participant_id"]
    _, events, _ = replay_feed(spark, data_dir, audited=values, keep_chunks=True)
    effective = events.where("applied").withColumn("_written", (F.col("op") != "delete").cast("int"))
    chunks = effective.groupBy("participant_id", "_chunk").agg(F.sum("_written").alias("_versions"), F.min("changed_at").alias("_first"))
    stored = demographics.select("participant_id", F.lit(1).alias("_stored"))
    along = Window.partitionBy("participant_id").orderBy("_chunk")
    earlier = F.sum("_versions").over(along.rowsBetween(Window.unboundedPreceding, -1))
    links = chunks.join(stored, "participant_id", "left").select(
        "participant_id", "_chunk", (F.coalesce("_stored", F.lit(0)) + F.coalesce(earlier, F.lit(0))).alias("_earlier"),
        F.lead("_first").over(along).alias("_next"))
    in_chunk = Window.partitionBy("participant_id", "_chunk").orderBy("changed_at", "change_id")
    changed = (effective.withColumn("_version", F.sum("_written").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_end", F.lead("changed_at").over(in_chunk)).where("_written = 1")
               .join(links, ["participant_id", "_chunk"])
               .select("participant_id", (F.col("_earlier") + F.col("_version")).alias("version"), "change_id",
                       F.col("changed_at").alias("valid_from"), F.coalesce("_end", "_next").alias("valid_to"),
                       *[F.col(f"new_{c}").alias(c) for c in values]))
    ends = chunks.groupBy("participant_id").agg(F.min("_first").alias("valid_to"))
    first = demographics.join(ends, "participant_id", "left").select(
        "participant_id", F.lit(1).cast("bigint").alias("version"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to", *values)
    return first.unionByName(changed)


def demographics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past and present versions of every ``demographics`` row, stored as a table to look up any date.

    The history is stored under the state of the tables that it was made from,
    and made again only when they have changed.
    """
    feed, table = (scan(spark, data_dir, t) for t in ("demographics_changes", "demographics"))
    changes, last, digest = feed.agg(F.count(F.lit(1)), F.max("change_id"), F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)"))).first()
    rows = table.agg(F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()[0]
    path = f"{job_dir(spark, 'demographics_history', data_dir)}/{input_tag(f'{changes} {last} {digest} {rows}')}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        registration_versions(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def baseline_at_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's demographics as they stood at the start of the day they signed the consent form.

    Later corrections don't show.  Without a date, or a version that held
    then, the version and its values are NULL.
    """
    signed = scan(spark, data_dir, "documentation_track").select("participant_id", "date_form_signed")
    versions = demographics_history(spark, data_dir)
    start = F.col("date_form_signed").cast("timestamp_ntz")
    # An inner join first: its skewed side can be split, and at most one version per participant is left.
    held = (versions.join(signed, "participant_id")
            .where((F.col("valid_from").isNull() | (F.col("valid_from") <= start))
                   & (F.col("valid_to").isNull() | (F.col("valid_to") > start)) & start.isNotNull())
            .drop("change_id", "valid_from", "valid_to", "date_form_signed"))
    return signed.join(held, "participant_id", "left")


def withdrawn_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose registration was deleted and not inserted again later, whether or not they are enrolled."""
    changes = parsed_changes(spark, data_dir).where(F.col("reason").isNull() & F.col("op").isin("insert", "delete"))
    last = changes.groupBy("participant_id").agg(F.max_by("op", F.struct("changed_at", "change_id")).alias("_last"))
    return last.where(F.col("_last") == "delete").select("participant_id")


def withdrawn_participants_erasure(spark: SparkSession, data_dir: str, parallel_tables: int = 8) -> DataFrame:
    """Write the eleven cohort tables without withdrawn participants, and report what each one lost."""
    root = job_dir(spark, "withdrawn_participants_erasure", data_dir)
    workspace(spark)
    withdrawn = withdrawn_participants(spark, data_dir).checkpoint(eager=True)

    def erase(table: str) -> None:
        (scan(spark, data_dir, table).join(withdrawn, "participant_id", "left_anti")
         .write.mode("overwrite").parquet(f"{root}/{table}"))

    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        list(pool.map(erase, COHORT_TABLES))
    ids = None
    for table in COHORT_TABLES:
        part = scan(spark, data_dir, table).select(F.lit(table).alias("table_name"), "participant_id")
        ids = part if ids is None else ids.unionByName(part)
    counts = (ids.groupBy("table_name", "participant_id").agg(F.count(F.lit(1)).alias("_rows"))
              .join(withdrawn.withColumn("_gone", F.lit(True)), "participant_id", "left")
              .groupBy("table_name").agg(F.sum("_rows").alias("_read"), F.sum(F.when(F.col("_gone"), F.col("_rows"))).alias("_removed"),
                                         F.count("_gone").alias("_participants")))
    names = spark.createDataFrame([(t,) for t in COHORT_TABLES], "table_name string")
    read, removed, participants = (F.coalesce(c, F.lit(0)) for c in ("_read", "_removed", "_participants"))
    return names.join(counts, "table_name", "left").select(
        "table_name", read.alias("rows_read"), removed.alias("rows_removed"), (read - removed).alias("rows_kept"),
        participants.alias("participants_removed"))
