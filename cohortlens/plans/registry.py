"""Jobs over the registration system's change feed (``demographics_changes``).

The feed carries inserts, updates and deletes of ``demographics`` rows,
with JSON payloads holding the new values.  Messages can be re-delivered
(the same ``change_id`` twice), arrive late and out of order, and some are
invalid.  The jobs here classify the feed, replay it onto ``demographics``
in event order, and report what was rejected, what was applied (the audit
log) and what the payloads contain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import div_round, exact, group_label
from cohortlens.operators.changes import block_deletes, parse_changes, replay_changes
from cohortlens.operators.joins import join_not_in
from cohortlens.operators.routines import generate_codes
from cohortlens.operators.windows import number_rows, running_total
from cohortlens.plans import sqltext as S
from cohortlens.plans.definitions import high_risk_pregnancy
from cohortlens.sources import scan
from cohortlens.sources.sinks import read_version, write_version
from cohortlens.sources.workspace import job_dir, workspace
from cohortlens.streaming.change_stream import Totals, change_log, current_totals, run_change_stream

# Payload members of a demographics change and the column type each is read as.
PAYLOAD_FIELDS = {
    "ethnicity": "string",
    "age_above_30": "int",
    "height_m": "double",
    "bmi_kgm2_v1": "double",
    "smoking": "string",
    "highrisk": "int",
}

# Columns whose before and after values the audit log keeps.
AUDITED = ("ethnicity", "age_above_30", "height_m", "bmi_kgm2_v1")

DUPLICATE_MESSAGE = "Duplicate participant_id already exist "
VIEW_DELETE_NOTICE = "Deletion from view vw_participant_ethnicity is not allowed."



def parsed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with copies removed and every change classified (``reason`` is NULL when valid)."""
    return parse_changes(scan(spark, data_dir, "demographics_changes"), PAYLOAD_FIELDS)


def change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that cannot be applied, once per ``change_id``, with the reason."""
    return (parsed_changes(spark, data_dir).where(F.col("reason").isNotNull())
            .select("change_id", "participant_id", "operation", "reason"))


def _bad_member_sql(name: str, dtype: str) -> str:
    kind = {"string": None, "int": "INTEGER", "double": "DOUBLE"}[dtype]
    present = f"(json_type(obj, '$.{name}') IS NOT NULL AND json_type(obj, '$.{name}') <> 'NULL')"
    if kind is None:
        return "false"
    return f"({present} AND TRY_CAST(obj->>'$.{name}' AS {kind}) IS NULL)"


# DuckDB common table expressions classifying the feed, shared by the statements below.
_CLASSIFIED_FEED_SQL = f"""
c AS (SELECT DISTINCT ON (change_id) * FROM demographics_changes),
p AS (SELECT change_id, participant_id, operation, changed_at, payload, lower(trim(operation)) AS op,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj FROM c),
r AS (SELECT *, CASE
        WHEN participant_id IS NULL THEN 'missing_participant'
        WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'bad_operation'
        WHEN op IN ('insert', 'update') AND (obj IS NULL OR {' OR '.join(_bad_member_sql(n, t) for n, t in PAYLOAD_FIELDS.items())})
          THEN 'bad_payload' END AS reason FROM p)"""

CHANGE_QUARANTINE_SQL = f"""
WITH {_CLASSIFIED_FEED_SQL}
SELECT change_id, participant_id, operation, reason FROM r WHERE reason IS NOT NULL
"""


def replay_feed(spark: SparkSession, data_dir: str, chunks: int | None = None, materialize: bool = False,
                audited: Sequence[str] = AUDITED, keep_chunks: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay the valid feed onto ``demographics``: ``(final table, per-change events, parsed feed)``.

    With ``materialize`` the parsed feed, the chunk states and the events
    are each checkpointed once, for jobs that write several outputs.
    """
    parsed = parsed_changes(spark, data_dir)
    if materialize:
        # Keep what the replay and the reports use.
        workspace(spark)
        parsed = parsed.drop("source", "received_at").checkpoint(eager=True)
    base = scan(spark, data_dir, "demographics")
    final, events = replay_changes(base, parsed, "participant_id", list(PAYLOAD_FIELDS), chunks, audited,
                                   materialize=materialize, keep_chunks=keep_chunks)
    if materialize:
        events = events.checkpoint(eager=True)
    return final, events, parsed


def audit_rows(events: DataFrame) -> DataFrame:
    """Audit log rows of applied changes, numbered in application order (``changed_at``, then ``change_id``)."""
    applied = events.where(F.col("applied"))
    images = []
    for c in AUDITED:
        for side in ("old", "new"):
            col = F.col(f"{side}_{c}")
            if c in ("height_m", "bmi_kgm2_v1"):
                col = col.try_cast("decimal(10,2)")  # a value too large for the log doesn't stop the batch
            images.append(col.alias(f"{side}_{c}"))
    op = F.initcap(F.col("op"))
    rows = applied.select("change_id", "participant_id", op.alias("operation"), *images,
                          F.col("changed_at").alias("changed_date"))
    numbered = number_rows(rows, ["changed_date", "change_id"], "log_id")
    return numbered.select("log_id", "change_id", "participant_id", "operation",
                           *[f"{s}_{c}" for c in AUDITED for s in ("old", "new")], "changed_date")


def demographics_change_apply(spark: SparkSession, data_dir: str, chunks: int | None = None) -> DataFrame:
    """Apply the change feed to ``demographics`` and write the results of the batch.

    Writes, under the job folder, a new ``demographics`` version (never the
    input), the quarantined changes, the rejected inserts and the audit log,
    all tagged with the batch (the highest ``change_id`` of the feed), so a
    replay of the same feed rewrites the same files.  Returns the new table
    with the derived ``high_risk_pregnancy`` flag.
    """
    final, events, parsed = replay_feed(spark, data_dir, chunks, materialize=True)
    root = job_dir(spark, "demographics_change_apply", data_dir)
    batch = parsed.agg(F.max("change_id")).first()[0] or 0
    write_version(final.withColumn("high_risk_pregnancy", high_risk_pregnancy()), f"{root}/demographics", version=batch)
    tag = F.lit(batch).alias("batch_id")
    (parsed.where(F.col("reason").isNotNull()).select("change_id", "participant_id", "operation", "reason", tag)
     .write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch}"))
    rejected_inserts(events).write.mode("overwrite").parquet(f"{root}/rejected/batch_id={batch}")
    audit_rows(events).write.mode("overwrite").parquet(f"{root}/audit_log/batch_id={batch}")
    return read_version(spark, f"{root}/demographics", batch)


def rejected_inserts(events: DataFrame) -> DataFrame:
    """Valid inserts that did not apply because the id existed at their turn."""
    rej = events.where((F.col("op") == "insert") & ~F.col("applied"))
    return rej.select("change_id", "participant_id", "changed_at",
                      F.concat(F.lit(DUPLICATE_MESSAGE), F.col("participant_id").cast("string")).alias("message"))


def duplicate_key_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts of an id that already exists when they apply.

    Only earlier inserts and deletes decide that, so the replay leaves out updates and all values.
    """
    writes = parsed_changes(spark, data_dir).where(F.col("op") != "update")
    ids = scan(spark, data_dir, "demographics").select("participant_id")
    _, events = replay_changes(ids, writes, "participant_id", [])
    return rejected_inserts(events)


def demographics_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log row per applied insert, update and delete, with old and new images and the change time.

    The log is stored under the batch of its changes (the highest
    ``change_id`` of the feed); replaying a feed stores the same rows again.
    """
    _, events, _ = replay_feed(spark, data_dir)
    batch = scan(spark, data_dir, "demographics_changes").agg(F.max("change_id")).first()[0] or 0
    path = f"{job_dir(spark, 'demographics_audit_log', data_dir)}/batch_id={batch}"
    audit_rows(events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def blocked_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuse deletes against the participant-ethnicity view: one notice per request for a present id.

    The view (``vw_participant_ethnicity``) is registered and left unchanged.
    """
    d = scan(spark, data_dir, "demographics")
    view = d.select("participant_id", "ethnicity")
    view.createOrReplaceTempView("vw_participant_ethnicity")
    # A delete is valid whatever its payload, so requests need no payload parsing.
    requests = (scan(spark, data_dir, "demographics_changes")
                .where(F.col("participant_id").isNotNull() & (F.lower(F.trim("operation")) == "delete"))
                .select("change_id", "participant_id").dropDuplicates(["change_id"]))
    _, refused = block_deletes(view, requests, "participant_id", VIEW_DELETE_NOTICE)
    return refused


BLOCKED_DELETES_SQL = f"""
SELECT change_id, participant_id, '{VIEW_DELETE_NOTICE}' AS notice
FROM (SELECT DISTINCT ON (change_id) change_id, participant_id, operation FROM demographics_changes) c
WHERE participant_id IS NOT NULL AND lower(trim(operation)) = 'delete'
  AND participant_id IN (SELECT participant_id FROM demographics)
"""


def participant_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact name (as JSON text) and city (as plain text) from payloads that hold a contact object.

    Each payload is parsed once, and re-delivered copies are removed after
    the extraction, so the shuffle carries the two fields, not the payload.
    """
    feed = scan(spark, data_dir, "demographics_changes").withColumn(
        "_contact", F.try_variant_get(F.try_parse_json("payload"), "$.contact", "variant"))
    contact = F.col("_contact")
    name = F.try_variant_get(contact, "$.name", "variant")
    rows = feed.where(F.coalesce(F.schema_of_variant(contact).startswith("OBJECT"), F.lit(False))).select(
        "change_id", "participant_id", F.to_json(name).alias("participant_name"),
        F.try_variant_get(contact, "$.address.city", "string").alias("city_name"))
    return rows.dropDuplicates(["change_id"])


PARTICIPANT_JSON_FIELDS_SQL = """
SELECT change_id, participant_id, CAST(payload -> '$.contact.name' AS VARCHAR) AS participant_name,
       payload ->> '$.contact.address.city' AS city_name
FROM (SELECT DISTINCT ON (change_id) * FROM demographics_changes) c
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.contact') = 'OBJECT'
"""


def participant_codes(spark: SparkSession, data_dir: str, width: int = 16, seed: int = 11) -> DataFrame:
    """A ``width``-digit code per id named in the feed: the id followed by seeded random digits.

    Ids not enrolled in ``demographics`` get no code and 0 digits added.
    Digits come from a hash of id, seed and position, so codes do not
    depend on partitioning.
    """
    ids = (scan(spark, data_dir, "demographics_changes").select("participant_id")
           .where(F.col("participant_id").isNotNull()).distinct())
    enrolled = scan(spark, data_dir, "demographics").select("participant_id").distinct().withColumn("_enrolled", F.lit(True))
    return generate_codes(ids.join(enrolled, "participant_id", "left"), "participant_id", width, F.col("_enrolled"), seed)


def decrement_chain(spark: SparkSession, data_dir: str, start: int = 50, chunks: int | None = None) -> DataFrame:
    """Per participant, an edit allowance that starts at ``start`` and drops with every valid change.

    Each change is a numbered step (in ``changed_at``, then ``change_id``
    order) that costs the number of payload members it sets (at least 1).
    The output shows each step's cost, the value after it and the drop from
    the previous value; step 0 is the start, before any change.  Running sums use ordered chunks, so a participant
    with a large share of the feed is not summed in one task.
    """
    parsed = parsed_changes(spark, data_dir).where(F.col("reason").isNull())
    members = sum((F.col(f"{n}__present").cast("int") for n in PAYLOAD_FIELDS), F.lit(0))
    cost = F.when(F.col("op") == "delete", F.lit(1)).otherwise(F.greatest(members, F.lit(1)))
    steps = parsed.select("participant_id", "change_id", "changed_at", cost.alias("step"), F.lit(1).alias("_one"))
    order = ["changed_at", "change_id"]
    with_no = running_total(steps, ["step", "_one"], order, ["participant_id"], ["_spent", "step_no"], chunks)
    chain = with_no.select("participant_id", F.col("step_no").cast("long").alias("step_no"), "change_id", "changed_at",
                           "step", (F.lit(start) - F.col("_spent")).cast("long").alias("value"),
                           F.col("step").cast("long").alias("value_drop"))
    starts = steps.select("participant_id").distinct().selectExpr(
        "participant_id", "0L AS step_no", "CAST(NULL AS BIGINT) AS change_id", "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "0 AS step", f"{start}L AS value", "0L AS value_drop")
    return chain.unionByName(starts)


def demographics_change_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed applied by a restartable stream; the final table equals the batch job's.

    Reads ``demographics_changes`` with Structured Streaming (one or more
    Parquet files, processed in arrival order) and keeps a versioned copy
    of ``demographics`` current; see :mod:`cohortlens.streaming.change_stream`.
    """
    root = job_dir(spark, "demographics_change_stream", data_dir)
    # A glob naming the one feed file: a file stream source lists a folder or a pattern.
    feed = f"{data_dir.rstrip('/')}/demographics_change[s].parquet"
    return change_stream_from(spark, feed, scan(spark, data_dir, "demographics"), root, max_files_per_trigger)


def change_stream_from(spark: SparkSession, feed_path: str, base: DataFrame, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the demographics change stream over any feed folder, keeping its state under ``root``."""
    table = run_change_stream(spark, feed_path, base, root, PAYLOAD_FIELDS, AUDITED, max_files_per_trigger, totals=_group_totals())
    return table.withColumn("high_risk_pregnancy", high_risk_pregnancy())


def _group_totals() -> Totals:
    """What the stream keeps per ethnicity: participants, those at high risk, and sum and number of known BMI values."""
    bmi = F.nanvl("bmi_kgm2_v1", F.lit(None).cast("double"))
    return Totals({"ethnicity": group_label("ethnicity")},
                  {"participants": F.lit(1), "high_risk_participants": high_risk_pregnancy().cast("int"),
                   "bmi_sum": exact(F.coalesce(bmi, F.lit(0.0))), "bmi_values": bmi.isNotNull().cast("int")})


def live_registry_counts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Participants, those at high risk and the mean visit-1 BMI per ethnicity, kept current by the change stream.

    The counts are carried on from the changed rows alone.  The call applies
    what has arrived since the last one and returns the stored counts.
    """
    demographics_change_stream(spark, data_dir, max_files_per_trigger)
    return registry_counts(spark, job_dir(spark, "demographics_change_stream", data_dir))


def registry_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts per ethnicity of a change stream that keeps its state under ``root``."""
    counts = current_totals(spark, root).where("participants > 0")
    mean = F.try_divide(F.col("bmi_sum").cast("double"), F.nullif("bmi_values", F.lit(0)).cast("double"))
    return counts.select("ethnicity", "participants", "high_risk_participants", mean.alias("mean_bmi_v1"))


def change_stream_log(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    """The audit log of a change stream that keeps its state under ``root``; equal to the batch job's."""
    return audit_rows(change_log(spark, base, root))


def change_feed_latency(spark: SparkSession, data_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Per source system: messages, re-deliveries, late arrivals, clock-skewed arrivals and the mean delay.

    Delay is ``received_at - changed_at`` over distinct changes, in exact
    microseconds (no time zone is involved for these timestamps); the mean
    is reported in hours to 2 dp.
    """
    feed = scan(spark, data_dir, "demographics_changes")
    per_source = feed.groupBy("source").agg(F.count(F.lit(1)).alias("messages"),
                                            F.count_distinct("change_id").alias("changes"))
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    changes = feed.dropDuplicates(["change_id"]).select("source", delay.alias("_us"))
    stats = changes.groupBy("source").agg(
        F.count_if(F.col("_us") > late_after_hours * 3_600_000_000).alias("late_changes"),
        F.count_if(F.col("_us") < 0).alias("skewed_changes"),
        div_round(F.sum("_us"), F.count(F.lit(1)) * 3_600_000_000, 2).cast("decimal(18,2)").alias("avg_delay_hours"))
    return per_source.join(stats, per_source["source"].eqNullSafe(stats["source"])).select(
        per_source["source"], "messages", (F.col("messages") - F.col("changes")).alias("redelivered"),
        "late_changes", "skewed_changes", "avg_delay_hours")


CHANGE_FEED_LATENCY_SQL = f"""
WITH m AS (SELECT source, count(*) AS messages, count(DISTINCT change_id) AS changes FROM demographics_changes GROUP BY source),
c AS (SELECT source, epoch_us(received_at) - epoch_us(changed_at) AS us
      FROM (SELECT DISTINCT ON (change_id) * FROM demographics_changes) t),
s AS (SELECT source, count(*) FILTER (WHERE us > 86400000000) AS late_changes, count(*) FILTER (WHERE us < 0) AS skewed_changes,
             CAST({S.div_round('sum(us)', 'count(*) * 3600000000', 2)} AS DECIMAL(18,2)) AS avg_delay_hours
      FROM c GROUP BY source)
SELECT m.source, messages, messages - changes AS redelivered, late_changes, skewed_changes, avg_delay_hours
FROM m JOIN s ON m.source IS NOT DISTINCT FROM s.source
"""


_PRESENT_MEMBERS_SQL = " + ".join(f"CAST(json_type(obj, '$.{n}') IS NOT NULL AS INTEGER)" for n in PAYLOAD_FIELDS)

DECREMENT_CHAIN_SQL = f"""
WITH {_CLASSIFIED_FEED_SQL},
s AS (SELECT participant_id, change_id, changed_at,
             CAST(CASE WHEN op = 'delete' THEN 1 ELSE greatest({_PRESENT_MEMBERS_SQL}, 1) END AS INTEGER) AS step
      FROM r WHERE reason IS NULL)
SELECT participant_id, row_number() OVER w AS step_no, change_id, changed_at, step,
       CAST(50 - sum(step) OVER w AS BIGINT) AS value, CAST(step AS BIGINT) AS value_drop
FROM s WINDOW w AS (PARTITION BY participant_id ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING)
UNION ALL
SELECT DISTINCT participant_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP), 0, 50, 0 FROM s
"""


def _typed_member_sql(name: str, dtype: str) -> str:
    text = f"obj->>'$.{name}'"
    return text if dtype == "string" else f"TRY_CAST({text} AS {'INTEGER' if dtype == 'int' else 'DOUBLE'})"


_ALL_COLUMNS = ("ethnicity", "age_above_30", "height_m", "bmi_kgm2_v1", "smoking", "alcohol_intake", "family_history",
                "highrisk", "medications", "nutritional_counselling")

# DuckDB restatement of the sequential replay: one window per participant over all its valid changes.
_REPLAY_SQL = f"""
WITH {_CLASSIFIED_FEED_SQL},
v AS (SELECT change_id, participant_id, changed_at, op, obj,
             CASE op WHEN 'insert' THEN true WHEN 'delete' THEN false END AS marker
      FROM r WHERE reason IS NULL),
e AS (SELECT v.*, b.in_base, {', '.join(f'b.{c} AS b_{c}' for c in _ALL_COLUMNS)},
             coalesce(last_value(marker IGNORE NULLS) OVER wp, b.in_base, false) AS exists_before
      FROM v LEFT JOIN (SELECT *, true AS in_base FROM demographics) b USING (participant_id)
      WINDOW wp AS (PARTITION BY participant_id ORDER BY changed_at, change_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
a AS (SELECT *, CASE WHEN op = 'insert' THEN NOT exists_before ELSE exists_before END AS applied FROM e),
w AS (SELECT *, {', '.join(
    f"CASE WHEN applied AND (op = 'insert' OR (op = 'update' AND json_type(obj, '$.{n}') IS NOT NULL)) "
    f"THEN {{'v': {_typed_member_sql(n, t)}}} END AS w_{n}" for n, t in PAYLOAD_FIELDS.items())}
      FROM a),
s AS (SELECT *,
        coalesce(last_value(marker IGNORE NULLS) OVER wc, in_base, false) AS exists_after,
        bool_or(applied AND op = 'insert') OVER wc AS reinserted,
        row_number() OVER (PARTITION BY participant_id ORDER BY changed_at DESC, change_id DESC) AS rn,
        {', '.join(f"(coalesce(last_value(w_{n} IGNORE NULLS) OVER wp2, CASE WHEN in_base THEN {{'v': b_{n}}} END)).v AS old_{n}, "
                   f"(coalesce(last_value(w_{n} IGNORE NULLS) OVER wc, CASE WHEN in_base THEN {{'v': b_{n}}} END)).v AS new_{n}"
                   for n in PAYLOAD_FIELDS)}
      FROM w
      WINDOW wc AS (PARTITION BY participant_id ORDER BY changed_at, change_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             wp2 AS (PARTITION BY participant_id ORDER BY changed_at, change_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

_FINAL_ROW_SQL = ", ".join(
    f"new_{c} AS {c}" if c in PAYLOAD_FIELDS else f"CASE WHEN reinserted THEN NULL ELSE b_{c} END AS {c}"
    for c in _ALL_COLUMNS)

_HIGH_RISK_SQL = "coalesce(age_above_30 = 1 OR lower(trim(smoking)) IN ('current', 'ex') OR highrisk = 1, false)"

DEMOGRAPHICS_CHANGE_APPLY_SQL = f"""
{_REPLAY_SQL},
f AS (SELECT participant_id, {_FINAL_ROW_SQL} FROM s WHERE rn = 1 AND exists_after
      UNION ALL
      SELECT participant_id, {', '.join(_ALL_COLUMNS)} FROM demographics
      WHERE participant_id NOT IN (SELECT participant_id FROM v))
SELECT *, {_HIGH_RISK_SQL} AS high_risk_pregnancy FROM f
"""

DEMOGRAPHICS_CHANGE_STREAM_SQL = DEMOGRAPHICS_CHANGE_APPLY_SQL

LIVE_REGISTRY_COUNTS_SQL = f"""
SELECT {S.group_label("ethnicity")} AS ethnicity, count(*) AS participants, count(*) FILTER (WHERE high_risk_pregnancy) AS high_risk_participants,
       CAST(sum(CAST(bmi_kgm2_v1 AS DECIMAL(28,12))) FILTER (WHERE NOT isnan(bmi_kgm2_v1)) AS DOUBLE)
       / nullif(count(*) FILTER (WHERE NOT isnan(bmi_kgm2_v1)), 0) AS mean_bmi_v1
FROM ({DEMOGRAPHICS_CHANGE_APPLY_SQL}) GROUP BY 1
"""

DUPLICATE_KEY_REJECTIONS_SQL = f"""
{_REPLAY_SQL}
SELECT change_id, participant_id, changed_at, '{DUPLICATE_MESSAGE}' || CAST(participant_id AS VARCHAR) AS message
FROM s WHERE op = 'insert' AND NOT applied
"""


def _audit_image_sql(side: str, c: str) -> str:
    value = f"{side}_{c}"
    if c in ("height_m", "bmi_kgm2_v1"):
        value = f"CAST(CAST({value} AS DECIMAL(18,6)) AS DECIMAL(10,2))"
    hidden = "insert" if side == "old" else "delete"
    return f"CASE WHEN op = '{hidden}' THEN NULL ELSE {value} END AS {side}_{c}"


DEMOGRAPHICS_AUDIT_LOG_SQL = f"""
{_REPLAY_SQL}
SELECT row_number() OVER (ORDER BY changed_at, change_id) AS log_id, change_id, participant_id,
       upper(substr(op, 1, 1)) || substr(op, 2) AS operation,
       {', '.join(_audit_image_sql(side, c) for c in AUDITED for side in ('old', 'new'))},
       changed_at AS changed_date
FROM s WHERE applied
"""


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The participant of each distinct change, valid or not, and the day on which it arrived."""
    return (scan(spark, data_dir, "demographics_changes")
            .select("change_id", "participant_id", F.col("received_at").cast("date").alias("received_on")).dropDuplicates(["change_id"]))


def untouched_participants_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many participants its registration changes certainly don't concern, so that their results can be kept.

    A change without a participant could concern anyone, so a day with one
    leaves nobody untouched, as SQL's ``NOT IN`` has it.  On other days the
    participants changed are counted and taken from all: no list of participants is made per day.
    """
    changes = _arrivals(spark, data_dir)
    enrolled = scan(spark, data_dir, "demographics").select("participant_id")
    touched = (changes.select("received_on", "participant_id").distinct().join(enrolled, "participant_id")
               .groupBy("received_on").agg(F.count(F.lit(1)).alias("_touched")))
    days = changes.groupBy("received_on").agg(F.count(F.lit(1)).alias("changes"),
                                              F.count_if(F.col("participant_id").isNull()).alias("unattributed_changes"))
    untouched = F.lit(enrolled.count()) - F.coalesce("_touched", F.lit(0))
    return days.join(touched, "received_on", "left").select(
        "received_on", "changes", "unattributed_changes",
        F.when(F.col("unattributed_changes") > 0, F.lit(0)).otherwise(untouched).cast("long").alias("untouched_participants"))


UNTOUCHED_PARTICIPANTS_BY_DAY_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) CAST(received_at AS DATE) AS received_on, participant_id FROM demographics_changes)
SELECT received_on, count(*) AS changes, count(*) - count(participant_id) AS unattributed_changes,
       (SELECT count(*) FROM demographics d
        WHERE d.participant_id NOT IN (SELECT participant_id FROM c WHERE c.received_on = days.received_on)) AS untouched_participants
FROM c days GROUP BY received_on
"""


def untouched_participants(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Participants whom the registration changes of a day (by default the last) certainly don't concern."""
    changes = _arrivals(spark, data_dir)
    received = F.lit(day).cast("date") if day else F.lit(changes.agg(F.max("received_on")).first()[0])
    return join_not_in(scan(spark, data_dir, "demographics").select("participant_id"), changes.where(F.col("received_on") == received),
                       "participant_id")


UNTOUCHED_PARTICIPANTS_SQL = """
WITH c AS (SELECT participant_id, CAST(received_at AS DATE) AS received_on FROM demographics_changes)
SELECT participant_id FROM demographics
WHERE participant_id NOT IN (SELECT participant_id FROM c WHERE received_on = (SELECT max(received_on) FROM c))
"""
