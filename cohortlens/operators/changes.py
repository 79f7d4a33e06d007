"""Table changes as DataFrame transformations, and replay of a change feed.

Parquet tables have no in-place UPDATE or DELETE, so each operator returns
the next version of a table.  The change-feed replay applies inserts,
updates and deletes per key in event order and yields both the final
table and, for every change, whether it applied and the row images before
and after it (the audit trail).

Replay is a fold over each key's changes in order.  A key may receive a
large share of all changes, so the fold is not done by gathering a key's
changes into one task.  It is a parallel prefix scan instead:

1. changes are cut into chunks that are contiguous runs of each key's
   order (one for most keys, while a key with a large share of all changes spans
   many chunks); within a chunk a window finds what each change knows
   about presence from earlier changes of the same chunk, and one
   aggregate per (key, chunk) summarises the chunk for both possible
   incoming states (row present or absent);
2. a window over the chunk summaries of each key (one row per chunk, far
   fewer than changes) finds every chunk's incoming state;
3. the chunk states are joined back to the changes, which yields every
   change's applied flag and its before and after images.

The existence automaton is what makes this exact: an insert leaves the row
present and a delete leaves it absent whether or not they applied, so only
the changes before a chunk's first insert/delete depend on the incoming
state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.windows import grouped_chunks

VALID_OPERATIONS = ("insert", "update", "delete")

# Row-level outcome labels of a change that cannot be applied.
MISSING_ID, BAD_OPERATION, BAD_PAYLOAD = "missing_participant", "bad_operation", "bad_payload"


# ---------------------------------------------------------------- row changes

def update_where(df: DataFrame, cond: Column, sets: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE cond: every assignment sees the old row; a NULL condition keeps the row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in sets.items()})


def add_derived_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """ADD COLUMN with a backfill of every existing row."""
    return df.withColumn(name, expr)


def block_deletes(table: DataFrame, requests: DataFrame, key: str, notice: str,
                  request_id: str = "change_id") -> tuple[DataFrame, DataFrame]:
    """Refuse deletes: the table comes back unchanged with one notice per request for a present key."""
    refused = (requests.join(table.select(key), key, "left_semi")
               .select(request_id, key, F.lit(notice).alias("notice")))
    return table, refused


def restricted_extract(df: DataFrame, key: str, n: int, hide: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``key`` without the hidden columns (a top-k, then a projection)."""
    return df.orderBy(F.col(key).asc()).limit(n).drop(*hide)


# ---------------------------------------------------------------- change feed

def parse_changes(changes: DataFrame, fields: Mapping[str, str], key: str = "participant_id",
                  keep_payload: bool = False) -> DataFrame:
    """Classify every change of a feed, one row per ``change_id``.

    Adds ``op`` (trimmed, lower-case operation), ``reason`` (NULL for a valid
    change, else why it cannot apply) and, per payload field ``f``,
    ``f__present`` (the member exists, JSON null included) and ``f__value``
    (the member read as the column's type; numbers may arrive quoted).
    A member of another kind, such as a fraction or true for an int or an
    object for a string, makes the payload bad, and so does text after the
    object.  Members that repeat a name are allowed; the last one counts.

    Payloads are parsed before re-delivered copies are removed: parsing is
    row-local, and the shuffle that removes copies then carries only the
    parsed members, not the payload text (which may hold long free-text
    notes).  The payload is dropped unless ``keep_payload``.
    """
    # Parse each payload once; the member reads below all use the parsed value.
    out = _with_document(changes.withColumn("op", F.lower(F.trim(F.col("operation")))), "payload", "_doc")
    doc = F.col("_doc")
    is_object = (doc.isNotNull() & F.ltrim(F.col("payload"), F.lit(" \t\r\n")).startswith("{")
                 & F.try_variant_get(doc, "$[1]", "variant").isNull())
    members = []
    bad_field = F.lit(False)
    for name, dtype in fields.items():
        raw = F.try_variant_get(doc, f"$[0].{name}", "variant")
        value = F.try_variant_get(doc, f"$[0].{name}", dtype)
        misread = value.isNull() | F.schema_of_variant(raw).rlike("^(OBJECT|ARRAY)" if dtype == "string" else "^(OBJECT|ARRAY|BOOLEAN)")
        if dtype == "int":
            misread = misread | (F.try_variant_get(doc, f"$[0].{name}", "double") != value)
        members += [F.coalesce(raw.isNotNull(), F.lit(False)).alias(f"{name}__present"), value.alias(f"{name}__value")]
        bad_field = bad_field | (raw.isNotNull() & ~F.is_variant_null(raw) & misread)
    out = out.select("*", *members, F.coalesce(bad_field, F.lit(True)).alias("_bad_field"),
                     F.coalesce(is_object, F.lit(False)).alias("_is_object"))
    writes = F.col("op").isin("insert", "update")
    reason = (F.when(F.col(key).isNull(), F.lit(MISSING_ID))
              .when(F.col("op").isNull() | ~F.col("op").isin(*VALID_OPERATIONS), F.lit(BAD_OPERATION))
              .when(writes & (F.col("payload").isNull() | ~F.col("_is_object") | F.col("_bad_field")), F.lit(BAD_PAYLOAD)))
    out = out.withColumn("reason", reason).drop("_doc", "_bad_field", "_is_object")
    if not keep_payload:
        out = out.drop("payload")
    return out.dropDuplicates(["change_id"])


def _with_document(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds JSON text as the only element of an array, so that text after the first value is an error; NULL if invalid."""
    spark: SparkSession = df.sparkSession
    setting = "spark.sql.variant.allowDuplicateKeys"  # read when the column is added
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return df.withColumn(name, F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))))
    finally:
        spark.conf.set(setting, before)


def _writes(columns: Sequence[str], payload_fields: Sequence[str], types: Mapping[str, object]) -> dict[str, Column]:
    """Per column, what a change writes: a one-field struct (its value may be NULL) or NULL for no write.

    An insert writes every column (absent members and columns outside the
    payload as NULL); an update writes the members present in its payload;
    a delete writes nothing.
    """
    out = {}
    for c in columns:
        if c in payload_fields:
            value, present = F.col(f"{c}__value").cast(types[c]), F.col(f"{c}__present")
        else:
            value, present = F.lit(None).cast(types[c]), F.lit(False)
        out[c] = (F.when(F.col("op") == "insert", F.struct(value.alias("v")))
                  .when((F.col("op") == "update") & present, F.struct(value.alias("v"))))
    return out


def _ord() -> Column:
    return F.struct("changed_at", "change_id")


def replay_changes(base: DataFrame, parsed: DataFrame, key: str, payload_fields: Sequence[str],
                   chunks: int | None = None, audit_columns: Sequence[str] = (),
                   materialize: bool = False, keep_chunks: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply valid parsed changes to ``base`` (unique ``key``) in order of ``changed_at``, then ``change_id``.

    Insert adds a row unless the key exists (then it is not applied); update
    sets the payload members present and keeps the rest; delete removes the
    row; update and delete do nothing for a missing key.

    Returns ``(final, events)``: the final table with ``base``'s columns, and
    one row per valid change with ``applied``, ``exists_before`` and
    ``old_<c>``/``new_<c>`` images for ``audit_columns`` (any columns but the key).  With
    ``materialize`` the per-chunk incoming states, which both outputs build
    on, are checkpointed once.  With ``keep_chunks`` the events also have their
    ``_chunk``, a contiguous run of the key's order, so that later steps along
    that order can go on in the same partitions.
    """
    # Columns outside the payload are only ever set by the base row or reset by an insert, so they travel
    # together as one struct; only payload members are tracked one by one.
    output_columns = base.columns
    others = [c for c in base.columns if c != key and c not in payload_fields]
    if others:
        base = base.select(*[c for c in base.columns if c not in others], F.struct(*others).alias("_rest"))
    columns = [c for c in base.columns if c != key]
    valid = parsed.where(F.col("reason").isNull())
    writes = _writes(columns, payload_fields, {c: base.schema[c].dataType for c in columns})
    marker = F.when(F.col("op") == "insert", F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    ev = grouped_chunks(valid.select(key, "change_id", "changed_at", "op", marker.alias("_marker"),
                                     *[w.alias(f"_raw_{c}") for c, w in writes.items()]),
                        key, ["changed_at", "change_id"], chunks)
    raw_types = {c: ev.schema[f"_raw_{c}"].dataType for c in columns}
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("changed_at", "change_id")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    # Presence just before each change, as far as its own chunk tells (NULL: decided by the chunk's input).
    ev = ev.withColumn("_known_before", F.last("_marker", ignorenulls=True).over(before))

    def applied(exists_before: Column) -> Column:
        return F.when(F.col("op") == "insert", ~exists_before).otherwise(exists_before)

    # 1. chunk summaries for both incoming states (row present / absent).
    effective = {}
    for tag, present in (("T", True), ("F", False)):
        ok = applied(F.coalesce(F.col("_known_before"), F.lit(present)))
        for c in columns:
            effective[f"_{tag}_{c}"] = F.when(ok, F.col(f"_raw_{c}"))
    stepped = ev.select(key, "_chunk", "changed_at", "change_id", "_marker", *[v.alias(k) for k, v in effective.items()])

    def last_of(col: str) -> Column:
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), _ord()))

    chain = stepped.groupBy(key, "_chunk").agg(
        last_of("_marker").alias("_exists_end"),
        *[last_of(f"_T_{c}").alias(f"_outT_{c}") for c in columns],
        *[last_of(f"_F_{c}").alias(f"_outF_{c}") for c in columns])

    # 2. incoming state of every chunk: a window over chunks, seeded by the base row.
    based = base.select(key, F.lit(True).alias("_in_base"), *[F.struct(F.col(c).alias("v")).alias(f"_base_{c}") for c in columns])
    chain = chain.join(based, key, "left")
    prior = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chain = chain.withColumn("_e_in", F.coalesce(F.last("_exists_end", ignorenulls=True).over(prior),
                                                 F.coalesce(F.col("_in_base"), F.lit(False))))
    chain = chain.withColumns({f"_sel_{c}": F.when(F.col("_e_in"), F.col(f"_outT_{c}")).otherwise(F.col(f"_outF_{c}"))
                               for c in columns})
    chain = chain.withColumns({
        f"_in_{c}": F.coalesce(F.last(f"_sel_{c}", ignorenulls=True).over(prior), F.col(f"_base_{c}"),
                               F.struct(F.lit(None).cast(raw_types[c]["v"].dataType).alias("v")))
        for c in columns})
    chain = chain.withColumn("_exists_after", F.coalesce(F.col("_exists_end"), F.col("_e_in")))
    chain = chain.select(key, "_chunk", "_e_in", "_exists_after", *[f"_sel_{c}" for c in columns],
                         *[f"_in_{c}" for c in columns])
    if materialize:
        from cohortlens.sources.workspace import workspace

        workspace(base.sparkSession)
        chain = chain.checkpoint(eager=True)

    # Final rows of changed keys: the state after each key's last chunk.
    after = F.struct(F.col("_exists_after").alias("e"),
                     *[F.coalesce(F.col(f"_sel_{c}"), F.col(f"_in_{c}"))["v"].alias(c) for c in columns])
    last_state = chain.groupBy(key).agg(F.max_by(after, F.col("_chunk")).alias("_s"))
    changed = last_state.where(F.col("_s.e")).select(key, *[F.col("_s")[c].alias(c) for c in columns])
    untouched = base.join(last_state.select(key), key, "left_anti")
    final = untouched.unionByName(changed)
    if others:
        final = final.select("*", *[F.col("_rest")[c].alias(c) for c in others]).drop("_rest")
    final = final.select(*output_columns)

    # 3. per-change flags and images, each chunk continuing from its incoming state.
    tracked = [c for c in audit_columns if c not in others] + (["_rest"] if set(others) & set(audit_columns) else [])
    seeded = ev.join(chain.select(key, "_chunk", "_e_in", *[f"_in_{c}" for c in tracked]), [key, "_chunk"])
    exists_before = F.coalesce(F.col("_known_before"), F.col("_e_in"))
    seeded = seeded.withColumn("_exists_before", exists_before).withColumn("_applied", applied(exists_before))
    images = {}
    for c in tracked:
        w = F.when(F.col("_applied"), F.col(f"_raw_{c}"))
        old = F.coalesce(F.last(w, ignorenulls=True).over(before), F.col(f"_in_{c}"))["v"]
        new = F.coalesce(F.last(w, ignorenulls=True).over(upto), F.col(f"_in_{c}"))["v"]
        images[f"old_{c}"] = F.when(F.col("op") != "insert", old)
        images[f"new_{c}"] = F.when(F.col("op") != "delete", new)
    events = seeded.select("change_id", key, "op", "changed_at", F.col("_applied").alias("applied"),
                           F.col("_exists_before").alias("exists_before"), *(["_chunk"] if keep_chunks else []),
                           *[v.alias(k) for k, v in images.items()])
    events = events.select(*[c for c in events.columns if not c.endswith("__rest")],
                           *[F.col(f"{side}__rest")[c].alias(f"{side}_{c}")
                             for c in audit_columns if c in others for side in ("old", "new")])
    return final, events
