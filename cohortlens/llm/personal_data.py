"""Finds and masks personal data with Spark expressions only.

Regular expressions give the certain spans: e-mail addresses, IP addresses,
card numbers and phone numbers that pass their checks.  Doubtful candidates,
such as numbers written without a country code, are settled by weak
supervision.  Labelers (shape, number check, gazetteer, context, borders) vote
on every candidate or abstain; expectation-maximisation estimates how reliable
each one is from how often they agree, without hand-labelled data; and the
resulting probabilities train a span classifier over the words and signs
around a candidate.  It may add spans and never takes certain ones away.

Patterns use possessive repetition, so that their time grows with the length
of a text only.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.frames import settled, unused

KINDS = ["email", "ip", "card", "phone"]
_NAME = "[A-Za-z0-9._%+-]"
#: A match may start after another character of its kind only where the match before it ended.
PATTERNS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
             rf"| ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++(?![A-Za-z0-9._%+@-]))",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]|(?<![0-9+.(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
#: Narrower forms, looked for in matches that fail their check because two numbers stand side by side.
INNER_PATTERNS = {
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
}
#: First digits of card issuers, common country calling codes, common top-level domains.
CARD_STARTS = r"^(3[0-9]|4|5[1-5]|2[2-7]|6[0245])"
CALLING_CODES = r"^\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
TOP_DOMAINS = r"(?i)[.\])] ?(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|ch|at|us|ca|au|jp|cn|in|br)$"
#: Words before a span that speak for or against personal data.
CUES = r"(?i)\b(e-?mail|mail|contact|write|reach|phone|tel|mobile|cell|fax|call|card|visa|credit|account|ip|address|host|from|user)\b"
COUNTER_CUES = r"(?i)\b(version|release|isbn|issn|order|invoice|section|chapter|figure|table|part|serial|sku|build|doi|patent)\b"
CONTEXT = 40
_MARK = ""
LEAST_PROBABILITY = 0.9


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches in order: kind, text, length, gap since the match before, and what stands on either side."""
    pieces = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
    return F.when(F.size(pieces) > 1, F.transform(F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2)), lambda i: F.struct(
        F.lit(kind).alias("kind"), F.get(pieces, i).alias("match"), F.length(F.get(pieces, i)).cast("long").alias("length"),
        F.length(F.get(pieces, i - 1)).cast("long").alias("gap"), F.substring(F.get(pieces, i - 1), -CONTEXT, CONTEXT).alias("before"),
        F.substring(F.get(pieces, i + 1), 1, 1).alias("after")))).otherwise(F.array())


def _luhn(digits: Column) -> Column:
    """True if the check digit is right; for up to some dozen digits."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _passes(kind: Column, match: Column) -> Column:
    """Whether a match passes the number check of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (F.when(kind == "email", F.lit(True))
            .when(kind == "ip", F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
            .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
            .otherwise(F.length(digits).between(10, 15)))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes() -> dict[str, Column]:
    """The labelers: 1 for personal data, -1 against, 0 abstains."""
    kind, match = F.col("kind"), F.col("match")
    known = (F.when(kind == "email", match.rlike(TOP_DOMAINS)).when(kind == "card", match.rlike(CARD_STARTS))
             .when(kind == "phone", match.rlike(CALLING_CODES)).otherwise(~match.rlike(r"^(0|127|255)\.")))
    return {
        "shape": _vote(F.col("strict"), F.lit(False)),
        "check": _vote(F.col("passes"), ~F.col("passes")),
        "gazetteer": _vote(known, ~known & (kind != "phone")),
        "context": _vote(F.col("before").rlike(CUES), F.col("before").rlike(COUNTER_CUES)),
        "borders": _vote(F.lit(False), F.col("before").rlike(r"[\p{L}\p{N}#$/=_-]$") | F.col("after").rlike(r"^[\p{L}\p{N}%/=_]")),
    }


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of settled ``docs(doc_id, text_key, found)`` with its place, votes and whether it is certain.

    Places count code points.  Rows that repeat key and text are taken once.
    """
    rows = docs.where(F.size("found") > 0).dropDuplicates(["doc_id", "text_key"])
    outer = _placed(rows.select("doc_id", "text_key", F.lit(0).cast("long").alias("offset"), "found"))
    strict = F.when(F.col("kind") == "email", F.col("match").contains("@")).when(F.col("kind") == "phone", F.col("match").startswith("+")).otherwise(True)
    outer = outer.withColumn("strict", strict).withColumn("passes", _passes(F.col("kind"), F.col("match")))
    outer = outer.withColumn("certain", F.col("strict") & F.col("passes"))
    failed = outer.where(F.col("strict") & ~F.col("passes") & F.col("kind").isin(*INNER_PATTERNS))
    within = reduce(lambda rest, kind: F.when(F.col("kind") == kind, _matches(F.col("match"), kind, INNER_PATTERNS[kind])).otherwise(rest),
                    INNER_PATTERNS, F.array())
    inner = _placed(failed.select("doc_id", "text_key", F.col("start").alias("offset"), within.alias("found")))
    inner = (inner.withColumn("strict", F.lit(True)).withColumn("passes", _passes(F.col("kind"), F.col("match"))).withColumn("certain", F.lit(False)))
    return outer.unionByName(inner).withColumns(_votes())


def _placed(rows: DataFrame) -> DataFrame:
    """One row per match in ``found``, with its ``start`` and ``end`` from ``offset`` on."""
    matches = rows.select("doc_id", "text_key", "offset", F.posexplode("found").alias("n", "m"))
    so_far = Window.partitionBy("doc_id", "text_key", "m.kind", "offset").orderBy("n")
    end = F.col("offset") + F.sum(F.col("m.gap") + F.col("m.length")).over(so_far)
    return matches.select("doc_id", "text_key", "m.*", end.alias("end")).withColumn("start", F.col("end") - F.col("length"))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Share of true spans and each labeler's reliability, by expectation-maximisation over counted vote patterns.

    A labeler is right with the same probability for true and false spans;
    abstentions say nothing.  Starts from majority votes.
    """
    labelers = len(patterns[0][0]) if patterns else 0
    share, right = 0.5, [0.7] * labelers
    for _ in range(rounds):
        true = total = 1.0
        hits, votes = [7.0] * labelers, [10.0] * labelers  # a weak belief that labelers are right
        for pattern, count in patterns:
            p = posterior(pattern, share, right)
            true, total = true + p * count, total + count
            for i, vote in enumerate(pattern):
                if vote:
                    votes[i] += count
                    hits[i] += count * (p if vote > 0 else 1 - p)
        share, right = min(max(true / total, 0.01), 0.99), [min(max(h / v, 0.05), 0.99) for h, v in zip(hits, votes)]
    return share, right


def posterior(pattern: tuple[int, ...], share: float, right: list[float]) -> float:
    """Probability that a span with these votes is personal data."""
    odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(pattern, right))
    return 1 / (1 + math.exp(-odds))


def _features() -> list[Column]:
    """What the span classifier sees: kind with the word before, the signs around, and the written form."""
    word = F.pmod(F.hash(F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1))), F.lit(512)).cast("string")
    form = F.substring(F.regexp_replace(F.regexp_replace("match", "[0-9]+", "9"), r"\p{L}+", "a"), 1, 12)
    around = F.concat(F.regexp_replace(F.substring("before", -1, 1), r"[\p{L}\p{N}]", "a"), F.lit("_"), F.regexp_replace("after", r"[\p{L}\p{N}]", "a"))
    return [F.concat_ws(":", F.lit(name), "kind", value) for name, value in
            (("word", word), ("around", F.substring(around, 1, 3)), ("form", F.pmod(F.hash(form), F.lit(512)).cast("string")))]


def classified(found: DataFrame) -> DataFrame:
    """Settled candidates with ``probability`` from the classifier trained on the reconciled votes."""
    labelers = list(_votes())
    counted = [(tuple(r[:-1]), r[-1]) for r in found.groupBy(*labelers).count().collect()]  # at most 3 to the power of 5 rows
    if not counted:
        return found.withColumn("probability", F.lit(0.0))
    share, right = reliabilities(counted)
    votes = reduce(Column.__add__, (F.col(name) * math.log(r / (1 - r)) for name, r in zip(labelers, right)))
    soft = 1 / (1 + F.exp(-(votes + math.log(share / (1 - share)))))
    named = found.withColumn("soft", soft).withColumn("features", F.array(*_features()))
    weights = {r["feature"]: math.log((r["true"] + 2 * share) / (r["false"] + 2 * (1 - share))) - math.log(share / (1 - share))
               for r in named.select("soft", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.sum("soft").alias("true"), F.sum(1 - F.col("soft")).alias("false")).collect()}  # hashed: some thousand rows at most
    table = F.from_json(F.lit(json.dumps(weights)), "map<string,double>")
    evidence = F.aggregate("features", F.lit(0.0), lambda total, f: total + F.coalesce(F.try_element_at(table, f), F.lit(0.0)))
    # The features of one span depend on each other, so together they count for one.
    odds = F.log(F.col("soft") / (1 - F.col("soft"))) + evidence / len(_features())
    return named.withColumn("probability", 1 / (1 + F.exp(-odds))).drop("soft", "features")


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All rows as ``doc_id, text_key``, and the spans found in them: also ``kind, start, end, certain``.

    An added span never overlaps a certain one.  A null text is an empty one.
    The text key is a hash of the text, so that rows with equal or null keys are told apart.
    """
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(_MARK), F.lit(""))  # as long, and in no pattern
    rows = settled(docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"),
                               F.flatten(F.array(*[_matches(text, kind, PATTERNS[kind]) for kind in KINDS])).alias("found")))
    found = classified(settled(candidates(rows))).where(F.col("certain") | (F.col("probability") >= LEAST_PROBABILITY) & F.col("passes"))
    order = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("certain"), "kind")
    before = F.max(F.when(F.col("certain"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("certain"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    spans = found.withColumn("free", free).where("certain or free").select("doc_id", "text_key", "kind", "start", "end", "certain")
    return rows.select("doc_id", "text_key"), spans


def text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def mask(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind, as in ``<email>``; other columns stay as they are."""
    _, spans = find_spans(docs, id_col, text_col)
    mask_id, mask_key, mask_parts = unused(docs.columns, "mask_id", "mask_key", "mask_parts")
    order = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    covered = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (spans.withColumn("from", covered).where(F.col("end") > F.col("from"))
             .groupBy(F.col("doc_id").alias(mask_id), F.col("text_key").alias(mask_key))
             .agg(F.sort_array(F.collect_list(F.struct("start", "from", "end", "kind"))).alias(mask_parts)))
    text = F.col(text_col)
    kept = F.transform(mask_parts, lambda p: F.concat(
        F.substring(text, (p["from"] + 1).cast("int"), F.greatest(p["start"] - p["from"], F.lit(0)).cast("int")), F.lit("<"), p["kind"], F.lit(">")))
    rest = F.substring(text, (F.element_at(mask_parts, -1)["end"] + 1).cast("int"), F.length(text))
    masked = F.when(F.col(mask_parts).isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    joined = docs.join(parts, F.col(id_col).eqNullSafe(F.col(mask_id)) & (text_key(text_col) == F.col(mask_key)), "left")
    return joined.select(*[masked.alias(c) if c == text_col else docs[c] for c in docs.columns])


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: certain spans by kind, a checksum of them, and all spans."""
    rows, spans = find_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))

    def joined(entries: Column) -> Column:
        return F.array_join(F.transform(F.sort_array(entries), lambda e: e["span"]), ",")

    found = spans.groupBy(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key")).agg(
        *[F.count(F.when(F.col("certain") & (F.col("kind") == kind), 1)).alias(f"n_{kind}") for kind in KINDS],
        joined(F.collect_list(F.when(F.col("certain"), entry))).alias("base"), joined(F.collect_list(entry)).alias("spans"))
    return rows.join(found, rows.doc_id.eqNullSafe(found.span_id) & (rows.text_key == found.span_key), "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
