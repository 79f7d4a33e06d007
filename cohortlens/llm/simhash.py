"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are sorted by their population counts, cut into tiles,
and every pair of tiles is compared with exclusive-or and bit counts, except
those whose population counts differ by more than the radius: each differing
bit changes a count by one, so such tiles can't hold a link.  Counts are taken
over the four 16-bit quarters, which rules out most pairs.

Exact comparison grows with the square of the number of distinct
fingerprints; the counts only lower the factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.frames import map_rows, settled, unused

SHINGLE_WORDS = 4
RADIUS = 4
#: Fingerprints per tile, and per block that one task compares with another.
TILE, BLOCK = 128, 65_536
#: Blocks to make at least, so that a cluster has work for all its tasks.
LEAST_BLOCKS = 12


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """SimHash of word shingles: a bit is set if more than half of the shingles' XXH64 values have it.

    Words are separated by ASCII white space and lower-cased in A-Z only.
    Repeated shingles count each time.  Fewer words than a shingle form one
    together; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        spans = [(0, len(joined))]
    else:
        starts = [0, *np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()]
        spans = zip(starts, [s - 1 for s in starts[shingle:]])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def quarter_counts(prints: np.ndarray) -> np.ndarray:
    """Population counts of the four 16-bit quarters, one column each."""
    return np.bitwise_count(prints[:, None] >> np.array([48, 32, 16, 0], np.uint64) & np.uint64(0xFFFF)).astype(np.int16)


def linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two blocks within ``radius`` bits: at most one per fingerprint.

    Every pair is compared; of the links among fingerprints that others
    already connect, only those needed for the connection are returned.
    """
    both = np.concatenate([left, right])
    labels = np.arange(len(both))
    starts = np.arange(0, len(right), TILE)
    counts = quarter_counts(right)
    low, high = np.minimum.reduceat(counts, starts), np.maximum.reduceat(counts, starts)
    tiles = np.pad(right, (0, -len(right) % TILE)).reshape(-1, TILE)
    place = np.arange(tiles.size).reshape(-1, TILE) + len(left)
    for at in range(0, len(left), TILE):
        tile = left[at:at + TILE]
        own = quarter_counts(tile)
        apart = np.maximum(0, np.maximum(low - own.max(0), own.min(0) - high)).sum(1)
        near = np.flatnonzero(apart <= radius)
        for some in range(0, len(near), 256):  # bounded memory: 128 x 32,768 comparisons at a time
            chosen = near[some:some + 256]
            a, b = np.nonzero(np.bitwise_count(tile[:, None] ^ tiles[chosen].ravel()) <= radius)
            b = place[chosen].ravel()[b]
            real = b < len(both)
            _join(labels, a[real] + at, b[real])
    rest = np.flatnonzero(labels != np.arange(len(both)))
    return both[rest], both[labels[rest]]


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of each linked pair; a label is the smallest member's place."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels[:] = up


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints of ``prints(print)`` within ``radius`` bits."""
    spark = prints.sparkSession
    total = prints.count()
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK))
    quarters = [F.bit_count(F.shiftrightunsigned("print", s).bitwiseAND(0xFFFF)) for s in (48, 32, 16, 0)]
    ordered = prints.select("print", F.struct(*quarters, "print").alias("order"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch[0].to_numpy() for batch in batches]
        every = np.concatenate(held) if held else np.empty(0, np.int64)
        for at in range(0, len(every), BLOCK):
            yield pa.RecordBatch.from_pydict({"prints": [every[at:at + BLOCK].tobytes()]})

    cuts = ordered.repartitionByRange(blocks, "order").sortWithinPartitions("order").select("print").mapInArrow(cut, "prints binary")
    cuts = settled(cuts.withColumn("block", F.monotonically_increasing_id()))
    ids = sorted(r[0] for r in cuts.select("block").collect())  # one number per 65,536 fingerprints
    number = {block: i for i, block in enumerate(ids)}

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch[0].to_pylist():
                later = ids[number[block]:]
                yield pa.RecordBatch.from_pydict({"first": pa.array([block] * len(later), pa.int64()), "second": pa.array(later, pa.int64())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch[0], batch[1]):
                a, b = linked(*(np.frombuffer(side.as_py(), np.uint64) for side in (left, right)), radius)
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    pairs = cuts.select("block").mapInArrow(partners, "first long, second long")
    sides = (pairs.join(cuts.select(F.col("block").alias("first"), F.col("prints").alias("left")), "first")
             .join(cuts.select(F.col("block").alias("second"), F.col("prints").alias("right")), "second"))
    return sides.select("left", "right").repartition(max(blocks, spark.sparkContext.defaultParallelism) * 2).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    The component is the smallest key that links of at most ``radius``
    differing bits reach.  Null and wordless texts have fingerprint 0, which
    links like any other.  Rows with equal keys keep a row each; a null key
    belongs to a component but never names one.
    """
    rows, groups = _grouped(docs, id_col, text_col, shingle, radius)
    members = groups.select("print", F.col("first_id").alias("component_id"))
    return rows.join(members, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                            radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one with the smallest key.

    Of rows that repeat key and text, one stays; a null text is an empty one.
    """
    rows, groups = _grouped(docs, id_col, text_col, shingle, radius)
    kept_id, kept_key, own_key = unused(docs.columns, "kept_id", "kept_key", "own_key")
    kept = (rows.join(groups, "print").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("kept"))
            .select(F.col("kept.doc_id").alias(kept_id), F.col("kept.text_key").alias(kept_key)))
    copies = rows.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies"))
    kept = settled(kept.join(copies, F.col(kept_id).eqNullSafe(F.col("doc_id")) & (F.col(kept_key) == F.col("text_key")))
                   .select(kept_id, kept_key, "copies"))
    once, repeated = (kept.where(c).select(kept_id, kept_key) for c in ("copies = 1", "copies > 1"))

    def rows_of(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen, F.col(id_col).cast("long").eqNullSafe(F.col(kept_id)) & (_text_key(text_col) == F.col(kept_key)), "left_semi")

    if repeated.isEmpty():
        return rows_of(once)
    return rows_of(once).union(rows_of(repeated).withColumn(own_key, _text_key(text_col)).dropDuplicates([id_col, own_key]).drop(own_key))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Rows as ``doc_id, text_key, print``, and for each ``print`` its component's ``root`` and ``first_id``."""
    def prints(keys: list, hashes: list, texts: list) -> list[list]:
        return [keys, hashes, [_signed(fingerprint(t, shingle)) for t in texts]]

    rows = settled(map_rows(docs.select(F.col(id_col).cast("long"), _text_key(text_col), text_col), lambda: prints,
                            "doc_id long, text_key long, print long"))
    classes = settled(rows.groupBy("print").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(fingerprint_links(classes.select("print"), radius))
    grouped = classes.join(roots, classes["print"] == roots["node"], "left").select(
        "print", "smallest", F.coalesce("root", "print").alias("root"))
    named = grouped.groupBy("root").agg(F.min("smallest").alias("first_id"))
    return rows, grouped.join(named, "root").select("print", "root", "first_id")


def _text_key(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
