"""Packs token pieces into training sequences of a fixed size with little padding.

The plan is made from a histogram of piece lengths, at most one row per
length: best fit, longest pieces first, over whole counts instead of single
pieces.  A piece then finds its place by its length and its number among the
pieces of that length, so the work on the driver doesn't grow with the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_rows, number_within, settled, unused
from cohortlens.llm.tokens import TextEncoder, tokenizer_file

SEQUENCE_TOKENS = 2048
#: Token that ends a document inside a packed sequence.
END_ID = 0


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
                 tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document plus ``end_id``, cut only where longer than ``size``.

    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers).  All pieces of a long document have ``size`` ids except perhaps
    the first.  A null text is an empty one; rows with a repeated or null key
    each stand for a document of their own.
    """
    path = tokenizer or tokenizer_file()

    def make():
        encoder = TextEncoder(path)
        end = np.array([end_id], "<u4").tobytes()

        def pieces(keys: list, texts: list) -> list[list]:
            out: list[list] = [[], [], [], [], []]
            for key, text in zip(keys, texts):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                start, stop = 0, total % size or size
                for piece in range(-(-total // size)):
                    for column, value in zip(out, (key, piece, start, stop - start, ids[4 * start:4 * stop])):
                        column.append(value)
                    start, stop = stop, stop + size
            return out

        return pieces

    chosen = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return map_rows(chosen, make, "doc_id long, piece int, start long, length long, ids binary")


def best_fit_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size``.

    Returns rows (length, first, pieces, sequence, each, offset): pieces number
    ``first`` and on of that length go ``each`` to a sequence, from number
    ``sequence`` on, the first of them at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens to ranges (first sequence, sequences)
    made, plan = 0, []
    for length in sorted(counts, reverse=True):
        left, placed = counts[length], 0
        fitting = iter(sorted(r for r in room if r >= length))
        while left:
            free = next(fitting, None)
            if free is None:
                free = size
                needed = -(-left // (size // length))
                ranges = [(made, needed)]
                made += needed
            else:
                ranges = room.pop(free)
            each = free // length
            for first, sequences in ranges:
                taken = min(left, sequences * each)
                if taken:
                    plan.append((length, placed, taken, first, each, size - free))
                full, rest = divmod(taken, each)
                for at, number, held in ((first, full, each), (first + full, int(rest > 0), rest),
                                         (first + full + (rest > 0), sequences - full - (rest > 0), 0)):
                    if number and free - held * length:
                        room.setdefault(free - held * length, []).append((at, number))
                placed, left = placed + taken, left - taken
    return plan


def pack(pieces: DataFrame, length_col: str = "length", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that each take ``length_col`` tokens.

    Within a sequence the offsets leave no gap.  Rows with a null length, or one
    outside 1 to ``size``, are kept without a place.
    """
    spark: SparkSession = pieces.sparkSession
    pieces = settled(pieces)
    fits = F.col(length_col).between(1, size)
    counts = {r[0]: r[1] for r in pieces.where(fits).groupBy(length_col).count().collect()}  # at most `size` rows
    names = unused(pieces.columns, "plan_length", "plan_first", "plan_pieces", "plan_sequence", "plan_each", "plan_offset", "plan_rank")
    plan = spark.createDataFrame(best_fit_plan(counts, size) or [(0,) * 6], ", ".join(f"{name} long" for name in names[:-1]))
    ranked = number_within(pieces, length_col, names[-1])
    length, first, planned, sequence, each, offset, rank = map(F.col, names)
    into = rank - first
    # The plan depends on the number of lengths only, never on the number of pieces.
    return (ranked.join(F.broadcast(plan), (F.col(length_col) == length) & (into >= 0) & (into < planned), "left")
            .select(*pieces.columns, (sequence + F.floor(into / each)).alias("sequence_id"),
                    (offset + (into % each) * length).alias("offset")))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack(token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
