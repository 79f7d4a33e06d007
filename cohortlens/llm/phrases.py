"""Phrases whose words keep company far more often than chance, per language.

A phrase scores as low as its weakest cut in two: how often it occurs, against
what its two parts would give if they met by chance.  Counting every phrase of
a large corpus is out of reach, so phrases grow from frequent ones by a word at
a time, best prospects first.  A phrase occurs no more often than its first
part or its rest, so it can score at most ``1000 * n / f`` for the count ``f``
of its first (or last) word.  The first round grows phrases that begin or end
with words rare enough to reach a high score.  Languages with enough phrases
above it are done, ties included; the others go on to the next, lower score.

Tasks look words and shorter phrases up in bit filters of limited size.  A
false hit there only makes a phrase be counted in vain: all counts that matter
are taken from the words themselves.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.frames import settled

LONGEST = 5
LEAST = 100
MOST = 2000
#: Scores down to which phrases are grown, round by round; the last must be 0.
SCORES = (4_000_000, 0)
#: Largest size of the bit filters: 2 ** 26 bits are 8 MB.  Up to it they have some 64 bits for each entry.
FILTER_BITS = 26
#: Texts are handled in blocks of about this many bytes, cut where a piece ends; a worker needs some fifty times as much memory.
BLOCK = 1 << 20
#: Capitals to small letters, ends of pieces to line ends, tabs to spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")


class _Coder:
    """Words to 64-bit codes that depend on the language: sums of random numbers by byte and place, then mixed."""

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        self.of_byte = draw.integers(1, 1 << 63, 256, np.uint64)
        self.step = int(draw.integers(1 << 40, 1 << 62)) * 2 + 1
        self.powers = self.inverse = np.ones(0, np.uint64)

    def codes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, language: str) -> np.ndarray:
        if len(self.powers) < len(data):
            size = len(data) + BLOCK // 4
            self.powers, self.inverse = (np.cumprod(np.full(size, base, np.uint64)) for base in (self.step, pow(self.step, -1, 1 << 64)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.of_byte[data] * self.powers[:len(data)], out=sums[1:])
        codes = (sums[ends] - sums[starts]) * self.inverse[starts]
        codes ^= np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest()))
        codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(self.step)
        return codes ^ (codes >> np.uint64(29))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Language and joined plain text, in blocks that end where a piece ends."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    for language, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary())):
        held.setdefault(language, []).append(text.as_py())
        sizes[language] += len(held[language][-1]) + 1
        if sizes[language] >= BLOCK:
            yield from _cut(language, b"\n".join(held.pop(language)).translate(_PLAIN))
            del sizes[language]
    for language, texts in held.items():
        yield from _cut(language, b"\n".join(texts).translate(_PLAIN))


def _cut(language: str, joined: bytes) -> Iterator[tuple[str, bytes]]:
    start = 0
    while start < len(joined):
        end = joined.find(b"\n", start + BLOCK)
        end = len(joined) if end < 0 else end
        yield language, joined[start:end]
        start = end


def _words(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes, where words start and end, and for each word whether it goes on from the one before it in a piece."""
    data = np.frombuffer(block, np.uint8)
    ends_piece = data == 10
    border = np.zeros(len(data) + 2, bool)
    border[1:-1] = (data != 32) & ~ends_piece
    edges = np.flatnonzero(border[1:] != border[:-1])
    starts, ends = edges[::2], edges[1::2]
    piece = np.cumsum(ends_piece, dtype=np.int32)[starts]
    goes_on = np.zeros(len(starts), bool)
    goes_on[1:] = piece[1:] == piece[:-1]
    return data, starts, ends, goes_on


def _texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).dropna()


def word_counts(docs: DataFrame, seed: int = 0, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``word``, ``code`` and ``f`` (occurrences) of every word; each task first counts block by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _Coder(seed)
        for batch in batches:
            for language, block in _blocks(batch):
                data, starts, ends, _ = _words(block)
                codes, first, counts = np.unique(coder.codes(data, starts, ends, language), return_index=True, return_counts=True)
                words = [block[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(words), pa.string()), "word": pa.array(words, pa.string()),
                                                  "code": codes.view(np.int64), "f": counts})

    found = _texts(docs, text_col, lang_col).mapInArrow(run, "lang string, word string, code long, f long")
    return found.groupBy("lang", "word", "code").agg(F.sum("f").alias("f"))


def _bit_filter(phrases: DataFrame, codes: list[Column]) -> np.ndarray:
    """One bit for each phrase, at a place that `_grow` computes in the same way."""
    size = min(FILTER_BITS, max(15, (64 * phrases.count()).bit_length()))
    joint = reduce(lambda a, b: F.shiftleft(a, 23).bitwiseOR(F.shiftrightunsigned(a, 41)).bitwiseXOR(b), codes)
    slot = F.shiftrightunsigned(joint, 64 - size)
    parts = (phrases.groupBy(F.shiftright(slot, 15).cast("int").alias("part"))
             .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits")).collect())
    bits = np.zeros((1 << (size - 15), 4096), np.uint8)
    for row in parts:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _grow(docs: DataFrame, size: int, seed: int, least: int, filters: list[np.ndarray]) -> DataFrame:
    """Phrases of ``size`` words (columns ``c0``, ...) that can matter and occur at least ``least`` times.

    ``filters`` hold frequent words, edge words and the frequent phrases with a word less.

    All words are frequent, the first or the last is an edge word, and so far
    as they were counted, both parts that lack one word at an end are frequent.
    """
    send = docs.sparkSession.sparkContext.broadcast(filters)
    names = [f"c{i}" for i in range(size)]

    def hit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        slots = keys >> np.uint64(65 - (8 * len(bits)).bit_length())
        return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, edge, shorter = send.value
        coder = _Coder(seed)
        for batch in batches:
            for language, block in _blocks(batch):
                data, starts, ends, goes_on = _words(block)
                if len(starts) < size:
                    continue
                codes = coder.codes(data, starts, ends, language)
                common = hit(frequent, codes)
                at_edge = common & hit(edge, codes)
                last = len(codes) - size + 1
                fits = common[:last] & (at_edge[:last] | at_edge[size - 1:])
                for i in range(1, size):
                    fits &= common[i:last + i] & goes_on[i:last + i]
                at = np.flatnonzero(fits)
                if size > 2:
                    head, tail = codes[at], codes[at + 1]
                    for i in range(1, size - 1):
                        head = (head << np.uint64(23) | head >> np.uint64(41)) ^ codes[at + i]
                        tail = (tail << np.uint64(23) | tail >> np.uint64(41)) ^ codes[at + i + 1]
                    at = at[(hit(shorter, head) | ~at_edge[at]) & (hit(shorter, tail) | ~at_edge[at + size - 1])]
                yield pa.RecordBatch.from_arrays([pa.array(codes[at + i].view(np.int64)) for i in range(size)], names)

    found = docs.mapInArrow(run, ", ".join(f"{n} long" for n in names)).groupBy(*names).agg(F.count(F.lit(1)).alias("f"))
    grown = settled(found.where(F.col("f") >= least))
    send.destroy()
    return grown


def _weakest_cuts(counts: DataFrame) -> DataFrame:
    """Score, weakest cut and its parts of each phrase all of whose parts were counted, but for those inside an equally frequent one."""
    whole = counts.where(F.size("codes") > 1)
    cut = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("codes") - 1)))
    part = counts.select(F.col("codes").alias("part"), F.col("f").alias("part_f"))
    sides = (cut.withColumns({"head": F.slice("codes", F.lit(1), F.col("cut")), "tail": F.slice("codes", F.col("cut") + 1, F.lit(LONGEST))})
             .join(part.toDF("head", "l"), "head").join(part.toDF("tail", "r"), "tail"))
    first = counts.where(F.size("codes") == 1).select(F.col("codes")[0].alias("first"), "lang", "n")
    score = F.expr("(1000 * cast(f as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")
    scored = (sides.drop("lang", "n").join(first, F.col("codes")[0] == F.col("first")).withColumn("score", score)
              .groupBy("lang", "n", "codes", "f").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"), F.count(F.lit(1)).alias("cuts"))
              .where(F.col("cuts") == F.size("codes") - 1))
    inner = F.size("codes") - 1
    longer = (whole.where(inner > 1).select(F.explode(F.array(F.slice("codes", F.lit(1), inner), F.slice("codes", F.lit(2), inner))).alias("codes"), "f")
              .groupBy("codes").agg(F.max("f").alias("held")))
    return (scored.join(longer, "codes", "left").where("held is null or held < f")
            .select("lang", "n", "codes", F.col("f").alias("a"), "weakest.score", "weakest.l", "weakest.r"))


def collocations(docs: DataFrame, most: int = MOST, least: int = LEAST, scores: tuple[int, ...] = SCORES, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to five words in each language, with the counts behind their scores.

    Null texts hold no words, and a null language counts as ``und``.  Repeated
    rows count as often as they occur.  Equal scores are ordered by count, then
    by the phrase.  A phrase that never occurs outside a longer one is left out.
    """
    seed = 0
    while True:
        words = settled(word_counts(docs, seed, text_col, lang_col))
        shared = words.groupBy("code").agg(F.count(F.lit(1)).alias("words"), F.max("f").alias("f"))
        if shared.where((F.col("words") > 1) & (F.col("f") >= least)).isEmpty():
            break
        seed += 1
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = settled(words.where(F.col("f") >= least).join(totals, "lang"))
    texts = _texts(docs, text_col, lang_col)
    open_words, found = frequent, []
    for score in scores:
        edge = F.col("f") <= F.col("n") * 1000 / score + 1 if score else F.lit(True)
        counts = [open_words.select(F.array("code").alias("codes"), "f", "lang", "n")]
        filters = [_bit_filter(rows, [F.col("code")]) for rows in (open_words, open_words.where(edge))]
        shorter = filters[0]
        for size in range(2, LONGEST + 1):
            names = [f"c{i}" for i in range(size)]
            grown = _grow(texts, size, seed, least, [*filters, shorter])
            counts.append(grown.select(F.array(*names).alias("codes"), "f", F.lit(None).cast("string").alias("lang"),
                                       F.lit(None).cast("long").alias("n")))
            shorter = _bit_filter(grown, [F.col(n) for n in names])
        scored = settled(_weakest_cuts(reduce(DataFrame.union, counts)).where(F.col("score") >= score))
        done = scored.groupBy("lang").count().where((F.col("count") >= most) | F.lit(score == 0)).select("lang")
        found.append(scored.join(done, "lang"))
        open_words = settled(open_words.join(done, "lang", "left_anti"))
        if open_words.isEmpty():
            break
    return _best(reduce(DataFrame.union, found), frequent, most)


def _best(phrases: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """Spells the phrases out and ranks them."""
    key = ["lang", "codes", "a", "l", "r", "n", "score"]
    spelled = (phrases.select(*key, F.posexplode("codes").alias("place", "code")).join(words.select("code", "word"), "code")
               .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
               .withColumn("phrase", F.array_join("words.word", " ")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
