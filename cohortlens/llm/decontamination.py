"""Finds benchmark items in training documents.

The test items form a small inverted index with BM25 weights.  Every passage
of every document is a query against it.  Block-max WAND returns all items
above their threshold: the largest weights that a passage's words have in a
block of items are added up, and only blocks whose sum reaches the threshold
are scored.  This runs a block at a time for all passages of a document
together.  An item counts as leaked if the passage also holds enough of the
five-word shingles of both its question and its answer, within a window of the
item's own length.

Thresholds are set so that no such item can score below its own: an item with
``n`` shingles may miss ``(1 - overlap) * n`` words at most, and its threshold is
the score left without the heaviest of them.
"""

from __future__ import annotations

import pickle
import re
import unicodedata
import uuid
from collections import Counter
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import keep_rows, map_rows, number_within, settled
from cohortlens.sources.workspace import workspace

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
#: Items per index; a larger benchmark is searched with several indexes, of which a worker holds one at a time.
INDEX_ITEMS = 20_000
#: Items per block of the index, and passages that are searched together.
_BLOCK = 8
_PASSAGES = 256
#: A score counts as reaching the threshold of 1 in spite of rounding.
_REACHED = 1 - 1e-9
_K1, _B = 1.2, 0.75
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Punctuation, symbols, white space and invisible characters beyond ASCII.
_BETWEEN = re.compile("[" + "".join(c for c in map(chr, range(128, 0x3100)) if unicodedata.category(c)[0] in "PSZC")
                      + "\ufe10-\ufe6f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
#: Characters of scripts that put no space between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = re.compile("([\u0e01-\u0e5b\u0e81-\u0edf\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words, separated by all that is neither letter nor digit; where a script has no spaces, every character is a word."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", _BETWEEN.sub(" ", text))
    return text.encode().translate(_WORDS_ONLY).split()


def _windows(ids: list[int], size: int) -> list[tuple]:
    return [tuple(ids[i:i + size]) for i in range(len(ids) - size + 1)]


def _shingles(ids: list[int], size: int = SHINGLE_WORDS) -> set[tuple]:
    """Word shingles; a shorter text is one shingle, an empty one has none."""
    return set(_windows(ids, min(size, len(ids)))) if ids else set()


def _span(words: int) -> int:
    """Words that a copy of an item of so many words may span, with room for a few inserted ones."""
    return words * 5 // 4 + SHINGLE_WORDS


def overlaps(held: list[int], parts: list[set[tuple]], width: int) -> tuple[float, ...]:
    """The shares of each part's shingles in the window of ``width`` words that holds most of the part it holds least of."""
    hits = sorted((at, at + len(shingle), part, shingle) for part, shingles in enumerate(parts) if shingles
                  for at, shingle in enumerate(_windows(held, len(next(iter(shingles))))) if shingle in shingles)
    inside: Counter = Counter()
    found = [0] * len(parts)
    best, first = tuple(0.0 if shingles else 1.0 for shingles in parts), 0
    for at, end, part, shingle in hits:
        found[part] += not inside[part, shingle]
        inside[part, shingle] += 1
        while end - hits[first][0] > width:
            gone = hits[first][2:]
            inside[gone] -= 1
            found[gone[0]] -= not inside[gone]
            first += 1
        shares = tuple(n / len(shingles) if shingles else 1.0 for n, shingles in zip(found, parts))
        best = max(best, shares, key=lambda s: (min(s), sum(s)))
    return best


class _Postings:
    """For each word, places (items or blocks) and weights."""

    def __init__(self, words: np.ndarray, places: np.ndarray, weights: np.ndarray, vocabulary: int):
        self.sizes = np.bincount(words, minlength=vocabulary)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.places, self.weights = places, weights

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Postings of all ``words`` in a row: which word each is for, place, weight."""
        sizes = self.sizes[words]
        own = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(own)) + np.repeat(self.first[words] - np.cumsum(sizes) + sizes, sizes)
        return own, self.places[at], self.weights[at]


class BenchmarkIndex:
    """Inverted index of test items ``(item_id, question, answer)``; the answer may be null.

    Weights are divided by the item's threshold, so an item is above it at a
    score of 1.  Items without words are left out.
    """

    def __init__(self, items: list[tuple], overlap: float = LEAST_OVERLAP):
        self.overlap = overlap
        self.number: dict[bytes, int] = {}
        kept = []
        for key, question, answer in items:
            parts = [[self.number.setdefault(w, len(self.number)) for w in words_of(t)] for t in (question, answer)]
            if any(parts):
                kept.append((key, parts))
        self.keys = [key for key, _ in kept]
        self.parts = [[_shingles(ids) for ids in parts] for _, parts in kept]
        sizes = [sum(map(len, parts)) for _, parts in kept]
        self.span = _span(max(sizes, default=0))
        spread = Counter(t for _, parts in kept for t in {t for ids in parts for t in ids})
        mean = sum(sizes) / max(len(sizes), 1)
        # Items with the same most widespread word, mostly of one language, share blocks, which keeps the sums low.
        order = sorted(range(len(kept)), key=lambda i: max((spread[t], t) for ids in kept[i][1] for t in ids))
        self.keys, self.parts = [self.keys[i] for i in order], [self.parts[i] for i in order]
        self.widths = [_span(sizes[i]) for i in order]
        entries = []  # word, item, weight
        for item, old in enumerate(order):
            counts = Counter(t for ids in kept[old][1] for t in ids)
            weights = {t: float(np.log1p((len(kept) - spread[t] + 0.5) / (spread[t] + 0.5))) * n * (_K1 + 1)
                       / (n + _K1 * (1 - _B + _B * sizes[old] / mean)) for t, n in counts.items()}
            missing = sum(int((1 - overlap) * len(s) + 1e-9) for s in self.parts[item])
            threshold = sum(sorted(weights.values(), reverse=True)[missing:])
            entries += [(t, item, weight / max(threshold, 1e-12)) for t, weight in weights.items()]
        entries.sort()
        words, items, weights = (np.array(c) for c in zip(*entries)) if entries else np.zeros((3, 0))
        self.weights = _Postings(words.astype(np.int64), items.astype(np.int64), weights, len(self.number))
        firsts = np.flatnonzero(np.diff(words * len(kept) + items // _BLOCK, prepend=-1))
        self.blocks = _Postings(words[firsts].astype(np.int64), (items[firsts] // _BLOCK).astype(np.int64),
                                np.maximum.reduceat(weights, firsts) if len(firsts) else weights, len(self.number))

    def above_threshold(self, passages: np.ndarray, words: np.ndarray) -> list[tuple[int, int, float]]:
        """(passage, item, score) for all items that score at least 1; ``words`` are distinct within a passage."""
        own, blocks, bounds = self.blocks.of(words)
        count = len(self.keys) // _BLOCK + 1
        reached = np.bincount(passages[own] * count + blocks, bounds, (passages.max(initial=-1) + 1) * count) >= _REACHED
        if not reached.any():
            return []
        chosen = reached.reshape(-1, count).any(1)[passages]
        passages, words = passages[chosen], words[chosen]
        own, items, weights = self.weights.of(words)
        inside = reached[passages[own] * count + items // _BLOCK]
        pairs, place = np.unique(passages[own][inside] * len(self.keys) + items[inside], return_inverse=True)
        scores = np.bincount(place, weights[inside])
        return [(*divmod(int(pair), len(self.keys)), float(score)) for pair, score in zip(pairs, scores) if score >= _REACHED]

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Leaked items of a whole text: key to score, question overlap and answer overlap (1 for an empty part)."""
        words = words_of(text)
        if not words or not self.keys:
            return {}
        ids = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(ids >= 0)
        # Passages are twice as long as an item can span and overlap by half, so each copy lies in one of them.
        last = max(0, -(-len(ids) // self.span) - 2)
        later = known // self.span
        both = np.concatenate([np.minimum(later, last), np.maximum(later - 1, 0)])
        distinct = np.unique(both * len(self.number) + np.tile(ids[known], 2))
        out: dict[int, tuple[float, float, float]] = {}
        for at in range(0, last + 1, _PASSAGES):
            edges = np.searchsorted(distinct, [at * len(self.number), (at + _PASSAGES) * len(self.number)])
            passages, terms = np.divmod(distinct[slice(*edges)], len(self.number))
            for passage, item, score in self.above_threshold(passages - at, terms):
                start = (at + passage) * self.span
                held = ids[start:start + 2 * self.span].tolist()
                shares = overlaps(held, self.parts[item], self.widths[item])
                if min(shares) >= self.overlap:
                    out[self.keys[item]] = max(out.get(self.keys[item], (0.0,)), (score, *shares))
        return out


def benchmark_indexes(items: DataFrame, id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
                      overlap: float = LEAST_OVERLAP) -> list[str]:
    """Files in the workspace with one index for each ``INDEX_ITEMS`` items; repeated items are indexed each time.

    Spark tasks build and store them, each attempt in a file of its own.
    """
    folder = f"{workspace(items.sparkSession)}/benchmark-{uuid.uuid4().hex}"
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = settled(items.select(F.lit(0).alias("benchmark"), F.col(id_col).cast("long").alias("item_id"), F.col(question_col).alias("question"),
                                answer.alias("answer")))

    def store(block: pa.Table) -> pa.Table:
        columns = block.sort_by("number").select(["item_id", "question", "answer"]).to_pydict()
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        name = f"{uuid.uuid4().hex}.index"
        with system.open_output_stream(f"{root}/{name}") as sink:
            pickle.dump(BenchmarkIndex(list(zip(*columns.values())), overlap), sink)
        return pa.table({"path": [f"{folder}/{name}"]})

    blocks = number_within(rows, "benchmark", "number").groupBy(F.floor(F.col("number") / INDEX_ITEMS))
    return [r["path"] for r in blocks.applyInArrow(store, "path string").collect()]


@lru_cache(maxsize=1)
def _stored(path: str) -> BenchmarkIndex:
    """The index in a file; the last one stays in memory for the next texts."""
    _stored.cache_clear()
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as source:
        return pickle.load(source)


def find_leaks(docs: DataFrame, indexes: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document and item that it leaks: ``doc_id``, ``item_id``, ``score``, and both overlaps (1 for an empty part).

    Null and wordless texts leak nothing; repeated rows are searched each on its own.
    """
    def search(keys: list, texts: list) -> list[list]:
        rows = []
        for path in indexes:
            rows += [(key, item, *values) for key, text in zip(keys, texts) for item, values in _stored(path).leaks(text).items()]
        return list(map(list, zip(*rows))) or [[]] * 5

    return map_rows(docs.select(F.col(id_col).cast("long"), text_col), lambda: search,
                    "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")


def without_leaks(docs: DataFrame, indexes: list[str], text_col: str = "text") -> DataFrame:
    """The documents that leak no item, with all their columns."""
    def judge(texts: list) -> list[bool]:
        clean = [True] * len(texts)
        for path in indexes:
            clean = [good and not _stored(path).leaks(text) for good, text in zip(clean, texts)]
        return clean

    return keep_rows(docs, [text_col], lambda: judge)


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    indexes = benchmark_indexes(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), indexes)
