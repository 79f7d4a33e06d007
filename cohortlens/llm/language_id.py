"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to three bytes long.  A byte is
coded in the longest context that has seen it; every context on the way down
charges an escape, with probability by the number of different bytes seen
there.  The statistics are frozen after training, so the code length of a text
is a sum of table entries and all languages are scored at once.  The language
with the shortest code wins.

Texts are lower-cased, and runs of ASCII characters other than letters count
as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import keep_rows, map_rows

ORDER = 3
#: Training texts per language, about: the statistics come from a random sample of at most this size.
SAMPLE_TEXTS = 1500
#: Prediction for texts without any letter.
UNDETERMINED = "und"
#: Code length of a byte that no context has seen.
RAW_BITS = 8.0
_PIECE = 1 << 20
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def context_grams(text: str) -> np.ndarray:
    """For every byte of the normalised text, the byte and the three before it, as one integer."""
    raw = np.frombuffer(text.lower().encode().translate(_LETTERS_ONLY), np.uint8)
    space = raw == 32
    run = np.zeros(len(raw), bool)
    run[1:] = space[1:] & space[:-1]
    data = np.concatenate([np.full(ORDER, 32, np.uint8), raw[~run]]).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


@dataclass
class LanguageModel:
    """Frozen statistics: per order, sorted grams and contexts with a column of bits for each language."""

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, text: str) -> tuple[np.ndarray, int]:
        """Bits that each language needs for the text, and the number of bytes coded."""
        grams = context_grams(text)
        total = np.zeros(len(self.languages))
        for at in range(0, len(grams), _PIECE):
            rest = grams[at:at + _PIECE]
            for order in range(ORDER, -1, -1):
                place, known = _find(self.grams[order], rest & _mask(order + 1))
                total += self.bits[order][place[known]].sum(0, dtype=np.float64)
                rest = rest[~known]
                if not len(rest):
                    break
                place, known = _find(self.contexts[order], rest >> np.uint32(8) & _mask(order))
                total += self.escapes[order][place[known]].sum(0, dtype=np.float64)
            total += RAW_BITS * len(rest)
        return total, len(grams)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its probability with all languages equally likely before, and bits per byte."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, RAW_BITS
        bits, size = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(bits[best] - bits).sum()), float(bits[best] / size)


def _mask(size: int) -> np.uint32:
    return np.uint32((1 << 8 * size) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def frozen_model(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray) -> LanguageModel:
    """A model from counts of four-byte grams; ``language`` holds places in ``languages``."""
    model = LanguageModel(languages, [], [], [], [])
    for order in range(ORDER + 1):
        keys, place = np.unique(gram & _mask(order + 1), return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        np.add.at(seen, (place, language), count)
        contexts, owner = np.unique(keys >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, owner, seen)
        np.add.at(kinds, owner, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            own = np.log2((total + kinds)[owner] / seen)
        lower = model.bits[-1][np.searchsorted(model.grams[-1], keys & _mask(order))] if order else RAW_BITS
        model.grams.append(keys)
        model.bits.append(np.where(seen > 0, own, escapes[owner] + lower).astype(np.float32))
        model.contexts.append(contexts)
        model.escapes.append(escapes.astype(np.float32))
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learns the languages of labelled texts from about ``sample_texts`` of each, drawn by a hash of the key.

    Rows with a null key, text or language don't take part.  Without any
    labelled text the model knows no language and predicts ``und``.
    """
    labelled = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rates = {r[0]: sample_texts / r[1] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(rates)
    number = {name: i for i, name in enumerate(languages)}
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) / (1 << 30)
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("lang")) if rates else F.lit(0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in set(batch[0].to_pylist()):
                texts = [t.as_py() for lang, t in zip(batch[0].to_pylist(), batch[1]) if lang == name]
                grams, n = np.unique(np.concatenate([context_grams(t) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"language": pa.array([number[name]] * len(n), pa.int32()),
                                                  "gram": grams.astype(np.int64), "n": n.astype(np.int64)})

    counts = (labelled.where(draw < rate).select("lang", "text").mapInArrow(count, "language int, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    columns = [counts[c].to_numpy() for c in range(3)]
    if not len(columns[0]):
        return LanguageModel([], [], [], [], [])
    return frozen_model(languages, columns[0], columns[1].astype(np.uint32), columns[2])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` of every row.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    def make():
        return lambda keys, texts: [keys, *map(list, zip(*map(model.predict, texts)))]

    return map_rows(docs.select(F.col(id_col).cast("long"), text_col), make,
                    "doc_id long, lang_pred string, score double, bits_per_byte double")


def in_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that some language codes in fewer bits than raw bytes need."""
    return keep_rows(docs, [text_col], lambda: lambda texts: [model.predict(t)[2] < RAW_BITS for t in texts])


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that training leaves out; false for a null key."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(docs, train(docs.where(~is_held_out()))).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")
