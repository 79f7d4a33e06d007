"""SentencePiece ids of whole texts by a table of prefixes, and back.

Merging by score gives every prefix of a word exactly one last piece.  Two
pieces can stand side by side only if merging their joint text gives the same
two again, and a row of pieces is the encoding of its text when all its
neighbours pass that test.  So the table is filled from left to right: of the
pieces that end at a place (found by an automaton over the vocabulary), the
one that can follow the last piece before it is stored.  The ids are then read
from the end of the word backwards.

A null text is an empty one.  Texts are handled whole, and rows with equal
keys or texts are encoded each for itself.
"""

from __future__ import annotations

import functools
import hashlib
import re
import struct
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_rows
from cohortlens.llm.tokens import tokenizer_file

MODEL = "piece_bpe_32k.model"
#: Words, and pairs of pieces, remembered by each worker; a full store starts anew.
MEMO_WORDS = 400_000
MEMO_PAIRS = 1_000_000
#: Longer words are not remembered.
MEMO_CHARS = 64
#: How the library writes a space.
SPACE = "▁"
#: Letters, roughly: no piece has them beside digits, punctuation or symbols.
_LETTERS = "a-zA-Z\u00c0-\u1fff\u2070-\u2580\u2582-\U0010ffff"
#: A word or a run of other characters, with the spaces before it, or a line end; no piece reaches over these borders.
_WORD = re.compile(f"{SPACE}*[{_LETTERS}]+|{SPACE}*[^{_LETTERS}{SPACE}\n]+|{SPACE}+|\n")


class PieceCodec:
    """Encodes and decodes as the model's own library does, without sampling."""

    def __init__(self, path: str):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        self.end_id = model.eos_id()
        self.names = list(map(str, range(model.get_piece_size())))
        self.ids: dict[str, int] = {}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                self.ids[model.id_to_piece(i)] = i
        if any(_WORD.findall(piece) != [piece] for piece in self.ids):
            raise ValueError(f"{path}: pieces reach over the borders of words")
        self.packed = {piece: _packed([i]) for piece, i in self.ids.items()}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.endings = Automaton()
        for piece in self.ids:
            self.endings.add_word(piece, piece)
        self.endings.make_automaton()
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``, without an end id."""
        if not text:
            return np.empty(0, "<u4")
        words = _WORD.findall((" " + text).replace(" ", SPACE))
        return np.frombuffer(b"".join([self.words.get(w) or self._word(w) for w in words]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())

    def _word(self, word: str) -> bytes:
        last = self.last_pieces(word)
        found, at = [], len(word)
        while at:
            piece = last[at] or word[at - 1]
            found.append(self.packed.get(piece) or _packed([self.byte_ids[b] for b in piece.encode()]))
            at -= len(piece)
        found.reverse()
        packed = b"".join(found)
        if len(word) <= MEMO_CHARS:
            if len(self.words) >= MEMO_WORDS:
                self.words.clear()
            self.words[word] = packed
        return packed

    def last_pieces(self, word: str) -> list[str]:
        """For every length, the last piece of the prefix of that length; empty if it is a character that no piece ends with."""
        last = [""] * (len(word) + 1)
        known = self.pairs.get
        for end, piece in self.endings.iter(word):
            if not last[end + 1]:
                start = end + 1 - len(piece)
                before = last[start] or word[start - 1:start]
                fits = known((before, piece))
                if fits or fits is None and self.can_follow(before, piece):
                    last[end + 1] = piece
        return last

    def can_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` whole and apart from ``before``, which is empty at the start; the answer is remembered."""
        if len(self.pairs) >= MEMO_PAIRS:
            self.pairs.clear()
        fits = self.pairs[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return fits

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging neighbours, the best score first, then the leftmost."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in pairwise(parts)]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def piece_codec(path: str) -> PieceCodec:
    """One codec a worker process, so that later tasks find the words of earlier ones."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, as little-endian unsigned 32-bit integers that close with the end id."""
    path = model or tokenizer_file(MODEL)

    def make():
        codec = piece_codec(path)
        end = np.array([codec.end_id], "<u4").tobytes()
        return lambda keys, texts: [keys, [codec.encode(text).tobytes() + end for text in texts]]

    return map_rows(docs.select(F.col(id_col).cast("long"), text_col), make, "doc_id long, ids binary")


def decode_pieces(rows: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``doc_id`` and ``ids``."""
    path = model or tokenizer_file(MODEL)

    def make():
        codec = piece_codec(path)
        return lambda keys, ids: [keys, [codec.decode(np.frombuffer(i, "<u4")) for i in ids]]

    return map_rows(rows.select("doc_id", "ids"), make, "doc_id long, text string")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number and digest of its ids, and digest of the decoded text."""
    path = tokenizer_file(MODEL)

    def make():
        codec = piece_codec(path)

        def digests(keys: list, packed: list[bytes]) -> list[list]:
            counts, of_ids, of_texts = [], [], []
            for ids in (np.frombuffer(p, "<u4") for p in packed):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(codec.names.__getitem__, ids.tolist())).encode()).hexdigest())
                of_texts.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            return [keys, counts, of_ids, of_texts]

        return digests

    return map_rows(encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet")), make,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
