"""Token ids of whole texts with the ``tokenizers`` library, fast on repeated words.

Byte-level BPE never merges across the border between a word and the space
before the next one, so the ids of a text are the ids of its space-separated
pieces in a row.  Each piece is encoded once by the library's model and
remembered; texts with runs of white space or with the content of an added token,
like ``<|endoftext|>``, go to the library whole.
"""

from __future__ import annotations

import os
import struct

import numpy as np

#: Words remembered per generation and worker, at about 200 bytes each; there are two generations.
MEMO_WORDS = 500_000

#: Byte-level models write every byte as one printable character: itself, or the next free one from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(0x100, 0x200)))


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Unsafe(Exception):
    """The piece touches other white space, so its ids depend on its neighbours."""


class _Memo(dict):
    """Piece of text to its ids as little-endian unsigned 32-bit integers.

    A piece stands for itself with one space before it, or, if it starts with
    NUL, for what follows the NUL.  When full, the words become the old
    generation, from which those still in use are taken back.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.old: dict[str, bytes] = {}
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize

    def turn_over(self) -> None:
        self.old = dict(self)
        self.clear()

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece)
        if ids is None:
            ids = self._encoded(piece)
        self[piece] = ids
        return ids

    def _encoded(self, piece: str) -> bytes:
        if piece.isalpha():
            written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARS)
            return _packed(self.merge("Ġ" + written))
        stem = piece.rstrip(".,")
        if stem.isalpha():
            return self[stem] + self["\0" + piece[len(stem):]]
        text, bare = (piece[1:], piece[1:]) if piece[:1] == "\0" else (" " + piece, piece)
        if text != "\n" and (not bare or bare[0].isspace() or bare[-1].isspace()):
            raise _Unsafe
        return _packed([t for part, _ in self.split(text) for t in self.merge(part)])


def _packed(tokens: list) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])


class TextEncoder:
    """Encodes whole texts as the library does, without adding special tokens; those spelled out in a text get their own ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo = _Memo(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if len(self.memo) > MEMO_WORDS:
            self.memo.turn_over()
        if "\0" not in text and not any(token in text for token in self.added):
            try:
                pieces = ("\0" + text.replace("\n", " \0\n \0")).split(" ")
                return b"".join(map(self.memo.__getitem__, pieces))
            except _Unsafe:
                pass
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
