"""Ids and texts against the library that the model belongs to."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.piece_tokens import MODEL, SPACE, PieceCodec, decode_pieces, encode_pieces
from cohortlens.llm.tokens import tokenizer_file
from tests.llm.conftest import ODD_TEXTS

CODEC = PieceCodec(tokenizer_file(MODEL))
LIBRARY = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
PIECES = sorted(CODEC.ids)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.sampled_from(f"ab the, ing.'\n\t\0 <s>0{SPACE}é数🙂") | st.characters(exclude_categories=["Cs"]), max_size=40)
       | st.lists(st.sampled_from(PIECES), max_size=6).map("".join))
def test_ids_and_text_are_those_of_the_library(text):
    ids = LIBRARY.encode(text)
    assert CODEC.encode(text).tolist() == ids
    assert CODEC.decode(CODEC.encode(text)) == LIBRARY.decode(ids)


def test_full_stores_start_anew(monkeypatch):
    monkeypatch.setattr("cohortlens.llm.piece_tokens.MEMO_WORDS", 3)
    monkeypatch.setattr("cohortlens.llm.piece_tokens.MEMO_PAIRS", 3)
    codec = PieceCodec(tokenizer_file(MODEL))
    text = "Many different words follow each other here, many more than fit."
    assert codec.encode(text).tolist() == LIBRARY.encode(text)
    assert len(codec.words) <= 3 and len(codec.pairs) <= 3


def test_documents_round_trip(odd_docs, no_docs):
    encoded = encode_pieces(odd_docs)
    want = sorted([*LIBRARY.encode(text or ""), LIBRARY.eos_id()] for _, text in ODD_TEXTS)
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()) == want
    texts = sorted((r["doc_id"] or 0, r["text"]) for r in decode_pieces(encoded).collect())
    assert texts == sorted((key or 0, text or "") for key, text in ODD_TEXTS)
    assert decode_pieces(encode_pieces(no_docs)).count() == 0
