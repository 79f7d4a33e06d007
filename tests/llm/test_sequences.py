"""Token ids, packing, token files and shards: exact round trips against the tokenizer itself."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm.packing import best_fit_plan, pack, token_pieces
from cohortlens.llm.sharding import assign, rebalanced, slot_loads, updated_map, with_slots
from cohortlens.llm.token_files import SequenceFile, read_token_files, write_token_files
from cohortlens.llm.tokens import TextEncoder, tokenizer_file
from cohortlens.sources.sinks import committed_versions
from tests.llm.conftest import ODD_TEXTS

ENCODER = TextEncoder(tokenizer_file())


def ids(text):
    return ENCODER.tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab Z.,'s\n\t é数9!\0#") | st.characters(exclude_categories=["Cs"]), max_size=40))
def test_words_encoded_one_by_one_give_the_ids_of_the_whole_text(text):
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == ids(text)


def test_spelled_out_special_tokens_get_the_ids_of_the_library():
    plain = Tokenizer.from_file(tokenizer_file())
    for text in ("one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>b\n<|endoftext|> <|endoftext", "one two"):
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == want
        assert (50256 in want) == ("<|endoftext|>" in text)


def test_pieces_and_packing_lose_nothing(odd_docs):
    rows = pack(token_pieces(odd_docs, size=64), size=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        by_doc[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    long_one = sorted(by_doc[5])
    assert np.frombuffer(b"".join(p[2] for p in long_one), "<u4").tolist() == [*ids("word " * 3000), 0]
    assert all(len(p[2]) == 4 * 64 for p in long_one[1:])
    assert len(by_doc[1]) == 2 and [p[2] for p in by_doc[2]] == [b"\0\0\0\0"]
    for places in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64


def test_rows_that_fit_no_sequence_stay_without_a_place(spark):
    rows = pack(spark.createDataFrame([(1, 5), (2, None), (3, 99), (4, 0)], "k int, length int"), size=10).collect()
    assert {r["k"]: r["sequence_id"] is None for r in rows} == {1: False, 2: True, 3: True, 4: True}


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 9)))
def test_plan_places_every_piece_without_overlap(counts):
    filled, seen = defaultdict(set), defaultdict(int)
    for length, first, pieces, sequence, each, offset in best_fit_plan(counts, 12):
        assert first == seen[length]
        seen[length] += pieces
        for i in range(pieces):
            at = offset + i % each * length
            place = set(range(at, at + length))
            assert not filled[sequence + i // each] & place and max(place) < 12
            filled[sequence + i // each] |= place
    assert seen == counts


def test_token_files_round_trip_and_random_access(odd_docs, tmp_path):
    files = write_token_files(odd_docs, str(tmp_path), length=16)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((k for k, _ in ODD_TEXTS), key=lambda k: (k is not None, k))
    want = sorted([*ids(text), 2] for _, text in ODD_TEXTS)
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in rows) == want
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(r["ids"]) // 4 for r in rows)])[:-1].tolist()
    first = files.orderBy("part").first()
    with pa.memory_map(first["path"]) as source:
        stored = SequenceFile(source)
        tokens = np.concatenate([stored[i][0] for i in range(len(stored))])
        mask = np.concatenate([np.unpackbits(stored[i][1], bitorder="little") for i in range(len(stored))])
        assert mask.sum() == first["ids"] and len(mask) == 16 * len(stored)
        assert tokens[:4].tolist() == np.frombuffer(rows[0]["ids"], "<u4")[:4].tolist()
        with pytest.raises(IndexError):
            stored[len(stored)]
        del tokens, mask, stored


def test_rebalancing_moves_few_slots():
    loads = {slot: 10 + slot % 7 for slot in range(600)}
    old = rebalanced(loads, 5)
    new = rebalanced(loads, 6, old)
    assert set(new) == set(loads)
    for slots, shards in ((old, 5), (new, 6)):
        total = [sum(loads[s] for s in loads if slots[s] == shard) for shard in range(shards)]
        assert max(total) - min(total) <= 17
    assert sum(old[s] != new[s] for s in loads) < 120  # a sixth has to move


def test_shards_hold_every_row_in_gapless_places(spark, odd_docs, tmp_path):
    records = with_slots(odd_docs, slots=32)
    rows = assign(records, updated_map(spark, str(tmp_path / "map"), slot_loads(records, 32), 3)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for shard in {r["shard"] for r in rows}:
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_a_later_run_edits_the_stored_map(spark, tmp_path):
    folder, loads = str(tmp_path / "map"), {slot: 10 + slot % 7 for slot in range(400)}
    first = {r["virtual_slot"]: r["shard"] for r in updated_map(spark, folder, loads, 4).collect()}
    updated_map(spark, folder, loads, 4)
    assert committed_versions(spark, folder) == [1]  # nothing to edit
    grown = loads | {slot: 3 * loads[slot] for slot in range(20)}
    second = {r["virtual_slot"]: r["shard"] for r in updated_map(spark, folder, grown, 4).collect()}
    assert committed_versions(spark, folder) == [1, 2] and set(second) == set(first)
    assert 0 < sum(first[slot] != second[slot] for slot in first) < 30


def test_empty_tables(no_docs, tmp_path):
    assert pack(token_pieces(no_docs)).count() == 0
    assert read_token_files(write_token_files(no_docs, str(tmp_path))).count() == 0
