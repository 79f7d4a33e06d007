"""The jobs over whole tables, each against a plain restatement of what it returns."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm import packing, personal_data, phrases, piece_tokens, quality_rules, sharding, simhash, token_files
from cohortlens.llm.tokens import tokenizer_file
from tests.conftest import data_root
from tests.llm.conftest import ODD_TEXTS

#: Made-up personal data, true and false, among them numbers that only look like cards.
PERSONAL = ("Write to ann.b@mail.example.org or a@b, from 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111 not 4111 1111 1111 1112, "
            "call +44 (0)20 7946-0958 or +12 34. @x.y 1.2.3.4.5 bob@host.example")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with the smallest tables, odd texts added, and the texts by key."""
    folder, source = tmp_path_factory.mktemp("corpus"), os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = [(10_000 + i, text, None, "x", 0) for i, text in enumerate([*(t for _, t in ODD_TEXTS), PERSONAL, "a <|endoftext|> b"])]
    docs.select("doc_id", "text", "lang", "source", "n_chars").union(spark.createDataFrame(odd, docs.schema)).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return str(folder), {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(corpus):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {key: tokenizer.encode(text, add_special_tokens=False).ids for key, text in corpus[1].items()}


def crc(numbers):
    return zlib.crc32(struct.pack(f"<{len(numbers)}I", *numbers))


def test_packed_corpus(spark, corpus, ids):
    rows = packing.packed_corpus(spark, corpus[0]).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == set(ids)
    for key, pieces in by_doc.items():
        whole, at = [*ids[key], 0], 0
        for number, r in enumerate(sorted(pieces, key=lambda r: r["piece"])):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (number, at, crc(whole[at:at + r["length"]]))
            assert r["length"] == 2048 or number == 0
            at += r["length"]
        assert at == len(whole) and (len(pieces) == 1 or len(whole) > 2048)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) == -(-sum(len(i) + 1 for i in ids.values()) // 2048)


def test_stored_token_index(spark, corpus, ids):
    want, start = [], 0
    for key in sorted(ids):
        want.append((key, start, len(ids[key]) + 1, crc([*ids[key], 2])))
        start += len(ids[key]) + 1
    assert sorted(tuple(r)[:4] for r in token_files.stored_token_index(spark, corpus[0]).collect()) == want


def test_sharded_corpus(spark, corpus):
    rows = sharding.sharded_corpus(spark, corpus[0]).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        key: (len(text.encode()) + 8, zlib.crc32(text.encode())) for key, text in corpus[1].items()}
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
    assert len(rows) == len(corpus[1]) and set(shards) <= set(range(24))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_near_duplicate_documents(spark, corpus):
    prints = {}
    for key, text in corpus[1].items():
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {key: key for key in prints}
    for _ in range(5):
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    component[a] = component[b] = min(component[a], component[b])
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_documents(spark, corpus[0]).collect()} == {
        key: (f"{bits:016x}", component[key]) for key, bits in prints.items()}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda t, d: 14 <= len(d) <= 19 and luhn(d)),
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CHECKS["phone"] = (CHECKS["phone"], lambda t, d: 10 <= len(d) <= 15)


def test_personal_data_report(spark, corpus):
    rows = {r["doc_id"]: r for r in personal_data.personal_data_report(spark, corpus[0]).collect()}
    assert set(rows) == set(corpus[1])
    for key, text in corpus[1].items():
        spans = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, good)) in enumerate(CHECKS.items())
                 for m in re.finditer(pattern, text) if good(m[0], re.sub("[^0-9]", "", m[0]))]
        base = [span for *_, span in sorted(spans)]
        counts = Counter(span.split(":")[0] for span in base)
        assert [rows[key][f"n_{kind}"] for kind in CHECKS] == [counts[kind] for kind in CHECKS]
        assert rows[key]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(rows[key]["spans"].split(","))


def test_judged_documents(spark, corpus):
    rows = {r["doc_id"]: r for r in quality_rules.judged_documents(spark, corpus[0]).collect()}
    assert set(rows) == set(corpus[1])
    for key, text in corpus[1].items():
        words = re.findall("[^ \t-\r]+", text)
        places, repeated = defaultdict(list), set()
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        for starts in places.values():
            if len(starts) > 1:
                repeated |= {i + j for i in starts for j in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        r = rows[key]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == want
        assert not (failed and r["kept"])


def test_piece_round_trip(spark, corpus):
    library = SentencePieceProcessor(model_file=tokenizer_file(piece_tokens.MODEL))
    want = {}
    for key, text in corpus[1].items():
        found = [*library.encode(text), library.eos_id()]
        want[key] = (len(found), *(hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, found)), library.decode(found))))
    assert {r["doc_id"]: tuple(r)[1:] for r in piece_tokens.piece_round_trip(spark, corpus[0]).collect()} == want


def test_corpus_collocations_are_ranked(spark, corpus):
    rows = phrases.corpus_collocations(spark, corpus[0]).collect()
    by_lang = defaultdict(list)
    for r in rows:
        by_lang[r["lang"]].append(r)
    for found in by_lang.values():
        found.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
        assert [(-r["score"], -r["a"], r["phrase"].encode()) for r in found] == sorted((-r["score"], -r["a"], r["phrase"].encode()) for r in found)
        assert all(r["a"] >= 100 and r["score"] == 1000 * r["a"] * r["n"] // (r["l"] * r["r"]) for r in found)
