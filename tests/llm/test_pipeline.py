"""The corpus pipeline on a few made-up documents, one for each decision."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choices("aeioubdklmnrst", k=RANDOM.randint(2, 8))) for _ in range(300)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Names that the stages use for columns of their own.
CLASHING = ["kept_id", "Kept_Key", "own_key", "copies", "mask_id", "mask_parts", "plan_rank", "text_key", "part", "length", "ids"]


@pytest.mark.parametrize("extra", [[], CLASHING])
def test_each_stage_takes_its_effect(spark, tmp_path, extra):
    item, copied = prose(30), prose(200)
    texts = {0: prose(150), 1: copied, 2: copied, 3: copied + " end", 4: f"{prose(60)} {item} {prose(60)}", 5: "123 !!! 456", 6: None,
             7: f"{prose(80)} write to someone@mail.example.org {prose(40)}", 8: prose(3000)}
    rows = [(key, text, "en", "web", len(text or "")) for key, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.withColumns({name: F.lit("x") for name in extra})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs
        if name != "packing":
            assert docs.columns == COLUMNS + extra
    ids = {name: {r["doc_id"] for r in frame.select("doc_id").collect()} for name, frame in kept.items()}
    assert ids["language"] == {0, 1, 2, 3, 4, 7, 8}
    assert ids["near_duplicates"] == {0, 1, 4, 7, 8}
    assert ids["decontamination"] == ids["personal_data"] == ids["packing"] == {0, 1, 7, 8}
    masked = {r["doc_id"]: r for r in kept["personal_data"].collect()}
    assert "<email>" in masked[7]["text"] and "@" not in masked[7]["text"] and masked[7]["n_chars"] == len(masked[7]["text"])
    assert masked[0]["text"] == texts[0]
    assert kept["packing"].where("sequence_id is null").count() == 0


def test_no_documents(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
