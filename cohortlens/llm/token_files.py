"""Token ids in Arrow files of equal-length sequences, written and read by Spark tasks.

A file holds one part of the corpus in key order as an unbroken run of ids,
cut into sequences of a fixed length.  Its columns are

* ``tokens``: fixed-size list of ids, 16-bit where the vocabulary allows, else 32-bit,
* ``mask``: fixed-size list of bytes, one bit a token from the lowest on; 0 is padding,
* ``doc_ids``, ``ends``: keys of the documents that end in the sequence and the place after their last token.

The first two have no offsets, so a memory-mapped file gives any sequence
without reading or copying the others (`SequenceFile`).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import settled
from cohortlens.llm.tokens import TextEncoder, tokenizer_file
from cohortlens.sources.workspace import workspace

SEQUENCE_TOKENS = 2048
#: Token that ends each document in the files.
END_ID = 2
#: Sequences per record batch, so that a writer or reader holds about a megabyte at a time.
BATCH = 128


def file_schema(length: int, vocabulary: int) -> pa.Schema:
    """``length`` must be a multiple of 8."""
    return pa.schema([("tokens", pa.list_(pa.uint16() if vocabulary <= 1 << 16 else pa.uint32(), length)),
                      ("mask", pa.list_(pa.uint8(), length // 8)), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32()))])


class SequenceWriter:
    """Appends documents to one file."""

    def __init__(self, sink, vocabulary: int, length: int = SEQUENCE_TOKENS):
        self.length, self.written = length, 0
        self.schema = file_schema(length, vocabulary)
        self.out = pa.ipc.new_file(sink, self.schema)
        self.ids, self.ends = bytearray(), []  # ends: (place in the buffer after the last token, key)

    def add(self, key: int | None, ids: bytes) -> None:
        self.ids += ids
        self.written += len(ids) // 4
        self.ends.append((len(self.ids) // 4, key))
        while len(self.ids) >= 4 * self.length * BATCH:
            self._flush(BATCH)

    def _flush(self, rows: int) -> None:
        size = rows * self.length
        tokens = np.frombuffer(bytes(self.ids[:4 * size]), "<u4").astype(self.schema.field("tokens").type.value_type.to_pandas_dtype())
        mask = np.packbits(np.arange(size) < len(tokens), bitorder="little")
        keys: list[list] = [[] for _ in range(rows)]
        ends: list[list] = [[] for _ in range(rows)]
        kept = 0
        for place, key in self.ends:
            if place > size:
                break
            row = (place - 1) // self.length
            keys[row].append(key)
            ends[row].append(place - row * self.length)
            kept += 1
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.pad(tokens, (0, size - len(tokens)))), self.length),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length // 8), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(ends, pa.list_(pa.int32()))]
        self.out.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        del self.ids[:4 * size]
        self.ends = [(place - size, key) for place, key in self.ends[kept:]]

    def close(self) -> None:
        if self.ids:
            self._flush(-(-len(self.ids) // (4 * self.length)))
        self.out.close()


class SequenceFile:
    """Random access to the sequences of one file; arrays are views of the (mapped) file."""

    def __init__(self, source):
        self.reader = pa.ipc.open_file(source)
        sizes = [self.reader.get_batch(i).num_rows for i in range(self.reader.num_record_batches)]
        self.first = np.cumsum([0, *sizes])

    def __len__(self) -> int:
        return int(self.first[-1])

    def __getitem__(self, sequence: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and packed mask of one sequence; ``np.unpackbits(mask, bitorder="little")`` gives a value a token."""
        if not 0 <= sequence < len(self):
            raise IndexError(sequence)
        batch = int(np.searchsorted(self.first, sequence, "right")) - 1
        row = sequence - int(self.first[batch])
        columns = [self.reader.get_batch(batch)[c] for c in (0, 1)]
        return tuple(c.values.to_numpy(zero_copy_only=True)[row * c.type.list_size:(row + 1) * c.type.list_size] for c in columns)

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Each document's key, first place in the file and ids (unsigned 32-bit), batch by batch."""
        start, parts = 0, []
        for i in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(i)
            tokens = batch[0].values.to_numpy().astype("<u4")
            rows = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(batch[3]).to_numpy())
            ends = batch[3].flatten().to_numpy() + rows * batch[0].type.list_size
            at = 0
            for end, key in zip(ends.tolist(), batch[2].flatten().to_pylist(), strict=True):
                parts.append(tokens[at:end].tobytes())
                ids = b"".join(parts)
                yield key, start, ids
                start, at, parts = start + len(ids) // 4, end, []
            if i + 1 < self.reader.num_record_batches:  # what follows the last end is padding only in the last batch
                parts.append(tokens[at:].tobytes())


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Writes all documents in ascending key order and returns one row per file: ``part``, ``path``, ``ids``.

    ``folder`` is a path or URI that every executor reaches.  Each attempt at a
    part writes a file of its own, and the list names the one that counted, so
    a repeated task does no harm.  A null text is an empty one; null keys come
    first; rows with equal keys follow each other in the order of their texts.
    """
    path = tokenizer or tokenizer_file()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, writer = TextEncoder(path), np.array([end_id], "<u4").tobytes(), None
        part = TaskContext.get().partitionId()
        for batch in batches:
            for key, text in zip(batch[0].to_pylist(), batch[1]):
                if writer is None:
                    system, root = fs.FileSystem.from_uri(folder)
                    system.create_dir(root)
                    name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.arrow"
                    sink = system.open_output_stream(f"{root}/{name}")
                    writer = SequenceWriter(sink, encoder.tokenizer.get_vocab_size(), length)
                writer.add(key, encoder.encode(text.as_py()) + end)
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                                              "ids": pa.array([writer.written], pa.int64())})

    ordered = (docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    return settled(ordered.mapInArrow(write, "part int, path string, ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in the listed files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    spark = files.sparkSession
    parts, before = [], 0
    for row in files.orderBy("part").collect():  # one row per file
        parts.append((row["path"], before))
        before += row["ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(rows: list[tuple]) -> pa.RecordBatch:
            keys, starts, ids = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()),
                                               pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

        for batch in batches:
            for path, first in (parts[i] for i in batch[0].to_pylist()):
                system, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with system.open_input_file(name) as source:
                    for key, start, ids in SequenceFile(source).documents():
                        rows.append((key, first + start, ids))
                        held += len(ids)
                        if held > 4 << 20:
                            yield sent(rows)
                            rows, held = [], 0
                    if rows:
                        yield sent(rows)

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, "doc_id long, start long, ids binary")


def stored_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents to token files, reads them back and says where each lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = write_token_files(docs, f"{workspace(spark)}/token-files-{uuid.uuid4().hex}")
    return read_token_files(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))
