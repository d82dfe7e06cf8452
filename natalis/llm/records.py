"""Token ids as length-delimited binary records with checksums and an offset index.

One file holds the records of a range of document ids, in order. A record is

    payload length   8 bytes, little-endian
    masked checksum  4 bytes, of the length's bytes
    payload          document id (8 bytes), flags (1 byte), token ids
    masked checksum  4 bytes, of the payload

Ids take two bytes each when the vocabulary fits, else four. A checksum c is crc32,
stored as ((c >> 15 | c << 17) + 0xA282EAD8) mod 2**32, so that checksums of data that
holds checksums stay useful. The index has each record's file and offset, from which a
shuffled reader fetches single records.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.llm.common import id_and_text, parallelism, shared_uri, with_memos
from natalis.llm.tokens import encoder

HEAD, HEAD_SIZE = "<QI", 12
DOC, DOC_SIZE = "<qB", 9
NULL_ID, WIDE = 1, 2  # flags
BATCH_BYTES = 4 << 20

INDEX_SCHEMA = "file string, part int, doc_id long, offset long, size long, n_tokens long"
RECORD_SCHEMA = "file string, part int, record long, doc_id long, n_tokens long, first long, ids binary"


class CorruptRecord(ValueError):
    """A record whose length or payload doesn't fit its checksum."""


def masked_crc(data: bytes) -> int:
    c = zlib.crc32(data)
    return ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One record; ``ids`` are little-endian unsigned 32-bit token ids."""
    values = np.frombuffer(ids, "<u4")
    wide = bool(values.size) and int(values.max()) > 0xFFFF
    flags = NULL_ID * (doc_id is None) | WIDE * wide
    payload = struct.pack(DOC, doc_id or 0, flags) + (ids if wide else values.astype("<u2").tobytes())
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload,
                     struct.pack("<I", masked_crc(payload))))


def read_record(stream) -> tuple[int | None, bytes] | None:
    """The next record's document id and 32-bit token ids; None at the end of the file."""
    head = stream.read(HEAD_SIZE)
    if not head:
        return None
    if len(head) < HEAD_SIZE or masked_crc(head[:8]) != struct.unpack(HEAD, head)[1]:
        raise CorruptRecord("record length")
    size = struct.unpack(HEAD, head)[0]
    payload, check = stream.read(size), stream.read(4)
    if len(payload) < size or len(check) < 4 or masked_crc(payload) != struct.unpack("<I", check)[0]:
        raise CorruptRecord("record payload")
    doc_id, flags = struct.unpack_from(DOC, payload)
    ids = payload[DOC_SIZE:]
    if not flags & WIDE:
        ids = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
    return None if flags & NULL_ID else doc_id, ids


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the records by ascending id.

    ``folder`` is new and in storage that all executors share. Returns the offset index,
    which is stored in it as well. Null texts are empty ones and hold the end id alone;
    null ids come first, and rows with the same id lie next to each other, by text. A task that is
    tried again writes another file; only files in the index count.
    """
    folder = shared_uri(folder)

    @with_memos
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem
        from pyspark import TaskContext

        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        fs, base = FileSystem.from_uri(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.records"
        out, offset = None, 0
        for batch in batches:
            if out is None and batch.num_rows:
                fs.create_dir(f"{base}/records", recursive=True)
                out = fs.open_output_stream(f"{base}/records/{name}")
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text) + end
                record = frame(doc_id, ids)
                out.write(record)
                rows.append((name, part, doc_id, offset, len(record), len(ids) // 4))
                offset += len(record)
            if rows:
                kinds = (pa.string(), pa.int32(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["file", "part", "doc_id", "offset", "size", "n_tokens"])
        if out is not None:
            out.close()

    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    (rows.repartitionByRange(parallelism(spark), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder, with its place in the whole sequence.

    ``first`` counts the tokens of all records before it; ``ids`` holds little-endian
    unsigned 32-bit ids. A record that doesn't fit its checksums raises an error.
    """
    folder = shared_uri(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        fs, base = FileSystem.from_uri(folder)
        kinds = (pa.string(), pa.int32(), *[pa.int64()] * 4, pa.binary())
        names = ["file", "part", "record", "doc_id", "n_tokens", "first", "ids"]
        for batch in batches:
            for row in batch.to_pylist():
                first, held, rows, n = row["first"], 0, [], 0
                with fs.open_input_stream(f"{base}/records/{row['file']}", buffer_size=1 << 20) as stream:
                    while (record := read_record(stream)) is not None:
                        doc_id, ids = record
                        rows.append((row["file"], row["part"], n, doc_id, len(ids) // 4, first, ids))
                        n, first, held = n + 1, first + len(ids) // 4, held + len(ids)
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if n != row["records"]:
                    raise CorruptRecord(f"{row['file']} has {n} records, its index {row['records']}")
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row a file: few enough for one running sum.
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("records"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return files.repartition(parallelism(spark), "part").mapInArrow(read, RECORD_SCHEMA)
