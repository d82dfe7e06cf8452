"""Packing by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many of
the longest length as fit, then one for each binary digit of the rest. Pieces of equal
length share a bucket, and each piece is a sequence of its own. So batches of one
bucket need no padding, and no sequence crosses documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.common import id_and_text, with_memos
from natalis.llm.tokens import MEMO_ENTRIES, encoder

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
BATCH_BYTES = 4 << 20


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, largest first, none above ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text", memo_entries: int = MEMO_ENTRIES) -> DataFrame:
    """The pieces of every text's token ids, each a sequence of its own.

    ``longest`` is a power of two. Columns: ``doc_id``, ``start`` (the document's tokens
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the end id), ``sequence_id``, ``offset`` (always 0) and ``bucket`` (the length's
    binary logarithm). Null and empty texts hold the end id alone; rows that repeat are packed
    each time. ``memo_entries`` is how many encoded words a worker remembers, which trades memory for time.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    @with_memos
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, memo_entries).encode, end_id.to_bytes(4, "little")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text) + end
                total, start = len(ids) // 4, 0
                for n in binary_lengths(total, longest):
                    rows.append((doc_id, start, n, ids[4 * start:4 * (start + n)], total))
                    start += n
                held += len(ids)
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    rows = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(pieces, PIECE_SCHEMA).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"))
