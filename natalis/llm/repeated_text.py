"""Removal of long strings that occur more than once, within or across documents.

Every ``length``-byte window of a text is dealt out by its smallest half-length gram, a
choice that depends on the window's content alone, so equal windows meet in one place.
A bitmap of fixed size first drops the grams that occur once. Of the rest, only the
windows' own bytes are shuffled, neighbours that share a gram as one string. A task sends
an equal string twice at most: its further places are known to repeat. Text is taken as UTF-8 bytes, and all windows of all texts are judged on the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.common import id_and_text, parallelism, worker_cache

BASE = 0x9E3779B97F4A7C15
PIECE = (1 << 24) - (1 << 16)  # windows of a text looked at together
BITMAP_BITS = 1 << 27
HELD_STRINGS = 1 << 20  # strings whose number of places a task remembers at a time
DOCUMENT = "doc_id long, text_key long"


def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, and a random number for each byte."""
    cache = worker_cache("powers")
    if cache.get("n", 0) < n:
        n = max(n, 1 << 18)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            cache[name] = np.cumprod(np.append(np.ones(1, np.uint64), np.full(n, base, np.uint64)), dtype=np.uint64)
        cache["bytes"] = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
        cache["n"] = n
    return cache["up"], cache["down"], cache["bytes"]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all ``size``-byte strings of a byte array."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down, codes = _powers(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data] * up[:len(data)], dtype=np.uint64)])
    h = (total[size:] - total[:-size]) * down[:n]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(BASE)
    return h ^ (h >> np.uint64(29))


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def gram_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same smallest gram: its hash, first and last window."""
    size = length // 2
    keys, first, last = [], [], []
    place = np.uint64((1 << 24) - 1)
    for low in range(0, len(data) - length + 1, PIECE):
        h = gram_hashes(data[low:low + PIECE + length - 1], size)
        ranked = (h & ~place) | np.arange(len(h), dtype=np.uint64)  # ties: the first one
        owner = (_window_min(ranked, length - size + 1) & place).astype(np.int64)
        begin = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
        keys.append(h[owner[begin]].astype(np.int64))
        first.append(begin + low)
        last.append(np.append(begin[1:], len(owner)) - 1 + low)
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) if x else none for x in (keys, first, last))


def _shared_bits(docs: DataFrame, length: int) -> np.ndarray:
    """Bitmap of the grams that own windows in more than one place."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                keys = gram_runs(np.frombuffer(text.as_py().encode(), np.uint8), length)[0]
                if len(keys):
                    yield pa.RecordBatch.from_arrays([pa.array(keys)], ["gram"])

    slot = F.pmod(F.col("gram"), F.lit(BITMAP_BITS)) + 1
    shared = docs.select("text").mapInArrow(grams, "gram long").groupBy("gram").count().where("count > 1")
    pages = (shared.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in pages.toLocalIterator():  # BITMAP_BITS / 8 bytes in all
        at = (row["page"] - 1) * 4096
        bits[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def repeated_windows(docs: DataFrame, length: int = 200) -> DataFrame:
    """Runs of windows that start elsewhere, too: ``doc_id, text_key, first, last``."""
    bits = docs.sparkSession.sparkContext.broadcast(_shared_bits(docs, length))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, int] = {}
        for batch in batches:
            for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text"))):
                data = text.encode()
                grams, first, last = gram_runs(np.frombuffer(data, np.uint8), length)
                slot = np.mod(grams, BITMAP_BITS)
                keep = (bits.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
                grams, first, last = grams[keep], first[keep], last[keep]
                if len(grams):
                    cut: list[bytes | None] = [data[a:b + length] for a, b in zip(first.tolist(), last.tolist())]
                    for i, string in enumerate(cut):
                        mark = hash(string)
                        sent[mark] = sent.get(mark, 0) + 1
                        if sent[mark] > 2:
                            cut[i], grams[i] = None, (doc_id or 0) ^ i  # meets no other string: any task will do
                    if len(sent) > HELD_STRINGS:
                        sent.clear()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams), pa.array([doc_id] * len(cut), pa.int64()), pa.array([key] * len(cut), pa.int64()),
                         pa.array(first), pa.array(last), pa.array(cut, pa.binary())],
                        ["gram", "doc_id", "text_key", "first", "last", "bytes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, places, rows, kept = [], [], [], []
        for batch in batches:
            known = batch["bytes"].is_null()
            yield batch.filter(known).select(["doc_id", "text_key", "first", "last"])
            batch = batch.filter(pc.invert(known))
            column = batch["bytes"]
            size = np.array([len(x) for x in column.to_pylist()], np.int64)
            if not len(size):
                continue
            data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
            begin = np.cumsum(size) - size
            count = size - length + 1
            row = np.repeat(np.arange(len(size)), count)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            hashes.append(gram_hashes(data, length)[begin[row] + inside])
            places.append(np.asarray(batch["first"])[row] + inside)
            rows.append(row + sum(r.num_rows for r in kept))
            kept.append(batch.select(["doc_id", "text_key"]))
        if not hashes:
            return
        h, place, row = map(np.concatenate, (hashes, places, rows))
        order = np.argsort(h, kind="stable")
        same = h[order][1:] == h[order][:-1]
        twice = np.zeros(len(h), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        place, row = place[twice], row[twice]
        if len(place):
            new = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(row) != 0)])
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(place)) - 1
            ids = pa.Table.from_batches(kept).take(pa.array(row[begin]))
            out = ids.append_column("first", pa.array(place[begin])).append_column("last", pa.array(place[end]))
            yield from out.combine_chunks().to_batches()

    return (docs.mapInArrow(strings, f"gram long, {DOCUMENT}, first long, last long, bytes binary")
            .repartition(parallelism(docs.sparkSession), "gram")
            .mapInArrow(meet, f"{DOCUMENT}, first long, last long"))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes covered by a ``length``-byte string that starts elsewhere.

    Columns: ``doc_id, n_bytes, spans`` (removed byte ranges, end exclusive) and ``kept`` (the remaining
    bytes). All places of a repeated string go. Null texts are empty, and texts shorter than ``length``
    stay whole. Rows that repeat id and text are each other's copies.
    """
    docs = id_and_text(docs, id_col, text_col).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    runs = (repeated_windows(docs, length).groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "runs.first", "runs.last"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, spans, kept = [], [], []
            for text, first, last in zip(*(batch[c].to_pylist() for c in ("text", "first", "last"))):
                data = text.encode()
                cuts: list[list[int]] = []
                for a, b in sorted(zip(first or [], last or [])):
                    if cuts and a <= cuts[-1][1]:
                        cuts[-1][1] = max(cuts[-1][1], b + length)
                    else:
                        cuts.append([a, b + length])
                edges = [0, *(x for c in cuts for x in c), len(data)]
                size.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in cuts])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size, pa.int64()), pa.array(spans, kind),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return docs.join(runs, same, "left").select("doc_id", "text", "first", "last").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
