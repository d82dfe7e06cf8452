"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import re
import sys
import threading
import types
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = r"[\x20\x09-\x0D]+"
IDLE_SECONDS = 2.0
ROWS_AT_ONCE = 1_000


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII stay as they are."""
    return F.translate(c, UPPER, UPPER.lower())


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text`` (null text: empty)."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared storage and read it back.

    Cuts lineage: later steps read the files, also after executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_uri(path: str) -> str:
    """A path from the session as a URI that Arrow's file systems open as well."""
    return re.sub(r"^file:/+", "file:///", path)


def _worker_state() -> dict:
    """What this Python worker process keeps between tasks."""
    module = sys.modules.setdefault("natalis_worker_cache", types.ModuleType("natalis_worker_cache"))
    return module.__dict__.setdefault("state", {"held": {}, "waiting": None})


@contextmanager
def memos_in_use() -> Iterator[None]:
    """Keeps this worker's memos for the tasks that follow soon, and drops them if none comes.

    Workers that wait for work stay alive beside those of the next operator. Without this each of them
    would hold its memos all the while.
    """
    state = _worker_state()
    state["waiting"] = None
    try:
        yield
    finally:
        mark = state["waiting"] = object()

        def drop() -> None:
            if state["waiting"] is mark:
                state["held"].clear()
                gc.collect()  # memos refer to what fills them, and that to them
                pa.default_memory_pool().release_unused()

        timer = threading.Timer(IDLE_SECONDS, drop)
        timer.daemon = True
        timer.start()


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at once, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def with_memos(work: Callable) -> Callable:
    """``work`` on batches, run as a user of this worker's memos and with few rows at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with memos_in_use():
            yield from work(small_batches(batches))

    return run


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as this Python worker process.

    Functions reach the workers by value, with fresh globals for each task, so what
    later tasks should find again is kept under a module name of its own. Only one name's
    dictionary is held: workers live on from one operator to the next, and so would their memos.
    """
    held = _worker_state()["held"]
    if name not in held:
        held.clear()
        held[name] = {}
    return held[name]


def parallelism(spark: SparkSession) -> int:
    """Number of partitions that the session asks for in shuffles."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
