"""Periodic runs of words by a dictionary of basic factors.

A basic factor is a stretch of 2**k words. Doubling names all of them: equal factors get
equal names, and the names of two halves name the whole. Where a factor occurs again
within twice its length, the distance to that next occurrence is a period; neighbouring
places with the same distance form one arithmetic progression and propose one run, which is
then extended to both sides. A run is proposed at several lengths and kept once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MIN_WORDS = 6
MIN_PERIODS = 4
SLICE_BYTES = 1 << 20

RUN_TYPE = StructType([StructField(n, LongType(), False) for n in ("start", "length", "period")])


def named_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words in a row as numbers, and where each text begins; a number of its own ends every text."""
    numbers: dict[bytes, int] = {}
    row, first = [], []
    for i, words in enumerate(texts):
        first.append(len(row))
        row += [numbers.setdefault(w, len(numbers)) for w in words]
        row.append(-1 - i)
    return np.array(row, np.int64), np.array(first, np.int64)


def proposals(row: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of one member of every progression, length by length, for periods up to ``longest``.

    A run of three periods or more holds a factor of one to two periods twice, a period apart.

    A factor that occurs once can't be part of a longer one that occurs twice, so only places of
    repeated factors go on to the next length.
    """
    at, name, length = np.arange(len(row)), row, 1
    while len(at) and length < 2 * longest:
        order = np.lexsort((at, name))
        same = name[order][1:] == name[order][:-1]
        here, following = at[order][:-1][same], at[order][1:][same]
        near = following - here <= 2 * length
        here, period = here[near], (following - here)[near]
        by_place = np.argsort(here)
        here, period = here[by_place], period[by_place]
        new = np.ones(len(here), bool)
        new[1:] = (np.diff(here) > 1) | (np.diff(period) != 0)
        yield here[new], period[new]

        again = np.zeros(len(order), bool)  # places whose factor occurs more than once
        again[1:] |= same
        again[:-1] |= same
        rank = np.cumsum(np.append(0, ~same))[again]
        at = order_at = at[order][again]
        by_place = np.argsort(order_at)
        at, rank = order_at[by_place], rank[by_place]
        half = np.minimum(np.searchsorted(at, at + length), max(0, len(at) - 1))
        whole = at[half] == at + length if len(at) else np.zeros(0, bool)
        name = rank[whole] * (len(row) + 1) + rank[half[whole]]
        at, length = at[whole], 2 * length


def find_runs(row: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """(start, length, period) of every run in a row of word numbers, by start and period.

    A run can't be extended to either side. Its period is its smallest, as a shorter one would have
    been the distance to the next occurrence. ``longest`` is the number of words of the longest text.
    """
    found = []
    for place, period in proposals(row, longest // min_periods):
        for p in np.unique(period):
            # Words that equal the one p places on, as stretches; a run is such a stretch and p words more.
            at = place[period == p]
            if len(at) > 32:
                equal = np.flatnonzero(np.concatenate(([True], row[:-p] != row[p:], [True]))) - 1
                k = np.searchsorted(equal, at)
                found += zip((equal[k - 1] + 1).tolist(), (equal[k] - equal[k - 1] - 1 + p).tolist(), [int(p)] * len(at))
            else:
                found += [_extended(row, int(i), int(p)) for i in at]
    runs = np.array(sorted(set(found)), np.int64).reshape(-1, 3)
    return runs[runs[:, 1] >= np.maximum(min_words, min_periods * runs[:, 2])]


def _extended(row: np.ndarray, i: int, p: int) -> tuple[int, int, int]:
    """The longest stretch around place ``i`` that keeps period ``p``."""
    ends = []
    for step in (-1, 1):
        edge, block = i, 16
        while True:
            if step > 0:
                a, b = row[edge:edge + block], row[edge + p:edge + p + block]
            else:
                low = max(0, edge - block)
                a, b = row[low:edge][::-1], row[low + p:edge + p][::-1]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            edge += step * int(differ[0] if len(differ) else n)
            if len(differ) or n < block:
                break
            block *= 2
        ends.append(edge)
    return ends[0], ends[1] - ends[0] + p, p


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS,
                  text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed`` for each row.

    Words are what stands between ASCII white space. ``runs`` lists (start, length, period) of every stretch of
    at least ``min_words`` words and ``min_periods`` periods, by start and period; ``collapsed`` is the text
    with the first period of each run alone, its words joined by one space. Runs may overlap: a word goes if any
    run holds it after its first period. Null, empty and wordless texts have no runs and collapse to an empty text.
    Rows that repeat are treated each alike, and columns of ``docs`` named like a result are replaced. An empty
    table gives an empty result.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods can't be found this way")
    docs = docs.drop(*[c for c in ("n_words", "runs", "collapsed") if c != text_col])

    def search(texts: list[str | None]) -> list[tuple[int, list, str]]:
        words = [(t or "").encode().split() for t in texts]
        row, first = named_words(words)
        runs = find_runs(row, max(map(len, words)), min_words, min_periods)
        text_of = np.searchsorted(first, runs[:, 0], "right") - 1
        low, high = np.searchsorted(text_of, [np.arange(len(texts)), np.arange(1, len(texts) + 1)])
        out = []
        for i, own in enumerate(words):
            mine = runs[low[i]:high[i]] - [first[i], 0, 0]
            kept = own
            if len(mine):
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, mine[:, 0] + mine[:, 2], 1)
                np.add.at(change, mine[:, 0] + mine[:, 1], -1)
                kept = [own[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            out.append((len(own), [dict(zip(RUN_TYPE.names, r)) for r in mine.tolist()], b" ".join(kept).decode()))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.list_(pa.struct([pa.field(n, pa.int64(), False) for n in RUN_TYPE.names])), pa.string())
        for batch in batches:
            start, size = 0, 0
            texts = batch[text_col].to_pylist()
            for i, text in enumerate(texts):
                size += len(text or "") + 1
                if size >= SLICE_BYTES or i == len(texts) - 1:
                    found = search(texts[start:i + 1])
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(start, i + 1 - start).columns, *[pa.array(c, k) for c, k in zip(zip(*found), kinds)]],
                        [*batch.schema.names, "n_words", "runs", "collapsed"])
                    start, size = i + 1, 0

    return docs.mapInArrow(run, StructType([
        *docs.schema.fields, StructField("n_words", LongType()), StructField("runs", ArrayType(RUN_TYPE)),
        StructField("collapsed", StringType())]))


def longest_run(runs: str = "runs") -> F.Column:
    """The run of greatest length, then smallest start, then smallest period; null without runs."""
    keyed = F.transform(runs, lambda r: F.struct((-r["length"]).alias("minus"), r["start"].alias("start"),
                                                 r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(keyed)
