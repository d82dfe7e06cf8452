"""Text quality by a small convolutional network over bytes, written in numpy.

Learned filters slide over the whole text. Their largest responses within each of the
overlapping chunks feed a hidden layer, whose largest and mean values over all chunks
are combined into one probability. Filters see spelling and marks, and the hidden layer
sees what a chunk lacks: one that repeats itself answers to few filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

WIDTH = 5  # bytes that a filter sees
FILTERS = 24
HIDDEN = 16
STEP = 128  # chunks are two steps long and begin at every step
PAD = 256  # stands before and after a text
EXCERPT_BYTES = 4096
PIECES = 8
SLICE_BYTES = 1 << 15  # responses to this much fit the processor's cache


@dataclass
class Network:
    """Filters as a table for each place (place, byte, filter), then two dense layers."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.out, self.out_bias]


def new_network(seed: int = 11) -> Network:
    """Small random filters and layers; nothing is known yet, so every text gets about 0.5."""
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return Network(draw(0.3, WIDTH, PAD + 1, FILTERS), draw(0.2, FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32),
                   draw(0.1, 2 * HIDDEN), np.zeros(1, np.float32))


class Layout:
    """Some texts in one row of bytes, each followed by padding up to a whole number of steps."""

    def __init__(self, texts: list[bytes]):
        steps = np.array([-(-(len(t) + WIDTH - 1) // STEP) for t in texts], np.int64)
        self.first = np.cumsum(steps) - steps
        self.bytes = np.full(int(steps.sum()) * STEP + WIDTH - 1, PAD, np.int16)
        for text, at in zip(texts, self.first.tolist()):
            at = at * STEP + WIDTH - 1
            self.bytes[at:at + len(text)] = np.frombuffer(text, np.uint8)
        # A chunk is a step and the next one; a text of a single step is one chunk.
        n = np.maximum(1, steps - 1)
        self.chunk_first = np.cumsum(n) - n
        self.chunks = n
        self.text_of = np.repeat(np.arange(len(texts)), n)
        self.left = np.arange(int(n.sum())) - self.chunk_first[self.text_of] + self.first[self.text_of]
        self.right = self.left + (steps[self.text_of] > 1)


def responses(net: Network, row: np.ndarray) -> np.ndarray:
    """Response of every filter at every byte of a layout, by step: (step, place, filter)."""
    n = len(row) - WIDTH + 1
    out = net.filters[0].take(row[:n], axis=0)
    for j in range(1, WIDTH):
        out += net.filters[j].take(row[j:j + n], axis=0)
    return out.reshape(-1, STEP, FILTERS)


def _forward(net: Network, layout: Layout, peaks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log-odds of each text from the peaks of its steps, and what led to them."""
    chunk = np.maximum(peaks[layout.left], peaks[layout.right])
    active = np.maximum(chunk @ net.hidden + net.hidden_bias, 0)
    most = np.maximum.reduceat(active, layout.chunk_first)
    mean = np.add.reduceat(active, layout.chunk_first) / layout.chunks[:, None]
    features = np.concatenate([most, mean], axis=1)
    return features @ net.out + net.out_bias[0], features, active, chunk


def log_odds(net: Network, texts: list[bytes]) -> np.ndarray:
    """Log-odds of being good for each whole text, in slices of bounded size."""
    out, held, size = [], [], 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text) + STEP
        if size >= SLICE_BYTES or i == len(texts) - 1:
            layout = Layout(held)
            out.append(_forward(net, layout, _peaks(net, layout.bytes))[0])
            held, size = [], 0
    return np.concatenate(out) if out else np.zeros(0)


def _peaks(net: Network, row: np.ndarray) -> np.ndarray:
    """Largest response of every filter in each step, slice by slice."""
    return np.concatenate([responses(net, row[s:s + SLICE_BYTES + WIDTH - 1]).max(axis=1)
                           for s in range(0, len(row) - WIDTH + 1, SLICE_BYTES)])


def gradients(net: Network, layout: Layout, good: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradient of the weighted log loss for every parameter."""
    by_place = responses(net, layout.bytes)
    top = by_place.argmax(axis=1)  # (step, filter)
    peaks = np.take_along_axis(by_place, top[:, None, :], axis=1)[:, 0]
    z, features, active, chunk = _forward(net, layout, peaks)
    g = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - good) * weight).astype(np.float32)
    back = g[:, None] * net.out[None, :]
    most, text_of = features[:, :HIDDEN], layout.text_of
    d_active = back[text_of, HIDDEN:] / layout.chunks[text_of, None]
    is_most = active == most[text_of]
    share = np.add.reduceat(is_most.astype(np.float32), layout.chunk_first)
    d_active = (d_active + is_most * (back[:, :HIDDEN] / share)[text_of]) * (active > 0)
    d_chunk = d_active @ net.hidden.T
    from_left = peaks[layout.left] >= peaks[layout.right]
    d_peaks = np.zeros_like(peaks)
    np.add.at(d_peaks, layout.left, d_chunk * from_left)
    np.add.at(d_peaks, layout.right, d_chunk * ~from_left)
    d_filters = np.zeros_like(net.filters)
    place = top + np.arange(len(top))[:, None] * STEP
    column = np.broadcast_to(np.arange(FILTERS), place.shape)
    for j in range(WIDTH):
        cell = layout.bytes[place + j].astype(np.int64) * FILTERS + column
        d_filters[j] = np.bincount(cell.ravel(), d_peaks.ravel(), (PAD + 1) * FILTERS).reshape(PAD + 1, FILTERS)
    return [d_filters, chunk.T @ d_active, d_active.sum(0), features.T @ g, g.sum(keepdims=True)]


def train(sample: list[tuple[bytes, int]], epochs: int = 12, batch: int = 64, rate: float = 0.01,
          seed: int = 11) -> Network:
    """Fit to (text, good) rows; both kinds weigh the same.

    Without rows of both kinds nothing can be told apart, and every text gets the smoothed share of good rows.
    """
    good = np.array([label for _, label in sample], np.float32)
    net = new_network(seed)
    if len(set(good.tolist())) < 2:
        share = (sum(good.tolist()) + 0.5) / (len(good) + 1)
        net.out[:] = 0
        net.out_bias[:] = np.log(share / (1 - share))
        return net
    weight = np.where(good > 0, 0.5 / good.mean(), 0.5 / (1 - good.mean())).astype(np.float32)
    rng, step = np.random.default_rng(seed), 0
    first, second = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    steps = epochs * -(-len(sample) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(sample))
        for start in range(0, len(order), batch):
            rows, step = order[start:start + batch], step + 1
            grads = gradients(net, Layout([sample[i][0] for i in rows]), good[rows], weight[rows] / len(rows))
            slower = rate * (1 - step / (steps + 1))
            for p, d, m, v in zip(net.parameters(), grads, first, second):
                m += 0.1 * (d - m)
                v += 0.01 * (d * d - v)
                p -= slower * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return net


def excerpt(text: bytes, size: int = EXCERPT_BYTES) -> bytes:
    """The whole text if it is short, else equal pieces spread evenly over all of it."""
    if len(text) <= size:
        return text
    piece = size // PIECES
    starts = np.linspace(0, len(text) - piece, PIECES).astype(int)
    return b"".join(text[s:s + piece] for s in starts.tolist())


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int,
                    excerpt_bytes: int = EXCERPT_BYTES) -> list[tuple[bytes, int]]:
    """(text, good) of at most ``per_class`` rows of each kind, by a hash of their ids.

    ``labels`` has ``doc_id, quality``; an id with both labels counts as bad. A text brings at most ``excerpt_bytes``
    from all over it, so that what reaches the driver is bounded. Of rows that share an id, the least text counts.
    """
    labels = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    ids = [labels.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [excerpt((t or "").encode(), excerpt_bytes) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"].cast(pa.int32()), pa.array(texts, pa.binary())],
                                             ["doc_id", "quality", "text"])

    schema = StructType([docs.schema["doc_id"]]).simpleString()[7:-1].replace(":", " ")
    pieces = rows.mapInArrow(cut, f"{schema}, quality int, text binary")
    found = pieces.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).collect()  # bounded by per_class
    return [(bytes(r["text"]), int(r["quality"])) for r in sorted(found, key=lambda r: str(r["doc_id"]))]


def score_quality(docs: DataFrame, net: Network, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of being good, from every byte of the text.

    Null texts count as empty, and an empty text is scored like any other. Rows that repeat get the same score
    each. A column of ``docs`` named like the score is replaced; an empty table gives an empty result.
    """
    docs = docs.drop(*[c for c in (score_col,) if c != text_col])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = log_odds(net, [(t or "").encode() for t in batch[text_col].to_pylist()])
            p = 1 / (1 + np.exp(-np.clip(z.astype(float), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64())], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
