"""Toxicity by subword-bag embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams, a text the mean of its
words, and a linear softmax turns that into the two classes. Vectors and softmax are
fitted together. Misspelt and inflected words that the sample never held share n-grams
with those that it did.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from natalis.llm.common import worker_cache, with_memos

BUCKETS = 1 << 16
DIMENSIONS = 2
GRAMS = (3, 4, 5)
WORD = re.compile(r"\w+")
MEMO_WORDS = 300_000


def subwords(word: str) -> list[int]:
    """Hashed n-grams of a word between its marks of begin and end."""
    s = f"<{word}>"
    return [zlib.crc32(s[i:i + n].encode()) % BUCKETS
            for n in GRAMS for i in range(max(1, len(s) - n + 1))]


def _softmax_first(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _sums(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sum of each run of values; ``begin`` has the place where each run begins."""
    return np.add.reduceat(values, begin) if len(begin) else np.zeros(0)


class Bags:
    """Some texts as bags of words, and their distinct words as bags of n-grams."""

    def __init__(self, texts: list[str]):
        words: dict[str, int] = {}
        docs, at, share = array("i"), array("i"), array("d")
        for d, text in enumerate(texts):
            counts = Counter(WORD.findall(text.lower()))
            total = sum(counts.values())
            for w, c in counts.items():
                docs.append(d)
                at.append(words.setdefault(w, len(words)))
                share.append(c / total)
        grams, size = array("i"), array("i")
        for w in words:
            grams.extend(own := subwords(w))
            size.append(len(own))
        self.texts, self.words = len(texts), len(words)
        self.docs, self.at, self.share = (np.frombuffer(x, x.typecode) for x in (docs, at, share))
        self.size = np.frombuffer(size, np.int32)
        self.begin = np.cumsum(self.size) - self.size
        self.gram = np.frombuffer(grams, np.int32)
        # The same pairs of word and n-gram once more, by n-gram.
        order = np.argsort(self.gram, kind="stable")
        times = np.bincount(self.gram, minlength=BUCKETS)
        self.used = np.flatnonzero(times)
        self.used_begin = (np.cumsum(times) - times)[self.used]
        self.of_used = np.repeat(np.arange(self.words, dtype=np.int32), self.size)[order]

    def means(self, values: np.ndarray) -> np.ndarray:
        """Mean over each text's words of the mean over their n-grams, for a value a bucket."""
        word = _sums(values[self.gram], self.begin) / self.size
        return np.bincount(self.docs, word[self.at] * self.share, self.texts)

    def spread(self, gradient: np.ndarray) -> np.ndarray:
        """The gradient of each bucket's value, from that of each text's mean."""
        word = np.bincount(self.at, gradient[self.docs] * self.share, self.words) / self.size
        out = np.zeros(BUCKETS)
        out[self.used] = _sums(word[self.of_used], self.used_begin)
        return out


def fit(bags: Bags, toxic: list[int], steps: int = 50, rate: float = 1.0, seed: int = 7) -> np.ndarray:
    """Fit the model; returns each bucket's share in the difference of the two classes.

    The last entry is the bias. Both classes weigh the same. As everything between vectors and
    softmax is linear, one number a bucket is all that scoring needs.
    """
    y = np.array(toxic, dtype=float)
    share = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias = np.zeros(2)
    params = [vectors, softmax, bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]

    for step in range(1, steps + 1):
        text = np.stack([bags.means(v) for v in np.ascontiguousarray(vectors.T)], axis=1)
        z = text @ softmax + bias
        p = _softmax_first(z[:, 1] - z[:, 0])
        g = ((p - y) * share)[:, None] * np.array([-1.0, 1.0])
        back = np.stack([bags.spread(v) for v in softmax @ g.T], axis=1)
        grads = [back, text.T @ g, g.sum(0)]
        for q, d, m, v in zip(params, grads, first, second):
            m += 0.1 * (d - m)
            v += 0.01 * (d * d - v)
            q -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return np.append(vectors @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0])


def _word_scores(shares: np.ndarray) -> dict[str, float]:
    """A worker's memo of word scores under the given shares."""

    class Scores(dict):
        def __missing__(self, word: str) -> float:
            value = self[word] = float(shares[subwords(word)].mean())
            return value

    cache, model = worker_cache("toxicity"), zlib.crc32(shares.tobytes())
    if model not in cache:
        cache.clear()
        cache[model] = Scores()
    return cache[model]


def raw_score(text: str, scores: dict[str, float]) -> float:
    """Mean score of a text's words; 0 without words."""
    words = WORD.findall(text.lower())
    return sum(map(scores.__getitem__, words)) / len(words) if words else 0.0


def calibrate(shares: np.ndarray, bags: Bags, toxic: list[int]) -> np.ndarray:
    """Shrink small shares to nothing and set the bias, on texts that the fit didn't see.

    Most n-grams tell nothing, and their small shares add up in long texts. Of several
    degrees of shrinking the one that parts the classes best stays; a clean text
    that is rejected counts twice. The returned shares give log-odds with the last entry
    as bias.
    """
    y = np.array(toxic, dtype=bool)
    size = np.abs(shares[:-1])
    best = (-np.inf, shares)
    for part in (0.0, 0.5, 0.7, 0.8, 0.85, 0.9):
        cut = np.quantile(size[size > 0], part) if size.any() else 0.0
        less = np.sign(shares[:-1]) * np.maximum(size - cut, 0)
        z = bags.means(less)
        order = np.sort(z)
        for c in np.unique((order[1:] + order[:-1]) / 2):
            worth = (z[y] > c).mean() - 2 * (z[~y] > c).mean()
            if worth > best[0]:
                scale = 3 / max(float(np.median(z[y])) - c, 1e-6)
                best = (worth, np.append(less, -c) * scale)
    return best[1]


def train(sample: list[tuple[str, int]]) -> np.ndarray:
    """Fit to four fifths of (text, toxic) rows and calibrate on the rest.

    Without rows of both kinds in both parts, every text gets the share of toxic rows.
    """
    fitted = [r for i, r in enumerate(sample) if i % 5]
    rest = sample[::5]
    if any(len({label for _, label in part}) < 2 for part in (fitted, rest)):
        share = (sum(label for _, label in sample) + 0.5) / (len(sample) + 2)
        return np.append(np.zeros(BUCKETS), np.log(share / (1 - share)))
    shares = fit(Bags([text for text, _ in fitted]), [label for _, label in fitted])
    return calibrate(shares, Bags([text for text, _ in rest]), [label for _, label in rest])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> list[tuple[str, int]]:
    """(text, toxic) of at most ``per_class`` rows of each kind, by a hash of their ids.

    ``labels`` has ``doc_id, toxic``; an id with both labels counts as toxic.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id").dropDuplicates(["doc_id"]))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").collect()  # bounded by per_class
    return [(r["text"], int(r["toxic"])) for r in rows]


def score_toxicity(docs: DataFrame, model: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic, from the whole text.

    Null, empty and wordless texts get the model's bias alone. A column of ``docs`` named like the
    score is replaced.
    """
    docs = docs.drop(*[c for c in (score_col,) if c != text_col])

    @with_memos
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _word_scores(model[:-1])
        for batch in batches:
            if len(scores) > MEMO_WORDS:
                scores.clear()
            z = [raw_score(t or "", scores) for t in batch[text_col].to_pylist()]
            p = _softmax_first(np.array(z, dtype=float) + model[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
