"""Near duplicates by a chosen-path set similarity join.

Each text is its set of word shingles. In every one of several independent trees a
document follows the path of its minwise shingles: documents that agree on them share a
node. Small nodes are compared exhaustively; large ones branch by two further minwise
shingles at a time, and those that stay large are compared block by block. Comparison
first uses the minwise values, then the full sets. Equal sets are merged before the
trees, so copies are never expanded into pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.common import id_and_text, stored, worker_cache, with_memos
from natalis.session import bounded_broadcast

# A pair of similarity s misses all trees with probability (1 - s) ** TREES.
TREES = 8
LEVELS = 3
VALUES = 2 * LEVELS - 1  # minwise values of a tree: one at the root, two at each further level
NODE_SIZE = 2_000
# How far below the threshold the estimate from all minwise values may lie: five deviations.
MARGIN = 0.3
MEMO_WORDS = 250_000
MAX_BROADCAST_ROWS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return h


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str, length: int) -> np.ndarray:
    """The text's set of word shingles as sorted 64-bit hashes; words as in white space.

    A text with fewer words is one shingle; one without words has none.
    """
    memo = worker_cache("word hashes").setdefault("memo", _WordHashes())
    if len(memo) > MEMO_WORDS:
        memo.clear()
    words = text.encode("utf-8", "surrogatepass").lower().split()
    h = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
    length = min(length, len(words))
    out = np.full(max(0, len(h) - length + 1) if length else 0, length, np.uint64)
    for i in range(length):
        out = _mixed(out + h[i:i + len(out)])
    return np.unique(out)


def _constants() -> np.ndarray:
    seeds = np.arange(1, TREES * VALUES + 1, dtype=np.uint64)
    return _mixed(_mixed(seeds * MIX)) | np.uint64(1)


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, n, print_a, print_b, mins``: size, fingerprint and minwise values of each set."""

    @with_memos
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _constants()
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                s = shingles(text, length)
                if len(s):
                    mins = np.concatenate([(s[:, None] * f[None, :]).min(axis=0) >> np.uint64(32)
                                           for f in np.array_split(factors, 1 + len(s) // 20_000)])
                    a, b = s.sum(dtype=np.uint64), _mixed(s).sum(dtype=np.uint64)
                    rows.append((len(s), int(a.astype(np.int64)), int(b.astype(np.int64)),
                                 mins.astype("<u4").tobytes()))
                else:
                    rows.append((0, 0, 0, b""))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]],
                    ["doc_id", "n", "print_a", "print_b", "mins"])

    return docs.mapInArrow(sign, "doc_id long, n long, print_a long, print_b long, mins binary")


def _value(index) -> F.Column:
    """One of the minwise values, as bytes."""
    return F.expr("substring(mins, cast(at as int) * 4 + 1, 4)") if index is None else F.substring("mins", 4 * index + 1, 4)


def _nodes(sets: DataFrame) -> DataFrame:
    """Members of every small node of all trees: ``node, id, mins``."""
    roots = F.array(*[F.xxhash64(F.lit(t), _value(t * VALUES)) for t in range(TREES)])
    rows = sets.select("id", "mins", F.posexplode(roots).alias("tree", "node"))
    leaves = []
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("node").count().where(F.col("count") > NODE_SIZE)
        large = stored(sizes, "large-nodes")  # fewer than a NODE_SIZE-th of the rows
        large = bounded_broadcast(large, MAX_BROADCAST_ROWS)
        leaves.append(rows.join(large, "node", "left_anti").select("node", "id", "mins"))
        if large.isEmpty():
            return _union(leaves)
        rows = stored(rows.join(large, "node"), "rows-of-large-nodes")
        if level < LEVELS:
            at = F.col("tree") * VALUES + 2 * level - 1
            rows = (rows.select("id", "mins", "tree", "node", F.explode(F.array(at, at + 1)).alias("at"))
                    .select("id", "mins", "tree", F.xxhash64("node", "at", _value(None)).alias("node")))
    # What never became small is compared block by block: each pair of blocks is a node.
    blocks = F.ceil(F.col("count") * 2 / NODE_SIZE)
    rows = (rows.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    leaves.append(rows.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"),
                              "id", "mins"))
    return _union(leaves)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _local_components(linked: np.ndarray) -> np.ndarray:
    """Smallest member that each row of a symmetric adjacency matrix reaches."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.array([label[row].min() for row in linked])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _candidates(nodes: DataFrame, threshold: float) -> DataFrame:
    """Groups of documents that the minwise values call similar: ``group, id``."""
    gathered = (nodes.groupBy("node").agg(F.collect_list(F.struct("id", "mins")).alias("m"))
                .where(F.size("m") > 1).select("m.id", "m.mins"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = (threshold - MARGIN) * TREES * VALUES
        for batch in batches:
            groups = []
            for ids, mins in zip(batch["id"].to_pylist(), batch["mins"].to_pylist()):
                if len(ids) == 2:
                    a, b = (np.frombuffer(m, "<u4") for m in mins)
                    if ids[0] != ids[1] and (a == b).sum() >= least:
                        groups.append(sorted(ids))
                    continue
                ids, values = np.array(ids), np.frombuffer(b"".join(mins), "<u4").reshape(len(ids), -1)
                same = np.zeros((len(ids), len(ids)), np.uint8)
                for column in values.T:
                    same += column[:, None] == column[None, :]
                label = _local_components(same >= least)
                for k in np.flatnonzero(np.bincount(label) > 1):
                    groups.append(sorted(set(ids[label == k].tolist())))
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.list_(pa.int64()))], ["ids"])

    groups = gathered.mapInArrow(compare, "ids array<long>").where(F.size("ids") > 1)
    # Most pairs meet in several trees; each group is compared once.
    return (groups.select(F.xxhash64("ids").alias("group"), "ids").dropDuplicates(["group"])
            .select("group", F.explode("ids").alias("id")))


def _links(docs: DataFrame, candidates: DataFrame, length: int, threshold: float) -> DataFrame:
    """Links confirmed on full sets, as ``id`` and the smallest id it reaches in its group."""
    ids = bounded_broadcast(candidates.select(F.col("id").alias("doc_id")).distinct(), MAX_BROADCAST_ROWS)
    texts = docs.join(ids, "doc_id", "left_semi").withColumnRenamed("doc_id", "id")
    gathered = (candidates.join(texts, "id").groupBy("group")
                .agg(F.collect_list(F.struct("id", "text")).alias("m")).select("m.id", "m.text"))
    percent = round(100 * threshold)

    @with_memos
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for i in range(batch.num_rows):
                ids = np.array(batch["id"][i].as_py())
                sets = [shingles(t, length) for t in batch["text"][i].as_py()]
                size = np.array([len(s) for s in sets])
                both = shared_counts(sets)
                linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
                order = np.argsort(ids, kind="stable")
                label = _local_components(linked[np.ix_(order, order)])
                ids = ids[order]
                moved = ids != ids[label]
                a += ids[moved].tolist()
                b += ids[label][moved].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return gathered.mapInArrow(confirm, "a long, b long").distinct()


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of a few sets."""
    if len(sets) == 2:
        n = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # the others are in no intersection of two sets
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        out += part @ part.T
    out = np.rint(out).astype(np.int64)
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every end of the links ``a, b``: the smallest id it reaches.

    Neighbours are hung onto the smallest one in turn, first the larger, then the smaller
    ones of each id, until nothing changes. Every pass is stored, and no id's neighbours are gathered.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _links_by_id(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between the sets of rows that share an id though their texts differ."""
    prints = F.struct("n", "print_a", "print_b")
    shared = (signed.where("n > 0 and doc_id is not null").groupBy("doc_id")
              .agg(F.min(prints).alias("least"), F.max(prints).alias("most")).where("least <> most").select("doc_id"))
    return (signed.where("n > 0").join(shared, "doc_id", "left_semi").join(sets, ["n", "print_a", "print_b"])
            .select(F.col("doc_id").alias("a"), F.col("id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, length: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, a row for each row of ``docs``.

    Two documents are linked if their sets of ``length``-word shingles have a Jaccard
    similarity of ``threshold`` (in whole percent) or more; ``component_id`` is the smallest id that a
    document reaches over links. Null texts and texts without words have no shingles and no links. Rows
    that share an id are one document: links of any of their texts count. A null id links nothing.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = stored(_signatures(docs, length), "signatures")
    prints = ["n", "print_a", "print_b"]
    sets = stored(signed.where("n > 0 and doc_id is not null").groupBy(*prints).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("mins").alias("mins")), "sets")
    candidates = stored(_candidates(_nodes(sets), threshold), "candidates")
    links = _links(docs, candidates, length, threshold).unionByName(_links_by_id(signed, sets))
    reached = components(links)
    moved = (sets.join(reached, "id", "left").where("copies > 1 or component is not null")
             .select(*prints, F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.drop("mins").join(bounded_broadcast(moved, MAX_BROADCAST_ROWS), prints, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))
