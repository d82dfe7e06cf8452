"""All-pairs reductions over points, block by block.

Points are hashed into blocks of about ``block_rows`` rows. A table of block pairs
``(bi, bj)`` is generated by Spark and equi-joined to the blocks twice, so each task
receives two bounded blocks, computes their distance matrix with NumPy, and emits
only reductions (sums, extremes, a few smallest distances, a spanning forest),
never the pairs themselves. Memory per task is bounded by the block size. Sums over
all points need every block pair. For nearest points and extremes, blocks hold near
points, and the triangle inequality rules out most block pairs by centre and radius
before any content is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BLOCK_ROWS = 1024


def block_count(n: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Number of blocks for ``n`` points."""
    return max(1, math.ceil(n / block_rows))


def make_blocks(points: DataFrame, id_col: str, cols: list[str], extras: list[str] = (),
                block_rows: int = DEFAULT_BLOCK_ROWS, n: int | None = None) -> tuple[DataFrame, int]:
    """Group points into hashed blocks: ``(block, ids, x flat, <extra> arrays)``.

    Ids are unique, so hashing spreads them evenly and every block holds about
    ``block_rows`` points.
    """
    n = points.count() if n is None else n
    nb = block_count(n, block_rows)
    rows = points.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(nb)).cast("int").alias("block"),
        F.struct(F.col(id_col).cast("string").alias("id"),
                 F.array(*[F.col(c).cast("double") for c in cols]).alias("x"),
                 *[F.col(e).alias(e) for e in extras]).alias("p"))
    grouped = rows.groupBy("block").agg(F.collect_list("p").alias("pts"))
    blocks = grouped.select(
        "block",
        F.transform("pts", lambda p: p["id"]).alias("ids"),
        F.flatten(F.transform("pts", lambda p: p["x"])).alias("x"),
        *[F.transform("pts", _field(e)).alias(e) for e in extras])
    return blocks, nb


def _field(name: str):
    """One-argument lambda extracting a struct field, for ``transform``."""
    return lambda p: p[name]


def pair_table(blocks: DataFrame, nb: int, extras: list[str] = (), upper: bool = False) -> DataFrame:
    """Every block pair with both blocks' contents, spread over tasks."""
    spark = blocks.sparkSession
    pairs = spark.range(nb).select(
        F.col("id").cast("int").alias("bi"),
        F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("bj"))
    if upper:
        pairs = pairs.where(F.col("bi") <= F.col("bj"))
    cols = ["ids", "x", *extras]
    left = blocks.select(F.col("block").alias("bi"), *[F.col(c).alias(f"a_{c}") for c in cols])
    right = blocks.select(F.col("block").alias("bj"), *[F.col(c).alias(f"b_{c}") for c in cols])
    parts = max(1, min(nb * nb, spark.sparkContext.defaultParallelism * 2))
    return pairs.join(left, "bi").join(right, "bj").repartition(parts, "bi", "bj")


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between rows of ``a`` and ``b`` from exact differences.

    Worked out column by column, a few rows of ``a`` at a time, so that what is summed up stays in the processor's cache.
    """
    out, bt = np.zeros((len(a), len(b))), np.ascontiguousarray(b.T)
    chunk = max(32, 32768 // max(1, len(b)))
    for s in range(0, len(a), chunk):
        part = out[s:s + chunk]
        for i, column in enumerate(bt):
            d = a[s:s + chunk, i, None] - column
            d *= d
            part += d
        np.sqrt(part, out=part)
    return out


def map_pairs(pairs: DataFrame, dim: int, fn: Callable, schema: T.StructType,
              extras: list[str] = ()) -> DataFrame:
    """Apply ``fn(same, a, b)`` to every block pair; ``a``/``b`` hold ids, x and extras.

    ``same`` is true when both blocks are the same block (so the diagonal holds
    each point paired with itself).
    """
    def run(it):
        for pdf in it:
            outs = []
            for r in pdf.itertuples(index=False):
                d = r._asdict()
                a = {"ids": np.asarray(d["a_ids"]), "x": np.asarray(d["a_x"], dtype=np.float64).reshape(-1, dim)}
                b = {"ids": np.asarray(d["b_ids"]), "x": np.asarray(d["b_x"], dtype=np.float64).reshape(-1, dim)}
                for e in extras:
                    a[e] = np.asarray(d[f"a_{e}"])
                    b[e] = np.asarray(d[f"b_{e}"])
                res = fn(d["bi"] == d["bj"], a, b)
                if res is not None and len(res):
                    outs.append(res)
            if outs:
                yield pd.concat(outs, ignore_index=True)
    return pairs.mapInPandas(run, schema)


# ------------------------------------------------- blocks of near points

SLACK = 1e-9  # rounding allowed for when distances are compared with bounds


def _curve_position(cols: list[str], low: list[float], high: list[float]) -> Column:
    """Place on a Z-order curve through the box of all points; near places mean near points."""
    bits = min(10, 62 // len(cols))
    steps = [F.floor((F.col(c) - lo) / ((hi - lo) or 1.0) * (2 ** bits - 1)).cast("long")
             for c, lo, hi in zip(cols, low, high)]
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for i, step in enumerate(steps):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(cols) + i))
    return place


def compact_blocks(points: DataFrame, id_col: str, cols: list[str], by: list[str] = (),
                   block_rows: int = DEFAULT_BLOCK_ROWS, k: int | None = None) -> tuple[DataFrame, int]:
    """Blocks of about ``block_rows`` near points, none of which mixes values of ``by`` (integers).

    Columns: ``part`` (below the returned number), ``block``, ``by``, ``ids``, ``x`` (flat), ``centre``, ``radius``,
    ``inner`` and ``outer`` (the points nearest to and farthest from the centre) and, with ``k``, ``reach``: no point
    has its ``k``-th nearest other point farther away. Ids part equal points, so these don't fill one block.
    """
    ends = points.agg(F.count(F.lit(1)).alias("n"), *[F.min(c).cast("double").alias(f"lo{i}") for i, c in enumerate(cols)],
                      *[F.max(c).cast("double").alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    low, high = ([ends[f"{end}{i}"] or 0.0 for i in range(len(cols))] for end in ("lo", "hi"))
    nb, dim = block_count(ends["n"], block_rows), len(cols)
    placed = points.select(*by, F.col(id_col).cast("string").alias("id"), F.array(*[F.col(c).cast("double") for c in cols]).alias("x"),
                           _curve_position(cols, low, high).alias("place"))
    parts = placed.repartitionByRange(nb, *by, "place", F.xxhash64("id")).withColumn("part", F.spark_partition_id())
    grouped = parts.groupBy("part", *by).agg(F.collect_list(F.struct("id", "x")).alias("pts")).select(
        "part", F.monotonically_increasing_id().alias("block"), *by, F.col("pts.id").alias("ids"), F.flatten("pts.x").alias("x"))

    def measure(batches):
        for blocks in batches:
            rows = []
            for flat in blocks["x"]:
                x = np.asarray(flat, dtype=np.float64).reshape(-1, dim)
                centre = x.mean(axis=0)
                away = distances(x, centre[None, :])[:, 0]
                reach = np.inf
                if k is not None and len(x) > k:
                    d = distances(x, x)
                    np.fill_diagonal(d, np.inf)
                    reach = np.partition(d, k - 1, axis=1)[:, k - 1].max()
                rows.append((centre, away.max(), x[away.argmin()], x[away.argmax()], reach))
            yield blocks.assign(**dict(zip(("centre", "radius", "inner", "outer", "reach"), map(list, zip(*rows)))))

    point = "array<double>"
    keys = "".join(f"{c} int, " for c in by)
    schema = (f"part int, block long, {keys}ids array<string>, x {point}, centre {point}, radius double, "
              f"inner {point}, outer {point}, reach double")
    # Stored, since range bounds are sampled: a second run could cut the blocks elsewhere.
    return grouped.mapInPandas(measure, schema).checkpoint(), nb


def _distance(a: str, b: str) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _outlines(blocks: DataFrame, nb: int) -> DataFrame:
    """Every pair of blocks as ``a_*`` and ``b_*``, without their points, and the distance of their centres."""
    side = lambda name: blocks.drop("ids", "x").select(*[F.col(c).alias(f"{name}_{c}") for c in blocks.columns if c not in ("ids", "x")])
    parts = blocks.sparkSession.range(nb).select(
        F.col("id").cast("int").alias("a_part"), F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("b_part"))
    return parts.join(side("a"), "a_part").join(side("b"), "b_part").withColumn("apart", _distance("a_centre", "b_centre"))


def neighbour_pairs(blocks: DataFrame, nb: int) -> DataFrame:
    """``bi, bj`` where block ``bj`` may hold one of the nearest points of a point in ``bi``."""
    least = F.col("apart") - F.col("a_radius") - F.col("b_radius")
    return (_outlines(blocks, nb).where(least <= F.col("a_reach") * (1 + SLACK) + SLACK)
            .select(F.col("a_block").alias("bi"), F.col("b_block").alias("bj")))


def extreme_pairs(blocks: DataFrame, nb: int) -> DataFrame:
    """``bi, bj`` that may hold a labelling's smallest distance between clusters or its largest within one.

    Distances of single known points give the limits that a pair of blocks has to reach.
    """
    pairs = _outlines(blocks, nb).where("a_model = b_model and a_block <= b_block")
    within = F.col("a_cluster") == F.col("b_cluster")
    limits = pairs.groupBy(F.col("a_model").alias("model")).agg(
        F.min(F.when(~within, _distance("a_inner", "b_inner"))).alias("between"),
        F.max(F.when(within, F.greatest(_distance("a_outer", "b_outer"), _distance("a_inner", "b_outer")))).alias("within"))
    both = F.col("a_radius") + F.col("b_radius")
    near = ~within & (F.col("apart") - both <= F.col("between") * (1 + SLACK) + SLACK)
    far = within & (F.col("apart") + both >= F.col("within") * (1 - SLACK) - SLACK)
    return (pairs.join(limits, F.col("a_model") == F.col("model")).where(near | far)
            .select(F.col("a_block").alias("bi"), F.col("b_block").alias("bj")))


def with_contents(pairs: DataFrame, blocks: DataFrame, extras: list[str] = ()) -> DataFrame:
    """The given pairs with both blocks' points, spread over tasks."""
    side = lambda key, name: blocks.select(F.col("block").alias(key), *[F.col(c).alias(f"{name}_{c}") for c in ("ids", "x", *extras)])
    tasks = blocks.sparkSession.sparkContext.defaultParallelism * 2
    return pairs.join(side("bi", "a"), "bi").join(side("bj", "b"), "bj").repartition(tasks, "bi", "bj")


# ---------------------------------------------------------------- reductions

def knn_distances(points: DataFrame, id_col: str, cols: list[str], k: int = 2,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Distance of each point to its k-th nearest other point: ``(id, dist)``.

    Other points at distance 0 count; the point itself does not.
    """
    blocks, nb = compact_blocks(points, id_col, cols, block_rows=block_rows, k=k)
    schema = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("ds", T.ArrayType(T.DoubleType()))])

    def fn(same, a, b):
        d = distances(a["x"], b["x"])
        if same:
            np.fill_diagonal(d, np.inf)
        kk = min(k, d.shape[1])
        part = np.sort(np.partition(d, kk - 1, axis=1)[:, :kk], axis=1)
        return pd.DataFrame({"id": a["ids"], "ds": list(part)})

    out = map_pairs(with_contents(neighbour_pairs(blocks, nb), blocks), len(cols), fn, schema)
    return out.groupBy("id").agg(
        F.element_at(F.sort_array(F.flatten(F.collect_list("ds"))), k).alias("dist"))


def cluster_distance_sums(points: DataFrame, id_col: str, cols: list[str], labels: list[str],
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per labelling, point and cluster: summed distance to that cluster's members.

    ``labels`` are integer label columns (one per labelling); rows with a NULL
    label in a labelling take no part in it. Returns ``(model, id, cluster, s)``.
    """
    pts = points.select(id_col, *cols, F.array(*[F.coalesce(F.col(l).cast("int"), F.lit(-1))
                                                 for l in labels]).alias("_lab"))
    blocks, nb = make_blocks(pts, id_col, cols, ["_lab"], block_rows)
    schema = T.StructType([T.StructField("model", T.IntegerType()), T.StructField("id", T.StringType()),
                           T.StructField("cluster", T.IntegerType()), T.StructField("s", T.DoubleType())])

    def fn(same, a, b):
        d = distances(a["x"], b["x"])
        la = np.vstack(a["_lab"]) if len(a["_lab"]) else np.zeros((0, len(labels)), int)
        lb = np.vstack(b["_lab"]) if len(b["_lab"]) else np.zeros((0, len(labels)), int)
        out = []
        for m in range(len(labels)):
            keep_a = la[:, m] >= 0
            for c in np.unique(lb[:, m][lb[:, m] >= 0]):
                s = d[:, lb[:, m] == c].sum(axis=1)
                out.append(pd.DataFrame({"model": m, "id": a["ids"][keep_a],
                                         "cluster": int(c), "s": s[keep_a]}))
        return pd.concat(out, ignore_index=True) if out else None

    return map_pairs(pair_table(blocks, nb, ["_lab"]), len(cols), fn, schema, ["_lab"]) \
        .groupBy("model", "id", "cluster").agg(F.sum("s").alias("s"))


def cluster_extremes(points: DataFrame, id_col: str, cols: list[str], labels: list[str],
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per labelling: smallest distance between clusters and largest within one.

    Returns ``(model, min_between, max_within)``; ``max_within`` is NULL when no
    cluster has two members.
    """
    named = F.posexplode(F.array(*[F.col(l).cast("int") for l in labels])).alias("model", "cluster")
    members = points.select(id_col, *cols, named).where("cluster is not null")
    blocks, nb = compact_blocks(members, id_col, cols, ["model", "cluster"], block_rows)
    schema = T.StructType([T.StructField("model", T.IntegerType()),
                           T.StructField("min_between", T.DoubleType()),
                           T.StructField("max_within", T.DoubleType())])

    def fn(same, a, b):
        d = distances(a["x"], b["x"])
        within = a["cluster"] == b["cluster"]
        return pd.DataFrame({"model": [int(a["model"])], "min_between": [np.nan if within else d.min()],
                             "max_within": [d.max() if within and not (same and len(d) == 1) else np.nan]})

    found = map_pairs(with_contents(extreme_pairs(blocks, nb), blocks, ["model", "cluster"]), len(cols), fn, schema,
                      ["model", "cluster"])
    models = points.limit(1).select(F.explode(F.sequence(F.lit(0), F.lit(len(labels) - 1))).alias("model"))
    return models.join(found, "model", "left").groupBy("model").agg(
        F.min("min_between").alias("min_between"), F.max("max_within").alias("max_within"))


def cluster_pair_stats(points: DataFrame, id_col: str, cols: list[str], labels: list[str],
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """:func:`cluster_distance_sums` and :func:`cluster_extremes` from one distance pass.

    Each block pair's distance matrix feeds both reductions; the mapped rows are
    checkpointed to the shared folder, so the two aggregates read them instead of
    recomputing the distances, and a lost executor costs no recomputation.
    """
    pts = points.select(id_col, *cols, F.array(*[F.coalesce(F.col(l).cast("int"), F.lit(-1))
                                                 for l in labels]).alias("_lab"))
    blocks, nb = make_blocks(pts, id_col, cols, ["_lab"], block_rows)
    schema = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("model", T.IntegerType()),
                           T.StructField("id", T.StringType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("s", T.DoubleType()), T.StructField("min_between", T.DoubleType()),
                           T.StructField("max_within", T.DoubleType())])

    def fn(same, a, b):
        d = distances(a["x"], b["x"])
        la = np.vstack(a["_lab"]) if len(a["_lab"]) else np.zeros((0, len(labels)), int)
        lb = np.vstack(b["_lab"]) if len(b["_lab"]) else np.zeros((0, len(labels)), int)
        out = []
        for m in range(len(labels)):
            va, vb = la[:, m], lb[:, m]
            keep_a = va >= 0
            for c in np.unique(vb[vb >= 0]):
                s = d[:, vb == c].sum(axis=1)
                out.append(pd.DataFrame({"kind": 0, "model": m, "id": a["ids"][keep_a],
                                         "cluster": int(c), "s": s[keep_a]}))
            ok = (va[:, None] >= 0) & (vb[None, :] >= 0)
            eq = va[:, None] == vb[None, :]
            within = ok & eq
            if same:
                np.fill_diagonal(within, False)
            between = ok & ~eq
            out.append(pd.DataFrame({
                "kind": [1], "model": [m],
                "min_between": [float(d[between].min()) if between.any() else None],
                "max_within": [float(d[within].max()) if within.any() else None]}))
        return pd.concat(out, ignore_index=True)[[f.name for f in schema.fields]]

    mapped = map_pairs(pair_table(blocks, nb, ["_lab"]), len(cols), fn, schema, ["_lab"]).checkpoint()
    sums = (mapped.where(F.col("kind") == 0).groupBy("model", "id", "cluster")
            .agg(F.sum("s").alias("s")))
    ext = (mapped.where(F.col("kind") == 1).groupBy("model")
           .agg(F.min("min_between").alias("min_between"), F.max("max_within").alias("max_within")))
    return sums, ext


def distance_sums(points: DataFrame, id_col: str, cols: list[str],
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Summed distance from each point to all points: ``(id, s)``."""
    blocks, nb = make_blocks(points, id_col, cols, block_rows=block_rows)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("s", T.DoubleType())])

    def fn(same, a, b):
        return pd.DataFrame({"id": a["ids"], "s": distances(a["x"], b["x"]).sum(axis=1)})

    return map_pairs(pair_table(blocks, nb), len(cols), fn, schema) \
        .groupBy("id").agg(F.sum("s").alias("s"))
