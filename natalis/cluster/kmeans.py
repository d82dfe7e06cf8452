"""Multi-start k-means: many (k, restart) models advanced together, one pass per step.

Each pass over the points runs on executors: every partition assigns its points to
the nearest centre of every model and emits per-cluster sums, counts and costs
(a few rows per model, never the points). The driver keeps only the centres.
Seeding is k-means++ for all models at once, one pass per centre, with weighted
sampling by exponential keys drawn from a hash of each point's id, so the result
does not depend on how the points are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(h: np.ndarray, salt: int) -> np.ndarray:
    """SplitMix64 of ``h ^ salt``: a well-spread 64-bit hash, vectorised."""
    with np.errstate(over="ignore"):
        z = (h.astype(np.uint64) ^ np.uint64(salt & 0xFFFFFFFFFFFFFFFF)) + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return z


def uniform_from_hash(h: np.ndarray, salt: int) -> np.ndarray:
    """Uniform numbers in (0, 1) from 64-bit hashes and a salt."""
    z = _mix(h, salt) >> np.uint64(11)
    return (z.astype(np.float64) + 0.5) / float(1 << 53)


def prepare_points(points: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """Points as ``(id, h, x array<double>)`` with a stable 64-bit hash of the id."""
    return points.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("h"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("x"))


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.vstack(pdf["x"].to_numpy()).astype(np.float64)


def _sqdist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, exact differences (rows of x by rows of c)."""
    out = np.zeros((len(c), len(x)))  # long rows are much faster to work on than one short row a point
    for i in range(x.shape[1]):
        d = x[:, i] - c[:, i, None]
        d *= d
        out += d
    return out.T


SEED_SCHEMA = T.StructType([
    T.StructField("model", T.IntegerType()), T.StructField("key", T.DoubleType()),
    T.StructField("id", T.StringType()), T.StructField("x", T.ArrayType(T.DoubleType()))])

STEP_SCHEMA = T.StructType([
    T.StructField("model", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("s", T.ArrayType(T.DoubleType())),
    T.StructField("cost", T.DoubleType()), T.StructField("changed", T.LongType()),
    T.StructField("far", T.DoubleType()), T.StructField("far_x", T.ArrayType(T.DoubleType()))])


@dataclass
class KMeansResult:
    """Best centres per k and the within-cluster sum of squares of each."""

    centers: dict[int, np.ndarray]
    wss: dict[int, float]


def _draws(pdf: pd.DataFrame) -> np.ndarray | None:
    """How often each point was drawn (row) in each resample (column), if the points carry it."""
    return np.vstack(pdf["draws"].to_numpy()) if "draws" in pdf else None


def _seed_pass(pts: DataFrame, models: dict[int, list[np.ndarray]], sample_of: dict[int, int], seed: int,
               step: int) -> dict:
    """Draw one new centre per model, with probability proportional to D^2."""
    snapshot = {m: np.array(c) for m, c in models.items()}

    def f(it):
        for pdf in it:
            if len(pdf) == 0:
                continue
            x, draws = _matrix(pdf), _draws(pdf)
            h = pdf["h"].to_numpy().astype(np.int64).view(np.uint64)
            rows = []
            for m, c in snapshot.items():
                w = np.ones(len(x)) if len(c) == 0 else _sqdist(x, c).min(axis=1)
                if draws is not None:
                    w = w * draws[:, sample_of[m]]
                u = uniform_from_hash(h, seed * 1_000_003 + m * 7919 + step)
                with np.errstate(divide="ignore"):
                    key = np.where(w > 0, np.log(u) / w, -np.inf)
                i = int(np.argmax(key))
                if np.isfinite(key[i]):
                    rows.append((m, float(key[i]), pdf["id"].iloc[i], x[i].tolist()))
            yield pd.DataFrame(rows, columns=["model", "key", "id", "x"])

    best = pts.mapInPandas(f, SEED_SCHEMA).groupBy("model").agg(F.max(F.struct("key", "id", "x")).alias("best"))
    return {r["model"]: np.array(r["best"]["x"]) for r in best.collect()}  # one row a model


def _lloyd_pass(pts: DataFrame, centers: dict[int, np.ndarray], previous: dict[int, np.ndarray],
                sample_of: dict[int, int]) -> dict:
    """Sums, counts and cost per model and cluster, changed assignments, and the point farthest from its centre."""
    cur = dict(centers)
    prev = dict(previous)

    def f(it):
        for pdf in it:
            if len(pdf) == 0:
                continue
            x, draws = _matrix(pdf), _draws(pdf)
            rows = []
            for m, c in cur.items():
                w = np.ones(len(x), np.int64) if draws is None else draws[:, sample_of[m]].astype(np.int64)
                d = _sqdist(x, c)
                a = d.argmin(axis=1)
                best = d[np.arange(len(x)), a]
                changed = 0
                if m in prev:
                    changed = int(((_sqdist(x, prev[m]).argmin(axis=1) != a) & (w > 0)).sum())
                far = int(np.argmax(np.where(w > 0, best, -1.0)))
                own = (a[:, None] == np.arange(len(c))) * w[:, None]  # (point, cluster)
                n, s, cost = own.sum(axis=0), own.T @ x, own.T @ best
                for j in range(len(c)):
                    rows.append((m, j, int(n[j]), s[j].tolist(), float(cost[j]), changed if j == 0 else 0,
                                 float(best[far]) if j == 0 and w[far] > 0 else None, x[far].tolist()))
            yield pd.DataFrame(rows, columns=STEP_SCHEMA.names)

    width = len(next(iter(cur.values()))[0])
    sums = pts.mapInPandas(f, STEP_SCHEMA).groupBy("model", "cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("s", F.lit(i))) for i in range(width)]).alias("s"),
        F.sum("cost").alias("cost"), F.sum("changed").alias("changed"),
        F.max(F.when(F.col("far").isNotNull(), F.struct("far", "far_x"))).alias("far"))
    out: dict[int, dict] = {}
    for r in sums.collect():  # one row a model and cluster
        e = out.setdefault(r["model"], {"n": {}, "s": {}, "cost": 0.0, "changed": 0, "far": None})
        e["n"][r["cluster"]], e["s"][r["cluster"]] = r["n"], np.array(r["s"])
        e["cost"] += r["cost"]
        e["changed"] += r["changed"]
        e["far"] = e["far"] or r["far"]
    return out


# Points times models that are worth a task of their own, and the most points in a task.
WORK_PER_TASK = 200_000
POINTS_PER_TASK = 1_000_000


def _spread(pts: DataFrame, models: int) -> DataFrame:
    """Points dealt over tasks by the work they make, and cached.

    Many models over few points are much work, though the points' small file is read by one task.
    """
    n = pts.count()
    most = 2 * pts.sparkSession.sparkContext.defaultParallelism
    return pts.repartition(max(1, min(n * models // WORK_PER_TASK, most), n // POINTS_PER_TASK), "id").cache()


def fit_models(pts: DataFrame, k_of: dict[int, int], seed: int,
               sample_of: dict[int, int] | None = None) -> dict[int, tuple[np.ndarray, float]]:
    """Centres and cost of every model ``m`` with ``k_of[m]`` clusters, all advanced in shared passes.

    ``pts`` comes from :func:`prepare_points`. With ``sample_of`` each model sees the points as often as they were drawn in
    its resample, by the column ``draws``. A model whose points have fewer than k different places is left out. Stops a
    model when a step leaves every assignment unchanged, so each point ends at its nearest final centre and the
    centres are the means of their members. A cluster that loses its points starts anew at the point farthest from its centre.
    """
    sample_of = sample_of or {}
    pts = _spread(pts, len(k_of))
    seeds: dict[int, list[np.ndarray]] = {m: [] for m in k_of}
    for step in range(max(k_of.values())):
        need = {m: seeds[m] for m, k in k_of.items() if step == len(seeds[m]) < k}
        if not need:
            break
        for m, c in _seed_pass(pts, need, sample_of, seed, step).items():
            seeds[m].append(c)
    active = {m: np.array(c) for m, c in seeds.items() if len(c) == k_of[m]}
    previous: dict[int, np.ndarray] = {}  # centres of the last step, of models whose clusters kept their sizes in it
    sizes: dict[int, list[int]] = {}
    final: dict[int, tuple[np.ndarray, float]] = {}
    while active:  # a step that changes an assignment lowers its model's cost, so this ends
        res = _lloyd_pass(pts, active, {m: previous[m] for m in active if m in previous}, sample_of)
        nxt = {}
        for m, c in active.items():
            e = res[m]
            n = [e["n"].get(j) or 0 for j in range(len(c))]
            if m in previous and e["changed"] == 0 and all(n):
                final[m] = (c, e["cost"])
                continue
            newc = np.array([e["s"][j] / n[j] if n[j] else c[j] for j in range(len(c))])
            if not all(n):
                newc[n.index(0)] = e["far"]["far_x"]
            # Other sizes mean other assignments; only equal ones need a look at every point.
            previous.pop(m, None)
            if sizes.get(m) == n:
                previous[m] = c
            sizes[m], nxt[m] = n, newc
        active = nxt
    pts.unpersist()
    return final


def fit_many(points: DataFrame, id_col: str, cols: list[str], ks: list[int], restarts: int = 25,
             seed: int = 777) -> KMeansResult:
    """Lloyd k-means from k-means++ seeds, ``restarts`` starts per k, best WSS kept."""
    pts = prepare_points(points, id_col, cols).cache()
    k_of = {i * restarts + r: k for i, k in enumerate(ks) for r in range(restarts)}
    final = fit_models(pts, k_of, seed)
    pts.unpersist()
    best = {k: min((final[m] for m in final if k_of[m] == k), key=lambda f: f[1], default=None) for k in ks}
    missing = [k for k in ks if best[k] is None]
    if missing:
        raise ValueError(f"fewer distinct points than clusters for k = {missing}")
    return KMeansResult({k: b[0] for k, b in best.items()}, {k: b[1] for k, b in best.items()})


def assign(points: DataFrame, id_col: str, cols: list[str], centers: np.ndarray,
           label: str = "cluster") -> DataFrame:
    """Label each point with its nearest centre (0-based), as ``(id, label, dist2)``."""
    c = np.array(centers)
    schema = T.StructType([T.StructField(id_col, points.schema[id_col].dataType),
                           T.StructField(label, T.IntegerType()),
                           T.StructField("dist2", T.DoubleType())])

    def f(it):
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = pdf[cols].to_numpy(dtype=np.float64)
            d = _sqdist(x, c)
            a = d.argmin(axis=1)
            yield pd.DataFrame({id_col: pdf[id_col], label: a.astype(np.int32),
                                "dist2": d[np.arange(len(x)), a]})

    return points.select(id_col, *cols).mapInPandas(f, schema)


def number_by_smallest_id(labels: DataFrame, id_col: str, label: str, by: list[str] = ()) -> DataFrame:
    """Renumber clusters 1..k in order of their smallest member id (within ``by``)."""
    from pyspark.sql.window import Window
    first = labels.groupBy(*by, label).agg(F.min(id_col).alias("_first"))
    w = Window.partitionBy(*by).orderBy("_first") if by else Window.orderBy("_first")
    ranks = first.select(*by, label, F.row_number().over(w).cast("int").alias("_new"))
    return (labels.join(ranks, [*by, label]).drop(label)
            .withColumnRenamed("_new", label))


def wss(labelled: DataFrame, cols: list[str], label: str, by: list[str] = ()) -> DataFrame:
    """Within-cluster sum of squares about cluster means: sum of var_pop * n."""
    per = labelled.groupBy(*by, label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.var_pop(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    total = sum(F.col(f"_v{i}") for i in range(len(cols))) * F.col("_n")
    return per.groupBy(*by).agg(F.sum(total).alias("wss"))
