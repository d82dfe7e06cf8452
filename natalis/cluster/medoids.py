"""k-medoids: PAM with distributed swap evaluation, and CLARA on row samples.

PAM's cost of swapping medoid i for candidate h splits into per-point terms:
with D_j and E_j the distances of point j to its nearest and second-nearest
medoid, the change is A_h + B_hi, where A_h = sum_j min(d_jh - D_j, 0) and
B_hi sums, over the members j of medoid i, min(d_jh, E_j) - min(d_jh, D_j).
Each block-pair task computes its share of A + B for its candidates, so one pass
scores every swap of every k; the driver applies the best one of each k and repeats
until no swap lowers a cost. Every point is a candidate, so the result is a PAM local optimum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalis.cluster import pairs


def _nearest_two(x: np.ndarray, med: np.ndarray):
    d = pairs.distances(x, med)
    order = np.argsort(d, axis=1, kind="stable")
    n1 = order[:, 0]
    D = d[np.arange(len(x)), n1]
    E = d[np.arange(len(x)), order[:, 1]] if med.shape[0] > 1 else np.full(len(x), np.inf)
    return n1, D, E


def _build_gain_pass(table: DataFrame, dim: int, med: np.ndarray, chosen: list[str]) -> dict:
    """Best next medoid: least summed distance first, then the largest summed gain."""
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("g", T.DoubleType())])
    med = np.array(med)

    def fn(same, a, b):
        # a: candidates, b: points
        d = pairs.distances(a["x"], b["x"])
        if len(med) == 0:
            return pd.DataFrame({"id": a["ids"], "g": -d.sum(axis=1)})
        _, D, _ = _nearest_two(b["x"], med)
        np.subtract(D[None, :], d, out=d)
        return pd.DataFrame({"id": a["ids"], "g": np.maximum(d, 0, out=d).sum(axis=1)})

    rows = (pairs.map_pairs(table, dim, fn, schema).where(~F.col("id").isin(list(chosen)))
            .groupBy("id").agg(F.sum("g").alias("g"))
            .orderBy(F.col("g").desc(), F.col("id")).limit(1).collect())
    return rows[0]


# Candidates scored at a time: their distances to a block of points stay in the processor's cache.
CANDIDATE_ROWS = 64


def _swap_pass(table: DataFrame, dim: int, meds: dict[int, np.ndarray],
               med_ids: dict[int, list[str]]) -> dict[int, tuple[float, str, int]]:
    """Best swap of each k as ``(cost change, candidate id, medoid index)``.

    Distances are the same for every k, so they are computed once for all.
    """
    meds = {k: np.array(m) for k, m in meds.items()}
    first = dict(zip(meds, np.cumsum([0, *map(len, meds.values())]).tolist()))  # each k's first column
    names = [f"d{i}" for i in range(sum(map(len, meds.values())))]
    schema = T.StructType([T.StructField("id", T.StringType()), *[T.StructField(c, T.DoubleType()) for c in names]])
    used: dict[str, list[int]] = {}
    for k in meds:
        for i in med_ids[k]:
            used.setdefault(i, []).append(k)

    def fn(same, a, b):
        near = []
        for k, med in meds.items():
            n1, D, E = _nearest_two(b["x"], med)
            near.append((first[k], D, E, (n1[:, None] == np.arange(len(med))).astype(float)))
        change = np.empty((len(a["x"]), len(names)))
        for s in range(0, len(change), CANDIDATE_ROWS):
            d = pairs.distances(a["x"][s:s + CANDIDATE_ROWS], b["x"])  # candidates x points
            for at, D, E, own in near:
                kept = np.minimum(d, D)  # members of other medoids may move to the candidate
                kept -= D
                kept = kept @ own
                left = np.minimum(d, E)  # members of the replaced one must move
                left -= D
                change[s:s + CANDIDATE_ROWS, at:at + own.shape[1]] = kept.sum(axis=1, keepdims=True) - kept + left @ own
        for row, i in enumerate(a["ids"]):
            for k in used.get(i, ()):  # a medoid is no candidate
                change[row, first[k]:first[k] + len(meds[k])] = np.inf
        return pd.DataFrame(change, columns=names).assign(id=a["ids"])[["id", *names]]

    per = pairs.map_pairs(table, dim, fn, schema).groupBy("id").agg(*[F.sum(c).alias(c) for c in names])
    best = per.agg(*[F.min(F.struct(F.col(c).alias("change"), "id")).alias(c) for c in names]).first()
    return {k: min((*best[first[k] + i], i) for i in range(len(meds[k]))) for k in meds}


def pam(points: DataFrame, id_col: str, cols: list[str], k: int,
        rel_tol: float = 1e-10, block_rows: int = pairs.DEFAULT_BLOCK_ROWS) -> tuple[list[str], np.ndarray, float]:
    """Medoid ids, coordinates and cost of a PAM local optimum (BUILD, then SWAP)."""
    return pam_many(points, id_col, cols, [k], rel_tol, block_rows)[k]


def pam_many(points: DataFrame, id_col: str, cols: list[str], ks: list[int],
             rel_tol: float = 1e-10, block_rows: int = pairs.DEFAULT_BLOCK_ROWS
             ) -> dict[int, tuple[list[str], np.ndarray, float]]:
    """PAM for several k over one block table: ``{k: (medoid ids, coordinates, cost)}``.

    BUILD is greedy, so its first k medoids are the BUILD of k: one sequence of
    max(ks) BUILD passes serves every k. The SWAP phases of all k share their passes.
    """
    pts = points.select(F.col(id_col).cast("string").alias("id"), *cols).cache()
    blocks, nb = pairs.make_blocks(pts, "id", cols, block_rows=block_rows)
    blocks = blocks.cache()
    table = pairs.pair_table(blocks, nb).cache()
    coords = {}

    def place(ids):
        new = [i for i in ids if i not in coords]
        if new:
            coords.update((r["id"], [r[c] for c in cols]) for r in pts.where(F.col("id").isin(new)).collect())
        return np.array([coords[i] for i in ids], dtype=float).reshape(len(ids), len(cols))

    build: list[str] = []
    for _ in range(max(ks)):
        build.append(_build_gain_pass(table, len(cols), place(build), build)["id"])
    active = {k: build[:k] for k in sorted(set(ks))}
    out = {}
    while active:  # every swap lowers a cost, so this ends
        place(sorted({i for ids in active.values() for i in ids}))
        meds = {k: place(ids) for k, ids in active.items()}
        costs = dict(zip(meds, total_costs(pts, cols, list(meds.values()))))
        for k, (change, new, i) in _swap_pass(table, len(cols), meds, active).items():
            if change < -rel_tol * max(costs[k], 1e-300):
                active[k][i] = new
            else:
                out[k] = (active.pop(k), meds[k], costs[k])
    table.unpersist()
    blocks.unpersist()
    pts.unpersist()
    return out


def total_cost(points: DataFrame, cols: list[str], med: np.ndarray) -> float:
    """Summed distance of every point to its nearest medoid."""
    return total_costs(points, cols, [med])[0]


def total_costs(points: DataFrame, cols: list[str], meds: list[np.ndarray]) -> list[float]:
    """Summed distance of every point to its nearest medoid, for several medoid sets
    in one pass (each task sends one partial sum per set)."""
    meds = [np.array(m) for m in meds]

    def f(it):
        for pdf in it:
            if len(pdf):
                x = pdf[cols].to_numpy(dtype=float)
                yield pd.DataFrame({"s": np.arange(len(meds), dtype=np.int32),
                                    "c": [float(pairs.distances(x, m).min(axis=1).sum()) for m in meds]})

    out = [0.0] * len(meds)
    for r in points.select(*cols).mapInPandas(f, "s int, c double").collect():
        out[r["s"]] += r["c"]
    return out


def assign_medoids(points: DataFrame, id_col: str, cols: list[str], med_ids: list[str],
                   med: np.ndarray) -> DataFrame:
    """``(id, cluster, is_medoid)``: nearest medoid (1-based, in the given order); a
    medoid always belongs to itself."""
    med = np.array(med)
    index = {m: i for i, m in enumerate(med_ids)}
    schema = T.StructType([T.StructField(id_col, T.StringType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("is_medoid", T.BooleanType())])

    def f(it):
        for pdf in it:
            if not len(pdf):
                continue
            x = pdf[cols].to_numpy(dtype=float)
            a = pairs.distances(x, med).argmin(axis=1)
            ids = pdf[id_col].astype(str).to_numpy()
            own = np.array([index.get(i, -1) for i in ids])
            a = np.where(own >= 0, own, a)
            yield pd.DataFrame({id_col: ids, "cluster": (a + 1).astype(np.int32), "is_medoid": own >= 0})

    return points.select(F.col(id_col).cast("string").alias(id_col), *cols).mapInPandas(f, schema)


def _pam_local(x: np.ndarray, k: int) -> list[int]:
    """PAM (BUILD then SWAP) on a small in-memory sample; returns row indices."""
    d = pairs.distances(x, x)
    n = len(x)
    med = [int(np.argmin(d.sum(axis=1)))]
    while len(med) < min(k, n):
        D = d[:, med].min(axis=1)
        gain = np.maximum(D[None, :] - d, 0).sum(axis=1)
        gain[med] = -1
        med.append(int(np.argmax(gain)))
    cost = d[:, med].min(axis=1).sum()
    improved = True
    while improved:
        improved = False
        best = (0.0, None, None)
        for i in range(len(med)):
            for h in range(n):
                if h in med:
                    continue
                trial = med[:i] + [h] + med[i + 1:]
                delta = d[:, trial].min(axis=1).sum() - cost
                if delta < best[0] - 1e-12 * cost:
                    best = (delta, i, h)
        if best[1] is not None:
            med[best[1]] = best[2]
            cost += best[0]
            improved = True
    return med


def clara(points: DataFrame, id_col: str, cols: list[str], k: int, samples: int = 5,
          sample_rows: int | None = None, seed: int = 123) -> tuple[list[str], np.ndarray, float]:
    """CLARA: PAM on ``samples`` row samples of ``40 + 2k`` rows; the medoid set that
    costs least on all rows wins.

    Samples are the rows with the smallest seeded hashes per sample, so each sample
    is a bounded group (``sample_rows`` rows) solved in one task; scoring the
    candidate sets is one pass over all points.
    """
    sample_rows = sample_rows or 40 + 2 * k
    from pyspark.sql.window import Window
    pts = points.select(F.col(id_col).cast("string").alias("id"), *cols)
    n = pts.count()
    cand = pts.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("sample"))
    cand = cand.withColumn("_u", F.pmod(F.xxhash64("id", F.lit(seed), "sample"), F.lit(1 << 52))
                           / F.lit(float(1 << 52)))
    # Pre-filter on the hash so each sample's window holds only a few times
    # sample_rows rows; widen the filter if a sample came out short.
    frac = min(1.0, 4.0 * sample_rows / max(n, 1))
    while True:
        pool = cand.where(F.col("_u") < frac)
        w = Window.partitionBy("sample").orderBy("_u", "id")
        top = pool.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample_rows)
        short = top.groupBy("sample").count().where(F.col("count") < min(sample_rows, n)).count()
        got = top.select("sample").distinct().count()
        if (short == 0 and got == samples) or frac >= 1.0:
            break
        frac = min(1.0, frac * 2)
    schema = T.StructType([T.StructField("sample", T.IntegerType()),
                           T.StructField("medoids", T.ArrayType(T.StringType()))])
    colnames = list(cols)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[colnames].to_numpy(dtype=float)
        idx = _pam_local(x, k)
        return pd.DataFrame({"sample": [int(pdf["sample"].iloc[0])],
                             "medoids": [list(pdf["id"].iloc[idx])]})

    sets = (top.select("sample", "id", *cols).groupBy("sample")
            .applyInPandas(solve, schema).orderBy("sample").collect())
    # At most samples * k medoid rows are looked up, and all sets are scored in one pass.
    wanted = sorted({i for r in sets for i in r["medoids"]})
    found = {row["id"]: [row[c] for c in cols] for row in pts.where(F.col("id").isin(wanted)).collect()}
    cands = [(list(r["medoids"]), np.array([found[i] for i in r["medoids"]], dtype=float)) for r in sets]
    costs = total_costs(pts, cols, [c for _, c in cands])
    best = None
    for (ids, coords), cost in zip(cands, costs):
        if best is None or cost < best[2]:
            best = (ids, coords, cost)
    return best
