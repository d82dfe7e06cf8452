"""Top-down divisive clustering.

``splinter`` follows the classic divisive rule: split the cluster of largest
diameter; a splinter group starts with the member of largest mean distance to the
others, and members move over one at a time, always the one with the largest
positive gap between its mean distance to the rest and to the splinter group.

Every member keeps two running distance sums in a distributed table. The moves are
sequential by definition, so the driver plays them ahead on a shortlist of the members
with the largest gaps, and a pass over all others finds the first move that one of
them would have made instead. Moves before that one are applied, and the next
shortlist is drawn: the order is exact, whatever the length of the list.

``two_means`` splits by a 2-means fit instead, in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.cluster import kmeans as KM
from natalis.cluster import pairs

SHORTLIST = 512  # members whose moves are played ahead between two passes


def _gap(rest, splinter, n_rest: int, n_splinter: int):
    """Mean distance to the other remaining members less that to the splinter group."""
    return rest / (n_rest - 1) - (splinter / n_splinter if n_splinter else 0.0)


def _play(short: pd.DataFrame, cols: list[str], n_rest: int, n_splinter: int) -> tuple[list[int], list[float]]:
    """Moves among the shortlisted members: their rows and the gap of each at its turn."""
    x, rest, splinter = short[cols].to_numpy(float), short["rest"].to_numpy(float), short["splinter"].to_numpy(float)
    ids, left = short["id"].to_numpy(), np.ones(len(short), bool)
    moves, gaps = [], []
    while left.any() and n_rest > 1:
        gap = np.where(left, _gap(rest, splinter, n_rest, n_splinter), -np.inf)
        i = int(np.lexsort((ids, -gap))[0])
        if n_splinter and not gap[i] > 0:
            break
        moves.append(i)
        gaps.append(float(gap[i]))
        d = pairs.distances(x[i:i + 1], x)[0]
        rest, splinter, left[i] = rest - d, splinter + d, False
        n_rest, n_splinter = n_rest - 1, n_splinter + 1
    return moves, gaps


def _first_overtaken(others: DataFrame, cols: list[str], x: np.ndarray, gaps: list[float],
                     n_rest: int, n_splinter: int) -> int:
    """First turn at which a member off the shortlist has at least the gap of the planned move.

    The turn after the last move counts as one with gap 0, where the splitting would end.
    """
    step = np.arange(min(len(gaps) + 1, n_rest - 1))
    bar = np.append(gaps, 0.0)[:len(step)]

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d = pairs.distances(b[cols].to_numpy(float), x)
            gone = np.hstack([np.zeros((len(b), 1)), np.cumsum(d, axis=1)])[:, :len(step)]
            rest, splinter = b[["rest"]].to_numpy(float) - gone, b[["splinter"]].to_numpy(float) + gone
            gap = rest / (n_rest - step - 1) - splinter / np.maximum(n_splinter + step, 1)
            late = (gap >= bar).any(axis=0)
            if late.any():
                yield pd.DataFrame({"turn": [int(np.argmax(late))]})

    turn = others.mapInPandas(check, "turn long").agg(F.min("turn")).first()[0]
    return len(gaps) + 1 if turn is None else turn


def splinter_split(points: DataFrame, cols: list[str], shortlist: int = SHORTLIST) -> DataFrame:
    """Split one cluster of ``(id, *cols)``: ``(id, *cols, side)``, side 1 being the splinter group.

    Ties go to the smallest id. At most ``shortlist`` rows reach the driver at a time.
    """
    state = (points.select("id", *cols).join(pairs.distance_sums(points, "id", cols), "id")
             .select("id", *cols, F.col("s").alias("rest"), F.lit(0.0).alias("splinter"), F.lit(0).alias("side"))
             .checkpoint())
    n_rest, n_splinter = state.count(), 0
    while n_rest > 1:
        here = state.where("side = 0").withColumn("gap", _gap(F.col("rest"), F.col("splinter"), n_rest, n_splinter))
        short = here.orderBy(F.desc("gap"), "id").limit(shortlist).toPandas()
        moves, gaps = _play(short, cols, n_rest, n_splinter)
        if not moves:
            break
        x, ids = short[cols].to_numpy(float)[moves], short["id"].to_numpy()[moves]
        turn = len(moves) + 1
        if len(short) < n_rest:
            last = short.iloc[-1]
            others = here.where((F.col("gap") < float(last["gap"]))
                                | ((F.col("gap") == float(last["gap"])) & (F.col("id") > last["id"])))
            # The first move is the best of all members, so it always stands.
            turn = max(1, _first_overtaken(others, cols, x, gaps, n_rest, n_splinter))
        x, ids = x[:turn], set(ids[:turn])
        state = _moved(state, cols, x, ids).checkpoint()
        n_rest, n_splinter = n_rest - len(ids), n_splinter + len(ids)
        if turn > len(moves):
            break
    return state.select("id", *cols, "side")


def _moved(state: DataFrame, cols: list[str], x: np.ndarray, ids: set[str]) -> DataFrame:
    """The state after the members ``ids`` at ``x`` went to the splinter group."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            d = pairs.distances(b[cols].to_numpy(float), x).sum(axis=1)
            yield b.assign(rest=b["rest"] - d, splinter=b["splinter"] + d,
                           side=b["side"].where(~b["id"].isin(ids), 1))

    return state.mapInPandas(apply, state.schema)


def diameters(points: DataFrame, cols: list[str], label: str) -> dict[int, float]:
    """Largest distance between two members of side 0 and of side 1 of ``label``."""
    sides = points.select("id", *cols, *[F.when(F.col(label) == s, F.lit(s)).alias(f"_side{s}") for s in (0, 1)])
    found = pairs.cluster_extremes(sides, "id", cols, ["_side0", "_side1"]).collect()
    return {0: 0.0, 1: 0.0} | {r["model"]: float(r["max_within"]) for r in found if r["max_within"] is not None}


def divisive(points: DataFrame, id_col: str, cols: list[str], max_k: int = 8,
             method: str = "splinter", seed: int = 1) -> DataFrame:
    """Labels after each split: ``(id, k, cluster)`` for k = 1..max_k (cluster ids raw).

    Cluster ids are stable integers; callers renumber per k. Labels per k are
    checkpointed to the shared folder, so the hierarchy never rebuilds its lineage.
    """
    spark = points.sparkSession
    lab = points.select(F.col(id_col).cast("string").alias("id"), *cols,
                        F.lit(0).alias("leaf")).checkpoint()
    n = lab.count()
    sizes = {0: n}
    if method == "splinter":
        score = {0: diameters(lab, cols, "leaf")[0]}
    else:
        score = {0: _sse_of(lab, cols, 0)}
    snaps = [lab.select("id", F.lit(1).alias("k"), F.col("leaf").alias("cluster"))]
    step = 0
    while len(snaps) < max_k:
        step += 1
        splittable = {c: v for c, v in score.items() if sizes[c] > 1 and v >= 0}
        if not splittable:
            break
        target = max(splittable, key=lambda c: (splittable[c], -c))
        new_id = step
        if method == "splinter":
            part = splinter_split(lab.where(F.col("leaf") == target), cols)
            diam = diameters(part, cols, "side")
        else:
            sub = lab.where(F.col("leaf") == target)
            if sub.select(*cols).distinct().limit(2).count() < 2:  # equal points stay together
                score[target] = -1.0
                continue
            res = KM.fit_many(sub, "id", cols, [2], restarts=5, seed=seed + step)
            part = KM.assign(sub, "id", cols, res.centers[2], label="side").select("id", "side")
            part = part.checkpoint()
        side_n = {r["side"]: r["count"] for r in part.groupBy("side").count().collect()}
        if side_n.get(1, 0) == 0 or side_n.get(0, 0) == 0:
            score[target] = -1.0  # cannot be split further
            continue
        lab = (lab.join(part.select("id", "side"), "id", "left")
               .withColumn("leaf", F.when(F.col("side") == 1, F.lit(new_id)).otherwise(F.col("leaf")))
               .drop("side")).checkpoint()
        sizes[target], sizes[new_id] = side_n[0], side_n[1]
        if method == "splinter":
            score[target], score[new_id] = diam[0], diam[1]
        else:
            score[target], score[new_id] = _sse_of(lab, cols, target), _sse_of(lab, cols, new_id)
        snaps.append(lab.select("id", F.lit(len(snaps) + 1).alias("k"), F.col("leaf").alias("cluster")))
    out = snaps[0]
    for s in snaps[1:]:
        out = out.unionByName(s)
    return out.withColumnRenamed("id", id_col)


def _sse_of(lab: DataFrame, cols: list[str], leaf: int) -> float:
    r = lab.where(F.col("leaf") == leaf).agg(
        F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    if not r["n"]:
        return -1.0
    return float(sum((r[f"v{i}"] or 0.0) for i in range(len(cols))) * r["n"])
