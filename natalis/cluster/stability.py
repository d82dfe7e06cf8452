"""How firmly k-means clusters stand when their points are drawn and clustered again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from natalis.cluster import kmeans as KM
from natalis.operators import ranks as RK
from natalis.session import persist_table, scratch_path


def draw_counts(pts: DataFrame, resamples: int, seed: int) -> DataFrame:
    """``pts`` with ``draws``: how often each point is drawn in each resample.

    A resample draws as many points as there are, with replacement. Every draw is a row that picks a rank by its hash,
    so the draws spread over the cluster like any other table. ``pts`` has a hash ``h`` for each id.
    """
    counts = RK.value_counts(pts.withColumn("_all", F.lit(1)), ["_all"], "h")
    ranked = RK.cumulative_counts(counts, ["_all"], "h").select("h", F.col("before").alias("rank")).cache()
    n = ranked.count()
    draws = pts.sparkSession.range(resamples * n).select(
        F.floor(F.col("id") / n).cast("int").alias("sample"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).alias("rank"))
    times = draws.groupBy("rank", "sample").count().groupBy("rank").agg(
        F.map_from_entries(F.collect_list(F.struct("sample", F.col("count").cast("int")))).alias("times"))
    samples = F.sequence(F.lit(0), F.lit(resamples - 1))
    drawn = F.transform(samples, lambda s: F.coalesce(F.try_element_at("times", s), F.lit(0)))
    return pts.join(ranked.join(times, "rank", "left").select("h", drawn.alias("draws")), "h")


def recovery(pts: DataFrame, centers: dict[int, np.ndarray]) -> DataFrame:
    """``sample, cluster, recovery``: how well each original cluster is found again in each resample.

    ``pts`` has each point's ``cluster`` and ``draws``. Of a cluster's drawn points and those of a new cluster, recovery is
    the share of points in both among those in either, for the new cluster where it is largest. Resamples without
    any point of a cluster have no row for it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x, draws, old = np.vstack(pdf["x"].to_numpy()), np.vstack(pdf["draws"].to_numpy()), pdf["cluster"].to_numpy()
            parts = []
            for sample, c in centers.items():
                new = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
                drawn = draws[:, sample] > 0
                pairs, n = np.unique(np.stack([old[drawn], new[drawn]]), axis=1, return_counts=True)
                parts.append(pd.DataFrame({"sample": sample, "cluster": pairs[0], "again": pairs[1], "both": n}))
            yield pd.concat(parts)

    both = (pts.select("x", "draws", "cluster").mapInPandas(count, "sample int, cluster int, again int, both long")
            .groupBy("sample", "cluster", "again").agg(F.sum("both").alias("both")))
    total = lambda c: F.sum("both").over(Window.partitionBy("sample", c))
    share = F.col("both") / (total("cluster") + total("again") - F.col("both"))
    return both.select("sample", "cluster", share.alias("share")).groupBy("sample", "cluster").agg(
        F.max("share").alias("recovery"))


def stability(points: DataFrame, labels: DataFrame, id_col: str, cols: list[str], k: int, resamples: int = 100,
              restarts: int = 10, seed: int = 2020) -> DataFrame:
    """``cluster, n, stability``: size and mean recovery of each cluster of ``labels`` over the resamples.

    Each resample is clustered anew with ``restarts`` starts, the best kept; all starts of all resamples advance in the same
    passes over the points. One with fewer than ``k`` different points is drawn again.
    """
    spark = points.sparkSession
    pts = KM.prepare_points(points, id_col, cols).join(labels.select(F.col(id_col).alias("id"), "cluster"), "id")
    pts = persist_table(pts, scratch_path(spark, "points"))
    if pts.select("x").distinct().limit(k).count() < k:
        raise ValueError(f"fewer than {k} distinct points")
    found, missing = [], resamples
    while missing:
        drawn = persist_table(draw_counts(pts, missing, seed), scratch_path(spark, "resamples")).cache()
        sample_of = {m: m // restarts for m in range(missing * restarts)}
        fits = KM.fit_models(drawn, dict.fromkeys(sample_of, k), seed, sample_of)
        best: dict[int, tuple] = {}
        for m, fit in fits.items():
            best[sample_of[m]] = min(best.get(sample_of[m], fit), fit, key=lambda f: f[1])
        if best:
            again = recovery(drawn, {s: c for s, (c, _) in best.items()})
            found.append(persist_table(again, scratch_path(spark, "recovery")))
        drawn.unpersist()
        missing, seed = missing - len(best), seed + 1
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    sizes = pts.groupBy("cluster").agg(F.count("*").alias("n"))
    return sizes.join(rows.groupBy("cluster").agg(F.avg("recovery").alias("stability")), "cluster", "left")
