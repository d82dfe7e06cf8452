"""Cluster validity indices: Davies-Bouldin, Dunn and the silhouette width.

Labellings come in long form ``(model, id, cluster)``; points are ``(id, features)``.
Noise (label 0 or NULL) is left out of every index. The pair-based indices share the
block-pair reductions of :mod:`natalis.cluster.pairs`; Davies-Bouldin needs only
per-cluster moments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.cluster import pairs


def _wide_labels(points: DataFrame, id_col: str, labelled: DataFrame, models: list[str]) -> DataFrame:
    """Points with one integer label column per model (NULL where unlabelled or noise)."""
    lab = labelled.where(F.col("cluster").isNotNull() & (F.col("cluster") != 0))
    wide = lab.groupBy(F.col("id").alias(id_col)).pivot("model", models).agg(F.first("cluster"))
    return points.join(wide, id_col, "left")


def davies_bouldin(points: DataFrame, id_col: str, cols: list[str], labelled: DataFrame) -> DataFrame:
    """Davies-Bouldin index per model: mean over clusters of the worst (S_i + S_j) / d_ij.

    S is the root-mean-square distance of a cluster's members to its centroid.
    Centroids and spreads come from one aggregate; the k x k comparison runs on the
    driver over model-sized data.
    """
    lab = labelled.where(F.col("cluster").isNotNull() & (F.col("cluster") != 0))
    j = lab.join(points.withColumnRenamed(id_col, "id"), "id")
    per = j.groupBy("model", "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)]).collect()
    by_model: dict[str, list] = {}
    for r in per:
        by_model.setdefault(r["model"], []).append(r)
    out = []
    for model, rows in by_model.items():
        cen = np.array([[r[f"m{i}"] for i in range(len(cols))] for r in rows])
        spread = np.sqrt(np.array([sum(r[f"v{i}"] for i in range(len(cols))) for r in rows]))
        k = len(rows)
        if k < 2:
            out.append((model, None))
            continue
        worst = []
        for a in range(k):
            ratios = [(spread[a] + spread[b]) / np.linalg.norm(cen[a] - cen[b])
                      for b in range(k) if b != a]
            worst.append(max(ratios))
        out.append((model, float(np.mean(worst))))
    spark = points.sparkSession
    return spark.createDataFrame(out, "model string, db double")


def dunn(points: DataFrame, id_col: str, cols: list[str], labelled: DataFrame,
         models: list[str]) -> DataFrame:
    """Dunn index per model: smallest between-cluster distance over largest diameter."""
    wide = _wide_labels(points, id_col, labelled, models)
    return _dunn_from_extremes(points, pairs.cluster_extremes(wide, id_col, cols, models), models)


def _dunn_from_extremes(points: DataFrame, ext: DataFrame, models: list[str]) -> DataFrame:
    names = points.sparkSession.createDataFrame(list(enumerate(models)), "model int, name string")
    return ext.join(names, "model").select(
        F.col("name").alias("model"),
        F.try_divide(F.col("min_between"), F.col("max_within")).alias("dunn"))


def silhouette(points: DataFrame, id_col: str, cols: list[str], labelled: DataFrame,
               models: list[str]) -> DataFrame:
    """Mean silhouette width per model on unsquared distances; singletons score 0.

    Per point and cluster, summed distances come from the block-pair pass; a is the
    mean distance to the point's own cluster (others only), b the smallest mean
    distance to another cluster, s = (b - a) / max(a, b).
    """
    wide = _wide_labels(points, id_col, labelled, models)
    return _silhouette_from_sums(points, pairs.cluster_distance_sums(wide, id_col, cols, models),
                                 labelled, models)


def dunn_and_silhouette(points: DataFrame, id_col: str, cols: list[str], labelled: DataFrame,
                        models: list[str]) -> DataFrame:
    """Dunn index and mean silhouette per model, ``(model, dunn, n, silhouette)``,
    from one pass over the block pairs."""
    wide = _wide_labels(points, id_col, labelled, models)
    sums, ext = pairs.cluster_pair_stats(wide, id_col, cols, models)
    du = _dunn_from_extremes(points, ext, models)
    si = _silhouette_from_sums(points, sums, labelled, models)
    return du.join(si, "model", "full")


def _silhouette_from_sums(points: DataFrame, sums: DataFrame, labelled: DataFrame,
                          models: list[str]) -> DataFrame:
    names = points.sparkSession.createDataFrame(list(enumerate(models)), "model int, name string")
    lab = (labelled.where(F.col("cluster").isNotNull() & (F.col("cluster") != 0))
           .join(names.withColumnRenamed("name", "model_name").withColumnRenamed("model", "m"),
                 F.col("model") == F.col("model_name"))
           .select(F.col("m").alias("model"), "id", F.col("cluster").alias("own")))
    sizes = lab.groupBy("model", F.col("own").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    j = sums.join(lab, ["model", "id"]).join(sizes, ["model", "cluster"])
    per = j.groupBy("model", "id").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("size"))).alias("n_own"),
        F.max(F.when(F.col("cluster") == F.col("own"),
                     F.try_divide(F.col("s"), F.col("size") - 1))).alias("a"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("s") / F.col("size"))).alias("b"))
    s = (F.when((F.col("n_own") <= 1) | F.col("b").isNull(), F.lit(0.0))
         .otherwise(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b"))))
    res = per.groupBy("model").agg(F.avg(F.coalesce(s, F.lit(0.0))).alias("silhouette"),
                                   F.count(F.lit(1)).alias("n"))
    return res.join(names, "model").select(F.col("name").alias("model"), "n", "silhouette")


def sampled_silhouette(points: DataFrame, id_col: str, cols: list[str], labelled: DataFrame,
                       model: str, sample_size: int = 10000, seed: int = 1) -> DataFrame:
    """Silhouette estimated from a uniform sample of query points.

    Each sampled point's a and b are exact (against every point); only the query
    points are sampled, chosen by the smallest hashes of their ids. With
    ``sample_size`` at least the number of points the result is exact.
    """
    lab = labelled.where((F.col("model") == model) & F.col("cluster").isNotNull()
                         & (F.col("cluster") != 0))
    keyed = lab.select("id", "cluster", F.xxhash64(F.col("id"), F.lit(seed)).alias("_h"))
    total = keyed.count()
    if total <= sample_size:
        query = keyed.select("id")
    else:
        cut = keyed.approxQuantile("_h", [min(1.0, sample_size / total + 0.01)], 0.001)[0]
        query = keyed.where(F.col("_h") <= cut).select("id")
    pts = points.withColumnRenamed(id_col, "id")
    lab_all = lab.select("id", F.col("cluster").cast("int").alias("lab"))
    base = pts.join(lab_all, "id")
    qa = base.join(query, "id")
    sizes = lab_all.groupBy(F.col("lab").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    sums = _query_sums(qa, base, cols)
    j = sums.join(qa.select("id", F.col("lab").alias("own")), "id").join(sizes, "cluster")
    per = j.groupBy("id").agg(
        F.max(F.when(F.col("cluster") == F.col("own"), F.col("size"))).alias("n_own"),
        F.max(F.when(F.col("cluster") == F.col("own"),
                     F.try_divide(F.col("s"), F.col("size") - 1))).alias("a"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("s") / F.col("size"))).alias("b"))
    s = (F.when((F.col("n_own") <= 1) | F.col("b").isNull(), F.lit(0.0))
         .otherwise(F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))))
    return per.agg(F.count(F.lit(1)).alias("n_sampled"), F.avg(s).alias("silhouette"))


def _query_sums(query: DataFrame, everyone: DataFrame, cols: list[str]) -> DataFrame:
    """Per query point and cluster, summed distance to all members (block pairs)."""
    import pandas as pd
    from pyspark.sql import types as T

    qb, nq = pairs.make_blocks(query, "id", cols, ["lab"])
    eb, ne = pairs.make_blocks(everyone, "id", cols, ["lab"])
    spark = query.sparkSession
    pt = spark.range(nq).select(F.col("id").cast("int").alias("bi"),
                                F.explode(F.sequence(F.lit(0), F.lit(ne - 1))).alias("bj"))
    left = qb.select(F.col("block").alias("bi"), *[F.col(c).alias(f"a_{c}") for c in ("ids", "x", "lab")])
    right = eb.select(F.col("block").alias("bj"), *[F.col(c).alias(f"b_{c}") for c in ("ids", "x", "lab")])
    table = pt.join(left, "bi").join(right, "bj").repartition(
        max(1, min(nq * ne, spark.sparkContext.defaultParallelism * 2)), "bi", "bj")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("s", T.DoubleType())])

    def fn(same, a, b):
        d = pairs.distances(a["x"], b["x"])
        out = []
        for c in np.unique(b["lab"]):
            out.append(pd.DataFrame({"id": a["ids"], "cluster": int(c),
                                     "s": d[:, b["lab"] == c].sum(axis=1)}))
        return pd.concat(out, ignore_index=True)

    return pairs.map_pairs(table, len(cols), fn, schema, ["lab"]).groupBy("id", "cluster").agg(
        F.sum("s").alias("s"))
