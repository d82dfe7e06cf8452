"""What becomes of the 2020 clusters: in other years, and under another draw of facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis import specs
from natalis.cluster import features as FE
from natalis.cluster.stability import stability
from natalis.plans import facility as P
from natalis.plans.segments import KMEANS_K, features_table, study_kmeans_labels
from natalis.session import persist_table, scratch_path

Z = specs.Z_COLUMNS


def cluster_stability(spark: SparkSession, base: str, resamples: int = 100) -> DataFrame:
    """How well each k-means cluster is found again when the facilities are drawn and clustered anew."""
    found = stability(features_table(spark, base), study_kmeans_labels(spark, base), "cnes", Z, KMEANS_K, resamples)
    return found.select(F.col("cluster").cast("int"), "n", "stability")


def cluster_model(features: DataFrame, labels: DataFrame) -> DataFrame:
    """A fitted model as a table: ``feature, mean, deviation, cluster, centre``, a row for each feature and cluster.

    ``features`` has the raw and standardised columns the clusters were found on.
    """
    scales = FE.column_scales(features, specs.RAW_FEATURES)
    centres = features.join(labels, "cnes").groupBy("cluster").agg(*[F.avg(z).alias(z) for z in Z])
    one = lambda name, z, scale: F.struct(F.lit(name).alias("feature"), F.lit(scale[0]).cast("double").alias("mean"),
                                          F.lit(scale[1]).cast("double").alias("deviation"), F.col(z).alias("centre"))
    rows = F.explode(F.array(*map(one, specs.RAW_FEATURES, Z, scales)))
    return centres.select("cluster", rows.alias("_r")).select("_r.feature", "_r.mean", "_r.deviation", "cluster", "_r.centre")


def place_in_clusters(features: DataFrame, model: DataFrame) -> DataFrame:
    """``features`` with standardised columns, the nearest ``cluster`` of a stored model and the ``distance`` to its centre.

    Of equally near clusters the one with the smallest number is taken. A feature that didn't vary when the model was
    fitted has no standardised value, and rows then have no cluster.
    """
    rows = model.collect()  # features times clusters
    scale = {r["feature"]: (r["mean"], r["deviation"]) for r in rows}
    z = FE.standardize(features, specs.RAW_FEATURES, Z, [scale.get(f, (None, None)) for f in specs.RAW_FEATURES])
    centres: dict[int, dict[str, float]] = {}
    for r in rows:
        centres.setdefault(r["cluster"], {})[r["feature"]] = r["centre"]

    def candidate(cluster: int) -> F.Column:
        parts = [F.pow(F.col(c) - F.lit(centres[cluster][f]), F.lit(2)) for f, c in zip(specs.RAW_FEATURES, Z)]
        distance = F.sqrt(sum(parts[1:], parts[0]))
        return F.when(distance.isNotNull(), F.struct(distance.alias("distance"), F.lit(cluster).cast("int").alias("cluster")))

    nearest = F.array_min(F.array(*map(candidate, sorted(centres)))) if centres else F.lit(None).cast(
        "struct<distance: double, cluster: int>")
    return z.withColumn("_nearest", nearest).select("*", "_nearest.cluster", "_nearest.distance").drop("_nearest")


def follow_clusters(placed: DataFrame) -> DataFrame:
    """Adds ``previous``, the cluster of a facility in its latest earlier year with a row."""
    return placed.withColumn("previous", F.lag("cluster").over(Window.partitionBy("cnes").orderBy("ano")))


def facility_cluster_history(spark: SparkSession, base: str) -> DataFrame:
    """Every facility and year placed in the clusters of the study year, with its cluster before.

    The model goes to a table of its own, from which later years can be placed without fitting again. Also writes how many
    facilities moved between which clusters each year.
    """
    model = persist_table(cluster_model(features_table(spark, base), study_kmeans_labels(spark, base)),
                          scratch_path(spark, f"cluster_model-{P.panel_slug(base)}"))
    features = FE.features_by_year(P.core_panel_frame(spark, base))
    history = follow_clusters(place_in_clusters(features, model)).select(
        "cnes", F.col("ano").cast("int"), *Z, "cluster", "distance", "previous")
    history = persist_table(history, scratch_path(spark, f"cluster_history-{P.panel_slug(base)}"))
    moves = history.groupBy("ano", "previous", "cluster").agg(F.count("*").alias("n"))
    moves.write.parquet(scratch_path(spark, f"cluster_moves-{P.panel_slug(base)}"))
    return history
