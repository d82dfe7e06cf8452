"""Clustering jobs over the facility feature table.

The features are built once per call from the panel plan, written to the shared
folder, and every clustering step reads that table back, so iterative methods
never recompute the births pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis import specs
from natalis.cluster import features as FE
from natalis.cluster import kmeans as KM
from natalis.plans import facility as P
from natalis.session import output_path, persist_table, scratch_path
from natalis.cluster import density as DEN
from natalis.cluster import divisive as DIV
from natalis.cluster import medoids as MED
from natalis.cluster import pairs as PAIRS
from natalis.cluster import projection as PCA
from natalis.cluster import tree as TREE
from natalis.cluster import validity as VAL
from natalis.operators import inference as INF
from natalis.operators import ranks as RK
from natalis.sources.delimited import write_delimited
from natalis.sources.tables import input_version, read_table

KMEANS_K = 4
KMEANS_RESTARTS = 25
KMEANS_SEED = 777


PANEL_INPUTS = ["birth_records", "registry_pages", "territorial_directory", "socioeconomic",
                "geo_classes"]

# Feature tables written in this session, by (base, year, input fingerprint).
_FEATURES: dict[tuple, str] = {}


def _build_features(spark: SparkSession, base: str, year: int) -> DataFrame:
    """The facility features; their raw values are stored before they are standardised, so births are counted once."""
    raw = FE.raw_features(FE.facility_rows(P.core_panel_frame(spark, base), year))
    return FE.with_z_scores(persist_table(raw, scratch_path(spark, f"raw_features-{P.panel_slug(base)}-{year}")))


def features_table(spark: SparkSession, base: str, year: int = specs.STUDY_YEAR) -> DataFrame:
    """The facility features, written once per set of inputs and read back.

    The table goes to its own folder under the shared checkpoint folder, so a
    clustering job's iterations read a fixed table that no later job overwrites.
    Jobs of the same session on unchanged inputs (same files, sizes and times)
    reuse it instead of rebuilding the panel.
    """
    version = input_version(spark, base, PANEL_INPUTS)
    key = (base, year, version)
    if version is not None and key in _FEATURES:
        try:
            return spark.read.parquet(_FEATURES[key])
        except Exception:
            _FEATURES.pop(key, None)
    path = scratch_path(spark, f"facility_features-{P.panel_slug(base)}-{year}")
    _build_features(spark, base, year).write.parquet(path)
    if version is not None:
        _FEATURES[key] = path
    return spark.read.parquet(path)


def facility_features(spark: SparkSession, base: str) -> DataFrame:
    """Standardised six-feature vector per 2020 facility, written as the features table."""
    feats = _build_features(spark, base, specs.STUDY_YEAR)
    path = scratch_path(spark, f"facility_features-{P.panel_slug(base)}")
    feats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kmeans_labels(spark: SparkSession, feats: DataFrame, k: int = KMEANS_K,
                  restarts: int = KMEANS_RESTARTS, seed: int = KMEANS_SEED) -> DataFrame:
    """The best of ``restarts`` k-means fits, as ``(cnes, cluster)`` numbered 1..k."""
    res = KM.fit_many(feats, "cnes", specs.Z_COLUMNS, [k], restarts, seed)
    lab = KM.assign(feats, "cnes", specs.Z_COLUMNS, res.centers[k]).select("cnes", "cluster")
    return KM.number_by_smallest_id(lab, "cnes", "cluster")


# Label tables of the feature tables above, by (name, base, year, input fingerprint).
_LABELS: dict[tuple, str] = {}


def _labels_table(spark: SparkSession, base: str, name: str, build) -> DataFrame:
    """``build(features)`` written once per set of inputs in a session and read back."""
    version = input_version(spark, base, PANEL_INPUTS)
    key = (name, base, specs.STUDY_YEAR, version)
    if version is not None and key in _LABELS:
        try:
            return spark.read.parquet(_LABELS[key])
        except Exception:
            _LABELS.pop(key, None)
    path = scratch_path(spark, f"{name}-{P.panel_slug(base)}")
    build(features_table(spark, base)).write.parquet(path)
    if version is not None:
        _LABELS[key] = path
    return spark.read.parquet(path)


def study_kmeans_labels(spark: SparkSession, base: str) -> DataFrame:
    """The study's k-means labels ``(cnes, cluster)`` of the standard features.

    Fitted once per set of inputs in a session and kept as a table in the shared
    folder, so the reports built on the same clusters do not refit them.
    """
    return _labels_table(spark, base, "kmeans_labels", lambda f: kmeans_labels(spark, f))


def study_dbscan_labels(spark: SparkSession, base: str) -> DataFrame:
    """The study's density labels of the standard features, computed once per inputs."""
    return _labels_table(spark, base, "dbscan_labels", dbscan_labels)


def kmeans_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Four k-means clusters of the 2020 facilities; labels are written and read back."""
    path = scratch_path(spark, f"kmeans_labels-{P.panel_slug(base)}")
    study_kmeans_labels(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("cnes", F.col("cluster").cast("int"))


def segment_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Features, four k-means clusters, and each cluster's mean profile and pooled rates.

    Writes the labels and the profile table; returns the profile.
    """
    feats = features_table(spark, base)
    labels = _save(spark, study_kmeans_labels(spark, base), base, "kmeans_labels")
    rows = kept_panel_rows(spark, base)
    j = feats.join(labels, "cnes").join(rows.select("cnes", "tipopremat_espontaneo",
                                                    "tipopremat_eletivo", "n_births"), "cnes")
    prof = j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("n_cnes").alias("mean_n_cnes"),
        F.avg("share_espontaneo").alias("mean_espontaneo"),
        F.avg("share_eletivo").alias("mean_eletivo"),
        F.avg("share_consprenat_menor_6").alias("mean_consprenat_menor_6"),
        F.avg("gini").alias("mean_gini"), F.avg("idhm").alias("mean_idhm"),
        F.try_divide(F.sum("tipopremat_espontaneo").cast("double"), F.sum("n_births")).alias("rate_espontaneo"),
        F.try_divide(F.sum("tipopremat_eletivo").cast("double"), F.sum("n_births")).alias("rate_eletivo"))
    path = scratch_path(spark, f"cluster_profiles-{P.panel_slug(base)}")
    prof.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kept_panel_rows(spark: SparkSession, base: str, year: int = specs.STUDY_YEAR) -> DataFrame:
    """The one panel row per facility that the feature table kept (complete cases)."""
    rows = FE.facility_rows(P.core_panel_frame(spark, base), year)
    return rows.withColumn("n_births", F.col("n_cnes"))


# ---------------------------------------------------------------- other methods

PAM_K = 5
CLARA_K = 4
CLARA_SAMPLES = 5
MEDOID_SEED = 123
DBSCAN_EPS = 1.18
DBSCAN_MIN_PTS = 4
DIVISIVE_KS = list(range(3, 9))
INDEX_K = 4
Z = specs.Z_COLUMNS


def _save(spark: SparkSession, df: DataFrame, base: str, name: str) -> DataFrame:
    path = scratch_path(spark, f"{name}-{P.panel_slug(base)}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pam_labels(feats: DataFrame, k: int = PAM_K, fit=None) -> DataFrame:
    """PAM labels ``(cnes, cluster, is_medoid)``, clusters numbered by medoid id.

    ``fit`` is an already computed ``(ids, coordinates, cost)`` for this k.
    """
    ids, coords, _ = fit or MED.pam(feats, "cnes", Z, k)
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    return MED.assign_medoids(feats, "cnes", Z, [ids[i] for i in order], coords[order])


def clara_labels(feats: DataFrame, k: int = CLARA_K) -> DataFrame:
    """CLARA labels ``(cnes, cluster, is_medoid)`` from five row samples."""
    ids, coords, _ = MED.clara(feats, "cnes", Z, k, CLARA_SAMPLES, seed=MEDOID_SEED)
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    return MED.assign_medoids(feats, "cnes", Z, [ids[i] for i in order], coords[order])


def kmedoids_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Five medoids among the 2020 facilities (PAM); labels written and read back."""
    return _save(spark, pam_labels(features_table(spark, base)), base, "pam_labels")


def clara_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Sampled k-medoids (CLARA) with four clusters; labels written and read back."""
    return _save(spark, clara_labels(features_table(spark, base)), base, "clara_labels")


def elbow_curve(spark: SparkSession, base: str, ks: list[int] = list(range(1, 11))) -> DataFrame:
    """WSS about cluster means for k = 1..10 under k-means, PAM and CLARA."""
    feats = features_table(spark, base).cache()
    res = KM.fit_many(feats, "cnes", Z, ks, KMEANS_RESTARTS, KMEANS_SEED)
    rows = [("kmeans", k, float(res.wss[k])) for k in ks if k in res.wss]
    pam_fits = MED.pam_many(feats, "cnes", Z, ks)
    labelers = (("pam", lambda k: pam_labels(feats, k, pam_fits[k])),
                ("clara", lambda k: clara_labels(feats, k)))
    for method, fn in labelers:
        for k in ks:
            lab = fn(k)
            w = KM.wss(feats.join(lab.select("cnes", "cluster"), "cnes"), Z, "cluster").first()["wss"]
            rows.append((method, k, float(w)))
    return spark.createDataFrame(rows, "method string, k int, wss double")


def dbscan_labels(feats: DataFrame) -> DataFrame:
    return DEN.dbscan(feats, "cnes", Z, DBSCAN_EPS, DBSCAN_MIN_PTS)


def dbscan_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Density clusters and noise (cluster 0), radius 1.18, at least four neighbours."""
    return _save(spark, study_dbscan_labels(spark, base), base, "dbscan_labels")


def knn_distance_curve(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """Sorted distance of each facility to its k-th nearest other facility."""
    d = PAIRS.knn_distances(features_table(spark, base), "cnes", Z, k)
    ranked = RK.global_rank(d.withColumnRenamed("id", "cnes"), "dist", "cnes")
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "cnes", "dist")


def divisive_labels(feats: DataFrame, method: str = "splinter", ks: list[int] = DIVISIVE_KS) -> DataFrame:
    """Divisive cuts ``(cnes, k, cluster)``, clusters of each k numbered by smallest cnes."""
    raw = DIV.divisive(feats, "cnes", Z, max(ks), method).where(F.col("k").isin(ks))
    return KM.number_by_smallest_id(raw, "cnes", "cluster", by=["k"]).select(
        "cnes", F.col("k").cast("int").alias("k"), F.col("cluster").cast("int").alias("cluster"))


def divisive_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Divisive hierarchy of the 2020 facilities cut into 3 to 8 clusters."""
    return _save(spark, divisive_labels(features_table(spark, base)), base, "divisive_labels")


def divisive_cut_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Size of each cluster of the divisive cuts at 3 to 8 clusters."""
    return divisive_clusters(spark, base).groupBy("k", "cluster").agg(
        F.count(F.lit(1)).alias("size"))


def divisive_two_means(spark: SparkSession, base: str) -> DataFrame:
    """Divisive cuts at 3 to 8 clusters where each split is a 2-means fit (linear time)."""
    return _save(spark, divisive_labels(features_table(spark, base), "two_means"), base,
                 "divisive_two_means_labels")


def _long(labels: DataFrame, model: str) -> DataFrame:
    return labels.select(F.lit(model).alias("model"), F.col("cnes").alias("id"),
                         F.col("cluster").cast("int").alias("cluster"))


def _index_inputs(spark: SparkSession, base: str, k: int = INDEX_K):
    feats = features_table(spark, base).cache()
    cut = divisive_labels(feats, ks=[k])
    return feats, _long(cut, f"diana_{k}")


def davies_bouldin_index(spark: SparkSession, base: str) -> DataFrame:
    """Davies-Bouldin index of the divisive four-cluster cut (lower is better)."""
    feats, lab = _index_inputs(spark, base)
    return VAL.davies_bouldin(feats, "cnes", Z, lab).select(F.lit(INDEX_K).alias("k"), "db")


def dunn_index(spark: SparkSession, base: str) -> DataFrame:
    """Dunn index of the divisive four-cluster cut (higher is better)."""
    feats, lab = _index_inputs(spark, base)
    return VAL.dunn(feats, "cnes", Z, lab, [f"diana_{INDEX_K}"]).select(
        F.lit(INDEX_K).alias("k"), "dunn")


def silhouette_index(spark: SparkSession, base: str) -> DataFrame:
    """Mean silhouette width of the divisive four-cluster cut, unsquared distances."""
    feats, lab = _index_inputs(spark, base)
    return VAL.silhouette(feats, "cnes", Z, lab, [f"diana_{INDEX_K}"]).select(
        F.lit(INDEX_K).alias("k"), "silhouette")


def silhouette_sampled(spark: SparkSession, base: str, sample_size: int = 10000) -> DataFrame:
    """Silhouette of the divisive four-cluster cut estimated from sampled query facilities."""
    feats, lab = _index_inputs(spark, base)
    return VAL.sampled_silhouette(feats, "cnes", Z, lab, f"diana_{INDEX_K}", sample_size).select(
        F.lit(INDEX_K).alias("k"), F.col("n_sampled").cast("bigint").alias("n_sampled"), "silhouette")


def compare_clusterings(spark: SparkSession, base: str) -> DataFrame:
    """Davies-Bouldin, Dunn and silhouette of ten labellings of the 2020 facilities."""
    feats = features_table(spark, base).cache()
    div = divisive_labels(feats).cache()
    labs = [_long(study_kmeans_labels(spark, base), "kmeans"), _long(pam_labels(feats), "pam"),
            _long(clara_labels(feats), "clara"), _long(study_dbscan_labels(spark, base), "dbscan")]
    labs += [_long(div.where(F.col("k") == k), f"diana_{k}") for k in DIVISIVE_KS]
    lab = labs[0]
    for x in labs[1:]:
        lab = lab.unionByName(x)
    lab = lab.where(F.col("cluster") != 0).checkpoint()
    models = ["kmeans", "pam", "clara", "dbscan"] + [f"diana_{k}" for k in DIVISIVE_KS]
    counts = lab.groupBy("model").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_distinct("cluster").cast("int").alias("k"))
    # Every model keeps its row; one that labelled no facility (all noise) has n = 0.
    every = spark.createDataFrame([(m,) for m in models], "model string")
    counts = every.join(counts, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("k", F.lit(0)).cast("int").alias("k"))
    db = VAL.davies_bouldin(feats, "cnes", Z, lab)
    pair = VAL.dunn_and_silhouette(feats, "cnes", Z, lab, models).drop("n")
    return (counts.join(db, "model", "left").join(pair, "model", "left")
            .select("model", "n", "k", "db", "dunn", "silhouette"))


def project_clusters(spark: SparkSession, base: str) -> DataFrame:
    """First two principal components of each facility, with its k-means cluster."""
    feats = features_table(spark, base)
    labels = study_kmeans_labels(spark, base)
    proj = PCA.project(feats, Z, 2)
    return proj.join(labels, "cnes").select("cnes", "cluster", "pc1", "pc2", "var1", "var2")


TREE_FEATURES = ["share_espontaneo_pct", "share_eletivo_pct", "share_consprenat_menor_6_pct",
                 "gini", "idhm"]
TREE_NAMES = ["share_espontaneo (%)", "share_eletivo (%)", "share_consprenat_menor_6 (%)",
              "gini", "idhm"]


def _tree_frame(spark: SparkSession, base: str, max_depth: int, max_thresholds: int | None):
    feats = features_table(spark, base)
    labels = study_kmeans_labels(spark, base)
    rows = feats.join(labels, "cnes").select(
        "cnes", "cluster",
        (F.col("share_espontaneo") * 100).alias("share_espontaneo_pct"),
        (F.col("share_eletivo") * 100).alias("share_eletivo_pct"),
        (F.col("share_consprenat_menor_6") * 100).alias("share_consprenat_menor_6_pct"),
        "gini", "idhm").cache()
    path = scratch_path(spark, f"cluster_tree-{P.panel_slug(base)}")
    TREE.fit_tree(rows, TREE_FEATURES, "cluster", path, max_depth=max_depth, max_thresholds=max_thresholds)
    pruned = scratch_path(spark, f"cluster_tree_pruned-{P.panel_slug(base)}")
    TREE.save_tree(spark, TREE.prune(TREE.read_nodes(spark, path, KMEANS_K)), pruned)
    root = TREE.load_tree(spark, pruned)
    leafed = rows.withColumn("leaf", TREE.leaf_expression(root, TREE_FEATURES))
    counts = leafed.groupBy("leaf", "cluster").agg(F.count(F.lit(1)).alias("c"))
    from pyspark.sql.window import Window
    w = Window.partitionBy("leaf").orderBy(F.col("c").desc(), F.col("cluster"))
    pred = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "leaf", F.col("cluster").alias("predicted"))
    return root, leafed, counts, pred


def explain_clusters(spark: SparkSession, base: str, max_depth: int = 30,
                     max_thresholds: int | None = None) -> DataFrame:
    """Tree predicting each facility's k-means cluster from five unscaled variables.

    ``max_depth`` is the number of splits above a leaf, 30 at most. Every threshold of a variable
    is tried unless ``max_thresholds`` says how many; fewer are faster on large tables.
    """
    _, leafed, _, pred = _tree_frame(spark, base, max_depth, max_thresholds)
    return leafed.join(pred, "leaf").select("cnes", "cluster", F.col("leaf").cast("int"),
                                            F.col("predicted").cast("int"))


def tree_rules(spark: SparkSession, base: str, max_depth: int = 30,
               max_thresholds: int | None = None) -> DataFrame:
    """Per leaf: conditions, predicted cluster, class shares and share of rows.

    ``max_depth`` and ``max_thresholds`` are those of :func:`explain_clusters`.
    """
    root, leafed, counts, pred = _tree_frame(spark, base, max_depth, max_thresholds)
    rules = spark.createDataFrame([(lf.leaf_id, TREE.rule_text(lf, TREE_NAMES)) for lf in TREE.leaves(root)],
                                  "leaf int, rule string")
    total = leafed.count()
    per = counts.groupBy("leaf").agg(
        F.sum("c").alias("n"),
        F.array(*[F.sum(F.when(F.col("cluster") == c, F.col("c")).otherwise(0)) for c in
                  range(1, KMEANS_K + 1)]).alias("_cc"))
    per = per.select("leaf", "n", F.transform("_cc", lambda v: v / F.col("n")).alias("class_probs"),
                     (F.col("n") / F.lit(total)).alias("share_rows"))
    return (rules.join(per, "leaf").join(pred, "leaf")
            .select("leaf", "rule", F.col("predicted").cast("int"), F.col("n").cast("bigint"),
                    "class_probs", "share_rows"))


def _dbscan_with_features(spark: SparkSession, base: str) -> DataFrame:
    feats = features_table(spark, base).cache()
    return feats.join(study_dbscan_labels(spark, base).select("cnes", "cluster"), "cnes")


def rank_sum_test(spark: SparkSession, base: str) -> DataFrame:
    """Rank-sum test of density clusters 1 and 2 on five facility variables."""
    return INF.rank_sum_test(_dbscan_with_features(spark, base), "cluster", 1, 2,
                             specs.PROFILE_VARIABLES)


def welch_test(spark: SparkSession, base: str) -> DataFrame:
    """Welch t test of density clusters 1 and 2 on five facility variables."""
    return INF.welch_test(_dbscan_with_features(spark, base), "cluster", 1, 2,
                          specs.PROFILE_VARIABLES)


def _means(df: DataFrame, method: str) -> DataFrame:
    return df.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(v).alias(f"mean_{v.replace('share_', '')}") for v in specs.PROFILE_VARIABLES]
    ).select(F.lit(method).alias("method"), "*")


def cluster_means(spark: SparkSession, base: str) -> DataFrame:
    """Facilities and unweighted means of five variables per method and cluster."""
    feats = features_table(spark, base).cache()
    parts = []
    for method, lab in (("kmeans", study_kmeans_labels(spark, base)), ("pam", pam_labels(feats)),
                        ("clara", clara_labels(feats)), ("dbscan", study_dbscan_labels(spark, base))):
        j = feats.join(lab.select("cnes", "cluster"), "cnes").where(F.col("cluster") != 0)
        parts.append(_means(j, method))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("method", F.col("cluster").cast("int"), "n", "mean_espontaneo", "mean_eletivo",
                      "mean_consprenat_menor_6", "mean_gini", "mean_idhm")


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Facilities per density cluster (noise as 0) and a total row with NULL cluster."""
    lab = study_dbscan_labels(spark, base).cache()
    per = lab.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("n"))
    tot = lab.agg(F.count(F.lit(1)).alias("n")).select(F.lit(None).cast("int").alias("cluster"), "n")
    return per.unionByName(tot)


DESCRIBE_VARIABLES = ["n_cnes", *specs.PROFILE_VARIABLES]


def _describe(df: DataFrame, by: str) -> DataFrame:
    long = df.select(F.col(by).cast("int").alias("cluster"), F.stack(
        F.lit(len(DESCRIBE_VARIABLES)), *[x for v in DESCRIBE_VARIABLES for x in (F.lit(v), F.col(v))]
    ).alias("variable", "value"))
    mom = long.groupBy("cluster", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"), F.max("value").alias("max"))
    med = RK.quantiles(long, ["cluster", "variable"], "value", [0.5], ["median"]).drop("n")
    return mom.join(med, ["cluster", "variable"]).select(
        "cluster", "variable", "n", "mean", "sd", "min", "median", "max")


def describe_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Per density cluster (noise included) and variable: mean, sd, min, median, max."""
    return _describe(_dbscan_with_features(spark, base), "cluster")


def summary_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """One row per variable; per density cluster, its five statistics rounded to 3 places."""
    d = _describe(_dbscan_with_features(spark, base), "cluster").cache()
    labels = sorted(r["cluster"] for r in d.select("cluster").distinct().collect())
    stats = ["mean", "sd", "min", "median", "max"]
    aggs = [F.round(F.max(F.when(F.col("cluster") == c, F.col(s))), 3).cast("double").alias(f"{c}_{s}")
            for c in labels for s in stats]
    return d.groupBy("variable").agg(*aggs)


def _kmeans_rows(spark: SparkSession, base: str) -> DataFrame:
    feats = features_table(spark, base).cache()
    return feats.join(study_kmeans_labels(spark, base), "cnes")


def pooled_rates_by_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Per k-means cluster: births and pooled preterm rates (ratio of sums)."""
    lab = _kmeans_rows(spark, base).select("cnes", "cluster")
    rows = kept_panel_rows(spark, base).join(lab, "cnes")
    agg = rows.groupBy("cluster").agg(
        F.sum("n_cnes").alias("births"),
        F.try_divide(F.sum("tipopremat_espontaneo").cast("double"), F.sum("n_cnes")).alias("rate_espontaneo"),
        F.try_divide(F.sum("tipopremat_eletivo").cast("double"), F.sum("n_cnes")).alias("rate_eletivo"))
    return agg.withColumn("ratio", F.try_divide(F.col("rate_espontaneo"), F.col("rate_eletivo")))


def cluster_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of five variables within each k-means cluster."""
    rows = _kmeans_rows(spark, base)
    long = rows.select("cluster", F.stack(
        F.lit(len(specs.PROFILE_VARIABLES)),
        *[x for v in specs.PROFILE_VARIABLES for x in (F.lit(v), F.col(v))]).alias("variable", "value"))
    return RK.box_stats(long, ["cluster", "variable"], "value")


def select_clusters(spark: SparkSession, base: str, noise: str = "relabel",
                    only: list[int] | None = None) -> DataFrame:
    """Density labels for reports: noise as ``Outlier`` (or dropped), or ``only`` some clusters (0: noise)."""
    df = _dbscan_with_features(spark, base)
    if only is not None:
        df = df.where(F.col("cluster").isin(list(only)))
    if noise == "drop":
        df = df.where(F.col("cluster") != 0)
    grupo = F.when(F.col("cluster") == 0, F.lit("Outlier")).otherwise(F.col("cluster").cast("string"))
    return df.select("cnes", grupo.alias("grupo"), *specs.PROFILE_VARIABLES)


def _export_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = _kmeans_rows(spark, base)
    panel = kept_panel_rows(spark, base).select("cnes", "nome_uf", "nome_mun", "cod_mun",
                                                "tipo_cnes", "vinc_sus")
    return rows.join(panel, "cnes").select(
        "nome_uf", "nome_mun", "cod_mun", "cnes", "tipo_cnes", F.col("vinc_sus").cast("int"),
        *specs.RAW_FEATURES, F.col("cluster").cast("int"))


def cluster_export(spark: SparkSession, base: str) -> DataFrame:
    """Facility labels with names, class, link and raw features, also written as CSV."""
    out = _save(spark, _export_rows(spark, base), base, "cluster_export_table")
    write_delimited(out, output_path(spark, "exports", "cluster_export", P.panel_slug(base)), sep=",")
    return out


def municipal_cluster_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per municipality with clustered facilities: codes, names and facilities per cluster."""
    ex = _export_rows(spark, base)
    dim = P.dimension(spark, base).select("cod_mun", F.col("codigo_municipio_completo").alias("codigo_mun"),
                                          F.col("nome_mun").alias("_nm"), F.col("nome_uf").alias("_nu"))
    per = ex.groupBy("cod_mun").agg(
        F.first("nome_mun").alias("nome_mun"), F.first("nome_uf").alias("nome_uf"),
        F.count(F.lit(1)).alias("n_facilities"),
        *[F.count_if(F.col("cluster") == c).alias(f"n_cluster_{c}") for c in range(1, KMEANS_K + 1)])
    j = per.join(dim, "cod_mun", "left")
    return j.select("cod_mun", "codigo_mun", F.coalesce("_nm", "nome_mun").alias("nome_mun"),
                    F.coalesce("_nu", "nome_uf").alias("nome_uf"), "n_facilities",
                    *[f"n_cluster_{c}" for c in range(1, KMEANS_K + 1)])


def cluster_map_layer(spark: SparkSession, base: str) -> DataFrame:
    """Every municipal polygon with its clustered facilities per cluster and dominant cluster."""
    return map_layer(_export_rows(spark, base), read_table(spark, base, "municipal_boundaries"))


def map_layer(clustered: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``boundaries`` with the facilities of ``clustered`` (``cod_mun, cluster``) per cluster and the dominant one."""
    per = clustered.groupBy("cod_mun").agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.array(*[F.count_if(F.col("cluster") == c) for c in range(1, KMEANS_K + 1)]).alias("counts"))
    bnd = boundaries.select(
        "code_muni", "geom", F.substring("code_muni", 1, 6).alias("cod_mun"))
    j = bnd.join(per, "cod_mun", "left")
    counts = F.coalesce(F.col("counts"), F.array(*[F.lit(0).cast("bigint")] * KMEANS_K))
    best = F.array_max(F.transform(counts, lambda v, i: F.struct(v.alias("v"), (-i).alias("neg"))))
    dominant = F.when(F.coalesce(F.col("n_facilities"), F.lit(0)) > 0, (-best["neg"] + 1).cast("int"))
    return j.select("code_muni", "geom",
                    F.coalesce(F.col("n_facilities"), F.lit(0)).cast("bigint").alias("n_facilities"),
                    counts.alias("counts"), dominant.alias("dominant"))
