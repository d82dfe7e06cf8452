"""Operators on small hand-built inputs with answers known from their definitions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalis.cluster import density, divisive, kmeans, medoids, pairs, projection, validity
from natalis.cluster.features import standardize
from natalis.operators import inference, ranks

NINE = [(1, 0, 0), (2, 1, 0), (3, 0, 2), (4, 2, 3), (5, 8, 8), (6, 9, 8), (7, 8, 10), (8, 11, 9),
        (9, 20, 0)]
L = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 2, 8: 2, 9: 3}


@pytest.fixture(scope="module")
def nine(spark):
    return spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, x, y in NINE],
                                 "id string, x double, y double").cache()


def _labelled(spark, labels, model="m"):
    return spark.createDataFrame([(model, f"p{i}", c) for i, c in labels.items()],
                                 "model string, id string, cluster int")


def test_standardize_uses_sample_sd(nine):
    z = standardize(nine, ["x", "y"], ["zx", "zy"]).agg(
        F.avg("zx"), F.stddev_samp("zx"), F.avg("zy"), F.stddev_samp("zy")).first()
    assert abs(z[0]) < 1e-12 and abs(z[1] - 1) < 1e-12 and abs(z[2]) < 1e-12 and abs(z[3] - 1) < 1e-12


def test_constant_feature_gives_null_z(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "x double")
    assert standardize(df, ["x"], ["z"]).where("z is not null").count() == 0


def test_kmeans_reaches_best_wss(nine):
    res = kmeans.fit_many(nine, "id", ["x", "y"], [1, 2, 3], restarts=10, seed=7)
    assert res.wss[1] == pytest.approx(492.444444, abs=1e-5)
    assert res.wss[2] == pytest.approx(176.3, abs=1e-6)
    assert res.wss[3] == pytest.approx(18.25, abs=1e-6)
    lab = kmeans.assign(nine, "id", ["x", "y"], res.centers[3]).collect()
    groups = {}
    for r in lab:
        groups.setdefault(r["cluster"], set()).add(int(r["id"][1:]))
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3, 4], [5, 6, 7, 8], [9]]


def test_pam_finds_optimal_medoids(nine):
    ids, _, cost = medoids.pam(nine, "id", ["x", "y"], 2)
    assert sorted(ids) == ["p2", "p6"]
    assert cost == pytest.approx(25.471952, abs=1e-6)
    ids3, _, cost3 = medoids.pam(nine, "id", ["x", "y"], 3)
    assert sorted(ids3) == ["p2", "p6", "p9"]
    assert cost3 == pytest.approx(11.870482, abs=1e-6)


def test_medoid_belongs_to_itself(nine):
    lab = medoids.assign_medoids(nine, "id", ["x", "y"], ["p2", "p6"],
                                 np.array([[1.0, 0.0], [9.0, 8.0]])).collect()
    by = {r["id"]: r for r in lab}
    assert by["p2"]["is_medoid"] and by["p2"]["cluster"] == 1
    assert by["p6"]["is_medoid"] and by["p6"]["cluster"] == 2


def test_splinter_splits_in_order(nine):
    out = divisive.divisive(nine, "id", ["x", "y"], max_k=4).collect()
    per_k = {}
    for r in out:
        per_k.setdefault(r["k"], {}).setdefault(r["cluster"], set()).add(int(r["id"][1:]))
    assert sorted(map(sorted, per_k[2].values())) == [[1, 2, 3, 4, 5, 6, 7, 8], [9]]
    assert sorted(map(sorted, per_k[3].values())) == [[1, 2, 3, 4], [5, 6, 7, 8], [9]]
    assert sorted(map(sorted, per_k[4].values())) == [[1, 2, 3], [4], [5, 6, 7, 8], [9]]


def test_splinter_diameters(nine):
    side = lambda n: nine.withColumn("side", (F.substring("id", 2, 1).cast("int") > n).cast("int"))
    for n, want in ((9, 20.099751), (8, 14.212670), (4, 3.605551)):
        assert divisive.diameters(side(n), ["x", "y"], "side")[0] == pytest.approx(want, abs=1e-6)


def test_knn_second_neighbour(nine):
    d = {r["id"]: r["dist"] for r in pairs.knn_distances(nine, "id", ["x", "y"], 2).collect()}
    want = [2, 2.236068, 2.236068, 3.162278, 2, 2.236068, 2.236068, 3.162278, 13.601471]
    for i, w in enumerate(want, start=1):
        assert d[f"p{i}"] == pytest.approx(w, abs=1e-6)


def test_knn_small_blocks_agree(nine):
    a = {r["id"]: r["dist"] for r in pairs.knn_distances(nine, "id", ["x", "y"], 2, block_rows=2).collect()}
    b = {r["id"]: r["dist"] for r in pairs.knn_distances(nine, "id", ["x", "y"], 2).collect()}
    assert a == pytest.approx(b)


def test_dbscan_two_clusters_and_noise(nine):
    out = {r["id"]: r for r in density.dbscan(nine, "id", ["x", "y"], eps=3.0, min_pts=4).collect()}
    assert out["p9"]["cluster"] == 0
    assert {out[f"p{i}"]["cluster"] for i in range(1, 5)} == {1}
    assert {out[f"p{i}"]["cluster"] for i in range(5, 9)} == {2}
    assert out["p3"]["is_core"] and out["p6"]["is_core"]


def test_connected_components_chain(spark):
    v = spark.createDataFrame([(str(i),) for i in range(10)], "id string")
    e = spark.createDataFrame([(str(i), str(i + 1)) for i in range(9) if i != 4], "src string, dst string")
    comp = {r["id"]: r["comp"] for r in density.connected_components(v, e).collect()}
    assert {comp[str(i)] for i in range(5)} == {"0"}
    assert {comp[str(i)] for i in range(5, 10)} == {"5"}


def test_validity_indices_on_known_labels(spark, nine):
    lab = _labelled(spark, L)
    db = validity.davies_bouldin(nine, "id", ["x", "y"], lab).first()["db"]
    du = validity.dunn(nine, "id", ["x", "y"], lab, ["m"]).first()["dunn"]
    si = validity.silhouette(nine, "id", ["x", "y"], lab, ["m"]).first()["silhouette"]
    assert db == pytest.approx(0.215658, abs=1e-6)
    assert du == pytest.approx(2.166174, abs=1e-6)
    assert si == pytest.approx(0.700833, abs=1e-6)


def test_validity_with_noise_left_out(spark, nine):
    lab = _labelled(spark, {**L, 9: 0})
    db = validity.davies_bouldin(nine, "id", ["x", "y"], lab).first()["db"]
    si = validity.silhouette(nine, "id", ["x", "y"], lab, ["m"]).first()["silhouette"]
    assert db == pytest.approx(0.270874, abs=1e-6)
    assert si == pytest.approx(0.788769, abs=1e-6)


def test_sampled_silhouette_exact_when_all_sampled(spark, nine):
    lab = _labelled(spark, L)
    r = validity.sampled_silhouette(nine, "id", ["x", "y"], lab, "m", sample_size=100).first()
    assert r["n_sampled"] == 9 and r["silhouette"] == pytest.approx(0.700833, abs=1e-6)


def test_pca_variance_explained(nine):
    z = standardize(nine, ["x", "y"], ["zx", "zy"])
    _, vals, vecs = projection.principal_axes(z, ["zx", "zy"])
    share = vals / vals.sum()
    assert share[0] == pytest.approx(0.631141, abs=1e-6)
    assert share[1] == pytest.approx(0.368859, abs=1e-6)
    for k in range(2):
        assert vecs[np.argmax(np.abs(vecs[:, k])), k] > 0


def test_box_stats_example(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 5, 100]], "g string, v double")
    r = ranks.box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((2.25, 3.5, 4.75))
    assert (r["lower"], r["upper"], r["n_outliers"]) == (1.0, 5.0, 1)


def test_quantiles_many_ranges_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=3000), 2)
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, v double")
    r = ranks.quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], range_values=20).first()
    assert (r["q10"], r["q50"], r["q90"]) == pytest.approx(tuple(np.quantile(vals, [0.1, 0.5, 0.9])))


def test_global_rank_breaks_ties(spark):
    df = spark.createDataFrame([("c", 1.0), ("a", 1.0), ("b", 0.5), ("d", 2.0)], "id string, d double")
    got = {r["id"]: r["rank"] for r in ranks.global_rank(df, "d", "id").collect()}
    assert got == {"b": 1, "a": 2, "c": 3, "d": 4}


def test_global_rank_of_text_matches_sorting(spark):
    """Text values are ranked, too; ranks equal a full sort."""
    rng = np.random.default_rng(5)
    ids = [f"{int(v):07d}" for v in rng.integers(0, 10**6, size=2500)]
    rows = [(f"r{i}", v) for i, v in enumerate(ids)] + [("z0", ""), ("z1", "0000000")]
    df = spark.createDataFrame(rows, "rid string, v string")
    got = {r["rid"]: r["rank"] for r in ranks.global_rank(df, "v", "rid").collect()}
    want = {rid: i + 1 for i, (v, rid) in enumerate(sorted((v, rid) for rid, v in rows))}
    assert got == want


def test_two_sample_tests_keep_a_row_per_variable(spark):
    """A missing group leaves every variable with zero counts and NULL statistics."""
    df = spark.createDataFrame([(1, 1.0, None), (1, 2.0, None), (3, 5.0, 1.0)], "g int, u double, v double")
    rs = {r["variable"]: r for r in inference.rank_sum_test(df, "g", 1, 2, ["u", "v"]).collect()}
    wt = {r["variable"]: r for r in inference.welch_test(df, "g", 1, 2, ["u", "v"]).collect()}
    assert set(rs) == set(wt) == {"u", "v"}
    assert (rs["u"]["n_a"], rs["u"]["n_b"], rs["u"]["w"], rs["u"]["p"]) == (2, 0, None, None)
    assert (rs["v"]["n_a"], rs["v"]["n_b"], rs["v"]["w"]) == (0, 0, None)
    assert (wt["u"]["n_a"], wt["u"]["n_b"], wt["u"]["t"], wt["u"]["p"]) == (2, 0, None, None)


def test_rank_sum_worked_case(spark):
    a, b = [1, 2, 2, 4, 5], [2, 5, 6, 7, 9, 10]
    df = spark.createDataFrame([(1, float(v)) for v in a] + [(2, float(v)) for v in b], "g int, v double")
    r = inference.rank_sum_test(df, "g", 1, 2, ["v"]).first()
    assert r["w"] == pytest.approx(3.5)
    assert r["z"] == pytest.approx(-2.031534, abs=1e-6)
    assert r["p"] == pytest.approx(0.042201, abs=1e-6)


def test_rank_sum_exact_without_ties(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (2, 4.0), (2, 5.0), (2, 6.0)], "g int, v double")
    r = inference.rank_sum_test(df, "g", 1, 2, ["v"]).first()
    assert r["w"] == 0 and r["z"] is None and r["p"] == pytest.approx(0.1)


def test_welch_worked_case(spark):
    a, b = [1, 2, 2, 4, 5], [2, 5, 6, 7, 9, 10]
    df = spark.createDataFrame([(1, float(v)) for v in a] + [(2, float(v)) for v in b], "g int, v double")
    r = inference.welch_test(df, "g", 1, 2, ["v"]).first()
    assert r["t"] == pytest.approx(-2.667930, abs=1e-6)
    assert r["df"] == pytest.approx(8.119031, abs=1e-6)
    assert r["p"] == pytest.approx(0.028087, abs=1e-6)
    assert r["ci_low"] == pytest.approx(-6.889923, abs=1e-6)
    assert r["ci_high"] == pytest.approx(-0.510077, abs=1e-6)


def test_t_distribution_helpers():
    assert inference.t_sf(0.0, 5) == pytest.approx(0.5)
    assert inference.t_quantile(0.975, 1e6) == pytest.approx(1.959964, abs=1e-4)
    assert inference.normal_sf(1.959964) == pytest.approx(0.025, abs=1e-6)
    assert math.isclose(inference.betainc(2, 3, 1.0), 1.0)


@pytest.mark.parametrize("range_values", [150, 100_000])
def test_quantiles_match_percentile(spark, range_values):
    rng = np.random.default_rng(5)
    vals = np.round(rng.exponential(size=2000), 3)
    df = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)],
                               "g string, v double")
    probs = [0.25, 0.5, 0.9]
    got = {r["g"]: r for r in ranks.quantiles(df, ["g"], "v", probs, ["a", "b", "c"], range_values).collect()}
    for g in "ab":
        own = [v for i, v in enumerate(vals) if (i % 3 > 0) == (g == "a")]
        assert got[g]["n"] == len(own)
        assert [got[g][c] for c in "abc"] == pytest.approx(list(np.quantile(own, probs)))


def test_global_rank_orders_ties(spark):
    rows = [(float(i % 3), f"k{i:04d}") for i in range(500)]
    got = ranks.global_rank(spark.createDataFrame(rows, "v double, k string"), "v", "k").collect()
    assert [(r["v"], r["k"]) for r in sorted(got, key=lambda r: r["rank"])] == sorted(rows)
    assert sorted(r["rank"] for r in got) == list(range(1, 501))


def test_clean_names_are_unique(spark):
    from natalis.operators.reshape import clean_names

    names = clean_names(spark.createDataFrame([(1, 2, 3)], ["a", "a_2", "a!"])).columns
    assert len(set(names)) == 3


def test_normalize_name_drops_combining_marks(spark):
    from natalis.functions.text import normalize_name

    df = spark.createDataFrame([("Sa\u0303o Joa\u0303o",), ("S\u00e3o Jo\u00e3o",)], ["n"])
    assert {r[0] for r in df.select(normalize_name(df.n)).collect()} == {"SAO JOAO"}


def test_stored_tree_and_its_rules_place_every_row_alike(spark, tmp_path):
    from natalis.cluster import tree

    # Classes part at values that six digits can't tell apart, and a third class within one side.
    rows = [(float(i % 7), 1 + (i % 2) * 1e-9, 1 + (i % 2) + (i % 2) * (i % 7 > 3)) for i in range(420)]
    df = spark.createDataFrame(rows, "a double, b double, label int")
    tree.fit_tree(df, ["a", "b"], "label", str(tmp_path / "grown"))
    root = tree.prune(tree.read_nodes(spark, str(tmp_path / "grown"), 3))
    tree.save_tree(spark, root, str(tmp_path / "pruned"))
    stored = tree.load_tree(spark, str(tmp_path / "pruned"))
    leaves = tree.leaves(stored)
    assert len(leaves) == 3 == len(tree.leaves(root))
    placed = df.withColumn("leaf", tree.leaf_expression(stored, ["a", "b"])).cache()
    assert placed.select("leaf", "label").distinct().count() == 3
    for leaf in leaves:
        rule = placed.where(tree.rule_text(leaf, ["a", "b"]))
        assert rule.where(f"leaf <> {leaf.leaf_id}").isEmpty() and rule.count() == leaf.n


def test_threshold_itself_goes_where_the_learner_sends_it(spark, tmp_path):
    from natalis.cluster import tree

    df = spark.createDataFrame([(float(i), 1 + (i >= 50)) for i in range(100)], "a double, label int")
    model = tree.fit_tree(df, ["a"], "label", str(tmp_path / "grown"))
    root = tree.prune(tree.read_nodes(spark, str(tmp_path / "grown"), 2))
    at = float(spark.read.parquet(str(tmp_path / "grown" / "data")).where("id = 0")
               .first()["split"]["leftCategoriesOrThreshold"][0])
    row = spark.createDataFrame([(at,)], "a double")
    assert row.select(tree.leaf_expression(root, ["a"])).first()[0] == 1 and model.depth == 1


def test_tree_tries_every_threshold_of_a_long_table(spark, tmp_path):
    from natalis.cluster import tree

    df = spark.createDataFrame([(float(i), 1 + (i >= 1000) + (i >= 2003)) for i in range(3000)], "a double, label int")
    tree.fit_tree(df, ["a"], "label", str(tmp_path / "grown"))
    root = tree.prune(tree.read_nodes(spark, str(tmp_path / "grown"), 3))
    assert [leaf.counts.tolist() for leaf in tree.leaves(root)] == [[1000, 0, 0], [0, 1003, 0], [0, 0, 997]]
