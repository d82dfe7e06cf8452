"""Clustering operators against brute-force NumPy answers on generated points."""

from __future__ import annotations

import numpy as np
import pytest

from natalis.cluster import density, divisive, kmeans, medoids, pairs, validity

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0, 0, 0], [4, 4, 0], [0, 5, 5]])
    x = np.vstack([c + rng.normal(scale=1.0, size=(70, 3)) for c in centres])
    x = np.vstack([x, x[:3]])  # exact duplicates, made up to exercise ties at distance 0
    ids = [f"f{i:04d}" for i in range(len(x))]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in zip(ids, x)],
                               "id string, a double, b double, c double").cache()
    return df, np.array(ids), x


def _dist(x):
    return np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))


def test_kmeans_is_a_fixed_point_and_near_best(blobs):
    df, ids, x = blobs
    res = kmeans.fit_many(df, "id", COLS, [3], restarts=25, seed=5)
    c = res.centers[3]
    lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
    means = np.array([x[lab == j].mean(axis=0) for j in range(3)])
    assert np.allclose(means, c, atol=1e-9)
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(25):
        cc = x[rng.choice(len(x), 3, replace=False)]
        for _ in range(100):
            a = np.argmin(((x[:, None, :] - cc[None]) ** 2).sum(-1), axis=1)
            cc = np.array([x[a == j].mean(axis=0) if (a == j).any() else cc[j] for j in range(3)])
        best = min(best, ((x - cc[a]) ** 2).sum())
    assert res.wss[3] <= best * 1.01


def test_pam_no_improving_swap(blobs):
    df, ids, x = blobs
    med_ids, _, cost = medoids.pam(df, "id", COLS, 3, block_rows=64)
    d = _dist(x)
    m = [int(np.where(ids == i)[0][0]) for i in med_ids]
    assert cost == pytest.approx(d[:, m].min(axis=1).sum())
    for i in range(3):
        for h in range(len(x)):
            if h in m:
                continue
            trial = m[:i] + [h] + m[i + 1:]
            assert d[:, trial].min(axis=1).sum() >= cost * (1 - 1e-9)


def test_pam_for_several_k_matches_single_fits(blobs):
    df, _, _ = blobs
    many = medoids.pam_many(df, "id", COLS, [2, 4], block_rows=64)
    for k in (2, 4):
        ids, _, cost = medoids.pam(df, "id", COLS, k, block_rows=64)
        assert many[k][0] == ids and many[k][2] == pytest.approx(cost)


def test_swaps_of_several_k_share_their_passes(blobs, monkeypatch):
    """Each pass compares all pairs of points, so their number must not grow with the number of k."""
    df, _, _ = blobs
    passes, one = [], medoids._swap_pass
    monkeypatch.setattr(medoids, "_swap_pass", lambda *a: passes.append(1) or one(*a))
    alone = []
    for k in (2, 3, 4):
        medoids.pam(df, "id", COLS, k)
        alone.append(len(passes))
        passes.clear()
    medoids.pam_many(df, "id", COLS, [2, 3, 4])
    assert len(passes) == max(alone)


def test_many_models_over_one_small_file_make_several_tasks(spark, monkeypatch):
    df = spark.range(2000).selectExpr("cast(id as string) id", "rand(1) a", "rand(2) b").coalesce(1)
    tasks, one = set(), kmeans._lloyd_pass
    monkeypatch.setattr(kmeans, "_lloyd_pass", lambda pts, *a: tasks.add(pts.rdd.getNumPartitions()) or one(pts, *a))
    kmeans.fit_many(df, "id", ["a", "b"], [2], restarts=300)
    assert min(tasks) > 1


def test_clara_cost_is_the_full_table_cost_of_its_medoids(blobs):
    df, ids, x = blobs
    med_ids, coords, cost = medoids.clara(df, "id", COLS, 3, samples=4, seed=5)
    rows = [int(np.where(ids == i)[0][0]) for i in med_ids]
    assert np.allclose(coords, x[rows])
    assert cost == pytest.approx(_dist(x)[:, rows].min(axis=1).sum())
    sets = [x[rows], x[rows[::-1]], x[:3]]
    assert medoids.total_costs(df, COLS, sets) == pytest.approx(
        [_dist(x)[:, rows].min(axis=1).sum()] * 2 + [_dist(x)[:, [0, 1, 2]].min(axis=1).sum()])


def test_knn_matches_brute_force(blobs):
    df, ids, x = blobs
    got = {r["id"]: r["dist"] for r in pairs.knn_distances(df, "id", COLS, 2, block_rows=50).collect()}
    d = _dist(x)
    np.fill_diagonal(d, np.inf)
    want = np.sort(d, axis=1)[:, 1]
    for i, w in zip(ids, want):
        assert got[i] == pytest.approx(w)


def test_dbscan_matches_brute_force(blobs):
    df, ids, x = blobs
    eps, min_pts = 1.0, 4
    out = {r["id"]: r for r in density.dbscan(df, "id", COLS, eps, min_pts).collect()}
    d = _dist(x)
    near = d <= eps
    core = near.sum(axis=1) >= min_pts
    for i, idx in zip(ids, range(len(x))):
        assert out[i]["n_neighbours"] == near[idx].sum()
        assert out[i]["is_core"] == core[idx]
    # Core components by union-find on the brute-force graph.
    parent = list(range(len(x)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for a in range(len(x)):
        for b in range(len(x)):
            if core[a] and core[b] and near[a, b]:
                parent[find(a)] = find(b)
    comps = {}
    for a in np.where(core)[0]:
        comps.setdefault(find(a), set()).add(ids[a])
    got = {}
    for i, r in out.items():
        if r["is_core"]:
            got.setdefault(r["cluster"], set()).add(i)
    assert sorted(map(sorted, comps.values())) == sorted(map(sorted, got.values()))
    firsts = sorted(min(s) for s in comps.values())
    assert [out[f]["cluster"] for f in firsts] == list(range(1, len(firsts) + 1))
    for a in range(len(x)):
        r = out[ids[a]]
        if not core[a]:
            if (near[a] & core).any():
                core_nbrs = {out[ids[b]]["cluster"] for b in np.where(near[a] & core)[0]}
                assert r["cluster"] in core_nbrs
            else:
                assert r["cluster"] == 0


def test_silhouette_and_dunn_match_brute_force(spark, blobs):
    df, ids, x = blobs
    lab = np.repeat([1, 2, 3], 70).tolist() + [1, 1, 1]
    labelled = spark.createDataFrame([("m", i, int(c)) for i, c in zip(ids, lab)],
                                     "model string, id string, cluster int")
    si = validity.silhouette(df, "id", COLS, labelled, ["m"]).first()["silhouette"]
    du = validity.dunn(df, "id", COLS, labelled, ["m"]).first()["dunn"]
    d = _dist(x)
    lab = np.array(lab)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert si == pytest.approx(np.mean(s))
    same = lab[:, None] == lab[None, :]
    np.fill_diagonal(same, False)
    diff = lab[:, None] != lab[None, :]
    assert du == pytest.approx(d[diff].min() / d[same].max())


def test_divisive_cuts_are_nested(blobs):
    df, ids, x = blobs
    out = divisive.divisive(df, "id", COLS, max_k=5).collect()
    by_k = {}
    for r in out:
        by_k.setdefault(r["k"], {})[r["id"]] = r["cluster"]
    assert sorted(by_k) == [1, 2, 3, 4, 5]
    for k in range(2, 6):
        assert len(set(by_k[k].values())) == k
        parent_of = {}
        for i, c in by_k[k].items():
            parent_of.setdefault(c, set()).add(by_k[k - 1][i])
        assert all(len(p) == 1 for p in parent_of.values())


def _splinter_group(x, ids):
    """The splinter group by the plain rule, all distances at hand."""
    d, rest, group = _dist(x), list(range(len(x))), []
    while len(rest) > 1:
        gap = [d[i, rest].sum() / (len(rest) - 1) - (d[i, group].mean() if group else 0) for i in rest]
        best = min(range(len(rest)), key=lambda j: (-gap[j], ids[rest[j]]))
        if group and gap[best] <= 0:
            break
        group.append(rest.pop(best))
    return set(ids[group])


@pytest.mark.parametrize("shortlist", [7, 60, 512])
def test_splinter_group_equals_brute_force(blobs, shortlist):
    df, ids, x = blobs
    got = divisive.splinter_split(df, COLS, shortlist).where("side = 1").collect()
    assert {r["id"] for r in got} == _splinter_group(x, ids)


def test_two_means_divisive_is_nested(blobs):
    df, ids, x = blobs
    out = divisive.divisive(df, "id", COLS, max_k=4, method="two_means").collect()
    by_k = {}
    for r in out:
        by_k.setdefault(r["k"], {})[r["id"]] = r["cluster"]
    for k in range(2, 5):
        assert len(set(by_k[k].values())) == k


def test_shared_pair_pass_matches_separate_indices(spark, blobs):
    """One distance pass gives the same Dunn and silhouette as the separate passes."""
    df, ids, _ = blobs
    a = np.repeat([1, 2, 3], 70).tolist() + [1, 1, 1]
    b = [(i % 4) for i in range(len(ids))]  # label 0 is noise and is left out
    rows = [("m", i, int(c)) for i, c in zip(ids, a)] + [("n", i, int(c)) for i, c in zip(ids, b)]
    labelled = spark.createDataFrame(rows, "model string, id string, cluster int")
    both = {r["model"]: r for r in validity.dunn_and_silhouette(df, "id", COLS, labelled, ["m", "n"]).collect()}
    si = {r["model"]: r for r in validity.silhouette(df, "id", COLS, labelled, ["m", "n"]).collect()}
    du = {r["model"]: r["dunn"] for r in validity.dunn(df, "id", COLS, labelled, ["m", "n"]).collect()}
    for m in ("m", "n"):
        assert both[m]["dunn"] == pytest.approx(du[m])
        assert both[m]["silhouette"] == pytest.approx(si[m]["silhouette"])
        assert both[m]["n"] == si[m]["n"]


def test_two_means_leaves_equal_points_together(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), ("d", 5.0), ("e", 9.0)], "id string, v double")
    out = divisive.divisive(df, "id", ["v"], max_k=5, method="two_means").collect()
    assert {r["k"] for r in out} == {1, 2, 3}
    last = {r["id"]: r["cluster"] for r in out if r["k"] == 3}
    assert last["a"] == last["b"] == last["c"] and len(set(last.values())) == 3


def test_dbscan_in_six_dimensions_with_repeated_points(spark):
    """Made-up points, many of them equal, so that whole cells are core."""
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(0, 0.6, (60, 6)), rng.normal(2.5, 0.4, (40, 6)), np.repeat(rng.normal(-3, 1, (3, 6)), 12, axis=0)])
    cols = list("abcdef")
    df = spark.createDataFrame([(f"{i:03d}", *map(float, p)) for i, p in enumerate(x)], ["id", *cols]).repartition(3)
    out = {int(r["id"]): r for r in density.dbscan(df, "id", cols, 1.18, 4).collect()}
    near = _dist(x) <= 1.18
    core = near.sum(axis=1) >= 4
    label = np.where(core, np.arange(len(x)), len(x))
    while True:  # smallest core point reached
        new = np.array([min(label[near[i] & core]) if core[i] else len(x) for i in range(len(x))])
        if (new == label).all():
            break
        label = new
    number = {first: k for k, first in enumerate(sorted(set(label[core])), 1)}
    for i in range(len(x)):
        assert (out[i]["n_neighbours"], out[i]["is_core"]) == (near[i].sum(), core[i])
        near_core = np.flatnonzero(near[i] & core)
        expected = number[label[i]] if core[i] else number[label[near_core[0]]] if len(near_core) else 0
        assert out[i]["cluster"] == expected


@pytest.fixture(scope="module")
def islands(spark):
    """3,000 points in 30 far-apart groups, with repeated points."""
    rng = np.random.default_rng(11)
    x = np.repeat(rng.uniform(-100, 100, (30, 3)), 100, axis=0) + rng.normal(size=(3000, 3))
    x[::10] = x[0]
    rows = [(f"p{i:04d}", *map(float, p), i // 100 % 4 + 1, 1 if i < 5 else None) for i, p in enumerate(x)]
    return x, spark.createDataFrame(rows, "id string, a double, b double, c double, m int, few int").checkpoint()


def test_neighbours_in_skipped_blocks_are_none(islands):
    x, points = islands
    d = _dist(x)
    np.fill_diagonal(d, np.inf)
    want = np.sort(d, axis=1)[:, 2]
    got = {r["id"]: r["dist"] for r in pairs.knn_distances(points, "id", ["a", "b", "c"], k=3, block_rows=50).collect()}
    assert len(got) == len(x)
    assert np.allclose([got[f"p{i:04d}"] for i in range(len(x))], want)
    blocks, nb = pairs.compact_blocks(points, "id", ["a", "b", "c"], block_rows=50, k=3)
    assert pairs.neighbour_pairs(blocks, nb).count() < blocks.count() ** 2 / 3


def test_extremes_in_skipped_blocks_are_none(islands):
    x, points = islands
    d, label = _dist(x), np.arange(len(x)) // 100 % 4
    equal = label[:, None] == label[None, :]
    got = {r["model"]: r for r in pairs.cluster_extremes(points, "id", ["a", "b", "c"], ["m", "few"], block_rows=50).collect()}
    assert got[0]["min_between"] == pytest.approx(d[~equal].min())
    assert got[0]["max_within"] == pytest.approx(d[equal].max())
    assert got[1]["min_between"] is None and got[1]["max_within"] == pytest.approx(d[:5, :5].max())
    members = points.selectExpr("id", "a", "b", "c", "0 as model", "m as cluster")
    blocks, nb = pairs.compact_blocks(members, "id", ["a", "b", "c"], ["model", "cluster"], block_rows=50)
    n = blocks.count()
    assert pairs.extreme_pairs(blocks, nb).count() < n * (n + 1) / 2 / 2
