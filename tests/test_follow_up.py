"""Repair suggestions, cluster history and cluster stability against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalis import specs
from natalis.cluster.stability import draw_counts, stability
from natalis.cluster import kmeans as KM
from natalis.operators.link import suggest_matches
from natalis.plans import follow_up, segments


def edits(a, b):
    """Fewest single-character edits between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    """Made-up names of few letters, so that ties are common; some lack a name or a state."""
    rng = random.Random(4)
    name = lambda: "".join(rng.choice("ABC") for _ in range(rng.randint(1, 5)))
    dim = [(f"{i:06d}", rng.choice([name(), name(), name(), None]), rng.choice(["X", "Y", "Z", None])) for i in range(300)]
    socio = [(rng.choice([name(), name().lower(), f" {name()}-"]), rng.choice(["X", "x", "Y"])) for _ in range(120)]
    plain = lambda s: s.strip().replace("-", "").strip().upper()
    keys = {(plain(m), plain(s)) for m, s in socio}
    used = {(m, s) for _, m, s in dim}
    got = {r.cod_mun: (r.municipio, r.distance) for r in suggest_matches(
        spark.createDataFrame(dim, "cod_mun string, nome_mun string, nome_uf string"),
        spark.createDataFrame(socio, "municipio string, estado string")).collect()}
    expected = {}
    for code, m, s in dim:
        if (m, s) not in keys:
            found = min(((edits(m, plain(c)), plain(c), c) for c, t in socio if m and plain(t) == s and (plain(c), s) not in used),
                        default=(None,) * 3)
            expected[code] = (found[2], found[0])
    assert got == expected and len(expected) > 50


@pytest.fixture(scope="module")
def blobs(spark):
    """Four groups of made-up points, two of them close together."""
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(c, 0.7, (25, 2)) for c in ((0, 0), (2, 0), (9, 9), (0, 9))])
    ids = [f"{i:03d}" for i in range(len(x))]
    return x, spark.createDataFrame([(i, *map(float, p)) for i, p in zip(ids, x)], "id string, a double, b double").repartition(3)


def plain_kmeans(x, k, rng, starts=10):
    best = (np.inf, None)
    for _ in range(starts):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(50):
            a = ((x[:, None] - c[None]) ** 2).sum(2).argmin(1)
            c = np.array([x[a == j].mean(0) if (a == j).any() else x[rng.integers(len(x))] for j in range(k)])
        cost = ((x[:, None] - c[None]) ** 2).sum(2).min(1).sum()
        best = min(best, (cost, c), key=lambda t: t[0])
    return best[1]


def test_stability_is_near_a_plain_bootstrap(spark, blobs):
    x, df = blobs
    centres = KM.fit_many(df, "id", ["a", "b"], [4]).centers[4]
    old = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
    labels = KM.assign(df, "id", ["a", "b"], centres)
    got = {r.cluster: (r.n, r.stability) for r in stability(df, labels, "id", ["a", "b"], 4).collect()}
    rng, found = np.random.default_rng(8), {j: [] for j in range(4)}
    for _ in range(150):
        drawn = rng.integers(len(x), size=len(x))
        c, seen = plain_kmeans(x[drawn], 4, rng), np.unique(drawn)
        new = ((x[seen][:, None] - c[None]) ** 2).sum(2).argmin(1)
        for j in range(4):
            own = old[seen] == j
            if own.any():
                found[j].append(max((own & (new == i)).sum() / (own | (new == i)).sum() for i in range(4)))
    for j in range(4):
        assert got[j][0] == (old == j).sum() and abs(got[j][1] - np.mean(found[j])) < 0.1


def test_draws_add_up(blobs):
    _, df = blobs
    drawn = draw_counts(KM.prepare_points(df, "id", ["a", "b"]), 7, 1).collect()
    times = np.array([r.draws for r in drawn])
    assert times.shape == (100, 7) and (times.sum(0) == 100).all()
    assert 50 < (times[:, 0] > 0).sum() < 75  # about 63 of 100 points are in a resample


def test_resamples_with_too_few_points_are_drawn_again(spark):
    """Four places only: nine in ten resamples miss one of them."""
    df = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 5.0), ("d", 9.0)], "id string, v double")
    labels = df.select("id", F.ascii("id").alias("cluster"))
    got = stability(df, labels, "id", ["v"], 4, resamples=5, restarts=1).collect()
    assert len(got) == 4 and all(r.stability == 1 for r in got)
    with pytest.raises(ValueError):
        stability(df.where("v < 2"), labels, "id", ["v"], 4)


def test_an_emptied_cluster_starts_anew(spark):
    """Every start ends with all clusters in use, also where points lie together."""
    df = spark.createDataFrame([(str(i), float(i % 5) ** 3) for i in range(60)], "id string, v double")
    res = KM.fit_many(df, "id", ["v"], [5], restarts=20)
    assert sorted(res.centers[5].ravel().tolist()) == [0, 1, 8, 27, 64] and res.wss[5] == 0


def test_history_places_the_study_year_as_clustered(spark, data_dir):
    base = str(data_dir / "sf0.1")
    history = follow_up.facility_cluster_history(spark, base).cache()
    assert history.count() == history.select("cnes", "ano").distinct().count()
    labels = {r.cnes: r.cluster for r in segments.study_kmeans_labels(spark, base).collect()}
    z = {r.cnes: [r[c] for c in specs.Z_COLUMNS] for r in segments.features_table(spark, base).collect()}
    rows = {(r.cnes, r.ano): r for r in history.collect()}
    study = {c: r for (c, year), r in rows.items() if year == specs.STUDY_YEAR}
    assert {c: r.cluster for c, r in study.items()} == labels
    x = {c: np.array([r[f] for f in specs.Z_COLUMNS]) for c, r in study.items()}
    assert all(np.allclose(x[c], z[c]) for c in z)
    centres = {k: np.mean([x[c] for c in x if labels[c] == k], axis=0) for k in set(labels.values())}
    for (cnes, year), r in rows.items():
        away = {k: np.sqrt(((np.array([r[f] for f in specs.Z_COLUMNS]) - c) ** 2).sum()) for k, c in centres.items()}
        assert r.distance == pytest.approx(away[r.cluster]) and r.distance <= min(away.values()) + 1e-9
        earlier = [y for c, y in rows if c == cnes and y < year] if year > 2018 else None
        if earlier is not None:
            assert r.previous == (rows[cnes, max(earlier)].cluster if earlier else None)


def test_previous_looks_across_a_gap(spark):
    df = spark.createDataFrame([("a", 2014, 1), ("a", 2019, 2), ("a", 2020, 2), ("b", 2020, 3)], "cnes string, ano int, cluster int")
    got = {(r.cnes, r.ano): r.previous for r in follow_up.follow_clusters(df).collect()}
    assert got == {("a", 2014): None, ("a", 2019): 1, ("a", 2020): 2, ("b", 2020): None}
