"""Whole jobs on the small tables: laws the outputs must keep."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalis import specs
from natalis.plans import facility, loads, report, segments
from natalis.sources import births as B
from natalis.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_field_quality_adds_up(spark, odd):
    rows = loads.birth_field_quality(spark, odd).collect()
    per_year = {}
    for r in rows:
        assert r["n_missing"] + r["n_nulled"] + r["n_kept"] == r["n_rows"]
        per_year.setdefault(r["ano"], set()).add(r["n_rows"])
    assert all(len(v) == 1 for v in per_year.values())
    assert len(rows) == 22 * len(per_year)


def test_category_counts_never_exceed_totals(spark, odd):
    cat = facility.facility_category_counts(spark, odd)
    tot = facility.facility_year_totals(spark, odd)
    per = cat.groupBy("cod_mun", "cnes", "ano", "variable").agg(F.sum("n").alias("s"))
    bad = per.join(tot, ["cod_mun", "cnes", "ano"]).where(F.col("s") > F.col("n_cnes")).count()
    assert bad == 0


def test_panel_keeps_births(spark, base):
    panel = facility.build_facility_panel(spark, base)
    counts = facility.facility_preterm_counts(spark, base)
    assert len(panel.columns) == 69
    # Every facility-year appears at least once; births are not lost.
    keys = counts.select("cod_mun", "cnes", "ano").join(
        panel.select("cod_mun", "cnes", "ano").distinct(), ["cod_mun", "cnes", "ano"], "left_anti")
    assert keys.count() == 0


def test_ingest_is_idempotent_and_order_free(spark, odd):
    raw = read_table(spark, odd, "birth_records")
    path = tempfile.mkdtemp(prefix="natalis-ingest-") + "/births"
    years = sorted(r[0] for r in raw.select("ano").distinct().collect())
    # Load the newest delivery of each year first, then the older ones: nothing changes.
    newest = B.latest_loads(raw)
    B.ingest_birth_loads(spark, newest, path)
    first = spark.read.parquet(path).count()
    B.ingest_birth_loads(spark, raw.join(newest.select("source_file").distinct(), "source_file", "left_anti"), path)
    B.ingest_birth_loads(spark, raw, path)
    table = spark.read.parquet(path)
    assert table.count() == first == newest.count()
    assert sorted(r[0] for r in table.select("ano").distinct().collect()) == years


def test_births_are_written_without_a_sort(spark, odd):
    """Sorting whole births by year before the write would spill them to disk."""
    B.ingest_birth_loads(spark, read_table(spark, odd, "birth_records"), tempfile.mkdtemp(prefix="natalis-ingest-") + "/births")
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    write = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p][-1]
    assert "natalis-ingest-" in write and "Sort" not in write
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_kmeans_labels_are_nearest_means(spark, base):
    feats = segments.features_table(spark, base)
    lab = segments.kmeans_facilities(spark, base)
    rows = feats.join(lab, "cnes").collect()
    x = np.array([[r[c] for c in specs.Z_COLUMNS] for r in rows])
    c = np.array([r["cluster"] for r in rows])
    means = np.array([x[c == k].mean(axis=0) for k in sorted(set(c))])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), np.searchsorted(sorted(set(c)), c)]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert sorted(set(c)) == [1, 2, 3, 4]


def test_features_are_standardised(spark, odd):
    f = segments.features_table(spark, odd)
    stats = f.agg(*[F.avg(z).alias(f"m_{z}") for z in specs.Z_COLUMNS],
                  *[F.stddev_samp(z).alias(f"s_{z}") for z in specs.Z_COLUMNS]).first()
    for z in specs.Z_COLUMNS:
        if stats[f"s_{z}"] is not None:
            assert abs(stats[f"m_{z}"]) < 1e-9 and abs(stats[f"s_{z}"] - 1) < 1e-9
    assert f.select("cnes").distinct().count() == f.count()


def test_tree_rules_reproduce_leaves(spark, base):
    rules = segments.tree_rules(spark, base).collect()
    assert sum(r["share_rows"] for r in rules) == pytest.approx(1.0)
    for r in rules:
        assert sum(r["class_probs"]) == pytest.approx(1.0)
    expl = segments.explain_clusters(spark, base)
    assert expl.select("leaf").distinct().count() == len(rules)


def test_state_indicators_patch(spark, base):
    got = report.state_indicators(spark, base, patches={"MG": 0.5}).collect()
    panel = facility.core_panel_frame(spark, base).where("ano = 2020 and sigla_uf = 'MG'")
    names = {r["nome_uf"] for r in panel.select("nome_uf").distinct().collect()}
    for r in got:
        if r["nome_uf"] in names:
            assert r["idhm_estado"] == 0.5


def test_correlation_screen_matches_dense_computation(spark, odd):
    got = {(r["variable"], r["level"], r["outcome"]): r for r in report.correlation_screen(spark, odd).collect()}
    cat = facility.facility_category_counts(spark, odd).where("ano = 2020").toPandas()
    pre = facility.facility_preterm_counts(spark, odd).where("ano = 2020").toPandas()
    keys = ["cod_mun", "cnes", "ano"]
    pre = pre.set_index(keys)
    y = {"espontaneo": pre["tipopremat_espontaneo"] / pre["n_cnes"],
         "eletivo": pre["tipopremat_eletivo"] / pre["n_cnes"]}
    cat = cat[~cat["variable"].isin(specs.SCREEN_EXCLUDED_VARIABLES)]
    for (var, lv), g in cat.groupby(["variable", "level"]):
        x = g.set_index(keys)["n"].reindex(pre.index).fillna(0) / pre["n_cnes"]
        for o, yy in y.items():
            r = got[(var, lv, o)]
            assert r["n"] == len(pre)
            if x.std() == 0 or yy.std() == 0:
                assert r["r"] is None
            else:
                assert r["r"] == pytest.approx(np.corrcoef(x, yy)[0, 1], abs=1e-9)
    assert len(got) == 2 * cat.groupby(["variable", "level"]).ngroups


def test_second_call_leaves_earlier_result_readable(spark, odd):
    first = facility.facility_core_panel(spark, odd)
    facility.facility_core_panel(spark, odd)
    assert first.count() == facility.facility_core_panel(spark, odd).count()
