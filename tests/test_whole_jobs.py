"""The whole study in one run, and birth-care regions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from natalis.plans import facility, regions, segments, study


@pytest.fixture(scope="module")
def base(data_dir):
    return str(data_dir / "sf0.001")


def test_study_accounts_for_every_stage(spark, base, tmp_path):
    table = str(tmp_path / "births")
    first = study.run_study(spark, base, table).collect()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    writes = [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and "/study-" in p]
    # Sorting whole rows by year before a write would spill them to disk.
    assert writes and not any(re.search(r"WriteFiles[^\n]*\n[^\n]*\bSort\b", p) for p in writes)
    got = {(r["stage"], r["ano"]): tuple(r)[2:] for r in first}
    assert len(got) == len(first)
    births = facility.current_births(spark, base).groupBy("ano").count().collect()
    assert {ano: got["births", ano][2] for ano, _ in births} == {ano: n for ano, n in births}
    for stage, table_of in (("facility_years", facility.facility_preterm_counts), ("panel", facility.core_panel_frame)):
        for r in table_of(spark, base).groupBy("ano").agg(F.count("*"), F.count_distinct("cnes"), F.sum("n_cnes")).collect():
            assert got[stage, r[0]] == tuple(r)[1:]
    features = segments.features_table(spark, base).agg(F.count("*"), F.count("*"), F.sum("n_cnes")).first()
    assert got["features", 2020] == got["clusters", 2020] == tuple(int(v) for v in features)
    layer = segments.cluster_map_layer(spark, base).agg(F.count("*"), F.sum("n_facilities")).first()
    assert got["map", 2020] == (*layer, None)
    again = {(r["stage"], r["ano"]): tuple(r)[2:] for r in study.run_study(spark, base, table).collect()}
    assert again == got


def test_regions_of_made_up_flows(spark):
    flows = [("a", "b", 5), ("a", "a", 2), ("b", "b", 9), ("c", "c", 3), ("c", "b", 3), ("d", "e", 4), ("d", "b", 4), ("f", "c", 1)]
    got = {r[0]: tuple(r)[1:] for r in regions.regions_of(
        spark.createDataFrame(flows, "home string, place string, births long")).collect()}
    # c stays by itself for the tie; d goes to b, the smaller code; e has no residents.
    assert got == {"a": ("b", "b", 7, 7), "b": ("b", "b", 9, 9), "c": ("c", "c", 6, 3), "d": ("b", "b", 8, 4),
                   "e": ("e", None, 0, 0), "f": ("c", "c", 1, 1)}


def test_regions_equal_a_plain_search(spark, data_dir):
    base = str(data_dir / "odd")
    births = facility.B.clean_births(facility.current_births(spark, base)).select("codmunres", "codmunnasc").dropna().collect()
    flows, inside = {}, {}
    for home, place in births:
        flows.setdefault(home, {}).setdefault(place, 0)
        flows[home][place] += 1
        inside[place] = inside.get(place, 0) + 1
    main = {h: min(to, key=lambda p: (-to[p], p != h, p)) for h, to in flows.items()}
    region = {c: {c} for c in {*flows, *inside}}
    for home, place in main.items():
        if region[home] is not region[place]:
            region[home] |= region[place]
            for c in region[place]:
                region[c] = region[home]
    got = {r["cod_mun"]: r for r in regions.care_regions(spark, base).collect()}
    assert set(got) == set(region)
    for c, r in got.items():
        to = flows.get(c, {})
        assert r["region"] == min((p for p in region[c] if p in inside), key=lambda p: (-inside[p], p))
        assert (r["main"], r["births"], r["kept"]) == (
            main.get(c), sum(to.values()), sum(n for p, n in to.items() if p in region[c]))
