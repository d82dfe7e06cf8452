"""Studies against plain recomputation of their results from the cleaned births."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from natalis.cluster import features
from natalis.operators.logistic import odds_ratios
from natalis.plans import facility, loads, studies
from natalis.sources import births as B

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def base(request, data_dir):
    return str(data_dir / request.param)


def test_study_sample_keeps_what_the_null_rule_keeps(spark, base):
    got = studies.study_sample(spark, base).toPandas().set_index("cnes")
    reasons = got[["no_eletivo", "no_espontaneo", "no_few_visits", "no_link"]]
    assert (got["kept"] == ~reasons.any(axis=1)).all()
    want = features.facility_features(facility.core_panel_frame(spark, base), absent="null").toPandas().set_index("cnes")
    kept = got[got["kept"]]
    assert set(kept.index) == set(want.index)
    z = [c for c in got.columns if c.startswith("z_")]
    np.testing.assert_allclose(kept[z].astype(float), want.loc[kept.index, z].astype(float), atol=1e-9)
    assert got.loc[~got["kept"], z].isna().all().all()


def test_facility_without_elective_births_drops_out(spark):
    row = dict(ano=2020, nome_uf="A", nome_mun="B", cod_mun="1", tipo_cnes="Urbano", vinc_sus=1, n_cnes=10,
               tipopremat_eletivo=1, tipopremat_espontaneo=2, consprenat_menor_que_6_consultas=3,
               indice_de_gini_2010_municipio=0.5, idhm_2010_municipio=0.7)
    rows = [row | {"cnes": "1"}, row | {"cnes": "2", "tipopremat_eletivo": 0}, row | {"cnes": "3", "n_cnes": 20},
            row | {"cnes": "4", "idhm_2010_municipio": float("nan")}]
    got = {r["cnes"]: r for r in features.study_sample(spark.createDataFrame(rows)).collect()}
    assert [c for c in sorted(got) if got[c]["kept"]] == ["1", "3"]
    assert got["2"]["no_eletivo"] and got["4"]["no_link"]
    assert got["3"]["z_n_cnes"] == pytest.approx(0.5 ** 0.5)
    assert {r["cnes"] for r in features.facility_features(spark.createDataFrame(rows), absent="null").collect()} == {"1", "3"}


def test_travel_equals_counts_of_single_births(spark, base):
    births = facility.B.births_for_counting(facility.current_births(spark, base)).select(
        "ano", "codmunres", "codmunnasc", "tipo_premat").toPandas().dropna(subset=["codmunres", "codmunnasc"])
    got = {(r["ano"], r["cod_mun"]): r for r in studies.birth_travel(spark, base).collect()}
    groups = dict(list(births.groupby(["ano", "codmunres"])))
    assert set(got) == set(groups)
    for key, t in groups.items():
        away = t[t["codmunnasc"] != key[1]]
        to = away["codmunnasc"].value_counts()
        main = min(to[to == to.max()].index) if len(to) else None
        preterm = lambda x: x["tipo_premat"].isin(["espontaneo", "eletivo"]).sum()
        r = got[key]
        assert (r["births"], r["away"], r["preterm_away"], r["preterm_home"]) == (
            len(t), len(away), preterm(away), preterm(t) - preterm(away))
        assert (r["n_destinations"], r["main_destination"], r["main_births"]) == (len(to), main, to.max() if len(to) else 0)


def test_expected_births_follow_the_strata(spark, base):
    b = facility.facility_births(spark, base).select(
        "cnes", "ano", "tipo_premat", "idade", "racacormae", "escmae2010", "qtdfilvivo_band", "gravidez").toPandas()
    b = b[b["tipo_premat"].notna()].fillna("")
    out = studies.case_mix_adjusted_facilities(spark, base).toPandas().set_index(["cnes", "ano", "outcome"])
    assert len(out) == 2 * len(b[["cnes", "ano"]].drop_duplicates())
    for outcome in studies.OUTCOMES:
        hit = (b["tipo_premat"] == outcome).astype(float)
        p = hit.groupby([b[c] for c in b.columns if c not in ("cnes", "tipo_premat")]).transform("mean")
        want = pd.DataFrame({"observed": hit, "expected": p, "variance": p * (1 - p)}).groupby([b["cnes"], b["ano"]]).sum()
        got = out.xs(outcome, level="outcome").loc[want.index]
        np.testing.assert_allclose(got[want.columns].astype(float), want, atol=1e-9)


def test_case_mix_reads_births_once(spark, base):
    files = studies.case_mix_adjusted_facilities(spark, base).inputFiles()
    assert files and not any("birth_records" in f for f in files)


def test_each_combination_of_raw_values_is_cleaned_once(spark, base):
    births = facility.current_births(spark, base)
    got = B.count_raw_values(births, studies.RISK_FIELDS)
    assert got.count() == births.select(*studies.RISK_FIELDS).distinct().count()
    assert got.agg(F.sum("n_births")).first()[0] == births.count()
    types = lambda df, n: {r["tipo_premat"]: r["n"] for r in df.groupBy("tipo_premat").agg(n.alias("n")).collect()}
    assert types(B.births_for_counting(got, ("n_births",)), F.sum("n_births")) == types(B.births_for_counting(births), F.count("*"))


def test_odds_ratios_of_one_factor_are_those_of_the_table():
    cells = pd.DataFrame({"f": ["a", "b", "c"], "n": [100, 50, 8], "events": [20, 25, 0]})
    got = odds_ratios(cells, {"f": ["a", "b", "c"]}).set_index("level")
    assert got.loc["a", "odds_ratio"] == 1.0
    assert got.loc["b", "odds_ratio"] == pytest.approx(4.0)
    error = (1 / 20 + 1 / 80 + 1 / 25 + 1 / 25) ** 0.5
    assert got.loc["b", "low"] == pytest.approx(4 * np.exp(-1.96 * error))
    assert got.loc["c", "odds_ratio"] is None and got.loc["c", "n"] == 8


def test_risk_model_has_each_level(spark, base):
    rows = studies.preterm_risk_model(spark, base).collect()
    assert len({(r["outcome"], r["factor"], r["level"]) for r in rows}) == len(rows)
    for r in rows:
        assert 0 <= r["n_preterm"] <= r["n"]
        assert r["low"] is None or r["low"] <= r["odds_ratio"] <= r["high"]
    for o in studies.OUTCOMES:  # every birth in the model has one level of each factor
        assert len({sum(r["n"] for r in rows if r["outcome"] == o and r["factor"] == f) for f in studies.RISK_FACTORS}) == 1


def test_steadied_rates_lie_between_raw_and_overall(spark, base):
    t = studies.residence_rate_map(spark, base).toPandas()
    counted = t[t["births"] > 0]
    assert len(t) == spark.read.parquet(f"{base}/municipal_boundaries.parquet").count()
    for o in studies.OUTCOMES:
        n, rate = counted["births"], counted[f"rate_{o}"]
        m, b = (n * rate).sum() / n.sum(), n.mean()
        a = max((n * (rate - m) ** 2).sum() / n.sum() - m / b, 0)
        np.testing.assert_allclose(counted[f"smooth_{o}"], m + a / (a + m / n) * (rate - m), atol=1e-9)
        np.testing.assert_allclose(t.loc[t["births"] == 0, f"smooth_{o}"], m, atol=1e-9)


def test_column_profile(spark):
    df = spark.createDataFrame([("x", 1, None), ("x", 2, None), (None, 2, None)], "`Índice A` string, `indice-a` int, salas int")
    got = [tuple(r) for r in studies.column_profile(df, "s").orderBy("clean_name").collect()]
    assert got == [("s", "Índice A", "indice_a", True, 3, 1, 1), ("s", "indice-a", "indice_a_2", True, 3, 0, 2),
                   ("s", "salas", "salas", False, 3, 3, 0)]


def test_columns_of_linked_tables(spark, base):
    got = studies.panel_column_profile(spark, base).toPandas()
    assert not got.duplicated(["source", "clean_name"]).any()
    flat = loads.flatten_registry_pages(spark, base).toPandas()
    registry = got[got["source"] == "registry"].set_index("column")
    assert len(registry) == 21 and (registry["n_rows"] == len(flat)).all()
    assert all(registry.loc[c, "n_distinct"] == flat[c].nunique() for c in registry.index)
