"""Alerts, drivers of change and inequality against plain recomputation from single births."""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np
import pandas as pd
import pytest

from natalis.operators.exact_test import flag_discoveries, two_sided_p
from natalis.plans import facility, trends


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return str(data_dir / request.param)


def exact_p(hits, n, before, n_before):
    total = hits + before
    ways = [comb(n, x) * comb(n_before, total - x) for x in range(max(0, total - n_before), min(total, n) + 1)]
    seen = comb(n, hits) * comb(n_before, before)
    return float(Fraction(sum(w for w in ways if w <= seen * (1 + Fraction(1, 10 ** 7))), sum(ways)))


def test_exact_test_equals_counting_of_ways():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n, m = (int(v) for v in rng.integers(1, 200, 2))
        a, b = int(rng.integers(0, n + 1)), int(rng.integers(0, m + 1))
        assert two_sided_p(a, n, b, m) == pytest.approx(exact_p(a, n, b, m), rel=1e-9)
    assert two_sided_p(0, 7, 0, 9) == two_sided_p(7, 7, 9, 9) == 1.0
    assert two_sided_p(20_000, 20_000, 0, 20_000) == 0.0


def limit(p):
    """The greatest p-value that stands, by its definition."""
    return max((v for v in p if v <= 0.05 * (p <= v).sum() / len(p)), default=-1.0)


def test_discoveries_with_ties_and_without_any(spark):
    groups = {"a": [0.001, 0.02, 0.02, 0.04, 0.9], "b": [0.06, 0.5], "c": [0.03, 0.04, 0.05]}
    tests = spark.createDataFrame([(g, p) for g, ps in groups.items() for p in ps], "g string, p double")
    got = flag_discoveries(tests, ["g"], "p", "found").toPandas()
    assert len(got) == 10
    for g, ps in groups.items():
        rows = got[got["g"] == g]
        assert (rows["found"] == (rows["p"] <= limit(np.array(ps)))).all()


def test_alerts(spark, base):
    b = facility.facility_births(spark, base).select("cnes", "ano", "tipo_premat").toPandas()
    got = trends.facility_alerts(spark, base).toPandas()
    assert not got.duplicated(["cnes", "ano", "outcome"]).any()
    first = b.groupby("cnes")["ano"].min()
    later = b[["cnes", "ano"]].drop_duplicates()
    assert len(got) == 2 * (later["ano"] > later["cnes"].map(first)).sum()
    of = dict(list(b.groupby("cnes")))
    for r in got.sample(min(len(got), 400), random_state=1).itertuples():
        own = of[r.cnes]
        now, before = own[own["ano"] == r.ano]["tipo_premat"], own[own["ano"] < r.ano]["tipo_premat"]
        counts = ((now == r.outcome).sum(), len(now), (before == r.outcome).sum(), len(before))
        assert (r.observed, r.births, r.observed_before, r.births_before) == counts
        assert r.p_value == pytest.approx(exact_p(*map(int, counts)), rel=1e-8)
    for _, rows in got.groupby(["ano", "outcome"]):
        assert (rows["alert"] == (rows["p_value"] <= limit(rows["p_value"].to_numpy()))).all()


def test_drivers_of_change(spark, base):
    b = trends.B.births_for_counting(trends.P.current_births(spark, base)).select(
        "ano", "tipo_premat", "codestab", "idade", "racacormae", "escmae2010", "qtdfilvivo_band", "gravidez").toPandas()
    b = b.rename(columns={"qtdfilvivo_band": "qtdfilvivo"}).fillna({c: "missing" for c in ("codestab", *trends.MOTHERS, "qtdfilvivo")})
    b["mothers"] = b[trends.MOTHERS].agg("|".join, axis=1)
    years = sorted(b["ano"].unique())
    got = trends.rate_change_drivers(spark, base).toPandas().set_index(["ano", "outcome", "factor"])
    assert len(got) == (len(years) - 1) * 2 * 7
    np.testing.assert_allclose(got["mix"] + got["within"], got["change"], atol=1e-12)
    for (ano, outcome, factor), r in got.iterrows():
        previous = years[years.index(ano) - 1]
        t = [b[b["ano"] == y] for y in (previous, ano)]
        rate = pd.concat([(x["tipo_premat"] == outcome).groupby(x[factor]).mean() for x in t], axis=1)
        share = pd.concat([x[factor].value_counts(normalize=True) for x in t], axis=1).fillna(0.0)
        rate = rate.T.bfill().ffill().T.loc[share.index].to_numpy(float)
        share = share.to_numpy()
        assert r["previous"] == previous
        assert r["mix"] == pytest.approx(((share[:, 1] - share[:, 0]) * rate.mean(axis=1)).sum(), abs=1e-12)


def test_inequality(spark, base):
    b = trends.B.births_for_counting(trends.P.current_births(spark, base)).select(
        "ano", "tipo_premat", "consprenat", "codmunres").toPandas()
    places = facility.link_socioeconomic(spark, base).toPandas()
    idhm, gini = trends.MEASURES.values()
    places = places.sort_values([idhm, gini], na_position="last").drop_duplicates("cod_mun").set_index("cod_mun")
    got = trends.development_inequality(spark, base).toPandas().set_index(["ano", "outcome", "measure"])
    n = 0
    for measure, column in trends.MEASURES.items():
        value = b["codmunres"].map(places[column]).astype(float)
        for ano, t in b[value.notna()].groupby("ano"):
            v = value[t.index]
            rank = (v.rank(method="average") - 0.5) / len(v)
            hits = {"consprenat_menor_6": t["consprenat"] < 6, **{o: t["tipo_premat"] == o for o in trends.OUTCOMES}}
            for outcome, hit in hits.items():
                r, hit, n = got.loc[(ano, outcome, measure)], hit.fillna(False).astype(bool), n + 1
                assert (r["births"], r["events"]) == (len(v), hit.sum())
                assert (np.isnan(r["concentration"]) if not hit.any() else
                        r["concentration"] == pytest.approx(2 * rank[hit].mean() - 1, abs=1e-12))
    assert n == len(got)
