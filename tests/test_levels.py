"""Births counted by the level of each variable."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from natalis import specs
from natalis.plans import facility
from natalis.sources import births as B

LIMIT = "spark.sql.codegen.hugeMethodLimit"


@pytest.fixture(scope="module")
def births(spark):
    """Births made up for these tests, with unknown codes, odd numbers and white space of several kinds."""
    rng = random.Random(4)
    values = [None, "", " ", "0", "1", "2", "3", "4", "5", "6", "7", "9", "10", "11", "18", "19", "35", "36", "99", "999", "1000",
              "2500", "4000", "9999", "-1", "+2", "M", "F", "x", " 1", "2 ", "\t3", "4\n", " 5", "1\xa0", "　M ", "1 2", "é"]
    fields = {"CODESTAB": ["0000012", "12", " 12", "x", None, "13"], "CODMUNNASC": ["110001", "110001 ", ""]}
    rows = [(2019 + i % 2, dt.datetime(2021, 1, 1), *[rng.choice(fields.get(f, values)) for f in specs.RAW_BIRTH_FIELDS])
            for i in range(3000)]
    schema = "ano int, loaded_at timestamp, " + ", ".join(f"{f} string" for f in specs.RAW_BIRTH_FIELDS)
    return spark.createDataFrame(rows, schema).coalesce(1)


def test_level_numbers_stand_for_the_labels(births):
    levels = B.counted_levels()
    got = B.births_by_level(births).collect()
    want = B.births_for_counting(births).collect()
    assert len(got) == len(want) == 3000
    banded = set(specs.BANDED_COUNT_VARIABLES)
    for g, w in zip(got, want):
        assert (g["cod_mun"], g["cnes"], g["ano"]) == (w["codmunnasc"], w["codestab"], w["ano"])
        for v, labels in levels.items():
            label = None if g[v] is None else labels[g[v]]
            assert label == w[B.band_column(v) if v in banded else v], v


def test_levels_are_counted_by_compiled_code_and_stored(spark, births, tmp_path, monkeypatch):
    births.write.parquet(str(tmp_path / "birth_records.parquet"))
    seen, persist = [], facility.persist_table
    monkeypatch.setattr(facility, "persist_table", lambda *a: (seen.append(spark.conf.get(LIMIT)), persist(*a))[1])
    before = spark.conf.get(LIMIT)
    spark.conf.set(LIMIT, "65535")
    try:
        counts = facility.facility_category_counts(spark, str(tmp_path))
        assert seen == ["8000"] and spark.conf.get(LIMIT) == "65535"
    finally:
        spark.conf.set(LIMIT, before)
    assert counts.inputFiles() and not any("birth_records" in f for f in counts.inputFiles())
    want = {}
    for r in B.births_for_counting(births).where("codestab is not null and sexo is not null").collect():
        key = (r["codmunnasc"], r["codestab"], r["ano"], r["sexo"])
        want[key] = want.get(key, 0) + 1
    assert {tuple(r)[:3] + (r["level"],): r["n"] for r in counts.where("variable = 'sexo'").collect()} == want
