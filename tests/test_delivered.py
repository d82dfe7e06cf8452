"""Delivered text files: what a field keeps on its way, and what loading in parts or again changes."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from natalis import specs
from natalis.sources import delivered as D

FIELDS = specs.RAW_BIRTH_FIELDS
# Made up for the test: values that text formats tend to damage.
ODD_VALUES = ["0012", " 7 ", "a,b", 'say "x"', '"', '""', "\\", 'a\\"b', "ends\\", "é ção", "two\nlines", "cr\r\nlf", "\n", "#1", "\t", "NA ", "na",
              "'", ";", "1\r", ",", '",', "\\n", " ", "日本"]
FIRST, SECOND = dt.datetime(2020, 3, 15, 9, 30, 0, 123456), dt.datetime(2021, 6, 2, 14, 5)


def births(spark, loads, seed=1):
    """Made-up births of each (year, file, loaded_at, rows) with odd values in all fields."""
    rng = random.Random(seed)
    rows = [(year, file, at, *[rng.choice([None, "", "NA", *ODD_VALUES]) for _ in FIELDS])
            for year, file, at, n in loads for _ in range(n)]
    schema = "ano int, source_file string, loaded_at timestamp, " + ", ".join(f"{c} string" for c in FIELDS)
    return spark.createDataFrame(rows, schema).repartition(3)


def deliver(df, folder):
    D.write_birth_files(df, str(folder))
    return str(folder)


def as_counter(df):
    return Counter(map(tuple, df.select(*D.FILE, *FIELDS).collect()))


def test_fields_come_back_unchanged(spark, tmp_path):
    df = births(spark, [(2019, "a b=c.csv.gz", FIRST, 300), (2020, "x%.csv.gz", SECOND, 50)])
    missing = [F.when(~F.col(c).isin("", "NA"), F.col(c)).alias(c) for c in FIELDS]
    got = as_counter(D.read_birth_files(spark, deliver(df, tmp_path / "files")))
    assert got == as_counter(df.select(*D.FILE, *missing)) and sum(got.values()) == 350
    assert len(list((tmp_path / "files").rglob("*.csv.gz"))) >= 2


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2), (1, 1, 2, 0, 0)])
def test_order_and_repetition_of_loads(spark, tmp_path, order):
    """Two files of one delivery, and a later one of another year beside an earlier one."""
    parts = [births(spark, [(2019, "a", FIRST, 20), (2020, "old", FIRST, 30)], 1), births(spark, [(2019, "b", FIRST, 10)], 2),
             births(spark, [(2020, "new", SECOND, 25)], 3)]
    folders = [deliver(p, tmp_path / f"files{i}") for i, p in enumerate(parts)]
    table = str(tmp_path / "table")
    for i in order:
        report = D.load_birth_files(spark, folders[i], table)
    got = {r.source_file: r for r in report.collect()}
    assert {f: (r.n_rows, r.n_loaded) for f, r in got.items()} == {"a": (20, 20), "b": (10, 10), "old": (30, 0), "new": (25, 25)}
    read = [as_counter(D.read_birth_files(spark, f)) for f in folders]
    expected = Counter({k: n for c in read for k, n in c.items() if k[1] != "old"})
    assert as_counter(D.births_table(spark, table)) == expected
    for file, r in got.items():
        own = Counter({k: n for c in read for k, n in c.items() if k[1] == file})
        assert r.n_distinct == len(own)
        assert r.n_without_facility == sum(n for k, n in own.items() if k[3 + FIELDS.index("CODESTAB")] is None)


def test_a_year_reads_its_own_files(spark, tmp_path):
    table = str(tmp_path / "table")
    D.load_birth_files(spark, deliver(births(spark, [(2019, "a", FIRST, 5), (2020, "b", FIRST, 5)]), tmp_path / "f"), table)
    year = D.births_table(spark, table).where("ano = 2020")
    assert "PartitionFilters: [isnotnull(ano" in year._jdf.queryExecution().toString()
    assert len(year.inputFiles()) >= 1 and year.count() == 5


def test_records_are_told_apart_by_a_short_fingerprint(spark):
    """Made-up records whose joined text is the same, though their fields differ."""
    record = lambda *first: (2020, "a", FIRST, *first, *[None] * (len(FIELDS) - len(first)))
    rows = [record("ab", "c"), record("a", "bc"), record("ab", None, "c"), record(None, "abc"), record("abc"), record("abc"), record("1,2"), record("1", ",2")]
    schema = "ano int, source_file string, loaded_at timestamp, " + ", ".join(f"{c} string" for c in FIELDS)
    counts = D.count_records(spark.createDataFrame(rows, schema))
    r = counts.first()
    assert (r.n_rows, r.n_without_facility, r.n_distinct) == (8, 1, 7)
    shuffled = [line for line in counts._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffled and not any(FIELDS[1] in line for line in shuffled)
