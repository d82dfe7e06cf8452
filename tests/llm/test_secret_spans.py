"""The secret scan against plain regular expressions, on whole texts and on very long ones."""

from __future__ import annotations

import hashlib
import random
import re

from natalis.llm import queries
from natalis.llm.secrets import ALPHABET, find_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_query_reports_what_patterns_find(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        base = str(data_dir / folder)
        texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
        got = queries.secret_spans(spark, base).collect()
        assert {r["doc_id"] for r in got} == set(texts)
        for r in got:
            want = base_spans(texts[r["doc_id"]])
            named = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in want]
            assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(k == kind for _, k, _ in want) for kind in range(3))
            assert r["base_sha256"] == hashlib.sha256(",".join(named).encode()).hexdigest()
            assert set(named) <= set(r["spans"].split(","))


def test_thousands_of_secrets_in_one_text(spark):
    """Made-up credentials, more of them than are handled at a time, between letters of several bytes."""
    rnd = random.Random(2)
    parts = []
    for _ in range(3_000):
        value = f"{rnd.getrandbits(rnd.choice((64, 100, 128))):x}"
        parts.append(rnd.choice(("{}", "token = {}", "AKIA{}", "é{}ü")).format(value.upper() if rnd.random() < 0.3 else value))
    text = " ß ".join(parts)
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]]
           for r in find_secrets(docs, [-1.0] * (len(ALPHABET) + 1) ** 2).collect()}  # ratios that never speak for a random string
    assert got == {1: base_spans(text), 2: [], 3: []}
