"""Periodic runs, the hash-tree manifest and the quality network against plain versions on small tables."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalis.llm import merkle, quality
from natalis.llm.periodic_runs import find_runs, named_words, periodic_runs
from natalis.llm.queries import manifest_report, run_report

SCHEMA = "doc_id long, text string, runs string, score string, root string"  # the last three clash with results


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def runs_by_comparison(words, min_words=6, min_periods=4):
    """Every (start, length, period), found by trying all periods at all places."""
    out, n = [], len(words)
    for p in range(1, n // min_periods + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            least = not any(all(words[x] == words[x + d] for x in range(i, j + p - d)) for d in range(1, p))
            if j > i and length >= max(min_words, min_periods * p) and least:
                out.append((i, length, p))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words = []
    while rng.random() < 0.8:
        part = [rng.choice("ab" if rng.random() < 0.5 else "abcd") for _ in range(rng.randint(1, 9))]
        words += part * rng.randint(1, 7) + part[:rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("min_periods", [3, 4])
def test_runs_equal_those_found_by_comparison(min_periods):
    rng = random.Random(3)
    for _ in range(300):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 4))]
        row, first = named_words([[w.encode() for w in t] for t in texts])
        expected = [(first[i] + a, n, p) for i, t in enumerate(texts) for a, n, p in runs_by_comparison(t, 6, min_periods)]
        assert [tuple(r) for r in find_runs(row, max(map(len, texts)), 6, min_periods).tolist()] == expected


def test_periodic_runs(spark):
    rng = random.Random(5)
    texts = [" ".join(repetitive_words(rng)) for _ in range(40)]
    texts += [None, "", " \n\t", "a", "no-break space " * 9, "é 日本 🙂 " * 20000, texts[0], texts[0]]
    got = {r.doc_id: r for r in periodic_runs(table(spark, texts)).collect()}
    report = {r.doc_id: r for r in run_report(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [(0, 60000, 3)] if len(words) == 60000 else runs_by_comparison(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words) and got[i].collapsed == kept
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert report[i][:5] == (i, len(runs), *longest)
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        assert report[i].runs_sha256 == sha256(lines.encode()).hexdigest()
        assert report[i].collapsed_sha256 == sha256(kept.encode()).hexdigest()
    assert periodic_runs(table(spark, texts).where("false")).count() == 0


def levels_of(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha256("".join(out[-1][i:i + 8]).encode()).hexdigest() for i in range(0, len(out[-1]), 8)])
    return out


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 513, 600])
def test_log_positions_and_paths(n):
    leaves = [sha256(str(i).encode()).hexdigest() for i in range(n)]
    levels = levels_of(leaves)
    log = merkle.append_log(leaves, merkle.height(n))
    assert len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    for height, nodes in enumerate(levels):
        assert [log[merkle.log_position(height, i, n)] for i in range(len(nodes))] == nodes
    for i, path in enumerate(merkle.sibling_paths(log, n, merkle.height(n), list(range(n)))):
        node = leaves[i]
        for step in path:
            node = sha256((step["left"] + node + step["right"]).encode()).hexdigest()
        assert node == log[-1]


def leaves_of(spark, sizes):
    rows = [(lang, i, sha256(f"{lang}{i}".encode()).hexdigest(), "old") for lang, n in sizes.items() for i in range(n)]
    return rows, spark.createDataFrame(rows, "lang string, doc_id long, leaf string, root string").repartition(3)


def test_manifest_of_several_tiers(spark, monkeypatch):
    """Blocks of 64 rows make several tiers; one group has a single row, and one has no name."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 64)
    rows, df = leaves_of(spark, {"xx": 4161, "é": 65, None: 9, "a": 1})
    groups = {}
    for lang, i, leaf, _ in rows:
        groups.setdefault(lang, []).append(leaf)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: levels_of(groups[g])[-1][0] for g in order}
    root = levels_of([subroots[g] for g in order])[-1][0]
    # One row in three is checked by a digest that isn't its own.
    copy = F.when(F.col("doc_id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    got = manifest_report(df.withColumn("copy", copy)).join(df.select("leaf", "lang"), "leaf").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.verified) == (subroots[r.lang], root, r.doc_id % 3 != 0)


def test_manifest_of_repeated_rows_and_none(spark):
    _, df = leaves_of(spark, {"a": 3, None: 2})
    twice = df.unionByName(df)
    proved = merkle.prove_rows(twice).withColumn("again", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(proved) == 10 and all(r.again == r.root for r in proved)
    assert merkle.prove_rows(df.where("false")).count() == 0
    one = merkle.prove_rows(df.where("lang = 'a' and doc_id = 0")).first()
    assert one.leaf == one.subroot == one.root and one.path == []


def test_leaf_digest_tells_fields_apart(spark):
    df = spark.createDataFrame([("a", "é"), ("aé", ""), (None, "-"), ("-", None)], "x string, y string")
    got = [r[0] for r in df.select(merkle.leaf_digest(F.col("x"), F.col("y"))).collect()]
    fields = ["1:a2:é", "3:aé0:", "-1:-", "1:--"]
    assert got == [sha256(f.encode()).hexdigest() for f in fields]


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts: ordinary words are good; words in capitals, between bars or said over and over are bad."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abdeionrst") for _ in range(rng.randint(2, 8)))
    out = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(20, 200))]
        if i % 2:
            out.append((" ".join(words).encode(), 1))
        else:
            bad = (" ".join(words).upper(), " | ".join(words), " ".join([words[0]] * len(words)))[i // 2 % 3]
            out.append((bad.encode(), 0))
    return out


def test_quality_on_held_out_texts(labelled):
    net = quality.train(labelled[:450])
    held_out = labelled[450:]
    right = (quality.log_odds(net, [t for t, _ in held_out]) > 0) == np.array([g for _, g in held_out], bool)
    assert right.mean() > 0.95


def test_gradients_equal_differences(labelled):
    """The gradient of each layer against the change of the loss along it."""
    net, texts = quality.new_network(), [t for t, _ in labelled[:6]]
    good, weight = np.array([g for _, g in labelled[:6]], float), np.full(6, 1 / 6)

    def loss():
        z = quality.log_odds(net, texts).astype(float)
        return float((weight * (np.logaddexp(0, z) - good * z)).sum())

    for p, g in zip(net.parameters(), quality.gradients(net, quality.Layout(texts), good, weight)):
        step = (1e-3 * g / np.sqrt((g ** 2).sum())).astype(np.float32)
        p += step
        up = loss()
        p -= 2 * step
        down = loss()
        p += step
        assert (up - down) / 2e-3 == pytest.approx(np.sqrt((g ** 2).sum()), rel=0.05)


def test_whole_texts_count_and_slices_change_nothing(labelled, monkeypatch):
    net = quality.train(labelled[:100], epochs=2)
    texts = [b"", b"x", labelled[1][0] * 300, labelled[1][0] * 300 + b" | | | |" * 40, labelled[3][0]]
    whole = quality.log_odds(net, texts)
    monkeypatch.setattr(quality, "SLICE_BYTES", 1 << 10)
    assert np.allclose(whole, quality.log_odds(net, texts), atol=1e-4)
    assert whole[2] != whole[3]


def test_quality_of_odd_rows(spark, labelled):
    docs = table(spark, [None, "", "é 🙂", "word " * 50000, "same", "same"] + [t.decode() for t, _ in labelled[:60]])
    labels = spark.createDataFrame([(i + 6, g) for i, (_, g) in enumerate(labelled[:60])] + [(6, 0), (None, 1), (3, None)],
                                   "doc_id long, quality int")
    sample = quality.labelled_sample(docs, labels, 20, excerpt_bytes=800)
    assert len(sample) == 40 and max(len(t) for t, _ in sample) <= 800
    got = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train(sample, epochs=2)).collect()}
    assert len(got) == 66 and all(0 <= s <= 1 for s in got.values())
    assert got[0] == got[1] and got[4] == got[5]
    assert quality.score_quality(docs.where("false"), quality.new_network()).count() == 0
    assert quality.labelled_sample(docs, labels.where("false"), 20) == []
    only_good = quality.train([(b"a", 1), (b"b", 1)])
    assert quality.log_odds(only_good, [b"anything"])[0] > 0
