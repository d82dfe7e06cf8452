"""Corpus operators against brute force on small tables with odd rows."""

from __future__ import annotations

import io
import os
import random
import re
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from natalis.llm import records, secrets, token_counts, tokens, toxicity, url_filter
from natalis.llm.decontaminate import contamination, near_matches
from natalis.llm.exact_dedup import exact_duplicates
from natalis.llm.near_dedup import near_duplicates, shingles
from natalis.llm.packing import binary_lengths, pack_documents
from natalis.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, kept string, first int"  # the last two clash with results
ODD_TEXTS = [None, "", " ", "é è  x", "don't\n\nstop", "a" * 700, "one two three " * 60, "日本語 テキスト 🙂"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, edited copies, exact copies and shared passages."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abdeionrst") for _ in range(rng.randint(2, 8)))
    base = [[word() for _ in range(rng.randint(30, 120))] for _ in range(12)]
    edited = []
    for words in base[:6]:
        for edits in (1, 2, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            edited.append(copy)
    shared = [w + base[0][3:48] + [word()] for w in base[6:9]]
    return [" ".join(w) for w in base + edited + shared] + [" ".join(base[1]).replace(" ", "  ")] + ODD_TEXTS * 2


def test_exact_duplicates(spark, texts):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(table(spark, texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", "", t or "") for t in texts]
    for i, p in enumerate(plain):
        same = [j for j, q in enumerate(plain) if p == q]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert got[i] == (keep, len(same), keep == i)


@pytest.mark.parametrize("length, threshold", [(3, 0.85), (5, 0.8)])
def test_near_duplicates(spark, texts, length, threshold):
    def words(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()

    sets, reach = [words(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= round(100 * threshold) * len(a | b):
                    reach[i] = min(reach[i], reach[j])
    got = near_duplicates(table(spark, texts), length, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), reach[i], reach[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_that_share_an_id(spark):
    """Two texts of one id link the copies of both."""
    a, b = "one two three four five six seven", "eight nine ten eleven twelve"
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (7, b), (8, "thirteen fourteen")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(3, 3), (5, 3), (7, 3), (8, 8)}


def test_repeats(spark, texts):
    data = [(t or "").encode() for t in texts]
    places = {}
    for i, b in enumerate(data):
        for j in range(len(b) - 199):
            places.setdefault(b[j:j + 200], []).append((i, j))
    gone = [bytearray(len(b)) for b in data]
    for found in places.values():
        for i, j in found if len(found) > 1 else ():
            gone[i][j:j + 200] = b"\1" * 200
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table(spark, texts)).collect()}
    assert got == {i: bytes(x for x, g in zip(b, gone[i]) if not g) for i, b in enumerate(data)}


def test_repeats_in_many_places(spark):
    """Strings that one task sees more than twice, whole and within other text."""
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(90))
    texts = [passage] * 5 + [f"{i} before {passage} after {i}" for i in range(5)] + ["x" * 199, None]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(table(spark, texts).coalesce(1)).collect()}
    assert all(got[i] == b"" for i in range(5))
    assert all(got[5 + i] == f"{i}{i}".encode() for i in range(5))
    assert (got[10], got[11]) == (b"x" * 199, b"")


def test_contamination(spark, texts):
    items = [("a", " ".join(texts[0].split()[5:25])), ("b", "three ONE two"), ("c", None), (None, "one"), ("d", "..")]
    found = contamination(table(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: r for r in found.collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").lower())
        for s in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[s:s + 10]), set()).add(item)
    for i, text in enumerate(texts):
        w, hit, names = word.findall((text or "").lower()), set(), set()
        for phrase, of in windows.items():
            for s in range(len(w) - len(phrase) + 1):
                if tuple(w[s:s + len(phrase)]) == phrase:
                    hit |= set(range(s, s + len(phrase)))
                    names |= of
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(names - {None}))


def test_items_that_share_an_id_or_have_none(spark):
    docs = table(spark, ["so red green blue it is", "one two three", "one two three four", "grey brown", "red two"])
    items = [("0", "red green blue"), ("0", "one two three"), (None, "grey brown")]
    items = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in contamination(docs, items).collect()}
    assert got == {0: (3, ["0"]), 1: (3, ["0"]), 2: (3, ["0"]), 3: (2, []), 4: (0, [])}
    near = near_matches(docs, items, distance=3).collect()
    assert {(r.doc_id, r.item_id) for r in near} == {(0, "0"), (1, "0"), (2, "0"), (3, None)}


def test_near_matches(spark):
    docs = spark.createDataFrame([(1, "red x x x blue"), (2, "blue x red"), (3, "red " + "x " * 40 + "blue")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "red blue")], "item_id string, text string")
    assert {r.doc_id for r in near_matches(docs, items, distance=5).collect()} == {1, 2}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(texts, name):
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    odd = ["x<|endoftext|> y", "A.B. c!?", "a\n b", " , .", "I'll we've 12.5", "\0 a", "É È",
           "a.\nThe\nend", "\na", "a\n", "x\n\ny", "é\nÉa's\n're", "1\n2", "!\n?", "\n"]
    for t in [t or "" for t in texts] + odd:
        assert encoder.encode(t) == encoder.whole(t)


def test_bare_words_are_encoded_once():
    """Neither case nor the white space around a word makes another piece of it."""
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Red été\nRED\tred\n\nÉTÉ  red"
    assert encoder.encode(text) == encoder.whole(text)
    assert set(encoder.memo) == {"red", "été"}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_odd_space_and_case_encode_like_whole_texts(name):
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    spaces = [chr(i) for i in range(sys.maxunicode + 1) if chr(i).isspace()]
    odd = ["", " ", "\n\n a  b ", "x<|ENDOFTEXT|> Y<|endoftext|>Z", "Σας ΟΔΟΣ’ İx", "ª µ \u0301a A\u030a",
           "".join(map(chr, range(1, 0x500))), "A" + "".join(spaces) + "b", *(f"a{c}B" for c in spaces)]
    for t in odd:
        assert encoder.encode(t) == encoder.whole(t)


def test_token_records_round_trip(spark, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    records.write_token_records(table(spark, texts), str(tmp_path / "records"), path)
    rows = sorted(records.read_token_records(spark, str(tmp_path / "records")).collect(), key=lambda r: r["first"])
    encode, first = tokens.PieceEncoder(path).whole, 0
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r in rows:
        assert r["first"] == first and bytes(r.ids) == encode(texts[r.doc_id] or "") + (2).to_bytes(4, "little")
        first += r.n_tokens


def test_damaged_record_is_refused():
    whole = records.frame(7, np.array([1, 70_000], "<u4").tobytes())
    assert records.read_record(io.BytesIO(whole))[0] == 7
    with pytest.raises(records.CorruptRecord):
        records.read_record(io.BytesIO(whole[:-6] + b"\xff" + whole[-5:]))


def test_packing(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(table(spark, texts), path, longest=64).collect()
    encode = tokens.PieceEncoder(path).whole
    for i, t in enumerate(texts):
        own = sorted((r.start, bytes(r.ids), r.length) for r in rows if r.doc_id == i)
        assert b"".join(x for _, x, _ in own) == encode(t or "") + (1).to_bytes(4, "little")
        assert [n for _, _, n in own] == binary_lengths(sum(n for *_, n in own), 64)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_token_counts_match_the_tokenizer(texts):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram
    from tokenizers.pre_tokenizers import Metaspace

    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    exact = Tokenizer(Unigram([("<unk>", 0.0), *scores], 0, False))
    exact.pre_tokenizer = Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter = token_counts.PieceCounter(scores)
    for t in [t or "" for t in texts] + ["ꙮꙮ ꙮ", "  a", "▁x"]:
        assert counter.tokens(t) == len(exact.encode(t).ids)


def test_toxicity_finds_unseen_forms(spark):
    """The insulting stem and all texts are made up for the test."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeionrst") for _ in range(5))
    lexicon = [word() for _ in range(300)]
    text = lambda bad: " ".join(rng.choices(lexicon, k=40) + (["zwick" + word()] if bad else []))
    model = toxicity.train([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(2_000)])
    held = [text(i % 2) for i in range(200)] + [None, ""]
    got = toxicity.score_toxicity(table(spark, held), model).collect()
    right = [(r.score >= 0.5) == bool(r.doc_id % 2) for r in got if r.doc_id < 200]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in got)


def test_urls(spark):
    urls = ["http://A.Example.org/es/1?x", "https://b.com/de/", "no url", None, "ftp://x.net", "http://org/"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block")]
    known = spark.createDataFrame([("http://bad.net/a", 1), ("http://good.com/b", 0)] * 5, "url string, blocked int")
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(rows, known, rules).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("b.com", "/de/", None), 2: ("", "", None),
                   3: ("", "", None), 4: ("x.net", "", None), 5: ("org", "/", "org/")}


def test_secrets(spark):
    """All credentials here are made up for the test."""
    texts = ["ToKeN = 'abcdef' and API_KEY:12345 secret=xyzxyz", "é AKIA" + "Q7" * 10 + " " + "0f" * 12, None,
             "see Zk3vQ9xT7bLm2RwY8pHd4 or international-organisation-1"]
    samples = spark.createDataFrame([("Xq7Zk3vQ9xT7bLm2RwY8pHd4Kj", 1), ("internationalorganisation", 0)] * 20, "value string, random int")
    found = secrets.find_secrets(table(spark, texts), secrets.fit_markov(samples))
    got = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in found.collect()}
    assert got == {0: [("assign", 0, 15), ("assign", 35, 48)], 1: [("access", 2, 26), ("hex", 27, 51)], 2: [],
                   3: [("random", 4, 25)]}


def test_secrets_without_digits_or_beside_a_key_id(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(3)
    letters = secrets.ALPHABET[:52]
    draw = lambda n, of: "".join(rng.choice(of) for _ in range(n))
    words = "international organisation government development information references published "
    known = table(spark, [words * 3 + "secret=" + draw(40, secrets.ALPHABET[:62]) for _ in range(100)])
    key, plain, access = draw(40, secrets.ALPHABET[:62]), draw(24, letters), "AKIA" + "Q7" * 8
    texts = [f"see {plain} there", f"{access}={key}", f"é {access}/{key} {access}", "-" * 30 + " " + "=" * 30,
             "/published/information/references/ INTERNATIONAL_ORGANISATION"]
    found = secrets.find_secrets(table(spark, texts), secrets.fit_markov(secrets.labelled_samples(known)))
    got = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in found.collect()}
    assert got == {0: [("random", 4, 28)], 1: [("access", 0, 20), ("random", 21, 61)],
                   2: [("access", 2, 22), ("random", 22, 63), ("access", 64, 84)], 3: [], 4: []}


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("false")
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    for out in (exact_duplicates(none), near_duplicates(none), remove_repeats(none), contamination(none, items)):
        assert out.count() == 0


def test_shingles_of_short_texts():
    assert len(shingles("", 3)) == 0 and len(shingles("a b", 3)) == 1 and len(shingles("a b c d", 3)) == 2
    assert (shingles("A b C", 3) == shingles("a  B\tc", 3)).all()


def test_pipeline_keeps_clean_documents(spark, data_dir):
    """Each stage only drops rows and keeps the columns of documents."""
    import corpus_pipeline

    base = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("score", F.lit(1))
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns
        kept = kept.cache()
        assert 0.6 * left < kept.count() <= left, name
        docs, left = kept, kept.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, base).select("doc_id").distinct().count() == left
