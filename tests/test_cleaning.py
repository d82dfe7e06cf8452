"""Cleaning, decoding, banding and name rules on small made-up birth rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from natalis import specs
from natalis.functions.text import canonical_id, composite_key, normalize_name, strip_check_digit
from natalis.operators.reshape import category_counts
from natalis.sources import births as B

FIELDS = ["ano", "source_file", "loaded_at", *specs.RAW_BIRTH_FIELDS]


def _births(spark, rows):
    """Made-up birth rows: dict per row, missing fields NULL."""
    schema = "ano int, source_file string, loaded_at timestamp, " + ", ".join(
        f"{f} string" for f in specs.RAW_BIRTH_FIELDS)
    import datetime as dt
    full = []
    for r in rows:
        base = {"ano": 2020, "source_file": "DN2020.csv.gz", "loaded_at": dt.datetime(2021, 3, 15)}
        base.update(r)
        full.append(tuple(base.get(f) for f in FIELDS))
    return spark.createDataFrame(full, schema)


def test_sentinels_tested_on_each_column(spark):
    df = _births(spark, [{"APGAR1": "99", "APGAR5": "9"}, {"APGAR1": "8", "APGAR5": "99"}])
    got = [(r["apgar1"], r["apgar5"]) for r in B.clean_births(df).orderBy(F.col("apgar1").asc_nulls_first()).collect()]
    assert got == [(None, 9), (8, None)]


def test_sex_codes_and_letters(spark):
    df = _births(spark, [{"SEXO": "1"}, {"SEXO": "F"}, {"SEXO": "0"}, {"SEXO": " M "}, {"SEXO": "I"}])
    got = sorted((r["sexo"] or "") for r in B.clean_births(df).collect())
    assert got == ["", "", "feminino", "masculino", "masculino"]


def test_numbers_trimmed_bounded_and_parsed(spark):
    df = _births(spark, [
        {"IDADEMAE": " 18", "QTDFILVIVO": "11", "QTDGESTANT": "15", "MESPRENAT": "10", "PESO": "9999"},
        {"IDADEMAE": "abc", "QTDFILVIVO": "10", "QTDGESTANT": "16", "MESPRENAT": "11", "PESO": "1.5"},
    ])
    rows = B.clean_births(df).orderBy(F.col("idademae").asc_nulls_last()).collect()
    assert (rows[0]["idademae"], rows[0]["qtdfilvivo"], rows[0]["qtdgestant"], rows[0]["mesprenat"],
            rows[0]["peso"]) == (18, None, 15, 10, None)
    assert (rows[1]["idademae"], rows[1]["qtdfilvivo"], rows[1]["qtdgestant"], rows[1]["mesprenat"],
            rows[1]["peso"]) == (None, 10, None, None, None)


def test_bands_at_edges(spark):
    df = _births(spark, [{"IDADEMAE": "18", "PESO": "999", "CONSPRENAT": "5", "MESPRENAT": "3"},
                         {"IDADEMAE": "19", "PESO": "1000", "CONSPRENAT": "6", "MESPRENAT": "4"},
                         {"IDADEMAE": "35", "PESO": "4000", "CONSPRENAT": "0", "MESPRENAT": "10"},
                         {"IDADEMAE": "36", "PESO": "2499", "CONSPRENAT": None, "MESPRENAT": "9"}])
    got = {r["idade"]: r for r in B.classify_births(df).collect()}
    assert got["menor_que_19_anos"]["peso"] == "menor_que_1000g"
    assert got["de_19_a_35_anos"] is not None
    assert got["maior_que_35_anos"]["peso"] == "de_1500_a_2499g"
    assert got["maior_que_35_anos"]["consprenat"] is None
    mes = sorted((r["mesprenat"] or "") for r in B.classify_births(df).collect())
    assert mes == ["", "do_1_ao_3_mes", "do_4_ao_9_mes", "do_4_ao_9_mes"]


def test_preterm_type_rule(spark):
    df = _births(spark, [
        {"GESTACAO": "4", "STTRABPART": "1", "STCESPARTO": "2"},
        {"GESTACAO": "3", "STTRABPART": "2", "STCESPARTO": "3"},
        {"GESTACAO": "2", "STTRABPART": "9", "STCESPARTO": None},
        {"GESTACAO": "5", "STTRABPART": "1", "STCESPARTO": "1"},
        {"GESTACAO": "9", "STTRABPART": "1", "STCESPARTO": "1"},
    ])
    got = [r["tipo_premat"] for r in B.classify_births(df).collect()]
    assert sorted(x or "" for x in got) == ["", "", "eletivo", "espontaneo", "termo"]


def test_canonical_ids_and_keys(spark):
    df = spark.createDataFrame([(" 0000123 ",), ("123",), ("12a",), ("12345678",), (None,)], "c string")
    got = [r[0] for r in df.select(canonical_id(F.col("c"))).collect()]
    assert got == ["0000123", "0000123", None, None, None]
    k = spark.createDataFrame([(None, "0000123")], "m string, c string").select(
        composite_key(F.col("m"), F.col("c"))).first()[0]
    assert k == "NA-0000123"
    assert spark.range(1).select(strip_check_digit(F.lit("3550308"))).first()[0] == "355030"


def test_name_normalisation(spark):
    names = ["Santa Bárbara d'Oeste", "Embu-Guaçu", "Olho d’Água", "  são paulo  "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_name(F.col("n"))).collect()]
    assert got == ["SANTA BARBARA DOESTE", "EMBUGUACU", "OLHO DAGUA", "SAO PAULO"]


def test_category_counts_absent_levels(spark):
    df = spark.createDataFrame([("f", "vaginal"), ("f", "vaginal"), ("f", None)], "k string, parto string")
    spec = {"parto": ("parto", [("vaginal", ["vaginal"]), ("cesareo", ["cesáreo"])])}
    zero = category_counts(df, ["k"], spec, total="n").first()
    assert (zero["n"], zero["parto_vaginal"], zero["parto_cesareo"]) == (3, 2, 0)
    null = category_counts(df, ["k"], spec, total="n", absent="null").first()
    assert null["parto_cesareo"] is None


def test_latest_load_replaces_year(spark):
    import datetime as dt
    old = {"loaded_at": dt.datetime(2019, 1, 1), "source_file": "DN2018.csv.gz", "ano": 2018}
    new = {"loaded_at": dt.datetime(2020, 1, 1), "source_file": "DN2018_v2.csv.gz", "ano": 2018}
    df = _births(spark, [dict(old, CODESTAB="1")] * 3 + [dict(new, CODESTAB="1")] * 2 + [{"CODESTAB": "2"}])
    got = sorted((r["ano"], r["source_file"]) for r in B.latest_loads(df).collect())
    assert got == [(2018, "DN2018_v2.csv.gz")] * 2 + [(2020, "DN2020.csv.gz")]
    late = B.late_birth_records(df).first()
    assert (late["n_previous"], late["n_latest"], late["n_only_latest"], late["n_only_previous"]) == (3, 2, 0, 1)


def test_keep_first_and_period_and_patches(spark):
    from natalis.operators.reshape import filter_period, keep_first, override_values, pooled_rates
    df = spark.createDataFrame([("a", "2", 2020, 1.0), ("a", "1", 2020, 2.0), ("b", "3", 2019, 3.0)],
                               "k string, o string, ano int, v double")
    got = {r["k"]: r["v"] for r in keep_first(df, ["k"], ["o"]).collect()}
    assert got == {"a": 2.0, "b": 3.0}
    assert filter_period(df, (2020, 2020)).count() == 2 and filter_period(df, [2019]).count() == 1
    assert override_values(df, "k", "v", {"b": 9.0}).where("k = 'b'").first()["v"] == 9.0
    r = pooled_rates(spark.createDataFrame([("x", 1, 10), ("x", 30, 100)], "g string, e long, n long"),
                     ["g"], ["e"], "n").first()
    assert abs(r["rate_e"] - 31 / 110) < 1e-12


def test_collapse_levels(spark):
    from natalis.functions.clean import collapse_levels
    df = spark.createDataFrame([("branca",), ("parda",), ("indígena",), ("x",)], "r string")
    groups = {"branca_amarela": ["branca", "amarela"], "preta_parda": ["preta", "parda"],
              "indigena": ["indígena"]}
    got = [r[0] for r in df.select(collapse_levels(F.col("r"), groups)).collect()]
    assert got == ["branca_amarela", "preta_parda", "indigena", None]


EDGE_TEXT = ["1", " 1", "1 ", "\t1\n", "\xa01 ", "1\n", "\n", "", "  ", "1 2", "\x011", "M", " F\t",
             "12", " 0012 ", "+7", "9", None]


def test_fast_paths_match_plain_trim(spark):
    """Trim, decode and parse agree with trimming every value first, on odd white space."""
    from natalis.functions.clean import decode, parse_int
    from natalis.functions.text import WHITESPACE, trim_ws

    df = spark.createDataFrame([(v,) for v in EDGE_TEXT], "v string")
    book = specs.CODEBOOKS["SEXO"]
    plain = F.btrim(F.col("v"), F.lit(WHITESPACE))
    rows = df.select(
        trim_ws(F.col("v")).alias("t"), plain.alias("t0"),
        decode(F.col("v"), book).alias("d"), F.try_element_at(
            F.create_map(*[F.lit(x) for kv in book.items() for x in kv]), plain).alias("d0"),
        parse_int(F.col("v")).alias("p"), plain.try_cast("int").alias("p0"),
    ).collect()
    for r in rows:
        assert (r["t"], r["d"], r["p"]) == (r["t0"], r["d0"], r["p0"])
