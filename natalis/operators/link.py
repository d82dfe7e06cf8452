"""Joins of facts and facility tables to municipal and registry dimensions.

Dimensions here are bounded by the number of municipalities (a few thousand) and
are broadcast after a row-count check; beyond the bound Spark plans a shuffle join.
Facts are always aggregated to facility-years before any dimension is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis import specs
from natalis.functions.text import normalize_name
from natalis.session import bounded_broadcast

# Municipal dimensions: a country has at most some tens of thousands of municipalities.
MAX_DIMENSION_ROWS = 200_000


def attach_municipality(df: DataFrame, dim: DataFrame, on: str = "cod_mun") -> DataFrame:
    """Add municipality names by code (left join; codes absent from ``dim`` get NULL)."""
    return df.join(bounded_broadcast(dim, MAX_DIMENSION_ROWS), on, "left")


def link_socioeconomic(dim: DataFrame, socio: DataFrame) -> DataFrame:
    """Development and inequality indices per municipality, joined by normalised names.

    Municipality and state names are normalised on both sides; a municipality with
    several matches appears once per match, one without a match once with NULLs.
    """
    left = dim.select(
        "cod_mun", "nome_mun", "nome_uf",
        normalize_name(F.col("nome_mun")).alias("_k_mun"),
        normalize_name(F.col("nome_uf")).alias("_k_uf"))
    right = socio.select(
        normalize_name(F.col("municipio")).alias("_k_mun"),
        normalize_name(F.col("estado")).alias("_k_uf"),
        F.col("sigla").alias("sigla_uf"),
        "idhm_2010_municipio", "idhm_2010_estado",
        "indice_de_gini_2010_municipio", "indice_de_gini_2010_estado")
    j = left.join(bounded_broadcast(right, MAX_DIMENSION_ROWS), ["_k_mun", "_k_uf"], "left")
    return j.select("cod_mun", "nome_mun", "nome_uf", "sigla_uf", "idhm_2010_municipio",
                    "idhm_2010_estado", "indice_de_gini_2010_municipio",
                    "indice_de_gini_2010_estado")


def collapse_geo_class(c) -> F.Column:
    """Five geographic classes collapsed to Rural, Inter. and Urbano."""
    mapping = F.create_map(*[F.lit(x) for kv in specs.GEO_CLASS_LEVELS.items() for x in kv])
    return F.try_element_at(mapping, c)


def attach_geo_class(linked: DataFrame, geo: DataFrame) -> DataFrame:
    """Add the rural/urban class by normalised municipality name and state code.

    Keeps every column of ``linked`` and adds ``class_geo`` and ``tipo_cnes``; a row
    with several matches appears once per match, one without (or with no state
    code) once with NULL class.
    """
    right = geo.select(
        normalize_name(F.col("MUNICIPIO")).alias("_k_mun"),
        F.col("UF").alias("_k_sigla"),
        F.col("CLASS_GEO").alias("class_geo"))
    left = linked.withColumn("_k_mun", normalize_name(F.col("nome_mun")))
    j = left.join(bounded_broadcast(right, MAX_DIMENSION_ROWS),
                  (left["_k_mun"] == right["_k_mun"]) & (left["sigla_uf"] == right["_k_sigla"]),
                  "left")
    return (j.drop(left["_k_mun"]).drop(right["_k_mun"]).drop("_k_sigla")
            .withColumn("tipo_cnes", collapse_geo_class(F.col("class_geo"))))


def municipality_geo_class(linked: DataFrame, geo: DataFrame) -> DataFrame:
    """Rural, intermediate or urban class of each municipality: code, name, state, class."""
    return attach_geo_class(linked, geo).select(
        "cod_mun", "nome_mun", "sigla_uf", "class_geo", "tipo_cnes")


def municipality_profile(dim: DataFrame, socio: DataFrame, geo: DataFrame) -> DataFrame:
    """Every municipality with names, state code, indices and class (one row per match)."""
    return attach_geo_class(link_socioeconomic(dim, socio), geo)


def unmatched(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` on ``keys``."""
    return left.join(right.select(*keys).distinct(), keys, "left_anti")


def attach_labels(df: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Put cluster labels beside rows by id (never by row position)."""
    return df.join(labels, id_col, "inner")


def facility_registry_link(totals: DataFrame, snapshot: DataFrame) -> DataFrame:
    """December registry attributes per facility-year of births (left join).

    Matches on canonical facility id, year and the snapshot's municipality code;
    ``matched`` tells whether a snapshot row matched.
    """
    snap = snapshot.select(
        "cnes", "ano", F.col("cod_mun").alias("cod_mun"), "vinc_sus", "def_tp_prest",
        "salas_parto_normal", "leitos_prepartos", F.lit(True).alias("_m"))
    j = totals.join(snap, ["cnes", "ano", "cod_mun"], "left")
    return j.select("cod_mun", "cnes", "ano", "n_cnes", "vinc_sus", "def_tp_prest",
                    "salas_parto_normal", "leitos_prepartos",
                    F.coalesce(F.col("_m"), F.lit(False)).alias("matched"))


def attach_boundaries(df: DataFrame, boundaries: DataFrame, code: str = "cod_mun") -> DataFrame:
    """Every boundary polygon with the rows of ``df`` for its municipality (left join).

    ``df`` should already be aggregated to one row per municipality; the polygon is
    carried as opaque well-known-binary.
    """
    bnd = boundaries.select("code_muni", "geom", F.substring("code_muni", 1, 6).alias(code))
    return bnd.join(df, code, "left")


def suggest_matches(dim: DataFrame, socio: DataFrame) -> DataFrame:
    """The most similar unused socioeconomic row for each municipality that :func:`link_socioeconomic` can't match.

    Candidates lie in the same state, by normalised name, and match no municipality themselves. ``distance`` is the number of
    characters to insert, delete or replace between the normalised names. Equal distances go to the smallest normalised name,
    then the smallest name as given. A municipality without a name, or in a state without candidates, gets NULLs. The best
    candidate so far is all that is kept while names are compared, so pairs are neither stored nor shuffled.
    """
    keys = ["_k_mun", "_k_uf"]
    left = dim.select("cod_mun", "nome_mun", "nome_uf", normalize_name(F.col("nome_mun")).alias("_k_mun"),
                      normalize_name(F.col("nome_uf")).alias("_k_uf"))
    right = socio.select("municipio", normalize_name(F.col("municipio")).alias("_k_mun"),
                         normalize_name(F.col("estado")).alias("_k_uf")).distinct()
    unused = right.join(bounded_broadcast(left.select(*keys).distinct(), MAX_DIMENSION_ROWS), keys, "left_anti")
    unused = unused.select("municipio", F.col("_k_mun").alias("_name"), "_k_uf")
    open_ = left.join(bounded_broadcast(right.select(*keys).distinct(), MAX_DIMENSION_ROWS), keys, "left_anti")
    pairs = open_.join(bounded_broadcast(unused, MAX_DIMENSION_ROWS), "_k_uf", "left")
    distance = F.levenshtein("_k_mun", "_name")
    best = F.min(F.when(distance.isNotNull(), F.struct(distance.alias("distance"), "_name", "municipio")))
    return pairs.groupBy("cod_mun", "nome_mun", "nome_uf").agg(best.alias("_best")).select(
        "cod_mun", "nome_mun", "nome_uf", "_best.municipio", "_best.distance")
