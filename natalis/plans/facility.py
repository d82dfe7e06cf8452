"""Facility-year jobs: births counted per facility, registry links and the panel.

Each public function takes ``(spark, base)``, where ``base`` is a folder of Parquet
tables named after their contents, and returns a DataFrame. The facts are shuffled
once, in the facility-year aggregate; every dimension join happens after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis import specs
from natalis.functions.text import canonical_id, composite_key, trim_ws
from natalis.operators import link
from natalis.operators.reshape import category_counts, unpivot_counts
from natalis.session import bounded_broadcast, persist_table, scratch_path, wide_steps_compiled
from natalis.sources import births as B
from natalis.sources import registry as R
from natalis.sources.directory import municipality_dimension as _dimension
from natalis.sources.tables import read_in_file_order, read_table

KEYS = ["cod_mun", "cnes", "ano"]


# ---------------------------------------------------------------- inputs

def current_births(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of each year's latest load."""
    return B.latest_loads(read_table(spark, base, "birth_records"))


def facility_births(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, banded births keyed by facility and municipality of birth.

    Rows without a canonical facility id are dropped (home births and others).
    """
    b = B.births_for_counting(current_births(spark, base))
    return (b.withColumn("cnes", F.col("codestab"))
            .withColumn("cod_mun", F.col("codmunnasc"))
            .where(F.col("cnes").isNotNull()))


def registry_rows(spark: SparkSession, base: str) -> DataFrame:
    """Flattened registry rows, retried pages once."""
    return R.flatten_registry_pages(read_table(spark, base, "registry_pages"))


def december_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One December registry record per facility and year."""
    return R.registry_december_snapshot(registry_rows(spark, base))


def dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per municipality from the district directory."""
    return _dimension(read_in_file_order(spark, base, "territorial_directory"))


# ---------------------------------------------------------------- count specs

def long_levels() -> list[tuple[str, str, str]]:
    """(column of :func:`long_counts`, variable, level) of every decoded and banded level."""
    return [(f"{v}_{i}", v, label) for v, labels in B.counted_levels().items() for i, label in enumerate(labels)]


def level_counts(spark: SparkSession, base: str, levels: dict, year: int | None = None) -> DataFrame:
    """Births (``n_cnes``) and level counts per facility-year, of all years or one, stored and read back.

    ``levels`` is as :func:`category_counts` takes it, with levels by their place in ``counted_levels``.
    """
    births = B.births_by_level(current_births(spark, base)).where(F.col("cnes").isNotNull())
    if year is not None:
        births = births.where(F.col("ano") == year)
    counts = category_counts(births, KEYS, levels, total="n_cnes")
    with wide_steps_compiled(spark):
        return persist_table(counts, scratch_path(spark, f"level_counts-{panel_slug(base)}"))


def long_counts(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """:func:`level_counts` of every level of every variable."""
    every = {v: (v, [(str(i), [i]) for i in range(len(labels))]) for v, labels in B.counted_levels().items()}
    return level_counts(spark, base, every, year)


PRETERM_COUNTS = ["tipopremat_eletivo", "tipopremat_espontaneo", "tipopremat_termo",
                  "consprenat_menor_que_6_consultas"]


def _preterm_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("n_cnes"),
        F.count_if(F.col("tipo_premat") == "eletivo").alias("tipopremat_eletivo"),
        F.count_if(F.col("tipo_premat") == "espontaneo").alias("tipopremat_espontaneo"),
        F.count_if(F.col("tipo_premat") == "termo").alias("tipopremat_termo"),
        F.count_if(F.col("consprenat") < 6).alias("consprenat_menor_que_6_consultas"),
    ]


# ---------------------------------------------------------------- facility-year counts

def facility_year_totals(spark: SparkSession, base: str) -> DataFrame:
    """Births per facility, municipality of birth and year, with the composite key."""
    t = facility_births(spark, base).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_cnes"))
    return t.select(composite_key(F.col("cod_mun"), F.col("cnes")).alias("chave_id"),
                    *KEYS, "n_cnes")


def facility_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Births per facility-year in every level of each decoded and banded variable.

    One wide aggregate (a conditional count per level) is stored and unpivoted to long
    form; levels with no birth are left out.
    """
    return unpivot_counts(long_counts(spark, base), KEYS, long_levels()).select(*KEYS, "variable", "level", "n")


def keyed_births(births: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned, banded births of any raw frame, keyed by facility and municipality."""
    b = B.births_for_counting(births, keep)
    return (b.withColumn("cnes", F.col("codestab")).withColumn("cod_mun", F.col("codmunnasc"))
            .where(F.col("cnes").isNotNull()))


def preterm_counts(births: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Facility-year preterm counts of raw birth rows, also by the raw columns ``by``."""
    return keyed_births(births, by).groupBy(*KEYS, *by).agg(*_preterm_aggs())


def facility_preterm_counts(spark: SparkSession, base: str) -> DataFrame:
    """Births and elective, spontaneous, term and few-visit counts per facility-year."""
    return facility_births(spark, base).groupBy(*KEYS).agg(*_preterm_aggs())


def births_by_residence(spark: SparkSession, base: str) -> DataFrame:
    """Births per municipality of residence, facility and year, with place names.

    Counts first (one shuffle of the facts), names after, by broadcast.
    """
    b = current_births(spark, base).select(
        trim_ws(F.col("CODMUNRES")).alias("Codigo"),
        canonical_id(F.col("CODESTAB")).alias("CNES"),
        F.col("ano").alias("Ano"))
    b = b.withColumn("Codigo", F.nullif(F.col("Codigo"), F.lit("")))
    counts = b.groupBy("Codigo", "CNES", "Ano").agg(F.count(F.lit(1)).alias("Nascimentos"))
    dim = dimension(spark, base).select(
        F.col("cod_mun").alias("Codigo"), F.col("nome_mun").alias("Municipio"),
        F.col("nome_uf").alias("UF"))
    j = counts.join(bounded_broadcast(dim, link.MAX_DIMENSION_ROWS), "Codigo", "left")
    return j.select("UF", "Municipio", "Codigo", "CNES", "Ano", "Nascimentos")


def canonical_facility_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every raw facility id of births and registry with its canonical form and uses."""
    births = (current_births(spark, base).where(F.col("CODESTAB").isNotNull())
              .select(F.col("CODESTAB").alias("raw_id"), F.lit(1).alias("b"),
                      F.lit(0).alias("r")))
    reg = (registry_rows(spark, base).where(F.col("CNES").isNotNull())
           .select(F.col("CNES").alias("raw_id"), F.lit(0).alias("b"), F.lit(1).alias("r")))
    u = births.unionByName(reg).groupBy("raw_id").agg(
        F.sum("b").cast("bigint").alias("n_births"),
        F.sum("r").cast("bigint").alias("n_registry_rows"))
    return u.select("raw_id", canonical_id(F.col("raw_id")).alias("canonical_id"),
                    "n_births", "n_registry_rows")


# ---------------------------------------------------------------- registry and names

def facility_registry_link(spark: SparkSession, base: str) -> DataFrame:
    """December registry attributes for each facility-year of births."""
    return link.facility_registry_link(facility_year_totals(spark, base),
                                       december_snapshot(spark, base))


def unmatched_registry_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Facility-years with births but no December registry record in their municipality."""
    linked = facility_registry_link(spark, base).where(~F.col("matched"))
    any_row = december_snapshot(spark, base).select("cnes", "ano", F.lit(True).alias("_any"))
    j = linked.join(any_row, ["cnes", "ano"], "left")
    reason = F.when(F.col("_any"), F.lit("other_municipality")).otherwise(F.lit("no_registry_row"))
    return j.select("cod_mun", "cnes", "ano", "n_cnes", reason.alias("reason"))


def municipality_dimension(spark: SparkSession, base: str) -> DataFrame:
    """One row per municipality with six- and seven-digit codes and names."""
    return dimension(spark, base)


def link_socioeconomic(spark: SparkSession, base: str) -> DataFrame:
    """Municipal and state indices per municipality by normalised names."""
    return link.link_socioeconomic(dimension(spark, base),
                                   read_table(spark, base, "socioeconomic"))


def suggest_municipality_matches(spark: SparkSession, base: str) -> DataFrame:
    """Repair list: the most similar unused socioeconomic row of each unmatched municipality, also written as a table."""
    found = link.suggest_matches(dimension(spark, base), read_table(spark, base, "socioeconomic"))
    return persist_table(found, scratch_path(spark, f"suggested_matches-{panel_slug(base)}"))


def municipality_geo_class(spark: SparkSession, base: str) -> DataFrame:
    """Rural, intermediate or urban class of each municipality."""
    return link.municipality_geo_class(link_socioeconomic(spark, base),
                                       read_table(spark, base, "geo_classes"))


def municipality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Names, state code, indices and class per municipality, one row per match."""
    return link.municipality_profile(dimension(spark, base),
                                     read_table(spark, base, "socioeconomic"),
                                     read_table(spark, base, "geo_classes"))


def unmatched_municipality_names(spark: SparkSession, base: str) -> DataFrame:
    """Municipalities whose names found no socioeconomic or no class row."""
    prof = municipality_profile(spark, base)
    flags = prof.groupBy("cod_mun").agg(
        F.first("nome_mun").alias("nome_mun"), F.first("nome_uf").alias("nome_uf"),
        (~F.bool_or(F.col("sigla_uf").isNotNull())).alias("no_socioeconomic"),
        (~F.bool_or(F.col("class_geo").isNotNull())).alias("no_geo_class"))
    flags = flags.where(F.col("no_socioeconomic") | F.col("no_geo_class"))
    births = (facility_year_totals(spark, base).groupBy("cod_mun")
              .agg(F.sum("n_cnes").alias("n_births")))
    j = flags.join(births, "cod_mun", "left")
    return j.select("cod_mun", "nome_mun", "nome_uf", "no_socioeconomic", "no_geo_class",
                    F.coalesce(F.col("n_births"), F.lit(0)).cast("bigint").alias("n_births"))


# ---------------------------------------------------------------- panels

CORE_ORDER = ["chave_id", "ano", "nome_uf", "sigla_uf", "cod_mun", "nome_mun", "cnes",
              "tipo_cnes", "n_cnes", "tipopremat_eletivo", "tipopremat_espontaneo",
              "consprenat_menor_que_6_consultas", "vinc_sus", "idhm_2010_municipio",
              "idhm_2010_estado", "indice_de_gini_2010_municipio", "indice_de_gini_2010_estado"]


def _link_panel(spark: SparkSession, base: str, counts: DataFrame) -> DataFrame:
    """Add key, geography, class, indices and registry link to facility-year counts."""
    prof = municipality_profile(spark, base).select(
        "cod_mun", "nome_mun", "nome_uf", "sigla_uf", "tipo_cnes", "idhm_2010_municipio",
        "idhm_2010_estado", "indice_de_gini_2010_municipio", "indice_de_gini_2010_estado")
    # The snapshot has one row per (cnes, ano), so this left join keeps every
    # facility-year once and the facts are aggregated only once.
    snap = december_snapshot(spark, base).select("cnes", "ano", "cod_mun", "vinc_sus")
    j = (counts.join(bounded_broadcast(prof, 4 * link.MAX_DIMENSION_ROWS), "cod_mun", "left")
         .join(snap, ["cnes", "ano", "cod_mun"], "left"))
    return j.withColumn("chave_id", composite_key(F.col("cod_mun"), F.col("cnes")))


def core_panel_frame(spark: SparkSession, base: str, counts: DataFrame | None = None) -> DataFrame:
    """The linked facility-year panel as a lazy plan (see :func:`facility_core_panel`).

    ``counts`` are stored facility-year counts; without them the births are counted.
    """
    counts = facility_preterm_counts(spark, base) if counts is None else counts
    return _link_panel(spark, base, counts).select(*CORE_ORDER)


def panel_slug(base: str) -> str:
    """A folder-safe name for an input base, so outputs of different inputs stay apart."""
    import hashlib
    return hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]


def facility_core_panel(spark: SparkSession, base: str) -> DataFrame:
    """Linked facility-year panel: counts, geography, registry link and indices.

    All joins are left joins after the facility-year aggregate, so no facility-year
    is lost; a municipality with several name matches repeats its facility-years.
    The panel is written as Parquet partitioned by year, to a fresh folder, and read back.
    """
    path = scratch_path(spark, f"facility_core_panel-{panel_slug(base)}")
    (core_panel_frame(spark, base).write.mode("overwrite")
     .partitionBy("ano").parquet(path))
    return spark.read.parquet(path).select(*CORE_ORDER)


def _panel_count_specs() -> dict:
    """Panel count specs with each label as its place in ``counted_levels``."""
    known = B.counted_levels()
    return {prefix: (col, [(suffix, [known[col].index(label) for label in labels]) for suffix, labels in levels])
            for prefix, (col, levels) in specs.PANEL_COUNTS.items()}


def build_facility_panel(spark: SparkSession, base: str) -> DataFrame:
    """The full 69-column facility-year panel, from raw births, registry and dimensions.

    Nine key and link columns, the 55 level counts of the 18 panel variables
    (absent levels as 0), ``vinc_sus`` and the four indices. The births pass
    through one aggregate; the level counts are conditional counts inside it.
    """
    counts = category_counts(B.births_by_level(current_births(spark, base)).where(F.col("cnes").isNotNull()),
                             KEYS, _panel_count_specs(), total="n_cnes")
    count_cols = [c for c in counts.columns if c not in KEYS and c != "n_cnes"]
    j = _link_panel(spark, base, counts)
    return j.select("chave_id", "ano", "nome_uf", "sigla_uf", "cod_mun", "nome_mun", "cnes",
                    "tipo_cnes", "n_cnes", *count_cols, "vinc_sus", "idhm_2010_municipio",
                    "idhm_2010_estado", "indice_de_gini_2010_municipio",
                    "indice_de_gini_2010_estado")
