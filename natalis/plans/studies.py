"""Studies on births and places: risk factors, case mix, travel, rate maps, data checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis import specs
from natalis.cluster import features as FE
from natalis.functions.clean import blank_to_null, collapse_levels
from natalis.functions.text import strip_check_digit
from natalis.operators import logistic
from natalis.operators.link import MAX_DIMENSION_ROWS
from natalis.operators.reshape import clean_names, drop_matching
from natalis.plans import facility as P
from natalis.session import bounded_broadcast, persist_table, scratch_path
from natalis.sources import births as B
from natalis.sources.tables import read_table

OUTCOMES = ["espontaneo", "eletivo"]


def study_sample(spark: SparkSession, base: str, year: int = specs.STUDY_YEAR) -> DataFrame:
    """Which facilities the study keeps, why others drop out, and features of those kept.

    The rows are written by ``kept``, so clustering reads the kept facilities' folder alone.
    """
    path = scratch_path(spark, f"study_sample-{P.panel_slug(base)}")
    sample = FE.study_sample(P.core_panel_frame(spark, base), year)
    sample.write.partitionBy("kept").parquet(path)
    return spark.read.schema(sample.schema).parquet(path).select(*sample.columns)


# Factors of preterm birth, each with its reference level first.
RISK_FACTORS = {
    "idade": ["de_19_a_35_anos", "menor_que_19_anos", "maior_que_35_anos"],
    "gravidez": ["unica", "multipla"],
    "racacormae": ["branca_amarela", "preta_parda", "indigena"],
    "qtdfilvivo": ["nenhum", "de_1_a_3_filhos", "mais_que_3_filhos"],
    "consprenat": ["maior_ou_igual_a_6_consultas", "menor_que_6_consultas"],
}
# Raw fields behind the factors and the preterm type.
RISK_FIELDS = ["IDADEMAE", "GRAVIDEZ", "RACACORMAE", "QTDFILVIVO", "CONSPRENAT", "GESTACAO", "STTRABPART", "STCESPARTO"]


def _factor(name: str) -> Column:
    """The birth's level of a factor, labels pooled as in the facility panel."""
    source = B.band_column(name) if name in specs.BANDS else name
    return collapse_levels(F.col(source), dict(specs.PANEL_COUNTS[name][1])).alias(name)


def preterm_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted odds ratios of spontaneous and of elective preterm birth, each against term births.

    Births are counted by raw values in one pass, and these counts by factor levels; each model is fitted to those.
    """
    births = B.births_for_counting(B.count_raw_values(P.current_births(spark, base), RISK_FIELDS), ("n_births",))
    # One row per combination of levels. Missing levels are dropped here: as a filter in Spark, they would be
    # looked for in the raw values, with all cleaning done twice.
    cells = (births.select("n_births", "tipo_premat", *[_factor(f) for f in RISK_FACTORS])
             .groupBy("tipo_premat", *RISK_FACTORS).agg(F.sum("n_births").alias("count")).toPandas().dropna())
    rows = []
    for outcome in OUTCOMES:
        own = cells[cells["tipo_premat"].isin([outcome, "termo"])]
        own = own.assign(n=own["count"], events=own["count"].where(own["tipo_premat"] == outcome, 0))
        own = own.groupby(list(RISK_FACTORS), as_index=False)[["n", "events"]].sum()
        rows += [(outcome, *r) for r in logistic.odds_ratios(own, RISK_FACTORS).itertuples(index=False, name=None)]
    return spark.createDataFrame(rows, "outcome string, factor string, level string, n long, n_preterm long, "
                                       "odds_ratio double, low double, high double")


# What a facility's expected preterm births are adjusted for, beside the year.
CASE_MIX = ["idade", "racacormae", "escmae2010", "qtdfilvivo", "gravidez"]
MAX_STRATA = 1_000_000


def case_mix_adjusted_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Observed preterm births per facility and year against those expected from its mothers.

    Births are counted once by facility and stratum, and the counts are stored; each stratum's overall
    shares are then joined to them. Missing characteristics are a level.
    """
    level = lambda c: F.coalesce(F.col(B.band_column(c) if c in specs.BANDS else c), F.lit("")).alias(c)
    # Births without a type are left out of the counts, not filtered before: that would clean every birth twice.
    cells = (P.facility_births(spark, base).groupBy("cnes", "ano", *[level(c) for c in CASE_MIX])
             .agg(F.count("tipo_premat").alias("births"),
                  *[F.count_if(F.col("tipo_premat") == o).alias(o) for o in OUTCOMES]).where("births > 0"))
    cells = persist_table(cells, scratch_path(spark, f"case_mix-{P.panel_slug(base)}"))
    strata = cells.groupBy("ano", *CASE_MIX).agg(
        *[(F.sum(o) / F.sum("births")).alias(f"p_{o}") for o in OUTCOMES])
    joined = cells.join(bounded_broadcast(strata, MAX_STRATA), ["ano", *CASE_MIX])
    births, sums = F.col("births"), []
    for o in OUTCOMES:
        p = F.col(f"p_{o}")
        sums.append(F.struct(F.lit(o).alias("outcome"), F.sum(o).alias("observed"), F.sum(births * p).alias("expected"),
                             F.sum(births * p * (1 - p)).alias("variance")))
    out = (joined.groupBy("cnes", "ano").agg(F.sum("births").alias("births"), F.array(*sums).alias("outcomes"))
           .select("cnes", "ano", "births", F.inline("outcomes")))
    outside = F.abs(F.col("observed") - F.col("expected")) > 3 * F.sqrt("variance")
    return out.select("cnes", "ano", "outcome", "births", "observed", "expected", "variance",
                      F.try_divide("observed", "expected").alias("ratio"), outside.alias("outside"))


def _births_by_place(spark: SparkSession, base: str, *keys: Column) -> DataFrame:
    """Births and preterm births by type, counted by ``keys`` over the raw columns."""
    births = P.current_births(spark, base)
    raw = births.select("*", *keys)
    names = raw.columns[len(births.columns):]
    return (B.births_for_counting(raw, tuple(names)).groupBy("ano", *names)
            .agg(F.count(F.lit(1)).alias("births"),
                 *[F.count_if(F.col("tipo_premat") == o).alias(o) for o in OUTCOMES]))


def birth_travel(spark: SparkSession, base: str) -> DataFrame:
    """Where the mothers of each municipality give birth, per year.

    Births are counted by pair of municipalities first; a municipality then has one row
    per destination.
    """
    pairs = _births_by_place(spark, base, blank_to_null(F.col("CODMUNRES")).alias("cod_mun"),
                             blank_to_null(F.col("CODMUNNASC")).alias("destination")
                             ).dropna(subset=["cod_mun", "destination"])
    away = F.col("destination") != F.col("cod_mun")
    preterm = F.col("espontaneo") + F.col("eletivo")
    total = lambda cond, c: F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("long")
    main = F.min(F.when(away, F.struct((-F.col("births")).alias("less"), "destination")))
    return (pairs.groupBy("ano", "cod_mun").agg(
        F.sum("births").alias("births"), total(away, F.col("births")).alias("away"),
        total(~away, preterm).alias("preterm_home"), total(away, preterm).alias("preterm_away"),
        F.count_if(away).alias("n_destinations"), main.alias("main"))
        .select("ano", "cod_mun", "births", "away", "preterm_home", "preterm_away", "n_destinations",
                F.col("main.destination").alias("main_destination"),
                F.coalesce(-F.col("main.less"), F.lit(0)).alias("main_births")))


def residence_rate_map(spark: SparkSession, base: str) -> DataFrame:
    """Map layer of preterm rates by the mother's municipality, raw and steadied.

    A municipality's rate is drawn towards the overall rate, the more the fewer births it
    has (global empirical Bayes). Municipalities without births get the overall rate.
    """
    places = read_table(spark, base, "municipal_boundaries").select(
        "code_muni", "geom", strip_check_digit(F.col("code_muni")).alias("cod_mun"))
    counts = (_births_by_place(spark, base, blank_to_null(F.col("CODMUNRES")).alias("cod_mun"))
              .groupBy("cod_mun").agg(*[F.sum(c).alias(c) for c in ("births", *OUTCOMES)])
              .where(F.length("cod_mun") == 6).join(places.select("cod_mun").distinct(), "cod_mun", "left_semi"))
    counts = counts.withColumns({f"rate_{o}": F.col(o) / F.col("births") for o in OUTCOMES}).cache()
    overall = counts.agg(F.avg("births").alias("b"), *[
        F.try_divide(F.sum(o), F.sum("births")).alias(o) for o in OUTCOMES]).first()
    smooth = {}
    if overall["b"]:
        spread = counts.agg(*[
            (F.sum(F.col("births") * F.pow(F.col(f"rate_{o}") - F.lit(overall[o]), 2)) / F.sum("births")).alias(o)
            for o in OUTCOMES]).first()
        for o in OUTCOMES:
            m = overall[o]
            between = max(spread[o] - m / overall["b"], 0.0)
            weight = F.try_divide(F.lit(between), F.lit(between) + F.lit(m) / F.col("births"))
            smooth[o] = F.lit(m) + F.coalesce(weight * (F.col(f"rate_{o}") - F.lit(m)), F.lit(0.0))
    layer = places.join(bounded_broadcast(counts, MAX_DIMENSION_ROWS), "cod_mun", "left")
    return layer.select("code_muni", "geom", F.coalesce("births", F.lit(0)).cast("long").alias("births"),
                        *[f"rate_{o}" for o in OUTCOMES],
                        *[smooth.get(o, F.lit(None).cast("double")).alias(f"smooth_{o}") for o in OUTCOMES])


# Columns of the linked tables that the final panel does without: whole names, and parts of names.
UNUSED_COLUMNS = ["uf", "mun_adotado", "mes_competen", "cont", "pf_pj", "ir", "centrobs", "est_pop", "qtd_prof",
                  "valor_total"]
UNUSED_PARTS = ["def", "salas", "leitos", "1991", "2000", "renda", "educacao", "longevidade", "percent"]


def column_profile(df: DataFrame, source: str) -> DataFrame:
    """Tidy name, use and fill of each column of ``df``.

    All columns are counted in one pass over their distinct values, which partial
    aggregation keeps even where one value fills most rows.
    """
    tidy = clean_names(df)
    kept = drop_matching(tidy, UNUSED_COLUMNS, UNUSED_PARTS).columns
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").cast("string").alias("value"))
                      for i, c in enumerate(df.columns)])
    counts = df.select(F.inline(cells)).groupBy("i", "value").count().groupBy("i").agg(
        F.sum("count").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"))
    names = df.sparkSession.createDataFrame(
        [(i, c, t, t in kept) for i, (c, t) in enumerate(zip(df.columns, tidy.columns))],
        "i int, column string, clean_name string, kept boolean")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(counts, "i", "left").select(
        F.lit(source).alias("source"), "column", "clean_name", "kept", *map(count, ("n_rows", "n_missing", "n_distinct")))


def panel_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the registry and of the socioeconomic table, as the final panel would take them."""
    registry = P.registry_rows(spark, base).select(*specs.REGISTRY_COLUMNS)
    return column_profile(registry, "registry").unionByName(
        column_profile(read_table(spark, base, "socioeconomic"), "socioeconomic"))
