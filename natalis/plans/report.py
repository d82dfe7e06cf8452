"""Descriptive jobs over the facility-year panel: rates, roll-ups, correlations, boxes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis import specs
from natalis.functions.clean import label_flag
from natalis.operators import ranks
from natalis.operators.reshape import complete_cases
from natalis.plans import facility as P
from natalis.session import output_path
from natalis.sources.delimited import write_delimited


def _rate(events: str, total: str = "n_cnes"):
    return F.try_divide(F.sum(events).cast("double"), F.sum(total))


def _share(events: str, total: str = "n_cnes"):
    return F.try_divide(F.col(events).cast("double"), F.col(total))


# ---------------------------------------------------------------- correlations

def correlation_screen(spark: SparkSession, base: str, year: int = specs.STUDY_YEAR) -> DataFrame:
    """Pearson r between every category share and the two preterm-type shares.

    Rows are the year's facility-years. Category counts are sparse (absent levels
    are 0), so sums run over present rows only and the absent rows' contribution is
    added in closed form: with x = 0 on absent rows, the centred sums are
    Sxx = sum_p (x - mx)^2 + (N - n_p) mx^2 and Sxy = sum_p (x - mx)(y - my) +
    mx sum_p (y - my). r is NULL when either side is constant or N < 2.
    """
    wide = P.long_counts(spark, base, year)
    levels = [(a, v, lv) for a, v, lv in P.long_levels() if v not in specs.SCREEN_EXCLUDED_VARIABLES]
    esp = next(a for a, v, lv in P.long_levels() if v == "tipo_premat" and lv == "espontaneo")
    ele = next(a for a, v, lv in P.long_levels() if v == "tipo_premat" and lv == "eletivo")
    rows = wide.select(
        "cod_mun", "cnes", "n_cnes",
        _share(esp).alias("y_espontaneo"), _share(ele).alias("y_eletivo"),
        *[F.col(a) for a, _, _ in levels])
    # Outcome moments over all rows: a handful of scalars, brought to the driver.
    outs_ = ("espontaneo", "eletivo")
    m = rows.agg(F.count(F.lit(1)).alias("N"),
                 *[F.avg(f"y_{o}").alias(f"my_{o}") for o in outs_],
                 *[F.min(f"y_{o}").alias(f"miny_{o}") for o in outs_],
                 *[F.max(f"y_{o}").alias(f"maxy_{o}") for o in outs_]).first().asDict()
    n_all = m["N"]
    my = {o: (m[f"my_{o}"] if m[f"my_{o}"] is not None else 0.0) for o in outs_}
    syy = rows.agg(*[F.sum((F.col(f"y_{o}") - F.lit(my[o])) ** 2).alias(o)
                     for o in outs_]).first().asDict()
    args = ", ".join(f"'{v}', '{lv}', `{a}`" for a, v, lv in levels)
    long = rows.selectExpr(
        "n_cnes", "y_espontaneo", "y_eletivo",
        f"stack({len(levels)}, {args}) as (variable, level, cnt)").where("cnt > 0")
    long = long.withColumn("x", F.col("cnt") / F.col("n_cnes"))
    mx = long.groupBy("variable", "level").agg(
        (F.sum("x") / F.lit(n_all)).alias("mx"), F.count(F.lit(1)).alias("n_p"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"))
    # One row per exposure level: bounded by the codebooks and bands.
    lx = long.join(F.broadcast(mx), ["variable", "level"])
    sums = lx.groupBy("variable", "level").agg(
        F.first("mx").alias("mx"), F.first("n_p").alias("n_p"),
        F.first("min_x").alias("min_x"), F.first("max_x").alias("max_x"),
        F.sum((F.col("x") - F.col("mx")) ** 2).alias("sxx_p"),
        *[F.sum((F.col("x") - F.col("mx")) * (F.col(f"y_{o}") - F.lit(my[o]))).alias(f"sxy_p_{o}")
          for o in outs_],
        *[F.sum(F.col(f"y_{o}") - F.lit(my[o])).alias(f"sy_p_{o}") for o in outs_])
    outs = []
    for o in outs_:
        sxx = F.col("sxx_p") + (F.lit(n_all) - F.col("n_p")) * F.col("mx") ** 2
        sxy = F.col(f"sxy_p_{o}") + F.col("mx") * F.col(f"sy_p_{o}")
        x_const = (F.col("n_p") == F.lit(n_all)) & (F.col("min_x") == F.col("max_x"))
        y_const = m[f"miny_{o}"] is None or m[f"miny_{o}"] == m[f"maxy_{o}"]
        r = F.when(~x_const & F.lit(not y_const) & F.lit(n_all >= 2),
                   sxy / F.sqrt(sxx * F.lit(syy[o] or 0.0)))
        outs.append(sums.select("variable", "level", F.lit(o).alias("outcome"),
                                F.lit(n_all).cast("bigint").alias("n"), r.alias("r")))
    return outs[0].unionByName(outs[1])


# ---------------------------------------------------------------- roll-ups

def state_indicators(spark: SparkSession, base: str, year: int = specs.STUDY_YEAR,
                     patches: dict[str, float] | None = None) -> DataFrame:
    """Per state in a year: pooled preterm rates and mean state indices.

    ``patches`` overrides the state HDI by state code; the study's preset sets the
    Federal District (``DF``) to 0.824.
    """
    patches = {"DF": 0.824} if patches is None else patches
    panel = P.core_panel_frame(spark, base).where(
        (F.col("ano") == year) & F.col("nome_uf").isNotNull())
    agg = panel.groupBy("nome_uf").agg(
        F.sum("n_cnes").alias("births"),
        _rate("tipopremat_espontaneo").alias("taxa_espontaneo"),
        _rate("tipopremat_eletivo").alias("taxa_eletivo"),
        F.avg("idhm_2010_estado").alias("idhm_estado"),
        F.avg("indice_de_gini_2010_estado").alias("gini_estado"),
        F.collect_set("sigla_uf").alias("_siglas"))
    idhm = F.col("idhm_estado")
    for code, value in patches.items():
        idhm = F.when(F.array_contains("_siglas", code), F.lit(value)).otherwise(idhm)
    return agg.select("nome_uf", "births", "taxa_espontaneo", "taxa_eletivo",
                      idhm.alias("idhm_estado"), "gini_estado")


def _shares_long(panel: DataFrame, group: list[str]) -> DataFrame:
    return panel.select(
        *group, F.stack(F.lit(2), F.lit("espontaneo"), _share("tipopremat_espontaneo"),
                        F.lit("eletivo"), _share("tipopremat_eletivo")).alias("variable", "value"))


def box_stats_by_sus(spark: SparkSession, base: str, year: int = specs.STUDY_YEAR) -> DataFrame:
    """Box-plot statistics of the preterm shares, split by public-system link."""
    panel = (P.core_panel_frame(spark, base)
             .where((F.col("ano") == year) & F.col("vinc_sus").isNotNull())
             .withColumn("grupo", label_flag(F.col("vinc_sus"))))
    long = _shares_long(panel, ["grupo"])
    return ranks.box_stats(long, ["grupo", "variable"], "value")


COMPLETE_PANEL = ["nome_uf", "nome_mun", "cnes", "tipo_cnes", "vinc_sus", "n_cnes",
                  "indice_de_gini_2010_municipio", "idhm_2010_municipio"]


def yearly_rate_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per year over complete facility-years: pooled rates and spontaneous/elective ratio."""
    panel = complete_cases(P.core_panel_frame(spark, base), COMPLETE_PANEL)
    agg = panel.groupBy("ano").agg(
        F.sum("n_cnes").alias("births"),
        _rate("tipopremat_espontaneo").alias("rate_espontaneo"),
        _rate("tipopremat_eletivo").alias("rate_eletivo"))
    return agg.withColumn("ratio", F.try_divide(F.col("rate_espontaneo"), F.col("rate_eletivo")))


def panel_overview(spark: SparkSession, base: str) -> DataFrame:
    """Rows, facilities, municipalities, births and unlinked rows of the panel per year."""
    return P.core_panel_frame(spark, base).groupBy("ano").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("cnes").alias("n_facilities"),
        F.count_distinct("cod_mun").alias("n_municipalities"),
        F.sum("n_cnes").alias("births"),
        F.count_if(F.col("vinc_sus").isNull()).alias("n_unlinked"))


def preterm_rates_by_geo_class(spark: SparkSession, base: str) -> DataFrame:
    """Pooled preterm and few-visit rates per municipality class and year."""
    return P.core_panel_frame(spark, base).groupBy("tipo_cnes", "ano").agg(
        F.count_distinct("cnes").alias("n_facilities"),
        F.sum("n_cnes").alias("births"),
        _rate("tipopremat_espontaneo").alias("rate_espontaneo"),
        _rate("tipopremat_eletivo").alias("rate_eletivo"),
        _rate("consprenat_menor_que_6_consultas").alias("rate_consprenat_menor_6"))


def preterm_rates_by_state_year(spark: SparkSession, base: str) -> DataFrame:
    """Pooled preterm rates and public-system share of births per state and year."""
    return P.core_panel_frame(spark, base).groupBy("nome_uf", "ano").agg(
        F.sum("n_cnes").alias("births"),
        _rate("tipopremat_espontaneo").alias("rate_espontaneo"),
        _rate("tipopremat_eletivo").alias("rate_eletivo"),
        F.try_divide(
            F.sum(F.when(F.col("vinc_sus") == 1, F.col("n_cnes")).otherwise(0)).cast("double"),
            F.sum(F.when(F.col("vinc_sus").isNotNull(), F.col("n_cnes")))).alias("share_public"))


def preterm_rates_by_sus(spark: SparkSession, base: str) -> DataFrame:
    """Pooled preterm rates per year for facilities linked or not to the public system."""
    counts = P.facility_preterm_counts(spark, base)
    linked = P.link.facility_registry_link(
        counts.select(*P.KEYS, "n_cnes"), P.december_snapshot(spark, base)
    ).select(*P.KEYS, "vinc_sus")
    j = counts.join(linked, P.KEYS, "left").withColumn("grupo", label_flag(F.col("vinc_sus")))
    return j.groupBy("ano", "grupo").agg(
        F.count(F.lit(1)).alias("n_facility_years"),
        F.sum("n_cnes").alias("births"),
        _rate("tipopremat_espontaneo").alias("rate_espontaneo"),
        _rate("tipopremat_eletivo").alias("rate_eletivo"))


def approx_share_quantiles_by_state(spark: SparkSession, base: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the preterm shares per state, year and outcome.

    ``percentile_approx`` keeps a bounded sketch per group, so groups of any size
    cost fixed memory; the rank error is at most n / ``accuracy``.
    """
    panel = P.core_panel_frame(spark, base).where(F.col("nome_uf").isNotNull())
    long = _shares_long(panel, ["nome_uf", "ano"]).withColumnRenamed("variable", "outcome")
    q = long.groupBy("nome_uf", "ano", "outcome").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("nome_uf", "ano", "outcome", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def facility_year_history(spark: SparkSession, base: str) -> DataFrame:
    """Per facility: years active, births per year and years missing from the registry."""
    linked = P.facility_registry_link(spark, base)
    return linked.groupBy("cnes").agg(
        F.min("ano").alias("first_year"), F.max("ano").alias("last_year"),
        F.count_distinct("ano").alias("n_years"),
        F.sum("n_cnes").alias("births"),
        F.array(*[F.sum(F.when(F.col("ano") == y, F.col("n_cnes")).otherwise(0)).cast("bigint")
                  for y in specs.YEARS]).alias("births_by_year"),
        F.sort_array(F.collect_set(F.when(~F.col("matched"), F.col("ano")))).alias("unmatched_years"),
        F.count_distinct("cod_mun").alias("n_municipalities"))


def panel_csv_export(spark: SparkSession, base: str, run_date: str | None = None) -> DataFrame:
    """Write the panel as semicolon-delimited gzip text under a run-date folder.

    Writing again on the same date replaces that date's folder only. Returns the
    panel rows.
    """
    run_date = run_date or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    panel = P.facility_core_panel(spark, base)
    write_delimited(panel, output_path(spark, "exports", "facility_panel", P.panel_slug(base)),
                    sep=";", gzip=True, run_date=run_date, null_value="NA")
    return panel
