"""Preterm birth over time: alerts on facilities, what drives changes, and inequality between municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from natalis import specs
from natalis.operators.exact_test import flag_discoveries, p_values
from natalis.operators.link import MAX_DIMENSION_ROWS
from natalis.operators.ranks import cumulative_counts
from natalis.plans import facility as P
from natalis.session import bounded_broadcast, persist_table, scratch_path
from natalis.sources import births as B

OUTCOMES = ["espontaneo", "eletivo"]


def facility_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Facilities whose preterm rates depart from those of their own earlier years.

    Each facility, year and outcome is tested against all earlier years together; years without
    earlier births aren't tested. In each year and outcome, about 5 percent of the alerts may be
    false. The rows are written by ``alert``, so those who watch the alerts read their folder alone.
    """
    yearly = P.facility_preterm_counts(spark, base).groupBy("cnes", "ano").agg(
        F.sum("n_cnes").alias("births"), *[F.sum(f"tipopremat_{o}").alias(o) for o in OUTCOMES])
    earlier = Window.partitionBy("cnes").orderBy("ano").rowsBetween(Window.unboundedPreceding, -1)  # a row per year
    outcomes = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("observed"),
                                  F.col(f"{o}_before").alias("observed_before")) for o in OUTCOMES])
    counts = (yearly.withColumns({f"{c}_before": F.sum(c).over(earlier) for c in ("births", *OUTCOMES)})
              .where("births_before > 0").select("cnes", "ano", "births", "births_before", F.inline(outcomes)))
    tests = counts.withColumn("p_value", p_values("observed", "births", "observed_before", "births_before"))
    slug = P.panel_slug(base)
    tests = persist_table(tests, scratch_path(spark, f"facility_tests-{slug}"))
    flagged = flag_discoveries(tests, ["ano", "outcome"], "p_value", "alert").select(
        "cnes", "ano", "outcome", "births", "observed", "births_before", "observed_before", "p_value", "alert")
    path = scratch_path(spark, f"facility_alerts-{slug}")
    flagged.write.partitionBy("alert").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path).select(*flagged.columns)


# Characteristics of mothers whose combinations are compared between years.
MOTHERS = ["idade", "racacormae", "escmae2010", "qtdfilvivo", "gravidez"]


def rate_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Why preterm rates change from one year to the next, by facility and by characteristics of mothers.

    ``mix`` is the part of a change that comes from other shares of the levels among births, ``within``
    the part from other rates inside them; together they give ``change``. A missing value is a level, too.
    Births are counted once by facility and kind of mother; all factors are added up from those counts.
    """
    births = B.births_for_counting(P.current_births(spark, base))
    level = lambda c: F.col(B.band_column(c) if c in specs.BANDS else c).alias(c)
    cells = persist_table(
        births.groupBy("ano", "codestab", *[level(c) for c in MOTHERS]).agg(
            F.count(F.lit(1)).alias("births"), *[F.count_if(F.col("tipo_premat") == o).alias(o) for o in OUTCOMES]),
        scratch_path(spark, f"birth_cells-{P.panel_slug(base)}"))
    factors = [("codestab", F.col("codestab")), *[(c, F.col(c)) for c in MOTHERS], ("mothers", F.to_json(F.struct(*MOTHERS)))]
    levels = (cells.select("ano", "births", *OUTCOMES, F.inline(F.array(*[
        F.struct(F.lit(name).alias("factor"), value.alias("level")) for name, value in factors])))
        .groupBy("ano", "factor", "level").agg(*[F.sum(c).alias(c) for c in ("births", *OUTCOMES)]))

    totals = cells.groupBy("ano").agg(*[F.sum(c).alias(f"all_{c}") for c in ("births", *OUTCOMES)])
    years = sorted(r["ano"] for r in totals.select("ano").collect())  # a row per year
    steps = spark.createDataFrame([(a, b, i) for a, b in zip(years, years[1:]) for i in (0, 1)], "previous int, year int, now int")
    both = steps.withColumn("ano", F.when(F.col("now") == 1, F.col("year")).otherwise(F.col("previous")))
    side = lambda c, now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(c))), F.lit(0))
    counts = ("births", *OUTCOMES, "all_births", *[f"all_{o}" for o in OUTCOMES])
    whole = both.join(totals, "ano").groupBy("year", "previous").agg(
        *[side(c, now).alias(f"{c}{now}") for c in counts[3:] for now in (0, 1)])
    pairs = (levels.join(F.broadcast(both), "ano").groupBy("year", "factor", "level")
             .agg(*[side(c, now).alias(f"{c}{now}") for c in counts[:3] for now in (0, 1)])
             .join(F.broadcast(whole), "year"))

    share = [F.col(f"births{i}") / F.col(f"all_births{i}") for i in (0, 1)]
    parts = []
    for o in OUTCOMES:
        own = [F.try_divide(f"{o}{i}", f"births{i}") for i in (0, 1)]
        rate = [F.coalesce(own[0], own[1]), F.coalesce(own[1], own[0])]
        parts.append(F.struct(
            F.lit(o).alias("outcome"),
            (F.col(f"all_{o}1") / F.col("all_births1") - F.col(f"all_{o}0") / F.col("all_births0")).alias("change"),
            ((share[1] - share[0]) * (rate[0] + rate[1]) / 2).alias("mix"),
            ((rate[1] - rate[0]) * (share[0] + share[1]) / 2).alias("within")))
    return (pairs.select(F.col("year").alias("ano"), "factor", "previous", F.inline(F.array(*parts)))
            .groupBy("ano", "outcome", "factor").agg(
                F.first("previous").alias("previous"), F.first("change").alias("change"),
                F.sum("mix").alias("mix"), F.sum("within").alias("within")))


MEASURES = {"idhm": "idhm_2010_municipio", "gini": "indice_de_gini_2010_municipio"}


def development_inequality(spark: SparkSession, base: str) -> DataFrame:
    """How far preterm births and poor antenatal care gather among mothers from less developed or more unequal places.

    ``concentration`` lies between -1 (all events where the measure is lowest) and 1. Births count in a year and
    measure if their municipality of residence has the measure; of several linked rows, the least developed counts.
    """
    idhm, gini = (F.col(c) for c in MEASURES.values())
    places = P.link_socioeconomic(spark, base).groupBy(F.col("cod_mun").alias("codmunres")).agg(
        F.min(F.struct(idhm.isNull().alias("no_idhm"), idhm.alias("idhm"), gini.isNull().alias("no_gini"),
                       gini.alias("gini"))).alias("place"))
    events = {**{o: F.col("tipo_premat") == o for o in OUTCOMES}, "consprenat_menor_6": F.col("consprenat") < 6}
    births = (B.births_for_counting(P.current_births(spark, base)).groupBy("ano", "codmunres")
              .agg(F.count(F.lit(1)).alias("births"), *[F.count_if(hit).alias(o) for o, hit in events.items()]))
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"place.{m}").cast("double").alias("value")) for m in MEASURES])
    values = (births.join(bounded_broadcast(places, MAX_DIMENSION_ROWS), "codmunres")
              .select("births", *events, "ano", F.inline(measures)).where("value is not null and not isnan(value)")
              .groupBy("ano", "measure", "value").agg(F.sum("births").alias("cnt"), *[F.sum(o).alias(o) for o in events]))
    values = persist_table(values, scratch_path(spark, f"births_by_measure-{P.panel_slug(base)}"))
    rank = (F.col("before") + F.col("cnt") / 2) / F.col("n")
    by_outcome = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("events")) for o in events])
    return (cumulative_counts(values, ["ano", "measure"], "value")
            .select("ano", "measure", "cnt", rank.alias("rank"), F.inline(by_outcome))
            .groupBy("ano", "outcome", "measure").agg(
                F.sum("cnt").alias("births"), F.sum("events").alias("events"),
                (2 * (F.try_divide(F.sum(F.col("events") * F.col("rank")), F.sum("events")) - 0.5)).alias("concentration")))
