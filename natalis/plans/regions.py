"""Birth-care regions: municipalities whose mothers share places of birth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.cluster.density import connected_components
from natalis.functions.clean import blank_to_null
from natalis.plans import facility as P
from natalis.session import persist_table, scratch_path


def regions_of(flows: DataFrame) -> DataFrame:
    """Regions from ``home, place, births``, one row for each pair of municipalities.

    A municipality is linked to the one where most of its residents' births take place, itself first among equals.
    All that hang together are a region, named after the municipality with most births in it.
    """
    order = F.struct((-F.col("births")).alias("less"), (F.col("place") != F.col("home")).alias("away"), "place")
    homes = flows.groupBy("home").agg(F.min(order)["place"].alias("main"), F.sum("births").alias("births"))
    places = flows.groupBy("place").agg(F.sum("births").alias("here"))
    codes = flows.select(F.col("home").alias("id")).union(flows.select("place")).distinct()
    parts = connected_components(codes, homes.select(F.col("home").alias("src"), F.col("main").alias("dst")))
    names = (places.join(parts, F.col("place") == F.col("id")).groupBy("comp")
             .agg(F.min(F.struct((-F.col("here")).alias("less"), "place"))["place"].alias("region")))
    of = parts.join(names, "comp").select("id", "region")
    kept = (flows.join(of.select(F.col("id").alias("home"), "region"), "home")
            .join(of.select(F.col("id").alias("place"), F.col("region").alias("place_region")), "place")
            .where("region = place_region").groupBy("home").agg(F.sum("births").alias("kept")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (of.withColumnRenamed("id", "home").join(homes, "home", "left").join(kept, "home", "left")
            .select(F.col("home").alias("cod_mun"), "region", "main", count("births"), count("kept")))


def care_regions(spark: SparkSession, base: str) -> DataFrame:
    """The birth-care region of every municipality, and how many of its births the region keeps; written as a table."""
    flows = (P.current_births(spark, base)
             .select(blank_to_null(F.col("CODMUNRES")).alias("home"), blank_to_null(F.col("CODMUNNASC")).alias("place"))
             .dropna().groupBy("home", "place").agg(F.count(F.lit(1)).alias("births")))
    slug = P.panel_slug(base)
    flows = persist_table(flows, scratch_path(spark, f"birth_flows-{slug}"))
    return persist_table(regions_of(flows), scratch_path(spark, f"care_regions-{slug}"))
