"""The whole study in one run: each stage is stored as a table, and the next one starts from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis import specs
from natalis.cluster import features as FE
from natalis.functions.text import canonical_id
from natalis.plans import facility as P
from natalis.plans import segments
from natalis.session import folders_side_by_side, scratch_path
from natalis.sources import births as B
from natalis.sources.tables import read_table


def _account(table: DataFrame, stage: str, ano: Column, facilities: Column, births: Column) -> DataFrame:
    return table.groupBy(ano.cast("int").alias("ano")).agg(
        F.count(F.lit(1)).alias("n_rows"), facilities.cast("long").alias("n_facilities"), births.cast("long").alias("births")
    ).select(F.lit(stage).alias("stage"), "ano", "n_rows", "n_facilities", "births")


def run_study(spark: SparkSession, base: str, births_table: str | None = None) -> DataFrame:
    """From delivered births to the cluster map, with an account of rows, facilities and births per stage and year.

    Name a ``births_table`` to keep the loaded births between runs: a year that was delivered again then
    replaces its earlier rows there. Everything else is written to a folder of this run.
    """
    folder = scratch_path(spark, f"study-{P.panel_slug(base)}")

    def keep(df: DataFrame, stage: str, *parts: str) -> DataFrame:
        with folders_side_by_side(spark):
            df.write.partitionBy(*parts).parquet(f"{folder}/{stage}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{stage}").select(*df.columns)

    births = B.ingest_birth_loads(spark, read_table(spark, base, "birth_records"), births_table or f"{folder}/births")
    counts = keep(P.preterm_counts(births), "facility_years", "ano")
    panel = keep(P.core_panel_frame(spark, base, counts), "panel", "ano")
    features = keep(FE.facility_features(panel, specs.STUDY_YEAR), "features")
    labels = keep(segments.kmeans_labels(spark, features), "clusters")
    places = FE.facility_rows(panel, specs.STUDY_YEAR).select("cnes", "cod_mun").join(labels, "cnes")
    layer = keep(segments.map_layer(places, read_table(spark, base, "municipal_boundaries")), "map")

    year, facilities, total = F.lit(specs.STUDY_YEAR), F.count_distinct("cnes"), F.sum("n_cnes")
    stages = [
        _account(births, "births", F.col("ano"), F.count_distinct(canonical_id(F.col("CODESTAB"))), F.count(F.lit(1))),
        _account(counts, "facility_years", F.col("ano"), facilities, total),
        _account(panel, "panel", F.col("ano"), facilities, total),
        _account(features, "features", year, facilities, total),
        _account(labels.join(features.select("cnes", "n_cnes"), "cnes"), "clusters", year, facilities, total),
        _account(layer, "map", year, F.sum("n_facilities"), F.lit(None)),
    ]
    out = stages[0]
    for stage in stages[1:]:
        out = out.unionByName(stage)
    return out
