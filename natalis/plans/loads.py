"""Jobs over the delivered inputs themselves: births loads and registry pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalis.plans.facility import current_births, panel_slug, registry_rows
from natalis.session import scratch_path
from natalis.sources import births as B
from natalis.sources import registry as R
from natalis.sources.tables import read_table


def ingest_birth_years(spark: SparkSession, base: str) -> DataFrame:
    """Load the delivered birth files into one year-partitioned births table.

    A later load of a year replaces the earlier one; the table is written under the
    shared folder and read back.
    """
    path = scratch_path(spark, f"births_by_year-{panel_slug(base)}")
    return B.ingest_birth_loads(spark, read_table(spark, base, "birth_records"), path)


def clean_births(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned and decoded fields of the current birth loads."""
    return B.clean_births(current_births(spark, base))


def birth_field_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per year and field: values missing, nulled by cleaning, and kept."""
    return B.birth_field_quality(current_births(spark, base))


def classify_births(spark: SparkSession, base: str) -> DataFrame:
    """Banded numeric fields and preterm type of each current birth."""
    return B.classify_births(current_births(spark, base))


def late_birth_records(spark: SparkSession, base: str) -> DataFrame:
    """Per reloaded year, rows added and removed by the correcting load."""
    return B.late_birth_records(read_table(spark, base, "birth_records"))


def flatten_registry_pages(spark: SparkSession, base: str) -> DataFrame:
    """Registry rows, one per facility-month, written as a table and read back."""
    path = scratch_path(spark, f"registry_rows-{panel_slug(base)}")
    registry_rows(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*R.FLAT_ORDER)


def registry_page_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Completeness and retries of each paged registry query."""
    return R.registry_page_completeness(read_table(spark, base, "registry_pages"))


def registry_december_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One December registry record per facility and year."""
    return R.registry_december_snapshot(registry_rows(spark, base))


def registry_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Distinct monthly registry profiles and how often each occurs."""
    return R.registry_profiles(registry_rows(spark, base))


def registry_vinc_sus_changes(spark: SparkSession, base: str) -> DataFrame:
    """Facility-months whose public-system link changed from the previous record."""
    return R.registry_vinc_sus_changes(registry_rows(spark, base))
