"""Stored result pages of the paged facility-registry extract.

Each page holds up to a few hundred rows of 21 cells; the cell names travel only on
page 0 of each paged query. A page retried after a timeout is stored again with a
new ``page_id``; every job counts it once, taking the first fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from natalis import specs
from natalis.functions.text import canonical_id, trim_ws

FLAT_ORDER = ["query_id", "page_no", "row_no", *specs.REGISTRY_COLUMNS]


def unique_pages(pages: DataFrame) -> DataFrame:
    """One copy of each ``(query_id, page_no)``: the first fetched (then lowest id)."""
    keep = pages.groupBy("query_id", "page_no").agg(
        F.min_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return pages.join(keep.select("page_id"), "page_id", "left_semi")


def page_headers(pages: DataFrame) -> DataFrame:
    """Cell names per query, from its page 0: ``(query_id, names array<string>)``."""
    first = pages.where((F.col("page_no") == 0) & (F.size("columns") > 0))
    return first.groupBy("query_id").agg(
        F.min_by(F.transform("columns", lambda c: c["name"]),
                 F.struct("fetched_at", "page_id")).alias("names"))


def _int_cell(c: Column, kind: str) -> Column:
    return trim_ws(c).try_cast(kind)


def cells_to_columns(rows: DataFrame, names_col: str = "names", cells_col: str = "cells") -> DataFrame:
    """Place each cell under the name at its position, and type the numeric cells."""
    out = []
    for name in specs.REGISTRY_COLUMNS:
        idx = F.array_position(F.col(names_col), name)
        cell = F.when(idx > 0, F.try_element_at(F.col(cells_col), idx.cast("int")))
        if name in specs.REGISTRY_INT_COLUMNS:
            cell = _int_cell(cell, "int")
        elif name in specs.REGISTRY_LONG_COLUMNS:
            cell = _int_cell(cell, "bigint")
        out.append(cell.alias(name))
    return rows.select("query_id", "page_no", "row_no", *out)


def flatten_pages(pages: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row per data row of the given pages, cells named by their query's header.

    The header is joined at page level (one row per page), and only then are the
    page's rows exploded, so the join never sees row-level data.
    """
    headers = page_headers(pages) if headers is None else headers
    with_names = pages.select("query_id", "page_no", "rows").join(headers, "query_id", "left")
    exploded = with_names.select(
        "query_id", "page_no", "names",
        F.posexplode("rows").alias("row_no", "cells"))
    return cells_to_columns(exploded)


def flatten_registry_pages(pages: DataFrame) -> DataFrame:
    """Registry rows, one per facility-month, with retried pages counted once."""
    return flatten_pages(unique_pages(pages), page_headers(pages))


def registry_page_completeness(pages: DataFrame) -> DataFrame:
    """Per paged query: fetches, pages, retries, rows, and whether paging completed.

    Complete means pages 0..last without a gap, an empty last page with no cursor, a
    cursor on every other page and a non-empty header on page 0.
    """
    fetches = pages.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_distinct("page_no").alias("n_pages"),
        F.max("page_no").alias("last_page"))
    u = unique_pages(pages)
    n_rows_page = F.coalesce(F.size("rows"), F.lit(0))
    per = u.groupBy("query_id").agg(
        F.sum(n_rows_page).cast("bigint").alias("n_rows"),
        F.min("page_no").alias("first_page"),
        F.max_by((n_rows_page == 0) & F.col("cursor").isNull(), "page_no").alias("last_ok"),
        F.count_if(F.col("cursor").isNull()).alias("n_no_cursor"),
        F.bool_or((F.col("page_no") == 0) & (F.coalesce(F.size("columns"), F.lit(0)) > 0))
        .alias("has_header"))
    j = fetches.join(per, "query_id")
    complete = (
        (F.col("first_page") == 0)
        & (F.col("n_pages") == F.col("last_page") + 1)
        & F.coalesce(F.col("last_ok"), F.lit(False))
        & (F.col("n_no_cursor") == 1)
        & F.coalesce(F.col("has_header"), F.lit(False))
    )
    return j.select(
        "query_id", "n_fetches", "n_pages",
        (F.col("n_fetches") - F.col("n_pages")).alias("n_retried"),
        "last_page", "n_rows", complete.alias("complete"))


SNAPSHOT_COLUMNS = ["UF", "cod_mun", "municipio_estabelecimento", "pf_pj", "def_tp_prest",
                    "vinc_sus", "salas_parto_normal", "leitos_prepartos", "cont"]


def first_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, as a partial aggregate (no window)."""
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*columns), F.struct(*order)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in columns])


def registry_december_snapshot(flat: DataFrame, month: int = 12) -> DataFrame:
    """One registry record per facility and year: the first December record."""
    dec = (flat.where(F.col("mes_competen") == month)
           .withColumn("cnes", canonical_id(F.col("CNES")))
           .where(F.col("cnes").isNotNull()))
    snap = first_per_key(dec, ["cnes", "ano_competen"], ["query_id", "page_no", "row_no"],
                         SNAPSHOT_COLUMNS)
    return snap.select("cnes", F.col("ano_competen").alias("ano"), *SNAPSHOT_COLUMNS)


PROFILE_KEYS = [c for c in specs.REGISTRY_COLUMNS if c != "cont"]


def registry_profiles(flat: DataFrame) -> DataFrame:
    """Distinct monthly profiles over the 20 attributes, with rows and summed ``cont``."""
    return flat.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("cont").alias("cont_total"))


def registry_vinc_sus_changes(flat: DataFrame) -> DataFrame:
    """Months in which a facility's public-system link differs from its previous record.

    A window per facility orders its monthly records; a facility has at most one
    record per month, so each window partition is bounded by the months covered.
    """
    keyed = (flat.withColumn("cnes", canonical_id(F.col("CNES")))
             .where(F.col("cnes").isNotNull() & F.col("ano_competen").isNotNull()
                    & F.col("mes_competen").isNotNull()))
    monthly = first_per_key(keyed, ["cnes", "ano_competen", "mes_competen"],
                            ["query_id", "page_no", "row_no"], ["vinc_sus"])
    w = Window.partitionBy("cnes").orderBy("ano_competen", "mes_competen")
    seq = monthly.select(
        "cnes", F.col("ano_competen").alias("ano"), F.col("mes_competen").alias("mes"),
        F.lag("vinc_sus").over(w).alias("vinc_sus_before"),
        F.col("vinc_sus").alias("vinc_sus_after"),
        F.row_number().over(w).alias("_i"))
    return (seq.where((F.col("_i") > 1)
                      & ~F.col("vinc_sus_before").eqNullSafe(F.col("vinc_sus_after")))
            .drop("_i"))
