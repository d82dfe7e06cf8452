"""The statistics office's district list, reduced to one row per municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.functions.text import strip_check_digit

DIMENSION_ORDER = ["cod_mun", "codigo_municipio_completo", "nome_mun", "uf", "nome_uf"]


def municipality_dimension(directory: DataFrame) -> DataFrame:
    """One row per seven-digit municipality code, with its six-digit code and names.

    ``directory`` must carry ``_file`` and ``_row`` (see
    :func:`natalis.sources.tables.read_in_file_order`). Rows whose code is not
    exactly seven ASCII digits (titles, blanks, the header read as data) are dropped;
    each code keeps the fields of its first row in file order, chosen by a partial
    aggregate rather than a window.
    """
    rows = directory.where(F.col("codigo_municipio_completo").rlike("^[0-9]{7}$"))
    first = rows.groupBy("codigo_municipio_completo").agg(
        F.min_by(F.struct("nome_municipio", "uf", "nome_uf"), F.struct("_file", "_row"))
        .alias("_f"))
    return first.select(
        strip_check_digit(F.col("codigo_municipio_completo")).alias("cod_mun"),
        "codigo_municipio_completo",
        F.col("_f.nome_municipio").alias("nome_mun"),
        F.col("_f.uf").alias("uf"),
        F.col("_f.nome_uf").alias("nome_uf"),
    )
