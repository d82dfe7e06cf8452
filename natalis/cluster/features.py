"""Feature vectors of facilities: one row per facility, standardised columns."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis import specs
from natalis.operators.reshape import complete_cases

COMPLETE_COLUMNS = ["nome_uf", "nome_mun", "cnes", "tipo_cnes", "vinc_sus", "n_cnes",
                    "share_espontaneo", "share_eletivo", "share_consprenat_menor_6",
                    "indice_de_gini_2010_municipio", "idhm_2010_municipio"]


def column_scales(df: DataFrame, columns: list[str]) -> list[tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column, from one aggregate."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return [(stats[f"m{i}"], stats[f"s{i}"]) for i in range(len(columns))]


def standardize(df: DataFrame, columns: list[str], out: list[str], scales: list[tuple] | None = None) -> DataFrame:
    """Subtract each column's mean and divide by its sample standard deviation.

    Means and deviations are those of ``df`` (two numbers per column reach the driver) or the given ``scales``.
    A constant column has deviation 0 and gives NULL z-scores.
    """
    z = {}
    for c, o, (m, s) in zip(columns, out, scales or column_scales(df, columns)):
        if m is None or s is None:
            z[o] = F.lit(None).cast("double")
        else:
            z[o] = F.try_divide(F.col(c) - F.lit(m), F.lit(s))
    return df.withColumns(z)


def one_row_per_facility(panel: DataFrame, keys: tuple[str, ...] = ("cnes",)) -> DataFrame:
    """Keep, per facility (or other ``keys``), the row with the smallest municipality code.

    Ties go to the smallest municipal HDI, then the smallest Gini. A partial
    aggregate picks the row, so no facility's rows need one task.
    """
    cols = [c for c in panel.columns if c not in keys]
    picked = panel.groupBy(*keys).agg(F.min_by(
        F.struct(*cols),
        F.struct("cod_mun", "idhm_2010_municipio", "indice_de_gini_2010_municipio")).alias("_p"))
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in cols])


SHARES = {"share_espontaneo": "tipopremat_espontaneo", "share_eletivo": "tipopremat_eletivo",
          "share_consprenat_menor_6": "consprenat_menor_que_6_consultas"}


def with_shares(rows: DataFrame) -> DataFrame:
    """Add the three shares of a facility's births."""
    return rows.withColumns({share: F.try_divide(F.col(count).cast("double"), F.col("n_cnes"))
                             for share, count in SHARES.items()})


def facility_rows(panel: DataFrame, year: int, absent: str = "zero") -> DataFrame:
    """The kept panel row of each facility in ``year``, with shares and complete cases.

    With ``absent="null"`` a count without any birth is missing, and its facility drops out.
    """
    rows = one_row_per_facility(panel.where(F.col("ano") == year))
    if absent == "null":
        rows = rows.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in SHARES.values()})
    return complete_cases(with_shares(rows), COMPLETE_COLUMNS)


INDICES = ["indice_de_gini_2010_municipio", "idhm_2010_municipio"]
REASONS = ["no_eletivo", "no_espontaneo", "no_few_visits", "no_link"]
FEATURE_ORDER = ["cnes", *specs.RAW_FEATURES, *specs.Z_COLUMNS]


def raw_features(rows: DataFrame, keys: tuple[str, ...] = ("cnes",)) -> DataFrame:
    """The six features of kept panel rows before they are standardised."""
    return rows.select(*keys, F.col("n_cnes").cast("double").alias("n_cnes"), "share_espontaneo",
                       "share_eletivo", "share_consprenat_menor_6",
                       F.col("indice_de_gini_2010_municipio").alias("gini"),
                       F.col("idhm_2010_municipio").alias("idhm"))


def features_by_year(panel: DataFrame) -> DataFrame:
    """Raw features of every facility and year, chosen as :func:`facility_features` does for one year."""
    keys = ("cnes", "ano")
    return raw_features(complete_cases(with_shares(one_row_per_facility(panel, keys)), COMPLETE_COLUMNS), keys)


def facility_features(panel: DataFrame, year: int = specs.STUDY_YEAR, absent: str = "zero") -> DataFrame:
    """Six raw and standardised features per facility: the clustering input.

    In order: keep the year, one row per facility, shares, complete cases, then
    standardise over the kept rows. ``absent`` is that of :func:`facility_rows`.
    """
    return with_z_scores(raw_features(facility_rows(panel, year, absent)))


def with_z_scores(rows: DataFrame) -> DataFrame:
    """The clustering input from raw features; ``rows`` are read twice, so have them stored if they are costly."""
    return standardize(rows, specs.RAW_FEATURES, specs.Z_COLUMNS).select(*FEATURE_ORDER)


def study_sample(panel: DataFrame, year: int = specs.STUDY_YEAR) -> DataFrame:
    """Every facility with the reasons it drops out of the study, if any.

    The study keeps facilities that have elective, spontaneous and few-visit births and are
    linked to all other tables. Their features are standardised over the kept ones alone
    and are NULL for the others.
    """
    rows = with_shares(one_row_per_facility(panel.where(F.col("ano") == year)))
    missing = lambda c: F.col(c).isNull() | F.isnan(F.col(c).cast("double")) if c in INDICES else F.col(c).isNull()
    rows = rows.withColumns({
        "no_eletivo": F.col("tipopremat_eletivo") == 0, "no_espontaneo": F.col("tipopremat_espontaneo") == 0,
        "no_few_visits": F.col("consprenat_menor_que_6_consultas") == 0,
        "no_link": reduce(or_, map(missing, ["nome_uf", "nome_mun", "tipo_cnes", "vinc_sus", *INDICES]))})
    rows = rows.withColumn("kept", ~reduce(or_, map(F.col, REASONS)))
    raw = ["n_cnes", *SHARES, *INDICES]
    masked = [f"_{c}" for c in raw]
    rows = rows.withColumns({m: F.when(F.col("kept"), F.col(c).cast("double")) for m, c in zip(masked, raw)})
    return standardize(rows, masked, specs.Z_COLUMNS).select("cnes", "n_cnes", *REASONS, "kept", *specs.Z_COLUMNS)
