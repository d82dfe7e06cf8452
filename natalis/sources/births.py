"""Delivered birth files: current loads, ingest, cleaning, banding and load checks.

A year may be delivered more than once; the later load is a full corrected
replacement. Every job here starts from the rows of each year's latest load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from natalis import specs
from natalis.functions.clean import (
    band,
    blank_to_null,
    classify_preterm,
    decode,
    null_out_of_range,
    null_sentinels,
    parse_int,
)
from natalis.functions.text import canonical_id, trim_ws
from natalis.session import bounded_broadcast, folders_side_by_side

# Loads are files: at most a handful per year, so their list is broadcast.
MAX_LOADS = 100_000

# Rows per written Parquet file of the births table.
MAX_RECORDS_PER_FILE = 5_000_000


def load_index(births: DataFrame) -> DataFrame:
    """Distinct loads ``(ano, loaded_at)`` ranked newest first within each year."""
    loads = births.select("ano", "loaded_at").distinct()
    w = Window.partitionBy("ano").orderBy(F.col("loaded_at").desc())
    return loads.withColumn("load_rank", F.row_number().over(w))


def latest_loads(births: DataFrame) -> DataFrame:
    """Rows of each year's latest load: those whose ``loaded_at`` is the year's greatest.

    The newest load per year is found by a partial aggregate over two narrow
    columns; the one-row-per-year result is broadcast into a semi join, so the fact
    rows are never shuffled for this step.
    """
    newest = births.groupBy("ano").agg(F.max("loaded_at").alias("loaded_at"))
    # One row per year: bounded by the calendar, so it is broadcast unconditionally.
    return births.join(F.broadcast(newest), ["ano", "loaded_at"], "left_semi")


RAW_OUTPUT = ["ano", "source_file", *specs.RAW_BIRTH_FIELDS]


def ingest_birth_loads(spark: SparkSession, loads: DataFrame, table_path: str) -> DataFrame:
    """Append delivered loads to a year-partitioned births table.

    For each year in ``loads`` the newest load is kept, and it replaces the year's
    partition only when it is newer than the load already stored. Partitions are
    replaced whole by dynamic partition overwrite, so loading years in any order,
    loading a year again, or rerunning after a stop gives the same table.
    """
    incoming = latest_loads(loads)
    newest_in = incoming.groupBy("ano").agg(F.max("loaded_at").alias("in_loaded_at"))
    try:
        stored = spark.read.parquet(table_path)
        stored_loads = stored.groupBy("ano").agg(F.max("loaded_at").alias("st_loaded_at"))
        newer = (newest_in.join(stored_loads, "ano", "left")
                 .where(F.col("st_loaded_at").isNull()
                        | (F.col("in_loaded_at") > F.col("st_loaded_at")))
                 .select("ano", F.col("in_loaded_at").alias("loaded_at")))
        # Materialise the decision before touching the table it was read from.
        years = [(r["ano"], r["loaded_at"]) for r in newer.collect()]
    except Exception as exc:  # no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        years = None
    if years is not None:
        if not years:
            return spark.read.parquet(table_path).select(*RAW_OUTPUT)
        chosen = spark.createDataFrame(years, "ano int, loaded_at timestamp")
        incoming = incoming.join(F.broadcast(chosen), ["ano", "loaded_at"], "left_semi")
    # No shuffle by year: a year is far too big for one task. Each task writes its
    # own files into the year folders it holds, capped in size by record count.
    with folders_side_by_side(spark):
        (incoming.select("source_file", "loaded_at", *specs.RAW_BIRTH_FIELDS, "ano")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("ano").parquet(table_path))
    return spark.read.parquet(table_path).select(*RAW_OUTPUT)


def cleaned_columns() -> dict[str, Column]:
    """Expressions of the cleaned birth fields, keyed by lower-case output name."""
    out: dict[str, Column] = {
        "ano": F.col("ano"),
        "codestab": canonical_id(F.col("CODESTAB")),
        "codmunnasc": blank_to_null(F.col("CODMUNNASC")),
        "codmunres": blank_to_null(F.col("CODMUNRES")),
    }
    for f in specs.NUMERIC_BIRTH_FIELDS:
        v = null_sentinels(parse_int(F.col(f)), specs.SENTINELS.get(f, []))
        if f in specs.UPPER_BOUNDS:
            v = null_out_of_range(v, high=specs.UPPER_BOUNDS[f])
        out[f.lower()] = v
    for f, book in specs.CODEBOOKS.items():
        out[f.lower()] = decode(F.col(f), book)
    return out


CLEAN_ORDER = [
    "ano", "codestab", "codmunnasc", "codmunres", "idademae", "qtdfilvivo", "qtdgestant",
    "apgar1", "apgar5", "peso", "consprenat", "mesprenat", "parto", "racacormae",
    "racacor", "sexo", "sttrabpart", "stcesparto", "estcivmae", "locnasc", "escmae2010",
    "gravidez", "gestacao", "consultas", "idanomal",
]


def clean_births(births: DataFrame) -> DataFrame:
    """Parse numbers, null out unknown and implausible values, decode coded fields.

    One output row per input row; identical rows are kept (births have no id).
    """
    cols = cleaned_columns()
    return births.select(*[cols[c].alias(c) for c in CLEAN_ORDER])


def classified_columns(clean: DataFrame) -> dict[str, Column]:
    """Banded numeric fields and preterm type, over a frame holding cleaned columns.

    ``clean`` must also carry ``gest_code``, ``induced_code`` and ``prelabour_code``
    (trimmed raw codes), as produced by :func:`births_for_counting`.
    """
    out = {name: band(clean[src], bands) for name, (src, bands) in specs.BANDS.items()}
    out["tipo_premat"] = preterm_type(clean)
    return out


def preterm_type(clean: DataFrame) -> Column:
    """Preterm type of each birth, over a frame as :func:`classified_columns` takes."""
    return classify_preterm(
        clean["gest_code"], clean["induced_code"], clean["prelabour_code"],
        specs.PRETERM_GESTATION_CODES, specs.TERM_GESTATION_CODES, specs.FLAG_YES_CODE,
        clean["sttrabpart"], clean["stcesparto"],
    )


def births_for_counting(births: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned and banded births with the raw codes the preterm rule needs.

    Carries every cleaned column, every band (suffixed ``_band`` where the name
    clashes) and ``tipo_premat``, and the raw columns ``keep``.
    """
    cols = cleaned_columns()
    base = births.select(
        *keep,
        *[cols[c].alias(c) for c in CLEAN_ORDER],
        trim_ws(F.col("GESTACAO")).alias("gest_code"),
        trim_ws(F.col("STTRABPART")).alias("induced_code"),
        trim_ws(F.col("STCESPARTO")).alias("prelabour_code"),
    )
    banded = classified_columns(base)
    extra = []
    for name, col in banded.items():
        alias = name if name not in base.columns else f"{name}_band"
        extra.append(col.alias(alias))
    return base.select("*", *extra)


def counted_levels() -> dict[str, list[str]]:
    """Labels of every decoded and banded variable that is counted by level."""
    levels = {v: list(dict.fromkeys(specs.CODEBOOKS[v.upper()].values())) for v in specs.DECODED_COUNT_VARIABLES}
    for v in specs.BANDED_COUNT_VARIABLES:
        levels[v] = [label for label, _, _ in specs.BANDS[v][1]] if v in specs.BANDS else specs.PRETERM_TYPES
    return levels


def births_by_level(births: DataFrame) -> DataFrame:
    """Facility, municipality of birth and year of each birth, and its level of every counted variable.

    A level is its place in :func:`counted_levels`, NULL where the label would be. Moving and comparing
    labels costs more than all other work of a job that counts every level.
    """
    levels = counted_levels()
    cols = cleaned_columns()
    coded = {v: decode(F.col(v.upper()), {code: levels[v].index(label) for code, label in specs.CODEBOOKS[v.upper()].items()})
             for v in specs.DECODED_COUNT_VARIABLES}
    clean = births.select(
        cols["codmunnasc"].alias("cod_mun"), cols["codestab"].alias("cnes"), "ano",
        *[c.alias(v) for v, c in coded.items()],
        *[cols[source].alias(f"{source}_value") for source, _ in specs.BANDS.values()],
        cols["sttrabpart"].alias("sttrabpart"), cols["stcesparto"].alias("stcesparto"),
        trim_ws(F.col("GESTACAO")).alias("gest_code"),
        trim_ws(F.col("STTRABPART")).alias("induced_code"),
        trim_ws(F.col("STCESPARTO")).alias("prelabour_code"),
    )
    banded = {name: band(F.col(f"{source}_value"), [(i, low, high) for i, (_, low, high) in enumerate(bands)])
              for name, (source, bands) in specs.BANDS.items()}
    banded["tipo_premat"] = decode(preterm_type(clean), {label: i for i, label in enumerate(levels["tipo_premat"])})
    return clean.select("cod_mun", "cnes", "ano", *coded, *[c.alias(v) for v, c in banded.items()])


def count_raw_values(births: DataFrame, fields: list[str]) -> DataFrame:
    """``n_births`` for each combination of raw values in ``fields``; all other columns are NULL.

    Cleaning costs far more than counting, so a job that needs few fields counts first and then
    cleans every combination once.
    """
    others = {f: F.lit(None).cast("string") for f in specs.RAW_BIRTH_FIELDS if f not in fields}
    if "ano" not in fields:
        others["ano"] = F.lit(None).cast("int")
    return births.groupBy(*fields).agg(F.count(F.lit(1)).alias("n_births")).withColumns(others)


CLASSIFY_ORDER = ["ano", "codestab", "codmunnasc", "idade", "qtdfilvivo", "qtdgestant",
                  "apgar1", "apgar5", "peso", "consprenat", "mesprenat", "tipo_premat"]


def band_column(name: str) -> str:
    """Column of :func:`births_for_counting` holding the band ``name``."""
    clashing = set(CLEAN_ORDER)
    return f"{name}_band" if name in clashing else name


def classify_births(births: DataFrame) -> DataFrame:
    """Band the numeric fields and label each birth's preterm type."""
    b = births_for_counting(births)
    return b.select(
        "ano", "codestab", "codmunnasc",
        *[F.col(band_column(n)).alias(n) for n in CLASSIFY_ORDER[3:]],
    )


QUALITY_FIELDS = [f for f in specs.RAW_BIRTH_FIELDS if f not in ("CODMUNNASC", "CODMUNRES")]


def birth_field_quality(births: DataFrame) -> DataFrame:
    """Per year and raw field: values missing, nulled by cleaning, and kept.

    One aggregation pass over the facts (three conditional counts per field), then
    an unpivot of the small per-year result.
    """
    cols = cleaned_columns()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in QUALITY_FIELDS:
        missing = blank_to_null(F.col(f)).isNull()
        nulled = ~missing & cols[f.lower()].isNull()
        aggs += [F.count_if(missing).alias(f"{f}__missing"), F.count_if(nulled).alias(f"{f}__nulled")]
    per_year = births.groupBy("ano").agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__missing`, `{f}__nulled`" for f in QUALITY_FIELDS)
    long = per_year.selectExpr(
        "ano", "n_rows",
        f"stack({len(QUALITY_FIELDS)}, {stack}) as (field, n_missing, n_nulled)",
    )
    return long.select(
        "ano", "field", "n_rows", "n_missing", "n_nulled",
        (F.col("n_rows") - F.col("n_missing") - F.col("n_nulled")).alias("n_kept"),
    )


def late_birth_records(births: DataFrame) -> DataFrame:
    """Per reloaded year: rows added, removed or changed between its last two loads.

    Rows are compared as multisets over the 24 raw fields: rows are counted per
    distinct content and load (partial aggregation absorbs repeated rows), and the
    per-content differences are summed.
    """
    loads = load_index(births).where(F.col("load_rank") <= 2)
    reloaded = loads.groupBy("ano").agg(F.max("load_rank").alias("n")).where("n = 2")
    pick = bounded_broadcast(loads.join(reloaded.select("ano"), "ano", "left_semi"), MAX_LOADS)
    tagged = births.join(pick, ["ano", "loaded_at"])
    per_content = tagged.groupBy("ano", *specs.RAW_BIRTH_FIELDS).agg(
        F.count_if(F.col("load_rank") == 1).alias("c_latest"),
        F.count_if(F.col("load_rank") == 2).alias("c_previous"),
    )
    return per_content.groupBy("ano").agg(
        F.sum("c_previous").alias("n_previous"),
        F.sum("c_latest").alias("n_latest"),
        F.sum(F.greatest(F.col("c_latest") - F.col("c_previous"), F.lit(0))).alias("n_only_latest"),
        F.sum(F.greatest(F.col("c_previous") - F.col("c_latest"), F.lit(0))).alias("n_only_previous"),
    )
