"""Projection, renaming, counting and reshaping operators."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None,
            first: list[str] | None = None) -> DataFrame:
    """Choose, rename and reorder columns; ``first`` columns lead, the rest follow."""
    out = df.select(*(keep or df.columns))
    if rename:
        out = out.withColumnsRenamed(rename)
    if first:
        rest = [c for c in out.columns if c not in first]
        out = out.select(*first, *rest)
    return out


def drop_matching(df: DataFrame, names: list[str] = (), contains: list[str] = ()) -> DataFrame:
    """Drop columns named in ``names`` or containing any of ``contains`` (any case)."""
    low = [s.lower() for s in contains]
    gone = [c for c in df.columns if c in names or any(s in c.lower() for s in low)]
    return df.drop(*gone)


def snake_name(name: str) -> str:
    """ASCII snake_case form of a column name."""
    s = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return s or "x"


def clean_names(df: DataFrame, prefix: str | None = None) -> DataFrame:
    """Unique ASCII snake_case column names, optionally prefixed."""
    seen: set[str] = set()
    out = []
    for c in df.columns:
        n = snake_name(c)
        if prefix:
            n = f"{prefix}{n}"
        free = next(x for x in (n, *(f"{n}_{i}" for i in range(2, len(df.columns) + 2))) if x not in seen)
        seen.add(free)
        out.append(free)
    return df.toDF(*out)


def cast_columns(df: DataFrame, columns: list[str], to: str) -> DataFrame:
    """Cast columns by name in one projection; text that does not parse becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in columns})


def fill_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Absent counts as 0."""
    return df.fillna(0, subset=columns)


def to_shares(df: DataFrame, columns: list[str], total: str, scale: float = 1.0,
              suffix: str = "") -> DataFrame:
    """Counts divided by ``total`` (times ``scale``); division by zero gives NULL."""
    return df.withColumns({
        f"{c}{suffix}": F.try_divide(F.col(c).cast("double"), F.col(total)) * F.lit(scale)
        for c in columns})


def keep_first(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """First row per key under an explicit order (ascending, NULLs first).

    Chosen by a ``min_by`` aggregate, so partial aggregation keeps one candidate per
    key and partition: a key holding a third of all rows is never one task's job.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order_by])).alias("_p"))
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in rest])


def filter_period(df: DataFrame, years: int | tuple[int, int] | list[int], year_col: str = "ano",
                  states: list[str] | None = None, state_col: str = "sigla_uf") -> DataFrame:
    """Rows of one year, an inclusive range ``(first, last)`` or a list, optionally some states."""
    y = F.col(year_col)
    if isinstance(years, tuple):
        cond = y.between(years[0], years[1])
    elif isinstance(years, list):
        cond = y.isin(years)
    else:
        cond = y == years
    if states is not None:
        cond = cond & F.col(state_col).isin(states)
    return df.where(cond)


def override_values(df: DataFrame, key: str, column: str, patches: dict) -> DataFrame:
    """Replace ``column`` with a fixed value for the listed keys."""
    c = F.col(column)
    for k, v in patches.items():
        c = F.when(F.col(key) == k, F.lit(v)).otherwise(c)
    return df.withColumn(column, c)


def join_panels(base: DataFrame, panels: list[DataFrame], keys: list[str]) -> DataFrame:
    """Left-join separately built count tables on ``keys``, NULL keys matching each other."""
    out = base
    for p in panels:
        cond = [out[k].eqNullSafe(p[k]) for k in keys]
        rest = [c for c in p.columns if c not in keys]
        out = out.join(p, cond, "left").select(*[out[c] for c in out.columns], *[p[c] for c in rest])
    return out


def pooled_rates(df: DataFrame, by: list[str], events: list[str], total: str,
                 prefix: str = "rate_") -> DataFrame:
    """Per group: summed events over summed total (a ratio of sums), with the total."""
    return df.groupBy(*by).agg(
        F.sum(total).alias(total),
        *[F.try_divide(F.sum(e).cast("double"), F.sum(total)).alias(f"{prefix}{e}") for e in events])


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of a projection."""
    return df.select(*columns).distinct()


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def preview(df: DataFrame, order_by: list[str], n: int = 6) -> DataFrame:
    """First ``n`` rows under an explicit order (a report, not a data step)."""
    return df.orderBy(*order_by).limit(n)


def require_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(cond)


def complete_cases(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL (and no NaN in floating columns) in ``columns``."""
    types = dict(df.dtypes)
    conds = []
    for c in columns:
        cond = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    return df.where(reduce(lambda a, b: a & b, conds))


def count_pivot(df: DataFrame, keys: list[str], column: str, levels: list[str]) -> DataFrame:
    """Counts of each level of ``column`` per key, wide; an absent level is NULL."""
    aggs = [F.nullif(F.count_if(F.col(column) == lv), F.lit(0)).alias(lv) for lv in levels]
    return df.groupBy(*keys).agg(*aggs)


def category_counts(df: DataFrame, keys: list[str],
                    specs: dict[str, tuple[str, list[tuple[str, list[str] | list[int]]]]],
                    total: str = "n", absent: str = "zero") -> DataFrame:
    """The total and every level count of every variable, in one wide aggregate.

    ``specs`` maps an output prefix to ``(column, [(suffix, labels)])``; each output
    column ``<prefix>_<suffix>`` counts rows whose column is one of ``labels`` (text or numbers).
    All counts share one ``groupBy``, so the facts are shuffled once, after a
    map-side partial aggregate. With ``absent="null"`` a zero count is NULL.
    """
    aggs = [F.count(F.lit(1)).alias(total)]
    for prefix, (col, levels) in specs.items():
        for suffix, labels in levels:
            c = F.count_if(F.col(col).isin(labels))
            if absent == "null":
                c = F.nullif(c, F.lit(0))
            aggs.append(c.alias(f"{prefix}_{suffix}"))
    return df.groupBy(*keys).agg(*aggs)


def unpivot_counts(wide: DataFrame, keys: list[str],
                   columns: list[tuple[str, str, str]]) -> DataFrame:
    """Long form ``(keys, variable, level, n)`` of wide count columns.

    ``columns`` lists ``(column, variable, level)``; rows with n = 0 are dropped.
    """
    args = ", ".join(f"'{v}', '{lv}', `{c}`" for c, v, lv in columns)
    long = wide.selectExpr(*[f"`{k}`" for k in keys],
                           f"stack({len(columns)}, {args}) as (variable, level, n)")
    return long.where(F.col("n") > 0)
