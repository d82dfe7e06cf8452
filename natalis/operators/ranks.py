"""Exact ranks and order statistics per group, without one-task windows.

Values are first reduced to distinct ``(group, value, count)`` rows, so repeated
values cost nothing. Within a group, values are cut into value ranges by approximate
quantiles; range totals give each range's offset, and a window inside each range
gives the rank of every distinct value before it. No window spans a whole group,
so a group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from natalis.session import persist_table, scratch_path

RANGE_VALUES = 100_000  # distinct values of a group that one task ranks, about


def join_on_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two frames on group keys, NULL keys matching each other."""
    if not keys:
        raise ValueError("group keys are required; add a constant group column for one group")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Distinct non-NULL values per group with their multiplicity ``cnt``."""
    return (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
            .agg(F.count(F.lit(1)).alias("cnt")))


def stored_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """:func:`value_counts` written once, as every later step starts from them."""
    return persist_table(value_counts(df, groups, value), scratch_path(df.sparkSession, "value-counts"))


def cumulative_counts(counts: DataFrame, groups: list[str], value: str,
                      range_values: int = RANGE_VALUES) -> DataFrame:
    """Add ``before`` (rows of the group with a smaller value) and ``n`` (group size).

    The number of ranges follows the number of distinct values in the largest group.
    """
    widest = counts.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    ranges = 2 + widest // range_values
    probs = [i / ranges for i in range(1, ranges)]
    bounds = counts.groupBy(*groups).agg(
        F.percentile_approx(value, probs, 10000).alias("_bounds"))
    c = join_on_groups(counts, bounds, groups)
    c = c.withColumn("_rg", F.size(F.filter("_bounds", lambda b: b < F.col(value)))).drop("_bounds")
    totals = c.groupBy(*groups, "_rg").agg(F.sum("cnt").alias("_rg_n"))
    wg = Window.partitionBy(*groups)
    totals = totals.select(
        *groups, "_rg",
        F.coalesce(F.sum("_rg_n").over(wg.orderBy("_rg").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_rg_n").over(wg).alias("n"))
    c = join_on_groups(c, totals, [*groups, "_rg"])
    wr = Window.partitionBy(*groups, "_rg").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    c = c.withColumn("before", F.col("_offset") + F.coalesce(F.sum("cnt").over(wr), F.lit(0)))
    return c.drop("_rg", "_offset")


def quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
              names: list[str] | None = None, range_values: int = RANGE_VALUES) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    The quantile at p sits at 0-based position (n - 1) p of the sorted values. Returns
    one row per group with ``n`` and one column per probability.
    """
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    return quantiles_of_counts(stored_counts(df, groups, value), groups, value, probs, names, range_values)


def quantiles_of_counts(counts: DataFrame, groups: list[str], value: str, probs: list[float],
                        names: list[str], range_values: int = RANGE_VALUES) -> DataFrame:
    """:func:`quantiles` from distinct ``(groups, value, cnt)`` rows.

    A task gets the values of one range, sorted; those ranges whose place in the group holds a wanted order statistic
    pick it. The number of ranges follows the number of distinct values in the largest group, and one range needs no bounds.
    """
    widest = counts.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    ranges = 1 + widest // range_values
    place = F.lit(0)
    if ranges > 1:
        cuts = counts.groupBy(*groups).agg(
            F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10000).alias("_bounds"))
        counts = join_on_groups(counts, cuts, groups)
        place = F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), "cnt")))
    parts = counts.withColumn("_rg", place).groupBy(*groups, "_rg").agg(pairs.alias("_vals"), F.sum("cnt").alias("_m"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"n": F.sum("_m").over(group), "_before": F.coalesce(F.sum("_m").over(before), F.lit(0))})

    def at_rank(rank) -> F.Column:
        """The value at a 1-based rank of the group, if it lies in this range."""
        start = F.struct((rank - F.col("_before")).alias("left"), F.lit(None).cast(counts.schema[value].dataType).alias("v"))
        step = lambda acc, x: F.when(acc["left"] <= 0, acc).otherwise(
            F.struct((acc["left"] - x["cnt"]).alias("left"), x["v"].alias("v")))
        here = (rank > F.col("_before")) & (rank <= F.col("_before") + F.col("_m"))
        return F.when(here, F.aggregate("_vals", start, step)["v"])

    picked = []
    for i, p in enumerate(probs):  # the two order statistics around each position
        low = F.floor((F.col("n") - 1) * F.lit(p)).cast("bigint") + 1
        picked += [F.max(at_rank(low)).alias(f"_lo{i}"), F.max(at_rank(F.least(low + 1, F.col("n")))).alias(f"_hi{i}")]
    out = parts.groupBy(*groups).agg(F.max("n").alias("n"), *picked)
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        cols.append((lo + (h - F.floor(h)) * (hi - lo)).cast("double").alias(name))
    return out.select(*groups, "n", *cols)


def box_stats(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers and outlier count.

    Quartiles interpolate linearly; whiskers are the most extreme values within 1.5
    times the interquartile range of the quartiles; outliers lie beyond.
    """
    vc = stored_counts(df, groups, value)
    q = quantiles_of_counts(vc, groups, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    j = join_on_groups(vc, q.select(*groups, "_lo", "_hi"), groups)
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    w = j.groupBy(*groups).agg(
        F.min(F.when(inside, v)).alias("lower"),
        F.max(F.when(inside, v)).alias("upper"),
        F.sum(F.when(~inside, F.col("cnt")).otherwise(0)).cast("bigint").alias("n_outliers"))
    out = join_on_groups(q.drop("_lo", "_hi"), w, groups)
    return out.select(*groups, "n", "q1", "median", "q3",
                      F.col("lower").cast("double").alias("lower"),
                      F.col("upper").cast("double").alias("upper"), "n_outliers")


def mid_ranks(df: DataFrame, groups: list[str], value: str, label: str) -> DataFrame:
    """Per group and distinct value: counts per ``label`` and the value's mid-rank.

    Returns ``(groups, value, label counts as map, cnt, midrank)`` where the mid-rank
    is the mean position of the value's ties in the pooled sorted sample.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias("cnt"),
                   *[F.count_if(F.col(label) == x).alias(f"cnt_{x}") for x in ("a", "b")]))
    cum = cumulative_counts(counts, groups, value)
    return cum.withColumn("midrank", F.col("before") + (F.col("cnt") + 1) / 2.0)


POSITION_BITS = 33  # of an increasing id: the row's place in its partition


def global_rank(df: DataFrame, value: str, tiebreak: str) -> DataFrame:
    """1-based rank of every row by ``(value, tiebreak)`` without a one-partition sort.

    Rows are dealt out by ranges of both columns, so equal values spread over tasks, too.
    A row's rank is its place in its sorted range plus the sizes of the ranges before.
    """
    placed = (df.repartitionByRange(value, tiebreak).sortWithinPartitions(value, tiebreak)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_id", POSITION_BITS)
    offsets, before = [F.lit(-1), F.lit(0)], 0
    for r in sorted(placed.groupBy(part.alias("part")).count().collect()):  # a row for each partition
        offsets += [F.lit(r["part"]), F.lit(before)]
        before += r["count"]
    place = F.col("_id").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return placed.withColumn("rank", F.element_at(F.create_map(*offsets), part) + place + 1).drop("_id")
