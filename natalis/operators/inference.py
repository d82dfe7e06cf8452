"""Two-sample tests: rank-sum (Mann-Whitney) and Welch's t test.

Statistics are aggregated on Spark (ranks via :mod:`natalis.operators.ranks`);
p-values are computed by small pandas functions over the one row left per variable.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from natalis.operators import ranks


def normal_sf(z: float) -> float:
    """Upper-tail probability of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """Upper-tail probability of Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    tail = 0.5 * betainc(df / 2.0, 0.5, x)
    return tail if t >= 0 else 1.0 - tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t, by bisection on the distribution function."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 1.0 - t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def rank_sum_exact_p(w: float, na: int, nb: int) -> float:
    """Exact two-sided p of the rank-sum statistic (no ties), from its distribution."""
    # Number of ways to reach each statistic value: coefficients of the Gaussian
    # binomial, built by adding one observation at a time.
    counts = {(0, 0): np.array([1.0])}

    def dist(m, n):
        if (m, n) in counts:
            return counts[(m, n)]
        if m == 0 or n == 0:
            out = np.array([1.0])
        else:
            a = dist(m - 1, n)  # last value belongs to group b... shifted by n
            b = dist(m, n - 1)
            size = m * n + 1
            out = np.zeros(size)
            out[n:n + len(a)] += a
            out[:len(b)] += b
        counts[(m, n)] = out
        return out

    import sys
    sys.setrecursionlimit(max(10000, sys.getrecursionlimit()))
    f = dist(na, nb)
    f = f / f.sum()
    cdf = np.cumsum(f)
    wi = int(round(w))
    if w > na * nb / 2:
        p = 1.0 - cdf[wi - 1] if wi >= 1 else 1.0
    else:
        p = cdf[wi]
    return float(min(2.0 * p, 1.0))


@pandas_udf(DoubleType())
def _rank_sum_p(w: pd.Series, na: pd.Series, nb: pd.Series, ties: pd.Series,
                exact: pd.Series) -> pd.Series:
    out = []
    for wi, a, b, t, e in zip(w, na, nb, ties, exact):
        if a == 0 or b == 0 or pd.isna(wi):
            out.append(None)
        elif e:
            out.append(rank_sum_exact_p(float(wi), int(a), int(b)))
        else:
            out.append(None)
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _two_sided_normal(z: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else min(1.0, 2.0 * normal_sf(abs(v))) for v in z],
                     dtype="float64")


def rank_sum_test(df: DataFrame, group: str, a, b, columns: list[str]) -> DataFrame:
    """Two-sided rank-sum test of groups ``a`` and ``b`` on each column.

    W = (sum of a's mid-ranks) - n_a (n_a + 1) / 2. Exact when both groups have
    fewer than 50 values and there are no ties; otherwise the normal approximation
    with tie-corrected variance and a 0.5 continuity correction (z NULL when exact).
    """
    long = (df.where(F.col(group).isin([a, b]))
            .select(F.when(F.col(group) == a, "a").otherwise("b").alias("_g"),
                    F.stack(F.lit(len(columns)), *[x for c in columns
                                                    for x in (F.lit(c), F.col(c).cast("double"))])
                    .alias("variable", "value")))
    mr = ranks.mid_ranks(long, ["variable"], "value", "_g")
    agg = _every_variable(df, columns, mr.groupBy("variable").agg(
        F.sum("cnt_a").alias("n_a"), F.sum("cnt_b").alias("n_b"),
        F.sum(F.col("cnt_a") * F.col("midrank")).alias("r_a"),
        F.sum(F.col("cnt") ** 3 - F.col("cnt")).alias("ties"),
        F.max("cnt").alias("max_tie")))
    n = F.col("n_a") + F.col("n_b")
    # A test needs values in both groups; otherwise W, z and p are NULL.
    w = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0),
               F.col("r_a") - F.col("n_a") * (F.col("n_a") + 1) / 2.0)
    exact = (F.col("n_a") < 50) & (F.col("n_b") < 50) & (F.col("max_tie") == 1)
    centred = w - F.col("n_a") * F.col("n_b") / 2.0
    sigma = F.sqrt(F.col("n_a") * F.col("n_b") / 12.0
                   * ((n + 1) - F.col("ties") / (n * (n - 1))))
    z = F.when(~exact & w.isNotNull(), F.try_divide(centred - F.signum(centred) * 0.5, sigma))
    out = agg.select("variable", F.col("n_a").cast("bigint").alias("n_a"),
                     F.col("n_b").cast("bigint").alias("n_b"), w.alias("w"), z.alias("z"),
                     exact.alias("_exact"), F.col("ties"))
    return out.select("variable", "n_a", "n_b", "w", "z",
                      F.when(F.col("w").isNotNull(),
                             F.coalesce(_rank_sum_p("w", "n_a", "n_b", "ties", "_exact"),
                                        _two_sided_normal("z"))).alias("p"))


def _every_variable(df: DataFrame, columns: list[str], per_variable: DataFrame) -> DataFrame:
    """One row per tested column, with zero counts where neither group has values."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "variable string")
    j = names.join(per_variable, "variable", "left")
    return j.withColumns({"n_a": F.coalesce("n_a", F.lit(0)), "n_b": F.coalesce("n_b", F.lit(0))})


@pandas_udf(DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else min(1.0, 2.0 * t_sf(abs(a), b))
                      for a, b in zip(t, df)], dtype="float64")


@pandas_udf(DoubleType())
def _t_q975(df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else t_quantile(0.975, v) for v in df], dtype="float64")


def welch_test(df: DataFrame, group: str, a, b, columns: list[str]) -> DataFrame:
    """Two-sided Welch t test of groups ``a`` and ``b`` on each column, with 95% CI."""
    long = (df.where(F.col(group).isin([a, b]))
            .select(F.col(group).alias("_g"),
                    F.stack(F.lit(len(columns)), *[x for c in columns
                                                    for x in (F.lit(c), F.col(c).cast("double"))])
                    .alias("variable", "value")))
    ga, gb = F.col("_g") == a, F.col("_g") == b
    agg = _every_variable(df, columns, long.where(F.col("value").isNotNull()).groupBy("variable").agg(
        F.count_if(ga).alias("n_a"), F.count_if(gb).alias("n_b"),
        F.avg(F.when(ga, F.col("value"))).alias("m_a"), F.avg(F.when(gb, F.col("value"))).alias("m_b"),
        F.var_samp(F.when(ga, F.col("value"))).alias("v_a"),
        F.var_samp(F.when(gb, F.col("value"))).alias("v_b")))
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    qa, qb = F.col("v_a") / F.col("n_a"), F.col("v_b") / F.col("n_b")
    se = F.sqrt(qa + qb)
    t = F.when(ok, F.try_divide(F.col("m_a") - F.col("m_b"), se))
    dfree = F.when(ok, F.try_divide((qa + qb) ** 2,
                                    qa ** 2 / (F.col("n_a") - 1) + qb ** 2 / (F.col("n_b") - 1)))
    base = agg.select("variable", "n_a", "n_b", t.alias("t"), dfree.alias("df"),
                      (F.col("m_a") - F.col("m_b")).alias("_diff"), se.alias("_se"))
    q = _t_q975("df")
    return base.select("variable", "n_a", "n_b", "t", "df", _t_two_sided("t", "df").alias("p"),
                       F.when(F.col("t").isNotNull(), F.col("_diff") - q * F.col("_se")).alias("ci_low"),
                       F.when(F.col("t").isNotNull(), F.col("_diff") + q * F.col("_se")).alias("ci_high"))
