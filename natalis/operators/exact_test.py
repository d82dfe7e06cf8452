"""Exact comparison of two shares, and alerts that hold down the share of false ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from natalis.operators.ranks import cumulative_counts, join_on_groups, stored_counts

SAME = 1e-7  # splits whose probabilities differ by less, relatively, count as equally likely


def two_sided_p(hits: int, n: int, hits_before: int, n_before: int) -> float:
    """Two-sided exact test (Fisher) of ``hits`` in ``n`` against ``hits_before`` in ``n_before``.

    Adds up the probabilities of all splits of the hits that are no likelier than the one seen.
    """
    total = hits + hits_before
    low, high = max(0, total - n_before), min(total, n)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log((total - x) * (n - x)) - np.log((x + 1) * (n_before - total + x + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(logs - logs.max())
    seen = weights[hits - low]
    if seen == 0.0:  # too unlikely for a double beside the likeliest split
        return 0.0
    return float(min(1.0, weights[weights <= seen * (1 + SAME)].sum() / weights.sum()))


@F.pandas_udf(DoubleType())
def p_values(hits: pd.Series, n: pd.Series, hits_before: pd.Series, n_before: pd.Series) -> pd.Series:
    """:func:`two_sided_p` of each row."""
    return pd.Series([two_sided_p(*map(int, row)) for row in zip(hits, n, hits_before, n_before)], dtype="float64")


def flag_discoveries(tests: DataFrame, groups: list[str], p: str, flag: str, rate: float = 0.05) -> DataFrame:
    """Mark the tests of each group that stand when at most ``rate`` of those marked may be false (Benjamini-Hochberg)."""
    ranked = cumulative_counts(stored_counts(tests, groups, p), groups, p)
    stands = F.col(p) <= rate * (F.col("before") + F.col("cnt")) / F.col("n")
    limits = ranked.groupBy(*groups).agg(F.max(F.when(stands, F.col(p))).alias("_limit"))
    return (join_on_groups(tests, limits, groups, "left")
            .withColumn(flag, F.coalesce(F.col(p) <= F.col("_limit"), F.lit(False))).drop("_limit"))
