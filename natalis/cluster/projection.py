"""Principal-component map of the standardised features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_axes(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, eigenvalues (descending) and unit axes of the sample covariance.

    The d x d covariance comes from one aggregate of sums and cross products; the
    eigen-decomposition of that small matrix runs on the driver. Each axis is
    signed so that its largest-magnitude entry is positive.
    """
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    r = df.agg(*aggs).first()
    mean = np.array([r[f"m{i}"] for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(d):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return mean, vals, vecs


def project(df: DataFrame, cols: list[str], n_components: int = 2) -> DataFrame:
    """Add ``pc1..pcN`` (centred projections) and ``var1..varN`` (shares of variance)."""
    mean, vals, vecs = principal_axes(df, cols)
    total = float(vals.sum())
    out = {}
    for k in range(n_components):
        out[f"pc{k + 1}"] = sum((F.col(c) - F.lit(float(mean[i]))) * F.lit(float(vecs[i, k]))
                                for i, c in enumerate(cols))
        out[f"var{k + 1}"] = F.lit(float(vals[k] / total) if total > 0 else None).cast("double")
    return df.withColumns(out)
