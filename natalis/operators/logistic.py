"""Adjusted odds ratios of categorical factors from grouped counts.

Rows are first counted per combination of factor levels by Spark. There are at most as
many combinations as the levels allow, however many rows were counted, so the
maximum-likelihood fit itself works on that small table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

WALD = 1.96


def fit(x: np.ndarray, n: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors of an unpenalised logistic regression on counts."""
    def likelihood(b: np.ndarray) -> float:
        eta = x @ b
        return float(events @ eta - n @ np.logaddexp(0, eta))

    beta = np.zeros(x.shape[1])
    best = likelihood(beta)
    while True:
        p = 1 / (1 + np.exp(-(x @ beta)))
        information = (x * (n * p * (1 - p))[:, None]).T @ x
        step = np.linalg.lstsq(information, x.T @ (events - n * p), rcond=None)[0]
        while likelihood(beta + step) < best and np.abs(step).max() > 1e-12:
            step /= 2
        if np.abs(step).max() < 1e-9 or likelihood(beta + step) <= best:
            return beta, np.sqrt(np.diag(np.linalg.pinv(information)))
        beta, best = beta + step, likelihood(beta + step)


def odds_ratios(cells: pd.DataFrame, factors: dict[str, list[str]]) -> pd.DataFrame:
    """Odds ratio and 95% limits of each factor level against the factor's first level.

    ``cells`` has a column for each factor, ``n`` and ``events``. A level whose rows all
    have the event, or none of them, has no finite ratio: its rows leave the fit and its
    values are missing, as are those of a factor whose first level left.
    """
    def totals(table: pd.DataFrame) -> dict[tuple[str, str], tuple[int, int]]:
        return {(f, v): (int(t["n"].sum()), int(t["events"].sum()))
                for f in factors for v, t in table.groupby(f)}

    used = cells
    while True:
        flat = [k for k, (n, e) in totals(used).items() if e in (0, n)]
        if not flat:
            break
        for f, v in flat:
            used = used[used[f] != v]
    present = totals(used)
    terms = [(f, v) for f, levels in factors.items() for v in [v for v in levels if (f, v) in present][1:]]
    found = {}
    if len(used):
        x = np.column_stack([np.ones(len(used)), *[(used[f] == v).to_numpy(float) for f, v in terms]])
        beta, error = fit(x, used["n"].to_numpy(float), used["events"].to_numpy(float))
        found = {t: np.exp([b, b - WALD * s, b + WALD * s]) for t, b, s in zip(terms, beta[1:], error[1:])}
    rows = []
    for (f, v), (n, events) in totals(cells).items():
        first = (f, factors[f][0])
        if first not in present:
            ratio = (None, None, None)
        elif (f, v) == first:
            ratio = (1.0, None, None)
        else:
            ratio = tuple(float(r) for r in found[f, v]) if (f, v) in found else (None, None, None)
        rows.append((f, v, n, events, *ratio))
    return pd.DataFrame(rows, columns=["factor", "level", "n", "events", "odds_ratio", "low", "high"], dtype=object)
