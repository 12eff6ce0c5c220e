"""Distributed logistic regression (Newton / IRLS) with model-based or HC0/HC1 robust
standard errors.

Each Newton step is one Spark job: every partition turns its rows into a
dense design block with NumPy (``mapInPandas``) and emits one row, an array
with its partial X'WX, X'(y-mu), log-likelihood and the sandwich "meat" sum
(y-mu)^2 x x'.  The driver adds up to ``FEW`` arrays itself.  More are added
in a tree: p partitions are merged in about sqrt(p) groups of about sqrt(p)
arrays, and the driver adds the rest.
An array has k*(k+1) + k + 3 numbers (k = model terms), whatever the rows.
The pass at the final estimate yields the Hessian and meat for the standard
errors and the label mean for the null model, so no extra pass is needed.

Categorical predictors are coded as indicators that drop their
alphabetically first level (rows with a null level get all zeros).  Their
level lists are collected once; they are bounded by the category domain
(states, product categories, months), not by the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.functions.stats import normal_two_sided_p

Z_95 = 1.959963984540054
#: Partial sums that the driver adds without a step in between.
FEW = 64


@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray
    se: np.ndarray
    n_obs: int
    loglik: float
    null_loglik: float
    iterations: int
    converged: bool
    cov_type: str
    extra: dict = field(default_factory=dict)

    @property
    def aic(self) -> float:
        return float(-2.0 * self.loglik + 2.0 * len(self.terms))

    @property
    def pseudo_r2(self) -> float:
        return float(1.0 - self.loglik / self.null_loglik) if self.null_loglik else float("nan")

    def rows(self) -> list[dict]:
        out = []
        for i, term in enumerate(self.terms):
            b, s = float(self.coef[i]), float(self.se[i])
            z = b / s if s > 0 else float("nan")
            out.append({
                "term": term, "coefficient": b, "std_error": s, "z": z,
                "p_value": normal_two_sided_p(z) if s > 0 else float("nan"),
                "odds_ratio": _exp(b),
                "ci_low": _exp(b - Z_95 * s), "ci_high": _exp(b + Z_95 * s)})
        return out


def _exp(x: float) -> float:
    return math.exp(x) if x < 709.0 else float("inf")


def _varying(df: DataFrame, numeric: Sequence[str]) -> list[str]:
    """The columns that have more than one value; the effect of others can't be told from the intercept."""
    spans = df.agg(*[(F.min(c) < F.max(c)).alias(c) for c in numeric]).first()
    return [c for c in numeric if spans[c]]


def _levels(df: DataFrame, categorical: Sequence[str]) -> dict[str, list[str]]:
    if not categorical:
        return {}
    # one small aggregate: distinct non-null levels of every categorical column
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c)
                   for c in categorical]).first()
    return {c: list(row[c] or []) for c in categorical}


def _design_block(pdf: pd.DataFrame, numeric: Sequence[str], coded: dict[str, list[str]]) -> np.ndarray:
    n = len(pdf)
    k = 1 + len(numeric) + sum(len(v) for v in coded.values())
    x = np.zeros((n, k))
    x[:, 0] = 1.0
    for j, c in enumerate(numeric, start=1):
        x[:, j] = pdf[c].to_numpy(dtype="float64")
    offset = 1 + len(numeric)
    rows = np.arange(n)
    for c, keep in coded.items():
        # level -> column code (-1 for the dropped first level, unknown levels and nulls)
        codes = pd.Categorical(pdf[c], categories=keep).codes
        hit = codes >= 0
        x[rows[hit], offset + codes[hit]] = 1.0
        offset += len(keep)
    return x


def _accumulate(df: DataFrame, label: str, numeric, coded, beta: np.ndarray, partitions: int):
    """One pass at ``beta``: sum per-partition X'WX, X'(y-mu), log-likelihood, the robust
    meat sum (y-mu)^2 x x', row count and label sum."""
    k = 1 + len(numeric) + sum(len(v) for v in coded.values())
    upper = np.triu_indices(k)

    def partial(batches):
        h = np.zeros((k, k))
        meat = np.zeros((k, k))
        g = np.zeros(k)
        ll = 0.0
        n = 0
        y_sum = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            x = _design_block(pdf, numeric, coded)
            y = pdf[label].to_numpy(dtype="float64")
            eta = x @ beta
            mu = 1.0 / (1.0 + np.exp(-eta))
            r = y - mu
            h += x.T @ (x * (mu * (1.0 - mu))[:, None])
            meat += x.T @ (x * (r * r)[:, None])
            g += x.T @ r
            ll += float(np.sum(y * eta - np.logaddexp(0.0, eta)))
            n += len(pdf)
            y_sum += float(y.sum())
        if not n:
            return
        # partitions g*g to (g+1)*(g+1) - 1 meet in group g
        group = math.isqrt(TaskContext.get().partitionId())
        yield pd.DataFrame({"group": [group], "sums": [np.concatenate([h[upper], meat[upper], g, [ll, float(n), y_sum]])]})

    def add(arrays: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sums": [np.sum(np.stack(arrays["sums"]), axis=0)]})

    half = len(upper[0])
    sums = df.mapInPandas(partial, "group int, sums array<double>")
    if partitions > FEW:
        sums = sums.groupBy("group").applyInPandas(add, "sums array<double>")
    flat = np.sum([np.zeros(2 * half + k + 3), *(r["sums"] for r in sums.select("sums").collect())], axis=0)
    return _Pass(_symmetric(flat[:half], k), _symmetric(flat[half:2 * half], k), flat[2 * half:2 * half + k],
                 float(flat[-3]), int(round(flat[-2])), float(flat[-1]))


def _symmetric(values: np.ndarray, k: int) -> np.ndarray:
    """The symmetric matrix whose upper triangle holds ``values``."""
    full = np.zeros((k, k))
    full[np.triu_indices(k)] = values
    return full + np.triu(full, 1).T


@dataclass
class _Pass:
    hessian: np.ndarray
    meat: np.ndarray
    gradient: np.ndarray
    loglik: float
    n: int
    y_sum: float


def fit_logistic(df: DataFrame, label: str, numeric: Sequence[str] = (),
                 categorical: Sequence[str] = (), cov_type: str = "nonrobust",
                 max_iter: int = 50, tol: float = 1e-9, skip_constant: bool = False) -> LogitFit:
    """Maximum-likelihood logit of a 0/1 ``label`` on an intercept, ``numeric`` columns and
    indicator-coded ``categorical`` columns.  ``cov_type``: 'nonrobust', 'HC0' or 'HC1'.
    ``skip_constant`` leaves numeric columns with a single value out of the terms."""
    data = df.select(F.col(label).cast("double").alias(label),
                     *[F.col(c).cast("double").alias(c) for c in numeric],
                     *[F.col(c).cast("string").alias(c) for c in categorical])
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numeric = _varying(data, numeric) if skip_constant and numeric else numeric
        levels = _levels(data, categorical)
        coded = {c: levels[c][1:] for c in categorical}
        terms = (["Intercept"] + list(numeric)
                 + [f"{c}[T.{lv}]" for c in categorical for lv in coded[c]])
        k = len(terms)
        beta = np.zeros(k)
        partitions = data.select(F.spark_partition_id()).distinct().count()
        converged = False
        it = 0
        ll_old = None
        for it in range(1, max_iter + 1):
            cur = _accumulate(data, label, numeric, coded, beta, partitions)
            beta = beta + np.linalg.lstsq(cur.hessian, cur.gradient, rcond=None)[0]
            if ll_old is not None and abs(cur.loglik - ll_old) < tol * (abs(cur.loglik) + 1.0):
                converged = True
                break
            ll_old = cur.loglik
        if not converged:
            raise ArithmeticError(f"the fit of {label} did not converge in {max_iter} steps")
        # final pass at the estimate: Hessian, meat and log-likelihood together
        fin = _accumulate(data, label, numeric, coded, beta, partitions)
        n = fin.n
        bread = np.linalg.pinv(fin.hessian)
        if cov_type in ("HC0", "HC1"):
            cov = bread @ fin.meat @ bread
            if cov_type == "HC1" and n > k:
                cov = cov * n / (n - k)
        else:
            cov = bread
        se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
        ybar = fin.y_sum / n if n else 0.0
        null_ll = (n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar))
                   if 0.0 < ybar < 1.0 else 0.0)
        return LogitFit(terms, beta, se, int(n), fin.loglik, float(null_ll), it, converged,
                        cov_type)
    finally:
        data.unpersist()
