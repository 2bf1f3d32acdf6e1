"""Logistic regression with shared terms and one effect per group, summed on the cluster.

Each Newton step is one aggregation by group.  Groups only meet in the shared terms,
so the step is solved with one small matrix of the shared terms, however many
groups there are; what reaches the driver is one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENOUGH = 1e-8                  # a Newton step this small leaves an error of about its square


def _sums(terms: Sequence[str], score: Column) -> dict[str, Column]:
    """Per group: the loss and its first and second derivatives by the shared terms."""
    chance = 1 / (1 + F.exp(-score))
    weight = chance * (1 - chance)
    sums = {"n": F.count(F.lit(1)),
            "loss": F.sum(F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))) - F.col("outcome") * score)}
    for j, term in enumerate(terms):
        sums[f"slope_{j}"] = F.sum((chance - F.col("outcome")) * F.col(term))
        for k in range(j + 1):
            sums[f"curve_{j}_{k}"] = F.sum(weight * F.col(term) * F.col(terms[k]))
    return sums


def fit(rows: DataFrame, group: str, terms: Sequence[str]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The log-odds of ``outcome`` (1 or 0) as a sum of ``terms`` times their coefficients and
    an effect of the row's ``group``.

    ``terms`` are numeric columns, the first of them 1 everywhere; no value may be null.
    The coefficients minimise the negative log-likelihood plus half the sum of their
    squares.  Returns the terms with ``coefficient`` and ``std_error`` (from the inverse
    Hessian), and the groups with ``n`` rows and ``coefficient``; both are empty
    without rows.  ``rows`` should be stored, since every step reads them.
    """
    size = len(terms)
    shared, effects, step = np.zeros(size), None, None
    best = np.inf
    while True:
        placed = rows if effects is None else rows.join(rows.sparkSession.createDataFrame(effects[[group, "effect"]]), group)
        own = F.lit(0.0) if effects is None else F.col("effect")
        score = sum((F.lit(float(b)) * F.col(term) for b, term in zip(shared, terms)), own)
        sums = placed.groupBy(group).agg(*[value.alias(name) for name, value in _sums(terms, score).items()]).toPandas()
        if sums.empty:
            return (pd.DataFrame(columns=["term", "coefficient", "std_error"]), pd.DataFrame(columns=[group, "n", "coefficient"]))
        sums = sums.sort_values(group, ignore_index=True)
        effect = np.zeros(len(sums)) if effects is None else effects["effect"].to_numpy()
        loss = sums["loss"].sum() + (shared @ shared + effect @ effect) / 2
        if loss > best + 1e-9 * abs(best):     # overshot: go back half of the way
            step = step[0] / 2, step[1] / 2
            shared, effect = shared + step[0], effect + step[1]
        else:
            best = loss
            slope = np.array([sums[f"slope_{j}"].sum() for j in range(size)]) + shared
            curve = np.array([[sums[f"curve_{max(j, k)}_{min(j, k)}"].sum() for k in range(size)] for j in range(size)]) + np.eye(size)
            # The first term is 1, so its products are the derivatives by the group's effect.
            own_slope, own_curve = sums["slope_0"].to_numpy() + effect, sums["curve_0_0"].to_numpy() + 1
            mixed = sums[[f"curve_{j}_0" for j in range(size)]].to_numpy()
            inverse = np.linalg.inv(curve - mixed.T @ (mixed / own_curve[:, None]))
            shared_step = inverse @ (slope - mixed.T @ (own_slope / own_curve))
            step = shared_step, (own_slope - mixed @ shared_step) / own_curve
            shared, effect = shared - step[0], effect - step[1]
        effects = sums[[group, "n"]].assign(effect=effect)
        if max(np.abs(step[0]).max(), np.abs(step[1]).max()) < ENOUGH:
            return (pd.DataFrame({"term": terms, "coefficient": shared, "std_error": np.sqrt(np.diag(inverse))}),
                    effects.rename(columns={"effect": "coefficient"}))
