"""The few steps that run as pandas code inside Spark tasks.

Spark groups and shuffles the rows; each function here only folds one
bounded group (one game, one smoothing group) with pandas or NumPy.  The
module is pickled by value, so executors run these functions without
having the package installed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def update_score(key: tuple, batches: Iterator[pd.DataFrame],
                 state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold a game's new deliveries into its state and emit its score.

    State holds, per raw event number, the smallest ``ingest_seq`` seen and
    that delivery's points; one game is a few hundred raw events.
    """
    if state.exists:
        raw, seq, home, away = state.get
        known = pd.DataFrame({"raw_event_no": list(raw), "ingest_seq": list(seq),
                              "shot_home": list(home), "shot_away": list(away)})
    else:
        known = pd.DataFrame({"raw_event_no": pd.Series(dtype="int64"),
                              "ingest_seq": pd.Series(dtype="int64"),
                              "shot_home": pd.Series(dtype="int64"),
                              "shot_away": pd.Series(dtype="int64")})
    merged = pd.concat([known, *[b[known.columns] for b in batches]], ignore_index=True)
    merged = (merged.sort_values(["raw_event_no", "ingest_seq"], kind="stable")
              .drop_duplicates("raw_event_no", keep="first"))
    state.update((merged["raw_event_no"].astype("int64").tolist(),
                  merged["ingest_seq"].astype("int64").tolist(),
                  merged["shot_home"].astype("int64").tolist(),
                  merged["shot_away"].astype("int64").tolist()))
    yield pd.DataFrame({"game_id": [int(key[0])], "events": [len(merged)],
                        "home_points": [int(merged["shot_home"].sum())],
                        "away_points": [int(merged["shot_away"].sum())]})


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a + m2 - 1.0) * (a + m2)),
                    -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def student_t_cdf(t: float, df: float) -> float:
    tail = 0.5 * incomplete_beta(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def student_t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t with ``df`` (possibly fractional) degrees of freedom."""
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -student_t_quantile(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while student_t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-12 * max(1.0, hi):
            break
    return (lo + hi) / 2.0


def _loess_row(x: np.ndarray, x0: float, q: int) -> np.ndarray | None:
    """Weights l with fitted(x0) = l @ y for the local quadratic, or None."""
    if q < 3:
        return None
    d = np.abs(x - x0)
    radius = np.sort(d)[q - 1]
    if radius <= 0:
        return None
    w = np.where(d < radius, (1.0 - (d / radius) ** 3) ** 3, 0.0)
    if np.unique(x[w > 0]).size < 3:
        return None
    u = x - x0
    design = np.column_stack([np.ones_like(u), u, u * u])
    xtw = design.T * w
    try:
        return np.linalg.solve(xtw @ design, xtw)[0]
    except np.linalg.LinAlgError:
        return None


def loess_band(key: tuple, pdf: pd.DataFrame, keys: Sequence[str], span: float,
               grid: int, level: float) -> pd.DataFrame:
    """Fitted value, standard error and ribbon of one group's local quadratic.

    sigma^2 = RSS / tr((I-L)'(I-L)) with L the smoother at the data points;
    the ribbon uses t with delta1^2 / delta2 degrees of freedom.
    """
    x = pdf["x"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    n = x.size
    q = int(math.floor(span * n))
    lo, hi = float(x.min()), float(x.max())
    xs = np.linspace(lo, hi, grid) if hi > lo else np.array([lo])
    rows = [_loess_row(x, xi, q) for xi in x]
    sigma, quantile = float("nan"), float("nan")
    if all(r is not None for r in rows):
        smoother = np.vstack(rows)
        resid = y - smoother @ y
        m = np.eye(n) - smoother
        mm = m.T @ m
        delta1, delta2 = float(np.trace(mm)), float(np.trace(mm @ mm))
        if delta1 >= 1e-9:
            sigma = math.sqrt(float(resid @ resid) / delta1)
            quantile = student_t_quantile(0.5 + level / 2.0, delta1 * delta1 / delta2)
    out = {k: [v] * xs.size for k, v in zip(keys, key)}
    fitted, se = [], []
    for x0 in xs:
        row = _loess_row(x, x0, q)
        fitted.append(float(row @ y) if row is not None else None)
        se.append(sigma * math.sqrt(float(row @ row)) if row is not None
                  and not math.isnan(sigma) else None)
    lower = [f - quantile * s if f is not None and s is not None else None
             for f, s in zip(fitted, se)]
    upper = [f + quantile * s if f is not None and s is not None else None
             for f, s in zip(fitted, se)]
    out.update({"grid_index": list(range(1, xs.size + 1)), "x": xs.tolist(), "fitted": fitted,
                "se": se, "lower": lower, "upper": upper})
    return pd.DataFrame(out)
