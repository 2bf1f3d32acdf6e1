"""Numerics of the trend, ribbon and density tables against direct NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from courtflow.functions.pandas_steps import student_t_quantile
from courtflow.operators import stats


def test_trend_reproduces_a_quadratic(spark):
    pts = spark.createDataFrame([("a", float(x), 1.0 + 2 * x - 0.5 * x * x) for x in range(1, 11)],
                                "g string, x double, y double")
    out = stats.smooth_trend(pts, ["g"], grid=7).orderBy("grid_index").collect()
    assert len(out) == 7
    for r in out:
        assert r["fitted"] == pytest.approx(1.0 + 2 * r["x"] - 0.5 * r["x"] ** 2, abs=1e-9)


def test_trend_null_rules(spark):
    rows = [("few", 1.0, 1.0), ("few", 2.0, 2.0), ("few", 3.0, 0.0),      # q = 2 < 3
            ("flat", 4.0, 1.0), ("flat", 4.0, 2.0), ("flat", 4.0, 3.0), ("flat", 4.0, 5.0),
            ("gap", 1.0, None)]                                             # NULL y left out
    pts = spark.createDataFrame(rows, "g string, x double, y double")
    out = {(r["g"], r["grid_index"]): r for r in stats.smooth_trend(pts, ["g"]).collect()}
    assert sum(1 for k in out if k[0] == "few") == 80
    assert all(r["fitted"] is None for r in out.values())
    assert [k for k in out if k[0] == "flat"] == [("flat", 1)]   # one grid point, D = 0
    assert not any(k[0] == "gap" for k in out)


def test_trend_agrees_with_numpy_band(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 12), ("b", 25), ("c", 5)):
        xs = rng.integers(1, 30, size=n).astype(float)   # repeated x values included
        rows += [(g, float(x), float(y)) for x, y in zip(xs, rng.normal(size=n))]
    pts = spark.createDataFrame(rows, "g string, x double, y double")
    trend = {(r["g"], r["grid_index"]): r["fitted"] for r in stats.smooth_trend(pts, ["g"]).collect()}
    band = stats.smooth_band(pts, ["g"]).collect()
    assert len(band) == len(trend)
    checked = 0
    for r in band:
        t = trend[(r["g"], r["grid_index"])]
        if r["fitted"] is None:
            assert t is None
        else:
            assert t == pytest.approx(r["fitted"], rel=1e-6, abs=1e-9)
            checked += 1
            if r["se"] is not None:
                assert r["lower"] <= r["fitted"] <= r["upper"]
    assert checked > 100


def test_student_t_quantiles():
    assert student_t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert student_t_quantile(0.975, 1) == pytest.approx(12.70620474, rel=1e-8)
    assert student_t_quantile(0.025, 3) == pytest.approx(-3.182446305, rel=1e-8)
    assert student_t_quantile(0.975, 1e7) == pytest.approx(1.959964, rel=1e-5)


def _density(values, points=512):
    v = np.asarray(values, dtype=float)
    n = v.size
    sd = v.std(ddof=1)
    q1, q3 = np.percentile(v, [25, 75])
    m = min(sd, (q3 - q1) / 1.34)
    m = m if m > 0 else sd if sd > 0 else abs(v[0]) if v[0] != 0 else 1.0
    h = 0.9 * m * n ** -0.2
    xs = np.linspace(v.min(), v.max(), points)
    dens = np.exp(-((xs[:, None] - v[None, :]) / h) ** 2 / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return xs, dens


def test_density_matches_direct_formula(spark):
    groups = {("p", "A"): [0, 2, 2, 3, 5, 7, 2, 0], ("p", "B"): [1, 1, 1, 4],
              ("p", "C"): [3, 3, 3], ("q", "A"): [0, 0], ("q", "B"): [6]}
    rows = [(p, c, v) for (p, c), vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "player string, combination string, pts bigint")
    out = stats.value_density(df, ["player", "combination"], "pts", ["player"]).collect()
    got = {}
    for r in out:
        got.setdefault((r["player"], r["combination"]), []).append(r)
    assert set(got) == {("p", "A"), ("p", "B"), ("p", "C"), ("q", "A")}   # n < 2 left out
    peaks = {}
    for key, vs in groups.items():
        if len(vs) < 2:
            continue
        xs, dens = _density(vs)
        rs = sorted(got[key], key=lambda r: r["grid_index"])
        assert [r["x"] for r in rs] == pytest.approx(list(xs))
        assert [r["density"] for r in rs] == pytest.approx(list(dens), rel=1e-9)
        peaks[key[0]] = max(peaks.get(key[0], 0), dens.max())
    for key, rs in got.items():
        for r in rs:
            assert r["width"] == pytest.approx(r["density"] / peaks[key[0]], rel=1e-9)


def test_clamp_keeps_rows_and_nulls(spark):
    df = spark.createDataFrame([(1, -0.5), (2, 1.5), (3, 4.0), (4, None)], "k int, v double")
    out = {r["k"]: r["v"] for r in stats.clamp_columns(df, ["v"], 0.0, 3.0).collect()}
    assert out == {1: 0.0, 2: 1.5, 3: 3.0, 4: None}


def test_ribbon_equals_a_direct_calculation(spark):
    """The smoother's weights come from plain least squares here."""
    rng = np.random.default_rng(3)
    x = np.arange(1.0, 15.0)
    y = np.sin(x / 4) + rng.normal(0, 0.2, len(x))

    def weights(x0):
        distance = np.abs(x - x0)
        w = np.clip(1 - (distance / np.sort(distance)[int(0.75 * len(x)) - 1]) ** 3, 0, None) ** 1.5     # root of the weight
        design = np.column_stack([np.ones_like(x), x - x0, (x - x0) ** 2])
        return np.linalg.lstsq(design * w[:, None], np.diag(w), rcond=None)[0][0]

    smoother = np.array([weights(xi) for xi in x])
    rest = np.eye(len(x)) - smoother
    traces = np.trace(rest @ rest.T), np.trace(rest @ rest.T @ rest @ rest.T)
    sigma = np.sqrt(((rest @ y) ** 2).sum() / traces[0])
    t = student_t_quantile(0.975, traces[0] ** 2 / traces[1])
    points = spark.createDataFrame([("p", float(a), float(b)) for a, b in zip(x, y)], "player string, x double, y double")
    found = stats.smooth_band(points, ["player"]).orderBy("grid_index").collect()
    assert len(found) == 80
    for row in found:
        own = weights(row.x)
        se = np.sqrt(own @ own) * sigma
        assert (row.fitted, row.se, row.lower, row.upper) == pytest.approx((own @ y, se, own @ y - t * se, own @ y + t * se), rel=1e-6)
