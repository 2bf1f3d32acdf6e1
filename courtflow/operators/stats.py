"""Statistics behind the trend, ribbon and violin plots, as tables.

* :func:`smooth_trend` - local quadratic regression (span 0.75, tricube
  weights) evaluated on an even grid of each group's x range.
* :func:`smooth_band` - its standard error and confidence ribbon.
* :func:`value_density` - Gaussian kernel density with the normal reference
  bandwidth, scaled per player as violin widths.
* :func:`clamp_columns` - move values into a range without dropping rows.

The inputs are profiles (one row per player, stint and minute), already
aggregated, so every group is small: its x values are minutes of a stint or
of a game.  The trend is array expressions over each group's gathered points;
the density is a grid explode joined with the group's distinct values;
only the ribbon uses NumPy, once per small group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.functions.columns import clamp
from courtflow.functions.pandas_steps import loess_band

MEASURES = ("rebounds", "2pt_made", "3pt_made", "ft_made")


def measures_long(profile: DataFrame, keys: Sequence[str], x: str,
                  measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per profile row and measure: keys, ``measure``, ``x``, ``y``."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"mean_{m}").alias("y"))
                      for m in measures])
    return profile.select(*keys, F.col(x).cast("double").alias("x"), F.inline(pairs))


def smooth_trend(points: DataFrame, keys: Sequence[str], span: float = 0.75,
                 grid: int = 80) -> DataFrame:
    """Local quadratic fit of ``y`` on ``x`` per group, on an even grid.

    ``points`` has the group ``keys``, ``x`` and ``y``; NULL ``y`` is left
    out.  The grid has ``grid`` evenly spaced x from the group's min to max
    (one point if they are equal).  At grid point x0 the nearest
    ``q = floor(span * n)`` distances set the radius ``D`` (the q-th
    smallest), points closer than ``D`` get tricube weights, and the
    weighted least-squares quadratic in ``x - x0`` gives ``fitted`` at x0.
    ``fitted`` is NULL when ``q < 3``, ``D = 0`` or fewer than three
    distinct x carry weight (a singular fit).

    A group's points are profile rows, one per minute, so each group's list
    is bounded by the minute range; it is gathered once per group and every
    grid point is solved with array expressions, without a join or a sort
    per grid point.
    """
    keys = list(keys)
    pts = points.where(F.col("y").isNotNull()).select(
        *keys, F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    groups = pts.groupBy(*keys).agg(
        F.collect_list(F.struct("x", "y")).alias("pts"), F.count("*").alias("n"),
        F.min("x").alias("lo"), F.max("x").alias("hi"))
    steps = F.when(F.col("hi") > F.col("lo"), F.lit(grid)).otherwise(F.lit(1))
    at = groups.withColumn("grid_index", F.explode(F.sequence(F.lit(1), steps)))
    x0 = F.when(F.col("hi") > F.col("lo"),
                F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("grid_index") - 1) / (grid - 1)
                ).otherwise(F.col("lo"))
    at = at.withColumn("x0", x0).withColumn("q", F.floor(F.col("n") * F.lit(span)).cast("int"))
    dists = F.array_sort(F.transform("pts", lambda p: F.abs(p["x"] - F.col("x0"))))
    at = at.withColumn("radius", F.when(F.col("q") >= 1, F.element_at(dists, F.col("q"))))

    def weighted(p):
        dist = F.abs(p["x"] - F.col("x0"))
        w = F.when((F.col("radius") > 0) & (dist < F.col("radius")),
                   F.pow(1 - F.pow(dist / F.col("radius"), 3), 3)).otherwise(F.lit(0.0))
        return F.struct(p["x"].alias("x"), (p["x"] - F.col("x0")).alias("u"), p["y"].alias("y"),
                        w.alias("w"))

    at = at.withColumn("wp", F.transform("pts", weighted))
    names = ("s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2")
    zero = F.struct(*[F.lit(0.0).alias(n) for n in names])

    def add(acc, e):
        w, u, y = e["w"], e["u"], e["y"]
        wu = w * u
        wuu = wu * u
        return F.struct((acc["s0"] + w).alias("s0"), (acc["s1"] + wu).alias("s1"),
                        (acc["s2"] + wuu).alias("s2"), (acc["s3"] + wuu * u).alias("s3"),
                        (acc["s4"] + wuu * u * u).alias("s4"), (acc["t0"] + w * y).alias("t0"),
                        (acc["t1"] + wu * y).alias("t1"), (acc["t2"] + wuu * y).alias("t2"))

    # One pass over each grid point's weighted points accumulates all moments.
    moments = at.select(
        *keys, "grid_index", "x0", "q", "radius",
        F.aggregate("wp", zero, add).alias("m"),
        F.size(F.array_distinct(F.transform(F.filter("wp", lambda e: e["w"] > 0),
                                            lambda e: e["x"]))).alias("support"))
    moments = moments.select(*keys, "grid_index", "x0", "q", "radius", "support",
                             *[F.col(f"m.{n}").alias(n) for n in names])
    s0, s1, s2, s3, s4 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")

    def det3(a, b, c, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    det = det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    det_a = det3(t0, s1, s2, t1, s2, s3, t2, s3, s4)
    ok = (F.col("q") >= 3) & (F.col("radius") > 0) & (F.col("support") >= 3) & (det != 0)
    return moments.select(*keys, F.col("grid_index").cast("int"), F.col("x0").alias("x"),
                          F.when(ok, det_a / det).alias("fitted"))


BAND_SCHEMA = "grid_index int, x double, fitted double, se double, lower double, upper double"


def smooth_band(points: DataFrame, keys: Sequence[str], span: float = 0.75,
                grid: int = 80, level: float = 0.95) -> DataFrame:
    """Standard error and ``level`` confidence ribbon of :func:`smooth_trend`.

    The fit is linear in ``y`` (fitted = l(x0)' y), so its variance is
    ``sigma^2 * |l|^2``; ``sigma^2`` is the residual sum of squares of the
    smoother at the data points over ``tr((I-L)'(I-L))`` and the ribbon uses
    the Student t quantile with that many degrees of freedom.  Each group
    (a few dozen aggregated points) is solved with NumPy in one task.
    """
    keys = list(keys)
    pts = points.where(F.col("y").isNotNull()).select(*keys, "x", F.col("y").cast("double"))
    key_fields = [f for f in pts.schema.fields if f.name in keys]
    out = T.StructType(key_fields + list(T._parse_datatype_string(BAND_SCHEMA).fields))

    def per_group(key, pdf):
        return loess_band(key, pdf, keys, span, grid, level)

    return pts.groupBy(*keys).applyInPandas(per_group, out)


def value_density(df: DataFrame, keys: Sequence[str], value: str, scale_by: Sequence[str],
                  points: int = 512) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on ``points`` even steps.

    Bandwidth ``0.9 * m * n^(-1/5)`` with ``m = min(sd, IQR/1.34)``, falling
    back to sd, then the absolute value, then 1 when zero; groups of fewer
    than two values are left out.  ``width`` divides by the largest density
    among groups sharing ``scale_by``.  Values are first counted per group
    and distinct value, so the grid is joined with distinct values only.
    """
    keys, scale_by = list(keys), list(scale_by)
    v = F.col(value).cast("double")
    counted = df.groupBy(*keys, v.alias("v")).agg(F.count("*").alias("c"))
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("n"), F.stddev_samp(v).alias("sd"),
        F.percentile(v, F.lit(0.25)).alias("q1"), F.percentile(v, F.lit(0.75)).alias("q3"),
        F.min(v).alias("lo"), F.max(v).alias("hi"), F.min_by(F.abs(v), v).alias("a"),
    ).where(F.col("n") >= 2)
    m = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    spread = (F.when(m > 0, m).when(F.col("sd") > 0, F.col("sd"))
              .when(F.col("a") > 0, F.col("a")).otherwise(F.lit(1.0)))
    stats = stats.withColumn("h", 0.9 * spread * F.pow(F.col("n"), -0.2))
    grid = stats.withColumn("grid_index", F.explode(F.sequence(F.lit(1), F.lit(points)))).withColumn(
        "x", F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("grid_index") - 1) / (points - 1))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("c") * F.exp(-z * z / 2)
    dens = (grid.join(counted, keys)
            .groupBy(*keys, "grid_index", "x", "n", "h")
            .agg(F.sum(kernel).alias("k"))
            .withColumn("density", F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))))
    peak = F.max("density").over(Window.partitionBy(*scale_by))
    return dens.select(*keys, F.col("grid_index").cast("int"), "x", "density",
                       (F.col("density") / peak).alias("width"))


def clamp_columns(df: DataFrame, columns: Sequence[str], lo: float, hi: float) -> DataFrame:
    """Replace each column by its value moved into [lo, hi]; NULL stays NULL."""
    return df.withColumns({c: clamp(c, lo, hi) for c in columns})
