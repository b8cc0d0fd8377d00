"""Distribution statistics and smoothers, returned as tables.

* ``boxplot_stats`` - Tukey box-plot numbers from exact, linearly
  interpolated quartiles.
* ``approx_quartiles`` - mergeable sketch quartiles for groups too large to
  sort.
* ``exact_quantiles`` - exact interpolated quantiles of large groups
  without gathering a group's rows: rows shrink to distinct values with
  counts, map-side, and only those are ranked.
* ``kernel_density`` - Gaussian kernel density on a grid, summed exactly.
* ``binned_kernel_density`` - the same density after combining values into
  bins a twentieth of a bandwidth wide (count and mean per bin), for raw
  quote volumes; the error is second order in the bin width.
* ``loess_curve`` - local quadratic regression on a grid with tricube
  weights over the nearest ``span`` share of rows.

Densities and curves compare every value of a group with every grid point.
Spark gathers a group's few values, and its task compares them with NumPy, so
these pairs never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType
from pyspark.sql.window import Window

from pricescope.session import ship_package, work_root

SQRT_2PI = math.sqrt(2.0 * math.pi)
PAIRS_AT_ONCE = 1 << 18
"""Pairs of a grid point and a value that a task compares at once (2 MB per array)."""


def boxplot_stats(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: count, quartiles, whiskers and outlier count.

    Quartiles use exact ``percentile`` (linear interpolation).  Whiskers are
    the furthest values within 1.5 IQR of the box; the rest are outliers.
    Meant for daily tables, where a group holds at most one value per day.
    """
    group = Window.partitionBy(*keys)
    v = F.col(value)
    qs = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(group)
    with_q = values.where(v.isNotNull()).withColumn("_q", qs)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    low = q1 - 1.5 * (q3 - q1)
    high = q3 + 1.5 * (q3 - q1)
    return with_q.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.first(q1).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(v >= low, v)).alias("whisker_low"),
        F.max(F.when(v <= high, v)).alias("whisker_high"),
        F.sum(F.when((v < low) | (v > high), 1).otherwise(0)).cast("long").alias("n_outliers"))


def approx_quartiles(values: DataFrame, keys: Sequence[str], value: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count and sketch quartiles (rank error at most
    n / accuracy).  The sketch merges map-side, so hot groups stay split."""
    qs = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (values.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_quotes"), qs.alias("_q"))
            .select(*keys, "n_quotes", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Exact quantiles (linear interpolation, position 1 + p (n - 1)) per group.

    Returns ``keys``, ``n`` and one column ``q_<i>`` per probability.  Rows
    are first reduced to distinct values with their multiplicities (merged
    map-side, so a hot group is split across tasks); only the distinct
    values of a group are then ranked, as a streaming running sum.
    """
    return quantiles_of_counts(value_counts(values, keys, value), keys, probs)


def value_counts(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each group's distinct values ``_v`` and how often they occur, ``_cnt``."""
    clean = values.where(F.col(value).isNotNull())
    return clean.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))


def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``exact_quantiles`` of values already counted by ``value_counts``."""
    ordered = Window.partitionBy(*keys).orderBy("_v")
    ranked = counts.withColumns({
        "_upto": F.sum("_cnt").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_n": F.sum("_cnt").over(Window.partitionBy(*keys)),
    }).withColumn("_from", F.col("_upto") - F.col("_cnt") + 1)

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("_from") <= rank) & (rank <= F.col("_upto")), F.col("_v")))

    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)
        aggs += [at_rank(F.floor(pos)).alias(f"_a{i}"), at_rank(F.ceil(pos)).alias(f"_c{i}"),
                 F.first(pos - F.floor(pos)).alias(f"_f{i}")]
    picked = ranked.groupBy(*keys).agg(F.first("_n").alias("n"), *aggs)
    quantiles = [(F.col(f"_a{i}") + F.col(f"_f{i}") * (F.col(f"_c{i}") - F.col(f"_a{i}"))).alias(f"q_{i}")
                 for i in range(len(probs))]
    return picked.select(*keys, "n", *quantiles)


def bandwidth(sd: Column, iqr: Column, n: Column, any_value: Column) -> Column:
    """Silverman's rule of thumb, 0.9 min(sd, iqr / 1.34) n^(-1/5), falling
    back to sd, then |value|, then 1 when the spread is zero."""
    spread = F.least(sd, iqr / 1.34)
    spread = (F.when(spread > 0, spread).when(sd > 0, sd)
              .when(F.abs(any_value) > 0, F.abs(any_value)).otherwise(F.lit(1.0)))
    return 0.9 * spread * F.pow(n.cast("double"), -0.2)


def _on_grid(rows: DataFrame, keys: Sequence[str], evaluate: Callable[[pa.Table], dict[str, np.ndarray]], columns: Sequence[str]) -> DataFrame:
    """``keys``, ``point`` (from 0) and the double ``columns`` that ``evaluate`` gives for each group of ``rows``."""
    ship_package(rows.sparkSession)

    def run(group: pa.Table) -> pa.Table:
        found = evaluate(group)
        size = len(found[columns[0]])
        return pa.table({k: pa.repeat(group.column(k)[0], size) for k in keys}
                        | {"point": pa.array(np.arange(size, dtype=np.int32))} | {c: pa.array(found[c], pa.float64()) for c in columns})

    schema = StructType([*(rows.schema[k] for k in keys), StructField("point", IntegerType()), *(StructField(c, DoubleType()) for c in columns)])
    return rows.groupBy(*keys).applyInArrow(run, schema)


def _parts(size: int, other: int) -> Iterator[slice]:
    """Cuts ``size`` items so that each part makes about ``PAIRS_AT_ONCE`` pairs with ``other`` ones."""
    step = max(1, PAIRS_AT_ONCE // max(other, 1))
    return (slice(start, start + step) for start in range(0, size, step))


def _density_from(weighted: DataFrame, stats: DataFrame, keys: Sequence[str], points: int) -> DataFrame:
    """Sums kernel contributions of weighted centres (``_c`` with weight
    ``_w``) onto the grid of each group."""
    def densities(group: pa.Table) -> dict[str, np.ndarray]:
        low, high, h, n = (group.column(c)[0].as_py() for c in ("_lo", "_hi", "bandwidth", "_n"))
        x = low + np.arange(points) * ((high - low) / (points - 1))
        centres = group.select(["_c", "_w"]).drop_null()
        c, w = (centres.column(name).to_numpy() for name in ("_c", "_w"))
        density = np.zeros(points)
        for part in _parts(len(c), points):
            z = (x[:, None] - c[part]) / h
            density += (w[part] * np.exp(-0.5 * z * z) / (SQRT_2PI * h * n)).sum(axis=1)
        return {"x": x, "density": density, "bandwidth": np.full(points, h)}

    centred = stats.select(*keys, "_lo", "_hi", "bandwidth", "_n").join(weighted.select(*keys, "_c", "_w"), list(keys), "left")
    return _on_grid(centred, keys, densities, ["x", "density", "bandwidth"])


def _density_stats(values: DataFrame, keys: Sequence[str], value: str, range_keys: Sequence[str]) -> DataFrame:
    """Per group: count, standard deviation, exact quartiles, the grid's range
    and the bandwidth.  One aggregation pass over the values."""
    v = F.col(value)
    spread = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(v).alias("_sd"), F.first(v).alias("_any"), F.min(v).alias("_min"),
        F.max(v).alias("_max"), F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("_qq"))
    return _grid_stats(spread.withColumns({"_q1": F.col("_qq")[0], "_q3": F.col("_qq")[1]}).drop("_qq"), range_keys)


def _grid_stats(spread: DataFrame, range_keys: Sequence[str]) -> DataFrame:
    """Adds the grid's range over ``range_keys`` and the bandwidth to groups of two values or more."""
    span = spread.groupBy(*range_keys).agg(F.min("_min").alias("_lo"), F.max("_max").alias("_hi"))
    stats = spread.where(F.col("_n") >= 2).join(span, list(range_keys))
    iqr = F.col("_q3") - F.col("_q1")
    return stats.withColumn("bandwidth", bandwidth(F.col("_sd"), iqr, F.col("_n"), F.col("_any")))


def kernel_density(values: DataFrame, keys: Sequence[str], value: str, range_keys: Sequence[str],
                   points: int = 512) -> DataFrame:
    """Exact Gaussian kernel density per group on ``points`` grid points
    spanning the lowest to highest value of each ``range_keys`` group.

    Groups with fewer than two values give no rows.  Exact quartiles use
    ``percentile``, so this suits daily tables (one value per group and day).
    Repeated values are summed once with their count as weight, which is
    exact and shrinks the work where prices repeat.
    """
    clean = values.where(F.col(value).isNotNull())
    stats = _density_stats(clean, keys, value, range_keys)
    centres = clean.groupBy(*keys, F.col(value).alias("_c")).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    return _density_from(centres, stats, keys, points)


def binned_kernel_density(values: DataFrame, keys: Sequence[str], value: str, range_keys: Sequence[str],
                          points: int = 512, bins_per_bandwidth: int = 20) -> DataFrame:
    """Approximate kernel density for very large groups.

    The bandwidth is exact (exact quartiles and standard deviation).  Values
    are then combined into bins ``1 / bins_per_bandwidth`` of a bandwidth
    wide, each kept as its count and mean; the kernel is summed over bins.
    Using the bin mean cancels the first-order error, leaving an error of
    order (bin width / bandwidth)^2 relative to the peak.
    """
    work_root(values.sparkSession)
    counts = value_counts(values, keys, value).checkpoint()  # the values are read once; all else comes from their counts
    quartiles = quantiles_of_counts(counts, keys, [0.25, 0.75]).select(
        *keys, F.col("q_0").alias("_q1"), F.col("q_1").alias("_q3"))
    group = Window.partitionBy(*keys)
    off = F.col("_v") - F.sum(F.col("_v") * F.col("_cnt")).over(group) / F.sum("_cnt").over(group)
    n = F.sum("_cnt")
    spread = counts.withColumn("_off", off).groupBy(*keys).agg(
        n.alias("_n"), F.when(n > 1, F.sqrt(F.sum(F.col("_off") * F.col("_off") * F.col("_cnt")) / (n - 1))).alias("_sd"),
        F.first("_v").alias("_any"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    stats = _grid_stats(spread.join(quartiles, list(keys)), range_keys)
    width = F.col("bandwidth") / bins_per_bandwidth
    weight = F.sum("_cnt").cast("double")
    binned = (counts.join(stats.select(*keys, "_lo", "bandwidth"), list(keys))
              .withColumn("_bin", F.floor((F.col("_v") - F.col("_lo")) / width))
              .groupBy(*keys, "_bin").agg(weight.alias("_w"), (F.sum(F.col("_v") * F.col("_cnt")) / weight).alias("_c")))
    return _density_from(binned.drop("_bin"), stats, keys, points)


def loess_curve(rows: DataFrame, keys: Sequence[str], x: str, y: str, points: int = 80,
                span: float = 0.75) -> DataFrame:
    """Local quadratic regression of ``y`` on ``x`` per group, evaluated at
    ``points`` grid points from the group's lowest to highest ``x``.

    At grid point g every row gets distance d = |x - g|; D is the q-th
    smallest, q = floor(span n), and rows with d < D get tricube weight
    (1 - (d / D)^3)^3.  The fit is the weighted least-squares quadratic at g
    (distances scaled by D for conditioning), falling back to a line when
    fewer than three distinct x carry weight, to the weighted mean with one,
    and to the plain mean of rows with d <= D when none does.  Groups with
    fewer than two distinct x give no rows.  Each grid point is fitted
    directly; there is no interpolation between fits.

    A group's rows are held in one task, so this suits daily tables.
    """
    clean = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))

    def curve(group: pa.Table) -> dict[str, np.ndarray]:
        xs, ys = (group.column(c).to_numpy() for c in ("_x", "_y"))
        order = np.argsort(xs, kind="stable")
        xs, ys = xs[order], ys[order]
        if len(np.unique(xs)) < 2:
            return {"x": xs[:0], "fit": xs[:0]}
        grid = xs[0] + np.arange(points) * ((xs[-1] - xs[0]) / (points - 1))
        nearest = math.floor(span * len(xs))
        return {"x": grid, "fit": np.concatenate([_local_fits(xs, ys, grid[part], nearest) for part in _parts(points, len(xs))])}

    return _on_grid(clean, keys, curve, ["x", "fit"])


def _local_fits(xs: np.ndarray, ys: np.ndarray, grid: np.ndarray, nearest: int) -> np.ndarray:
    """The fits of ``loess_curve`` at some grid points; ``xs`` ascend."""
    # The nearest rows to a grid point are consecutive in x order, so the
    # farthest of them is as near as the narrowest such run around it allows.
    g = grid[:, None]
    radius = np.maximum(np.abs(g - xs[:len(xs) - nearest + 1]), np.abs(xs[nearest - 1:] - g)).min(axis=1, keepdims=True)
    distance = np.abs(xs - g)
    with np.errstate(divide="ignore", invalid="ignore"):
        w = np.where(distance < radius, (1 - (distance / radius) ** 3) ** 3, 0.0)
        u = np.where(radius > 0, (xs - g) / radius, 0.0)
        rank = np.cumsum(np.append(False, xs[1:] != xs[:-1]))
        weighted = w > 0
        distinct = np.where(weighted, rank, -1).max(axis=1) - np.where(weighted, rank, len(xs)).min(axis=1) + 1
        near = ~(distance > radius)
        # Polynomials that are orthogonal under the weights: each adds its own share to the fit, with little rounding.
        total = w.sum(axis=1)
        mean = (w * u).sum(axis=1) / total
        line = u - mean[:, None]
        line_size = (w * line * line).sum(axis=1)
        slant, level = (w * line ** 3).sum(axis=1) / line_size, line_size / total
        curve = line * line - slant[:, None] * line - level[:, None]
        curve_size = (w * curve * curve).sum(axis=1)
        flat = w @ ys / total
        straight = flat - mean * ((w * line) @ ys / line_size)
        curved = straight + (mean * mean + slant * mean - level) * ((w * curve) @ ys / curve_size)
        return np.select([~(total > 0), (distinct >= 3) & (curve_size > 0), (distinct >= 2) & (line_size > 0)],
                         [near @ ys / near.sum(axis=1), curved, straight], flat)
