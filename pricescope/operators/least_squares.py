"""Least squares on any number of features, for every product at once.

A fit needs only the mean of each column and the covariance of each pair.
Spark merges these from partial sums that are centred as they grow, so one
aggregation serves all products and long price histories lose no digits.  The
normal equations are then solved by elimination, a column expression per step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_OWN_SHARE = 1e-6
"""A fit is undefined if the other features explain more than the rest of a feature's variance."""


def moments(label: str, features: Sequence[str], intercept: bool = True,
            over: Callable[[Column], Column] = lambda aggregate: aggregate) -> dict[str, Column]:
    """Aggregates that ``solve`` needs.  Rows with a null in any of the columns do not count.

    ``over`` turns them into window functions, for a fit per row."""
    names = [*features, label]
    complete = reduce(and_, (F.col(name).isNotNull() for name in names))
    value = [F.when(complete, F.col(name)) for name in names]
    found = {"n_rows": F.count(value[0])} | {f"_mean_{i}": F.avg(v) for i, v in enumerate(value)}
    for i in range(len(names)):
        for j in range(i, len(names)):
            product = F.covar_pop(value[i], value[j]) if intercept else F.avg(value[i] * value[j])
            found[f"_s_{i}_{j}"] = F.var_pop(value[i]) if intercept and i == j else product
    return {name: over(aggregate) for name, aggregate in found.items()}


def solve(sums: DataFrame, features: Sequence[str], intercept: bool = True, least_rows: int | None = None,
          least_deviation: float = 0.0) -> DataFrame:
    """Replaces the columns of ``moments`` by the fit: n_rows, intercept, coef_<feature> and r2.

    The fit is null with fewer than ``least_rows`` rows (by default two more
    than features), if a feature's standard deviation is below
    ``least_deviation`` or 0, or if features nearly determine each other.
    Without an intercept, r2 compares with a prediction of 0.  It is null if
    the label never varies."""
    k = len(features)
    defined = F.col("n_rows") >= (k + 2 if least_rows is None else least_rows)
    for i in range(k):
        defined &= (F.col(f"_s_{i}_{i}") > 0) & (F.sqrt(f"_s_{i}_{i}") >= least_deviation)
    out = sums.withColumns({f"_a_{i}_{j}": F.when(defined, F.col(f"_s_{i}_{j}")) for i in range(k + 1) for j in range(i, k + 1)})
    for p in range(k):
        pivot = F.when(F.col(f"_a_{p}_{p}") >= LEAST_OWN_SHARE * F.col(f"_s_{p}_{p}"), F.col(f"_a_{p}_{p}"))
        out = out.withColumns({f"_a_{i}_{j}": F.col(f"_a_{i}_{j}") - F.col(f"_a_{p}_{i}") * F.col(f"_a_{p}_{j}") / pivot
                               for i in range(p + 1, k + 1) for j in range(i, k + 1)})
    for i in reversed(range(k)):
        others = sum((F.col(f"_a_{i}_{j}") * F.col(f"coef_{features[j]}") for j in range(i + 1, k)), F.lit(0.0))
        solved = (F.col(f"_a_{i}_{k}") - others) / F.col(f"_a_{i}_{i}")
        out = out.withColumn(f"coef_{features[i]}", F.when(F.col(f"_a_{k}_{k}").isNotNull(), solved))
    fitted = sum((F.col(f"coef_{name}") * F.col(f"_mean_{i}") for i, name in enumerate(features)), F.lit(0.0))
    out = out.withColumns({"intercept": F.col(f"_mean_{k}") - fitted if intercept else F.lit(0.0),
                           "r2": F.when(F.col(f"_s_{k}_{k}") > 0, 1 - F.col(f"_a_{k}_{k}") / F.col(f"_s_{k}_{k}"))})
    return out.drop(*[c for c in out.columns if c.startswith(("_a_", "_s_", "_mean_"))])


def fit(rows: DataFrame, label: str, features: Sequence[str], keys: Sequence[str] = ("prod_id",), intercept: bool = True,
        least_rows: int | None = None, least_deviation: float = 0.0) -> DataFrame:
    """One least-squares fit of ``label`` on ``features`` per group; see ``solve``."""
    return solve(rows.groupBy(*keys).agg(*[c.alias(name) for name, c in moments(label, features, intercept).items()]),
                 features, intercept, least_rows, least_deviation)
