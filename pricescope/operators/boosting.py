"""Per-product gradient-boosted demand models, tuned and fitted in parallel.

Each product's model sees only that product's daily rows (a few hundred per
year), and the tuning grid multiplies that into many small, independent
fits.  Spark partitions those fits, one group per product, setting and fold,
and every task boosts its one model with NumPy, so a catalogue of thousands
of products tunes in parallel across the cluster and no group ever holds
more than one product's daily rows.

Boosting follows the usual recipe: start from the mean, then add trees fitted
to the residuals (squared loss) scaled by the learning rate.  Trees grow
depth-first to ``max_depth`` using the split that most reduces the squared
error among a random square-root share of the features, drawn afresh at every
node; a node is split only when both sides keep at least ``min_leaf`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricescope import COMPETITORS
from pricescope.operators.features import split_order
from pricescope.session import ship_package

BASE_FEATURES = ["price", "day_code", "month_code", "qty_lag_1"]
TREE_COUNTS = (50, 100, 300, 500)
DEPTHS = (2, 3, 4)
LEARNING_RATE = 0.1
SEED = 5
MISSING = -1.0e12
"""Stand-in for a missing feature value; sorts below every real value."""


def _grow(X, r, idx, depth, max_depth, n_sub, rng, min_leaf, tree, gains):
    node = len(tree["feature"])
    n = len(idx)
    residual = r[idx]
    total = residual.sum()
    tree["feature"].append(-1)
    tree["threshold"].append(0.0)
    tree["left"].append(-1)
    tree["right"].append(-1)
    tree["value"].append(float(total / n))
    if depth >= max_depth or n < 2 * min_leaf:
        return node
    chosen = rng.choice(X.shape[1], size=n_sub, replace=False)
    values = X[np.ix_(idx, chosen)]
    order = np.argsort(values, axis=0, kind="stable")
    xs = np.take_along_axis(values, order, axis=0)
    left_sum = np.cumsum(residual[order], axis=0)[:-1]
    sizes = np.arange(1, n)[:, None]
    ok = (xs[1:] > xs[:-1]) & (sizes >= min_leaf) & (n - sizes >= min_leaf)
    if not ok.any():
        return node
    gain = left_sum ** 2 / sizes + (total - left_sum) ** 2 / (n - sizes) - total * total / n
    gain = np.where(ok, gain, -np.inf)
    best_per_feature = gain.argmax(axis=0)
    best_gains = gain[best_per_feature, np.arange(n_sub)]
    k = int(best_gains.argmax())
    if not best_gains[k] > 1e-12 * (1.0 + abs(total * total / n)):
        return node
    j = int(best_per_feature[k])
    feature = int(chosen[k])
    middle = (xs[j, k] + xs[j + 1, k]) / 2
    threshold = float(middle if middle < xs[j + 1, k] else xs[j, k])
    gains[feature] += float(best_gains[k])
    goes_left = X[idx, feature] <= threshold
    tree["feature"][node] = feature
    tree["threshold"][node] = threshold
    tree["left"][node] = _grow(X, r, idx[goes_left], depth + 1, max_depth, n_sub, rng, min_leaf, tree, gains)
    tree["right"][node] = _grow(X, r, idx[~goes_left], depth + 1, max_depth, n_sub, rng, min_leaf, tree, gains)
    return node


def _predict(tree, X):
    feature, threshold = np.asarray(tree["feature"]), np.asarray(tree["threshold"])
    left, right, value = np.asarray(tree["left"]), np.asarray(tree["right"]), np.asarray(tree["value"])
    node = np.zeros(len(X), dtype=int)
    rows = np.arange(len(X))
    while True:
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            return value[node]
        goes_left = X[rows, np.where(inner, f, 0)] <= threshold[node]
        node = np.where(inner, np.where(goes_left, left[node], right[node]), node)


def boost(X, y, X_eval, n_trees, max_depth, learning_rate=LEARNING_RATE, seed=SEED, min_leaf=1,
          stages=()):
    """Fits ``n_trees`` boosted trees on (X, y); returns predictions for
    ``X_eval`` after each requested stage (and after the last tree) and the
    normalised split-gain importance of every feature."""
    rng = np.random.default_rng(seed)
    n_sub = max(1, int(math.sqrt(X.shape[1])))
    fit = np.full(len(y), y.mean())
    scored = np.full(len(X_eval), y.mean())
    staged, importance = {}, np.zeros(X.shape[1])
    everything = np.arange(len(y))
    for t in range(1, n_trees + 1):
        tree = {"feature": [], "threshold": [], "left": [], "right": [], "value": []}
        gains = np.zeros(X.shape[1])
        _grow(X, y - fit, everything, 0, max_depth, n_sub, rng, min_leaf, tree, gains)
        if gains.sum() > 0:
            importance += gains / gains.sum()
        fit += learning_rate * _predict(tree, X)
        scored += learning_rate * _predict(tree, X_eval)
        if t in stages:
            staged[t] = scored.copy()
    staged[n_trees] = scored.copy()
    if importance.sum() > 0:
        importance = importance / importance.sum()
    else:
        importance = np.full(X.shape[1], 1.0 / X.shape[1])
    return staged, importance


def r2_score(y, pred):
    """1 - SSE / SST; a constant target scores 1 when fitted exactly, else 0."""
    sse = float(((y - pred) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    if sst == 0.0:
        return 1.0 if sse == 0.0 else 0.0
    return 1.0 - sse / sst


def _matrix(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return pdf[list(features)].astype(float).fillna(MISSING).to_numpy()


def product_features(model_rows: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Per product, the feature list: the base features and the competitor
    columns that are not null on all of the product's model rows."""
    counts = model_rows.groupBy("prod_id").agg(*[F.count(c).alias(c) for c in competitors])
    present = [F.when(F.col(c) > 0, F.lit(c)) for c in competitors]
    return counts.select("prod_id", F.concat(F.array(*[F.lit(f) for f in BASE_FEATURES]),
                                             F.array_compact(F.array(*present))).alias("features"))


def assign_folds(train: DataFrame, n_folds: int = 5, seed: int = 200) -> DataFrame:
    """Splits each product's training rows into ``n_folds`` near-equal parts."""
    order = Window.partitionBy("prod_id").orderBy(split_order(seed + 1), "date_order")
    return train.withColumn("fold", ((F.row_number().over(order) - 1) % n_folds).cast("int"))


CV_SCHEMA = "prod_id string, fold int, max_depth int, n_trees int, r2 double"


def _cv_task(tree_counts):
    stages = tuple(sorted(tree_counts))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        features = list(pdf["features"].iloc[0])
        held = pdf["fold"] == pdf["cv_fold"]
        fit_rows, eval_rows = pdf[~held], pdf[held]
        depth = int(pdf["max_depth"].iloc[0])
        staged, _ = boost(_matrix(fit_rows, features), fit_rows["qty_order"].to_numpy(float),
                          _matrix(eval_rows, features), stages[-1], depth, stages=stages)
        y = eval_rows["qty_order"].to_numpy(float)
        return pd.DataFrame({
            "prod_id": pdf["prod_id"].iloc[0], "fold": int(pdf["cv_fold"].iloc[0]), "max_depth": depth,
            "n_trees": list(stages), "r2": [r2_score(y, staged[t]) for t in stages]})
    return run


def _task_slots(df: DataFrame, models: int) -> int:
    """Partitions for the model-fitting stage.  The inputs are tiny, so
    adaptive execution would merge them into one or two tasks and fit the
    models one after another; an explicit count gives every model its own
    slot, up to four per core (to balance uneven fits)."""
    return max(1, min(models, 4 * df.sparkSession.sparkContext.defaultParallelism))


def grid_search(train: DataFrame, features: DataFrame, tree_counts: Sequence[int] = TREE_COUNTS,
                depths: Sequence[int] = DEPTHS, n_folds: int = 5) -> DataFrame:
    """Cross-validated R2 of every (tree count, depth) setting per product.

    ``train`` holds each product's training rows with a ``fold`` column.  The
    rows are replicated once per (held-out fold, depth) and each copy trains
    one model; smaller tree counts are read off the same fit's stages.
    Output: prod_id, n_trees, max_depth, mean_r2 (unweighted over folds),
    is_best (highest mean, ties to fewer trees, then smaller depth).
    """
    ship_package(train.sparkSession)
    settings = F.explode(F.array(*[F.struct(F.lit(k).alias("cv_fold"), F.lit(d).alias("max_depth"))
                                   for k in range(n_folds) for d in depths]))
    tasks = (train.join(features, "prod_id").withColumn("_setting", settings)
             .select("*", "_setting.cv_fold", "_setting.max_depth").drop("_setting"))
    groups = ["prod_id", "cv_fold", "max_depth"]
    models = train.select("prod_id").distinct().count() * n_folds * len(depths)
    scores = (tasks.repartition(_task_slots(tasks, models), *groups).groupBy(*groups)
              .applyInPandas(_cv_task(tree_counts), CV_SCHEMA))
    grid = scores.groupBy("prod_id", "n_trees", "max_depth").agg(F.avg("r2").alias("mean_r2"))
    best = Window.partitionBy("prod_id").orderBy(F.desc("mean_r2"), "n_trees", "max_depth")
    return grid.withColumn("is_best", F.row_number().over(best) == 1)


FINAL_SCHEMA = ("prod_id string, date_order date, y_pred double, feature string, importance double")


def _final_task(pdf: pd.DataFrame) -> pd.DataFrame:
    features = list(pdf["features"].iloc[0])
    train = pdf[pdf["is_train"]]
    test = pdf[~pdf["is_train"]]
    staged, importance = boost(_matrix(train, features), train["qty_order"].to_numpy(float),
                               _matrix(test, features), int(pdf["n_trees"].iloc[0]),
                               int(pdf["max_depth"].iloc[0]))
    pred = staged[int(pdf["n_trees"].iloc[0])]
    prod = pdf["prod_id"].iloc[0]
    scored = pd.DataFrame({"prod_id": prod, "date_order": test["date_order"].to_numpy(), "y_pred": pred,
                           "feature": None, "importance": np.nan})
    ranked = pd.DataFrame({"prod_id": prod, "date_order": None, "y_pred": np.nan,
                           "feature": features, "importance": importance})
    return pd.concat([scored, ranked], ignore_index=True)


def final_fit(split_rows: DataFrame, features: DataFrame, best: DataFrame) -> DataFrame:
    """Refits each product's best setting on all its training rows with a
    fixed seed; returns hold-out predictions (``date_order``, ``y_pred``)
    and feature importances (``feature``, ``importance``) in one table."""
    ship_package(split_rows.sparkSession)
    tasks = split_rows.join(features, "prod_id").join(best.select("prod_id", "n_trees", "max_depth"), "prod_id")
    models = best.select("prod_id").distinct().count()
    return tasks.repartition(_task_slots(tasks, models), "prod_id").groupBy("prod_id").applyInPandas(
        _final_task, FINAL_SCHEMA)
