"""One boosted-tree demand model over every product's days at once.

For a catalogue too large for one model per product, a single MLlib
gradient-boosted model is fitted on the pooled training rows; MLlib spreads
each boosting round over the cluster, so the fit grows with the data rather
than with the number of products.  A missing competitor price is given a
value below every real price, so trees can route it separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope import COMPETITORS
from pricescope.operators.features import select_features

POOLED_FEATURES = ["price", "day_code", "month_code", "qty_lag_1", *COMPETITORS]
MISSING_VALUE = -1.0
ROWS_PER_TASK = 20_000
"""Fewer rows than this take a task less time than its start."""


def _partitions(rows: DataFrame) -> int:
    """Hundreds of jobs read the training rows, so they lie in no more partitions than cores, and in fewer if there are few rows."""
    return min(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def _best_depth(train: DataFrame, assembler: VectorAssembler, gbt: GBTRegressor, depths: Sequence[int], folds: int) -> int:
    """The depth with the highest mean R2 over the folds.

    A fit is a long row of short jobs that leave most cores idle, so the fits
    of all folds and depths run side by side."""
    evaluator = RegressionEvaluator(labelCol="qty_order", metricName="r2")

    def score(setting: tuple[int, int]) -> float:
        fold, depth = setting
        held_out = F.floor(F.col("_draw") * folds) == fold
        model = Pipeline(stages=[assembler, gbt.copy({gbt.maxDepth: depth})]).fit(train.where(~held_out))
        return evaluator.evaluate(model.transform(train.where(held_out)))

    settings = [(fold, depth) for depth in depths for fold in range(folds)]
    with ThreadPoolExecutor(len(settings)) as pool:
        scores = list(pool.map(score, settings))
    return max(depths, key=lambda depth: sum(s for s, (_, d) in zip(scores, settings) if d == depth))


def pooled_gbt(split_rows: DataFrame, features: Sequence[str] = POOLED_FEATURES,
               depths: Sequence[int] = (3, 5), n_trees: int = 40, folds: int = 3,
               seed: int = 5) -> DataFrame:
    """Tunes depth by cross-validated R2 on all training rows, refits the
    best setting, and returns every hold-out row with ``Y_test``/``Y_pred``."""
    filled = split_rows.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(MISSING_VALUE))
                                     for f in features})
    train = select_features(filled.where("is_train"), "qty_order", keep=features)[0].cache()
    train = train.repartition(_partitions(train)).withColumn("_draw", F.rand(seed)).cache()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    gbt = GBTRegressor(labelCol="qty_order", featuresCol="features", lossType="squared",
                       stepSize=0.1, maxIter=n_trees, seed=seed)
    best = _best_depth(train, assembler, gbt, depths, folds)
    model = Pipeline(stages=[assembler, gbt.copy({gbt.maxDepth: best})]).fit(train)
    scored = model.transform(filled.where(~F.col("is_train")))
    return scored.select("prod_id", "date_order", "price", F.col("qty_order").alias("Y_test"),
                         F.col("prediction").alias("Y_pred"))
