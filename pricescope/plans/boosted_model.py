"""Boosted-tree demand model jobs over one folder of tables.

``demand_model_run`` tunes and fits the per-product models once and keeps
the results cached for the session, so the predictions, the grid scores,
the importances, the comparison with the baseline and the exported files all
come from the same fits.  The split is the baseline's, so both models are
scored on the same hold-out days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricescope import CATALOGUE
from pricescope.operators import boosting, linear
from pricescope.plans.features import split_model_rows

MIN_TRAIN_ROWS = 10


@dataclass(frozen=True)
class DemandModelRun:
    """The outputs of one tuning-and-fitting run."""

    split_rows: DataFrame
    features: DataFrame
    grid: DataFrame
    fitted: DataFrame


_RUNS: dict[tuple, tuple[list, DemandModelRun]] = {}


def _input_version(spark: SparkSession, folder: str) -> list:
    """Name, size and time of the files the models are fitted on; it changes when a table is rewritten."""
    found, hadoop = [], spark.sparkContext._jsc.hadoopConfiguration()
    for name in ("order_lines", "price_quotes"):
        for file in spark.read.parquet(f"{folder}/{name}.parquet").inputFiles():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(file))
            status = path.getFileSystem(hadoop).getFileStatus(path)
            found.append((file, status.getLen(), status.getModificationTime()))
    return sorted(found)


def demand_model_run(spark: SparkSession, folder: str, products: Sequence[str] = CATALOGUE,
                     tree_counts: Sequence[int] = boosting.TREE_COUNTS,
                     depths: Sequence[int] = boosting.DEPTHS) -> DemandModelRun:
    """Tunes and fits the boosted model of each product once per session and keeps the split, the grid scores and the final fits cached."""
    key = (spark.sparkContext.applicationId, folder, tuple(products), tuple(tree_counts), tuple(depths))
    version = _input_version(spark, folder)
    if key in _RUNS:
        known, run = _RUNS[key]
        if known == version:
            return run
        for frame in (run.split_rows, run.features, run.grid, run.fitted):
            frame.unpersist()
    rows = split_model_rows(spark, folder).where(F.col("prod_id").isin(list(products)))
    n_train = F.sum(F.col("is_train").cast("int")).over(Window.partitionBy("prod_id"))
    rows = rows.withColumn("_n_train", n_train).where(F.col("_n_train") >= MIN_TRAIN_ROWS).drop("_n_train")
    rows = rows.cache()
    features = boosting.product_features(rows).cache()
    train = boosting.assign_folds(rows.where("is_train"))
    grid = boosting.grid_search(train, features, tree_counts, depths).cache()
    fitted = boosting.final_fit(rows, features, grid.where("is_best")).cache()
    run = DemandModelRun(rows, features, grid, fitted)
    _RUNS[key] = version, run
    return run


def gbt_holdout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows with all model columns, Y_test and the boosted Y_pred."""
    run = demand_model_run(spark, folder)
    preds = run.fitted.where(F.col("date_order").isNotNull()).select(
        "prod_id", "date_order", F.col("y_pred").alias("_boosted"))
    holdout = run.split_rows.where(~F.col("is_train")).drop("is_train")
    scored = holdout.join(preds, ["prod_id", "date_order"])
    return scored.select(*holdout.columns, F.col("qty_order").alias("Y_test"), F.col("_boosted").alias("Y_pred"))


def gbt_demand_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Hold-out rows scored by each product's tuned boosted-tree model.

    Beside its result files, the run writes every setting's score to
    ``grid_scores`` and the final fits' importances to ``importances``."""
    from pricescope.plans.linear_model import write_model_run
    from pricescope.session import work_folder
    output = output or work_folder(spark, "boosted-model")
    rows = write_model_run(gbt_holdout_rows(spark, folder), "GBR", output)
    for name, report in (("grid_scores", gbt_grid_search), ("importances", gbt_feature_importance)):
        report(spark, folder).coalesce(1).write.option("header", True).csv(f"{output}/{name}")
    return rows.select("prod_id", "date_order", "price", "Y_test", "Y_pred")


def gbt_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated R2 of every boosted-tree setting per product, best marked."""
    grid = demand_model_run(spark, folder).grid
    return grid.select("prod_id", F.col("n_trees").cast("int"), F.col("max_depth").cast("int"),
                       "mean_r2", "is_best")


def gbt_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked feature importances of each product's final boosted model."""
    ranked = demand_model_run(spark, folder).fitted.where(F.col("feature").isNotNull())
    order = Window.partitionBy("prod_id").orderBy(F.desc("importance"), "feature")
    return ranked.select("prod_id", "feature", "importance",
                         F.row_number().over(order).cast("int").alias("rank"))


def holdout_predictions_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows of both models, labelled 'MLR' (every product) and 'GBR'
    (the products the boosted model covers)."""
    from pricescope.plans.linear_model import linear_holdout_rows
    boosted = gbt_holdout_rows(spark, folder)
    baseline = linear_holdout_rows(spark, folder)
    return (baseline.withColumn("model", F.lit("MLR"))
            .unionByName(boosted.withColumn("model", F.lit("GBR"))))


def model_comparison_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of the boosted and baseline models side by side."""
    rows = holdout_predictions_by_model(spark, folder)
    covered = rows.where("model = 'GBR'").select("prod_id").distinct()
    return linear.comparison_metrics(rows.join(covered, "prod_id"))


def export_model_results(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Writes each product's hold-out rows per model ('MLR', 'GBR') as its
    own CSV file under ``output`` and lists the files with their row counts."""
    from pricescope.sources import results
    rows = holdout_predictions_by_model(spark, folder)
    results.write_results_csv(rows, output)
    return results.list_result_files(spark, output).select("prod_id", "model", "n_rows")


def model_results_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each product's hold-out results per model as CSV under the shared work folder and lists the files."""
    from pricescope.session import work_folder
    return export_model_results(spark, folder, work_folder(spark, "model-results"))


def inferred_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the model results, then reads the files back with inferred types."""
    from pricescope.session import work_folder
    from pricescope.sources import results
    output = work_folder(spark, "model-results")
    export_model_results(spark, folder, output).count()
    return results.read_results_inferred(spark, output)


def pooled_gbt_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows scored by one boosted model over all products."""
    from pricescope.operators import pooled
    return pooled.pooled_gbt(split_model_rows(spark, folder))
