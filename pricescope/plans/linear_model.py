"""Baseline linear demand model jobs over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.operators import linear
from pricescope.plans.features import model_feature_table, split_model_rows
from pricescope.session import work_folder
from pricescope.sources import results


def linear_holdout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows of every product with all model columns, Y_test and Y_pred."""
    return linear.linear_predictions(split_model_rows(spark, folder))


def write_model_run(holdout: DataFrame, model: str, output: str) -> DataFrame:
    """Writes a model's hold-out rows and errors under ``output`` and returns the rows.

    ``files`` gets one CSV file per product, ``errors`` each product's MAE and
    MSE to 4 decimals.  The rows are computed once and kept in ``rows``."""
    holdout.write.parquet(f"{output}/rows")
    rows = holdout.sparkSession.read.parquet(f"{output}/rows")
    results.write_results_csv(rows.withColumn("model", F.lit(model)), f"{output}/files")
    linear.error_report(rows).write.option("header", True).csv(f"{output}/errors")
    return rows


def linear_demand_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Hold-out rows scored by the no-intercept price model fitted per product, after writing its result files."""
    rows = write_model_run(linear_holdout_rows(spark, folder), "MLR", output or work_folder(spark, "linear-model"))
    return rows.select("prod_id", "date_order", "price", "Y_test", "Y_pred")


def linear_price_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """The no-intercept price slope of daily units per product, on all model rows."""
    return linear.price_coefficients(model_feature_table(spark, folder))


def linear_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out MAE and MSE of the baseline model per product."""
    return linear.holdout_metrics(linear_holdout_rows(spark, folder))


def predictions_long(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and actual hold-out units stacked for comparison."""
    return linear.predictions_long(linear_holdout_rows(spark, folder))

