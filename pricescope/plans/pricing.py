"""Pricing and forecast jobs over one folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.operators import forecast, linear, pricing
from pricescope.plans.features import model_feature_table
from pricescope.session import work_folder
from pricescope.sources.tables import read_order_lines


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """How each product's units respond to its own price and to the competitors' mean price."""
    return pricing.price_elasticity(model_feature_table(spark, folder))


def price_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's price with the highest expected daily revenue."""
    return pricing.price_recommendation(model_feature_table(spark, folder))


def demand_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly errors of the demand model behind the recommended prices, fitted on earlier months only."""
    return pricing.demand_model_backtest(model_feature_table(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, cutoff: dt.date | None = None, output: str | None = None) -> DataFrame:
    """Daily units after ``cutoff`` beside their forecast, after writing the rows and each product's errors under ``output``.

    By default the last four weeks of the table are forecast.  ``errors`` has
    MAE and MSE to 4 decimals.  Without any order day there are no rows."""
    orders = read_order_lines(spark, folder)
    rows = forecast.demand_forecast(orders, cutoff or forecast.default_cutoff(orders) or dt.date(1970, 1, 1))
    output = output or work_folder(spark, "forecast")
    rows.write.parquet(f"{output}/rows")
    rows = spark.read.parquet(f"{output}/rows")
    scored = rows.select("prod_id", F.col("actual_qty").alias("Y_test"), F.col("forecast_qty").alias("Y_pred"))
    linear.error_report(scored).write.option("header", True).csv(f"{output}/errors")
    return rows
