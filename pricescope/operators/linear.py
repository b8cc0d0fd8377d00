"""The baseline demand model: units on own price, least squares without an
intercept, fitted per product as one grouped aggregation.

With a single feature and no intercept the least-squares slope is
sum(price * qty) / sum(price * price), so fitting every product of a large
catalogue is one partially-aggregated shuffle instead of one model per
product.  With positive prices and quantities the slope is positive: it is
a scale, not a price elasticity.  Because the split is random in time and
the price comes from the same day's revenue and units, hold-out error
measures fit rather than forecast skill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _error():
    """Hold-out error, actual minus predicted units."""
    return F.col("Y_test") - F.col("Y_pred")


def price_coefficients(rows: DataFrame, x: str = "price", y: str = "qty_order") -> DataFrame:
    """Per product: row count and the no-intercept slope of ``y`` on ``x``."""
    sxx = F.sum(F.col(x) * F.col(x))
    sxy = F.sum(F.col(x) * F.col(y))
    return rows.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when(sxx != 0, sxy / sxx).alias("coef"))


def linear_predictions(split_rows: DataFrame) -> DataFrame:
    """Fits on each product's training rows and scores its hold-out rows.

    ``split_rows`` carries ``is_train``; the output has one row per hold-out
    row with ``Y_test`` (the units sold) and ``Y_pred`` (slope times price),
    beside every input column.
    """
    of_product = Window.partitionBy("prod_id")
    price = F.when(F.col("is_train"), F.col("price"))
    sxx, sxy = F.sum(price * price).over(of_product), F.sum(price * F.col("qty_order")).over(of_product)
    sums = split_rows.withColumns({"_sxx": sxx, "_sxy": sxy}).where(~F.col("is_train"))
    slope = F.when(F.col("_sxx") != 0, F.col("_sxy") / F.col("_sxx"))
    return sums.withColumns({"Y_test": F.col("qty_order"),
                             "Y_pred": slope * F.col("price")}).drop("_sxx", "_sxy", "is_train")


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Per product: hold-out rows, mean absolute and mean squared error over
    rows with a prediction."""
    scored = F.col("Y_pred").isNotNull()
    return predictions.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg(F.when(scored, F.abs(_error()))).alias("mae"),
        F.avg(F.when(scored, _error() * _error())).alias("mse"))


def error_report(predictions: DataFrame) -> DataFrame:
    """Per product: hold-out MAE and MSE as text with 4 decimals, in product order."""
    return holdout_metrics(predictions).select(
        "prod_id", *[F.format_string("%.4f", error).alias(error) for error in ("mae", "mse")]).orderBy("prod_id")


def comparison_metrics(predictions: DataFrame) -> DataFrame:
    """Per product and model: hold-out count, MAE, MSE and R2 (1 - squared
    error sum over squared deviation sum from the hold-out mean)."""
    sse = F.sum(_error() * _error())
    sst = F.sum(F.col("Y_test") * F.col("Y_test")) - F.sum("Y_test") * F.sum("Y_test") / F.count("Y_test")
    return predictions.groupBy("prod_id", "model").agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.avg(F.abs(_error())).alias("mae"),
        F.avg(_error() * _error()).alias("mse"),
        F.when(sst > 0, 1 - sse / sst).alias("r2"))


def predictions_long(predictions: DataFrame) -> DataFrame:
    """Predicted and actual units stacked: two rows per hold-out row."""
    return predictions.unpivot(["prod_id", "date_order"], ["Y_pred", "Y_test"],
                               "obs_type", "qty_sold")
