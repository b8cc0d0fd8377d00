"""Feature and cross-price jobs over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricescope import CATALOGUE
from pricescope.operators import crossprice, features
from pricescope.plans.tables import master_table
from pricescope.sources.tables import read_order_lines


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product 0-based codes of weekday (alphabetical) and month."""
    return features.label_codes(master_table(spark, folder)).select(
        "prod_id", "date_order", "day_week", "month", "day_code", "month_code")


def qty_lag(spark: SparkSession, folder: str, fill_first: bool = True) -> DataFrame:
    """Previous sales day's units per product; the first day takes its own."""
    return features.qty_lag(master_table(spark, folder), fill_first).select(
        "prod_id", "date_order", "qty_order", "qty_lag_1")


def qty_lag_n(spark: SparkSession, folder: str) -> DataFrame:
    """Units two and three sales days back, back-filled at the start."""
    return features.qty_lag_n(master_table(spark, folder)).select(
        "prod_id", "date_order", "qty_order", "qty_lag_2", "qty_lag_3")


def qty_lag_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Units two plus three sales days back, as one feature."""
    return features.qty_lag_sum(master_table(spark, folder)).select(
        "prod_id", "date_order", "qty_order", "cumsum_lag_3")


def fill_competitor_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Priced master rows with missing competitor prices filled by the row mean."""
    priced = features.drop_unpriced_rows(master_table(spark, folder)).drop("day_week", "month")
    return features.fill_competitor_prices(priced)


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and previous-day units on every master row, all products at once."""
    return features.prepare_features(master_table(spark, folder))


def model_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rows and columns the demand models train and score on."""
    return features.model_feature_table(master_table(spark, folder))


def split_model_rows(spark: SparkSession, folder: str, frac: float = 0.8, seed: int = 200) -> DataFrame:
    """Model rows of every product with the seeded ``is_train`` flag."""
    return features.train_test_split(model_feature_table(spark, folder), frac, seed)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded split flag: exactly round(0.8 n) training days per product."""
    return split_model_rows(spark, folder).select("prod_id", "date_order", "is_train")


def cross_product_prices(spark: SparkSession, folder: str, focal=("P1",)) -> DataFrame:
    """The focal product's daily sales beside every product's price that day."""
    return crossprice.cross_product_prices(read_order_lines(spark, folder), focal)


def product_pair_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The focal product's days with two other products' prices as columns."""
    return crossprice.product_pair_wide(read_order_lines(spark, folder), "P1", ("P6", "P9"))


def other_product_features(spark: SparkSession, folder: str, focal: str = "P1") -> DataFrame:
    """The focal product's days with the other catalogue products' prices as features."""
    return crossprice.other_product_features(read_order_lines(spark, folder), focal, CATALOGUE)


def fill_with_min(spark: SparkSession, folder: str, focal: str = "P1") -> DataFrame:
    """Other-product price features with gaps filled by each column's minimum."""
    rows = other_product_features(spark, folder, focal)
    return features.fill_with_min(rows, [p for p in CATALOGUE if p != focal])
